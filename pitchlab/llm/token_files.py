"""Token ids as Parquet files for training.

Each row holds a document's ids as a list. The list column is dictionary-encoded, so that an id
takes as many bits as the vocabulary needs; ids and lengths of documents are delta-encoded. Row
groups and pages have set sizes, and the pages are indexed, so that a reader can fetch the
documents or columns it wants and skip the rest. Files hold the documents in ascending order of
their ids.
"""

from __future__ import annotations

import hashlib
import json
import os
import zlib
from collections.abc import Iterator
from itertools import chain
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pitchlab.llm.frames import rows_with_id, stored
from pitchlab.llm.word_ids import WordIds, per_text, slices

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
LINE_WORDS = 200


class WordEncoder:
    """Encodes texts with a tokenizer that splits at white space and drops it."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        steps = json.loads(tokenizer_json)["normalizer"] or {}
        # If letters become small anyway, words that differ in this only are looked up once.
        self.small = "Lowercase" in [s["type"] for s in steps.get("normalizers", [steps]) if s]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        end = json.loads(tokenizer_json)["model"].get("end_of_word_suffix") or ""
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for name, token in self.tokenizer.get_vocab().items():
            self.sizes[token] = len(name if name in self.special else name.removesuffix(end))
        self.words = WordIds(self._encode_words)

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Many words are encoded as one text and told apart by the bytes that their tokens stand
        # for, except those whose bytes the tokenizer may change in number.
        keeps = lambda w: len(w.lower().encode()) == len(w.encode()) and is_normalized("NFC", w) and w.split() == [w]
        steady = np.array([w != "" and (w.isascii() or keeps(w)) for w in words], bool)
        together = [w for w, x in zip(words, steady) if x]
        lines = [" ".join(together[i:i + LINE_WORDS]) for i in range(0, len(together), LINE_WORDS)]
        texts = lines + [w for w, x in zip(words, steady) if not x]
        found = [np.array(e.ids, np.int32) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *found[:len(lines)]])
        token_ends, word_ends = np.cumsum(self.sizes[ids]), np.cumsum([len(w.encode()) for w in together], dtype=np.int64)
        last = np.searchsorted(token_ends, word_ends)
        if len(together) and not np.array_equal(token_ends[np.minimum(last, len(ids) - 1)], word_ends):
            raise ValueError("the tokenizer changes words in an unexpected way")
        count = np.zeros(len(words), np.int64)
        count[steady], count[~steady] = np.diff(last + 1, prepend=0), [len(x) for x in found[len(lines):]]
        # Back to the order of the words.
        order = np.concatenate([np.flatnonzero(steady), np.flatnonzero(~steady)])
        of_word = np.repeat(order, count[order])
        ids = np.concatenate([ids, *found[len(lines):]])
        return ids[np.argsort(of_word, kind="stable")], count

    def encode(self, texts: pa.Array, end_id: int) -> pa.Array:
        """The ids of each text, with ``end_id`` after them. Texts are not null."""
        if self.small:
            lower = pc.ascii_lower(texts)
            # Special tokens are found before letters become small, so none may arise here.
            texts = texts if any(pc.any(pc.match_substring(lower, s)).as_py() for s in self.special) else lower
        words = pc.ascii_split_whitespace(texts)
        ids, count = self.words.look_up(words.flatten())
        ends = per_text(words.offsets.to_numpy(), count)
        ids = np.insert(ids, ends[1:], end_id)
        return pa.ListArray.from_arrays(pa.array(ends + np.arange(len(ends)), pa.int32()), pa.array(ids, pa.int32()))


_encoders: dict[str, WordEncoder] = {}  # of this Python worker, by the tokenizer file's hash


def _encoder(key: str, tokenizer_json: str) -> WordEncoder:
    """This worker's encoder, which keeps its words from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks take all cores already
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text", row_group_bytes: int = ROW_GROUP_BYTES,
                      page_bytes: int = PAGE_BYTES) -> None:
    """Encodes every text and writes ``id``, ``n_tokens`` and ``token_ids`` to ``path``.

    ``tokenizer_path`` is a file of the tokenizers library that this process can open, of a
    tokenizer that splits at white space and drops it. ``end_id`` follows each document's ids, so
    that null and empty texts have this one. Rows without an id are left out.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        content = file.read()
    key = hashlib.sha256(content.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared.value)
        for batch in chain.from_iterable(map(slices, rows)):
            ids = encoder.encode(batch["text"], end_id)
            yield pa.record_batch({"id": batch["id"], "n_tokens": pc.list_value_length(ids), "token_ids": ids})

    texts = rows_with_id(docs, id_col, text=F.coalesce(docs[text_col].cast("string"), F.lit("")))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(batches, "id long, n_tokens int, token_ids array<int>").write.options(**{
        "parquet.block.size": row_group_bytes,
        "parquet.page.size": page_bytes,
        "parquet.writer.version": "PARQUET_2_0",
        "parquet.enable.dictionary": "true",
        "parquet.enable.dictionary#id": "false",
        "parquet.enable.dictionary#n_tokens": "false",
        "compression": "zstd",
    }).parquet(path)


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """What the files in ``path`` hold of each document: ``id``, ``start`` (ids of all documents
    before it), ``n_tokens`` and ``ids_crc32`` (of the ids as little-endian unsigned 32-bit
    integers)."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows:
            lists = batch["token_ids"]
            data = memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            ends = (lists.offsets.to_numpy().astype(np.int64) * 4).tolist()
            sums = [zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.record_batch({"id": batch["id"], "file": batch["file"],
                                   "n_tokens": pc.list_value_length(lists).cast(pa.int64()),
                                   "ids_crc32": pa.array(sums, pa.int64())})

    files = spark.read.parquet(path).select("id", F.col("_metadata.file_name").alias("file"), "token_ids")
    index = stored(files.mapInArrow(batches, "id long, file string, n_tokens long, ids_crc32 long"), "token-index")
    # The files follow each other by id: a document starts after the files before its own and
    # the documents before it in its file.
    totals = index.groupBy("file").agg(F.min("id").alias("first"), F.sum("n_tokens").alias("total"))
    earlier = Window.orderBy("first", "file").rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select("file", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("file_start"))
    before = Window.partitionBy("file").orderBy("id", "ids_crc32").rowsBetween(Window.unboundedPreceding, -1)
    placed = index.withColumn("before", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))
    return placed.join(starts, "file").select(
        "id", (F.col("file_start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
