"""Passages that repeat across documents, found by content-defined chunking.

A text is cut where a rolling hash of the last bytes is smaller than at the bytes around. The cuts therefore follow
the content: an insertion moves only the cuts next to it, and a passage that occurs in several
documents is cut alike in all of them but for its ends. Chunks are compared by digest. Chunks in
a row that all occur elsewhere form a repeated span.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.frames import rows_with_id, stored, unused

REACH = 12  # a cut every 25 bytes on average
HASHED = 8
MIN_SPAN = 80
# One random number for each value of a byte.
GEAR = np.random.default_rng(20240229).integers(0, 1 << 32, 256, dtype=np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the last ``HASHED`` bytes at each byte: the sum of their numbers in ``GEAR``, each doubled
    once for every byte after it, modulo 2^32. It is built from sums over 1, 2 and 4 bytes."""
    h = GEAR[data]
    for width in (1, 2, 4):
        h[width:] = h[width:] + (h[:-width] << np.uint32(width))
    return h


def chunk_ends(data: np.ndarray, reach: int = REACH) -> list[int]:
    """Where the chunks of a UTF-8 text end: after each byte whose hash is the smallest among those
    of the ``reach`` bytes before and after it, so that a cut depends on the bytes next to it only.

    Where a few bytes repeat, many hashes are equally small; of these, cuts more than ``reach``
    bytes apart are taken, which gives equal chunks. No chunk ends within a character.
    """
    h = gear_hashes(data)
    least = np.ones(len(h), bool)
    for step in range(1, reach + 1):
        least[:-step] &= h[:-step] <= h[step:]
        least[step:] &= h[step:] <= h[:-step]
    taken, last = [], -reach
    for cut in (np.flatnonzero(least) + 1).tolist():
        if cut - last > reach:
            taken.append(cut)
            last = cut
    cuts = np.array(taken, np.int64)
    while len(inside := np.flatnonzero((data[np.minimum(cuts, len(data) - 1)] & 0xC0 == 0x80) & (cuts < len(data)))):
        cuts[inside] += 1
    ends = np.unique(cuts).tolist()
    return ends if ends and ends[-1] == len(data) else [*ends, len(data)]


def chunks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", reach: int = REACH) -> DataFrame:
    """The chunks of every text: ``id``, ``begin``, ``length`` (bytes of the UTF-8 text) and
    ``digest`` (64 bits; length and digest together name a chunk). The digest covers also
    the bytes around it that its cuts depend on: documents that share all these bytes share the
    chunk, and short chunks are not equal by chance."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = xxhash.xxh3_64_intdigest
        for batch in rows:
            counts, begins, lengths, digests = [], [], [], []
            for text in batch["text"]:
                data = text.as_py()
                ends = chunk_ends(np.frombuffer(data, np.uint8), reach)
                starts = [0, *ends[:-1]]
                digests += [hashed(data[max(a - reach - HASHED, 0):b + reach]) for a, b in zip(starts, ends)]
                counts.append(len(ends))
                begins += starts
                lengths += [b - a for a, b in zip(starts, ends)]
            yield pa.record_batch({
                "id": pa.array(np.repeat(batch["id"].to_numpy(), counts)), "begin": pa.array(begins, pa.int32()),
                "length": pa.array(lengths, pa.int32()), "digest": pa.array(np.array(digests, np.uint64).view(np.int64))})

    text = docs[text_col].cast("string").cast("binary")
    texts = rows_with_id(docs, id_col, text=text).where("length(text) > 0")
    return texts.mapInArrow(batches, "id long, begin int, length int, digest long")


def repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_span: int = MIN_SPAN,
                   reach: int = REACH) -> DataFrame:
    """Spans that also occur in other documents: ``id``, ``begin`` and ``end`` (bytes of the UTF-8
    text), ``first_id`` (the smallest id that has one of the span's chunks) and ``kept`` (whether
    that is the document itself, so that the passage stays there).

    Chunks in a row that occur elsewhere count when they hold ``min_span`` bytes or more together;
    a part of them that stays in the document is listed if it holds as much itself.
    As a repeated passage is cut alike but for its ends, one of about 100 bytes more than that is
    found almost surely. Null and empty texts and rows without an id have no spans; rows that
    repeat an id count as one document. An empty table gives an empty result.
    """
    found = stored(chunks(docs, id_col, text_col, reach), "chunks")
    shared = stored(
        found.groupBy("digest", "length").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id").drop("last_id"), "shared-chunks")
    repeats = found.join(shared, ["digest", "length"]).select(
        "id", "begin", (F.col("begin") + F.col("length")).alias("end"), "first_id",
        (F.col("id") == F.col("first_id")).alias("kept")).distinct()
    # Windows over one document's chunks: a run ends where a chunk that is not shared follows, a
    # part of it also where the document stops or starts being the first with the passage.
    order = Window.partitionBy("id").orderBy("begin")
    apart = F.coalesce(F.lag("end").over(order) != F.col("begin"), F.lit(True))
    turned = apart | (F.lag("kept").over(order) != F.col("kept"))
    runs = repeats.select("*", apart.cast("int").alias("apart"), turned.cast("int").alias("turned")).select(
        "*", F.sum("apart").over(order).alias("run"), F.sum("turned").over(order).alias("part"))
    size = F.sum(F.col("end") - F.col("begin")).over(Window.partitionBy("id", "run"))
    return runs.withColumn("size", size).where(F.col("size") >= min_span).groupBy("id", "run", "part", "kept").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.min("first_id").alias("first_id")
    ).where(~F.col("kept") | (F.col("end") - F.col("begin") >= min_span)).select(
        "id", "begin", "end", "first_id", "kept")


def cut_spans(text: str | None, spans: list | None) -> str | None:
    """``text`` without the (begin, end) byte ranges ``spans``, which do not overlap."""
    if text is None or spans is None or not len(spans):
        return text
    data, at, rest = text.encode(), 0, []
    for begin, end in sorted((s["begin"], s["end"]) for s in spans):
        rest.append(data[at:begin])
        at = end
    return b"".join([*rest, data[at:]]).decode()


def drop_repeated_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_span: int = MIN_SPAN) -> DataFrame:
    """``docs`` with every repeated passage left only in the first document that has it.
    Rows without an id stay as they are."""
    spans = repeated_spans(docs, id_col, text_col, min_span).where("not kept")
    key, cuts = unused(docs, "cut_id"), unused(docs, "cut_spans")
    by_text = spans.groupBy(F.col("id").alias(key)).agg(F.collect_list(F.struct("begin", "end")).alias(cuts))
    cut = F.pandas_udf(lambda texts, lists: pd.Series([cut_spans(t, s) for t, s in zip(texts, lists)], dtype=object),
                       "string")
    return docs.join(by_text, docs[id_col] == F.col(key), "left").withColumn(
        text_col, cut(F.col(text_col), F.col(cuts))).select(*docs.columns)
