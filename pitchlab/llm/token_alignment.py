"""Aligns the tokens that two tokenizers make of the same text.

Each tokenization is a sparse matrix of tokens against the bytes they cover. The product of one with
the other's transpose links every two tokens that share bytes. Where linked tokens end together, the
text falls into groups, each spelled by some tokens of either kind; the product of the matrices of
tokens against groups links all tokens of a group.

Links of tokens that end together are also counted over the whole corpus, by the tokens' ids. The
shorter of two such tokens is always the end of the longer one. So there are at most as many pairs
as the vocabularies' tokens have ends that are tokens too (about as many as all their bytes
together), however large the corpus is, and the counts can be sent to every task.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm import sentencepiece_tokens
from pitchlab.llm.byte_bpe import SPLIT, byte_names, token_bytes
from pitchlab.llm.frames import rows_with_id
from pitchlab.llm.sparse_rows import SparseRows
from pitchlab.llm.word_ids import slices

OVERLAP, GROUP, END = "overlap", "group", "end"
ID_BITS = 32  # a link is the first tokenizer's id times 2^32 plus the second one's
# Text aligned and links scored at a time: their arrays take many times as much memory.
SLICE_BYTES = 1 << 18
SLICE_LINKS = 1 << 18
WORDS = 400_000  # remembered by a worker


def piece_bytes(piece: str) -> bytes:
    """What a SentencePiece piece stands for."""
    byte = re.fullmatch("<0x([0-9A-F]{2})>", piece)
    return bytes([int(byte[1], 16)]) if byte else piece.replace(sentencepiece_tokens.SPACE, " ").encode()


def align_tokens(first: np.ndarray, second: np.ndarray, links: str = END) -> tuple[np.ndarray, ...]:
    """Links tokens by their sizes in bytes, which have the same sum. Returns the group of each
    token, for both kinds, and the linked tokens' numbers."""
    a, b = SparseRows.incidence(first), SparseRows.incidence(second)
    shared = a @ b.transposed()
    left, right = shared.row_numbers(), shared.columns
    ends = a.starts[1:][left] == b.starts[1:][right]
    cuts = a.starts[1:][left[ends]]
    groups = np.searchsorted(cuts, a.starts[1:]), np.searchsorted(cuts, b.starts[1:])
    if links == END:
        left, right = left[ends], right[ends]
    elif links == GROUP:
        by_group = [SparseRows(np.arange(len(g) + 1), g, np.ones(len(g), np.int64), len(cuts)) for g in groups]
        together = by_group[0] @ by_group[1].transposed()
        left, right = together.row_numbers(), together.columns
    return *groups, left, right


class Aligner:
    """Aligns the tokens of a byte-level BPE tokenizer and of a SentencePiece model."""

    def __init__(self, tokenizer_json: str, model: bytes):
        # Every token of such a vocabulary is a merge, and earlier merges have smaller ids. So the
        # vocabulary is all that tiktoken needs, which is faster with words not met before.
        names, vocabulary = byte_names(), json.loads(tokenizer_json)["model"]["vocab"]
        ranks = {token_bytes(name, names): token for name, token in vocabulary.items()}
        self.first = tiktoken.Encoding("first", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.first_sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_sizes[list(ranks.values())] = [len(b) for b in ranks]
        self.second = sentencepiece_tokens.Encoder(model, checked=False, max_words=WORDS)
        pieces = [piece_bytes(p.piece) for p in sentencepiece_tokens.read_model(model).pieces]
        self.sizes = np.array([len(p) for p in pieces])
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(pieces), np.uint8)
        # Every id as text, followed by what comes after it: "," within a group's tokens of one
        # kind, "|" between the kinds and ";" after the group.
        count = len(self.first_sizes), len(pieces)
        self.names = pa.array([f"{i}{end}" for n, last in zip(count, "|;") for end in "," + last for i in range(n)])
        self.name_at = 0, count[0], 2 * count[0], 2 * count[0] + count[1]

    def _spelled(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bytes of SentencePiece ids in a row, and where each id's bytes end."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        place = np.repeat(self.begins[ids] - (ends - sizes), sizes) + np.arange(ends[-1] if len(ends) else 0)
        return self.data[place].tobytes(), ends

    def align(self, texts: pa.Array, links: str) -> dict[str, pa.Array]:
        """The columns of :func:`align` other than ``id``. Texts are not null."""
        plain = texts.to_pylist()
        ids = [self.first.encode_ordinary(f" {t}") if t else [] for t in plain]
        a_ends = np.cumsum([len(x) for x in ids], dtype=np.int64)
        a = np.fromiter(chain.from_iterable(ids), np.int64, a_ends[-1] if len(ids) else 0)
        found = self.second.encode(texts)[0]
        b, b_ends = found.flatten().to_numpy(), np.cumsum(found.value_lengths().to_numpy(), dtype=np.int64)
        spelled, ends = self._spelled(b)
        cuts = np.concatenate([[0], ends])[np.concatenate([[0], b_ends])].tolist()
        same = np.array([spelled[x:y] == b" " + t.encode() if t else False for t, x, y in zip(plain, cuts, cuts[1:])], bool)
        counts = [np.diff(x, prepend=0) for x in (a_ends, b_ends)]
        a, b = a[np.repeat(same, counts[0])], b[np.repeat(same, counts[1])]
        n_a, n_b = (c * same for c in counts)
        group_a, group_b, left, right = align_tokens(self.first_sizes[a], self.sizes[b], links)
        # Texts one after the other: each ends a group, so that groups and links never cross.
        per_text = lambda of, size: np.concatenate([[0], np.searchsorted(of, np.cumsum(size))])
        groups = np.concatenate([[0], np.concatenate([[0], group_a + 1])[np.cumsum(n_a)]])
        linked = per_text(left, n_a)
        # A group's tokens of the first kind, then those of the second.
        last_a, last_b = (np.diff(g, append=g[-1:] + 1) > 0 for g in (group_a, group_b))
        order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
        names = np.concatenate([a + np.where(last_a, self.name_at[1], 0),
                                b + np.where(last_b, self.name_at[3], self.name_at[2])])[order]
        text = self.names.take(pa.array(names))
        at = text.buffers()[1]
        offsets = np.frombuffer(at, np.int32)[:len(text) + 1] if at else np.zeros(1, np.int32)
        data = text.buffers()[2].to_pybytes() if len(text) else b""
        stops = offsets[np.concatenate([[0], np.cumsum(n_a + n_b)])].tolist()
        return {
            "n_a": pa.array(n_a), "n_b": pa.array(n_b), "n_groups": pa.array(np.diff(groups)),
            "groups": pa.array([data[x:max(x, y - 1)].decode() for x, y in zip(stops, stops[1:])], pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(linked, pa.int32()),
                                              pa.array((a[left] << ID_BITS) + b[right]))}


_aligners: dict[int, Aligner] = {}  # of this Python worker, by the tokenizers' hash; at most one


def worker_aligner(content: tuple[str, bytes]) -> Aligner:
    """This worker's aligner, which keeps its words from task to task. Tasks call it by name: a
    function sent to them would bring an empty ``_aligners`` of its own, and so build another."""
    key = hash(content)
    if key not in _aligners:
        _aligners.clear()
        _aligners[key] = Aligner(*content)
    return _aligners[key]


def align(docs: DataFrame, tokenizer_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text",
          links: str = END) -> DataFrame:
    """How the tokens of a byte-level BPE tokenizer and of a SentencePiece model match, per text.

    SentencePiece puts a space before a text, so the other tokenizer gets one too. One row per row
    with an id: ``id``, ``n_a`` and ``n_b`` (tokens of either kind), ``n_groups``, ``groups`` (the ids in
    order, as in ``a1,a2|b1;a3|b2,b3``) and ``links`` (linked ids, the first times 2^32 plus the
    second). ``links`` chooses which tokens are linked: those that ``"end"`` together, those that
    ``"overlap"``, or all of one ``"group"``, whose number grows with the product of its sizes.

    Strings of special tokens are plain text. Texts that are null or empty, or that a tokenizer
    doesn't give back byte by byte, have no tokens. Rows that repeat an id are each aligned; an
    empty table gives an empty result.
    """
    if links not in (OVERLAP, GROUP, END):
        raise ValueError(f"links must be {OVERLAP!r}, {GROUP!r} or {END!r}")
    with open(tokenizer_path, encoding="utf-8") as tokenizer, open(model_path, "rb") as model:
        content = docs.sparkSession.sparkContext.broadcast((tokenizer.read(), model.read()))

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = worker_aligner(content.value)
        for batch in chain.from_iterable(slices(b, SLICE_BYTES) for b in rows):
            yield pa.record_batch({"id": batch["id"], **aligner.align(batch["text"], links)})

    texts = rows_with_id(docs, id_col, text=F.coalesce(docs[text_col].cast("string"), F.lit("")))
    return texts.mapInArrow(batches, "id long, n_a long, n_b long, n_groups long, groups string, links array<long>")


def link_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair of ids in the corpus: ``link``, ``count`` and ``best`` (whether no other
    link of the second id is more frequent)."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count()
    second = F.col("link").bitwiseAND((1 << ID_BITS) - 1)
    return counts.withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy(second)))


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned``, whose tokens are linked where they end together, with ``n_best`` (links that are
    the most frequent ones of their second id, ties included) and ``count_sum`` (the corpus-wide
    counts of all its links) in place of ``links``. Reads ``aligned`` twice, so store it before."""
    found = link_counts(aligned).orderBy("link").toArrow()  # bounded by the vocabularies, see above
    table = aligned.sparkSession.sparkContext.broadcast(
        tuple(found[c].to_numpy() for c in ("link", "count", "best")))
    kept = [c for c in aligned.columns if c != "links"]

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links, counts, best = table.value
        for batch in chain.from_iterable(slices(b, SLICE_LINKS, b["links"].value_lengths()) for b in rows):
            lists = batch["links"]
            ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
            place = np.searchsorted(links, lists.flatten().to_numpy())
            sums = [np.concatenate([[0], np.cumsum(x[place], dtype=np.int64)])[ends] for x in (best, counts)]
            yield pa.record_batch([*(batch[c] for c in kept), *(pa.array(np.diff(x)) for x in sums)],
                                  names=[*kept, "n_best", "count_sum"])

    fields = ", ".join(f"`{n}` {t}" for n, t in aligned.select(*kept).dtypes)
    return aligned.mapInArrow(batches, f"{fields}, n_best long, count_sum long")
