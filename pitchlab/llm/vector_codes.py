"""Compresses vectors to short codes: product quantisation with exact k-means in whole numbers.

Vectors are cut into parts, and for each part position a codebook of a few entries is fitted. A
vector's code names the entry nearest to each of its parts. Tasks build metric trees over the parts
of their vectors once and keep them in the shared folder; every round of k-means sends the codebooks
to the trees and gets back sums and counts, most of them of whole balls. As all sums are whole
numbers, the result doesn't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.frames import rows_with_id, stored
from pitchlab.llm.metric_trees import BallTree

SCALE = 4096
PARTS, ENTRIES, ROUNDS = 8, 16, 6


def _finite(vector: Column) -> Column:
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _build(rows: DataFrame, parts: int) -> DataFrame:
    """``ids``, ``labels`` and ``trees`` (one for each part position) of blocks of vectors."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = batch["vector"].flatten().to_numpy().reshape(len(batch), parts, -1)
            trees = [BallTree.build(vectors[:, i]) for i in range(parts)]
            whole = pa.array([0, len(batch)], pa.int32())
            yield pa.record_batch({
                "ids": pa.ListArray.from_arrays(whole, batch["id"]),
                "labels": pa.ListArray.from_arrays(whole, batch["label"]),
                "trees": pa.array([pickle.dumps(trees)], pa.binary())})

    label = rows.schema["label"].dataType.simpleString()
    return stored(rows.mapInArrow(blocks, f"ids array<long>, labels array<{label}>, trees binary"), "metric-trees")


def _next_codebooks(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it. ``codebooks``
    has the dimensions part position, entry, place within the part."""
    shape = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape[:2], np.int64)
        for batch in batches:
            for trees in batch["trees"]:
                for i, tree in enumerate(pickle.loads(trees.as_py())):
                    found = tree.totals(codebooks[i])
                    sums[i] += found[0]
                    counts[i] += found[1]
        every = np.concatenate([sums, counts[:, :, None]], 2).ravel()
        used = np.flatnonzero(every)
        yield pa.record_batch({"place": pa.array(used), "total": pa.array(every[used])})

    found = blocks.select("trees").mapInArrow(totals, "place long, total long").groupBy("place").agg(F.sum("total"))
    every = np.zeros(shape[0] * shape[1] * (shape[2] + 1), np.int64)
    for place, total in found.collect():  # as many rows as the codebooks have numbers
        every[place] = total
    every = every.reshape(*shape[:2], -1)
    counts = every[:, :, -1:]
    return np.where(counts > 0, every[:, :, :-1] // np.maximum(counts, 1), codebooks)


def _encode(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    def codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, trees in zip(batch["ids"], batch["labels"], batch["trees"]):
                trees = pickle.loads(trees.as_py())
                nearest = np.stack([t.nearest(c) for t, c in zip(trees, codebooks)], 1)
                error = sum(((t.points - c[n]) ** 2).sum(1) for t, c, n in zip(trees, codebooks, nearest.T))
                code = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(2 * len(trees)), len(nearest), [None, pa.py_buffer(nearest.astype(np.uint8).tobytes().hex().encode())])
                yield pa.record_batch({"id": ids.values, "label": labels.values,
                                       "code": code.cast(pa.binary()).cast(pa.string()), "error": error})

    label = blocks.schema["labels"].dataType.elementType.simpleString()
    return blocks.mapInArrow(codes, f"id long, label {label}, code string, error long")


def compress(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
             parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE
             ) -> tuple[DataFrame, np.ndarray]:
    """The code of every vector, and the codebooks (part position, entry, place within the part).

    Components are multiplied by ``scale`` and rounded down. Codebooks start as the parts of the
    vectors with the smallest ids and are refined in ``rounds`` rounds; of equally near entries the
    first counts, and an entry without parts stays. The result has ``id``, ``label``, ``code`` (the
    numbers of the entries, two hex digits each) and ``error`` (the squared distance).

    Left out are rows without an id and vectors that are null, have a null or non-finite component,
    or differ in length from that of the smallest id. Rows that repeat an id each count. Scaled
    components beyond 2^26 are an error. An empty table gives an empty result and no entries.
    """
    if not 0 < entries <= 256:
        raise ValueError("a codebook has 1 to 256 entries")
    rows = rows_with_id(vectors, id_col, label=label_col, vector=vectors[vector_col].cast("array<double>"))
    rows = rows.where(_finite(F.col("vector")))
    first = rows.orderBy("id", "vector").select(F.size("vector")).first()
    length = first[0] if first else parts
    if length % parts or not length:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = rows.where(F.size("vector") == length).select("id", "label", whole.alias("vector"))
    start = rows.orderBy("id", "vector").limit(entries).collect()
    codebooks = np.array([r["vector"] for r in start], np.int64).reshape(-1, parts, length // parts).transpose(1, 0, 2)
    if not start:
        return rows.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), codebooks
    blocks = _build(rows, parts)
    for _ in range(rounds):
        codebooks = _next_codebooks(blocks, codebooks)
    return _encode(blocks, codebooks), codebooks


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all numbers in the codebooks, as decimals with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def with_label_error(codes: DataFrame) -> DataFrame:
    """``codes`` with ``label_error``, the error summed over equal labels (nulls together)."""
    codes = stored(codes, "codes")
    totals = codes.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, codes["label"].eqNullSafe(totals["of"]), "left").drop("of")
