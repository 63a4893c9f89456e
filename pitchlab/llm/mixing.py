"""Mixing sources to target weights by pivotal dependent rounding.

A source's target, divided by its size, says how many copies of each of its documents the mix
should hold, for instance 1.3. The whole copies are certain. The fractions are rounded in pairs:
two documents exchange words, in a random direction, until the fraction of one is 0 or 1. The
source's expected words do not change by this, so that in the end at most one document per source
is rounded by itself. Documents are first paired within blocks of bounded size, then those left
over from the blocks, and so on up a tree.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.frames import rows_with_id, stored, unused

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_ROWS = 10_000


def source_targets(sizes: DataFrame, weights: list[float], share: float, most_copies: float = 2.0) -> DataFrame:
    """For each source of ``sizes`` (source, size): ``source``, ``source_size`` and ``target``.

    The sources, by code point with null last, weigh ``weights`` in turn and share ``share`` times
    the size of all documents. A target stops at ``most_copies`` times its source's size; the
    excess goes to the others by weight until none is above. The windows here run over one row
    per source.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    totals = totals.withColumn("weight", weight).withColumn("most", F.col("source_size") * float(most_copies))
    # Sources reach their limit in the order of limit to weight. A source is at its limit if the
    # words that those before it leave, shared by the remaining weights, would exceed it.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    unit = (F.sum("source_size").over(everything) * float(share) - F.coalesce(F.sum("most").over(before), F.lit(0.0))
            ) / F.sum("weight").over(onward)
    totals = totals.withColumn("unit", unit).withColumn("free", F.col("unit") * F.col("weight") < F.col("most"))
    level = F.max(F.when(F.col("free"), F.col("unit"))).over(everything)
    return totals.select("source", "source_size",
                         F.when(F.col("free"), level * F.col("weight")).otherwise(F.col("most")).alias("target"))


def round_in_pairs(size: np.ndarray, part: np.ndarray, draws: np.ndarray) -> np.ndarray:
    """Rounds the fractions ``part`` of documents by exchanging words between pairs.

    Returns the new fractions, of which at most one is neither 0 nor 1. The sum of size times
    fraction stays the same, and so does each fraction's expectation. Sizes must be positive.
    """
    part = part.astype(float)
    open_ = None
    for j, (words, draw) in enumerate(zip(size.tolist(), draws.tolist())):
        if not 0 < part[j] < 1:
            continue
        if open_ is None:
            open_ = j
            continue
        i, other = open_, size[open_]
        to_j = min(part[i] * other, (1 - part[j]) * words)  # words that can move from i to j
        to_i = min((1 - part[i]) * other, part[j] * words)
        moved = to_j if draw * (to_i + to_j) < to_i else -to_i
        part[i] -= moved / other
        part[j] += moved / words
        for k in (i, j):
            if min(part[k], 1 - part[k]) * size[k] < 1e-6:
                part[k] = round(part[k])
        open_ = next((k for k in (i, j) if 0 < part[k] < 1), None)
    return part


def copies(docs: DataFrame, weights: list[float], share: float = 1.5, most_copies: float = 2.0, seed: int = 0,
           id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
           block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How often the mix takes each document: ``id``, ``size`` (words of the text, 0 if null),
    ``source``, ``source_size``, ``target`` (words of its source) and ``copies``.

    The words taken from a source differ from its target by half a document at most. The same
    table and seed give the same copies, however the rows are partitioned. Documents without
    words take the rounded number of copies. Rows without an id are left out; rows that repeat
    an id take the same number of copies; an empty table gives an empty result.
    """
    words = F.coalesce(F.regexp_count(docs[text_col].cast("string"), F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(rows_with_id(docs, id_col, source=docs[source_col].cast("string"), size=words), "sizes")
    # An id that is repeated is one document to choose, as large as its rows together.
    single = sizes.groupBy("id").agg(F.min("source").alias("source"), F.sum("size").alias("size"))
    targets = stored(source_targets(sizes, weights, share, most_copies), "targets")
    same_source = F.col("s.source").eqNullSafe(F.col("t.source"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(1.0)
    wanted = single.alias("s").join(targets.alias("t"), same_source).select(
        "s.id", "s.source", "s.size", ratio.alias("ratio"))
    wanted = stored(wanted.select("id", "source", "size", F.floor("ratio").alias("whole"),
                                  (F.col("ratio") - F.floor("ratio")).alias("part")), "wanted")

    def settle(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "id"], ascending=[False, True])
        draws = rows["draw"].to_numpy()
        rows["part"] = round_in_pairs(rows["size"].to_numpy(float), rows["part"].to_numpy(), draws)
        return rows[["id", "source", "size", "part"]]

    shape = "id long, source string, size long, part double"
    open_ = wanted.where("size > 0 and part > 0").select("id", "source", "size", "part")
    settled, level = [], 0
    while True:
        blocks = F.ceil(F.col("rows") / block_rows)
        counts = open_.groupBy("source").agg(F.count(F.lit(1)).alias("rows"))
        counts = stored(counts.select(F.col("source").alias("of"), blocks.alias("blocks")), "blocks")
        mixed = F.xxhash64("id", F.lit(seed), F.lit(level))
        dealt = open_.join(counts, F.col("source").eqNullSafe(F.col("of"))).select(
            "id", "source", "size", "part", F.pmod(mixed, F.col("blocks")).alias("block"),
            (F.shiftrightunsigned(F.xxhash64(mixed), 11) / 2.0**53).alias("draw"))
        done = stored(dealt.groupBy("source", "block").applyInPandas(settle, shape), "settled")
        settled.append(done.where("part in (0, 1)"))
        open_, level = done.where("part not in (0, 1)"), level + 1
        if (counts.agg(F.max("blocks")).first()[0] or 0) <= 1:
            break
    # One document per source may be left; it is rounded to the nearer side.
    rounded = open_.select("id", F.round("part").alias("part"))
    for done in settled:
        rounded = rounded.union(done.select("id", "part"))
    chosen = wanted.join(rounded.withColumnRenamed("part", "up"), "id", "left").select(
        "id", (F.col("whole") + F.coalesce("up", F.round("part"))).cast("int").alias("copies"))
    chosen = stored(chosen, "copies")
    return sizes.alias("s").join(chosen, "id").join(targets.alias("t"), same_source).select(
        "id", "s.size", "s.source", "source_size", "target", "copies")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most_copies: float = 2.0, seed: int = 0,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed table: ``docs`` with every row as often as :func:`copies` says. Rows without
    an id are left out."""
    taken = copies(docs, weights, share, most_copies, seed, id_col, text_col, source_col)
    key, times = unused(docs, "taken_id"), unused(docs, "taken_copies")
    taken = taken.where("copies > 0").select(F.col("id").alias(key), F.col("copies").alias(times)).distinct()
    many = docs.join(taken, docs[id_col] == F.col(key))
    return many.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)
