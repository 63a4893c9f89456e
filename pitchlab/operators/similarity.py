"""Which pitchers throw alike: nearest neighbours among arsenals.

An arsenal is a vector of what a pitcher throws: for each pitch type its share of the pitches, and
its velocity, movement and release against the league's. Every pitcher is compared with every other
one by matrix products of blocks of vectors, and a task returns only the nearest few of each.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.session import written

PITCHER = ["team", "Pitcher"]
TYPES = ("Fastball", "Cutter", "Slider", "Curveball", "Changeup", "Splitter", "Other")
MEASURES = ("RelSpeed", "InducedVertBreak", "HorzBreak", "RelHeight", "RelSide")
# How much a share counts against measures in units of their spread: an arsenal that swaps a
# fifth of its pitches for another type is as far off as one whose measures differ by one spread.
SHARE_WEIGHT = 5.0
BLOCK_ROWS = 2000
# Pitchers of a block whose distances to another block are held at a time.
ROWS_AT_ONCE = 200


def arsenal_vectors(rows: DataFrame) -> DataFrame:
    """One ``vector`` per team and pitcher. A measure is given in units of its spread among the
    league's pitchers of that type, and weighs with the type's share; types not thrown are zeros.
    Rows without a pitcher are left out."""
    by_type = rows.where(F.col("Pitcher").isNotNull()).groupBy(*PITCHER, "pitch_type").agg(
        F.count(F.lit(1)).alias("n"), *[F.avg(m).alias(m) for m in MEASURES])
    by_type = written(by_type, "arsenals")
    league = by_type.groupBy(F.col("pitch_type").alias("of")).agg(
        *[F.avg(m).alias(f"{m}_mean") for m in MEASURES], *[F.stddev_pop(m).alias(f"{m}_spread") for m in MEASURES])
    share = F.col("n") / F.sum("n").over(Window.partitionBy(*PITCHER))
    apart = [F.coalesce(F.try_divide(F.col(m) - F.col(f"{m}_mean"), F.col(f"{m}_spread")), F.lit(0.0)) for m in MEASURES]
    parts = by_type.join(league, F.col("pitch_type") == F.col("of")).withColumn("share", share).select(
        *PITCHER, "pitch_type", F.array(F.col("share") * SHARE_WEIGHT, *[F.sqrt("share") * a for a in apart]).alias("part"))
    none = F.array(*[F.lit(0.0)] * (1 + len(MEASURES)))
    of_type = [F.coalesce(F.first(F.when(F.col("pitch_type") == t, F.col("part")), ignorenulls=True), none) for t in TYPES]
    return parts.groupBy(*PITCHER).agg(F.concat(*of_type).alias("vector"))


def nearest_rows(a: np.ndarray, b: np.ndarray, own: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``a``, which ``count`` rows of ``b`` are nearest, and their distances. ``own``
    is the row of ``b`` that stands for the same pitcher (-1: none); its distance is infinite."""
    places, distances = [], []
    for at in range(0, len(a), ROWS_AT_ONCE):
        part, same = a[at:at + ROWS_AT_ONCE], own[at:at + ROWS_AT_ONCE]
        square = (part * part).sum(1)[:, None] + (b * b).sum(1) - 2 * part @ b.T
        distance = np.round(np.sqrt(np.maximum(square, 0)), 6)
        distance[np.flatnonzero(same >= 0), same[same >= 0]] = np.inf
        near = np.argsort(distance, 1, kind="stable")[:, :count].copy()
        places.append(near)
        distances.append(np.take_along_axis(distance, near, 1))
    return np.concatenate(places), np.concatenate(distances)


def similar_pitchers(rows: DataFrame, count: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``count`` pitchers most like each pitcher: ``rank`` from 1, ``similar_team``,
    ``similar_pitcher`` and ``distance``. Equal distances are ordered by team and name."""
    vectors = written(arsenal_vectors(rows), "arsenal-vectors")
    blocks = -(-vectors.count() // block_rows) or 1
    block = F.pmod(F.xxhash64(*PITCHER), F.lit(blocks))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)).cast("array<long>"))
    asked = vectors.select(*PITCHER, "vector", F.lit(True).alias("asked"), block.alias("one"), every.alias("other"))
    members = vectors.select(*PITCHER, "vector", F.lit(False).alias("asked"), every.alias("one"), block.alias("other"))

    def nearest(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(PITCHER, na_position="first")
        ask, member = group[group["asked"]], group[~group["asked"]]
        if not len(ask) or not len(member):
            return pd.DataFrame(columns=[*PITCHER, "similar_team", "similar_pitcher", "distance"])
        keys = [pd.MultiIndex.from_frame(x[PITCHER].astype(object).where(x[PITCHER].notna(), None)) for x in (ask, member)]
        own = keys[1].get_indexer(keys[0])
        near, distance = nearest_rows(np.stack(ask["vector"]), np.stack(member["vector"]), own, count)
        found = ask[PITCHER].loc[ask.index.repeat(near.shape[1])].reset_index(drop=True)
        similar = member[PITCHER].iloc[near.ravel()].reset_index(drop=True)
        found["similar_team"], found["similar_pitcher"] = similar["team"], similar["Pitcher"]
        found["distance"] = distance.ravel()
        return found[np.isfinite(found["distance"])]

    schema = "team string, Pitcher string, similar_team string, similar_pitcher string, distance double"
    found = asked.union(members).groupBy("one", "other").applyInPandas(nearest, schema)
    order = Window.partitionBy(*PITCHER).orderBy("distance", "similar_team", "similar_pitcher")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select(
        *PITCHER, "rank", "similar_team", "similar_pitcher", "distance")
