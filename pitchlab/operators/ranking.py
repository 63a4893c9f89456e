"""Exact ranks over a whole league, without a task that sorts or holds all of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.session import written


def counts_below(rows: DataFrame, group: str, value: str, size: Column | None = None) -> DataFrame:
    """For each distinct ``value`` of each ``group``: ``below`` (rows of the group with a lower value)
    and ``rows`` (all rows of the group). Values and groups are not null. Where a row stands for
    several, ``size`` is the aggregate that counts them.

    Distinct values are counted, spread over tasks by ranges and summed up within each range. What
    lies in earlier ranges is a running total over one row per range and group.
    """
    counts = rows.groupBy(group, value).agg((F.count(F.lit(1)) if size is None else size).alias("n"))
    ranged = written(counts.repartitionByRange(group, value).withColumn("part", F.spark_partition_id()), "value-ranges")
    parts = ranged.groupBy(group, "part").agg(F.sum("n").alias("total"))
    earlier = Window.partitionBy(group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select(group, "part", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("before"),
                           F.sum("total").over(Window.partitionBy(group)).alias("rows"))
    within = Window.partitionBy(group, "part").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    placed = ranged.withColumn("inside", F.coalesce(F.sum("n").over(within), F.lit(0)))
    return placed.join(offsets, [group, "part"]).select(
        group, value, (F.col("before") + F.col("inside")).alias("below"), "rows")


def with_percentile(rows: DataFrame, group: str, value: str) -> DataFrame:
    """``rows`` with the size of their group (``rows``) and ``percentile``: the share of the group's
    other rows with a lower value, times 100; null for a single row."""
    ranks = counts_below(rows, group, value)
    percentile = F.when(F.col("rows") > 1, F.col("below") * F.lit(100.0) / (F.col("rows") - 1))
    return rows.join(ranks, [group, value]).withColumn("percentile", percentile).drop("below")


def medians(rows: DataFrame, group: str, value: str, size: Column | None = None) -> DataFrame:
    """The exact ``median`` of each ``group``: the middle value, or the mean of the two middle ones."""
    at = lambda place: F.max(F.when(F.col("below") <= F.floor(place), F.col(value)))
    return counts_below(rows, group, value, size).groupBy(group).agg(
        ((at((F.col("rows") - 1) / 2) + at(F.col("rows") / 2)) / 2).alias("median"))
