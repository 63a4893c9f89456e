"""Numbering rows within groups without putting a whole group into one task.

A plain ``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group to one
task, and one pitcher may throw a large share of a league's pitches. Here the order column is
cut into fixed-width blocks: rows are counted per (group, block), a running total over the
few block counts of each group gives every block its offset, and rows are numbered inside
their (group, block) only. No task holds more than one block of one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Width of a block of the order column, as a power of two: 2^20 consecutive ids.
BLOCK_BITS = 20


def number_rows(df: DataFrame, keys: list[str], order_col: str = "pitch_id",
                out: str = "row_number", block_bits: int = BLOCK_BITS) -> DataFrame:
    """Adds ``out``: the row's position from 1 within its group of ``keys``, ascending by
    the unique integer ``order_col``. Null keys form their own groups."""
    group = F.struct(*[F.col(k) for k in keys])
    blocked = df.withColumns({"_grp": group, "_blk": F.shiftright(F.col(order_col), block_bits)})
    counts = blocked.groupBy("_grp", "_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("_grp").orderBy("_blk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_grp", "_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    within = Window.partitionBy("_grp", "_blk").orderBy(order_col)
    return (
        blocked.join(offsets, ["_grp", "_blk"])
        .withColumn(out, (F.row_number().over(within) + F.col("_off")).cast("int"))
        .drop("_grp", "_blk", "_off")
    )
