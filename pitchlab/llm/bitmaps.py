"""Bitmaps over hashed keys, small enough to be sent to every task.

They tell which rows may have a key of some set and which surely have none, so that only the
former need a join or an aggregate. A bitmap is a table (part, marks) of 4,096 bytes a part; with
2^bits slots it has at most 2^bits / 32,768 parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def slot_of(key: Column, bits: int) -> Column:
    """The slot of ``key`` among 2^bits."""
    return F.pmod(F.xxhash64(key), F.lit(1 << bits))


def bitmap(slots: DataFrame) -> DataFrame:
    """The bitmap that marks every ``slot`` of ``slots``."""
    return slots.groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("marks"))


def is_marked(slot: Column, marks: Column) -> Column:
    """Whether ``marks``, the part of a bitmap that ``slot`` falls in, marks it."""
    at = F.bitmap_bit_position(slot)
    byte = F.conv(F.hex(F.substring(marks, (at / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.getbit(byte.cast("int"), (at % 8).cast("int")) == 1
