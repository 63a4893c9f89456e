"""Assigning documents to shards by jump consistent hashing.

A document's shard follows from its id and the number of shards alone: no table of shards is
kept, and when a shard is appended, only the rows that move into it change their place. Runs on
Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.llm.frames import rows_with_id, stored

# Parts in which each shard's rows are numbered, so that no task sorts a whole shard.
BLOCKS = 1024


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 to ``shards`` - 1) of an integer key.

    From shard b, the key's next jump lands at floor((b + 1) / u) with u uniform in (0, 1] and
    drawn from the key and b; its shard is the last landing below the number of shards. A jump
    always lands further on, so ``shards`` steps are enough.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 11) + 1) / F.lit(2.0**53)
        landing = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards)).cast("long")
        return F.when(at["next"] >= shards, at).otherwise(
            F.struct(at["next"].alias("shard"), landing.alias("next")))

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda at: at["shard"].cast("int"))


def assign_shards(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shards: int = 8) -> DataFrame:
    """Each document's place: ``id``, ``size`` (UTF-8 bytes of the text plus 1), ``text_crc32``,
    ``shard``, ``slot`` (its number within the shard, without gaps from 0) and ``grown_shard``
    (its shard if one more is appended).

    A null text has no bytes. Rows that repeat an id share a shard and have slots of their own.
    Rows without an id are left out; an empty table gives an empty result.
    """
    text = docs[text_col].cast("string")
    rows = rows_with_id(
        docs, id_col, size=(F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long"),
        text_crc32=F.crc32(F.coalesce(text, F.lit("")).cast("binary")))
    placed = stored(rows.select(
        "*", jump_shard(F.col("id"), shards).alias("shard"), jump_shard(F.col("id"), shards + 1).alias("grown_shard"),
        F.pmod(F.xxhash64("id"), F.lit(BLOCKS)).alias("block")), "placed")
    counts = placed.groupBy("shard", "block").agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "block", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("shard", "block").orderBy("id", "text_crc32", "size")
    numbered = placed.withColumn("place", F.row_number().over(within))
    return numbered.join(offsets, ["shard", "block"]).select(
        "id", "size", "text_crc32", "shard", (F.col("offset") + F.col("place") - 1).alias("slot"), "grown_shard")


def write_shards(docs: DataFrame, path: str, id_col: str = "doc_id", shards: int = 8,
                 max_file_rows: int = 1_000_000) -> None:
    """Writes ``docs`` as Parquet into one folder per shard (``shard=0`` and so on)."""
    placed = docs.where(docs[id_col].isNotNull()).withColumn("shard", jump_shard(docs[id_col].cast("long"), shards))
    placed.write.option("maxRecordsPerFile", max_file_rows).partitionBy("shard").parquet(path)
