"""Small DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.bitmaps import bitmap, is_marked, slot_of
from pitchlab.session import work_dir

# The sizes of a bitmap of ids, as powers of two: from 4 kB to 16 MB.
LEAST_BITS, MOST_BITS = 15, 27


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder of the shared checkpoint directory and read back.

    Later steps then read the files instead of computing ``df`` again, also after an executor
    is lost, and both sides of a join on the result can be split where a key is skewed.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until ``df`` has no such column."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def rows_with_id(df: DataFrame, id_col: str, **columns: str | Column) -> DataFrame:
    """The rows that have an id, as ``id`` (long) and the given columns only, so that other
    columns of ``df`` never clash with those of an operator."""
    picked = [(df[c] if isinstance(c, str) else c).alias(k) for k, c in columns.items()]
    return df.where(df[id_col].isNotNull()).select(df[id_col].cast("long").alias("id"), *picked)


def rows_by_id(df: DataFrame, id_col: str, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``df`` in two parts: rows whose id is surely not in ``ids`` (one column; stored), and all others.

    A bitmap with 8 to 16 slots for each of ``ids`` tells them apart within the tasks that read
    ``df``, so about a tenth at most of the rows with other ids are among the others. Beyond
    ``MOST_BITS`` there are more of them.
    """
    bits = min(max((8 * ids.count()).bit_length(), LEAST_BITS), MOST_BITS)
    marks = F.broadcast(bitmap(ids.select(slot_of(F.col(ids.columns[0]), bits).alias("slot"))))
    slot = slot_of(df[id_col].cast(ids.dtypes[0][1]), bits)
    found = (F.bitmap_bucket_number(slot) == marks["part"]) & is_marked(slot, marks["marks"])
    return df.join(marks, found, "left_anti"), df.join(marks, found, "left_semi")


def without_rows(df: DataFrame, id_col: str, key: Column, dropped: DataFrame) -> DataFrame:
    """``df`` without the rows whose id and ``key`` are together in ``dropped`` (id, key).

    Only rows that may be dropped are joined with these. If they are too many to be sent to every
    task, Spark then shuffles about as many rows of ``df`` as there are to drop, not all of them.
    """
    names = unused(df, "dropped_id"), unused(df, "dropped_key")
    gone = stored(dropped.toDF(*names), "dropped-rows")
    others, doubtful = rows_by_id(df, id_col, gone.select(names[0]))
    return others.union(doubtful.join(
        gone, (df[id_col] == gone[names[0]]) & (key == gone[names[1]]), "left_anti"))


def chosen_rows(df: DataFrame, id_col: str, key: Column, rows: DataFrame) -> DataFrame:
    """``df`` without the rows that ``rows`` (id, key, kept; one for each row of ``df`` that is
    judged) doesn't keep, and with one of those that are kept and have the same id and key."""
    counted = rows.groupBy("id", "key", "kept").agg(F.count(F.lit(1)).alias("rows"))
    changed = stored(counted.where("not kept or rows > 1"), "judged-rows")
    left = without_rows(df, id_col, key, changed.select("id", "key"))
    repeated = changed.where("kept").select("id", "key")
    if repeated.isEmpty():
        return left
    names = unused(df, "repeated_id"), unused(df, "repeated_key")
    again = repeated.toDF(*names)
    _, doubtful = rows_by_id(df, id_col, again.select(names[0]))
    once = doubtful.join(again, (df[id_col] == again[names[0]]) & (key == again[names[1]])).dropDuplicates(list(names))
    return left.union(once.select(*df.columns))
