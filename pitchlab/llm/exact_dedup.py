"""Exact duplicates of whole texts by progressive refinement.

Most texts are shown to be unique without hashing them in full: first those whose length no other
text has, then those whose length and opening no other text has. Only the rest are hashed over
their whole content and grouped by that hash. What one step tells the next is a bitmap of fixed
size, so it can be sent to every task, and the texts themselves are never shuffled. Everything
runs on Spark's own functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.llm.bitmaps import bitmap, is_marked, slot_of
from pitchlab.llm.frames import chosen_rows, rows_with_id, stored

PREFIX_CHARS = 256
# Bits of the bitmap that marks shared keys, as a power of two: 2^24 bits are 2 MB.
BITMAP_BITS = 24


def _shared(keys: DataFrame, bits: int) -> DataFrame:
    """The bitmap that marks which slots hold the ``key`` of more than one row."""
    return bitmap(keys.select(slot_of(F.col("key"), bits).alias("slot")).groupBy("slot").count().where("count > 1"))


def _with_shared(rows: DataFrame, key: Column, marks: DataFrame, bits: int) -> DataFrame:
    """Adds ``shared``: false if no other row has this key, as far as the marks can tell."""
    slot = slot_of(key, bits)
    return rows.join(F.broadcast(marks), F.bitmap_bucket_number(slot) == F.col("part"), "left").select(
        *rows.columns, F.coalesce(is_marked(slot, F.col("marks")), F.lit(False)).alias("shared"))


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 every_row: bool = False, prefix_chars: int = PREFIX_CHARS,
                 bitmap_bits: int = BITMAP_BITS) -> DataFrame:
    """``id``, ``shared`` and ``sha256`` (lower-case hex of the UTF-8 text) of every row with an id.

    Where length or opening already shows that no other row has the text, ``shared`` is false and
    the digest null; with ``every_row`` those digests are computed as well, for the reader alone.
    """
    text = F.coalesce(docs[text_col].cast("string"), F.lit(""))
    rows = rows_with_id(docs, id_col, text=text)
    length = F.octet_length("text")
    opening = F.struct(length, F.substring("text", 1, prefix_chars))
    by_length = _with_shared(rows, length, _shared(rows.select(length.alias("key")), bitmap_bits), bitmap_bits)
    same_length = by_length.where("shared").drop("shared")
    by_opening = _with_shared(rows, opening, _shared(same_length.select(opening.alias("key")), bitmap_bits),
                              bitmap_bits)
    digest = F.sha2("text", 256)
    return by_opening.select("id", "shared", (digest if every_row else F.when(F.col("shared"), digest)).alias("sha256"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     every_row: bool = False) -> DataFrame:
    """One row per row with an id: ``id``, ``keep_id`` (the largest id with the same text),
    ``group_size`` and ``sha256`` (see :func:`text_digests`).

    Texts are equal when identical; a null text equals an empty one. Repeated rows count each
    time. Rows without an id are left out; an empty table gives an empty result.
    """
    digests = stored(text_digests(docs, id_col, text_col, every_row), "digests")
    hashed = digests.where("shared")
    groups = stored(
        hashed.groupBy("sha256").agg(F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1"), "equal-texts")
    one = F.lit(1).cast("long")
    return hashed.join(groups, "sha256", "left").select(
        "id", F.coalesce("keep_id", "id").alias("keep_id"), F.coalesce("group_size", one).alias("group_size"),
        "sha256",
    ).union(digests.where("not shared").select("id", "id", one, "sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts: the one with the largest id.
    Rows that repeat an id are judged by their own texts. Rows without an id stay."""
    groups = duplicate_groups(docs, id_col, text_col).where("group_size > 1")
    digest = F.unhex(F.sha2(F.coalesce(docs[text_col].cast("string"), F.lit("")), 256))
    return chosen_rows(docs, id_col, digest, groups.select(
        "id", F.unhex("sha256").alias("key"), (F.col("id") == F.col("keep_id")).alias("kept")))
