"""The pitch-by-pitch log and per-game pitcher appearances."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.expr import r_round
from pitchlab.operators.numbering import number_rows

PITCHER = ["team", "Pitcher"]

# Log column and the feed measure it shows, in the log's order.
LOG_MEASURES = [
    ("velocity", "RelSpeed"),
    ("induced_vertical_break", "InducedVertBreak"),
    ("horizontal_break", "HorzBreak"),
    ("spin_rate", "SpinRate"),
    ("extension", "Extension"),
    ("release_height", "RelHeight"),
    ("release_side", "RelSide"),
    ("vertical_approach_angle", "VertApprAngle"),
]


def number_pitches(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    """Adds ``pitch_number``: position from 1 in file order within each group, over the
    rows given (filtered rows leave no gaps); it does not restart per game."""
    return number_rows(rows, by, "pitch_id", "pitch_number")


def pitch_numbering(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    return number_pitches(rows, by).select("pitch_id", *by, "pitch_number")


def pitch_log(rows: DataFrame, by: list[str] = PITCHER, digits: int | None = 1) -> DataFrame:
    """Every pitch, numbered, with its type and eight measures (rounded unless
    ``digits`` is None)."""
    numbered = number_pitches(rows, by)
    measures = [
        (r_round(src, digits) if digits is not None else F.col(src)).alias(name)
        for name, src in LOG_MEASURES
    ]
    return numbered.select("pitch_id", *by, "pitch_number", "pitch_type", *measures)


def pitcher_appearances(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    """One line per pitcher and tracked game: pitches, pitch-number and inning span and
    distinct batters.

    Distinct batters come from a first reduction to distinct (game, pitcher, batter)
    triples, so no group's batter set is gathered in one place.
    """
    keys = ["GameID", *by]
    line = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("pitches"),
        F.min("PitchNo").alias("first_pitch_no"),
        F.max("PitchNo").alias("last_pitch_no"),
        F.min("Inning").alias("first_inning"),
        F.max("Inning").alias("last_inning"),
    )
    batters = (
        rows.filter(F.col("BatterId").isNotNull())
        .groupBy(*keys, "BatterId").agg(F.lit(1).alias("_x"))
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("batters_faced"))
        .withColumn("_grp", F.struct(*keys))
        .drop(*keys)
    )
    joined = line.withColumn("_grp", F.struct(*keys)).join(batters, "_grp", "left")
    return joined.select(
        *keys, "pitches", "first_pitch_no", "last_pitch_no", "first_inning", "last_inning",
        F.coalesce(F.col("batters_faced"), F.lit(0)).cast("bigint").alias("batters_faced"),
    )
