"""Cleaning and recoding of raw feed rows into the shared input of every report.

``prepare_pitches`` maps the pitcher's team code to its display name, drops pitches the
tracker could not classify, folds Four-Seam and Sinker into one Fastball type, parses the
game date and turns NaN and infinite measures into null. ``report_rows`` keeps the prepared
rows that have a game date; every report groups those rows by team and pitcher.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.expr import finite
from pitchlab.functions.pitch import game_date, is_typed, pitch_type
from pitchlab.sources.tables import DOUBLE_COLUMNS, FEED_NAMES


# Prepared columns, in order: feed columns without the raw Date and AutoPitchType.
PREPARED_FEED_COLUMNS = [c for c in FEED_NAMES if c not in ("pitch_id", "Date", "AutoPitchType")]


def team_lookup(teams: DataFrame) -> DataFrame:
    """One row per team code with its display name, ready to be joined.

    Codes are unique in the store; grouping keeps a join from ever multiplying rows even
    so. Spark broadcasts the lookup while it is below the session's broadcast threshold.
    """
    return teams.groupBy("team_code").agg(F.min("team_name").alias("team_name"))


def _join_name(df: DataFrame, lookup: DataFrame, code_col: str, alias: str) -> DataFrame:
    named = lookup.select(
        F.col("team_code").alias(f"_{alias}_code"), F.col("team_name").alias(f"_{alias}_name")
    )
    return df.join(named, df[code_col] == named[f"_{alias}_code"], "left").drop(f"_{alias}_code")


def with_team(df: DataFrame, lookup: DataFrame, code_col: str = "PitcherTeam",
              out: str = "team") -> DataFrame:
    """Adds the team's display name; an unknown code passes through unchanged."""
    joined = _join_name(df, lookup, code_col, out)
    return joined.withColumn(out, F.coalesce(F.col(f"_{out}_name"), F.col(code_col))).drop(
        f"_{out}_name"
    )


def with_opponent(df: DataFrame, lookup: DataFrame, code_col: str = "BatterTeam",
                  out: str = "opponent") -> DataFrame:
    """Adds the opposing team's display name; an unknown code gives null."""
    joined = _join_name(df, lookup, code_col, out)
    return joined.withColumnRenamed(f"_{out}_name", out)


def drop_untyped(df: DataFrame) -> DataFrame:
    """Drops pitches whose tracker type is null or the empty string."""
    return df.filter(is_typed("AutoPitchType"))


def finite_measures(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turns NaN and infinite values of the double measures into null."""
    cols = [c for c in (columns or DOUBLE_COLUMNS) if c in df.columns]
    return df.withColumns({c: finite(c) for c in cols})


def prepare_pitches(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Typed pitches with team name, merged pitch type and parsed game date.

    One row per feed row whose AutoPitchType is neither null nor empty; repeated
    deliveries stay separate rows.
    """
    lookup = team_lookup(teams)
    typed = drop_untyped(feed)
    named = with_team(typed, lookup)
    out: list[Column] = [
        F.col("pitch_id"),
        F.col("team"),
        pitch_type("AutoPitchType").alias("pitch_type"),
        game_date("Date").alias("game_date"),
    ]
    out += [finite(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in PREPARED_FEED_COLUMNS]
    return named.select(*out)


def report_rows(feed: DataFrame, teams: DataFrame) -> DataFrame:
    """Prepared pitches with a readable game date: the rows every report works on."""
    return prepare_pitches(feed, teams).filter(F.col("game_date").isNotNull())


def with_opponent_names(rows: DataFrame, teams: DataFrame) -> DataFrame:
    return with_opponent(rows, team_lookup(teams))
