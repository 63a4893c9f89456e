"""Who threw each pitch, and how much each pitcher has thrown lately.

The feed gives a roster id with most pitches; where it is missing, the name and team may still tell
it. Names come in several spellings, so an identified pitcher gets the roster's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.expr import col
from pitchlab.functions.pitch import game_date
from pitchlab.operators.feed import latest_versions

WEEK_DAYS = 7


def folded(text: str | Column) -> Column:
    """Text without regard to letter case and spaces around it; accents still count."""
    return F.lower(F.upper(F.trim(col(text))))


def with_identity(feed: DataFrame, pitchers: DataFrame) -> DataFrame:
    """``feed`` with ``pitcher_id``, ``pitcher_name`` and ``id_source``.

    The id is the feed's own, or else that of the roster entries with the same name and team if
    they all have one id. The name is the roster's latest for that id, or else as written.
    """
    by_name = pitchers.groupBy(folded("pitcher_name").alias("_name"), folded("team_code").alias("_team")).agg(
        F.min("pitcher_id").alias("_roster_id"), F.max("pitcher_id").alias("_other_id")
    ).where("_roster_id = _other_id").drop("_other_id")
    names = pitchers.groupBy(F.col("pitcher_id").alias("_id")).agg(
        F.max_by("pitcher_name", F.struct("roster_from", "pitcher_name")).alias("_roster_name"))
    found = feed.join(by_name, (folded("Pitcher") == F.col("_name")) & (folded("PitcherTeam") == F.col("_team")), "left")
    found = found.withColumns({
        "id_source": F.when(F.col("PitcherId").isNotNull(), "feed").when(F.col("_roster_id").isNotNull(), "roster")
        .otherwise("none"),
        "pitcher_id": F.coalesce("PitcherId", "_roster_id")})
    return found.join(names, F.col("pitcher_id") == F.col("_id"), "left").withColumn(
        "pitcher_name", F.coalesce("_roster_name", "Pitcher")).drop("_name", "_team", "_roster_id", "_id", "_roster_name")


def pitcher_identity(feed: DataFrame, pitchers: DataFrame) -> DataFrame:
    return with_identity(feed.select("pitch_id", "PitcherId", "Pitcher", "PitcherTeam"), pitchers).select(
        "pitch_id", "pitcher_id", "pitcher_name", "id_source")


def pitcher_workload(feed: DataFrame, games: DataFrame, pitchers: DataFrame) -> DataFrame:
    """Per pitcher and calendar date: pitches, full days of rest before it, and the pitches and
    dates of the seven days that end with it.

    Each pitch counts once, whatever its deliveries. The date is that of the schedule, or else the
    feed's; pitches without an identified pitcher or a date are left out. The windows run over
    one row per pitcher and date.
    """
    current = latest_versions(feed.select("PitchUID", "pitch_id", "source_file", "ingested_at", "GameID", "Date",
                                          "PitcherId", "Pitcher", "PitcherTeam"))
    schedule = games.groupBy("GameID").agg(F.min("game_date").alias("scheduled"))
    dated = with_identity(current, pitchers).join(schedule, "GameID", "left").withColumn(
        "game_date", F.coalesce("scheduled", game_date("Date")))
    daily = dated.where("pitcher_id is not null and game_date is not null").groupBy("pitcher_id", "game_date").agg(
        F.count(F.lit(1)).alias("pitches"))
    dates = Window.partitionBy("pitcher_id").orderBy("game_date")
    week = Window.partitionBy("pitcher_id").orderBy(F.unix_date("game_date")).rangeBetween(1 - WEEK_DAYS, 0)
    return daily.select(
        "pitcher_id", "game_date", "pitches",
        (F.datediff("game_date", F.lag("game_date").over(dates)) - 1).alias("rest_days"),
        F.sum("pitches").over(week).alias("pitches_7d"), F.count(F.lit(1)).over(week).alias("dates_7d"))
