"""Looking past the box score: hits that batted balls deserve, batters before a game, and lines as they were known."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.expr import count_if, is_in
from pitchlab.functions.pitch import HIT_RESULTS, chase, in_zone, is_swing
from pitchlab.operators.feed import version_order

SIMILAR = 2  # mph and degrees
LINE = ["team", "Pitcher", "game_date"]


def is_hit() -> Column:
    return is_in("PlayResult", HIT_RESULTS)


def expected_hits_allowed(rows: DataFrame) -> DataFrame:
    """Hits per pitcher against those that equally struck balls usually become.

    A ball's chance is the share of hits among the league's balls within 2 mph and 2 degrees of it.
    Balls are counted on a grid of whole speeds and angles, and each cell adds its counts to the
    cells around it, so that no ball meets another.
    """
    balls = rows.where("PitchCall = 'InPlay' and ExitSpeed is not null and Angle is not null").select(
        "team", "Pitcher", F.rint("ExitSpeed").cast("int").alias("speed"), F.rint("Angle").cast("int").alias("angle"),
        is_hit().cast("int").alias("hit"))
    cells = balls.groupBy("speed", "angle").agg(F.count(F.lit(1)).alias("balls"), F.sum("hit").alias("hits"))
    around = lambda c: F.explode(F.sequence(F.col(c) - SIMILAR, F.col(c) + SIMILAR)).alias(c)
    chances = cells.select(around("speed"), "angle", "balls", "hits").select("speed", around("angle"), "balls", "hits").groupBy(
        "speed", "angle").agg((F.sum("hits") / F.sum("balls")).alias("chance"))
    allowed = balls.groupBy("team", "Pitcher", "speed", "angle").agg(F.count(F.lit(1)).alias("balls"), F.sum("hit").alias("hits"))
    return allowed.join(chances, ["speed", "angle"]).groupBy("team", "Pitcher").agg(
        F.sum("balls").alias("balls_in_play"), F.sum("hits").alias("hits"),
        F.sum(F.col("balls") * F.col("chance")).alias("expected_hits"))


def pregame_scouting(rows: DataFrame, games: DataFrame) -> DataFrame:
    """Before each game, what the batters of both teams did against each pitch type on earlier dates.

    Each batter's daily counts become running totals in one window, in which the team's scheduled
    dates stand as rows without pitches; only dates after the batter's first pitch are listed.
    """
    who = ["batting_team", "BatterId", "pitch_type"]
    swing = is_swing()
    counts = {"pitches": F.count(F.lit(1)), "swings": count_if(swing), "chases": count_if(chase(in_zone(), swing) == 1),
              "whiffs": count_if(F.col("PitchCall") == "StrikeSwinging"), "hits": count_if(is_hit())}
    daily = rows.where("BatterId is not null and BatterTeam is not null").groupBy(
        F.col("BatterTeam").alias("batting_team"), "BatterId", "pitch_type", "game_date").agg(
            F.max("Batter").alias("batter"), *[c.alias(name) for name, c in counts.items()])
    sides = games.select("game_pk", "game_date", F.explode(F.array_distinct(F.array("home_team", "away_team"))).alias(
        "batting_team")).where("batting_team is not null and game_date is not null")
    first = daily.groupBy(*who).agg(F.min("game_date").alias("first_date"))
    ahead = first.join(sides.select("batting_team", "game_date").distinct(), "batting_team").where("game_date > first_date")
    nothing = {name: F.lit(0).cast("long") for name in counts} | {"batter": F.lit(None).cast("string")}
    both = daily.withColumn("scheduled", F.lit(False)).unionByName(
        ahead.drop("first_date").withColumns(nothing).withColumn("scheduled", F.lit(True)))
    earlier = Window.partitionBy(*who).orderBy(F.unix_date("game_date")).rangeBetween(Window.unboundedPreceding, -1)
    totals = both.select(*who, "game_date", "scheduled", F.max("batter").over(earlier).alias("batter"),
                         *[F.sum(name).over(earlier).alias(name) for name in counts]).where("scheduled")
    return totals.join(sides, ["batting_team", "game_date"]).select("game_pk", *who, "batter", *counts)


def known_versions(feed: DataFrame) -> DataFrame:
    """For each day on which a pitch's current copy changed, that copy with ``known_on`` (the UTC day)
    and ``known_until`` (the day of the next one, null if none). Rows without a landing time are
    never known."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("ingested_at") / 86400).cast("int"))
    columns = [F.col(c) for c in feed.columns if c != "PitchUID"]
    best = F.max(F.struct(F.struct(*version_order()).alias("order"), F.struct(*columns).alias("copy"))).alias("best")
    daily = feed.where("ingested_at is not null").groupBy("PitchUID", day.alias("known_on")).agg(best)
    later = Window.partitionBy("PitchUID").orderBy("known_on")
    return daily.select("PitchUID", "known_on", F.lead("known_on").over(later).alias("known_until"), "best.copy.*")


def stat_line_revisions(versions: DataFrame) -> DataFrame:
    """Each pitcher's game lines as they stood after every day that changed them, numbered from 0.

    ``versions`` are typed and dated copies from :func:`known_versions`. A copy adds its counts to
    its line on the day it is known and takes them back on the day another replaces it, so that
    a line's history is a running total over its changes instead of one report per day.
    """
    one = lambda cond: F.coalesce(cond.cast("int"), F.lit(0))
    runs = F.coalesce(F.when(F.col("PlayResult") != "Error", F.col("RunsScored")), F.lit(0))
    counts = {"pitches": F.lit(1), "strikeouts": one(F.col("KorBB") == "Strikeout"), "walks": one(F.col("KorBB") == "Walk"),
              "hits": one(is_hit()), "earned_runs": runs}
    change = lambda day, sign: F.struct(F.col(day).alias("known_on"), F.lit(sign).alias("sign"))
    changes = versions.select(*LINE, *[c.alias(name) for name, c in counts.items()], F.explode(
        F.array(change("known_on", 1), change("known_until", -1))).alias("change")).where("change.known_on is not null")
    daily = changes.groupBy(*LINE, F.col("change.known_on").alias("known_on")).agg(
        *[F.sum(F.col(name) * F.col("change.sign")).alias(name) for name in counts])
    changed = daily.where(" or ".join(f"{name} <> 0" for name in counts))
    days = Window.partitionBy(*LINE).orderBy("known_on")
    return changed.select(*LINE, "known_on", (F.row_number().over(days) - 1).alias("revision"),
                          *[F.sum(name).over(days).alias(name) for name in counts])
