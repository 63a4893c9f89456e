"""Pitching lines: season and per-game counting stats, innings, earned runs and rates.

Measures are defined once, as named aggregate expressions, and assembled into the season
line, the game line and their repaired variants. Season and game lines deliberately keep
their different formulas (plate appearances, outs and two "percentages" that are fractions
on the game line), because that is how the dashboard defines them; the ``*_corrected``
functions apply one consistent definition instead.

Each line is one ``groupBy().agg()`` followed by a projection for the rates, so every
measure is computed in a single pass with map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.expr import (
    count_if,
    exact_mean,
    is_in,
    not_in,
    r_round,
    rate,
    ratio,
    strict_count,
    strict_sum,
    z,
    zsum,
)
from pitchlab.functions.pitch import (
    BALL_IN_PLAY_TYPES,
    FASTBALL,
    HIT_RESULTS,
    chase,
    in_zone,
    is_strike,
    is_swing,
    zone_swing,
)

PITCHER = ["team", "Pitcher"]
GAME = ["team", "Pitcher", "game_date", "opponent"]



def call() -> Column:
    return F.col("PitchCall")


def korbb() -> Column:
    return F.col("KorBB")


def result() -> Column:
    return F.col("PlayResult")


def outs_on_play() -> Column:
    return F.col("OutsOnPlay")


def hit_kind() -> Column:
    return F.col("TaggedHitType")


def with_flags(rows: DataFrame) -> DataFrame:
    """Adds the per-pitch zone, swing, strike, chase and zone-swing flags."""
    zone = in_zone()
    swing = is_swing()
    return rows.withColumns(
        {
            "in_zone": zone,
            "is_swing": swing,
            "is_strike": is_strike(),
            "chase": chase(zone, swing),
            "zone_swing": zone_swing(zone, swing),
        }
    )


def pitch_flags(rows: DataFrame) -> DataFrame:
    return with_flags(rows).select("pitch_id", "in_zone", "is_swing", "is_strike", "chase",
                                   "zone_swing")


# --- measure definitions -------------------------------------------------------------

def pitches() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def season_pa() -> Column:
    # The season line looks for hit batters in KorBB under this spelling, which the feed
    # never uses, so hit batters do not count as plate appearances here.
    return count_if(is_in(call(), ["InPlay"]) | is_in(korbb(), ["Strikeout", "Walk", "HitbyPitch"]))


def season_ab() -> Column:
    return count_if(
        (is_in(call(), ["InPlay"]) | is_in(korbb(), ["Strikeout"]))
        & not_in(korbb(), ["Walk", "HitbyPitch"])
        & not_in(result(), ["Sacrifice"])
    )


def game_pa() -> Column:
    return count_if(is_in(call(), ["InPlay", "HitByPitch"]) | is_in(korbb(), ["Strikeout", "Walk"]))


def game_ab() -> Column:
    return count_if(
        (is_in(call(), ["InPlay"]) | is_in(korbb(), ["Strikeout"]))
        & not_in(call(), ["HitByPitch"])
        & not_in(korbb(), ["Walk"])
        & not_in(result(), ["Sacrifice"])
    )


def season_outs() -> Column:
    """Rows with one out on the play or a strikeout; null if any row's test is null."""
    return strict_count((outs_on_play() == 1) | (korbb() == "Strikeout"))


def game_outs() -> Column:
    """As :func:`season_outs`, but a double play also records an out."""
    return strict_count((outs_on_play() == 1) | (outs_on_play() == 2) | (korbb() == "Strikeout"))


def corrected_outs() -> Column:
    """Every out recorded on the play plus strikeouts."""
    return (zsum(outs_on_play()) + count_if(korbb() == "Strikeout")).cast("bigint")


def earned_runs() -> Column:
    """Runs on plays with a known result other than an error; 0 when none."""
    return zsum(F.when(result() != "Error", F.col("RunsScored")))


def hits() -> Column:
    return count_if(is_in(result(), HIT_RESULTS))


def counting_measures() -> dict[str, Column]:
    """Counting measures shared by the season and game lines (strict where the line is)."""
    return {
        "hits": hits(),
        "singles": strict_count(result() == "Single"),
        "doubles": strict_count(result() == "Double"),
        "triples": strict_count(result() == "Triple"),
        "home_runs": strict_count(result() == "HomeRun"),
        "strikeouts": strict_count(korbb() == "Strikeout"),
        "walks": strict_count(korbb() == "Walk"),
        "hit_by_pitch": strict_count(call() == "HitByPitch"),
        "strikes": count_if(is_strike()),
        "whiffs": strict_count(call() == "StrikeSwinging"),
        "swings": count_if(is_swing()),
        "ground_balls": strict_count(hit_kind() == "GroundBall"),
        "fly_balls": strict_count(hit_kind() == "FlyBall"),
        "balls_in_play": count_if(is_in(hit_kind(), BALL_IN_PLAY_TYPES)),
    }


def zone_measures() -> dict[str, Column]:
    zone = in_zone()
    swing = is_swing()
    return {
        "in_zone_count": strict_count(zone),
        "chases": strict_sum(chase(zone, swing)),
        "zone_swings": zsum(zone_swing(zone, swing)),
    }


def ip(outs: Column) -> Column:
    return r_round(ratio(outs, F.lit(3)), 2)


def era(runs: Column, outs: Column) -> Column:
    return r_round(F.try_divide(runs.cast("double"), outs.cast("double") / F.lit(3.0)) * F.lit(9.0), 2)


def _check_rules(rules: str) -> None:
    if rules not in ("dashboard", "corrected"):
        raise ValueError(f"rules must be 'dashboard' or 'corrected', not {rules!r}")


def present(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows ordered by the grouping keys, nulls last, for showing a small result.

    Sorting is left to presentation: the reports themselves stay unordered so Spark never
    sorts a large result it is only going to write.
    """
    return df.orderBy(*[F.asc_nulls_last(k) for k in keys])


def _select(df: DataFrame, keys: list[str], cols: list[str | Column]) -> DataFrame:
    return df.select(*keys, *cols)


# --- season line -----------------------------------------------------------------------

SEASON_COUNTING = ["pitches", "pa", "ab", "hits", "singles", "doubles", "triples", "home_runs",
                   "strikeouts", "walks", "hit_by_pitch", "strikes", "whiffs", "swings",
                   "ground_balls", "fly_balls", "balls_in_play"]


def _season_aggregate(rows: DataFrame, by: list[str], more: dict[str, Column] | None = None) -> DataFrame:
    measures = {
        "pitches": pitches(),
        "pa": season_pa(),
        "ab": season_ab(),
        "outs": season_outs(),
        "earned_runs": earned_runs(),
        **counting_measures(),
        **zone_measures(),
        "first_pitches": count_if(F.col("PitchofPA") == 1),
        "first_pitch_strikes": count_if((F.col("PitchofPA") == 1) & is_strike()),
        **(more or {}),
    }
    return rows.groupBy(*by).agg(*[c.alias(n) for n, c in measures.items()])


def season_rate_columns() -> dict[str, Column]:
    c = F.col
    return {
        "swing_pct": rate(c("swings"), c("pitches"), 100, 1),
        "whiff_pct": rate(z("whiffs"), c("swings"), 100, 1),
        "strike_pct": rate(c("strikes"), c("pitches"), 100, 2),
        "strikeout_pct": rate(z("strikeouts"), c("pa"), 100, 1),
        "walk_pct": rate(z("walks"), c("ab"), 100, 1),
        "ground_ball_pct": rate(z("ground_balls"), c("balls_in_play"), 100, 1),
        "fly_ball_pct": rate(z("fly_balls"), c("balls_in_play"), 100, 1),
    }


def zone_rate_columns() -> dict[str, Column]:
    c = F.col
    return {
        "zone_pct": rate(z("in_zone_count"), c("pitches"), 100, 1),
        "chase_pct": rate(z("chases"), c("swings"), 100, 1),
        "zone_swing_pct": rate(c("zone_swings"), z("in_zone_count"), 100, 1),
    }


def season_counting_stats(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    return _select(_season_aggregate(rows, by), by, SEASON_COUNTING)


def season_rates(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    agg = _season_aggregate(rows, by)
    return _select(agg, by, [v.alias(k) for k, v in season_rate_columns().items()])


def season_zone_stats(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    agg = _season_aggregate(rows, by)
    return _select(agg, by, ["in_zone_count", "chases", "zone_swings",
                             *[v.alias(k) for k, v in zone_rate_columns().items()]])


def innings_and_era(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    agg = rows.groupBy(*by).agg(season_outs().alias("outs"), earned_runs().alias("earned_runs"))
    return agg.select(*by, "outs", ip(F.col("outs")).alias("ip"), "earned_runs",
                      era(F.col("earned_runs"), F.col("outs")).alias("era"))


def first_pitch_stats(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    first = F.col("PitchofPA") == 1
    agg = rows.groupBy(*by).agg(
        count_if(first).alias("first_pitches"),
        count_if(first & is_strike()).alias("first_pitch_strikes"),
    )
    return agg.withColumn(
        "first_pitch_strike_pct",
        rate(F.col("first_pitch_strikes"), F.col("first_pitches"), 100, 1),
    )


def earned_runs_by(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    return rows.groupBy(*by).agg(earned_runs().alias("earned_runs"))


def season_stats(rows: DataFrame, by: list[str] = PITCHER, rules: str = "dashboard") -> DataFrame:
    """The full season line: counting stats, innings, runs, rates, zone and first pitches.

    ``rules="corrected"`` returns the repaired line of :func:`season_stats_corrected`.
    """
    if rules == "corrected":
        return season_stats_corrected(rows, by)
    _check_rules(rules)
    agg = _season_aggregate(rows, by)
    c = F.col
    return agg.select(
        *by, "pitches", "pa", "ab", ip(c("outs")).alias("ip"), "earned_runs",
        era(c("earned_runs"), c("outs")).alias("era"),
        *SEASON_COUNTING[3:], "in_zone_count", "chases", "zone_swings",
        *[v.alias(k) for k, v in season_rate_columns().items()],
        *[v.alias(k) for k, v in zone_rate_columns().items()],
        "first_pitch_strikes",
        rate(c("first_pitch_strikes"), c("first_pitches"), 100, 1).alias("first_pitch_strike_pct"),
    )


# --- game line -------------------------------------------------------------------------

def _game_aggregate(rows: DataFrame, by: list[str]) -> DataFrame:
    first = F.col("PitchofPA") == 1
    measures = {
        "pitches": pitches(),
        "pa": game_pa(),
        "ab": game_ab(),
        "outs": game_outs(),
        "season_outs": season_outs(),
        "earned_runs": earned_runs(),
        **counting_measures(),
        **zone_measures(),
        "first_pitches": strict_count(first),
        "first_pitch_strikes": strict_count(first & is_strike()),
    }
    return rows.groupBy(*by).agg(*[c.alias(n) for n, c in measures.items()])


def game_rate_columns() -> dict[str, Column]:
    c = F.col
    return {
        # The game line shows these two as fractions, not percentages.
        "swing_pct": rate(c("swings"), c("pitches"), 1, 1),
        "whiff_pct": rate(z("whiffs"), c("swings"), 100, 1),
        "strike_pct": rate(c("strikes"), c("pitches"), 1, 2),
        "strikeout_pct": rate(z("strikeouts"), c("pa"), 100, 1),
        "walk_pct": rate(z("walks"), c("ab"), 100, 1),
    }


def game_line(rows: DataFrame, by: list[str] = GAME) -> DataFrame:
    agg = _game_aggregate(rows, by)
    c = F.col
    return agg.select(
        *by, "pitches", "pa", "ab", "outs", ip(c("outs")).alias("ip"), "earned_runs",
        era(c("earned_runs"), c("season_outs")).alias("era"), "hits", "strikeouts", "walks",
    )


def game_rates(rows: DataFrame, by: list[str] = GAME) -> DataFrame:
    agg = _game_aggregate(rows, by)
    c = F.col
    return agg.select(
        *by, *[v.alias(k) for k, v in game_rate_columns().items()],
        "first_pitches", "first_pitch_strikes",
        rate(c("first_pitch_strikes"), c("first_pitches"), 100, 1).alias("first_pitch_strike_pct"),
    )


def game_stats(rows: DataFrame, by: list[str] = GAME, rules: str = "dashboard") -> DataFrame:
    """The full per-game line with the game formulas (36 measures).

    ``rules="corrected"`` returns the repaired line of :func:`game_stats_corrected`.
    """
    if rules == "corrected":
        return game_stats_corrected(rows, by)
    _check_rules(rules)
    agg = _game_aggregate(rows, by)
    c = F.col
    rates = game_rate_columns()
    return agg.select(
        *by, "pitches", "pa", "ab", ip(c("outs")).alias("ip"), "earned_runs",
        era(c("earned_runs"), c("season_outs")).alias("era"),
        *SEASON_COUNTING[3:], "in_zone_count", "chases", "zone_swings",
        *[v.alias(k) for k, v in rates.items()],
        rate(z("ground_balls"), c("balls_in_play"), 100, 1).alias("ground_ball_pct"),
        rate(z("fly_balls"), c("balls_in_play"), 100, 1).alias("fly_ball_pct"),
        *[v.alias(k) for k, v in zone_rate_columns().items()],
        "first_pitch_strikes", "first_pitches",
        rate(c("first_pitch_strikes"), c("first_pitches"), 100, 1).alias("first_pitch_strike_pct"),
    )


def game_stats_by_game_id(rows: DataFrame, games: DataFrame,
                          by: list[str] = PITCHER) -> DataFrame:
    """Game lines keyed by the tracked game id, with the scheduled date when known."""
    keys = [*by, "GameID"]
    agg = _game_aggregate(rows, keys)
    c = F.col
    line = agg.select(
        *keys, "pitches", "pa", "ab", "outs", ip(c("outs")).alias("ip"), "earned_runs", "hits"
    )
    schedule = games.groupBy("GameID").agg(F.min("game_date").alias("scheduled_date"))
    out = line.join(schedule, "GameID", "left")
    return out.select(*keys, "scheduled_date", "pitches", "pa", "ab", "outs", "ip",
                      "earned_runs", "hits")


# --- repaired definitions ----------------------------------------------------------------

def _corrected_aggregate(rows: DataFrame, by: list[str]) -> DataFrame:
    zone = in_zone()
    swing = is_swing()
    return rows.groupBy(*by).agg(
        pitches().alias("pitches"),
        game_pa().alias("pa"),
        game_ab().alias("ab"),
        corrected_outs().alias("outs"),
        earned_runs().alias("earned_runs"),
        count_if(swing).alias("swings"),
        count_if(is_strike()).alias("strikes"),
        strict_count(korbb() == "Walk").alias("walks"),
        count_if(zone.isNotNull()).alias("located"),
        count_if(zone).alias("located_in"),
        count_if(~zone).alias("located_out"),
        count_if(swing & ~zone).alias("located_chases"),
        count_if(swing & zone).alias("located_zone_swings"),
    )


def _corrected_select(agg: DataFrame, by: list[str]) -> DataFrame:
    c = F.col
    return agg.select(
        *by, "pa", "ab", "outs", ip(c("outs")).alias("ip"),
        era(c("earned_runs"), c("outs")).alias("era"),
        rate(c("swings"), c("pitches"), 100, 1).alias("swing_pct"),
        rate(c("strikes"), c("pitches"), 100, 2).alias("strike_pct"),
        rate(z("walks"), c("pa"), 100, 1).alias("walk_pct"),
        rate(c("located_in"), c("located"), 100, 1).alias("zone_pct"),
        rate(c("located_chases"), c("located_out"), 100, 1).alias("chase_pct"),
        rate(c("located_zone_swings"), c("located_in"), 100, 1).alias("zone_swing_pct"),
    )


def season_stats_corrected(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    return _corrected_select(_corrected_aggregate(rows, by), by)


def game_stats_corrected(rows: DataFrame, by: list[str] = GAME) -> DataFrame:
    return _corrected_select(_corrected_aggregate(rows, by), by)


def league_measures(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    """The measures by which pitchers are ranked in the league, one row per group and ``measure``
    that has a ``value``: those of the season line, with walks, chases and runs by the corrected
    definitions, and the fastball's velocity and spin."""
    zone, swing, fastball = in_zone(), is_swing(), F.col("pitch_type") == FASTBALL
    agg = _season_aggregate(rows, by, {
        "all_pa": game_pa(),
        "all_outs": corrected_outs(),
        "outside": count_if(~zone),
        "outside_swings": count_if(swing & ~zone),
        "fastball_velocity": r_round(exact_mean(F.when(fastball, F.col("RelSpeed"))), 1),
        "fastball_spin": r_round(exact_mean(F.when(fastball, F.col("SpinRate"))), 1),
    })
    c, season = F.col, season_rate_columns()
    values = {
        "fastball_velocity": c("fastball_velocity"),
        "fastball_spin": c("fastball_spin"),
        "strikeout_pct": season["strikeout_pct"],
        "walk_pct": rate(z("walks"), c("all_pa"), 100, 1),
        "whiff_pct": season["whiff_pct"],
        "chase_pct": rate(c("outside_swings"), c("outside"), 100, 1),
        "ground_ball_pct": season["ground_ball_pct"],
        "era": era(c("earned_runs"), c("all_outs")),
    }
    pairs = F.array(*[F.struct(F.lit(n).alias("measure"), v.alias("value")) for n, v in values.items()])
    return agg.select(*by, F.inline(pairs)).where("value is not null")


# --- other groupings -------------------------------------------------------------------

def team_season_stats(rows: DataFrame) -> DataFrame:
    agg = _season_aggregate(rows, ["team"])
    c = F.col
    return agg.select(
        "team", "pitches", "pa", "ab", "hits", "strikeouts", "walks", "outs",
        ip(c("outs")).alias("ip"), "earned_runs", era(c("earned_runs"), c("outs")).alias("era"),
    )


def platoon_splits(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    keys = [*by, "BatterSide"]
    agg = _season_aggregate(rows, keys)
    r = season_rate_columns()
    return agg.select(
        *keys, "pitches", "pa", "ab", "hits", "strikeouts", "walks", "swings", "whiffs",
        *[r[k].alias(k) for k in ("swing_pct", "whiff_pct", "strikeout_pct", "walk_pct")],
    )


def pitcher_vs_opponent(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    keys = [*by, "opponent"]
    agg = _season_aggregate(rows, keys)
    c = F.col
    return agg.select(
        *keys, "pitches", "pa", "ab", "hits", "strikeouts", "walks", "outs",
        ip(c("outs")).alias("ip"), "earned_runs", era(c("earned_runs"), c("outs")).alias("era"),
    )


def cumulative_season_line(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    """Season-to-date totals after each game date.

    Rows are first reduced to one line per pitcher and date; the running totals then run
    over those daily lines, at most one per calendar day for each pitcher.
    """
    daily = rows.groupBy(*by, "game_date").agg(
        pitches().alias("p"),
        count_if(korbb() == "Strikeout").alias("k"),
        count_if((outs_on_play() == 1) | (korbb() == "Strikeout")).alias("o"),
        earned_runs().alias("r"),
    )
    to_date = Window.partitionBy(*by).orderBy("game_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    out = daily.select(
        *by, "game_date",
        F.sum("p").over(to_date).cast("bigint").alias("pitches_to_date"),
        F.sum("k").over(to_date).cast("bigint").alias("strikeouts_to_date"),
        F.sum("o").over(to_date).cast("bigint").alias("outs_to_date"),
        F.sum("r").over(to_date).cast("bigint").alias("earned_runs_to_date"),
    )
    return out.withColumn(
        "era_to_date", era(F.col("earned_runs_to_date"), F.col("outs_to_date"))
    )


def strikeout_leaders(rows: DataFrame, k: int = 10, by: list[str] = PITCHER) -> DataFrame:
    """Pitchers whose strikeout rank is at most ``k``; ties at the cut are all kept.

    rank = 1 + number of pitchers with more strikeouts. It is read from a histogram of
    strikeout totals (one row per distinct total), so no step orders all pitchers in one
    task.
    """
    totals = rows.groupBy(*by).agg(
        count_if(korbb() == "Strikeout").alias("strikeouts"), pitches().alias("pitches")
    )
    histogram = totals.groupBy("strikeouts").agg(F.count(F.lit(1)).alias("_n"))
    higher = Window.orderBy(F.col("strikeouts").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    ranks = histogram.select(
        "strikeouts", (F.coalesce(F.sum("_n").over(higher), F.lit(0)) + 1).cast("int").alias("rank")
    ).filter(F.col("rank") <= k)
    return totals.join(ranks, "strikeouts").select(*by, "strikeouts", "pitches", "rank")


def roster_attributed_lines(rows: DataFrame, pitchers: DataFrame) -> DataFrame:
    """Season lines credited to roster ids and the team of the stint covering each date.

    Stints are deduplicated on (pitcher id, start date) and cut so they cannot overlap: a
    stint ends the day before the pitcher's next stint starts. Spark broadcasts the
    roster while it is below the session's threshold.
    """
    stints = pitchers.groupBy("pitcher_id", "roster_from").agg(
        F.min("team_code").alias("team_code"),
        F.max("roster_to").alias("roster_to"),
    )
    following = Window.partitionBy("pitcher_id").orderBy("roster_from")
    stints = stints.withColumn("_next", F.lead("roster_from").over(following)).select(
        F.col("pitcher_id").alias("_pid"),
        "roster_from",
        F.least(
            F.coalesce(F.col("roster_to"), F.lit("9999-12-31").cast("date")),
            F.coalesce(F.date_sub("_next", 1), F.lit("9999-12-31").cast("date")),
        ).alias("_until"),
        F.col("team_code").alias("roster_team"),
    )
    known = rows.filter(F.col("PitcherId").isNotNull())
    cond = (
        (known["PitcherId"] == stints["_pid"])
        & (known["game_date"] >= stints["roster_from"])
        & (known["game_date"] <= stints["_until"])
    )
    matched = known.join(stints, cond, "left")
    return matched.groupBy("PitcherId", "roster_team").agg(
        pitches().alias("pitches"),
        count_if(korbb() == "Strikeout").alias("strikeouts"),
        count_if(korbb() == "Walk").alias("walks"),
        hits().alias("hits"),
        F.array_sort(F.collect_set("Pitcher")).alias("names"),
    )
