"""Datasets behind the dashboard's charts, plus league views built from the same pieces.

Charts become the tables they plot: one row per point with the pitch id and grouping keys.
Axis limits remove points before any statistic, exactly as a chart's scale limits do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchlab.functions.expr import count_if, exact_mean, finite, not_in, r_round, ratio
from pitchlab.functions.pitch import (
    NON_HIT_RESULTS,
    NON_OUTCOME_RESULTS,
    hit_rank,
    hit_type,
    is_strike,
    is_swing,
    spray_x,
    spray_y,
)

PITCHER = ["team", "Pitcher"]

# Axis windows of the charts: (x min, x max, y min, y max), bounds included.
LOCATION_WINDOW = (-1.8, 1.8, 1.0, 4.0)
RELEASE_WINDOW = (-4.0, 4.0, 2.0, 7.0)
MOVEMENT_WINDOW = (-30.0, 30.0, -30.0, 30.0)


def in_window(x: str, y: str, window: tuple[float, float, float, float]):
    """True when both values are known, finite and inside the window."""
    xmin, xmax, ymin, ymax = window
    fx, fy = finite(x), finite(y)
    return F.coalesce(
        (fx >= F.lit(xmin)) & (fx <= F.lit(xmax)) & (fy >= F.lit(ymin)) & (fy <= F.lit(ymax)),
        F.lit(False),
    )


def clip_to_window(rows: DataFrame, x: str, y: str,
                   window: tuple[float, float, float, float]) -> DataFrame:
    return rows.filter(in_window(x, y, window))


def chart_window_clip(rows: DataFrame, x_column: str = "PlateLocSide",
                      y_column: str = "PlateLocHeight",
                      window: tuple[float, float, float, float] = LOCATION_WINDOW) -> DataFrame:
    return clip_to_window(rows, x_column, y_column, window).select(
        "pitch_id", F.col(x_column).alias("x"), F.col(y_column).alias("y")
    )


def _points(rows: DataFrame, x: str, y: str, window, by: list[str]) -> DataFrame:
    return clip_to_window(rows, x, y, window).select("pitch_id", *by, "pitch_type", x, y)


def location_points(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    return _points(rows, "PlateLocSide", "PlateLocHeight", LOCATION_WINDOW, by)


def release_points(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    return _points(rows, "RelSide", "RelHeight", RELEASE_WINDOW, by)


def movement_points(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    return _points(rows, "HorzBreak", "InducedVertBreak", MOVEMENT_WINDOW, by)


def outcome_rows(rows: DataFrame) -> DataFrame:
    """Pitches that ended in an out, a hit or an unlisted result."""
    return rows.filter(not_in("PlayResult", NON_OUTCOME_RESULTS))


def outcome_points(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    kept = clip_to_window(outcome_rows(rows), "PlateLocSide", "PlateLocHeight", LOCATION_WINDOW)
    return kept.select("pitch_id", *by, "pitch_type", "PlayResult", "PlateLocSide",
                       "PlateLocHeight")


def hit_filter(rows: DataFrame) -> DataFrame:
    """Batted balls that became hits or have no listed non-hit result, with an exit speed."""
    return rows.filter(not_in("PlayResult", NON_HIT_RESULTS) & finite("ExitSpeed").isNotNull())


def with_spray_xy(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"hc_x": spray_x(), "hc_y": spray_y()})


def with_hit_type(rows: DataFrame) -> DataFrame:
    return rows.withColumns({"hit_type": hit_type(), "hit_rank": hit_rank()})


def spray_points(rows: DataFrame, by: list[str] = PITCHER) -> DataFrame:
    out = with_hit_type(with_spray_xy(hit_filter(rows)))
    return out.select("pitch_id", *by, "hit_type", "hit_rank", "hc_x", "hc_y",
                      r_round("ExitSpeed", 1).alias("exit_speed"))


def spray_sector_counts(rows: DataFrame, by: list[str] = PITCHER,
                        sector_degrees: float = 15.0) -> DataFrame:
    """Hits per field sector of ``sector_degrees``, from the left-field line (0) rightwards.

    A bearing of exactly +90 belongs to the last sector.
    """
    last = int(180 // sector_degrees) - 1
    hits = hit_filter(rows).filter(
        F.col("Bearing").isNotNull() & (F.col("Bearing") >= -90) & (F.col("Bearing") <= 90)
    )
    sector = F.least(
        F.floor((F.col("Bearing") + F.lit(90.0)) / F.lit(sector_degrees)), F.lit(last)
    ).cast("int")
    return (
        hits.withColumn("sector", sector)
        .groupBy(*by, "sector")
        .agg(
            F.count(F.lit(1)).alias("hits"),
            count_if(F.col("PlayResult") == "HomeRun").alias("home_runs"),
            exact_mean("Distance").alias("mean_distance"),
        )
    )


def zone_grid_rates(rows: DataFrame, cell: float = 0.25) -> DataFrame:
    """League swing and whiff counts per plate-location cell and pitch type."""
    located = rows.filter(F.col("PlateLocSide").isNotNull() & F.col("PlateLocHeight").isNotNull())
    cells = located.withColumns(
        {
            "cell_x": F.floor(F.col("PlateLocSide") / F.lit(cell)).cast("int"),
            "cell_y": F.floor(F.col("PlateLocHeight") / F.lit(cell)).cast("int"),
        }
    )
    agg = cells.groupBy("pitch_type", "cell_x", "cell_y").agg(
        F.count(F.lit(1)).alias("pitches"),
        count_if(is_swing()).alias("swings"),
        count_if(F.col("PitchCall") == "StrikeSwinging").alias("whiffs"),
    )
    return agg.withColumn("whiff_rate", ratio(F.col("whiffs"), F.col("swings")))


def daily_league_summary(rows: DataFrame) -> DataFrame:
    """League totals per game date.

    Distinct games and pitchers are counted from a first reduction to distinct
    (date, game) and (date, team, pitcher) pairs, merged into the daily line by date.
    """
    base = rows.groupBy("game_date").agg(
        F.count(F.lit(1)).alias("pitches"),
        count_if(is_strike()).alias("strikes"),
        exact_mean(F.when(F.col("pitch_type") == "Fastball", F.col("RelSpeed"))).alias("_fb"),
    )
    games = (
        rows.filter(F.col("GameID").isNotNull())
        .groupBy("game_date", "GameID").agg(F.lit(1).alias("_x"))
        .groupBy("game_date").agg(F.count(F.lit(1)).alias("games"))
    )
    pitchers = (
        rows.groupBy("game_date", "team", "Pitcher").agg(F.lit(1).alias("_x"))
        .groupBy("game_date").agg(F.count(F.lit(1)).alias("pitchers"))
    )
    out = base.join(games, "game_date", "left").join(pitchers, "game_date", "left")
    return out.select(
        "game_date", "pitches",
        F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games"),
        F.col("pitchers").cast("bigint").alias("pitchers"),
        "strikes",
        r_round(ratio(F.col("strikes"), F.col("pitches")) * F.lit(100.0), 1).alias("strike_pct"),
        r_round(F.col("_fb"), 1).alias("fastball_velocity"),
    )
