"""The dashboard's views as jobs: one pitcher's report, and the nightly league refresh.

The dashboard shows, for one selected pitcher, four tables (pitch metrics, pitch log, game
statistics, season statistics) and six charts (location, heat map, release, movement,
outcomes, spray). ``report_views`` returns the data behind all ten for any grouping, so
the same code serves one pitcher (filter first) and the whole league (group by pitcher).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import arsenal, charts, density, selection, stats
from pitchlab.operators import pitch_log as log_ops
from pitchlab.operators.prepare import prepare_pitches, team_lookup, with_opponent
from pitchlab.session import work_dir
from pitchlab.sources import tables

PITCHER = ["team", "Pitcher"]
VIEWS_AT_ONCE = 4


def report_views(rows: DataFrame, teams: DataFrame, by: list[str] = PITCHER,
                 grid: int = 100) -> dict[str, DataFrame]:
    """The four tables and six chart datasets over report rows, per group of ``by``."""
    with_opp = with_opponent(rows, team_lookup(teams))
    points = charts.location_points(rows, by)
    return {
        "pitch_metrics": arsenal.pitch_metrics(rows, by),
        "pitch_log": log_ops.pitch_log(rows, by),
        "game_stats": stats.game_stats(with_opp, [*by, "game_date", "opponent"]),
        "season_stats": stats.season_stats(rows, by),
        "location_points": points,
        "location_density": density.location_density(points, by, grid),
        "release_points": charts.release_points(rows, by),
        "movement_points": charts.movement_points(rows, by),
        "outcome_points": charts.outcome_points(rows, by),
        "spray_points": charts.spray_points(rows, by),
    }


def pick_lists(feed: DataFrame, teams: DataFrame, prepared: DataFrame | None = None) -> dict[str, DataFrame]:
    """The dashboard's choices; ``prepared`` are the feed's prepared pitches, if they are stored."""
    from pitchlab.operators.prepare import with_team

    prepared = prepare_pitches(feed, teams) if prepared is None else prepared
    named = with_team(feed.select("pitch_id", "PitcherTeam"), team_lookup(teams))
    return {
        "list_teams": selection.list_teams(named),
        "list_pitchers": selection.list_pitchers(prepared),
        "list_pitch_types": selection.list_pitch_types(prepared),
    }


def as_json_rows(views: dict[str, DataFrame]) -> DataFrame:
    """All views in one frame: the view's name and each row as JSON text."""
    parts = [df.select(F.lit(name).alias("view"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))
             for name, df in views.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def single_pitcher_report(spark: SparkSession, table_dir: str,
                          choice: selection.Selection | None = None) -> DataFrame:
    """The dashboard's own view for one selection, as (view, row JSON) rows.

    Without a selection, the pitcher of the feed's first typed pitch is taken with every
    pitch type and batter side, from the default start date to today.
    """
    feed, teams = tables.pitch_feed(spark, table_dir), tables.teams(spark, table_dir)
    prepared = prepare_pitches(feed, teams)
    if choice is None:
        first = prepared.orderBy("pitch_id").limit(1).select(
            F.col("team").alias("_t"), F.col("Pitcher").alias("_p")
        )
        picked = prepared.join(
            first, (prepared["team"] == first["_t"]) & (prepared["Pitcher"] == first["_p"])
        ).drop("_t", "_p").filter(
            (F.col("game_date") >= F.lit(selection.DEFAULT_START))
            & (F.col("game_date") <= F.current_date())
        )
    else:
        picked = selection.filter_pitches(prepared, choice)
    return as_json_rows(report_views(picked, teams))


def dashboard_refresh(spark: SparkSession, table_dir: str, out_dir: str,
                      grid: int = 100) -> dict[str, str]:
    """Rebuilds every pitcher's views for the whole league and writes each as Parquet.

    Prepared pitches are written once and every view and pick-list reads them back:
    the prepared table cuts the lineage, is scanned with pruning by each view, and lets a
    failed view be rerun without repeating the cleaning. Several views are written at a time, so
    that the last tasks of one don't leave the cluster idle. ``out_dir`` should be a new folder:
    nothing already there is replaced. Returns view name to path.
    """
    feed, teams = tables.pitch_feed(spark, table_dir), tables.teams(spark, table_dir)
    staged = f"{out_dir}/prepared_pitches"
    prepare_pitches(feed, teams).write.mode("errorifexists").parquet(staged)
    prepared = spark.read.parquet(staged)
    rows = prepared.filter(F.col("game_date").isNotNull())
    views = {**report_views(rows, teams, grid=grid), **pick_lists(feed, teams, prepared)}
    paths = {name: f"{out_dir}/{name}" for name in views}
    with ThreadPoolExecutor(VIEWS_AT_ONCE) as pool:
        list(pool.map(lambda name: views[name].write.mode("errorifexists").parquet(paths[name]), views))
    return paths


def refresh_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runs the refresh into a new folder under the shared checkpoint folder and returns
    one row per written view with its row count, read back from the files."""
    out_dir = work_dir(spark, "dashboard")
    paths = dashboard_refresh(spark, table_dir, out_dir)
    parts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("view"), "rows") for name, p in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
