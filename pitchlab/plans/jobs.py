"""Ready-to-run jobs: each reads the tables from a store folder and returns its result.

Every job takes ``(spark, table_dir)``, where ``table_dir`` holds one Parquet dataset per
table (``pitch_feed``, ``teams``, ``games``, ``pitchers``, ``feed_files``), and returns a
DataFrame over the whole league; nothing is computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlab.operators import arsenal, charts, density, feed, selection, stats
from pitchlab.operators import pitch_log as log_ops
from pitchlab.operators.prepare import (
    drop_untyped,
    finite_measures,
    prepare_pitches,
    report_rows,
    team_lookup,
    with_opponent,
    with_team,
)
from pitchlab.functions.pitch import game_date as parse_game_date
from pitchlab.functions.pitch import pitch_type as merged_type
from pitchlab.sources import tables


def _rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return report_rows(tables.pitch_feed(spark, table_dir), tables.teams(spark, table_dir))


def _rows_with_opponent(spark: SparkSession, table_dir: str) -> DataFrame:
    lookup = team_lookup(tables.teams(spark, table_dir))
    return with_opponent(_rows(spark, table_dir), lookup)


# --- preparation ---------------------------------------------------------------------------

def prepared_pitches(spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed pitches with team name, merged fastball type and parsed game date; the input of every report."""
    return prepare_pitches(tables.pitch_feed(spark, table_dir), tables.teams(spark, table_dir))


def team_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each feed row's team code with its display name; unknown codes pass through as written."""
    lookup = team_lookup(tables.teams(spark, table_dir))
    named = with_team(tables.pitch_feed(spark, table_dir), lookup)
    return named.select("pitch_id", "PitcherTeam", "team")


def opponent_names(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each feed row's opposing team name; unknown codes give null."""
    lookup = team_lookup(tables.teams(spark, table_dir))
    named = with_opponent(tables.pitch_feed(spark, table_dir), lookup)
    return named.select("pitch_id", "BatterTeam", "opponent")


def untyped_pitch_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed rows the tracker classified (pitch type neither null nor empty)."""
    from pitchlab.operators.prepare import drop_untyped

    return drop_untyped(tables.pitch_feed(spark, table_dir)).select("pitch_id", "AutoPitchType")


def fastball_merge(spark: SparkSession, table_dir: str) -> DataFrame:
    """Four-Seam and Sinker recoded as one Fastball type, per feed row."""
    return tables.pitch_feed(spark, table_dir).select(
        "pitch_id", "AutoPitchType", merged_type("AutoPitchType").alias("pitch_type")
    )


def game_date_parse(spark: SparkSession, table_dir: str) -> DataFrame:
    """The game date read from the start of the feed's date text, null when unreadable."""
    return tables.pitch_feed(spark, table_dir).select(
        "pitch_id", "Date", parse_game_date("Date").alias("game_date")
    )


def team_filter(spark: SparkSession, table_dir: str, team_name: str | None = None) -> DataFrame:
    """One team's prepared pitches; by default the team of the feed's first pitch."""
    prepared = prepared_pitches(spark, table_dir)
    if team_name is None:
        return _first_team_filter(prepared)
    return selection.filter_team(prepared, team_name).select("pitch_id", "team", "Pitcher",
                                                              "pitch_type")


def _first_team_filter(prepared: DataFrame) -> DataFrame:
    first = prepared.orderBy("pitch_id").limit(1).select(F.col("team").alias("_t"))
    return prepared.join(first, prepared["team"] == first["_t"]).select(
        "pitch_id", "team", "Pitcher", "pitch_type"
    )


def pitcher_selection(spark: SparkSession, table_dir: str,
                      choice: selection.Selection | None = None) -> DataFrame:
    """One pitcher's selected pitches; by default the pitcher of the feed's first pitch,
    all types and sides, from the default start date to today."""
    prepared = prepared_pitches(spark, table_dir)
    cols = ["pitch_id", "team", "Pitcher", "pitch_type", "BatterSide", "game_date"]
    if choice is None:
        first = prepared.orderBy("pitch_id").limit(1).select(
            F.col("team").alias("_t"), F.col("Pitcher").alias("_p")
        )
        start = F.lit(selection.DEFAULT_START)
        picked = prepared.join(
            first, (prepared["team"] == first["_t"]) & (prepared["Pitcher"] == first["_p"])
        ).filter((F.col("game_date") >= start) & (F.col("game_date") <= F.current_date()))
        return picked.select(*cols)
    return selection.filter_pitches(prepared, choice).select(*cols)


# --- pick-lists ----------------------------------------------------------------------------

def list_teams(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pick-list of team names in order of first appearance, untyped pitches included."""
    lookup = team_lookup(tables.teams(spark, table_dir))
    named = with_team(tables.pitch_feed(spark, table_dir).select("pitch_id", "PitcherTeam"), lookup)
    return selection.list_teams(named)


def list_pitchers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pick-list of each team's pitchers in order of first appearance."""
    return selection.list_pitchers(prepared_pitches(spark, table_dir))


def list_pitch_types(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pick-list of each team's merged pitch types, led by 'All'."""
    return selection.list_pitch_types(prepared_pitches(spark, table_dir))


# --- arsenal -------------------------------------------------------------------------------

def pitch_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitches per pitcher and pitch type."""
    return arsenal.pitch_counts(_rows(spark, table_dir))


def pitch_usage(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each pitch type's whole-percent share of a pitcher's pitches."""
    return arsenal.pitch_usage(_rows(spark, table_dir))


def pitch_metrics(spark: SparkSession, table_dir: str) -> DataFrame:
    """The arsenal table: velocity, spin, movement, release, approach angle, exit speed, count and usage per pitch type."""
    return arsenal.pitch_metrics(_rows(spark, table_dir))


def pitch_metrics_by_side(spark: SparkSession, table_dir: str) -> DataFrame:
    """The arsenal split by batter side."""
    return arsenal.pitch_metrics_by_side(_rows(spark, table_dir))


def velocity_trend_by_game(spark: SparkSession, table_dir: str) -> DataFrame:
    """Velocity and spin per pitch type on each game date."""
    return arsenal.velocity_trend_by_game(_rows(spark, table_dir))


def velocity_by_pitch_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean velocity by 25-pitch bucket of the pitch count within a game."""
    return arsenal.velocity_by_pitch_count(_rows(spark, table_dir))


def count_state_pitch_mix(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitch-type mix in each ball-strike count."""
    return arsenal.count_state_pitch_mix(_rows(spark, table_dir))


def release_consistency(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean and sample spread of the release point per pitch type."""
    return arsenal.release_consistency(_rows(spark, table_dir))


def approx_velocity_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch-based median and 90th-percentile velocity per pitch type, for league-wide runs."""
    return arsenal.approx_velocity_percentiles(_rows(spark, table_dir))


def approx_batters_faced(spark: SparkSession, table_dir: str) -> DataFrame:
    """Sketch-based count of distinct batters faced per pitcher."""
    return arsenal.approx_batters_faced(_rows(spark, table_dir))


# --- charts ----------------------------------------------------------------------------------

def chart_window_clip(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitch ids and plate location of pitches inside the location chart's axis limits."""
    return charts.chart_window_clip(_rows(spark, table_dir))


def hit_filter(spark: SparkSession, table_dir: str) -> DataFrame:
    """Batted balls kept by the spray chart: hits or unlisted results with a tracked exit speed."""
    return charts.hit_filter(_rows(spark, table_dir)).select("pitch_id", "PlayResult", "ExitSpeed")


def spray_coordinates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Field coordinates of each batted ball from bearing and distance."""
    return charts.with_spray_xy(_rows(spark, table_dir)).select("pitch_id", "hc_x", "hc_y")


def hit_type_rank(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each pitch's hit kind (Single to HomeRun, ranked 1 to 4) or null."""
    return charts.with_hit_type(_rows(spark, table_dir)).select("pitch_id", "hit_type", "hit_rank")


def outcome_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitches whose result is an out, a hit or unlisted, before any location window."""
    return charts.outcome_rows(_rows(spark, table_dir)).select("pitch_id", "PlayResult")


def location_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dataset of the pitch location chart."""
    return charts.location_points(_rows(spark, table_dir))


def release_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dataset of the release point chart."""
    return charts.release_points(_rows(spark, table_dir))


def movement_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dataset of the pitch movement chart."""
    return charts.movement_points(_rows(spark, table_dir))


def outcome_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dataset of the outcome chart: location and result of outs and hits."""
    return charts.outcome_points(_rows(spark, table_dir))


def spray_points(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dataset of the spray chart: landing point, hit kind and exit speed of each hit allowed."""
    return charts.spray_points(_rows(spark, table_dir))


def spray_sector_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hits per 15-degree field sector per pitcher."""
    return charts.spray_sector_counts(_rows(spark, table_dir))


def zone_grid_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """League swing and whiff counts per quarter-foot plate cell and pitch type."""
    return charts.zone_grid_rates(_rows(spark, table_dir))


def daily_league_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """League totals per game date: pitches, games, pitchers, strike rate, fastball velocity."""
    return charts.daily_league_summary(_rows(spark, table_dir))


def density_bandwidth(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per pitcher and pitch type, the count and normal-reference bandwidths of the heat map."""
    return density.density_bandwidth(location_points(spark, table_dir))


def location_density(spark: SparkSession, table_dir: str) -> DataFrame:
    """Heat-map data: kernel density of plate location on a 100 x 100 grid per pitcher and pitch type."""
    return density.location_density(location_points(spark, table_dir))


def league_density_coarse(spark: SparkSession, table_dir: str) -> DataFrame:
    """League-wide plate-location density per pitch type on a 25 x 25 grid."""
    return density.league_density_coarse(location_points(spark, table_dir))


# --- pitch log -------------------------------------------------------------------------------

def pitch_numbering(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each pitcher's pitches numbered in file order."""
    return log_ops.pitch_numbering(_rows(spark, table_dir))


def pitch_log(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pitch-by-pitch table with measures rounded to one place."""
    return log_ops.pitch_log(_rows(spark, table_dir))


def pitch_log_unrounded(spark: SparkSession, table_dir: str) -> DataFrame:
    """The pitch-by-pitch table with measures as recorded."""
    return log_ops.pitch_log(_rows(spark, table_dir), digits=None)


def pitcher_appearances(spark: SparkSession, table_dir: str) -> DataFrame:
    """One line per pitcher per tracked game: pitches, pitch-number and inning span, batters."""
    return log_ops.pitcher_appearances(_rows(spark, table_dir))


# --- pitching lines --------------------------------------------------------------------------

def pitch_flags(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per pitch: strike zone, swing, strike, chase and zone-swing flags."""
    return stats.pitch_flags(_rows(spark, table_dir))


def season_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The full season line per pitcher."""
    return stats.season_stats(_rows(spark, table_dir))


def season_counting_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The season counting line per pitcher."""
    return stats.season_counting_stats(_rows(spark, table_dir))


def season_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season swing, whiff, strike, strikeout, walk, ground-ball and fly-ball rates."""
    return stats.season_rates(_rows(spark, table_dir))


def season_zone_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season zone and chase measures, unlocated pitches handled as the dashboard does."""
    return stats.season_zone_stats(_rows(spark, table_dir))


def innings_and_era(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season outs, innings, earned runs and ERA per pitcher."""
    return stats.innings_and_era(_rows(spark, table_dir))


def first_pitch_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season first-pitch strike counts and rate."""
    return stats.first_pitch_stats(_rows(spark, table_dir))


def earned_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runs charged per pitcher, excluding runs on plays scored as errors."""
    return stats.earned_runs_by(_rows(spark, table_dir))


def game_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """The full per-game line (date and opponent) with the game formulas."""
    return stats.game_stats(_rows_with_opponent(spark, table_dir))


def game_line(spark: SparkSession, table_dir: str) -> DataFrame:
    """The per-game counting line."""
    return stats.game_line(_rows_with_opponent(spark, table_dir))


def game_rates(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-game rates with the game formulas."""
    return stats.game_rates(_rows_with_opponent(spark, table_dir))


def season_stats_corrected(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season line with one consistent definition of plate appearances, outs and rates."""
    return stats.season_stats_corrected(_rows(spark, table_dir))


def game_stats_corrected(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-game line with the consistent definitions."""
    return stats.game_stats_corrected(_rows_with_opponent(spark, table_dir))


def game_stats_by_game_id(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-game lines keyed by tracked game id, with the scheduled date."""
    return stats.game_stats_by_game_id(_rows(spark, table_dir), tables.games(spark, table_dir))


def team_season_stats(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season pitching line per team."""
    return stats.team_season_stats(_rows(spark, table_dir))


def platoon_splits(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season line per pitcher against each batter side."""
    return stats.platoon_splits(_rows(spark, table_dir))


def pitcher_vs_opponent(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season line per pitcher against each opposing team."""
    return stats.pitcher_vs_opponent(_rows_with_opponent(spark, table_dir))


def cumulative_season_line(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season-to-date totals after each game date."""
    return stats.cumulative_season_line(_rows(spark, table_dir))


def strikeout_leaders(spark: SparkSession, table_dir: str, k: int = 10) -> DataFrame:
    """Strikeout leaderboard, ties at the cut kept."""
    return stats.strikeout_leaders(_rows(spark, table_dir), k)


def roster_attributed_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Season lines credited to roster id and the team of the stint covering each date."""
    return stats.roster_attributed_lines(_rows(spark, table_dir),
                                         tables.pitchers(spark, table_dir))


# --- feed quality ----------------------------------------------------------------------------

def latest_pitch_versions(spark: SparkSession, table_dir: str) -> DataFrame:
    """One current row per pitch: latest landing, then verified, then larger pitch id; read
    from a pitch table under the shared folder into which the feed is merged."""
    from pitchlab.session import work_dir
    from pitchlab.streaming import merge

    path = work_dir(spark, "pitches")
    merge.upsert_latest(tables.pitch_feed(spark, table_dir), path)
    return merge.read_merged(spark, path)


def duplicate_delivery_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitches delivered more than once and whether their copies disagree."""
    return feed.duplicate_delivery_report(tables.pitch_feed(spark, table_dir))


def verified_correction_audit(spark: SparkSession, table_dir: str) -> DataFrame:
    """Columns a verified delivery changed against the other copy of the pitch."""
    return feed.verified_correction_audit(tables.pitch_feed(spark, table_dir))


def delivery_reconciliation(spark: SparkSession, table_dir: str) -> DataFrame:
    """Rows declared in the manifest against rows received, per delivered file."""
    return feed.delivery_reconciliation(tables.pitch_feed(spark, table_dir),
                                        tables.feed_files(spark, table_dir))


def late_delivery_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hours from scheduled first pitch to delivery, per file."""
    return feed.late_delivery_report(tables.feed_files(spark, table_dir),
                                     tables.games(spark, table_dir))


def orphan_game_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tracked games missing from the schedule and finished games never tracked."""
    return feed.orphan_game_report(tables.pitch_feed(spark, table_dir),
                                   tables.games(spark, table_dir))


def pitcher_name_conflicts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitcher names used for several ids, and ids delivered under several spellings."""
    return feed.pitcher_name_conflicts(tables.pitch_feed(spark, table_dir))


def pitch_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Feed rows set aside (unreadable date, then missing type) with the reason; read from a
    quarantine table under the shared folder, which keeps every column of theirs."""
    from pitchlab.session import work_dir

    table = feed.write_quarantine(tables.pitch_feed(spark, table_dir), work_dir(spark, "quarantine"))
    return table.select("pitch_id", "source_file", "ingested_at", "reason")


# --- learned views ---------------------------------------------------------------------------

def pitch_type_classifier(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trains on the feed's labelled rows, saves the model under the shared folder and
    labels held-out and untyped rows."""
    from pitchlab.operators import models
    from pitchlab.session import work_dir

    return models.pitch_type_classifier(tables.pitch_feed(spark, table_dir),
                                        work_dir(spark, "pitch-type-model"))


def whiff_probability_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """Trains the whiff model on swings, saves it under the shared folder and scores every swing."""
    from pitchlab.operators import models
    from pitchlab.session import work_dir

    return models.whiff_probability_model(_rows(spark, table_dir), work_dir(spark, "whiff-model"))


def pitch_shape_clusters(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-pitcher clusters of similar velocity and movement, independent of the tracker's types."""
    from pitchlab.operators import models

    return models.pitch_shape_clusters(_rows(spark, table_dir))


# --- dashboard ---------------------------------------------------------------------------------

def single_pitcher_report(spark: SparkSession, table_dir: str) -> DataFrame:
    """The dashboard's view of one selection: its four tables and six chart datasets."""
    from pitchlab.plans import dashboard

    return dashboard.single_pitcher_report(spark, table_dir)


def dashboard_refresh(spark: SparkSession, table_dir: str) -> DataFrame:
    """Nightly rebuild of every pitcher's views, written out; returns row counts per view."""
    from pitchlab.plans import dashboard

    return dashboard.refresh_summary(spark, table_dir)


# --- season trends ---------------------------------------------------------------------------

def _current_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """The report rows of the current version of each pitch."""
    current = feed.latest_versions(tables.pitch_feed(spark, table_dir))
    return report_rows(current, tables.teams(spark, table_dir))


def release_drift_by_game(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per pitcher and game date, release point means and their drift from the season means."""
    from pitchlab.operators import trends

    return trends.release_drift_by_game(_current_rows(spark, table_dir))


def rolling_velocity_alert(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fastball velocity over the last three game dates against the season to date, flagged
    when it fell 1.5 mph or more."""
    from pitchlab.operators import trends

    return trends.rolling_velocity_alert(_current_rows(spark, table_dir))


def pitch_shape_summary(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per pitcher and shape cluster: pitches, share and mean velocity and movement."""
    from pitchlab.operators import models, trends

    rows = _rows(spark, table_dir)
    return trends.pitch_shape_summary(models.pitch_shape_clusters(rows), rows)


def location_density_by_side(spark: SparkSession, table_dir: str) -> DataFrame:
    """Heat-map density per pitcher, batter side and pitch type on a 100 x 100 grid."""
    points = charts.clip_to_window(_rows(spark, table_dir), "PlateLocSide", "PlateLocHeight",
                                   charts.LOCATION_WINDOW)
    out = density.kernel_density(points, ["team", "Pitcher", "BatterSide", "pitch_type"])
    return out.select("team", "Pitcher", "BatterSide", "pitch_type", "n", "i", "j", "gx", "gy",
                      "density")


def velocity_by_inning(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fastball velocity and spin by inning of the outing, over all of a pitcher's games."""
    from pitchlab.operators import trends

    return trends.velocity_by_inning(_current_rows(spark, table_dir))


def zone_profile_by_count(spark: SparkSession, table_dir: str) -> DataFrame:
    """Zone and chase rates over located pitches in each ball-strike count."""
    from pitchlab.operators import trends

    return trends.zone_profile_by_count(_current_rows(spark, table_dir))


def first_time_through_order(spark: SparkSession, table_dir: str) -> DataFrame:
    """Results by the time a batter faces the pitcher within a game: plate appearances,
    pitches, hits, strikeouts and walks."""
    from pitchlab.operators import trends

    return trends.first_time_through_order(_current_rows(spark, table_dir))


def pitch_sequencing(spark: SparkSession, table_dir: str) -> DataFrame:
    """How often each pitch type follows each other within a plate appearance, over the
    current version of each pitch."""
    from pitchlab.operators import trends

    return trends.pitch_sequencing(_current_rows(spark, table_dir))


# --- run values, workload and the league ------------------------------------------------------

def _valued_pitches(spark: SparkSession, table_dir: str, columns: list[str]) -> DataFrame:
    """The current version of every typed pitch with its run value, team and merged type. The run
    expectancy table is written under the shared folder."""
    from pitchlab.operators import run_values
    from pitchlab.operators.prepare import drop_untyped
    from pitchlab.session import written

    kept = list(dict.fromkeys(["Pitcher", "PitcherTeam", "AutoPitchType", *columns]))
    pitches = written(run_values.innings(tables.pitch_feed(spark, table_dir), kept), "innings")
    expectancy = written(run_values.run_expectancy(pitches), "run-expectancy")
    valued = run_values.with_run_value(drop_untyped(pitches), expectancy)
    named = with_team(valued, team_lookup(tables.teams(spark, table_dir)))
    return named.withColumn("pitch_type", merged_type("AutoPitchType"))


def pitch_run_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """Runs that each pitcher's pitch types cost or saved, against the league's run expectancy by outs and count."""
    from pitchlab.operators import run_values

    return run_values.run_values(_valued_pitches(spark, table_dir, []), ["team", "Pitcher", "pitch_type"])


def pitcher_identity(spark: SparkSession, table_dir: str) -> DataFrame:
    """One pitcher id and one spelling of the name for every delivered pitch, missing ids found in the roster."""
    from pitchlab.operators import workload

    return workload.pitcher_identity(tables.pitch_feed(spark, table_dir), tables.pitchers(spark, table_dir))


def pitcher_workload(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitches per pitcher and date, days of rest and the load of the last seven days."""
    from pitchlab.operators import workload

    return workload.pitcher_workload(tables.pitch_feed(spark, table_dir), tables.games(spark, table_dir),
                                     tables.pitchers(spark, table_dir))


def league_percentiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each pitcher's percentile in the league for velocity, spin, strikeouts, walks, whiffs, chases, ground balls and runs."""
    from pitchlab.operators import ranking
    from pitchlab.session import written

    measures = written(stats.league_measures(_rows(spark, table_dir)).where("Pitcher is not null"), "league-measures")
    return ranking.with_percentile(measures, "measure", "value").select(
        "team", "Pitcher", "measure", "value", F.col("rows").alias("pitchers"), "percentile")


def similar_pitchers(spark: SparkSession, table_dir: str) -> DataFrame:
    """The ten pitchers whose arsenals are most like each pitcher's in usage, velocity, movement and release."""
    from pitchlab.operators import similarity

    return similarity.similar_pitchers(_current_rows(spark, table_dir))


def pitch_quality_model(spark: SparkSession, table_dir: str) -> DataFrame:
    """What each pitcher's pitch types are worth in runs by speed, spin, movement and release alone, graded against the league."""
    from pitchlab.operators import models

    columns = ["PitcherId", "PitcherThrows", *models.MEASURES]
    return models.pitch_quality(_valued_pitches(spark, table_dir, columns), ["team", "Pitcher", "pitch_type"])


# --- readings, outlook and revisions ----------------------------------------------------------

def _slim_rows(pitches: DataFrame, spark: SparkSession, table_dir: str) -> DataFrame:
    """Typed and dated pitches with team and merged type, whatever columns they come with."""
    named = with_team(drop_untyped(pitches), team_lookup(tables.teams(spark, table_dir)))
    return finite_measures(named).withColumns(
        {"pitch_type": merged_type("AutoPitchType"), "game_date": parse_game_date("Date")}).where("game_date is not null")


def _feed_columns(spark: SparkSession, table_dir: str, *columns: str) -> DataFrame:
    """The columns that name a pitch, its delivery, team, type and date, and the given ones. Choosing
    the current copy of a pitch moves whole rows, so they are kept narrow."""
    return tables.pitch_feed(spark, table_dir).select(
        "PitchUID", "pitch_id", "source_file", "ingested_at", "PitcherTeam", "AutoPitchType", "Date", *columns)


def _current_columns(spark: SparkSession, table_dir: str, *columns: str) -> DataFrame:
    return _slim_rows(feed.latest_versions(_feed_columns(spark, table_dir, *columns)), spark, table_dir)


def tracking_misreads(spark: SparkSession, table_dir: str) -> DataFrame:
    """Tracker readings too far from the league's norm to be real, such as a pitch of 0 mph."""
    from pitchlab.operators import readings
    from pitchlab.session import written

    rows = _current_columns(spark, table_dir, "PitcherThrows", *readings.MEASURES)
    return readings.tracking_misreads(written(rows, "tracked-pitches"))


def venue_adjusted_velocity(spark: SparkSession, table_dir: str) -> DataFrame:
    """Pitchers' velocities compared as if all had thrown at the same field, with a table of the fields' offsets."""
    from pitchlab.operators import readings
    from pitchlab.session import written

    rows = _current_columns(spark, table_dir, "GameID", "Pitcher", "PitcherThrows", "RelSpeed")
    return readings.venue_adjusted_velocity(written(rows, "tracked-pitches"), tables.games(spark, table_dir))


def expected_hits_allowed(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hits each pitcher allowed against those that equally struck balls usually become."""
    from pitchlab.operators import outlook

    return outlook.expected_hits_allowed(
        _current_columns(spark, table_dir, "Pitcher", "PitchCall", "PlayResult", "ExitSpeed", "Angle"))


def pregame_scouting(spark: SparkSession, table_dir: str) -> DataFrame:
    """Before each scheduled game, how the batters of both teams have fared against each pitch type so far."""
    from pitchlab.operators import outlook

    rows = _current_columns(spark, table_dir, "Batter", "BatterId", "BatterTeam", "PitchCall", "PlayResult",
                            "PlateLocSide", "PlateLocHeight")
    return outlook.pregame_scouting(rows, tables.games(spark, table_dir))


def stat_line_revisions(spark: SparkSession, table_dir: str) -> DataFrame:
    """When and how each pitcher's game lines changed as late, repeated and verified files came in."""
    from pitchlab.operators import outlook

    versions = outlook.known_versions(_feed_columns(spark, table_dir, "Pitcher", "KorBB", "PlayResult", "RunsScored"))
    return outlook.stat_line_revisions(_slim_rows(versions, spark, table_dir))
