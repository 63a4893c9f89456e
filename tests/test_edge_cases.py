"""Edge cases of the reporting rules, each on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pitchlab.operators import selection, stats
from pitchlab.operators.prepare import prepare_pitches, report_rows
from pitchlab.sources.tables import FEED_COLUMNS, FEED_SCHEMA

BASE = {"source_file": "g1_unverified.csv", "PitchUID": None, "GameID": "g1", "Date": "2024-06-15",
        "Pitcher": "Poe, Lee", "PitcherTeam": "AAA_AAA", "BatterTeam": "BBB_BBB",
        "AutoPitchType": "Slider", "PitchCall": "BallCalled", "KorBB": "Undefined",
        "PlayResult": "Undefined", "TaggedHitType": "Undefined", "OutsOnPlay": 0, "RunsScored": 0,
        "PitchofPA": 2, "RelSpeed": 80.0, "PlateLocSide": 0.0, "PlateLocHeight": 2.5}


def feed_of(spark, rows: list[dict]):
    out = []
    for i, r in enumerate(rows, start=1):
        row = {**BASE, "pitch_id": i, "PitchUID": f"p{i}", **r}
        out.append(tuple(row.get(n) for n, _ in FEED_COLUMNS))
    return spark.createDataFrame(out, FEED_SCHEMA)


@pytest.fixture(scope="module")
def teams(spark):
    return spark.createDataFrame([("AAA_AAA", "Alder Ants"), ("BBB_BBB", "Birch Bees")],
                                 "team_code string, team_name string")


def season(spark, teams, rows):
    return stats.season_stats(report_rows(feed_of(spark, rows), teams)).first()


def test_blank_and_null_results(spark, teams):
    s = season(spark, teams, [{"PlayResult": "", "RunsScored": 1}, {"PlayResult": "Single"}])
    assert s.singles == 1 and s.earned_runs == 1
    s = season(spark, teams, [{"PlayResult": None, "RunsScored": 1}, {"PlayResult": "Single"}])
    assert s.singles is None and s.hits == 1 and s.earned_runs == 0


def test_null_side_with_height_outside_is_out_of_zone(spark, teams):
    rows = report_rows(feed_of(spark, [{"PlateLocSide": None, "PlateLocHeight": 5.0}]), teams)
    assert stats.pitch_flags(rows).first().in_zone is False


def test_unlocated_take_is_no_chase(spark, teams):
    rows = report_rows(feed_of(spark, [{"PlateLocSide": None, "PlateLocHeight": None}]), teams)
    assert stats.pitch_flags(rows).first().chase == 0


def test_first_pitch_null(spark, teams):
    rows = [{"PitchofPA": None, "PitchCall": "StrikeCalled"}, {"PitchofPA": 1, "PitchCall": "StrikeCalled"}]
    s = season(spark, teams, rows)
    assert s.first_pitch_strikes == 1
    g = stats.game_rates(report_rows(feed_of(spark, rows), teams).withColumn("opponent", F.lit("x"))).first()
    assert g.first_pitches is None and g.first_pitch_strikes is None


def test_runs_all_null_and_no_outs(spark, teams):
    s = season(spark, teams, [{"RunsScored": None}, {"RunsScored": None}])
    assert s.earned_runs == 0
    s = season(spark, teams, [{"RunsScored": 2, "PlayResult": "Single"}])
    assert s.era is None and s.ip == 0.0


def test_triple_play_adds_no_outs(spark, teams):
    s = season(spark, teams, [{"OutsOnPlay": 3, "PitchCall": "InPlay", "PlayResult": "Out"}])
    assert s.ip == 0.0
    corrected = stats.season_stats_corrected(report_rows(feed_of(spark, [{"OutsOnPlay": 3}]), teams)).first()
    assert corrected.outs == 3


def test_unmapped_team_code_is_kept(spark, teams):
    prepared = prepare_pitches(feed_of(spark, [{"PitcherTeam": "zzz_zzz"}, {"PitcherTeam": None}]), teams)
    assert sorted(r.team or "-" for r in prepared.collect()) == ["-", "zzz_zzz"]


def test_dates_and_bounds(spark, teams):
    rows = [{"Date": "2024-6-5"}, {"Date": "2024-06-15 19:00"}, {"Date": "6/15/24"}, {"Date": "2024-02-30"}]
    prepared = prepare_pitches(feed_of(spark, rows), teams)
    kept = sorted(r.game_date for r in prepared.collect() if r.game_date)
    assert kept == [dt.date(2024, 6, 5), dt.date(2024, 6, 15)]
    pick = selection.Selection("Alder Ants", "Poe, Lee", start_date=dt.date(2024, 6, 5),
                               end_date=dt.date(2024, 6, 15))
    assert selection.filter_pitches(prepared, pick).count() == 2


def test_empty_selection(spark, teams):
    prepared = prepare_pitches(feed_of(spark, [{}]), teams)
    none = selection.filter_pitches(prepared, selection.Selection("Alder Ants", "Nobody"))
    assert stats.season_stats(none).count() == 0
    totals = stats.season_stats(none, by=[]).collect()
    assert len(totals) == 1 and totals[0].pitches == 0


def test_selection_by_type_and_side(spark, teams):
    rows = [{"AutoPitchType": "Four-Seam", "BatterSide": "Left"},
            {"AutoPitchType": "Sinker", "BatterSide": "Right"},
            {"AutoPitchType": "Slider", "BatterSide": "Left"},
            {"AutoPitchType": "Slider", "BatterSide": None}]
    prepared = prepare_pitches(feed_of(spark, rows), teams)
    end = dt.date(2030, 1, 1)

    def ids(**kw):
        pick = selection.Selection("Alder Ants", "Poe, Lee", end_date=end, **kw)
        return sorted(r.pitch_id for r in selection.filter_pitches(prepared, pick).collect())

    assert ids() == [1, 2, 3, 4]
    assert ids(pitch_type="Fastball") == [1, 2]
    assert ids(batter_side="Left") == [1, 3]
    assert ids(pitch_type="Slider", batter_side="Left") == [3]
    assert ids(pitch_type="Four-Seam") == []
