"""Twelve hand-written pitches with hand-checked results.

The rows are made up for the test. They hit the main rules: a hit batter, a double play, a
run on an error, an untyped pitch, an unlocated swing against an unmapped team, pitches on
the zone's edge and exact rounding ties.
"""

from __future__ import annotations

import math

import pytest

from pitchlab.operators import charts, pitch_log, selection, stats
from pitchlab.operators.prepare import prepare_pitches, team_lookup, with_opponent
from pitchlab.sources.tables import FEED_COLUMNS, FEED_SCHEMA

# Team codes and display names of the made-up league.
TEAMS = [("HAR_GUL", "Harborview Gulls"), ("MIL_OTT", "Millbrook Otters"), ("PIN_OWL", "Pinecrest Owls")]

HEADER = ("pitch_id,Date,BatterTeam,BatterSide,AutoPitchType,PitchofPA,PitchCall,KorBB,PlayResult,"
          "TaggedHitType,OutsOnPlay,RunsScored,PlateLocSide,PlateLocHeight,RelSpeed,ExitSpeed,Bearing,Distance")
ROWS = """1,2024-06-15,MIL_OTT,Right,Four-Seam,1,StrikeCalled,Undefined,Undefined,Undefined,0,0,1.0,3.6,92.0,,,
2,2024-06-15,MIL_OTT,Right,Sinker,2,FoulBallNotFieldable,Undefined,Undefined,Undefined,0,0,0.2,1.5,91.0,70.0,60,100
3,2024-06-15,MIL_OTT,Right,Slider,3,StrikeSwinging,Strikeout,Undefined,Undefined,0,0,1.3,1.2,82.0,,,
4,2024-06-15,MIL_OTT,Left,Four-Seam,1,HitByPitch,Undefined,Undefined,Undefined,0,0,-2.0,3.0,93.0,,,
5,2024-06-15,MIL_OTT,Right,Sinker,1,InPlay,Undefined,Out,GroundBall,2,0,0.0,2.0,90.0,85.0,-10,40
6,2024-06-22,PIN_OWL,Left,Four-Seam,1,InPlay,Undefined,HomeRun,FlyBall,0,1,0.1,2.8,94.0,103.26,30,400
7,2024-06-22,PIN_OWL,Right,Changeup,4,BallCalled,Walk,Undefined,Undefined,0,0,-1.5,2.0,83.0,,,
8,2024-06-22,PIN_OWL,Right,Slider,1,InPlay,Undefined,Error,GroundBall,0,1,0.5,1.4,81.0,78.0,15,90
9,2024-06-22,PIN_OWL,Left,Four-Seam,2,InPlay,Undefined,Sacrifice,FlyBall,1,1,-0.4,3.0,92.0,88.0,0,300
10,2024-06-22,PIN_OWL,Right,,1,InPlay,Undefined,Double,LineDrive,0,0,0.0,2.5,NA,99.0,-30,320
11,2024-06-29,XXX_YYY,Right,Slider,1,StrikeSwinging,Undefined,Undefined,Undefined,0,0,NA,NA,80.0,,,
12,2024-06-29,XXX_YYY,Right,Four-Seam,2,InPlay,Undefined,Single,LineDrive,0,0,0.3,2.2,91.0,95.04,-30,200"""

CONSTANTS = {"Pitcher": "Doe, Alex", "PitcherTeam": "HAR_GUL", "SpinRate": 2200.0,
             "InducedVertBreak": 15.0, "HorzBreak": -8.0, "RelHeight": 5.8, "RelSide": 1.9,
             "VertApprAngle": -5.5, "Extension": 6.2}


def _value(text: str, dtype: str):
    if text in ("", "NA"):
        return "" if (text == "" and dtype == "string") else None
    if dtype == "bigint" or dtype == "int":
        return int(text)
    if dtype == "double":
        return float(text)
    return text


@pytest.fixture(scope="module")
def golden(spark):
    names = HEADER.split(",")
    types = {n: t.simpleString() for n, t in FEED_COLUMNS}
    rows = []
    for line in ROWS.splitlines():
        given = dict(zip(names, line.split(",")))
        row = []
        for n, _ in FEED_COLUMNS:
            if n in given:
                row.append(_value(given[n], types[n]))
            elif n in CONSTANTS:
                row.append(CONSTANTS[n])
            elif n in ("source_file", "PitchUID", "GameID"):
                row.append(f"{n}-{given['pitch_id']}")
            else:
                row.append(None)
        rows.append(tuple(row))
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    teams = spark.createDataFrame(TEAMS, "team_code string, team_name string")
    prepared = prepare_pitches(feed, teams)
    return feed, teams, prepared


def _by_date(df):
    return {str(r["game_date"]): r.asDict() for r in df.collect()}


SEASON = {
    "pitches": 11, "pa": 7, "ab": 5, "ip": 0.67, "earned_runs": 2, "era": 27.0, "hits": 2,
    "singles": 1, "doubles": 0, "triples": 0, "home_runs": 1, "strikeouts": 1, "walks": 1,
    "hit_by_pitch": 1, "strikes": 9, "whiffs": 2, "swings": 8, "ground_balls": 2, "fly_balls": 2,
    "balls_in_play": 5, "in_zone_count": None, "chases": None, "zone_swings": 6, "swing_pct": 72.7,
    "whiff_pct": 25.0, "strike_pct": 81.82, "strikeout_pct": 14.3, "walk_pct": 20.0,
    "ground_ball_pct": 40.0, "fly_ball_pct": 40.0, "zone_pct": 0.0, "chase_pct": 0.0,
    "zone_swing_pct": None, "first_pitch_strikes": 5, "first_pitch_strike_pct": 83.3,
}

GAMES = {
    "2024-06-15": {"pitches": 5, "pa": 3, "ab": 2, "ip": 0.67, "earned_runs": 0, "era": 0.0, "hits": 0,
                   "strikeouts": 1, "walks": 0, "hit_by_pitch": 1, "strikes": 4, "whiffs": 1, "swings": 3,
                   "ground_balls": 1, "fly_balls": 0, "balls_in_play": 1, "in_zone_count": 3, "chases": 1,
                   "zone_swings": 2, "swing_pct": 0.6, "whiff_pct": 33.3, "strike_pct": 0.8,
                   "strikeout_pct": 33.3, "walk_pct": 0.0, "ground_ball_pct": 100.0, "fly_ball_pct": 0.0,
                   "zone_pct": 60.0, "chase_pct": 33.3, "zone_swing_pct": 66.7,
                   "first_pitch_strikes": 2, "first_pitches": 3, "first_pitch_strike_pct": 66.7},
    "2024-06-22": {"pitches": 4, "pa": 4, "ab": 2, "ip": 0.33, "earned_runs": 2, "era": 54.0, "hits": 1,
                   "home_runs": 1, "walks": 1, "strikes": 3, "swings": 3, "ground_balls": 1,
                   "fly_balls": 2, "balls_in_play": 3, "in_zone_count": 3, "chases": 0, "zone_swings": 3,
                   "swing_pct": 0.8, "whiff_pct": 0.0, "strike_pct": 0.75, "strikeout_pct": 0.0,
                   "walk_pct": 50.0, "ground_ball_pct": 33.3, "fly_ball_pct": 66.7, "zone_pct": 75.0,
                   "chase_pct": 0.0, "zone_swing_pct": 100.0, "first_pitch_strikes": 2,
                   "first_pitches": 2, "first_pitch_strike_pct": 100.0},
    "2024-06-29": {"pitches": 2, "pa": 1, "ab": 1, "ip": 0.0, "earned_runs": 0, "era": None, "hits": 1,
                   "singles": 1, "strikes": 2, "whiffs": 1, "swings": 2, "balls_in_play": 1,
                   "in_zone_count": None, "chases": None, "zone_swings": 1, "swing_pct": 1.0,
                   "whiff_pct": 50.0, "strike_pct": 1.0, "zone_pct": 0.0, "chase_pct": 0.0,
                   "zone_swing_pct": None, "first_pitch_strikes": 1, "first_pitches": 1,
                   "first_pitch_strike_pct": 100.0},
}


def _check(got: dict, want: dict):
    for k, v in want.items():
        if v is None:
            assert got[k] is None, k
        else:
            assert got[k] is not None and math.isclose(got[k], v, abs_tol=1e-9), (k, got[k], v)


def test_season_line(golden):
    _, _, prepared = golden
    got = stats.season_stats(prepared).collect()
    assert len(got) == 1
    _check(got[0].asDict(), SEASON)


def test_game_lines(golden):
    _, teams, prepared = golden
    rows = with_opponent(prepared, team_lookup(teams))
    got = _by_date(stats.game_stats(rows))
    assert sorted(got) == sorted(GAMES)
    assert got["2024-06-15"]["opponent"] == "Millbrook Otters"
    assert got["2024-06-29"]["opponent"] is None
    for d, want in GAMES.items():
        _check(got[d], want)


def test_pick_list_and_log(golden):
    _, _, prepared = golden
    types = [r.pitch_type for r in selection.list_pitch_types(prepared).orderBy("position").collect()]
    assert types == ["All", "Fastball", "Slider", "Changeup"]
    log = {r.pitch_id: r.pitch_number for r in pitch_log.pitch_log(prepared).collect()}
    assert len(log) == 11 and log[11] == 10


def test_chart_points(golden):
    _, _, prepared = golden
    loc = sorted(r.pitch_id for r in charts.location_points(prepared).collect())
    assert loc == [1, 2, 3, 5, 6, 7, 8, 9, 12]
    out = sorted(r.pitch_id for r in charts.outcome_points(prepared).collect())
    assert out == [5, 6, 12]
    spray = {r.pitch_id: r for r in charts.spray_points(prepared).collect()}
    assert sorted(spray) == [6, 12]
    assert math.isclose(spray[6].hc_x, 200.0, abs_tol=1e-6) and math.isclose(spray[6].hc_y, 346.410162, abs_tol=1e-6)
    assert spray[6].exit_speed == 103.3 and spray[6].hit_type == "HomeRun" and spray[6].hit_rank == 4
    assert math.isclose(spray[12].hc_x, -100.0, abs_tol=1e-6) and math.isclose(spray[12].hc_y, 173.205081, abs_tol=1e-6)
    assert spray[12].exit_speed == 95.0


def test_rules_switch(golden):
    _, _, prepared = golden
    a = stats.season_stats(prepared, rules="corrected")
    b = stats.season_stats_corrected(prepared)
    assert a.exceptAll(b).count() == 0
    with pytest.raises(ValueError):
        stats.season_stats(prepared, rules="other")
    corrected = b.first()
    # Hit batters count as plate appearances; the double play's two outs count.
    assert corrected.pa == 8 and corrected.outs == 4 and corrected.ip == 1.33


def test_present_orders_nulls_last(spark):
    df = spark.createDataFrame([(None, 1), ("b", 2), ("a", 3)], "team string, v int")
    assert [r.team for r in stats.present(df, ["team"]).collect()] == ["a", "b", None]
