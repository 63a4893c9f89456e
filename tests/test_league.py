"""Run values, workload, ranks and similar arsenals on a few rows made up for the test."""

from __future__ import annotations

import datetime as dt
import tracemalloc
from collections import defaultdict

import numpy as np
import pytest

from pitchlab.operators import ranking, run_values, similarity, workload
from pitchlab.plans import jobs
from tests.test_edge_cases import feed_of

ROSTER = "pitcher_id long, pitcher_name string, team_code string, roster_from date"


def test_run_values_follow_a_half_inning(spark):
    """Two half-innings: one run on the third pitch of the first, none in the second."""
    states = [(0, 0, 0, 0), (0, 0, 1, None), (0, 1, 1, 1), (1, 0, 0, 0)]
    rows = [{"GameID": "g", "Inning": 1, "TopBottom": half, "PitchNo": i, "Outs": outs, "Balls": balls, "Strikes": strikes,
             "RunsScored": runs if half == "Top" else 0}
            for half in ("Top", "Bottom") for i, (outs, balls, strikes, runs) in enumerate(states)]
    rows.append({**rows[2], "GameID": "other", "RunsScored": 3, "Outs": None})
    pitches = run_values.innings(feed_of(spark, rows), ["GameID", "TopBottom", "PitchNo"]).cache()
    expectancy = run_values.run_expectancy(pitches)
    assert {tuple(r)[:3]: r.expectancy for r in expectancy.collect()} == {
        (0, 0, 0): 0.5, (0, 0, 1): 0.5, (0, 1, 1): 0.5, (1, 0, 0): 0, (None, 1, 1): 3}
    values = run_values.with_run_value(pitches, expectancy).collect()
    assert {(r.GameID, r.TopBottom, r.PitchNo): r.run_value for r in values} == {
        ("g", "Top", 0): 0, ("g", "Top", 1): 0, ("g", "Top", 2): 0.5, ("g", "Top", 3): 0,
        ("g", "Bottom", 0): 0, ("g", "Bottom", 1): 0, ("g", "Bottom", 2): -0.5, ("g", "Bottom", 3): 0, ("other", "Top", 2): 0}


def test_run_values_equal_a_plain_loop(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/sf0.001/pitch_feed.parquet")
    pitches = run_values.innings(feed, ["GameID", "Inning", "TopBottom"]).cache()
    found = run_values.with_run_value(pitches, run_values.run_expectancy(pitches)).select("PitchUID", "run_value").collect()
    latest = {}
    for r in feed.collect():
        order = r.ingested_at, r.source_file.endswith("_verified.csv"), r.pitch_id
        latest[r.PitchUID] = max(latest.get(r.PitchUID, (order, r)), (order, r), key=lambda x: x[0])
    halves, to_come = defaultdict(list), defaultdict(list)
    for _, r in latest.values():
        halves[r.GameID, r.Inning, r.TopBottom].append(r)
    state = lambda r: (r.Outs, r.Balls, r.Strikes)
    for half in halves.values():
        half.sort(key=lambda r: (r.PitchNo, r.PitchUID))
        for i, r in enumerate(half):
            to_come[state(r)].append(sum(x.RunsScored or 0 for x in half[i:]))
    mean = {s: np.mean(runs) for s, runs in to_come.items()}
    wanted = {r.PitchUID: (r.RunsScored or 0) + (mean[state(half[i + 1])] if i + 1 < len(half) else 0) - mean[state(r)]
              for half in halves.values() for i, r in enumerate(half)}
    assert {r.PitchUID: r.run_value for r in found} == pytest.approx(wanted, abs=1e-9)


def test_missing_ids_are_found_only_where_the_roster_is_clear(spark):
    day = dt.date(2025, 6, 1)
    roster = [(1, "Núñez, Al", "AAA_AAA", day), (1, "Núñez, Alan", "AAA_AAA", dt.date(2025, 7, 1)), (2, "Poe, Lee", "AAA_AAA", day),
              (3, "Poe, Lee", "AAA_AAA", day), (4, "Poe, Lee", "BBB_BBB", day)]
    rows = [("NÚÑEZ, AL ", "aaa_aaa", None), ("Nunez, Al", "AAA_AAA", None), ("Poe, Lee", "AAA_AAA", None),
            ("poe, lee", "BBB_BBB", None), ("Al N.", "AAA_AAA", 1), ("New ", "AAA_AAA", 9), (None, "AAA_AAA", None)]
    feed = feed_of(spark, [dict(zip(("Pitcher", "PitcherTeam", "PitcherId"), r)) for r in rows])
    found = workload.pitcher_identity(feed, spark.createDataFrame(roster, ROSTER)).orderBy("pitch_id").collect()
    assert [tuple(r)[1:] for r in found] == [
        (1, "Núñez, Alan", "roster"), (None, "Nunez, Al", "none"), (None, "Poe, Lee", "none"), (4, "Poe, Lee", "roster"),
        (1, "Núñez, Alan", "feed"), (9, "New ", "feed"), (None, None, "none")]


def test_workload_counts_calendar_days(spark):
    dates = ["2025-06-09"] * 3 + ["2025-06-10"] + ["2025-06-16"] * 2 + ["2025-07-01", "unreadable"]
    rows = [{"PitcherId": 5, "Date": d, "GameID": f"g{d}", "PitchUID": f"p{i}"} for i, d in enumerate(dates)]
    again = [{**r, "source_file": "later"} for r in rows[:4]]
    games = spark.createDataFrame([("gunreadable", dt.date(2025, 7, 3))], "GameID string, game_date date")
    for feed in (rows, rows + again):
        found = workload.pitcher_workload(feed_of(spark, feed), games, spark.createDataFrame([], ROSTER))
        assert [tuple(r)[1:] for r in found.orderBy("game_date").collect()] == [
            (dt.date(2025, 6, 9), 3, None, 3, 1), (dt.date(2025, 6, 10), 1, 0, 4, 2), (dt.date(2025, 6, 16), 2, 5, 3, 2),
            (dt.date(2025, 7, 1), 1, 14, 1, 1), (dt.date(2025, 7, 3), 1, 1, 2, 2)]


def test_percentiles_of_ties_and_single_rows(spark):
    draw = np.random.default_rng(1)
    values = {"a": draw.integers(0, 40, 500).tolist(), "b": [3], "c": [1, 1, 1]}
    rows = spark.createDataFrame([(g, float(v)) for g, x in values.items() for v in x], "measure string, value double")
    found = {(r.measure, r.value): (r.rows, r.percentile) for r in ranking.with_percentile(rows, "measure", "value").collect()}
    assert found == {(g, v): (len(x), 100 * sum(y < v for y in x) / (len(x) - 1) if len(x) > 1 else None)
                     for g, x in values.items() for v in x}


def test_similar_pitchers_equal_a_full_search(spark, data_root):
    rows = jobs._current_rows(spark, f"{data_root}/sf0.01")
    vectors = {(r.team, r.Pitcher): np.array(r.vector) for r in similarity.arsenal_vectors(rows).collect()}
    found = defaultdict(list)
    for r in similarity.similar_pitchers(rows, count=3, block_rows=5).orderBy("rank").collect():
        found[r.team, r.Pitcher].append(((r.similar_team, r.similar_pitcher), r.distance))
    assert found.keys() == vectors.keys() and len(vectors) > 10
    for who, near in found.items():
        wanted = sorted(np.linalg.norm(vectors[who] - v) for other, v in vectors.items() if other != who)[:3]
        assert [d for _, d in near] == pytest.approx(wanted, abs=1e-5)
        assert [np.linalg.norm(vectors[who] - vectors[other]) for other, _ in near] == pytest.approx(wanted, abs=1e-5)


def test_every_pitch_type_has_a_grade(spark, data_root):
    table_dir = f"{data_root}/sf0.001"
    found, wanted = jobs.pitch_quality_model(spark, table_dir), jobs.pitch_run_values(spark, table_dir)
    keys = lambda df: {(r.team, r.Pitcher, r.pitch_type): r.pitches for r in df.collect()}
    assert keys(found) == keys(wanted) and found.where("grade is null").count() == 0


def test_comparing_blocks_of_pitchers_takes_little_memory():
    vectors = np.random.default_rng(1).normal(size=(2000, 56))
    tracemalloc.start()
    near, distance = similarity.nearest_rows(vectors, vectors, np.arange(2000), 3)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 2000 * 2000 * 8  # less than one distance for each pair
    for i in (0, 199, 200, 1999):
        apart = np.linalg.norm(vectors - vectors[i], axis=1)
        apart[i] = np.inf
        assert near[i].tolist() == np.argsort(apart)[:3].tolist()
        assert np.allclose(distance[i], np.sort(apart)[:3], atol=1e-6)
