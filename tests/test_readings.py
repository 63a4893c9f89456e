"""Tracker offsets by venue and revised game lines, on rows made up for the test and against plain solutions."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from pitchlab.operators import outlook, readings
from pitchlab.plans import jobs

READ = "GameID string, team string, Pitcher string, pitch_type string, PitcherThrows string, RelSpeed double"
GAMES = "GameID string, game_pk long, venue string"


def plain_levels(rows: list[tuple]) -> dict:
    """From (group, venue, speed): each group's level and set, by a dense least-squares solution for each set."""
    near = defaultdict(set)
    for group, venue, _ in rows:
        near[0, group].add((1, venue))
        near[1, venue].add((0, group))
    found, left = {}, set(near)
    while left:
        inside, stack = set(), [next(iter(left))]
        while stack:
            if (node := stack.pop()) not in inside:
                inside.add(node)
                stack += near[node]
        left -= inside
        groups, venues = (sorted((x for side, x in inside if side == s), key=repr) for s in (0, 1))
        mine = [r for r in rows if (0, r[0]) in inside]
        table = np.zeros((len(mine) + 1, len(groups) + len(venues)))
        for i, (group, venue, _) in enumerate(mine):
            table[i, groups.index(group)] = table[i, len(groups) + venues.index(venue)] = 1
        table[-1, len(groups):] = table[:-1, len(groups):].sum(0)
        levels = np.linalg.lstsq(table, np.array([speed for *_, speed in mine] + [0]), rcond=None)[0]
        found |= {g: (levels[i], min(venues)) for i, g in enumerate(groups)}
    return found


def levels(found) -> dict:
    return {(r.team, r.Pitcher, r.pitch_type): (r.adjusted_velocity, r.venue_set) for r in found.collect()}


def assert_levels(found: dict, wanted: dict) -> None:
    assert found.keys() == wanted.keys()
    assert {k: v[1] for k, v in found.items()} == {k: v[1] for k, v in wanted.items()}
    assert [found[k][0] for k in wanted] == pytest.approx([v[0] for v in wanted.values()], abs=1e-7)


def test_levels_over_a_chain_of_venues_and_an_island(spark):
    """Each pitcher links two fields of a long chain; two more fields are linked with none of these."""
    draw, rows = np.random.default_rng(2), []
    for i in range(25):
        rows += [(f"g{v}", "T", None if i == 3 else f"p{i}", "Fastball", "Right", 90 + i / 5 + v % 4 + draw.normal())
                 for v in (i, i + 1) for _ in range(draw.integers(1, 9))]
    rows += [("g100", "T", "far", "Fastball", "Right", 95.0), ("g101", "T", "far", "Fastball", "Right", 93.0),
             ("nowhere", "T", "lost", "Fastball", "Right", 91.0), ("g1", "T", "p1", "Fastball", "Right", 0.0)]
    games = [(f"g{v}", v, f"field {v:03}") for v in (*range(26), 100, 101)] + [("g5", 500, "later"), ("nowhere", 1, None)]
    schedule = spark.createDataFrame(games, GAMES)
    found = levels(readings.venue_adjusted_velocity(spark.createDataFrame(rows, READ), schedule))
    kept = [(r[1:4], f"field {int(r[0][1:]):03}", r[5]) for r in rows if r[0] != "nowhere" and r[5] > 0]
    assert_levels(found, plain_levels(kept))
    assert readings.venue_adjusted_velocity(spark.createDataFrame([], READ), schedule).count() == 0


@pytest.mark.parametrize("store", ["sf0.01", "odd"])
def test_levels_equal_a_dense_solution(spark, data_root, store):
    table_dir = f"{data_root}/{store}"
    rows = jobs._current_columns(spark, table_dir, "GameID", "Pitcher", "PitcherThrows", "RelSpeed")
    wild = jobs.tracking_misreads(spark, table_dir).where("measure = 'RelSpeed'").select("pitch_id")
    games = spark.read.parquet(f"{table_dir}/games.parquet").groupBy("GameID").agg(F.min_by("venue", "game_pk").alias("venue"))
    kept = rows.where("RelSpeed is not null").join(wild, "pitch_id", "left_anti").join(games, "GameID").where("venue is not null")
    wanted = plain_levels([((r.team, r.Pitcher, r.pitch_type), r.venue, r.RelSpeed) for r in kept.collect()])
    assert_levels(levels(jobs.venue_adjusted_velocity(spark, table_dir)), wanted)


def test_a_line_whose_pitches_move_to_another_name_ends_in_zeros(spark):
    day = lambda n: dt.datetime(2025, 6, n, 23, 30, tzinfo=dt.timezone.utc)
    copies = [("a", 1, day(2), "Poe"), ("b", 2, day(2), "Poe"), ("a", 3, day(3), "Poe"), ("a", 4, day(5), "Lee"), ("b", 5, day(5), "Lee")]
    feed = spark.createDataFrame([(*c, "f.csv", "T", dt.date(2025, 6, 1), "Strikeout", None, 1) for c in copies],
                                 "PitchUID string, pitch_id long, ingested_at timestamp, Pitcher string, source_file string, "
                                 "team string, game_date date, KorBB string, PlayResult string, RunsScored int")
    found = outlook.stat_line_revisions(outlook.known_versions(feed)).orderBy("Pitcher", "known_on").collect()
    assert [(r.Pitcher, r.known_on.day, r.revision, r.pitches, r.strikeouts, r.earned_runs) for r in found] == [
        ("Lee", 5, 0, 2, 2, 0), ("Poe", 2, 0, 2, 2, 0), ("Poe", 5, 1, 0, 0, 0)]
