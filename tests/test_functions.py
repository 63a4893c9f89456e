"""Column helpers and per-pitch rules on small rows built here, odd cases included."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from pitchlab.functions.expr import exact_mean, finite, is_in, r_round, strict_count
from pitchlab.functions.pitch import chase, game_date, hit_rank, in_zone, is_swing, pitch_type


def _one(spark, expr, schema, rows):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


@pytest.mark.parametrize("x,d,want", [
    (5.45, 1, 5.4), (91.15, 1, 91.2), (12.5, 0, 12.0), (13.5, 0, 14.0), (0.15, 1, 0.1),
    (0.25, 1, 0.2), (0.35, 1, 0.3), (-2.5, 0, -2.0), (2.675, 2, 2.67), (1.005, 2, 1.0),
    (7.0, 1, 7.0), (None, 1, None),
])
def test_r_round(spark, x, d, want):
    got = _one(spark, r_round("x", d), "x double", [(x,)])[0]
    if want is None:
        assert got is None
    else:
        assert got == want


def test_r_round_matches_python_rule(spark):
    """Brute force: the documented rule in plain Python over many values."""
    import random

    rnd = random.Random(3)
    xs = [round(rnd.uniform(-300, 300), rnd.choice([2, 3, 4])) for _ in range(2000)]
    xs += [k / 20 for k in range(-200, 200)]

    def rule(x, d):
        p = 10.0 ** d
        lo, hi = math.floor(x * p) / p, math.ceil(x * p) / p
        if x - lo < hi - x:
            return lo
        if hi - x < x - lo:
            return hi
        return lo if math.floor(x * p) % 2 == 0 else hi

    got = _one(spark, r_round("x", 1), "x double", [(x,) for x in xs])
    assert got == [rule(x, 1) for x in xs]


def test_game_date_reads_leading_date(spark):
    rows = [("2025-6-5",), ("2025-06-15 19:00:00",), ("6/15/25",), ("",), ("TBD",),
            ("2025-06-31",), (None,), ("2025-02-29",), ("2024-02-29",), (" 2025-06-15",)]
    got = _one(spark, game_date("d"), "d string", rows)
    assert got == [dt.date(2025, 6, 5), dt.date(2025, 6, 15), None, None, None, None, None, None,
                   dt.date(2024, 2, 29), None]


def test_pitch_type_merge_is_exact(spark):
    rows = [("Four-Seam",), ("Sinker",), ("sinker",), ("Slider",), ("",), (None,)]
    assert _one(spark, pitch_type("t"), "t string", rows) == [
        "Fastball", "Fastball", "sinker", "Slider", "", None]


def test_in_zone_is_three_valued(spark):
    rows = [(0.0, 2.0), (1.0, 3.6), (-1.0, 1.4), (None, 2.0), (5.0, None), (None, None), (0.5, 5.0)]
    got = _one(spark, in_zone("s", "h"), "s double, h double", rows)
    assert got == [True, True, True, None, False, None, False]


def test_chase_flag(spark):
    rows = [("StrikeSwinging", 3.0, 2.0), ("StrikeSwinging", 0.0, 2.0), ("StrikeSwinging", None, 2.0),
            ("BallCalled", None, None), (None, 3.0, 2.0)]
    df = spark.createDataFrame(rows, "c string, s double, h double")
    got = [r[0] for r in df.select(chase(in_zone("s", "h"), is_swing("c"))).collect()]
    assert got == [1, 0, None, 0, 0]


def test_is_in_never_null(spark):
    got = _one(spark, is_in("c", ["a"]), "c string", [("a",), ("b",), (None,)])
    assert got == [True, False, False]


def test_strict_count_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (1, None), (2, "a"), (2, "b")], "g int, v string")
    got = dict(df.groupBy("g").agg(strict_count(F.col("v") == "a").alias("n")).collect())
    assert got == {1: None, 2: 1}


def test_exact_mean_and_finite(spark):
    rows = [(91.1,), (91.2,), (float("nan"),), (None,), (float("inf"),)]
    df = spark.createDataFrame(rows, "x double").select(finite("x").alias("x"))
    mean = df.agg(exact_mean("x")).first()[0]
    assert mean == 91.15
    assert df.agg(r_round(exact_mean("x"), 1)).first()[0] == 91.2
    empty = spark.createDataFrame([(None,)], "x double").agg(exact_mean("x")).first()[0]
    assert empty is None


def test_hit_rank(spark):
    rows = [("Single",), ("Double",), ("Triple",), ("HomeRun",), ("Out",), ("",), (None,)]
    assert _one(spark, hit_rank("r"), "r string", rows) == [1, 2, 3, 4, None, None, None]
