"""Laws the reports must keep, brute-force checks and quality of the learned views."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from pitchlab.operators import  numbering, stats
from pitchlab.plans import jobs


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.01"


def test_numbering_matches_window_for_small_blocks(spark):
    """Block-wise numbering equals a plain row_number, even with tiny blocks and null keys."""
    from pyspark.sql import Window

    rows = [(k, i * 7 + (k or 0)) for k in (None, 1, 2) for i in range(60)]
    df = spark.createDataFrame(rows, "k int, pitch_id bigint")
    got = numbering.number_rows(df, ["k"], out="n", block_bits=3)
    want = df.withColumn("w", F.row_number().over(Window.partitionBy("k").orderBy("pitch_id")))
    joined = got.join(want, "pitch_id")
    assert joined.filter(F.col("n") != F.col("w")).count() == 0
    assert joined.count() == len(rows)


def test_game_counts_sum_to_season(spark, sf01):
    season = jobs.season_counting_stats(spark, sf01)
    games = jobs.game_line(spark, sf01).groupBy("team", "Pitcher").agg(F.sum("pitches").alias("p"))
    key = F.struct("team", "Pitcher")
    joined = season.withColumn("_k", key).join(games.withColumn("_k", key).drop("team", "Pitcher"), "_k")
    assert joined.filter(F.col("pitches") != F.col("p")).count() == 0


def test_swing_ordering(spark, sf01):
    s = jobs.season_counting_stats(spark, sf01)
    bad = s.filter((F.col("whiffs") > F.col("swings")) | (F.col("swings") > F.col("strikes"))
                   | (F.col("strikes") > F.col("pitches")))
    assert bad.count() == 0


def test_spray_distance_law(spark, sf01):
    rows = jobs.spray_coordinates(spark, sf01).join(
        spark.read.parquet(f"{sf01}/pitch_feed.parquet").select("pitch_id", "Distance"), "pitch_id"
    ).filter(F.col("hc_x").isNotNull())
    err = rows.select(F.max(F.abs(F.col("hc_x") ** 2 + F.col("hc_y") ** 2 - F.col("Distance") ** 2)))
    assert err.first()[0] < 1e-6


def test_filter_first_equals_grouped(spark, sf01):
    rows = jobs._rows(spark, sf01)
    first = rows.orderBy("pitch_id").select("team", "Pitcher").first()
    one = rows.filter((F.col("team") == first.team) & (F.col("Pitcher") == first.Pitcher))
    a = stats.season_stats(one)
    b = stats.season_stats(rows).filter((F.col("team") == first.team) & (F.col("Pitcher") == first.Pitcher))
    assert a.exceptAll(b).count() == 0 and a.count() == 1


def test_approx_percentiles_within_rank_tolerance(spark, sf01):
    got = {(r.team, r.Pitcher, r.pitch_type): r for r in jobs.approx_velocity_percentiles(spark, sf01).collect()}
    rows = jobs._rows(spark, sf01).filter(F.col("RelSpeed").isNotNull())
    values = rows.groupBy("team", "Pitcher", "pitch_type").agg(F.sort_array(F.collect_list("RelSpeed")).alias("v"))
    for r in values.collect():
        g = got[(r.team, r.Pitcher, r.pitch_type)]
        v = r.v
        n = len(v)
        assert g.n == n
        tol = math.ceil(0.01 * n)
        for q, est in ((0.5, g.p50_velocity), (0.9, g.p90_velocity)):
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == est]
            assert ranks and min(abs(k - exact_rank) for k in ranks) <= tol


def test_approx_batters_within_tolerance(spark, sf01):
    got = jobs.approx_batters_faced(spark, sf01)
    exact = jobs._rows(spark, sf01).groupBy("team", "Pitcher").agg(
        F.countDistinct("BatterId").alias("exact"), F.count(F.lit(1)).alias("p"))
    key = F.struct("team", "Pitcher")
    j = got.withColumn("_k", key).join(exact.withColumn("_k", key).drop("team", "Pitcher"), "_k")
    for r in j.collect():
        assert r.pitches == r.p
        if r.exact <= 20:
            assert r.batters == r.exact
        else:
            assert abs(r.batters - r.exact) <= 0.1 * r.exact


def test_strikeout_leaders_keep_ties(spark, sf01):
    leaders = jobs.strikeout_leaders(spark, sf01, k=3).collect()
    assert leaders
    cut = max(r["rank"] for r in leaders)
    assert cut <= 3
    all_lines = jobs._rows(spark, sf01).groupBy("team", "Pitcher").agg(
        F.count_if(F.col("KorBB") == "Strikeout").alias("k")).collect()
    for r in leaders:
        assert r["rank"] == 1 + sum(1 for a in all_lines if a.k > r.strikeouts)
    worst = min(r.strikeouts for r in leaders)
    assert len(leaders) == sum(1 for a in all_lines if a.k >= worst)


def test_pitch_type_classifier_quality(spark, sf01):
    pred = jobs.pitch_type_classifier(spark, sf01)
    feed = spark.read.parquet(f"{sf01}/pitch_feed.parquet").select("pitch_id", "AutoPitchType")
    scored = pred.join(feed, "pitch_id")
    held = scored.filter("held_out")
    acc = held.agg(F.avg((F.col("predicted_type") == F.col("AutoPitchType")).cast("double"))).first()[0]
    assert acc >= 0.8
    untyped = scored.filter(~F.col("held_out"))
    assert untyped.filter(F.col("AutoPitchType").isNull() | F.col("AutoPitchType").isin("", "Other")).count() == untyped.count()


def test_pitch_shape_clusters_label_every_pitch(spark, sf01):
    """Every pitch sits in a cluster; numbering is 0..k-1 by mean velocity per pitcher."""
    out = jobs.pitch_shape_clusters(spark, sf01)
    assert out.filter(F.col("cluster").isNull() | (F.col("cluster") < 0) | (F.col("cluster") > 3)).count() == 0
    rows = jobs._rows(spark, sf01).select("pitch_id", "RelSpeed")
    means = out.join(rows, "pitch_id").groupBy("team", "Pitcher", "cluster").agg(F.avg("RelSpeed").alias("v")).collect()
    by_pitcher = {}
    for r in means:
        by_pitcher.setdefault((r.team, r.Pitcher), []).append((r.cluster, r.v))
    assert by_pitcher
    assert all([v for _, v in sorted(found)] == sorted(v for _, v in found) for found in by_pitcher.values())
