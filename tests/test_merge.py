"""The current-pitch upsert: any batching or order of deliveries, and reruns, give the
same table as merging everything at once."""

from __future__ import annotations

import pytest

from pitchlab.operators.feed import latest_versions, quarantined_rows, write_quarantine


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_quarantine_keeps_every_column(spark, data_root, tmp_path):
    feed = spark.read.parquet(f"{data_root}/odd/pitch_feed.parquet")
    table = write_quarantine(feed, str(tmp_path / "quarantine"))
    assert table.columns == [*feed.columns, "reason"]
    assert table.count() > 0
    assert _same(table, quarantined_rows(feed))
    none = write_quarantine(feed.limit(0), str(tmp_path / "empty"))
    assert none.columns == table.columns and none.count() == 0


def test_merge_of_own_output_is_stable(spark, data_root):
    feed = spark.read.parquet(f"{data_root}/odd/pitch_feed.parquet")
    once = latest_versions(feed)
    assert _same(latest_versions(once), once)
    assert _same(latest_versions(feed.unionByName(feed)), once)
