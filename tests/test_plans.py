"""Physical plans: no row-at-a-time Python UDF, and no step that funnels pitch rows into a
single partition."""

from __future__ import annotations

import inspect

import pytest

from pitchlab.plans import jobs

# Jobs whose single-partition step runs over provably small data: one row per distinct
# team (team pick-list), per distinct strikeout total (leaderboard) or the first pitch only
# (default selections).
SMALL_SINGLE_PARTITION = {"list_teams", "strikeout_leaders", "team_filter", "pitcher_selection",
                          "single_pitcher_report"}
# Jobs that train models or write output run actions while building the plan.
SKIP = {"pitch_type_classifier", "whiff_probability_model", "pitch_shape_clusters",
        "pitch_shape_summary", "dashboard_refresh"}

JOBS = sorted(
    name for name, fn in inspect.getmembers(jobs, inspect.isfunction)
    if not name.startswith("_") and fn.__module__ == jobs.__name__ and name not in SKIP
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in plan, "row-at-a-time Python UDF in the plan"
    if name not in SMALL_SINGLE_PARTITION:
        assert "SinglePartition" not in plan, "a step gathers rows into one partition"


def test_scan_prunes_columns_and_pushes_filters(spark, data_root):
    plan = _plan(jobs.pitch_counts(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(AutoPitchType), Not(EqualTo(AutoPitchType,))]" in plan
    assert "ReadSchema: struct<Date:string,Pitcher:string,PitcherTeam:string,AutoPitchType:string>" in plan
