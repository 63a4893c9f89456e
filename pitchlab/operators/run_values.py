"""What each pitch was worth in runs.

A game state is the outs and the count before a pitch. Its run expectancy is the mean number of runs
that score from there to the end of the half-inning, over the whole league. A pitch is worth the runs
that score on it plus the change in expectancy that it brings about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitchlab.functions.expr import r_round, z
from pitchlab.operators.feed import latest_versions

HALF_INNING = ["GameID", "Inning", "TopBottom"]
STATE = ["Outs", "Balls", "Strikes"]
# Values are summed as decimals, so that a sum doesn't depend on the order of its rows.
VALUE_TYPE = "decimal(38,15)"


def _state() -> Column:
    """The state as one value, in which nulls equal each other."""
    return F.struct(*[F.col(c) for c in STATE])


def innings(feed: DataFrame, columns: list[str]) -> DataFrame:
    """The current version of every pitch with the runs from it to the end of its half-inning
    (``runs_to_come``, its own included) and the state before the next pitch (``next_state``, null
    after the last one). ``columns`` of the feed are kept.

    A window holds the pitches of one half-inning.
    """
    needed = ["PitchUID", "pitch_id", "source_file", "ingested_at", "PitchNo", "RunsScored", *HALF_INNING, *STATE]
    current = latest_versions(feed.select(*dict.fromkeys([*needed, *columns])))
    order = Window.partitionBy(*HALF_INNING).orderBy("PitchNo", "PitchUID")
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return current.select(
        *dict.fromkeys(["PitchUID", *columns]), _state().alias("state"), z("RunsScored").alias("runs"),
        F.sum(z("RunsScored")).over(rest).alias("runs_to_come"), F.lead(_state()).over(order).alias("next_state"))


def run_expectancy(pitches: DataFrame) -> DataFrame:
    """One row per state that occurs in ``pitches`` (from :func:`innings`): ``Outs``, ``Balls``,
    ``Strikes``, ``pitches`` and ``expectancy``."""
    return pitches.groupBy("state").agg(
        F.count(F.lit(1)).alias("pitches"), F.avg("runs_to_come").alias("expectancy")
    ).select("state.*", "pitches", "expectancy")


def with_run_value(pitches: DataFrame, expectancy: DataFrame) -> DataFrame:
    """``pitches`` with ``run_value``: positive when more runs scored than expected. The table of
    states is small, and Spark sends it to every task."""
    def of(column: str) -> DataFrame:
        return expectancy.select(_state().alias(column), F.col("expectancy").alias(f"{column}_runs"))

    known = pitches.join(of("state"), "state").join(of("next_state"), "next_state", "left")
    value = F.col("runs") + z("next_state_runs") - F.col("state_runs")
    return known.withColumn("run_value", value).drop("state_runs", "next_state_runs")


def run_values(rows: DataFrame, by: list[str]) -> DataFrame:
    """Pitches, total run value and run value per 100 pitches of each group of ``rows``."""
    total = F.sum(F.col("run_value").cast(VALUE_TYPE)).cast("double")
    return rows.groupBy(*by).agg(F.count(F.lit(1)).alias("pitches"), total.alias("total")).select(
        *by, "pitches", r_round("total", 6).alias("run_value"),
        r_round(F.col("total") / F.col("pitches") * 100, 6).alias("run_value_per_100"))
