"""Selecting one pitcher's pitches, and the pick-lists a dashboard offers.

Pick-lists keep the order in which values first appear in the feed: each value's smallest
pitch id, then a position numbered over the (few) distinct values of each list.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "All"
DEFAULT_START = dt.date(2024, 6, 1)


@dataclass(frozen=True)
class Selection:
    """A dashboard selection. ``pitch_type`` and ``batter_side`` of 'All' test nothing;
    ``end_date`` None means the day the job runs."""

    team: str
    pitcher: str
    pitch_type: str = ALL
    batter_side: str = ALL
    start_date: dt.date = DEFAULT_START
    end_date: dt.date | None = None

    def predicate(self) -> Column:
        end = F.lit(self.end_date) if self.end_date is not None else F.current_date()
        cond = (
            (F.col("team") == F.lit(self.team))
            & (F.col("Pitcher") == F.lit(self.pitcher))
            & (F.col("game_date") >= F.lit(self.start_date))
            & (F.col("game_date") <= end)
        )
        if self.pitch_type != ALL:
            cond = cond & (F.col("pitch_type") == F.lit(self.pitch_type))
        if self.batter_side != ALL:
            cond = cond & (F.col("BatterSide") == F.lit(self.batter_side))
        return cond


def filter_team(prepared: DataFrame, team_name: str) -> DataFrame:
    """Prepared pitches of the team with this display name (an unmapped code matches
    only itself)."""
    return prepared.filter(F.col("team") == F.lit(team_name))


def filter_pitches(prepared: DataFrame, selection: Selection) -> DataFrame:
    """Rows matching the selection; null dates or null tested values drop out."""
    return prepared.filter(F.coalesce(selection.predicate(), F.lit(False)))


def _first_seen(df: DataFrame, keys: list[str], within: list[str]) -> DataFrame:
    firsts = df.groupBy(*keys).agg(F.min("pitch_id").alias("_first"))
    order = Window.partitionBy(*within).orderBy("_first") if within else Window.orderBy("_first")
    return firsts.select(*keys, F.row_number().over(order).cast("int").alias("position"))


def list_teams(named_feed: DataFrame) -> DataFrame:
    """Distinct team names in order of first appearance, untyped pitches included.

    The numbering window runs over one row per team."""
    return _first_seen(named_feed, ["team"], [])


def list_pitchers(prepared: DataFrame) -> DataFrame:
    """Each team's pitchers in order of first appearance."""
    return _first_seen(prepared, ["team", "Pitcher"], ["team"])


def list_pitch_types(prepared: DataFrame, include_all: bool = True) -> DataFrame:
    """Each team's pitch types in order of first appearance, led by 'All' at position 0."""
    types = _first_seen(prepared, ["team", "pitch_type"], ["team"])
    if not include_all:
        return types
    leads = prepared.select("team").distinct().select(
        "team", F.lit(ALL).alias("pitch_type"), F.lit(0).alias("position")
    )
    return leads.unionByName(types)
