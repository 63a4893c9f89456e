"""Per-pitch flags and recodes shared by every report.

Each function is one column expression over the feed's own column names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pitchlab.functions.expr import col, is_in

# Pitch calls on which the batter swung.
SWING_CALLS = ("FoulBallNotFieldable", "FoulBallFieldable", "StrikeSwinging", "InPlay")
# Pitch calls counted as strikes: every swing plus the called strike.
STRIKE_CALLS = ("StrikeCalled", "StrikeSwinging", "FoulBallNotFieldable", "FoulBallFieldable", "InPlay")
# Play results that are hits, in the fixed order used for ranking them.
HIT_RESULTS = ("Single", "Double", "Triple", "HomeRun")
# Play results that are not hits; the spray chart drops them.
NON_HIT_RESULTS = ("Out", "Undefined", "FieldersChoice", "StolenBase", "CaughtStealing", "Sacrifice", "Error")
# Play results the outcome chart drops; outs and hits stay.
NON_OUTCOME_RESULTS = ("CaughtStealing", "FieldersChoice", "Error", "StolenBase", "Sacrifice", "Undefined")
# Batted-ball kinds counted as balls in play.
BALL_IN_PLAY_TYPES = ("GroundBall", "FlyBall", "Popup", "LineDrive")
# Tracker pitch types folded into one fastball type.
FASTBALL_TYPES = ("Four-Seam", "Sinker")
FASTBALL = "Fastball"

# Strike zone used for the zone statistics: plate side and height in feet, bounds included.
ZONE_SIDE = (-1.0, 1.0)
ZONE_HEIGHT = (1.40, 3.6)

# Leading year-month-day text of the feed's Date column.
DATE_PREFIX = r"^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})"


def game_date(date_text: str | Column = "Date") -> Column:
    """Calendar date read from the start of the text; null when absent or impossible.

    Trailing text such as a time of day is ignored.
    """
    return F.try_to_date(F.regexp_extract(col(date_text), DATE_PREFIX, 1), "yyyy-M-d")


def pitch_type(auto_type: str | Column = "AutoPitchType") -> Column:
    """Four-Seam and Sinker become one Fastball type; anything else is unchanged."""
    c = col(auto_type)
    return F.when(c.isin(list(FASTBALL_TYPES)), F.lit(FASTBALL)).otherwise(c)


def is_typed(auto_type: str | Column = "AutoPitchType") -> Column:
    """True when the tracker gave the pitch a type: neither null nor the empty string."""
    c = col(auto_type)
    return c.isNotNull() & (c != F.lit(""))


def in_zone(side: str | Column = "PlateLocSide", height: str | Column = "PlateLocHeight",
            side_range: tuple[float, float] = ZONE_SIDE,
            height_range: tuple[float, float] = ZONE_HEIGHT) -> Column:
    """Three-valued strike-zone test: null when a coordinate is missing, unless the
    other coordinate already puts the pitch outside."""
    s, h = col(side), col(height)
    return (
        (s >= F.lit(side_range[0])) & (s <= F.lit(side_range[1]))
        & (h >= F.lit(height_range[0])) & (h <= F.lit(height_range[1]))
    )


def is_swing(call: str | Column = "PitchCall") -> Column:
    return is_in(call, SWING_CALLS)


def is_strike(call: str | Column = "PitchCall") -> Column:
    return is_in(call, STRIKE_CALLS)


def chase(zone: Column, swing: Column) -> Column:
    """1 for a swing outside the zone, null for a swing at an unlocated pitch, else 0."""
    return F.when(swing, (~zone).cast("int")).otherwise(F.lit(0))


def zone_swing(zone: Column, swing: Column) -> Column:
    """1 for a swing inside the zone, null for a swing at an unlocated pitch, else 0."""
    return F.when(swing, zone.cast("int")).otherwise(F.lit(0))


def hit_rank(result: str | Column = "PlayResult") -> Column:
    """1 to 4 for Single, Double, Triple and HomeRun; null for anything else."""
    c = col(result)
    rank = F.array_position(F.array(*[F.lit(h) for h in HIT_RESULTS]), c).cast("int")
    return F.when(rank > 0, rank)


def hit_type(result: str | Column = "PlayResult") -> Column:
    c = col(result)
    return F.when(c.isin(list(HIT_RESULTS)), c)


def spray_x(bearing: str | Column = "Bearing", distance: str | Column = "Distance") -> Column:
    """Field x coordinate of a batted ball; bearing 0 points to centre field."""
    return F.sin(col(bearing) * F.lit(3.141592653589793) / F.lit(180.0)) * col(distance)


def spray_y(bearing: str | Column = "Bearing", distance: str | Column = "Distance") -> Column:
    return F.cos(col(bearing) * F.lit(3.141592653589793) / F.lit(180.0)) * col(distance)
