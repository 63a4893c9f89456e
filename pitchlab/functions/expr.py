"""Column helpers that give pitch statistics their exact, order-independent meaning.

Everything here returns a Spark ``Column`` built from built-in expressions, so the helpers
stay inside whole-stage code generation and never leave the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used to sum doubles exactly: feed measures carry at most two decimals, so a decimal
# with six places holds them exactly and the sum no longer depends on row order.
EXACT_SCALE = 6
EXACT_TYPE = f"decimal(30,{EXACT_SCALE})"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_in(c: str | Column, values: Iterable[str]) -> Column:
    """Membership that is never null: a null value is simply not in the set."""
    return F.coalesce(col(c).isin(list(values)), F.lit(False))


def not_in(c: str | Column, values: Iterable[str]) -> Column:
    """Negated membership where a null value counts as not being in the set."""
    return ~is_in(c, values)


def finite(c: str | Column) -> Column:
    """The double value, with NaN and infinities turned into null."""
    x = col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)


def count_if(cond: Column) -> Column:
    """Rows where ``cond`` holds; null conditions do not count. Never null."""
    return F.coalesce(F.sum(F.when(cond, 1).otherwise(0)), F.lit(0)).cast("bigint")


def strict_count(cond: Column) -> Column:
    """Rows where ``cond`` holds, or null when ``cond`` is null on any row of the group."""
    flag = cond.cast("int")
    return F.when(
        F.count(flag) == F.count(F.lit(1)), F.coalesce(F.sum(flag), F.lit(0))
    ).cast("bigint")


def strict_sum(x: Column) -> Column:
    """Sum that is null as soon as one value of the group is null."""
    return F.when(F.count(x) == F.count(F.lit(1)), F.coalesce(F.sum(x), F.lit(0))).cast(
        "bigint"
    )


def zsum(x: Column) -> Column:
    """Sum skipping nulls, 0 when nothing is left."""
    return F.coalesce(F.sum(x), F.lit(0)).cast("bigint")


def z(x: str | Column) -> Column:
    """Null read as 0."""
    return F.coalesce(col(x), F.lit(0))


def exact_ratio(total: Column, count: Column) -> Column:
    """``total / count`` for an exact decimal total, divided with 18 decimal places and
    then turned into a double: ties such as 91.15 stay exact, and other values are within
    1e-18 of the true quotient. Null when the count is 0."""
    return F.try_divide(total.try_cast("decimal(38,18)"), count.cast("decimal(20,0)")).cast("double")


def exact_mean(c: str | Column) -> Column:
    """Mean of the non-null values, summed as decimals so the result is independent of
    row order and partitioning. Null when no value is left."""
    return exact_ratio(exact_sum(c), F.count(col(c)))


def exact_sum(c: str | Column) -> Column:
    """Order-independent decimal sum of the non-null values (null when none)."""
    return F.sum(col(c).try_cast(EXACT_TYPE))


def r_round(x: str | Column, digits: int) -> Column:
    """Round to ``digits`` places, picking the nearer of the two neighbouring values in
    double arithmetic and sending exact ties to the even neighbour.

    So 5.45 gives 5.4, 91.15 gives 91.2 and 12.5 at 0 places gives 12. Null stays null.
    """
    v = col(x)
    p = float(10**digits)
    scaled = v * F.lit(p)
    down = F.floor(scaled)
    lo = down / F.lit(p)
    hi = F.ceil(scaled) / F.lit(p)
    d_lo = v - lo
    d_hi = hi - v
    return (
        F.when(d_lo < d_hi, lo)
        .when(d_hi < d_lo, hi)
        .when(F.pmod(down, F.lit(2)) == 0, lo)
        .otherwise(hi)
        .cast("double")
    )


def ratio(a: Column, b: Column) -> Column:
    """a / b as a double, null when b is 0 or null."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def rate(a: Column, b: Column, scale: float, digits: int) -> Column:
    """``round(a / b * scale, digits)`` with the rounding of :func:`r_round`."""
    return r_round(ratio(a, b) * F.lit(float(scale)), digits)


def ends_with(c: str | Column, suffix: str) -> Column:
    """Exact, case-sensitive suffix test that is false for null."""
    return F.coalesce(col(c).endswith(suffix), F.lit(False))
