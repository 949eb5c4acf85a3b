"""Click-through rate (CTR) expressions at raw, reporting and storage precision."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, expr, floor, rint, when


def variant_ctr(clicks: Column, views: Column) -> Column:
    """Return the unrounded CTR used to evaluate tests, or 0 if there are no views."""
    return when(views > 0, clicks / views).otherwise(0.0)


def report_ctr(clicks: Column, impressions: Column) -> Column:
    """Return the exact CTR rounded half up to two decimals, or null if there are no impressions.

    Integer arithmetic avoids floating-point error: the double nearest 23/40 is just below 0.575.
    """
    return _rounded_quotient(clicks * 100, impressions) / 100


def percent_gap(first_ctr: Column, second_ctr: Column) -> Column:
    """Return the percentage lift of the first reported CTR over the second, to two decimals.

    Returns null if either is null or the second is 0.
    """
    first_pct, second_pct = (
        rint(ctr * 100).cast("bigint") for ctr in (first_ctr, second_ctr)
    )
    return _rounded_quotient((first_pct - second_pct) * 10_000, second_pct) / 100


def stored_ctr(ctr: Column) -> Column:
    """Round the exact binary value of a CTR to six decimals, with ties to even.

    ``ctr * 1e6`` is itself rounded and can produce a false tie. Splitting the value into a float
    and a remainder keeps both products exact, which gives the correct rounding direction.
    """
    high_part = ctr.cast("float").cast("double")
    scaled_floor = floor(ctr * 1e6)
    midpoint_diff = (high_part * 1e6 - (scaled_floor + 0.5)) + (ctr - high_part) * 1e6
    increment = when(midpoint_diff == 0, scaled_floor % 2).otherwise(
        (midpoint_diff > 0).cast("bigint")
    )
    return ((scaled_floor + increment).cast("decimal(10,0)") * expr("0.000001BD")).cast(
        "decimal(10,6)"
    )


def _rounded_quotient(numerator: Column, denominator: Column) -> Column:
    """Divide and round to an integer, ties away from zero; null unless ``denominator > 0``."""
    rounding_offset = when(numerator < 0, -denominator).otherwise(denominator)
    return when(
        denominator > 0,
        call_function("div", numerator * 2 + rounding_offset, denominator * 2),
    )
