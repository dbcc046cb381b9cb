"""Integer parsing and rate calculations with exact rounding.

Published rates have four decimal places and are compared with thresholds, where floating-point error matters:
``100 * (0.12 - 0.11) >= 1`` is false with doubles. All arithmetic here therefore uses integer basis points
(0.0001) and converts to a double only at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cohortwise.functions.text import matches

BASIS_POINTS = 10_000


def parse_whole_number(text: Column, data_type: str = "bigint") -> Column:
    """Parse an optionally signed integer. Return null if the text is invalid or overflows ``data_type``."""
    return F.when(matches(text, "[+-]?[0-9]+"), text.try_cast(data_type))


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two counts, rounding half up to four decimal places. Return null if ``denominator`` is 0."""
    return (
        _divide_half_up(_to_column(numerator) * BASIS_POINTS, _to_column(denominator))
        / BASIS_POINTS
    )


def to_basis_points(rounded_rate: Column | str) -> Column:
    """Convert a rate with four decimal places to exact integer basis points."""
    return F.rint(_to_column(rounded_rate) * BASIS_POINTS).cast("bigint")


def percentage_point_diff(rounded_rate: Column | str, baseline: Column | str) -> Column:
    """Subtract a rounded baseline from a rounded rate and return the difference in percentage points."""
    return (to_basis_points(rounded_rate) - to_basis_points(baseline)) / 100


def share_change_points(
    count: str, total: str, previous_count: str, previous_total: str
) -> Column:
    """Return ``count / total - previous_count / previous_total`` in percentage points, rounding half away from zero.

    The shares are cross-multiplied as high-precision decimals, so counts up to 10^15 stay exact.
    """
    num, denom, prev_num, prev_denom = (
        F.col(name).cast("decimal(15,0)")
        for name in (count, total, previous_count, previous_total)
    )
    difference = num * prev_denom - prev_num * denom
    abs_change_bps = _divide_half_up(
        F.abs(difference) * BASIS_POINTS, denom * prev_denom
    )
    return F.when(difference < 0, -abs_change_bps).otherwise(abs_change_bps) / 100


def _divide_half_up(dividend: Column, divisor: Column) -> Column:
    return F.when(
        divisor > 0,
        F.call_function("div", dividend + dividend + divisor, divisor + divisor),
    )


def _to_column(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
