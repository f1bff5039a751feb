"""Means and percentages that round deterministically on any cluster.

Floating-point sums depend on the order of addition, so a tie such as 3.875 can round either way.
To avoid this, sums are accumulated as decimals and divided using integer arithmetic.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BILLION = 1e9
# At or above this magnitude, a double has too little fractional precision for exact rounding.
_COARSE_TOTAL = 1e15


def split_for_sum(value: Column) -> tuple[Column, Column]:
    """Split a double into two parts to sum separately: a multiple of one billion and a decimal remainder."""
    remainder = value % _BILLION
    return value - remainder, remainder.try_cast("decimal(28,19)")


def rounded_mean(
    billions_sum: Column, remainder_sum: Column, count: Column, decimals: int
) -> Column:
    """Compute the mean from :func:`split_for_sum` sums, rounded once, half away from zero; null if ``count`` is 0."""
    total = billions_sum.try_cast("decimal(16,0)") + remainder_sum
    exact_mean = F.when(
        F.abs(billions_sum) < _COARSE_TOTAL, rounded_ratio(total, count, decimals)
    )
    return F.coalesce(
        exact_mean, F.round(F.try_divide(billions_sum + remainder_sum, count), decimals)
    )


def rounded_ratio(total: Column, count: Column, decimals: int) -> Column:
    """Return ``total / count`` as a double rounded half away from zero, or null if ``count`` is 0."""
    scale = 10**decimals
    scaled_ratio = F.call_function(
        "div", F.floor(F.abs(total), decimals + 1) * (2 * scale) + count, count * 2
    )
    return F.when(
        count > 0, F.when(total < 0, -scaled_ratio).otherwise(scaled_ratio) / scale
    )
