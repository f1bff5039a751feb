"""Robust statistics for small array columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column) -> Column:
    """Return the median, averaging the middle two values for an even length, or null for an empty array."""
    sorted_values = F.sort_array(values)
    count = F.size(values)
    return (
        F.get(sorted_values, F.shiftright(count - 1, 1))
        + F.get(sorted_values, F.shiftright(count, 1))
    ) / 2


def median_absolute_deviation(values: Column, median: Column) -> Column:
    """Return the median absolute deviation (MAD) of the values around ``median``."""
    return array_median(F.transform(values, lambda value: F.abs(value - median)))
