"""Expressions over per-well arrays ordered by date.

A well's months are gathered once into arrays (one shuffle); every trailing
feature is then a higher-order function over those arrays, evaluated in the
JVM with no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def tail(arr: Column, k: int) -> Column:
    """The last ``k`` elements, or the whole array when it is shorter."""
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def at(arr: Column, index: int) -> Column:
    """Element by 1-based index, negative from the end; null when absent."""
    return F.try_element_at(arr, F.lit(index))


def arr_sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def arr_count(arr: Column, predicate) -> Column:
    return F.size(F.filter(arr, predicate)).cast("long")


def arr_mean(arr: Column) -> Column:
    return F.when(F.size(arr) > 0, arr_sum(arr) / F.size(arr))


def arr_sample_std(arr: Column, mean: Column | None = None) -> Column:
    """Sample standard deviation (n - 1 divisor); null below two values.

    Pass ``mean`` as a column computed beforehand to avoid recomputing it.
    """
    mean = arr_mean(arr) if mean is None else mean
    ss = F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + (x - mean) * (x - mean))
    return F.when(F.size(arr) >= 2, F.sqrt(ss / (F.size(arr) - 1)))


def arr_median(arr: Column) -> Column:
    """Median of the non-null values; the mean of the middle two when even."""
    s = F.array_sort(F.filter(arr, lambda x: x.isNotNull()))
    m = F.size(s)
    odd = F.element_at(s, ((m + 1) / 2).cast("int"))
    even = (F.element_at(s, (m / 2).cast("int")) + F.element_at(s, (m / 2).cast("int") + 1)) / 2
    return F.when(m == 0, F.lit(None).cast("double")).when(m % 2 == 1, odd).otherwise(even)
