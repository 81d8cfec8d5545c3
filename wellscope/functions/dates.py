"""Date parsing with an explicit list of accepted layouts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layouts accepted in native uploads: ISO day, US day and ISO day with a time.
NATIVE_DATE_FORMATS = [
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
]

# Layouts accepted in regulator exports: month only, ISO day, US day.
EXPORT_DATE_FORMATS = [
    (r"^\d{4}-\d{2}$", "yyyy-MM"),
    (r"^\d{4}-\d{2}-\d{2}$", "yyyy-MM-dd"),
    (r"^\d{2}/\d{2}/\d{4}$", "MM/dd/yyyy"),
    (r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", "yyyy-MM-dd HH:mm:ss"),
]


def parse_date(col: Column, formats=NATIVE_DATE_FORMATS) -> Column:
    """Text to date using the first layout whose shape matches.

    Each layout is guarded by a regular expression, so ``202501`` is never
    read as the year 202501, and parsing is strict, so ``2021-02-30`` is null.
    """
    branches = None
    for pattern, fmt in formats:
        value = F.to_date(F.try_to_timestamp(col, F.lit(fmt)))
        branches = F.when(col.rlike(pattern), value) if branches is None \
            else branches.when(col.rlike(pattern), value)
    return branches


def parse_month(col: Column, formats=EXPORT_DATE_FORMATS) -> Column:
    """Text to the first day of its month, or null."""
    return F.trunc(parse_date(col, formats), "month")
