"""Numeric expressions: rounding, clamping and safe number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal or scientific number with an optional sign. Anything else
# (``NaN``, ``inf``, ``12d``, ``1,200``, ``N/A``) is not a number here, even
# though Spark's cast would accept some of those spellings.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def round_half_up(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves up: floor(v * 10^k + 0.5) / 10^k.

    Spark's ``round`` works on the decimal value and ``bround`` rounds halves
    to even; this rule is the one the reports use everywhere and gives the
    same digits in every engine that computes in doubles.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return (F.floor(c * F.lit(scale) + F.lit(0.5)) / F.lit(scale)).cast("double")


def clamp(col: Column, low: float, high: float) -> Column:
    """Limit ``col`` to [low, high]; null stays null."""
    return F.when(col.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(col, F.lit(float(low))), F.lit(float(high))))


def parse_number(col: Column) -> Column:
    """Text to double, or null when the text is not a plain number."""
    return F.when(col.rlike(NUMBER_PATTERN), col.try_cast("double"))
