"""Column expressions shared by the operators.

All of them are built from ``pyspark.sql.functions`` so they stay inside the
JVM and whole-stage code generation; none is a Python UDF.
"""

from wellscope.functions.arrays import (
    arr_count,
    arr_mean,
    arr_median,
    arr_sample_std,
    arr_sum,
    at,
    tail,
)
from wellscope.functions.numeric import clamp, parse_number, round_half_up
from wellscope.functions.text import (
    collapse_spaces,
    normalize_operator_name,
    strip_ws,
    title_case,
)
from wellscope.functions.dates import parse_date, parse_month

__all__ = [
    "arr_count", "arr_mean", "arr_median", "arr_sample_std", "arr_sum", "at", "tail",
    "clamp", "parse_number", "round_half_up",
    "collapse_spaces", "normalize_operator_name", "strip_ws", "title_case",
    "parse_date", "parse_month",
]
