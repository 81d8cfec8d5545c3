"""Joins of a large table with a result that was computed from it."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wellscope.session import materialize


def join_computed(big: DataFrame, small: DataFrame, on: str, how: str = "inner") -> DataFrame:
    """Join ``big`` to a usually small result of a long computation.

    The result is written first, so Spark knows its bytes: below
    ``spark.sql.autoBroadcastJoinThreshold`` it is broadcast and ``big`` is not
    shuffled; beyond it, adaptive execution splits skewed partitions.
    """
    return big.join(materialize(small, "join-side"), on, how)
