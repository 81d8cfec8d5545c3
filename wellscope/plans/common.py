"""Shared loading steps of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wellscope.operators.scoring import (
    DEFAULT_OIL_PRICE,
    DEFAULT_THRESHOLD,
    score_wells,
    summary_columns,
    well_models,
)
from wellscope.sources.tables import read_table, stored_tables, well_attributes


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored monthly facts (``production_history``)."""
    return read_table(spark, data_dir, "production_history")


def attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored well with its company name resolved."""
    _, wells, operators = stored_tables(spark, data_dir)
    return well_attributes(wells, operators)


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly facts of wells that have stored attributes (inner join semantics).

    A semi join at well grain keeps the facts narrow; attributes are joined
    after the per-well grouping instead of onto every month.
    """
    facts, wells, operators = stored_tables(spark, data_dir)
    return facts.join(well_attributes(wells, operators).select("well_id"), "well_id", "left_semi")


def default_operator(spark: SparkSession, data_dir: str) -> str:
    """The name of the company with ``operator_id`` 1; an empty name, which no company has, if there is none."""
    row = read_table(spark, data_dir, "operators").where("operator_id = 1").select("name").first()
    return row[0] if row else ""


def models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-well models over the stored history alone."""
    return well_models(history(spark, data_dir))


def scored(spark: SparkSession, data_dir: str, oil_price: float = DEFAULT_OIL_PRICE,
           threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Models joined to attributes and scored for a price and threshold."""
    facts, wells, operators = stored_tables(spark, data_dir)
    return score_wells(well_models(facts), well_attributes(wells, operators), oil_price, threshold)


def summaries(spark: SparkSession, data_dir: str, oil_price: float = DEFAULT_OIL_PRICE,
              threshold: float = DEFAULT_THRESHOLD, written: bool = True) -> DataFrame:
    """Well summaries (one row per well).

    With ``written`` the summary is written once under the checkpoint folder
    and read back, so a plan that uses it in several branches, or sorts it
    globally (the sort samples its input first), runs the fit only once.
    Plans that use it once pass ``written=False`` and stay a single job.
    """
    from wellscope.session import materialize
    if not (0 < oil_price <= 300 and 0 < threshold < 0.9):
        raise ValueError("the oil price must be above 0 and at most 300, the threshold above 0 and below 0.9")
    frame = scored(spark, data_dir, oil_price, threshold).select(*summary_columns())
    return materialize(frame, "well_summaries") if written else frame
