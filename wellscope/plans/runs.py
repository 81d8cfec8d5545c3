"""Jobs over requested analysis runs and the intervention report file."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators import scenarios
from wellscope.operators.scoring import score_wells, well_models
from wellscope.plans.common import attributes, history, summaries
from wellscope.session import materialize, work_dir
from wellscope.sources.reports import read_intervention_csv, write_intervention_csv
from wellscope.sources.tables import read_table


def validate_analysis_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each requested run checked against the allowed price and threshold ranges."""
    return scenarios.validate_runs(read_table(spark, data_dir, "analysis_runs")).select(
        "run_id", "valid", "reason")


def scenario_portfolio_summary(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Portfolio figures for every valid requested run, sharing one fit per well.

    Rejected runs and their reasons are written beside the result.
    """
    checked = scenarios.validate_runs(read_table(spark, data_dir, "analysis_runs"))
    path = out_path or work_dir(spark, f"scenarios-{uuid.uuid4().hex}")
    checked.where(~F.col("valid")).select("run_id", "reason").write.mode("overwrite").parquet(
        os.path.join(path, "rejected_runs"))
    models = materialize(score_wells(well_models(history(spark, data_dir)), attributes(spark, data_dir))
                         .select("gap", "expected_last", "latest_oil", "status", "risk_score"), "scenario-wells")
    return scenarios.scenario_summaries(models, checked.where("valid").select("run_id", "oil_price", "threshold"))


def intervention_report_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the intervention report CSV and return it as read back."""
    from wellscope.operators.recommendations import recommendations
    s = summaries(spark, data_dir)
    recs = recommendations(s).join(s.select("well_id", "risk_score"), "well_id")
    path = out_path or work_dir(spark, f"intervention-report-{uuid.uuid4().hex}")
    write_intervention_csv(recs, path)
    return read_intervention_csv(spark, path)


# DuckDB SQL stating what ``validate_analysis_runs`` returns.
VALIDATE_ANALYSIS_RUNS_SQL = """
SELECT run_id,
       (oil_price IS NOT NULL AND NOT isnan(oil_price) AND oil_price > 0 AND oil_price <= 300
        AND threshold IS NOT NULL AND NOT isnan(threshold) AND threshold > 0 AND threshold < 0.9) AS valid,
       CASE WHEN NOT (oil_price IS NOT NULL AND NOT isnan(oil_price) AND oil_price > 0 AND oil_price <= 300)
              THEN 'oil_price'
            WHEN NOT (threshold IS NOT NULL AND NOT isnan(threshold) AND threshold > 0 AND threshold < 0.9)
              THEN 'threshold' END AS reason
FROM analysis_runs
"""
