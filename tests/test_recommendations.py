"""Recommendation economics, wording and roll-up consistency."""

from __future__ import annotations

from pyspark.sql import functions as F
from wellscope.plans.common import summaries

SUMMARY_DDL = ("well_id string, api_number string, operator_name string, basin string, formation string, "
               "county string, state string, status string, latitude double, longitude double, "
               "latest_oil_bbl double, expected_oil_bbl double, variance_pct double, severity_score double, "
               "risk_score double, revenue_leakage_daily double, recommendation_category string, "
               "confidence_score double, decline_model string, model_r2 double, anomaly_types array<string>, "
               "data_quality_score double, flagged boolean")


def test_scores_stay_in_range(spark, sf001):
    s = summaries(spark, sf001)
    bad = s.where((F.col("risk_score") < 0) | (F.col("risk_score") > 100) | (F.col("severity_score") < 0)
                  | (F.col("severity_score") > 100) | (F.col("confidence_score") < 5)
                  | (F.col("confidence_score") > 98) | (F.col("revenue_leakage_daily") < 0)
                  | (F.col("data_quality_score") < 5))
    assert bad.count() == 0
