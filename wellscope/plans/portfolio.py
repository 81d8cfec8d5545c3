"""Portfolio, company and basin roll-up jobs and pricing scenarios."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators import replay, rollups
from wellscope.operators.recommendations import recommendations
from wellscope.plans.common import default_operator, summaries
from wellscope.sources.tables import stored_tables, well_attributes


def portfolio_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row portfolio health, leakage, scores, risk bands and top leakers."""
    return rollups.portfolio_summary(summaries(spark, data_dir))


def portfolio_health_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Portfolio health, flagged wells and leakage as they stood at the end of every stored month."""
    history, wells, operators = stored_tables(spark, data_dir)
    return replay.portfolio_history(history, well_attributes(wells, operators))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells in the low, medium and high risk bands."""
    return rollups.risk_distribution(summaries(spark, data_dir, written=False))


def operator_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per company wells, flagged wells, leakage, mean risk and efficiency."""
    return rollups.operator_risk(summaries(spark, data_dir, written=False))


def basin_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per basin wells, flagged wells, leakage, mean risk and stability."""
    return rollups.basin_summaries(summaries(spark, data_dir, written=False))


def portfolio_risk_posture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elevated or controlled risk posture with the annual revenue exposure."""
    return rollups.portfolio_risk_posture(portfolio_summary(spark, data_dir))


def production_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged-well count and the ids of wells at high risk."""
    return rollups.production_monitoring(summaries(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and thirty-day revenue at risk and its five largest sources."""
    return rollups.revenue_at_risk(summaries(spark, data_dir))


def forecast_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wells per chosen decline model with portfolio confidence figures."""
    return rollups.forecast_validation(summaries(spark, data_dir, written=False))


def basin_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basin with most leakage and the most stable basin."""
    return rollups.basin_benchmark(basin_summaries(spark, data_dir))


def operator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The riskiest company and the most efficient company."""
    return rollups.operator_comparison(operator_risk(spark, data_dir))


def lookup_operator(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One company's risk row by case-insensitive name.

    By default the company with ``operator_id`` 1 is looked up; an unknown name gives no row.
    """
    return rollups.lookup_operator(operator_risk(spark, data_dir), name if name is not None else default_operator(spark, data_dir))


def basin_metric_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Basin by metric grid (risk, leakage in hundreds, stability) for a heat map."""
    return rollups.basin_metric_matrix(basin_summaries(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row executive brief with headline, takeaways, actions and exposure."""
    from wellscope.operators.briefing import executive_summary as brief
    s = summaries(spark, data_dir)
    return brief(rollups.portfolio_summary(s), s)


def run_analysis(spark: SparkSession, data_dir: str, oil_price: float = 70.0,
                 threshold: float = 0.15) -> dict[str, DataFrame]:
    """One analysis run: every portfolio output from a single fit per well.

    The well summary is written once; the returned frames (portfolio,
    posture, monitoring, revenue at risk, forecast validation, basin
    benchmark, company comparison, recommendations) all read it.
    """
    s = summaries(spark, data_dir, oil_price, threshold)
    p = rollups.portfolio_summary(s)
    return {
        "portfolio": p,
        "portfolio_risk_posture": rollups.portfolio_risk_posture(p),
        "production_monitoring": rollups.production_monitoring(s),
        "revenue_at_risk": rollups.revenue_at_risk(s),
        "forecast_validation": rollups.forecast_validation(s),
        "basin_benchmark": rollups.basin_benchmark(rollups.basin_summaries(s)),
        "operator_comparison": rollups.operator_comparison(rollups.operator_risk(s)),
        "recommendations": recommendations(s),
    }


def run_analysis_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The headline row of one analysis run: health, risk posture and leakage figures."""
    out = run_analysis(spark, data_dir)
    posture = out["portfolio_risk_posture"].select("posture")
    bench = out["basin_benchmark"].select("highest_leakage_basin", "most_stable_basin")
    comp = out["operator_comparison"].select("highest_risk_operator", "most_efficient_operator")
    recs = out["recommendations"].agg(F.count(F.lit(1)).alias("recommendation_count"),
                                      F.count_if(F.col("priority") == "Critical").alias("critical_count"))
    head = out["portfolio"].select("well_count", "flagged_wells", "daily_revenue_leakage",
                                   "health_score", "portfolio_risk_score")
    return rollups.one_row(head, posture, bench, comp, recs)
