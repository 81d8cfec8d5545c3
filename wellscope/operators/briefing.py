"""One-row executive brief over the portfolio summary and well summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.operators.rollups import cents_sum, one_row

GENERATED_BY = "rule-based brief"

STANDING_ACTIONS = [
    "Plan next month's interventions from the work queue, best return first.",
    "Complete the missing months of wells whose forecasts deserve little trust.",
    "Compare every repaired well with its forecast three months later.",
]
CRITICAL_ACTION = "Send an engineer to each well rated Critical this week."


def _money(c):
    return F.format_string("%.2f", c)


def executive_summary(portfolio: DataFrame, summaries: DataFrame) -> DataFrame:
    """Headline, three takeaways, actions and the thirty-day exposure.

    ``portfolio`` is the one-row portfolio summary; ``summaries`` the well
    summaries it came from (used for the top-ten leakage share and whether
    any recommendation is Critical, i.e. any well has risk >= 75).
    """
    top10 = (summaries.select("well_id", "revenue_leakage_daily")
             .orderBy(F.desc("revenue_leakage_daily"), "well_id").limit(10)
             .agg(cents_sum("revenue_leakage_daily").alias("_top10")))
    critical = summaries.agg(F.count_if(F.col("risk_score") >= 75).alias("_critical"))
    p = one_row(portfolio, top10, critical)
    L = F.col("daily_revenue_leakage")
    share = F.when(L > 0, 100 * F.coalesce(F.col("_top10"), F.lit(0.0)) / L).otherwise(F.lit(0.0))
    dist = F.col("risk_distribution")
    standing = [F.lit(a) for a in STANDING_ACTIONS]
    actions = F.when(F.col("_critical") > 0, F.array(F.lit(CRITICAL_ACTION), *standing)) \
        .otherwise(F.array(*standing))
    flagged = F.col("flagged_wells")
    return p.select(
        F.concat(F.lit("Shortfalls cost $"), _money(L), F.lit(" every day; the health score stands at "),
                 F.format_string("%.1f", F.col("health_score")), F.lit(".")).alias("headline"),
        F.array(
            F.concat(F.lit("Repairing the ten costliest wells would stop "), F.format_string("%.1f", share),
                     F.lit("% of the loss, $"), _money(F.coalesce(F.col("_top10"), F.lit(0.0))), F.lit(" a day.")),
            F.concat(flagged.cast("string"), F.lit(" wells produce far less than their decline curves promise; "),
                     (F.col("well_count") - flagged).cast("string"), F.lit(" keep to them.")),
            F.concat(dist["high"].cast("string"), F.lit(" wells carry a high risk and "), dist["medium"].cast("string"),
                     F.lit(" a medium one; "), dist["low"].cast("string"), F.lit(" are safe for now."))).alias("portfolio_takeaways"),
        actions.alias("recommended_actions"),
        F.concat(F.lit("If nothing changes, the next thirty days cost $"), _money(F.col("monthly_revenue_leakage")),
                 F.lit(".")).alias("financial_impact"),
        F.lit(GENERATED_BY).alias("generated_by"),
        F.size(actions).cast("int").alias("action_count"))
