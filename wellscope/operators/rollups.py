"""Portfolio, company and basin roll-ups over the per-well summary.

All of them read the rounded summary columns. Sums of money are taken over
integer cents so the total does not depend on the order Spark adds rows in.
Grouped aggregates are partial on the map side, so a company that runs a
large share of the wells costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellscope.functions.numeric import round_half_up


def cents_sum(col: str | Column) -> Column:
    """Exact sum of a money column already rounded to cents, as dollars."""
    c = F.col(col) if isinstance(col, str) else col
    return (F.sum(F.floor(c * 100 + 0.5).cast("long")) / 100.0)


def one_row(*frames: DataFrame) -> DataFrame:
    """Merge one-row frames with disjoint columns into one row.

    The frames are unioned and folded by a global ``first(ignorenulls)``,
    which keeps the merge a tiny aggregate instead of a join.
    """
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = []
    for f in frames:
        cols.extend(f.columns)
    return merged.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])


def top_ids(df: DataFrame, k: int, value: str, alias: str) -> DataFrame:
    """One row holding the ids of the ``k`` wells with the largest ``value``.

    Ties go to the smaller ``well_id``. ``orderBy().limit()`` keeps only
    ``k`` rows per task before the final merge, so it is bounded.
    """
    top = df.select("well_id", value).orderBy(F.desc(value), "well_id").limit(k)
    ordered = F.array_sort(F.collect_list(F.struct((-F.col(value)).alias("v"), "well_id")))
    return top.agg(F.coalesce(F.transform(ordered, lambda s: s["well_id"]),
                              F.array().cast("array<string>")).alias(alias))


def ranked(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank`` column.

    The limit is applied first, so the window that numbers the rows sees at
    most ``k`` rows.
    """
    from pyspark.sql import Window
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def risk_band(risk: Column) -> Column:
    return F.when(risk < 35, F.lit("low")).when(risk < 65, F.lit("medium")).otherwise(F.lit("high"))


def health_score(wells: Column, mean_risk: Column, daily_leakage: Column) -> Column:
    """Portfolio health from 0 to 100; 100 without wells."""
    return F.when(wells == 0, F.lit(100.0)).otherwise(round_half_up(
        F.greatest(F.lit(0.0), 100 - mean_risk - F.least(daily_leakage / 5000, F.lit(20.0))), 1))


def portfolio_summary(summaries: DataFrame) -> DataFrame:
    """One-row portfolio health, leakage, scores, risk bands and top leakers."""
    s = summaries
    agg = s.agg(
        F.count(F.lit(1)).alias("well_count"),
        F.count_if(F.lower("status") == "active").alias("active_wells"),
        F.count_if("flagged").alias("flagged_wells"),
        cents_sum("revenue_leakage_daily").alias("_L"),
        F.avg("risk_score").alias("_A"),
        F.avg(F.abs("variance_pct")).alias("_V"),
        cents_sum(F.when(F.col("flagged"), F.col("revenue_leakage_daily"))).alias("_FL"),
        F.count_if(F.col("risk_score") < 35).alias("_low"),
        F.count_if((F.col("risk_score") >= 35) & (F.col("risk_score") < 65)).alias("_medium"),
        F.count_if(F.col("risk_score") >= 65).alias("_high"),
    )
    L = F.coalesce(F.col("_L"), F.lit(0.0))
    n = F.col("well_count")
    health = health_score(n, F.col("_A"), L)
    stability = F.when(n == 0, F.lit(0.0)).otherwise(round_half_up(
        100 - F.least(100 * F.col("_V"), F.lit(100.0)), 1))
    headline = agg.select(
        "well_count", "active_wells", "flagged_wells",
        round_half_up(L, 2).alias("daily_revenue_leakage"),
        round_half_up(30 * L, 2).alias("monthly_revenue_leakage"),
        round_half_up(365 * L, 2).alias("annual_revenue_leakage"),
        health.alias("health_score"),
        round_half_up(100 - health, 1).alias("portfolio_risk_score"),
        stability.alias("stability_score"),
        round_half_up(100 - F.least(L / F.greatest(n, F.lit(1)) / 120, F.lit(45.0)), 1)
        .alias("efficiency_score"),
        round_half_up(F.coalesce(F.col("_FL"), F.lit(0.0)) * 90 / 25000, 2).alias("roi_potential"),
        F.create_map(F.lit("low"), F.col("_low"), F.lit("medium"), F.col("_medium"),
                     F.lit("high"), F.col("_high")).alias("risk_distribution"),
    )
    return one_row(headline, top_ids(s, 10, "revenue_leakage_daily", "top_bleeding_wells"))


def risk_distribution(summaries: DataFrame) -> DataFrame:
    """Exactly three rows: wells per risk band, zero for an empty band."""
    counts = summaries.agg(
        F.count_if(F.col("risk_score") < 35).alias("low"),
        F.count_if((F.col("risk_score") >= 35) & (F.col("risk_score") < 65)).alias("medium"),
        F.count_if(F.col("risk_score") >= 65).alias("high"))
    return counts.unpivot([], ["low", "medium", "high"], "band", "well_count")


def group_risk(summaries: DataFrame, key: str) -> DataFrame:
    return summaries.groupBy(key).agg(
        F.count(F.lit(1)).alias("well_count"),
        F.count_if("flagged").alias("flagged_wells"),
        cents_sum("revenue_leakage_daily").alias("_L"),
        F.avg("risk_score").alias("_A"))


def operator_risk(summaries: DataFrame) -> DataFrame:
    """Per company: wells, flagged, leakage, mean risk, efficiency; riskiest first."""
    g = group_risk(summaries, "operator_name")
    return g.select(
        "operator_name", "well_count", "flagged_wells",
        round_half_up(F.col("_L"), 2).alias("daily_revenue_leakage"),
        round_half_up(F.col("_A"), 1).alias("risk_score"),
        round_half_up(F.greatest(F.lit(0.0), 100 - 0.65 * F.col("_A")
                                 - F.col("_L") / F.col("well_count") / 120), 1).alias("efficiency_index"),
    ).orderBy(F.desc("risk_score"), "operator_name")


def basin_summaries(summaries: DataFrame) -> DataFrame:
    """Per basin: wells, flagged, leakage, mean risk, stability; riskiest first."""
    g = group_risk(summaries, "basin")
    return g.select(
        "basin", "well_count", "flagged_wells",
        round_half_up(F.col("_L"), 2).alias("daily_revenue_leakage"),
        round_half_up(F.col("_A"), 1).alias("average_risk_score"),
        round_half_up(F.greatest(F.lit(0.0), 100 - F.col("_A")), 1).alias("production_stability_score"),
    ).orderBy(F.desc("average_risk_score"), "basin")


def portfolio_risk_posture(portfolio: DataFrame) -> DataFrame:
    return portfolio.select(
        F.when(F.col("portfolio_risk_score") >= 45, F.lit("elevated")).otherwise(F.lit("controlled"))
        .alias("posture"),
        "portfolio_risk_score", "annual_revenue_leakage",
        F.lit(86.0).alias("confidence_score"))


def production_monitoring(summaries: DataFrame) -> DataFrame:
    """Flagged count and the sorted ids of wells with risk >= 65.

    The high-risk list is bounded by the well count; it is gathered from the
    filtered rows only.
    """
    flagged = summaries.agg(F.count_if("flagged").alias("flagged_wells"))
    high = summaries.where(F.col("risk_score") >= 65).agg(
        F.coalesce(F.array_sort(F.collect_list("well_id")), F.array().cast("array<string>"))
        .alias("high_risk_wells"))
    return one_row(flagged, high)


def revenue_at_risk(summaries: DataFrame) -> DataFrame:
    totals = summaries.agg(cents_sum("revenue_leakage_daily").alias("_L")).select(
        round_half_up(F.coalesce(F.col("_L"), F.lit(0.0)), 2).alias("daily_revenue_at_risk"),
        round_half_up(30 * F.coalesce(F.col("_L"), F.lit(0.0)), 2).alias("thirty_day_revenue_at_risk"))
    return one_row(totals, top_ids(summaries, 5, "revenue_leakage_daily", "top_sources"))


def forecast_validation(summaries: DataFrame) -> DataFrame:
    """Wells per chosen model, with portfolio-wide confidence figures on each row.

    Per-model partial sums are aggregated first; the portfolio totals are a
    window over those few rows (one per model name), never over wells.
    """
    from pyspark.sql import Window
    per_model = summaries.groupBy("decline_model").agg(
        F.count(F.lit(1)).alias("well_count"),
        F.sum("confidence_score").alias("_conf"),
        F.count_if(F.col("confidence_score") < 55).alias("_low"))
    everything = Window.partitionBy()
    return per_model.select(
        "decline_model", "well_count",
        round_half_up(F.sum("_conf").over(everything) / F.sum("well_count").over(everything), 1)
        .alias("mean_confidence"),
        F.sum("_low").over(everything).cast("long").alias("low_confidence_wells"),
        F.lit(78.0).alias("confidence_score"))


def basin_benchmark(basins: DataFrame) -> DataFrame:
    """Basin with most leakage and basin with best stability (first in basin order)."""
    # Ties go to the row that comes first in basin order: higher mean risk,
    # then the smaller name.
    return basins.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("basin", F.struct((-F.col("daily_revenue_leakage")).alias("a"),
                                   (-F.col("average_risk_score")).alias("b"), F.col("basin").alias("c")))
        .alias("highest_leakage_basin"),
        F.min_by("basin", F.struct((-F.col("production_stability_score")).alias("a"),
                                   (-F.col("average_risk_score")).alias("b"), F.col("basin").alias("c")))
        .alias("most_stable_basin"),
    ).select("highest_leakage_basin", "most_stable_basin",
             F.when(F.col("_n") > 0, F.lit(82.0)).otherwise(F.lit(0.0)).alias("confidence_score"))


def operator_comparison(operators: DataFrame) -> DataFrame:
    """Riskiest company and most efficient company (first in company order)."""
    return operators.agg(
        F.count(F.lit(1)).alias("_n"),
        F.min_by("operator_name", F.struct((-F.col("risk_score")).alias("a"),
                                           F.col("operator_name").alias("c")))
        .alias("highest_risk_operator"),
        F.min_by("operator_name", F.struct((-F.col("efficiency_index")).alias("a"),
                                           (-F.col("risk_score")).alias("b"),
                                           F.col("operator_name").alias("c")))
        .alias("most_efficient_operator"),
    ).select("highest_risk_operator", "most_efficient_operator",
             F.when(F.col("_n") > 0, F.lit(84.0)).otherwise(F.lit(0.0)).alias("confidence_score"))


def lookup_operator(operators: DataFrame, name: str) -> DataFrame:
    """The company row whose name equals ``name`` ignoring case (first one)."""
    return (operators.where(F.lower("operator_name") == F.lower(F.lit(name)))
            .orderBy(F.desc("risk_score"), "operator_name").limit(1))


def basin_metric_matrix(basins: DataFrame) -> DataFrame:
    return basins.select(
        "basin",
        F.col("average_risk_score").alias("risk"),
        (F.col("daily_revenue_leakage") / 100).alias("leakage"),
        F.col("production_stability_score").alias("stability"),
    ).unpivot(["basin"], ["risk", "leakage", "stability"], "metric", "value")


def dimension_values(attributes: DataFrame) -> DataFrame:
    """Distinct (dimension, value) pairs of company, basin and formation."""
    return (attributes.select("operator_name", "basin", "formation")
            .unpivot([], ["operator_name", "basin", "formation"], "dimension", "value")
            .distinct())
