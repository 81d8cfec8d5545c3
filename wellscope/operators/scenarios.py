"""Requested analysis runs: validation and portfolio figures per run.

The decline fits do not depend on price or threshold, so all runs share one
scored row per well. Leakage depends on the price only; flags and
recommendations depend on the threshold only. Each is worked out once per
distinct value and then joined to the runs.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from wellscope.functions.numeric import round_half_up
from wellscope.operators.rollups import cents_sum
from wellscope.operators.scoring import DAYS_PER_MONTH
from wellscope.session import materialize

# Allowed ranges: oil price in (0, 300] dollars per barrel, threshold in (0, 0.9).
MAX_OIL_PRICE = 300.0
MAX_THRESHOLD = 0.9

# Prices that meet a well in one row.
PRICES_PER_BLOCK = 256
# Gaps are counted within so many steps to each unit, then over the steps.
GAP_STEPS = 1000
# Wells of this risk are recommended whether flagged or not.
RECOMMENDED_RISK = 35


def validate_runs(runs: DataFrame) -> DataFrame:
    """``run_id, valid, reason``; the reason names the first failing field."""
    p, t = F.col("oil_price"), F.col("threshold")
    price_ok = p.isNotNull() & ~F.isnan(p) & (p > 0) & (p <= MAX_OIL_PRICE)
    thr_ok = t.isNotNull() & ~F.isnan(t) & (t > 0) & (t < MAX_THRESHOLD)
    return runs.select(
        "run_id", "oil_price", "threshold",
        (price_ok & thr_ok).alias("valid"),
        F.when(~price_ok, F.lit("oil_price")).when(~thr_ok, F.lit("threshold")).alias("reason"))


def leakage_by_price(wells: DataFrame, runs: DataFrame) -> DataFrame:
    """Daily leakage of all wells at each distinct price: columns oil_price, leakage.

    A well's leakage is rounded to cents, so every well that falls short meets every price.
    """
    prices = materialize(runs.select("oil_price").distinct(), "prices")
    n_blocks = max(1, math.ceil(prices.count() / PRICES_PER_BLOCK))
    blocks = prices.groupBy(F.pmod(F.xxhash64("oil_price"), F.lit(n_blocks)).cast("int").alias("block")).agg(F.collect_list("oil_price").alias("prices"))
    losses = wells.select(((F.col("expected_last") - F.col("latest_oil")) / DAYS_PER_MONTH).alias("loss")).where("loss > 0")
    return (losses.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))).join(blocks, "block")
            .select("loss", F.explode("prices").alias("oil_price"))
            .groupBy("oil_price").agg(cents_sum(round_half_up(F.col("loss") * F.col("oil_price"), 2)).alias("leakage")))


def counts_by_threshold(wells: DataFrame, runs: DataFrame) -> DataFrame:
    """Wells whose gap reaches each distinct threshold: columns threshold, n_wells, n_low_risk.

    Wells and thresholds are sorted together by gap, and running counts replace
    their pairs. Gaps beyond the highest threshold count as one value.
    """
    none = F.lit(0).cast("long")
    gaps = (wells.where("gap > 0").groupBy(F.least("gap", F.lit(MAX_THRESHOLD)).alias("gap"))
            .agg(F.count("*").alias("n_wells"), F.count_if("low_risk").alias("n_low_risk")).withColumn("asked", F.lit(False))
            .union(runs.select("threshold").distinct().select("threshold", none.alias("n_wells"), none.alias("n_low_risk"), F.lit(True)))
            .withColumn("step", F.floor(F.col("gap") * GAP_STEPS)))
    gaps = materialize(gaps, "gaps")
    within = Window.partitionBy("step").orderBy(F.desc("gap"), "asked").rowsBetween(Window.unboundedPreceding, 0)
    # At most GAP_STEPS rows, so one task can sort them.
    beyond = Window.orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, -1)

    def counted(frame: DataFrame, window: WindowSpec, prefix: str) -> DataFrame:
        return frame.select("*", *[F.coalesce(F.sum(x).over(window), none).alias(prefix + x) for x in ("n_wells", "n_low_risk")])

    steps = counted(gaps.groupBy("step").agg(F.sum("n_wells").alias("n_wells"), F.sum("n_low_risk").alias("n_low_risk")), beyond, "beyond_")
    return (counted(gaps, within, "within_").where("asked").join(steps.select("step", "beyond_n_wells", "beyond_n_low_risk"), "step")
            .select(F.col("gap").alias("threshold"), *[(F.col("within_" + x) + F.col("beyond_" + x)).alias(x) for x in ("n_wells", "n_low_risk")]))


def scenario_summaries(models: DataFrame, runs: DataFrame) -> DataFrame:
    """Portfolio figures for each valid run (columns run_id, oil_price, threshold).

    ``models`` has one row per well with ``gap``, ``expected_last``,
    ``latest_oil``, ``status`` and ``risk_score``. Without wells each run has
    counts of zero and full health.
    """
    idle = F.coalesce((F.lower("status") == "inactive") & (F.col("latest_oil") <= 0), F.lit(False))
    risky = F.coalesce(F.col("risk_score") >= RECOMMENDED_RISK, F.lit(False))
    wells = models.select("gap", "expected_last", "latest_oil", "risk_score", idle.alias("idle"), (~risky).alias("low_risk"))
    total = wells.agg(F.count("*").alias("wells"), F.count_if("idle").alias("idle"), F.count_if(F.col("idle") | ~F.col("low_risk")).alias("always"),
                      F.avg("risk_score").alias("risk")).first()
    leakage = F.coalesce("leakage", F.lit(0.0))
    health = F.lit(100.0) if not total.wells else round_half_up(
        F.greatest(F.lit(0.0), 100 - F.lit(total.risk) - F.least(leakage / 5000, F.lit(20.0))), 1)
    return (runs.join(leakage_by_price(wells, runs), "oil_price", "left").join(counts_by_threshold(wells.where("not idle"), runs), "threshold")
            .select("run_id", "oil_price", "threshold", F.lit(total.wells).cast("long").alias("well_count"),
                    (F.col("n_wells") + total.idle).alias("flagged_wells"), round_half_up(leakage, 2).alias("daily_revenue_leakage"),
                    health.alias("health_score"), round_half_up(100 - health, 1).alias("portfolio_risk_score"),
                    (F.col("n_low_risk") + total.always).alias("recommendation_count")))
