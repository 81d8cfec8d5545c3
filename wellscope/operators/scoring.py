"""Per-well scoring: shortfall, anomalies, severity, risk, category, summary.

``well_models`` is the shared per-well frame: features, the chosen decline
curve, the expected rate at the last month, anomaly list and scores. None of
it depends on oil price or threshold, so one frame serves any number of
pricing scenarios (``score_wells``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellscope.functions.arrays import at
from wellscope.functions.numeric import clamp, round_half_up
from wellscope.operators.decline import choose_model, fit_columns, model_curve, prefix_series
from wellscope.operators.series import well_series, with_features

DEFAULT_OIL_PRICE = 70.0
DEFAULT_THRESHOLD = 0.15
DAYS_PER_MONTH = 30.4375

# Anomaly rules in reporting order: (type, confidence).
ANOMALY_RULES = [
    ("sudden_drop", 86.0),
    ("accelerated_decline", 82.0),
    ("abnormal_flattening", 72.0),
    ("intermittent_production", 78.0),
    ("shut_in_behavior", 90.0),
    ("high_water_anomaly", 84.0),
    ("potential_artificial_lift_issue", 76.0),
]

# Intervention categories, in rule order.
CATEGORY_SHUT_IN = "shut-in / inactive review"
CATEGORY_DATA_QUALITY = "data quality review"
CATEGORY_LIFT = "artificial lift review"
CATEGORY_WORKOVER = "workover candidate"
CATEGORY_CHEMICAL = "chemical treatment review"
CATEGORY_NONE = "normal decline / no action"

SUMMARY_COLUMNS = [
    "well_id", "api_number", "operator_name", "basin", "formation", "county", "state", "status",
    "latitude", "longitude", "latest_oil_bbl", "expected_oil_bbl", "variance_pct",
    "severity_score", "risk_score", "revenue_leakage_daily", "recommendation_category",
    "confidence_score", "decline_model", "model_r2", "anomaly_types", "data_quality_score",
    "flagged",
]


def _anomaly(kind: str, confidence: float, cond: Column, severity: Column, explanation: Column) -> Column:
    return F.when(cond, F.struct(
        F.lit(kind).alias("anomaly_type"),
        round_half_up(severity, 1).alias("severity"),
        explanation.alias("explanation"),
        F.lit(confidence).alias("confidence_score")))


def _pct_text(c: Column) -> Column:
    return F.format_number(c * 100, 1)


def anomaly_array(c=F.col) -> Column:
    """Array of the rule hits of a well (rule order), empty when n < 4."""
    gap, n = c("gap"), c("n")
    conf = dict(ANOMALY_RULES)
    hits = [
        _anomaly("sudden_drop", conf["sudden_drop"], c("last_pct") < -0.30,
                 F.least(100 * F.abs(c("last_pct")), F.lit(100.0)),
                 F.concat(F.lit("Oil fell "), _pct_text(-c("last_pct")),
                          F.lit("% from the previous month.")))
        ,
        _anomaly("accelerated_decline", conf["accelerated_decline"],
                 (gap > 0.20) & (c("trailing_decline") > 0.18),
                 F.least(120 * gap, F.lit(100.0)),
                 F.concat(F.lit("Output is "), _pct_text(gap),
                          F.lit("% below the decline curve and falling faster than it.")))
        ,
        _anomaly("abnormal_flattening", conf["abnormal_flattening"],
                 (c("std_4") < F.greatest(0.25 * c("std_12"), F.lit(1.0))) & (c("mean_4") > 0) & (gap > 0.15),
                 F.least(100 * gap, F.lit(80.0)),
                 F.lit("Recent output is unusually flat while sitting below the curve."))
        ,
        _anomaly("intermittent_production", conf["intermittent_production"],
                 (c("zeros_8") >= 3) & (c("positives_8") >= 2), F.lit(70.0),
                 F.concat(F.lit("Production stopped in "), c("zeros_8").cast("string"),
                          F.lit(" of the last 8 months.")))
        ,
        _anomaly("shut_in_behavior", conf["shut_in_behavior"], c("zeros_4") == 4, F.lit(95.0),
                 F.lit("No oil in each of the last 4 months."))
        ,
        _anomaly("high_water_anomaly", conf["high_water_anomaly"], (c("shift") > 0.18) & (gap > 0.12),
                 F.least(180 * c("shift"), F.lit(100.0)),
                 F.concat(F.lit("Water cut rose by "), _pct_text(c("shift")),
                          F.lit(" points while oil sits below the curve.")))
        ,
        _anomaly("potential_artificial_lift_issue", conf["potential_artificial_lift_issue"],
                 (c("water_3") > 1.2 * c("oil_3")) & (gap > 0.12),
                 F.least(110 * gap, F.lit(95.0)),
                 F.lit("Water outweighs oil over the last 3 months with oil below the curve."))
        ,
    ]
    empty = F.array().cast(
        "array<struct<anomaly_type:string,severity:double,explanation:string,confidence_score:double>>")
    return F.when(n >= 4, F.array_compact(F.array(*hits))).otherwise(empty)


def well_models(history: DataFrame) -> DataFrame:
    """Per-well features, decline model, expected rate, anomalies and scores.

    ``history`` needs ``well_id, production_date, oil_bbl, gas_mcf,
    water_bbl``. The only shuffle is the grouping by ``well_id``.
    """
    return models_from_series(well_series(history))


def models_from_series(series: DataFrame) -> DataFrame:
    """``well_models`` over a frame already shaped like ``well_series``."""
    base = choose_model(fit_columns(with_features(series)))
    c = F.col
    df = base.withColumn("expected_last", model_curve(c("n") - 1))
    df = df.withColumn("gap", F.when(c("expected_last") > 0,
                                     (c("expected_last") - c("latest_oil")) / c("expected_last"))
                       .otherwise(F.lit(0.0)))
    df = df.withColumn("anomalies", anomaly_array())
    gap_pos = F.greatest(c("gap"), F.lit(0.0))
    recent_zero = c("zeros_3") == F.least(c("n"), F.lit(3))
    df = df.withColumns({
        "_base_sev": clamp(150 * gap_pos + F.when(recent_zero, F.lit(25.0)).otherwise(F.lit(0.0))
                           + 10 * F.greatest(c("r2"), F.lit(0.0)), 0.0, 100.0),
        "_top_sev": F.array_max(F.transform("anomalies", lambda a: a["severity"])),
    })
    df = df.withColumn("severity", F.greatest(c("_base_sev"), F.coalesce(c("_top_sev"), c("_base_sev"))))
    vol = c("volatility")
    quality = (1 - F.least(c("missing") / 6.0, F.lit(0.35))
               - F.least(c("zero_ratio"), F.lit(0.35)) - F.least(vol, F.lit(0.25)))
    confidence = F.when(vol.isNull(), F.lit(5.0)).otherwise(round_half_up(clamp(
        100 * (0.35 * F.least(c("n") / 24.0, F.lit(1.0))
               + 0.4 * F.greatest(c("r2"), F.lit(0.0))
               + 0.25 * F.greatest(quality, F.lit(0.0))), 5.0, 98.0), 1))
    return df.withColumns({
        "severity_score": round_half_up(c("severity"), 1),
        "risk_score": round_half_up(F.least(F.lit(100.0), 0.72 * c("severity") + 28 * gap_pos), 1),
        "confidence_score": confidence,
    }).drop("_base_sev", "_top_sev")


def flag_columns(oil_price: float | Column = DEFAULT_OIL_PRICE,
                 threshold: float | Column = DEFAULT_THRESHOLD, status: Column | None = None) -> dict:
    """Shortfall flag and daily leakage for a price and threshold."""
    price = oil_price if isinstance(oil_price, Column) else F.lit(float(oil_price))
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    inactive = (F.lower(status) == "inactive") & (F.col("latest_oil") <= 0) if status is not None \
        else F.lit(False)
    flagged = (F.col("gap") >= thr) | F.coalesce(inactive, F.lit(False))
    leak = F.greatest(F.col("expected_last") - F.col("latest_oil"), F.lit(0.0)) / DAYS_PER_MONTH * price
    return {"flagged": flagged, "revenue_leakage_daily": round_half_up(leak, 2)}


def category_column(flagged: Column) -> Column:
    return (F.when((F.col("n") >= 4) & (F.col("zeros_4") == 4), F.lit(CATEGORY_SHUT_IN))
            .when(F.col("volatility") > 0.35, F.lit(CATEGORY_DATA_QUALITY))
            .when(flagged & (F.col("water_4") > 0.9 * F.col("oil_4")), F.lit(CATEGORY_LIFT))
            .when(flagged & (F.col("n") >= 8) & (F.col("latest_oil") < 0.72 * F.col("oil_4_before")), F.lit(CATEGORY_WORKOVER))
            .when(flagged, F.lit(CATEGORY_CHEMICAL))
            .otherwise(F.lit(CATEGORY_NONE)))


def score_wells(models: DataFrame, attributes: DataFrame | None,
                oil_price: float | Column = DEFAULT_OIL_PRICE,
                threshold: float | Column = DEFAULT_THRESHOLD) -> DataFrame:
    """Price- and threshold-dependent scores over ``well_models``.

    With ``attributes`` (one row per well) the frame is inner-joined to them
    at well grain, as the stored dataset requires every well to have them.
    What scores need of arrays is taken out before, so that the join moves
    neither months nor explanations.
    """
    df = models.withColumns({"oil_4_before": at(F.col("oil"), -5),
                             "anomaly_types": F.transform("anomalies", lambda a: a["anomaly_type"])})
    status = None
    if attributes is not None:
        df = df.join(attributes, "well_id")
        status = F.col("status")
    flags = flag_columns(oil_price, threshold, status)
    df = df.withColumns(flags)
    return df.withColumn("recommendation_category", category_column(F.col("flagged")))


def summary_columns() -> list[Column]:
    """The 23 summary columns over a scored frame."""
    return [
        F.col("well_id"), F.col("api_number"), F.col("operator_name"), F.col("basin"),
        F.col("formation"), F.col("county"), F.col("state"), F.col("status"),
        F.col("latitude"), F.col("longitude"),
        round_half_up(F.col("latest_oil"), 2).alias("latest_oil_bbl"),
        round_half_up(F.col("expected_last"), 2).alias("expected_oil_bbl"),
        round_half_up(F.col("gap"), 4).alias("variance_pct"),
        F.col("severity_score"), F.col("risk_score"), F.col("revenue_leakage_daily"),
        F.col("recommendation_category"), F.col("confidence_score"),
        F.col("model_name").alias("decline_model"),
        round_half_up(F.col("r2"), 3).alias("model_r2"),
        F.col("anomaly_types"), F.col("data_quality_score"), F.col("flagged"),
    ]


def well_summaries(history: DataFrame, attributes: DataFrame,
                   oil_price: float = DEFAULT_OIL_PRICE, threshold: float = DEFAULT_THRESHOLD,
                   models: DataFrame | None = None) -> DataFrame:
    """The per-well surveillance summary (one row per well, 23 columns)."""
    models = models if models is not None else well_models(history)
    return score_wells(models, attributes, oil_price, threshold).select(*summary_columns())


def anomaly_feed(models: DataFrame) -> DataFrame:
    """Every anomaly of every well, most severe first (well, then rule order).

    The anomaly rows are written once before the global sort, whose sampling
    pass would otherwise run the decline fit a second time.
    """
    from wellscope.session import materialize
    rank = {name: i for i, (name, _) in enumerate(ANOMALY_RULES)}
    order = F.create_map(*[x for k, v in rank.items() for x in (F.lit(k), F.lit(v))])
    # explode_outer plus a null filter: a plain explode would add an inferred
    # "array not empty" filter that the optimizer pushes below the rules and
    # evaluates them twice.
    rows = materialize(models.select("well_id", "last_date", F.explode_outer("anomalies").alias("a"))
                       .where(F.col("a").isNotNull()), "anomalies")
    return (rows
            .select("well_id", F.col("a.anomaly_type").alias("anomaly_type"),
                    F.col("a.severity").alias("severity"),
                    F.col("last_date").alias("production_date"),
                    F.col("a.explanation").alias("explanation"),
                    F.col("a.confidence_score").alias("confidence_score"),
                    order[F.col("a.anomaly_type")].alias("_rule"))
            .orderBy(F.desc("severity"), "well_id", "_rule").drop("_rule"))


def anomaly_backtest(history: DataFrame, min_rows: int = 4) -> DataFrame:
    """Replay each well month by month and record when each rule first fired.

    Every prefix of a well's date-ordered history (from ``min_rows`` months)
    is scored as if it were the whole history: features, decline
    fit and the anomaly rules. A well with ``n`` months yields ``n - 3``
    replays, whose fits share running sums; the calendar bounds their number.

    Columns: ``well_id, anomaly_type, first_fired_date, first_severity,
    last_fired_date, months_fired, replays``.
    """
    series = well_series(history)
    replays = models_from_series(prefix_series(series).where(F.col("n") >= min_rows))
    hits = replays.select("well_id", "last_date", F.explode_outer("anomalies").alias("a")).where(
        F.col("a").isNotNull())
    total = series.select("well_id", F.greatest(F.col("n") - (min_rows - 1), F.lit(0)).alias("replays"))
    fired = hits.groupBy("well_id", F.col("a.anomaly_type").alias("anomaly_type")).agg(
        F.min("last_date").alias("first_fired_date"),
        F.min_by(F.col("a.severity"), F.col("last_date")).alias("first_severity"),
        F.max("last_date").alias("last_fired_date"),
        F.count(F.lit(1)).alias("months_fired"))
    return fired.join(total, "well_id")
