"""Per-well series and the features computed from them.

``well_series`` gathers each well's months into arrays ordered by date. That
is the one shuffle of the monthly data: it is keyed by ``well_id`` and a
well's array is bounded by its calendar span (one row per month). Every
feature after it is an array expression on the same row, so fits, features
and scores need no further exchange of monthly rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellscope.functions.arrays import (
    arr_count,
    arr_mean,
    arr_median,
    arr_sample_std,
    arr_sum,
    at,
    tail,
)
from wellscope.functions.numeric import round_half_up


def production_index(history: DataFrame) -> DataFrame:
    """Number each well's months 0, 1, 2, ... by date.

    Missing calendar months do not advance the index; zero months keep their
    slot. The window is partitioned by well, so it runs per well in parallel.
    """
    w = Window.partitionBy("well_id").orderBy("production_date")
    return history.select("well_id", "production_date",
                          (F.row_number().over(w) - 1).cast("long").alias("t"))


def well_series(history: DataFrame, partitions: int | None = None) -> DataFrame:
    """One row per well: ``n`` and date-ordered arrays of dates and volumes.

    The months are hash-partitioned by ``well_id`` into ``partitions``
    (default: ``spark.sql.shuffle.partitions``) and the grouping reuses that
    partitioning. An explicit count keeps adaptive execution from merging the
    small-in-bytes but CPU-heavy per-well frame into a handful of tasks.
    """
    from wellscope.session import shuffle_partitions
    parts = partitions or shuffle_partitions(history.sparkSession)
    rows = F.array_sort(F.collect_list(F.struct(
        "production_date", "oil_bbl", "gas_mcf", "water_bbl")))
    return (history.select("well_id", "production_date", "oil_bbl", "gas_mcf", "water_bbl")
            .repartition(parts, "well_id")
            .groupBy("well_id").agg(rows.alias("_rows"))
            .select("well_id",
                    F.size("_rows").cast("long").alias("n"),
                    F.transform("_rows", lambda r: r["production_date"]).alias("dates"),
                    F.transform("_rows", lambda r: r["oil_bbl"]).alias("oil"),
                    F.transform("_rows", lambda r: r["gas_mcf"]).alias("gas"),
                    F.transform("_rows", lambda r: r["water_bbl"]).alias("water")))


def _month_number(d: Column) -> Column:
    return F.year(d) * 12 + F.month(d)


def month_changes(oil: Column) -> Column:
    """``oil/previous - 1`` for each row after the first; null when previous is 0."""
    n = F.size(oil)
    return F.when(n >= 2, F.zip_with(
        F.slice(oil, 2, F.greatest(n - 1, F.lit(0))),
        F.slice(oil, 1, F.greatest(n - 1, F.lit(0))),
        lambda cur, prev: F.when(prev != 0, cur / prev - 1))).otherwise(
        F.array().cast("array<double>"))


def _trend(x: Column, n: Column, k: int) -> Column:
    base = at(x, -(k + 1))
    return F.when(n <= k, F.lit(0.0)).otherwise(
        round_half_up(100 * (at(x, -1) - base) / F.greatest(base, F.lit(1.0)), 1))


def with_features(series: DataFrame) -> DataFrame:
    """Add every trailing, water, trend and quality feature to ``well_series``.

    The work is staged: arrays and sums that several features share are
    computed once as columns, and later stages refer to them by name, so the
    optimizer evaluates each of them once per well.
    """
    c = F.col
    oil, water, n, dates = c("oil"), c("water"), c("n"), c("dates")
    # stage 1: shared arrays
    df = series.withColumns({
        "_pct": month_changes(oil),
        "_months": F.transform(dates, _month_number),
        "_oil4": tail(oil, 4),
        "_oil8": tail(oil, 8),
        "_oil12": tail(oil, 12),
        "_prior_oil": F.slice(oil, F.greatest(n - 8, F.lit(1)), 3),
        "_prior_water": F.slice(water, F.greatest(n - 8, F.lit(1)), 3),
    })
    # stage 2: scalars over the shared arrays
    df = df.withColumns({
        "first_date": at(dates, 1),
        "last_date": at(dates, -1),
        "latest_oil": at(oil, -1),
        "latest_water": at(water, -1),
        "peak": F.array_max(oil),
        "volatility": arr_median(F.transform(c("_pct"), lambda p: F.abs(p))),
        "last_pct": at(c("_pct"), -1),
        "trailing_decline": F.when(n >= 4, (at(oil, -4) - at(oil, -1))
                                   / F.greatest(at(oil, -4), F.lit(1.0))),
        "_mean4": arr_mean(c("_oil4")),
        "_mean12": arr_mean(c("_oil12")),
        "zeros_3": arr_count(tail(oil, 3), lambda x: x <= 0),
        "zeros_4": arr_count(c("_oil4"), lambda x: x <= 0),
        "zeros_8": arr_count(c("_oil8"), lambda x: x <= 0),
        "positives_8": arr_count(c("_oil8"), lambda x: x > 0),
        "oil_3": arr_sum(tail(oil, 3)),
        "water_3": arr_sum(tail(water, 3)),
        "oil_4": arr_sum(c("_oil4")),
        "water_4": arr_sum(tail(water, 4)),
        "_prior_oil_sum": arr_sum(c("_prior_oil")),
        "_prior_water_sum": arr_sum(c("_prior_water")),
        "missing": (F.array_max(c("_months")) - F.array_min(c("_months")) + 1
                    - F.size(F.array_distinct(c("_months")))).cast("long"),
        "zero_ratio": arr_count(oil, lambda x: x <= 0) / n,
        "oil_trend_3": _trend(oil, n, 3),
        "oil_trend_6": _trend(oil, n, 6),
        "water_trend_3": _trend(water, n, 3),
    })
    # stage 3: features built from stage-2 scalars
    df = df.withColumns({
        "mean_4": c("_mean4"),
        "std_4": arr_sample_std(c("_oil4"), c("_mean4")),
        "std_12": arr_sample_std(c("_oil12"), c("_mean12")),
        "water_cut_now": c("water_3") / F.greatest(c("oil_3") + c("water_3"), F.lit(1.0)),
        "water_cut_prior": F.when(n >= 9, c("_prior_water_sum") / F.greatest(
            c("_prior_oil_sum") + c("_prior_water_sum"), F.lit(1.0))).otherwise(F.lit(0.0)),
        "data_quality_score": round_half_up(
            F.greatest(F.lit(5.0), 100 - 4 * c("missing") - 20 * c("zero_ratio")), 1),
    })
    df = df.withColumn("shift", c("water_cut_now") - c("water_cut_prior"))
    return df.drop("_pct", "_months", "_oil4", "_oil8", "_oil12", "_prior_oil", "_prior_water",
                   "_mean4", "_mean12", "_prior_oil_sum", "_prior_water_sum")


def missing_month_list(history: DataFrame) -> DataFrame:
    """Every absent calendar month strictly inside a well's stored span.

    Per well, the span's month numbers are generated from the first and last
    month, minus the months present; the span is bounded by the calendar.
    """
    s = well_series(history).select(
        "well_id", F.array_distinct(F.transform("dates", lambda d: F.trunc(d, "month"))).alias("m"))
    span = F.sequence(F.array_min("m"), F.array_max("m"), F.expr("interval 1 month"))
    return (s.select("well_id", F.explode(F.array_except(span, F.col("m"))).alias("missing_month"))
            .select("well_id", F.col("missing_month").cast("date").alias("missing_month")))


def type_curves(rows: DataFrame) -> DataFrame:
    """Typical oil of a basin's formation by month on stream: the number of wells, and three percentiles of their oil.

    ``rows`` is the stored dataset. A well comes on stream in its first month with oil; months without a row do not count.
    Percentiles are exact: equal volumes are counted, and running counts over the sorted volumes give their ranks. Sorting
    spills to disk, so no task holds all volumes of a curve in memory.
    """
    monthly = rows.groupBy("well_id", "basin", "formation", F.trunc("production_date", "month").alias("month")).agg(F.sum("oil_bbl").alias("oil"))
    first = F.min(F.when(F.col("oil") > 0, _month_number(F.col("month")))).over(Window.partitionBy("well_id"))
    on_stream = monthly.withColumn("month_on_stream", (_month_number(F.col("month")) - first).cast("long")).where("month_on_stream >= 0")
    curve = ["basin", "formation", "month_on_stream"]
    volumes = on_stream.groupBy(*curve, "oil").agg(F.count(F.lit(1)).alias("wells"), F.count("oil").alias("known"))
    up_to = Window.partitionBy(*curve).orderBy("oil").rowsBetween(Window.unboundedPreceding, 0)
    totals = volumes.groupBy(*[F.col(c).alias(f"_{c}") for c in curve]).agg(F.sum("known").alias("total"))
    same_curve = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in curve])
    ranked = volumes.withColumn("so_far", F.sum("known").over(up_to)).join(totals, same_curve)

    def oil_at(rank: Column) -> Column:
        return F.min(F.when(F.col("so_far") > rank, F.col("oil")))

    places = {p: (F.col("total") - 1) * F.lit(p / 100) for p in (10, 50, 90)}
    found = ranked.groupBy(*curve).agg(F.sum("wells").alias("wells"), *[x for p, place in places.items() for x in (
        oil_at(F.floor(place)).alias(f"low_{p}"), oil_at(F.ceil(place)).alias(f"high_{p}"), F.first(place - F.floor(place)).alias(f"part_{p}"))])
    return found.select(*curve, "wells", *[
        F.when(F.col(f"low_{p}") == F.col(f"high_{p}"), F.col(f"low_{p}"))
        .otherwise((1 - F.col(f"part_{p}")) * F.col(f"low_{p}") + F.col(f"part_{p}") * F.col(f"high_{p}")).alias(f"oil_p{p}") for p in places])
