"""Batch question answering over the well summaries.

Each question is routed to one answer rule by keywords and scoped to the
first basin it names. The rule answers are small per-scope tables (top
wells, top companies, totals) built once from the summaries and joined to
the questions by scope key, so the work grows with wells plus questions,
not with their product.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellscope.functions.numeric import round_half_up
from wellscope.operators.rollups import cents_sum

MIN_QUESTION_CHARS = 3
MAX_QUESTION_CHARS = 500
ALL_SCOPE = "\u0000all"

# Parts of a question that a basin name cannot cut: whole words and single other characters.
PART = r"(?U)\w+|\W"

BRANCHES = ["highest_risk", "operator_exposure", "quarter_exposure", "best_roi", "basin_status",
            "retrieval"]


def named_basins(texts: DataFrame, basins: DataFrame) -> DataFrame:
    """The basin that each text (column q, lower-case) names first: columns q, scope_basin.

    Names stand on word boundaries; of names that begin at one place the
    longest counts. Texts are cut into phrases no longer than the longest name,
    which are joined to the names, so any number of basins will do.
    """
    def parts(text: str) -> Column:
        return F.regexp_extract_all(text, F.lit(PART), F.lit(0))

    names = basins.where("basin <> ''").groupBy(F.lower("basin").alias("phrase")).agg(F.min("basin").alias("scope_basin"))
    longest = names.agg(F.max(F.size(parts("phrase")))).first()[0] or 1

    def no_word(part: Column) -> Column:
        return F.coalesce(~part.rlike(r"(?U)^\w"), F.lit(True))

    phrases = (texts.select("q").distinct().select("q", parts("q").alias("parts"))
               .select("q", "parts", F.explode(F.sequence(F.lit(0), F.size("parts") - 1)).alias("at"))
               .select("q", "parts", "at", F.explode(F.sequence(F.lit(1), F.least(F.lit(longest), F.size("parts") - F.col("at")))).alias("n"))
               .where(no_word(F.get("parts", F.col("at") - 1)) & no_word(F.get("parts", F.col("at") + F.col("n"))))
               .select("q", "at", "n", F.array_join(F.slice("parts", F.col("at") + 1, F.col("n")), "").alias("phrase")))
    return phrases.join(names, "phrase").groupBy("q").agg(F.min_by("scope_basin", F.struct("at", -F.col("n"))).alias("scope_basin"))


def classify_questions(questions: DataFrame, basins: DataFrame) -> DataFrame:
    """Route each question: ``question_id, valid, branch, scope_basin``. ``basins`` has a column basin."""
    length = F.length("question")
    asked = questions.select("question_id", F.lower("question").alias("q"),
                             ((length >= MIN_QUESTION_CHARS) & (length <= MAX_QUESTION_CHARS)).alias("valid"))
    q, valid = F.col("q"), F.col("valid")

    def has(*words: str) -> Column:
        out = None
        for w in words:
            c = q.contains(w)
            out = c if out is None else (out | c)
        return out

    branch = (F.when(~valid, F.lit("invalid"))
              .when(has("highest risk", "high risk"), F.lit("highest_risk"))
              .when(has("operator") & has("highest leakage", "exposure"), F.lit("operator_exposure"))
              .when(has("forecast", "next quarter"), F.lit("quarter_exposure"))
              .when(has("intervention", "worked"), F.lit("best_roi"))
              .when(F.col("scope_basin").isNotNull(), F.lit("basin_status"))
              .otherwise(F.lit("retrieval")))
    return (asked.join(named_basins(asked.where("valid"), basins), "q", "left")
            .select("question_id", "valid", branch.alias("branch"), "scope_basin"))


def _scope_key(basin_col: Column) -> Column:
    return F.coalesce(F.lower(basin_col), F.lit(ALL_SCOPE))


def top_k_per_scope(summaries: DataFrame, k: int, order: list[Column], cols: list[str],
                    salt_buckets: int = 64) -> DataFrame:
    """First ``k`` wells per basin (lower-cased) and over all wells.

    Two stages keep a basin that holds a large share of wells from landing
    in one task: a top-k per (basin, hash bucket of the well), then a top-k
    per basin over at most ``k * salt_buckets`` candidates.
    """
    s = summaries.select(*cols, F.lower("basin").alias("_scope"),
                         F.pmod(F.xxhash64("well_id"), F.lit(salt_buckets)).alias("_salt"))
    w1 = Window.partitionBy("_scope", "_salt").orderBy(*order)
    stage1 = s.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r")
    per_basin = stage1.withColumn("_r", F.row_number().over(
        Window.partitionBy("_scope").orderBy(*order))).where(F.col("_r") <= k)
    w_all = Window.partitionBy("_salt").orderBy(*order)
    all1 = s.withColumn("_r", F.row_number().over(w_all)).where(F.col("_r") <= k).drop("_r")
    overall = (all1.withColumn("_scope", F.lit(ALL_SCOPE))
               .withColumn("_r", F.row_number().over(Window.partitionBy("_scope").orderBy(*order)))
               .where(F.col("_r") <= k))
    return per_basin.unionByName(overall).drop("_salt").withColumnRenamed("_r", "rank")


def scoped_questions(classified: DataFrame, branch: str) -> DataFrame:
    return (classified.where(F.col("branch") == branch)
            .select("question_id", "scope_basin", _scope_key(F.col("scope_basin")).alias("_scope")))


def answer_highest_risk(classified: DataFrame, summaries: DataFrame) -> DataFrame:
    """Five riskiest wells in scope for each highest-risk question."""
    top = top_k_per_scope(summaries, 5, [F.desc("risk_score"), F.col("well_id")],
                          ["well_id", "basin", "risk_score", "recommendation_category"])
    qs = scoped_questions(classified, "highest_risk")
    return qs.join(top, "_scope").select(
        "question_id", F.col("rank").cast("int").alias("rank"), "well_id", "basin", "risk_score",
        "recommendation_category")


def _company_leakage(summaries: DataFrame) -> DataFrame:
    per_basin = summaries.groupBy(F.lower("basin").alias("_scope"), "operator_name").agg(
        cents_sum("revenue_leakage_daily").alias("_L"), F.min("well_id").alias("_first_well"))
    overall = summaries.groupBy("operator_name").agg(
        cents_sum("revenue_leakage_daily").alias("_L"), F.min("well_id").alias("_first_well")) \
        .withColumn("_scope", F.lit(ALL_SCOPE))
    return per_basin.unionByName(overall)


def answer_operator_exposure(classified: DataFrame, summaries: DataFrame) -> DataFrame:
    """Three companies with most daily leakage in scope, per exposure question."""
    w = Window.partitionBy("_scope").orderBy(F.desc("_L"), "_first_well")
    top = (_company_leakage(summaries).withColumn("rank", F.row_number().over(w))
           .where(F.col("rank") <= 3))
    qs = scoped_questions(classified, "operator_exposure")
    return qs.join(top, "_scope").select(
        "question_id", F.col("rank").cast("int").alias("rank"), "operator_name",
        round_half_up(F.col("_L"), 2).alias("daily_leakage"))


def _scope_totals(summaries: DataFrame) -> DataFrame:
    per_basin = summaries.groupBy(F.lower("basin").alias("_scope")).agg(
        cents_sum("revenue_leakage_daily").alias("_L"), F.count_if("flagged").alias("_flagged"))
    overall = summaries.agg(cents_sum("revenue_leakage_daily").alias("_L"),
                            F.count_if("flagged").alias("_flagged")).withColumn("_scope", F.lit(ALL_SCOPE))
    return per_basin.unionByName(overall)


def answer_quarter_exposure(classified: DataFrame, summaries: DataFrame) -> DataFrame:
    """Ninety days of leakage in scope for each forecast question."""
    qs = scoped_questions(classified, "quarter_exposure")
    return qs.join(_scope_totals(summaries), "_scope", "left").select(
        "question_id", "scope_basin",
        round_half_up(90 * F.coalesce(F.col("_L"), F.lit(0.0)), 2).alias("quarter_exposure"))


def answer_best_roi(classified: DataFrame, recommendations: DataFrame, summaries: DataFrame) -> DataFrame:
    """Five best-return recommendations (portfolio-wide) for each intervention question."""
    recs = recommendations.join(summaries.select("well_id", "risk_score"), "well_id")
    order = [F.desc("estimated_roi"), F.desc("risk_score"), F.col("well_id")]
    top = recs.orderBy(*order).limit(5)
    top = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    qs = classified.where(F.col("branch") == "best_roi").select("question_id", F.lit(1).alias("_k"))
    # ``top`` has at most five rows (its limit), so broadcasting it is bounded;
    # every best-return question gets the same five rows.
    five = top.select("rank", "well_id", "category", "estimated_roi", F.lit(1).alias("_k"))
    return qs.join(F.broadcast(five), "_k").select(
        "question_id", F.col("rank").cast("int").alias("rank"), "well_id", "category", "estimated_roi")


def answer_basin_status(classified: DataFrame, summaries: DataFrame, best_docs: DataFrame | None) -> DataFrame:
    """Flagged wells and leakage of the named basin, with the best document."""
    qs = scoped_questions(classified, "basin_status")
    out = qs.join(_scope_totals(summaries), "_scope", "left").select(
        "question_id", "scope_basin",
        F.coalesce(F.col("_flagged"), F.lit(0)).cast("long").alias("flagged_wells"),
        round_half_up(F.coalesce(F.col("_L"), F.lit(0.0)), 2).alias("daily_leakage"))
    if best_docs is None:
        return out.withColumn("best_document", F.lit(None).cast("string"))
    return out.join(best_docs.select("question_id", F.col("text").alias("best_document")),
                    "question_id", "left")
