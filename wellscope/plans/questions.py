"""Question-answering jobs over the well summaries and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators import questions as qa
from wellscope.operators import retrieval
from wellscope.operators.recommendations import recommendations as recommend
from wellscope.plans.common import summaries
from wellscope.session import materialize
from wellscope.sources.tables import read_table


def _questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "questions")


def _classified(spark: SparkSession, data_dir: str) -> DataFrame:
    return qa.classify_questions(_questions(spark, data_dir), read_table(spark, data_dir, "wells").select("basin"))


def classify_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each question's answer rule and basin scope."""
    return _classified(spark, data_dir)


def answer_highest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five riskiest wells in scope for each highest-risk question."""
    return qa.answer_highest_risk(_classified(spark, data_dir), summaries(spark, data_dir))


def answer_operator_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three companies with most leakage in scope per exposure question."""
    return qa.answer_operator_exposure(_classified(spark, data_dir), summaries(spark, data_dir))


def answer_quarter_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ninety days of leakage in scope for each forecast question."""
    return qa.answer_quarter_exposure(_classified(spark, data_dir), summaries(spark, data_dir))


def answer_best_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best-return recommendations for each intervention question."""
    s = summaries(spark, data_dir)
    return qa.answer_best_roi(_classified(spark, data_dir), recommend(s), s)


def _documents(s: DataFrame) -> DataFrame:
    recs = recommend(s).join(s.select("well_id", F.col("risk_score").alias("_risk")), "well_id")
    return materialize(retrieval.context_documents(s, recs), "context-documents")


def context_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The retrieval corpus: one text per well summary, then per recommendation."""
    return _documents(summaries(spark, data_dir))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term weights of the corpus and of every question."""
    return retrieval.tfidf_weights(_documents(summaries(spark, data_dir)), _questions(spark, data_dir))


def retrieve_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five context documents per question by cosine similarity."""
    return retrieval.retrieve(_documents(summaries(spark, data_dir)), _questions(spark, data_dir))


def answer_basin_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged wells, leakage and the best document for each basin question."""
    s = summaries(spark, data_dir)
    classified = _classified(spark, data_dir)
    asked = _questions(spark, data_dir).join(
        classified.where(F.col("branch") == "basin_status").select("question_id"), "question_id", "left_semi")
    best = retrieval.retrieve(_documents(s), asked, k=1)
    return qa.answer_basin_status(classified, s, best)


def _listing(df: DataFrame, item) -> DataFrame:
    """Per question: its ranked rows joined into one text (at most a handful)."""
    items = F.array_sort(F.collect_list(F.struct("rank", item.alias("t"))))
    return df.groupBy("question_id").agg(F.array_join(F.transform(items, lambda x: x["t"]), "; ").alias("_list"))


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every question: ``answer, confidence_score, retrieved_context, mode``.

    Rule branches answer from the summary tables; other valid questions get
    the best matching context document. Every valid question carries its
    top five retrieved documents and the retrieval confidence.
    """
    s = summaries(spark, data_dir)
    questions = _questions(spark, data_dir)
    classified = materialize(_classified(spark, data_dir), "classified-questions")
    recs = recommend(s)
    docs = _documents(s)
    hits = retrieval.retrieve(docs, questions.join(
        classified.where("valid").select("question_id"), "question_id", "left_semi"))
    context = hits.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_ctx"),
        F.max("confidence_score").alias("_conf"))
    def money(c):
        return F.format_string("$%.2f", c)

    hr = _listing(qa.answer_highest_risk(classified, s),
                  F.concat(F.col("well_id"), F.lit(" (risk "), F.col("risk_score").cast("string"), F.lit(")")))
    oe = _listing(qa.answer_operator_exposure(classified, s),
                  F.concat(F.col("operator_name"), F.lit(" "), money(F.col("daily_leakage")), F.lit("/day")))
    qe = qa.answer_quarter_exposure(classified, s).select(
        "question_id", F.concat(F.lit("Ninety-day revenue exposure"),
                                F.when(F.col("scope_basin").isNotNull(),
                                       F.concat(F.lit(" in "), F.col("scope_basin"))).otherwise(F.lit("")),
                                F.lit(": "), money(F.col("quarter_exposure")), F.lit(".")).alias("_text"))
    roi = _listing(qa.answer_best_roi(classified, recs, s),
                   F.concat(F.col("well_id"), F.lit(" (ROI "), F.col("estimated_roi").cast("string"), F.lit(")")))
    bs = qa.answer_basin_status(classified, s, None).select(
        "question_id", F.concat(F.col("scope_basin"), F.lit(": "), F.col("flagged_wells").cast("string"),
                                F.lit(" flagged wells, "), money(F.col("daily_leakage")),
                                F.lit(" daily revenue leakage.")).alias("_text"))
    texts = (hr.select("question_id", F.concat(F.lit("Highest-risk wells: "), F.col("_list")).alias("_text"))
             .unionByName(oe.select("question_id", F.concat(F.lit("Largest daily leakage by operator: "),
                                                            F.col("_list")).alias("_text")))
             .unionByName(qe)
             .unionByName(roi.select("question_id", F.concat(F.lit("Best return on intervention: "),
                                                             F.col("_list")).alias("_text")))
             .unionByName(bs))
    top_doc = F.element_at(F.col("_ctx"), 1)["text"]
    answer = (F.when(F.col("branch") == "invalid",
                     F.lit(f"Questions must be {qa.MIN_QUESTION_CHARS} to {qa.MAX_QUESTION_CHARS} characters long."))
              .when(F.col("branch") == "retrieval",
                    F.coalesce(top_doc, F.lit("No matching well or recommendation was found.")))
              .when(F.col("branch") == "basin_status",
                    F.concat_ws(" ", F.col("_text"), top_doc))
              .otherwise(F.coalesce(F.col("_text"), F.lit("No wells match this question."))))
    mode = (F.when(F.col("branch") == "invalid", F.lit("invalid"))
            .when((F.col("branch") == "retrieval") & top_doc.isNull(), F.lit("no_match"))
            .when(F.col("branch") == "retrieval", F.lit("retrieval"))
            .otherwise(F.lit("rule")))
    return (classified.join(texts, "question_id", "left").join(context, "question_id", "left")
            .select("question_id", answer.alias("answer"),
                    F.when(mode.isin("invalid", "no_match"), F.lit(0.0))
                    .otherwise(F.coalesce(F.col("_conf"), F.lit(35.0))).alias("confidence_score"),
                    F.coalesce(F.transform("_ctx", lambda x: x["text"]), F.array().cast("array<string>"))
                    .alias("retrieved_context"),
                    mode.alias("mode")))
