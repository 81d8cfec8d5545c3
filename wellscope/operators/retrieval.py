"""TF-IDF retrieval over per-well and per-recommendation context documents.

The corpus is one text per well summary and one per recommendation. Each
question is scored against the corpus as if it were fitted together with
it (the question counts as one extra document), using an inverted index:

* postings ``(doc_id, term, tf)`` and document frequencies are computed once;
* only documents sharing a term with a question are scored for it, those of
  common terms in memory, in blocks (see ``retrieve``);
* ``idf = ln((1 + N) / (1 + df)) + 1`` with ``N = documents + 1``; a term of
  the question has its ``df`` raised by one for that question, which changes
  a document's norm only through the terms it shares with the question, so
  each document's base norm is computed once and corrected in the join.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wellscope.functions.numeric import round_half_up
from wellscope.operators.joins import join_computed
from wellscope.session import materialize, shuffle_partitions

TOKEN_PATTERN = r"(?U)\b\w\w+\b"


def sorted_sum(values: Column) -> Column:
    """Sum of the grouped values in ascending order.

    Floating-point sums depend on the order of their terms; summing sorted
    values makes groups with the same multiset of values produce the same
    bits, so equal scores tie exactly and fall to the smaller id.
    """
    return F.aggregate(F.array_sort(F.collect_list(values)), F.lit(0.0), lambda acc, x: acc + x)
TOP_DOCUMENTS = 5


def stop_words(extra: tuple[str, ...] = ("well",)) -> list[str]:
    """English stop words (Spark's default list) plus ``extra``."""
    return sorted(set(StopWordsRemover.loadDefaultStopWords("english")) | set(extra))


def consecutive_ids(df: DataFrame, order: list[Column], start: int = 0, name: str = "doc_id") -> DataFrame:
    """Number rows ``start, start+1, ...`` in ``order`` without one global task.

    The frame is range-partitioned by the order keys; each range is numbered
    locally and shifted by the row counts of the ranges before it (a table
    with one row per range). The ranges are written once, since Spark samples
    their bounds anew each time, and counts of other ranges would repeat numbers.
    """
    parts = shuffle_partitions(df.sparkSession)
    ranged = materialize(df.repartitionByRange(parts, *order).withColumn("_part", F.spark_partition_id()), "ranges")
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n"))
                            .alias("_offset"))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local") - 1 + start).cast("long"))
            .drop("_part", "_offset", "_local"))


def _bool_text(c: Column) -> Column:
    return F.when(c, F.lit("True")).otherwise(F.lit("False"))


def context_documents(summaries: DataFrame, recommendations: DataFrame) -> DataFrame:
    """One labelled text per well (by id), then one per recommendation (risk order)."""
    well_text = F.concat(
        F.lit("Well "), F.col("well_id"), F.lit(" operator "), F.col("operator_name"),
        F.lit(" basin "), F.col("basin"), F.lit(" formation "), F.col("formation"),
        F.lit(" risk "), F.col("risk_score").cast("string"),
        F.lit(" leakage "), F.col("revenue_leakage_daily").cast("string"),
        F.lit(" flagged "), _bool_text(F.col("flagged")),
        F.lit(" model "), F.col("decline_model"),
        F.lit(" anomalies "), F.array_join(F.col("anomaly_types"), ", "),
        F.lit(" category "), F.col("recommendation_category"), F.lit("."))
    wells = consecutive_ids(summaries.select("well_id", well_text.alias("text")), [F.col("well_id")])
    n_wells = summaries.count()
    rec_text = F.concat(
        F.lit("Recommendation for well "), F.col("well_id"), F.lit(" priority "), F.col("priority"),
        F.lit(" category "), F.col("category"), F.lit(" rationale "), F.col("rationale"),
        F.lit(" next step "), F.col("suggested_next_step"),
        F.lit(" estimated roi "), F.col("estimated_roi").cast("string"),
        F.lit(" payback days "), F.col("payback_days").cast("string"), F.lit("."))
    recs = consecutive_ids(recommendations.select("well_id", rec_text.alias("text"), "_risk"),
                           [F.desc("_risk"), F.col("well_id")], start=n_wells).drop("_risk")
    return (wells.select("doc_id", F.lit("well").alias("kind"), "well_id", "text")
            .unionByName(recs.select("doc_id", F.lit("recommendation").alias("kind"), "well_id", "text")))


def term_counts(df: DataFrame, key: str, text: str, stops: list[str]) -> DataFrame:
    """``(key, term, tf)`` from lower-cased tokens of 2+ word characters.

    Tokens are exploded and counted with a grouped aggregate, so the cost is
    linear in the length of a text however long it is. Texts are shuffled
    before they are cut into tokens, which take several times their bytes.
    """
    tokens = F.regexp_extract_all(F.lower(F.col(text)), F.lit(TOKEN_PATTERN), 0)
    return (df.select(key, text).repartition(key).select(key, F.explode(tokens).alias("term"))
            .where(~F.col("term").isin(*stops))
            .groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf")))


# Terms in more documents than this are common: few, but most of all postings.
COMMON_TERM_DOCS = 1000


def with_idf(postings: DataFrame, terms: DataFrame) -> DataFrame:
    """Add each term's ``df`` and ``idf`` to the postings.

    Common terms are few enough to be broadcast, so only the postings of the
    others are shuffled.
    """
    common = postings.join(materialize(terms.where(F.col("df") > COMMON_TERM_DOCS), "common-terms"), "term", "left")
    others = common.where(F.col("df").isNull()).drop("df", "idf").join(terms.where(F.col("df") <= COMMON_TERM_DOCS), "term")
    return common.where(F.col("df").isNotNull()).unionByName(others)


def corpus_index(docs: DataFrame, stops: list[str]) -> tuple[DataFrame, DataFrame, DataFrame, int]:
    """(postings, terms with df and idf, per-document squared norms, document count)."""
    postings = materialize(term_counts(docs, "doc_id", "text", stops), "postings")
    n_docs = docs.count()
    big_n = n_docs + 1
    terms = materialize(postings.groupBy("term").agg(F.count(F.lit(1)).alias("df")), "terms").withColumn(
        "idf", F.log((1.0 + big_n) / (1.0 + F.col("df"))) + 1.0)
    norms = materialize(with_idf(postings, terms).groupBy("doc_id").agg(
        sorted_sum((F.col("tf") * F.col("idf")) ** 2).alias("norm2")), "norms")
    return postings, terms, norms, n_docs


def tfidf_weights(docs: DataFrame, questions: DataFrame, stops: list[str] | None = None) -> DataFrame:
    """L2-normalised term weights of the corpus and of every question.

    Corpus rows use the fit with an empty question (``N = documents + 1``);
    question rows use the fit that includes that question (its terms count
    once more in ``df``). Columns: ``source, id, term, tf, idf, weight``.
    """
    stops = stops or stop_words()
    postings, terms, norms, n_docs = corpus_index(docs, stops)
    big_n = n_docs + 1
    doc_rows = with_idf(postings, terms).join(norms, "doc_id").select(
        F.lit("document").alias("source"), F.col("doc_id").alias("id"), "term", "tf", "idf",
        (F.col("tf") * F.col("idf") / F.sqrt("norm2")).alias("weight"))
    q_terms = term_counts(questions, "question_id", "question", stops)
    q = q_terms.join(terms.select("term", "df"), "term", "left").withColumn(
        "idf", F.log((1.0 + big_n) / (1.0 + F.coalesce(F.col("df"), F.lit(0)) + 1.0)) + 1.0)
    qn = q.groupBy("question_id").agg(sorted_sum((F.col("tf") * F.col("idf")) ** 2).alias("qnorm2"))
    q_rows = q.join(qn, "question_id").select(
        F.lit("question").alias("source"), F.col("question_id").alias("id"), "term", "tf", "idf",
        (F.col("tf") * F.col("idf") / F.sqrt("qnorm2")).alias("weight"))
    return doc_rows.unionByName(q_rows)


# Documents and bags that are compared at a time.
BLOCK_DOCS, BLOCK_BAGS = 1 << 15, 1 << 14


def _bag_terms(questions: DataFrame, stops: list[str]) -> tuple[DataFrame, DataFrame]:
    """(question -> bag id, distinct bags as (bag_id, term, tf))."""
    q_terms = term_counts(questions, "question_id", "question", stops)
    bags = q_terms.groupBy("question_id").agg(
        F.array_sort(F.collect_list(F.struct("term", "tf"))).alias("bag"))
    keyed = bags.select("question_id", F.sha2(F.to_json(F.col("bag")), 256).alias("bag_id"), "bag")
    terms = (keyed.select("bag_id", "bag").dropDuplicates(["bag_id"])
             .select("bag_id", F.explode("bag").alias("t"))
             .select("bag_id", F.col("t.term").alias("term"), F.col("t.tf").alias("q_tf")))
    return keyed.select("question_id", "bag_id"), terms


def best_in_blocks(documents: DataFrame, bags: DataFrame, k: int, n_docs: int) -> DataFrame:
    """The ``k`` best documents for each bag in every block of documents: bag_id, doc_id, score.

    ``documents`` have doc_id, norm2 and terms (term, tf), ``bags`` bag_id, qnorm2 and terms (term, weight, change). A document's score
    adds up in memory, so that no row is written for a pair. Blocks of documents meet blocks of bags in tasks of their own.
    """
    doc_blocks, bag_blocks = math.ceil(n_docs / BLOCK_DOCS), math.ceil(bags.count() / BLOCK_BAGS)

    def dealt(frame: DataFrame, key: str, own: tuple[str, int], other: tuple[str, int]) -> DataFrame:
        return frame.withColumns({own[0]: F.pmod(F.xxhash64(key), F.lit(own[1])).cast("int"), other[0]: F.explode(F.sequence(F.lit(0), F.lit(other[1] - 1)))})

    def terms_of(table: pa.Table) -> tuple[np.ndarray, pa.StructArray]:
        lists = table["terms"].combine_chunks()
        return pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)

    def score(docs: pa.Table, bags: pa.Table) -> pa.Table:
        docs = docs.sort_by("doc_id")
        norm2, (row, held), (bag, asked) = docs["norm2"].to_numpy(), terms_of(docs), terms_of(bags)
        names = pc.unique(pc.struct_field(held, "term"))
        term = pc.index_in(pc.struct_field(held, "term"), names).to_numpy()
        order = np.argsort(term, kind="stable")
        row, tf, bounds = row[order], pc.struct_field(held, "tf").to_numpy()[order], np.searchsorted(term[order], np.arange(len(names) + 1))
        places = pc.index_in(pc.struct_field(asked, "term"), names).fill_null(-1).to_numpy()
        # Sums of multiples of 2**-32 do not depend on their order, so equal documents have equal scores.
        weight, change = (np.rint(pc.struct_field(asked, x).to_numpy() * 2**32) / 2**32 for x in ("weight", "change"))
        starts = np.searchsorted(bag, np.arange(len(bags) + 1))
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for i, qnorm2 in enumerate(bags["qnorm2"].to_numpy()):
            dot, changed = np.zeros(len(docs)), np.zeros(len(docs))
            for j in range(starts[i], starts[i + 1]):
                if places[j] >= 0:
                    at = slice(bounds[places[j]], bounds[places[j] + 1])
                    dot[row[at]] += tf[at] * weight[j]
                    changed[row[at]] += tf[at] ** 2 * change[j]
            hits = np.flatnonzero(dot)
            scores = dot[hits] / (np.sqrt(qnorm2) * np.sqrt(norm2[hits] + changed[hits]))
            if len(hits) > k:
                least = np.partition(scores, -k)[-k]
                above = np.flatnonzero(scores > least)
                best = np.concatenate([above, np.flatnonzero(scores == least)[:k - len(above)]])
                hits, scores = hits[best], scores[best]
            found.append((np.full(len(hits), i), hits, scores))
        bag_rows, doc_rows, scores = (np.concatenate(x) for x in zip(*found))
        return pa.table({"bag_id": bags["bag_id"].take(pa.array(bag_rows)), "doc_id": docs["doc_id"].take(pa.array(doc_rows)), "score": scores})

    if not doc_blocks or not bag_blocks:
        return documents.crossJoin(bags).select("bag_id", "doc_id", F.lit(0.0).alias("score"))
    docs, asked = ("doc_block", doc_blocks), ("bag_block", bag_blocks)
    kind = documents.schema["doc_id"].dataType.simpleString()
    return (dealt(documents, "doc_id", docs, asked).groupBy("doc_block", "bag_block")
            .cogroup(dealt(bags, "bag_id", asked, docs).groupBy("doc_block", "bag_block"))
            .applyInArrow(score, f"bag_id string, doc_id {kind}, score double"))


def retrieve(docs: DataFrame, questions: DataFrame, k: int = TOP_DOCUMENTS,
             stops: list[str] | None = None, common_docs: int = COMMON_TERM_DOCS) -> DataFrame:
    """Top ``k`` documents per question by cosine, positive scores only.

    Columns: ``question_id, rank, doc_id, score, text, confidence_score``
    (confidence ``min(92, round1(100 * max(best, 0.35)))``, 0 with an empty
    corpus). Ties go to the smaller ``doc_id``.

    Every document that shares a term with a question is scored:

    * a question's ranking depends only on its bag of terms, so each
      distinct bag is scored once;
    * bags of rare terms (each in at most ``common_docs`` documents) are joined
      to the postings, which bounds the pairs;
    * bags with a common term meet most documents. They are scored in memory,
      block by block, and only the best ``k`` of each block are kept.
    """
    stops = stops or stop_words()
    postings, terms, norms, n_docs = corpus_index(docs, stops)
    big_n = n_docs + 1
    question_bags, bag_terms = _bag_terms(questions, stops)
    q_idf = F.log((1.0 + big_n) / (1.0 + F.coalesce(F.col("df"), F.lit(0)) + 1.0)) + 1.0
    known = F.struct("term", (F.col("q_tf") * F.col("q_idf") ** 2).alias("weight"), (F.col("q_idf") ** 2 - F.col("idf") ** 2).alias("change"))
    bags = materialize(bag_terms.join(terms, "term", "left").withColumn("q_idf", q_idf).groupBy("bag_id").agg(
        sorted_sum((F.col("q_tf") * F.col("q_idf")) ** 2).alias("qnorm2"), F.max("df").alias("most_docs"),
        F.collect_list(F.when(F.col("df").isNotNull(), known)).alias("terms")), "question-terms")

    rare = bags.where(F.col("most_docs") <= common_docs).select("bag_id", "qnorm2", F.inline("terms"))
    scored = (rare.join(postings, "term").groupBy("bag_id", "qnorm2", "doc_id")
              .agg(sorted_sum(F.col("tf") * F.col("weight")).alias("dot"), sorted_sum(F.col("tf") ** 2 * F.col("change")).alias("change"))
              .join(norms, "doc_id").select("bag_id", "doc_id", (F.col("dot") / (F.sqrt("qnorm2") * F.sqrt(F.col("norm2") + F.col("change")))).alias("score")))
    common = bags.where(F.col("most_docs") > common_docs).drop("most_docs")
    asked = common.select(F.explode("terms.term").alias("term")).distinct()
    documents = (join_computed(postings, asked, "term", "left_semi").groupBy("doc_id").agg(F.collect_list(F.struct("term", "tf")).alias("terms"))
                 .join(norms, "doc_id"))
    scored = scored.unionByName(best_in_blocks(documents, common, k, n_docs))

    w = Window.partitionBy("bag_id").orderBy(F.desc("score"), "doc_id")
    top = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    best = F.max("score").over(Window.partitionBy("bag_id"))
    conf = F.least(F.lit(92.0), round_half_up(100 * F.greatest(best, F.lit(0.35)), 1)) if n_docs > 0 \
        else F.lit(0.0)
    per_bag = join_computed(docs.select("doc_id", "text"), top.withColumn("confidence_score", conf), "doc_id")
    return (question_bags.join(per_bag, "bag_id")
            .select("question_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score", "text",
                    "confidence_score"))
