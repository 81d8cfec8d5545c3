"""From raw documents to packed token ids: each stage works on what the one before it kept.

Stages know a document by its id and text, so null and repeated ids are safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellscope.llm import jobs
from wellscope.llm.decontamination import without_leaks
from wellscope.llm.line_frequency import judge
from wellscope.llm.mixing import mix
from wellscope.llm.simhash import near_duplicates
from wellscope.session import materialize
from wellscope.sources.tables import read_table

KEY = "_document"


def keyed(docs: DataFrame) -> DataFrame:
    """Documents with a column that tells them apart."""
    return docs.withColumn(KEY, F.struct(docs["doc_id"], F.xxhash64(docs["text"]).alias("text_hash")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules, without the lines that many documents of their source share."""
    others = F.struct(*[x for x in docs.columns if x != "text"]).alias(KEY)
    return judge(docs.select(others, "source", "text"), KEY).where("kept").select(f"{KEY}.*", "text").select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    docs = keyed(docs)
    first = materialize(near_duplicates(docs, KEY).select(F.col("component_id").alias(KEY)).distinct(), "first")
    same = Window.partitionBy(KEY).orderBy(KEY)
    return docs.join(first, KEY, "left_semi").withColumn("_copy", F.row_number().over(same)).where("_copy = 1").drop("_copy", KEY)


def keep_documents_without_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark."""
    return without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def repeat_by_mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Each document as often as the mix of sources takes it."""
    docs = keyed(docs)
    copies = materialize(mix(docs, KEY).groupBy(KEY).agg(F.max("copies").alias("_copies")).where("_copies > 0"), "copies")
    return docs.join(copies, KEY).withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).drop("_copy", "_copies", KEY)


def store_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write token ids; returns where each document stands in the files."""
    return jobs.encoded_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", keep_documents_without_leaks),
    ("source mix", repeat_by_mix),
    ("token files", store_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
