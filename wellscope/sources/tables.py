"""The stored dataset: operators, wells and monthly production facts.

The store is three Parquet tables. ``production_history`` is the large one
(one row per well and month); ``wells`` has one row per well and
``operators`` is a small company dimension.

The tables lie in the store's folder, or in a version folder below it: the
table ``versions`` then names each complete version, and the newest counts.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CANONICAL_COLUMNS = [
    "well_id", "api_number", "operator_name", "basin", "formation", "county", "state",
    "production_date", "oil_bbl", "gas_mcf", "water_bbl", "status", "latitude", "longitude",
]

# Tables of a store's version; those after the first three only where the job that wrote it makes them.
STORED_TABLES = ("production_history", "wells", "operators", "receipts", "rejections", "well_summaries", "recommendations", "portfolio_summary")

WELL_ATTRIBUTES = [
    "well_id", "api_number", "operator_name", "basin", "formation", "county", "state",
    "status", "latitude", "longitude",
]


def newest_version(spark: SparkSession, data_dir: str) -> tuple[int, str | None]:
    """Number and folder name of a store's newest version; (0, None) if it has no versions."""
    try:
        versions = spark.read.schema("version long, folder string").parquet(os.path.join(data_dir, "versions"))
    except AnalysisException:
        return 0, None
    newest = versions.agg(F.max(F.struct("version", "folder"))).first()[0]
    return (newest.version, newest.folder) if newest else (0, None)


def tables_folder(spark: SparkSession, data_dir: str) -> str:
    """The folder that holds the current tables of a store."""
    folder = newest_version(spark, data_dir)[1]
    return os.path.join(data_dir, folder) if folder else data_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``name`` of a data folder, of its newest version if it is a store with versions."""
    folder = tables_folder(spark, data_dir) if name in STORED_TABLES else data_dir
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def stored_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(production_history, wells, operators) of a stored dataset, all of one version."""
    folder = tables_folder(spark, data_dir)
    history, wells, operators = (spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in STORED_TABLES[:3])
    return history, wells, operators


def well_attributes(wells: DataFrame, operators: DataFrame) -> DataFrame:
    """One row per well with its company name resolved.

    ``operators`` is a small dimension, so Spark broadcasts it when its size
    estimate is under ``spark.sql.autoBroadcastJoinThreshold``; otherwise
    the join falls back to a shuffle join by itself.
    """
    return (wells.join(operators.select("operator_id", F.col("name").alias("operator_name")),
                       "operator_id")
            .select(*WELL_ATTRIBUTES))


def read_stored_dataset(history: DataFrame, wells: DataFrame, operators: DataFrame) -> DataFrame:
    """The canonical 14-column production table.

    Inner join of the monthly facts to wells and operators; every month
    carries its well's stored attributes.
    """
    attrs = well_attributes(wells, operators)
    facts = history.select("well_id", "production_date", "oil_bbl", "gas_mcf", "water_bbl")
    return facts.join(attrs, "well_id").select(*CANONICAL_COLUMNS)
