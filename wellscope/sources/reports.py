"""Report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMNS = ["well_id", "priority", "category", "rationale", "suggested_next_step"]


def write_intervention_csv(recommendations: DataFrame, path: str) -> None:
    """One CSV file with a header, every value quoted, quotes doubled.

    Lines are ordered by risk descending, then well id. The sorted ranges are
    concatenated in order into a single file, which a report needs; only
    recommended wells reach it.
    """
    (recommendations.orderBy(F.desc("risk_score"), "well_id").select(*REPORT_COLUMNS)
     .coalesce(1).write.mode("overwrite")
     .option("header", True).option("quoteAll", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_intervention_csv(spark: SparkSession, path: str) -> DataFrame:
    """The report with every value as it was written."""
    return (spark.read.option("header", True).option("quote", '"').option("escape", '"').option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
