"""Streaming ingest of regulator export files, in order of receipt.

Each arriving file holds the lines of one export together with its header
and receipt time. Micro-batches (one file each by default) are mapped,
cleaned, merged and scored, and written under
``<state>/<table>/batch_id=<id>`` so a replayed batch overwrites its own
output. The stream checkpoint makes the job restartable.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wellscope.operators import exports
from wellscope.session import materialize

EXPORT_LINE_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()), T.StructField("file_name", T.StringType()),
    T.StructField("file_format", T.StringType()), T.StructField("sheet_name", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("header", T.ArrayType(T.StringType())),
    T.StructField("line_no", T.LongType()), T.StructField("fields", T.ArrayType(T.StringType())),
])

FILE_COLUMNS = ["file_id", "file_name", "file_format", "sheet_name", "received_at", "header"]


def write_export_batch(batch: DataFrame, batch_id: int, state: str) -> None:
    files = batch.select(*FILE_COLUMNS).dropDuplicates(["file_id"])
    records = batch.select("file_id", "line_no", "fields")
    def out(table: str) -> str:
        return os.path.join(state, table, f"batch_id={batch_id}")

    exports.file_layouts(files).where("NOT usable").select("file_id", "reason") \
        .write.mode("overwrite").parquet(out("rejected_files"))
    # the cleaned lines feed both outputs; write them once per batch
    lines = materialize(exports.export_lines(files, records), "export-lines")
    exports.rows_from_lines(lines).write.mode("overwrite").parquet(out("rows"))
    rows = batch.sparkSession.read.parquet(out("rows"))
    exports.quality_from_lines(lines, records, rows).write.mode("overwrite").parquet(out("quality"))


def start_export_ingest(spark: SparkSession, source: str, state: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "1 minute",
                        files_per_batch: int = 1) -> StreamingQuery:
    """Start the export stream over ``source`` (one Parquet file per export)."""
    stream = (spark.readStream.schema(EXPORT_LINE_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_export_batch(df, bid, state)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def ingested_rows(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state, "rows"))


def quality_so_far(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(os.path.join(state, "quality"))
