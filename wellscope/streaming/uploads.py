"""Streaming ingest of native uploads and continuous well surveillance.

Uploads arrive as files in a folder, one file per upload. A Structured
Streaming query reads the folder and hands every micro-batch to
``foreachBatch``, which cleans the uploads it holds and writes the results
under ``<state>/<table>/batch_id=<id>``:

* writes are keyed by the micro-batch id and overwrite that folder, so a
  batch that Spark replays after a failure (it replays the same files)
  produces the same output instead of a second copy;
* the stream checkpoint records which files were taken, so a restart
  continues where the last committed batch ended.

The current history is never rewritten in place: it is the stored history
merged with every uploaded row (latest upload wins per well and date) when
read (``current_history``). The surveillance job re-scores only the wells whose
history a batch changed; the current summary of a well is its latest scored row.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from wellscope.operators import native
from wellscope.operators.scoring import score_wells, summary_columns, well_models
from wellscope.session import materialize
from wellscope.sources import store
from wellscope.sources.tables import well_attributes

NATIVE_UPLOAD_SCHEMA = T.StructType(
    [T.StructField("upload_id", T.LongType()), T.StructField("line_no", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in native.TEXT_COLUMNS])


CLEAN_ROWS_DDL = (
    "upload_id bigint, well_id string, api_number string, operator_name string, basin string, "
    "formation string, county string, state string, production_date date, oil_bbl double, "
    "gas_mcf double, water_bbl double, status string, latitude double, longitude double, batch_id int")


def _batch_path(state: str, table: str, batch_id: int) -> str:
    return os.path.join(state, table, f"batch_id={batch_id}")


def _read_batches(spark: SparkSession, state: str, table: str, schema: str | None = None) -> DataFrame | None:
    path = os.path.join(state, table)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        # no batch has written this table yet
        if schema is None:
            return None
        return spark.createDataFrame([], schema)


def write_upload_batch(batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """Clean one micro-batch of upload lines; write rows, receipts and rejections."""
    spark = batch.sparkSession
    verdicts = materialize(native.upload_verdicts(batch), "verdicts")
    native.rejected_uploads(batch, verdicts).write.mode("overwrite").parquet(_batch_path(state, "rejected", batch_id))
    path = _batch_path(state, "uploads", batch_id)
    native.clean_native_uploads(batch, verdicts).write.mode("overwrite").parquet(path)
    rows = spark.read.parquet(path)
    native.load_receipts(batch, rows, verdicts).write.mode("overwrite").parquet(_batch_path(state, "receipts", batch_id))
    return rows


def _latest_snapshot(spark: SparkSession, state: str) -> tuple[DataFrame | None, int]:
    snaps = _read_batches(spark, state, "upload_snapshots")
    if snaps is None:
        return None, -1
    through = snaps.agg(F.max("through_batch")).first()[0]
    if through is None:
        return None, -1
    return snaps.where(F.col("through_batch") == through).drop("through_batch"), int(through)


def uploaded_rows(spark: SparkSession, state: str) -> DataFrame:
    """Cleaned upload rows that can still win: the newest compacted snapshot
    plus every batch written after it (``batch_id`` included)."""
    batches = _read_batches(spark, state, "uploads", CLEAN_ROWS_DDL)
    snapshot, through = _latest_snapshot(spark, state)
    if snapshot is None:
        return batches
    return snapshot.unionByName(batches.where(F.col("batch_id") > through))


def compact_uploads(spark: SparkSession, state: str) -> int:
    """Fold every upload batch written so far into one snapshot.

    Only the row of the largest upload per (well, date) can ever win, so the
    snapshot keeps just that row; later reads take the snapshot plus newer
    batches, and the merged history does not change. The snapshot goes to a
    new folder named by the last folded batch, so a failed compaction leaves
    the previous state readable. Returns that batch id (-1 when empty).
    """
    rows = uploaded_rows(spark, state)
    through = rows.agg(F.max("batch_id")).first()[0]
    if through is None:
        return -1
    cols = [c for c in rows.columns if c not in ("well_id", "production_date")]
    best = (rows.groupBy("well_id", "production_date")
            .agg(F.max_by(F.struct(*cols), F.struct("upload_id", "batch_id")).alias("r"))
            .select("well_id", "production_date", "r.*"))
    best.select(*rows.columns).write.mode("overwrite").parquet(
        os.path.join(state, "upload_snapshots", f"through_batch={through}"))
    return int(through)


def current_history(spark: SparkSession, stored_history: DataFrame, state: str) -> DataFrame:
    """Stored history with every upload applied (largest upload id wins)."""
    return store.upsert_history(stored_history, uploaded_rows(spark, state))


def start_native_ingest(spark: SparkSession, source: str, state: str, checkpoint: str,
                        available_now: bool = True, processing_time: str = "1 minute",
                        files_per_batch: int = 1) -> StreamingQuery:
    """Start the upload stream: ``source`` holds one Parquet file per upload.

    ``available_now`` processes what is there and stops (a scheduled run);
    otherwise the query polls every ``processing_time``.
    """
    stream = (spark.readStream.schema(NATIVE_UPLOAD_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = stream.writeStream.foreachBatch(lambda df, bid: write_upload_batch(df, bid, state)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


# ---------------------------------------------------------------------------
# Surveillance: re-score only the wells whose history a batch changed.

def score_changed(rows: DataFrame, batch_id: int, stored_history: DataFrame, wells: DataFrame,
                  operators: DataFrame, state: str, oil_price: float, threshold: float) -> DataFrame:
    """Summaries of the wells whose current history the ``rows`` of a batch changed."""
    spark, touched = rows.sparkSession, rows.select("well_id").distinct()
    uploaded = uploaded_rows(spark, state).join(touched, "well_id", "left_semi")
    stored = store.rows_of_wells(stored_history, touched)
    after = materialize(store.upsert_history(stored, uploaded, F.col("batch_id") >= batch_id), "touched_history")
    models = well_models(after.join(after.where("changed").select("well_id").distinct(), "well_id", "left_semi"))
    return score_wells(models, store.attributes_after(uploaded, wells, operators), oil_price, threshold).select(*summary_columns())


def write_surveillance_batch(batch: DataFrame, batch_id: int, state: str, stored_history: DataFrame,
                             wells: DataFrame, operators: DataFrame, oil_price: float,
                             threshold: float) -> None:
    rows = write_upload_batch(batch, batch_id, state)
    summaries = score_changed(rows, batch_id, stored_history, wells, operators, state, oil_price, threshold)
    summaries.write.mode("overwrite").parquet(_batch_path(state, "summaries", batch_id))


def initial_summaries(spark: SparkSession, stored_history: DataFrame, wells: DataFrame,
                      operators: DataFrame, state: str, oil_price: float, threshold: float) -> None:
    """Score every stored well once, before the stream starts (skipped if done)."""
    if _read_batches(spark, state, "summaries_initial") is not None:
        return
    s = score_wells(well_models(stored_history), well_attributes(wells, operators), oil_price, threshold)
    s.select(*summary_columns()).write.mode("overwrite").parquet(os.path.join(state, "summaries_initial"))


def current_summaries(spark: SparkSession, state: str) -> DataFrame:
    """Latest summary per well: the newest batch that scored it, else the initial one."""
    initial = spark.read.parquet(os.path.join(state, "summaries_initial")).withColumn(
        "batch_id", F.lit(-1))
    later = _read_batches(spark, state, "summaries")
    allrows = initial if later is None else initial.unionByName(later)
    cols = [c for c in initial.columns if c not in ("well_id", "batch_id")]
    latest = allrows.groupBy("well_id").agg(F.max_by(F.struct(*cols), "batch_id").alias("s"))
    return latest.select("well_id", "s.*")


def start_well_surveillance(spark: SparkSession, source: str, state: str, checkpoint: str,
                            stored_history: DataFrame, wells: DataFrame, operators: DataFrame,
                            oil_price: float = 70.0, threshold: float = 0.15,
                            available_now: bool = True, processing_time: str = "1 minute",
                            files_per_batch: int = 1) -> StreamingQuery:
    """Keep well summaries current while uploads stream in; restartable."""
    initial_summaries(spark, stored_history, wells, operators, state, oil_price, threshold)
    stream = (spark.readStream.schema(NATIVE_UPLOAD_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(source))
    writer = stream.writeStream.foreachBatch(
        lambda df, bid: write_surveillance_batch(df, bid, state, stored_history, wells, operators,
                                                 oil_price, threshold)) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()

