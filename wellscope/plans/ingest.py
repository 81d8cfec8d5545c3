"""Jobs over native uploads: cleaning, receipts, company names, store updates."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wellscope.operators import exports, native
from wellscope.session import materialize, work_dir
from wellscope.sources import store
from wellscope.sources.tables import read_table, stored_tables
from wellscope.sources.uploads import csv_lines, native_lines
from wellscope.sources.workbooks import workbook_lines


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "native_uploads")


def _out(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"{name}-{uuid.uuid4().hex}")


def ingest_native_uploads(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Clean every accepted native upload and make the rows the stored dataset.

    Where uploads hold the same well and date, the latest upload supplies the stored row. The store also keeps a receipt for each
    accepted upload, and the missing columns of each rejected one. Returns the cleaned rows of all uploads.
    """
    raw = _raw(spark, data_dir)
    rows = materialize(native.clean_native_uploads(raw), "native_rows")
    columns = [c for c in rows.columns if c not in ("well_id", "production_date")]
    latest = rows.groupBy("well_id", "production_date").agg(F.max_by(F.struct(*columns), "upload_id").alias("row"))
    latest = materialize(latest.select("well_id", "production_date", "row.*"), "latest_rows")
    store.replace_dataset(latest, out_path or _out(spark, "native-ingest"),
                          receipts=native.load_receipts(raw, rows), rejections=native.rejected_uploads(raw))
    return rows


def received_files(native_files: DataFrame, workbooks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Clean received files: the rows to store, a receipt per accepted file, and the reason for each rejected one.

    Both inputs have columns file_id, received_at and content. Where files hold the same well and date, the last one received
    supplies the row; among files received together a CSV file counts before a workbook, then the larger id.
    """
    lines = materialize(csv_lines(native_files, native.TEXT_COLUMNS), "csv_lines")
    raw = native_lines(lines)
    native_rows = materialize(native.clean_native_uploads(raw), "native_rows")

    sheets = materialize(workbook_lines(workbooks), "workbook_lines")
    broken = sheets.where("problem IS NOT NULL")
    whole = sheets.join(broken, "file_id", "left_anti")
    files = whole.where("line_no = 1").select("file_id", F.col("fields").alias("header"))
    records = whole.where("line_no > 1").select("file_id", "line_no", "fields")
    layouts = exports.file_layouts(files)
    export_lines = materialize(exports.export_lines(files, records), "export_lines")
    export_rows = materialize(exports.rows_from_lines(export_lines), "export_rows")

    found = native_rows.withColumnRenamed("upload_id", "file_id").withColumn("source", F.lit("native")).join(
        native_files.select("file_id", "received_at"), "file_id").unionByName(
        export_rows.withColumn("source", F.lit("regulator")).join(workbooks.select("file_id", "received_at"), "file_id"))
    columns = [c for c in found.columns if c not in ("well_id", "production_date")]
    order = F.struct("received_at", F.col("source") == "native", "file_id")
    rows = found.groupBy("well_id", "production_date").agg(F.max_by(F.struct(*columns), order).alias("row")).select("well_id", "production_date", "row.*")

    receipts = native.load_receipts(raw, native_rows).withColumnRenamed("upload_id", "file_id").unionByName(
        exports.load_receipts(export_rows, exports.quality_from_lines(export_lines, records)))
    reasons = [(lines.where("problem IS NOT NULL"), "native", "problem"),
               (native.rejected_uploads(raw).withColumnRenamed("upload_id", "file_id"), "native", "message"),
               (broken, "regulator", "problem"), (layouts.where("NOT usable"), "regulator", "reason")]
    rejections = [x.select("file_id", F.lit(source).alias("source_type"), F.col(reason).alias("reason")) for x, source, reason in reasons]
    return materialize(rows, "received_rows"), receipts, reduce(DataFrame.unionByName, rejections)


def load_received_files(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Replace the store with the content of all received files; return its history with the file behind each row.

    The store also keeps the tables ``receipts`` and ``rejections``: each file is in one of them.
    """
    path = out_path or _out(spark, "received-store")
    rows, receipts, rejections = received_files(
        read_table(spark, data_dir, "native_files"), read_table(spark, data_dir, "export_workbooks").withColumnRenamed("workbook_id", "file_id"))
    store.replace_dataset(rows, path, receipts=receipts, rejections=rejections)
    return read_table(spark, path, "production_history").select(
        "well_id", "production_date", "source", "file_id", "oil_bbl", "gas_mcf", "water_bbl")


def native_load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One load receipt per accepted native upload."""
    return native.load_receipts(_raw(spark, data_dir))


def normalize_operator_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical company name for every raw spelling in the uploads."""
    return native.operator_spellings(_raw(spark, data_dir)).select("raw_name", "normalized_name")


def operator_name_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw company spelling linked to a stored company, or left unmatched."""
    return native.match_operators(native.operator_spellings(_raw(spark, data_dir)),
                                  read_table(spark, data_dir, "operators"))


def late_upload_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Well months re-sent by a later upload, paired with the nearest earlier one.

    The window is keyed by (well, month), so each key holds at most one row
    per upload.
    """
    return late_upload_corrections_of(native.clean_native_uploads(_raw(spark, data_dir)))


def late_upload_corrections_of(rows: DataFrame) -> DataFrame:
    """Pair every re-sent (well, date) row with the nearest earlier upload of it."""
    w = Window.partitionBy("well_id", "production_date").orderBy("upload_id")
    prev = {c: F.lag(c).over(w) for c in ("upload_id", "oil_bbl", "gas_mcf", "water_bbl")}
    paired = rows.select("well_id", "production_date", "upload_id", "oil_bbl", "gas_mcf", "water_bbl",
                         *[v.alias(f"_prev_{k}") for k, v in prev.items()])
    return paired.where(F.col("_prev_upload_id").isNotNull()).select(
        "well_id", "production_date",
        F.col("_prev_upload_id").alias("earlier_upload_id"),
        F.col("upload_id").alias("later_upload_id"),
        F.col("_prev_oil_bbl").alias("earlier_oil_bbl"),
        F.col("oil_bbl").alias("later_oil_bbl"),
        ((F.col("_prev_oil_bbl") != F.col("oil_bbl")) | (F.col("_prev_gas_mcf") != F.col("gas_mcf"))
         | (F.col("_prev_water_bbl") != F.col("water_bbl"))).alias("changed"))


def upsert_production_history(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Merge all accepted uploads into the stored history and write the new store.

    Wells and companies first seen in uploads are added to the stored
    dimensions. Returns the merged monthly history.
    """
    raw = _raw(spark, data_dir)
    history, wells, operators = stored_tables(spark, data_dir)
    path = out_path or _out(spark, "upserted-store")
    uploaded = materialize(native.clean_native_uploads(raw), "native_rows")
    merged = store.upsert_history(history, uploaded)
    new_wells, new_ops = store.new_dimensions(uploaded, wells, operators)
    all_ops = operators.unionByName(new_ops)
    all_wells = wells.select(*store.WELL_TABLE_COLUMNS).unionByName(new_wells)
    facts = merged.select(F.xxhash64("well_id", "production_date").alias("id"), "well_id",
                          "production_date", "oil_bbl", "gas_mcf", "water_bbl")
    store.write_dataset(all_ops, all_wells, facts, path)
    return read_table(spark, path, "production_history").select(
        "well_id", "production_date", "oil_bbl", "gas_mcf", "water_bbl")


def replace_stored_dataset(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Replace the store with the latest accepted upload; return the new wells table."""
    raw = _raw(spark, data_dir)
    path = out_path or _out(spark, "replaced-store")
    latest = native.upload_verdicts(raw).where("accepted").agg(F.max("upload_id")).first()[0]
    store.replace_dataset(native.clean_native_uploads(raw.where(F.col("upload_id") == F.lit(latest))), path)
    wells = read_table(spark, path, "wells")
    ops = read_table(spark, path, "operators")
    return wells.join(ops.select("operator_id", F.col("name").alias("operator_name")), "operator_id").select(
        "well_id", "api_number", "operator_name", "basin", "formation", "county", "state", "status",
        "latitude", "longitude", "data_quality_score")


def approx_oil_caps(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Per-well oil cap from an approximate 99th percentile, for long histories.

    ``percentile_approx`` keeps a bounded sketch per well (rank error about
    1/accuracy of the well's rows), and the count of capped rows reuses the
    same partitioning by well, so the job shuffles the monthly rows once.
    """
    h = read_table(spark, data_dir, "production_history").select("well_id", "oil_bbl")
    w = Window.partitionBy("well_id")
    with_p = h.withColumn("_p99", F.percentile_approx("oil_bbl", 0.99, accuracy).over(w))
    return with_p.groupBy("well_id").agg(
        F.first("_p99").alias("p99"),
        F.count_if((F.col("_p99") > 0) & (F.col("oil_bbl") > 1.8 * F.col("_p99"))).alias("capped_rows")
    ).select("well_id", "p99",
             F.when(F.col("p99") > 0, 1.8 * F.col("p99")).alias("cap"), "capped_rows")
