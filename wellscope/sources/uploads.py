"""Reading CSV files from their bytes into the raw upload and export tables.

Files do not share one header: a native upload may lack optional columns or
order them differently, and regulator exports use their own names. So each
file is read whole in one task, which knows its header; quoted values may
hold commas, quotes and line breaks. All files go through one plan, however many layouts they have.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.operators.native import TEXT_COLUMNS
from wellscope.session import materialize

LINES_SCHEMA = "file_id long, line_no long, fields array<string>, problem string"
# Lines sent on to Spark at a time, and the longest value in characters.
BATCH_LINES = 10_000
LONGEST_VALUE = 2**31 - 1


def file_lines(content: bytes | None, columns: list[str] | None) -> Iterator[tuple[int, list[str | None] | None, str | None]]:
    """A file's lines as (number, cells, problem); the header is line 1, blank lines are left out.

    With ``columns`` the cells follow these names, which are looked up in the
    header without regard to case and outer white space (the first of equal names counts); else the header comes as a line.
    """
    try:
        text = (content or b"").decode("utf-8-sig")
    except UnicodeDecodeError:
        yield 0, None, "the file is not UTF-8 text"
        return
    csv.field_size_limit(LONGEST_VALUE)
    lines = (line for line in csv.reader(io.StringIO(text, newline="")) if line)
    header = next(lines, None)
    if header is None:
        yield 0, None, "the file is empty"
        return
    if columns is None:
        yield 1, header, None
        places = list(range(len(header)))
    else:
        names = [name.strip().lower() for name in header]
        places = [names.index(c) if c in names else sys.maxsize for c in columns]
    number = 1
    for number, cells in enumerate(lines, 2):
        yield number, [cells[i] or None if i < len(cells) else None for i in places], None
    if number == 1:
        yield 0, None, "the file holds no data lines"


def csv_lines(files: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The lines of CSV files given as (file_id, content): file_id, line_no, fields, problem.

    A file that cannot be read gives one row that tells its problem. ``columns`` is explained at ``file_lines``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines = file_lines(content.as_py(), columns)
                while rows := list(islice(lines, BATCH_LINES)):
                    numbers, fields, problems = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file_id] * len(rows), pa.int64()), pa.array(numbers, pa.int64()), pa.array(fields, pa.list_(pa.string())), pa.array(problems, pa.string())],
                        names=["file_id", "line_no", "fields", "problem"])

    return files.select("file_id", "content").mapInArrow(read, LINES_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def native_lines(lines: DataFrame) -> DataFrame:
    """CSV lines read with TEXT_COLUMNS, in the shape of ``native_uploads``."""
    return lines.where("problem IS NULL").select(
        F.col("file_id").alias("upload_id"), "line_no", *[F.col("fields")[i].alias(c) for i, c in enumerate(TEXT_COLUMNS)])


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select(F.xxhash64("path").alias("file_id"), "path", "content")


def read_native_csv(spark: SparkSession, path: str) -> DataFrame:
    """Native-layout CSV uploads in the shape of ``native_uploads``.

    Columns a file lacks are null on its every line, which is how the cleaner detects a
    missing required column. ``upload_id`` is a hash of the file path. Files without data lines give no rows.
    """
    return native_lines(csv_lines(_files(spark, path), TEXT_COLUMNS))


def read_export_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Regulator CSV exports as (``export_files``, ``export_records``) frames.

    Every file keeps its own header; a record's ``fields`` are its cells in
    header order (empty cells null), ready for header mapping by alias.
    """
    lines = materialize(csv_lines(_files(spark, path)), "csv_lines").where("problem IS NULL")
    names = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("path").alias("file_id"), F.element_at(F.split("path", "/"), -1).alias("file_name"))
    files = lines.where("line_no = 1").join(names, "file_id").select(
        "file_id", "file_name", F.lit("csv").alias("file_format"), F.lit(None).cast("string").alias("sheet_name"),
        F.current_timestamp().alias("received_at"), F.col("fields").alias("header"))
    return files, lines.where("line_no > 1").select("file_id", "line_no", "fields")
