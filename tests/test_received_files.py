"""Loading received files from their bytes (all files made up for the tests)."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.workbook_files import workbook
from wellscope.plans.ingest import load_received_files
from wellscope.sources.tables import read_table
from wellscope.sources.uploads import csv_lines
from wellscope.sources.workbooks import with_headers, workbook_lines

HEADER = "well_id,operator_name,basin,formation,production_date,oil_bbl,gas_mcf,water_bbl,status"
FILES = "file_id long, received_at timestamp, content binary"


def csv_file(*lines: str, header: str = HEADER) -> bytes:
    return "\n".join([header, *lines]).encode()


def test_quoted_values_and_headers(spark):
    text = '﻿"Notes, internal",\t WELL_ID ,Status,Oil_bbl,well_id\r\n"a ""b"",\r\nc","W\n1",active,,x\r\n\r\n,W2\r\n'
    lines = csv_lines(spark.createDataFrame([(1, text.encode())], "file_id long, content binary"), ["well_id", "oil_bbl", "status", "basin"])
    assert [(r.line_no, r.fields, r.problem) for r in lines.orderBy("line_no").collect()] == [
        (2, ["W\n1", None, "active", None], None), (3, ["W2", None, None, None], None)]
    whole = csv_lines(spark.createDataFrame([(1, text.encode())], "file_id long, content binary")).orderBy("line_no").collect()
    assert whole[0].fields == ["Notes, internal", "\t WELL_ID ", "Status", "Oil_bbl", "well_id"] and whole[1].fields[0] == 'a "b",\r\nc'


def test_workbook_cells(spark):
    good = workbook([["API", "Well Name", "Month", "Oil"], ["0035", " A & <B> ", (45323,), 12.5], [None, None, (45323.5,), 7], [], [None, "x", 45323]])
    files = [(1, good), (2, good[:len(good) // 2]), (3, None), (4, workbook([["API"]])), (5, workbook([]))]
    found = with_headers(workbook_lines(spark.createDataFrame(files, "file_id long, content binary"))).orderBy("file_id", "line_no").collect()
    assert [(r.sheet_name, r.line_no, r.fields) for r in found if r.file_id == 1] == [
        ("Data", 2, ["0035", " A & <B> ", "2024-02-01", "12.5"]), ("Data", 3, [None, None, "2024-02-01 12:00:00", "7"]), ("Data", 5, [None, "x", "45323", None])]
    assert found[0].header == ["API", "Well Name", "Month", "Oil"]
    assert [r.file_id for r in found if r.problem] == [2, 3, 4, 5]


def test_every_received_file_is_loaded_or_rejected(spark, sf001, tmp_path):
    rows = load_received_files(spark, sf001, str(tmp_path))
    assert rows.count() == rows.select("well_id", "production_date").distinct().count() > 0
    files = read_table(spark, sf001, "native_files").count() + read_table(spark, sf001, "export_workbooks").count()
    receipts, rejections = (read_table(spark, str(tmp_path), x).select("source_type", "file_id") for x in ("receipts", "rejections"))
    assert receipts.count() + rejections.count() == receipts.union(rejections).distinct().count() == files
