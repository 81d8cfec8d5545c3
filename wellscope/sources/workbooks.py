"""Reading spreadsheet (.xlsx) exports from their bytes.

An .xlsx file is a zip of XML parts. A task reads one workbook at a time:
its shared text table, and then its first sheet row by row. Cells with a
date format hold day numbers, which are turned into dates.
"""

from __future__ import annotations

import datetime as dt
import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wellscope.session import materialize

SHEET_SCHEMA = "file_id long, sheet_name string, line_no long, fields array<string>, problem string"
# Lines sent on to Spark at a time.
BATCH_LINES = 10_000

_MAIN = "{http://schemas.openxmlformats.org/spreadsheetml/2006/main}"
_ID = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
_LINK = "{http://schemas.openxmlformats.org/package/2006/relationships}Relationship"
# Built-in number formats that show a date, and the parts of a format that are plain text.
_DATE_FORMATS = {*range(14, 18), 22, *range(27, 37), *range(50, 59)}
_FORMAT_TEXT = re.compile(r'"[^"]*"|\\.|\[[^\]]*\]')


def _column_index(reference: str) -> int:
    index = 0
    for letter in reference.rstrip("0123456789"):
        index = index * 26 + ord(letter) - 64
    return index - 1


def _text(node: ElementTree.Element) -> str:
    """The text of a string item: its own, or that of its formatted runs."""
    return "".join(t.text or "" for part in (node, *node.findall(f"{_MAIN}r")) for t in part.findall(f"{_MAIN}t"))


def _number_text(value: str) -> str:
    try:
        number = float(value)
    except ValueError:
        return value
    return str(int(number)) if number.is_integer() and abs(number) < 1e15 else repr(number)


def _date_text(value: str, first_day: dt.datetime) -> str:
    try:
        moment = first_day + dt.timedelta(days=float(value))
    except (ValueError, OverflowError):
        return value
    return moment.strftime("%Y-%m-%d" if moment.time() == dt.time() else "%Y-%m-%d %H:%M:%S")


class Workbook:
    """An open workbook: the name and rows of its first sheet."""

    def __init__(self, content: bytes):
        self.parts = zipfile.ZipFile(io.BytesIO(content))
        book = self._part("xl/workbook.xml")
        sheet = book.find(f"{_MAIN}sheets/{_MAIN}sheet")
        self.sheet_name = sheet.get("name")
        target = next(x.get("Target") for x in self._part("xl/_rels/workbook.xml.rels").iter(_LINK) if x.get("Id") == sheet.get(_ID))
        self.sheet = target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))
        names = self.parts.namelist()
        self.shared = [_text(x) for x in self._part("xl/sharedStrings.xml").iter(f"{_MAIN}si")] if "xl/sharedStrings.xml" in names else []
        self.dated = self._date_styles() if "xl/styles.xml" in names else set()
        settings = book.find(f"{_MAIN}workbookPr")
        late = settings is not None and settings.get("date1904") in ("1", "true")
        self.first_day = dt.datetime(1904, 1, 1) if late else dt.datetime(1899, 12, 30)

    def _part(self, name: str) -> ElementTree.Element:
        return ElementTree.fromstring(self.parts.read(name))

    def _date_styles(self) -> set[int]:
        """Cell styles whose number format shows a date."""
        styles = self._part("xl/styles.xml")
        dated = set(_DATE_FORMATS)
        for x in styles.iter(f"{_MAIN}numFmt"):
            if re.search("[yYdD]", _FORMAT_TEXT.sub("", x.get("formatCode", ""))):
                dated.add(int(x.get("numFmtId")))
        return {i for i, x in enumerate(styles.findall(f"{_MAIN}cellXfs/{_MAIN}xf")) if int(x.get("numFmtId", 0)) in dated}

    def _value(self, cell: ElementTree.Element) -> str | None:
        kind, value = cell.get("t"), cell.findtext(f"{_MAIN}v")
        if kind == "inlineStr":
            inline = cell.find(f"{_MAIN}is")
            return _text(inline) if inline is not None else None
        if value is None or kind in ("str", "b", "e"):
            return value
        if kind == "s":
            return self.shared[int(value)]
        return _date_text(value, self.first_day) if int(cell.get("s", 0)) in self.dated else _number_text(value)

    def rows(self) -> Iterator[tuple[int, dict[int, str | None]]]:
        """The number and cells (by column) of each row; a row is forgotten once it is passed on."""
        number = 0
        with self.parts.open(self.sheet) as part:
            for _, node in ElementTree.iterparse(part):
                if node.tag == f"{_MAIN}row":
                    number = int(node.get("r", number + 1))
                    cells, column = {}, -1
                    for cell in node.findall(f"{_MAIN}c"):
                        column = _column_index(cell.get("r")) if cell.get("r") else column + 1
                        cells[column] = self._value(cell)
                    yield number, cells
                    node.clear()


def sheet_lines(content: bytes | None) -> Iterator[tuple[str | None, int, list[str | None] | None, str | None]]:
    """The first sheet's lines as (sheet name, number, cells, problem): row 1 is the header, whose columns all lines follow."""
    width = None
    try:
        book, number = Workbook(content or b""), 0
        for number, cells in book.rows():
            if width is None:
                if number != 1 or not cells:
                    break
                width = max(cells) + 1
            values = [cells.get(i) for i in range(width)]
            if number == 1 or any(x is not None for x in cells.values()):
                yield book.sheet_name, number, values, None
    except (zipfile.BadZipFile, ElementTree.ParseError, KeyError, StopIteration, AttributeError, ValueError, IndexError, EOFError, OSError, NotImplementedError) as error:
        yield None, 0, None, f"the workbook cannot be read ({type(error).__name__})"
        return
    if width is None:
        yield None, 0, None, "the first sheet has no header in row 1"
    elif number == 1:
        yield None, 0, None, "the first sheet holds no data lines"


def workbook_lines(files: DataFrame) -> DataFrame:
    """The first sheets of workbooks given as (file_id, content): file_id, sheet_name, line_no, fields, problem.

    Line 1 is the header. A workbook that cannot be read to its end has a row that tells its problem.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_id, content in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                lines = sheet_lines(content.as_py())
                while rows := list(islice(lines, BATCH_LINES)):
                    names, numbers, fields, problems = zip(*rows, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([file_id] * len(rows), pa.int64()), pa.array(names, pa.string()), pa.array(numbers, pa.int64()),
                         pa.array(fields, pa.list_(pa.string())), pa.array(problems, pa.string())],
                        names=["file_id", "sheet_name", "line_no", "fields", "problem"])

    return files.select("file_id", "content").mapInArrow(read, SHEET_SCHEMA)


cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_headers(lines: DataFrame) -> DataFrame:
    """Data lines with their file's header beside them, and one row for each unreadable file."""
    headers = lines.where("line_no = 1").select("file_id", F.col("fields").alias("header"))
    return lines.where("line_no <> 1").join(headers, "file_id", "left").select("file_id", "sheet_name", "header", "line_no", "fields", "problem")


def read_workbook_exports(spark: SparkSession, path: str) -> DataFrame:
    """Workbooks under ``path`` as ``path, sheet_name, header, line_no, fields, problem``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx").load(path)
    content = files.select(F.xxhash64("path").alias("file_id"), "content")
    lines = with_headers(materialize(workbook_lines(content), "workbook_lines"))
    return lines.join(files.select(F.xxhash64("path").alias("file_id"), "path"), "file_id").drop("file_id")
