"""Column expressions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from wellscope.functions.dates import EXPORT_DATE_FORMATS, parse_date, parse_month
from wellscope.functions.numeric import parse_number, round_half_up
from wellscope.functions.text import normalize_operator_name, strip_ws, title_case


def _one(spark, values, expr, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_round_half_up(spark):
    got = _one(spark, [0.125, 0.135, -0.125, 2.5, None], lambda c: round_half_up(c, 2), "v double")
    assert got == [0.13, 0.14, -0.12, 2.5, None]


def test_company_names(spark):
    names = ["X CO LLC", "X LLC CO", "acme, inc.", "  o'brien-smith corp ", "", None, "ACME ENERGY LLC",
             "Zelmere\tEnergy  Co", " Brannock Basin Resources "]
    got = _one(spark, names, normalize_operator_name)
    assert got == ["X", "X Llc", "Acme,", "O'Brien-Smith", "Unknown", "Unknown", "Acme Energy",
                   "Zelmere Energy", "Brannock Basin Resources"]


def test_title_case_and_strip(spark):
    assert _one(spark, ["kingfisher", "STANWICK", "mc-lean's 3rd"], title_case) == \
        ["Kingfisher", "Stanwick", "Mc-Lean'S 3Rd"]
    assert _one(spark, ["\t a b  ", "  ", None], strip_ws) == ["a b", "", None]


def test_native_dates(spark):
    values = ["2023-07-01", "07/15/2023", "2023-07-01 10:30:00", "2021-02-30", "00/00/0000", "TBD",
              "202501", "", None]
    got = _one(spark, values, parse_date)
    assert got == [dt.date(2023, 7, 1), dt.date(2023, 7, 15), dt.date(2023, 7, 1), None, None, None,
                   None, None, None]


def test_export_months(spark):
    got = _one(spark, ["2022-01", "2022-03-15", "04/01/2022", "junk"],
               lambda c: parse_month(c, EXPORT_DATE_FORMATS))
    assert got == [dt.date(2022, 1, 1), dt.date(2022, 3, 1), dt.date(2022, 4, 1), None]
    assert _one(spark, ["2022-13"], lambda c: parse_date(c, EXPORT_DATE_FORMATS)) == [None]


def test_numbers(spark):
    values = ["12", "-5", "0.93", "1e3", "NaN", "12d", "1,2O4", "#VALUE!", "N/A", "inf", "", None]
    got = _one(spark, values, parse_number)
    assert got == [12.0, -5.0, 0.93, 1000.0, None, None, None, None, None, None, None, None]
