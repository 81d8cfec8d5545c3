"""CSV upload readers and the store writers (files made up for the tests)."""

from __future__ import annotations

import datetime as dt
from wellscope.sources.reports import read_intervention_csv, write_intervention_csv


def _write(path, text):
    with open(path, "w") as f:
        f.write(text)


def test_report_keeps_spaces_quotes_and_line_breaks(spark, tmp_path):
    values = [" W1 ", 'say "so"', "two\nlines", "a, b", " "]
    rows = spark.createDataFrame([(*values, 5.0)], "well_id string, priority string, category string, rationale string, "
                                                   "suggested_next_step string, risk_score double")
    write_intervention_csv(rows, str(tmp_path / "report"))
    assert list(read_intervention_csv(spark, str(tmp_path / "report")).first()) == values
