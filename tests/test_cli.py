"""The command line lists and finds the ready-made jobs."""

from __future__ import annotations

from wellscope.__main__ import main
from wellscope.plans.catalog import jobs


def test_list_prints_every_job(capsys):
    assert main(["--list"]) == 0
    out = capsys.readouterr().out.split()
    assert out == sorted(jobs())
