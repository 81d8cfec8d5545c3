"""Upserts, late corrections and pricing scenarios (uploads made up for the tests)."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from wellscope.operators import rollups
from wellscope.operators.scenarios import scenario_summaries, validate_runs
from wellscope.operators.scoring import score_wells, summary_columns, well_models
from wellscope.plans.common import attributes, history

D1, D2, D3 = dt.date(2024, 1, 1), dt.date(2024, 2, 1), dt.date(2024, 3, 1)


def test_scenarios_reproduce_the_portfolio(spark, sf001):
    runs = spark.createDataFrame([(1, 70.0, 0.15), (2, 95.0, 0.3), (3, float("nan"), 0.1), (4, 10.0, 0.9)],
                                 "run_id bigint, oil_price double, threshold double")
    checked = {r.run_id: (r.valid, r.reason) for r in validate_runs(runs).collect()}
    assert checked == {1: (True, None), 2: (True, None), 3: (False, "oil_price"), 4: (False, "threshold")}
    scored = score_wells(well_models(history(spark, sf001)), attributes(spark, sf001))
    got = {r.run_id: r for r in scenario_summaries(scored, runs.where("run_id < 3")).collect()}
    for run_id, price, thr in ((1, 70.0, 0.15), (2, 95.0, 0.3)):
        s = score_wells(well_models(history(spark, sf001)), attributes(spark, sf001), price, thr) \
            .select(*summary_columns())
        p = rollups.portfolio_summary(s).first()
        r = got[run_id]
        assert (r.well_count, r.flagged_wells, r.daily_revenue_leakage, r.health_score) == \
            (p.well_count, p.flagged_wells, p.daily_revenue_leakage, p.health_score)
        assert r.recommendation_count == s.where(F.col("flagged") | (F.col("risk_score") >= 35)).count()


def test_many_scenarios_equal_one_by_one_scoring(spark):
    rng = random.Random(4)
    wells = [(rng.choice([rng.uniform(-1, 1.2), 0.0, 0.25, 0.3]), 900.0, rng.choice([0.0, rng.uniform(0, 1500)]),
              rng.choice(["active", "Inactive", None]), rng.choice([10.0, 34.9, 35.0, 80.0])) for _ in range(200)]
    runs = [(i, rng.choice([70.0, rng.uniform(1, 300)]), rng.choice([0.25, 0.3, rng.uniform(0.001, 0.899)])) for i in range(600)]
    frame = spark.createDataFrame(wells, "gap double, expected_last double, latest_oil double, status string, risk_score double")
    asked = spark.createDataFrame(runs, "run_id bigint, oil_price double, threshold double")
    got = {r.run_id: r for r in scenario_summaries(frame, asked).collect()}
    assert len(got) == len(runs)
    for run_id, price, threshold in runs:
        flags = [gap >= threshold or (status == "Inactive" and latest <= 0) for gap, _, latest, status, _ in wells]
        leakage = sum(math.floor(max(expected - latest, 0) / 30.4375 * price * 100 + 0.5) for _, expected, latest, _, _ in wells) / 100
        row = got[run_id]
        assert (row.well_count, row.flagged_wells) == (200, sum(flags))
        assert row.recommendation_count == sum(flag or well[4] >= 35 for flag, well in zip(flags, wells, strict=True))
        assert math.isclose(row.daily_revenue_leakage, leakage, abs_tol=0.011)
    empty = scenario_summaries(frame.limit(0), asked.limit(3)).collect()
    assert [(r.well_count, r.flagged_wells, r.daily_revenue_leakage, r.health_score, r.recommendation_count) for r in empty] == [(0, 0, 0.0, 100.0, 0)] * 3
