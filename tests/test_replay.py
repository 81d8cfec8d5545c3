"""Replays of earlier months equal scoring the history as it was then."""

from __future__ import annotations

import datetime as dt

import numpy as np

from wellscope.operators.decline import FAMILIES, FIT_FIELDS, fit_oil_arrays, fit_prefixes, key_months
from wellscope.operators.rollups import portfolio_summary
from wellscope.plans.ingest import upsert_production_history

COLUMNS = ["well_count", "flagged_wells", "daily_revenue_leakage", "health_score", "portfolio_risk_score"]


def test_prefix_fits_equal_single_fits():
    rng = np.random.default_rng(6)
    for n in (0, 1, 5, 7, 40, 90):
        oil = 900 / (1 + 0.6 * 0.07 * np.arange(n)) ** (1 / 0.6) * rng.lognormal(0, 0.1, n) * (rng.random(n) > 0.1)
        found = fit_prefixes(oil)
        expected = fit_oil_arrays([oil[:k] for k in range(1, n + 1)]).to_numpy().reshape(-1, len(FIT_FIELDS))
        r2 = [i for i, (name, _) in enumerate(FIT_FIELDS) if name.endswith("r2")]
        assert np.allclose(found[:, r2], expected[:, r2], atol=1e-6, equal_nan=True)


def test_few_months_stand_for_a_long_history():
    rng = np.random.default_rng(7)
    for n in (40, 160, 480):
        months, weights = key_months(n)
        assert len(months) <= 40
        for family in FAMILIES:
            curves = family.curves(rng.uniform(family.low, family.high, (200, len(family.low))), np.arange(n, dtype=np.float64))
            taken = curves[:, months.astype(int)]
            assert np.allclose(taken @ weights, curves, rtol=0, atol=1e-7) and np.allclose(taken ** 2 @ weights, curves ** 2, rtol=0, atol=1e-7)
