"""The batched decline fitter against known curves and a brute-force search."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from wellscope.operators import decline as D


def _dense_min(a: np.ndarray, family: str) -> float:
    y = a * (a > 0)
    m = (a > 0).astype(float)
    t = np.arange(a.size, dtype=float)
    dis = np.exp(np.linspace(np.log(D.DI_MIN), np.log(D.DI_MAX), 1200))
    best = np.inf
    if family == "hyp":
        bs = np.linspace(D.B_MIN, D.B_MAX, 240)
        for di in dis[::4]:
            s = np.exp(-np.log1p(np.outer(bs, di * t)) / bs[:, None])
            q = np.clip((s @ y) / ((s * s) @ m), D.QI_MIN, D.QI_MAX)
            r = (y[None, :] - q[:, None] * s) * m
            best = min(best, float((r * r).sum(1).min()))
        return best
    s = np.exp(-np.outer(dis, t)) if family == "exp" else 1 / (1 + np.outer(dis, t))
    q = np.clip((s @ y) / ((s * s) @ m), D.QI_MIN, D.QI_MAX)
    r = (y[None, :] - q[:, None] * s) * m
    return float((r * r).sum(1).min())


def test_recovers_noise_free_curves():
    t = np.arange(36, dtype=float)
    curves = [
        1500 * np.exp(-0.04 * t),
        900 / (1 + 0.08 * t),
        2000 / (1 + 0.6 * 0.1 * t) ** (1 / 0.6),
    ]
    out = D.fit_oil_arrays(curves)
    assert out.exp_r2[0] > 0.999999 and abs(out.exp_di[0] - 0.04) < 1e-4
    assert out.har_r2[1] > 0.999999 and abs(out.har_di[1] - 0.08) < 1e-4
    assert out.hyp_r2[2] > 0.999999 and abs(out.hyp_b[2] - 0.6) < 1e-2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_within_half_a_percent_of_brute_force(seed):
    rng = np.random.default_rng(seed)
    arrays = []
    for _ in range(6):
        n = int(rng.integers(6, 80))
        t = np.arange(n)
        base = rng.uniform(50, 20000) / (1 + rng.uniform(0.05, 1.8) * rng.uniform(0.001, 0.35) * t) \
            ** (1 / rng.uniform(0.05, 1.8))
        noisy = base * rng.uniform(0.7, 1.3, n)
        noisy[rng.random(n) < 0.1] = 0.0  # zero months are skipped by the fit
        noisy[0] = max(noisy[0], 10.0)
        arrays.append(noisy)
    out = D.fit_oil_arrays(arrays)
    for i, a in enumerate(arrays):
        if (a > 0).sum() < D.MIN_POSITIVE_ROWS:
            continue
        for fam in ("hyp", "exp", "har"):
            assert out[f"{fam}_sse"][i] <= _dense_min(a, fam) * 1.005 + 1e-6


def test_ineligible_wells_are_not_fitted():
    out = D.fit_oil_arrays([np.ones(5) * 100, np.array([0, 0, 0, 5, 5, 5, 0.0]),
                            np.array([60000.0] * 8), np.array([0.5] * 8)])
    assert out.isna().all(axis=None)


def test_model_choice_and_fallback(spark):
    from wellscope.operators.decline import choose_model, fit_columns
    from wellscope.operators.series import well_series, with_features
    rows = []
    months = [dt.date(2020 + m // 12, m % 12 + 1, 1) for m in range(30)]
    for m, d in enumerate(months):
        rows.append(("EXP", d, float(1500 * np.exp(-0.05 * m)), 0.0, 0.0))
    for d in months[:3]:
        rows.append(("SHORT", d, 100.0, 0.0, 0.0))
    for d in months[:8]:
        rows.append(("BIG", d, 70000.0, 0.0, 0.0))
    hist = spark.createDataFrame(rows, "well_id string, production_date date, oil_bbl double, "
                                       "gas_mcf double, water_bbl double")
    got = {r.well_id: r for r in choose_model(fit_columns(with_features(well_series(hist)))).select(
        "well_id", "model_name", "qi", "di", "b", "r2", "fitted", "message").collect()}
    assert got["EXP"].model_name == "exponential" and got["EXP"].b == 0.0 and got["EXP"].fitted
    for wid, peak in (("SHORT", 100.0), ("BIG", 70000.0)):
        r = got[wid]
        assert (r.model_name, r.qi, r.di, r.b, r.r2, r.fitted) == ("fallback", peak, 0.05, 0.9, 0.0, False)
        assert r.message


def test_constant_production_explains_no_variance():
    fits = D.fit_oil_arrays([[123.45] * 7]).iloc[0]
    assert [fits[x] for x in ("hyp_r2", "exp_r2", "har_r2")] == [0, 0, 0]
