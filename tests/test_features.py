"""Per-well features on tiny random histories against a plain-Python version."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest

from wellscope.operators.series import type_curves, well_series, with_features


def _expected(dates, oil, water):
    n = len(oil)
    pct = [oil[i] / oil[i - 1] - 1 if oil[i - 1] != 0 else None for i in range(1, n)]
    defined = [abs(p) for p in pct if p is not None]
    def last(xs, k):
        return xs[-k:]

    months = {d.year * 12 + d.month for d in dates}

    def std(xs):
        return statistics.stdev(xs) if len(xs) >= 2 else None

    def trend(xs, k):
        if n <= k:
            return 0.0
        base = xs[-k - 1]
        return math.floor(100 * (xs[-1] - base) / max(base, 1) * 10 + 0.5) / 10

    o3, w3 = sum(last(oil, 3)), sum(last(water, 3))
    now = w3 / max(o3 + w3, 1)
    if n >= 9:
        po, pw = sum(oil[-9:-6]), sum(water[-9:-6])
        prior = pw / max(po + pw, 1)
    else:
        prior = 0.0
    missing = max(months) - min(months) + 1 - len(months)
    zero_ratio = sum(1 for x in oil if x <= 0) / n
    return {
        "volatility": statistics.median(defined) if defined else None,
        "last_pct": pct[-1] if pct else None,
        "trailing_decline": (oil[-4] - oil[-1]) / max(oil[-4], 1) if n >= 4 else None,
        "std_4": std(last(oil, 4)), "std_12": std(last(oil, 12)),
        "mean_4": sum(last(oil, 4)) / len(last(oil, 4)),
        "zeros_3": sum(1 for x in last(oil, 3) if x <= 0),
        "zeros_4": sum(1 for x in last(oil, 4) if x <= 0),
        "zeros_8": sum(1 for x in last(oil, 8) if x <= 0),
        "positives_8": sum(1 for x in last(oil, 8) if x > 0),
        "water_cut_now": now, "water_cut_prior": prior, "shift": now - prior,
        "oil_trend_3": trend(oil, 3), "oil_trend_6": trend(oil, 6), "water_trend_3": trend(water, 3),
        "missing": missing, "zero_ratio": zero_ratio,
        "data_quality_score": math.floor(max(5, 100 - 4 * missing - 20 * zero_ratio) * 10 + 0.5) / 10,
    }


@pytest.mark.parametrize("seed", [7, 8])
def test_features_match_plain_python(spark, seed):
    rnd = random.Random(seed)
    rows, wells = [], {}
    for w in range(40):
        n = rnd.randint(1, 14)
        month = 0
        dates, oil, water = [], [], []
        for _ in range(n):
            month += rnd.choice([1, 1, 1, 2, 3])  # gaps make missing months
            d = dt.date(2015 + month // 12, month % 12 + 1, 1)
            o = 0.0 if rnd.random() < 0.25 else float(rnd.randint(1, 900))
            wa = float(rnd.randint(0, 400))
            dates.append(d)
            oil.append(o)
            water.append(wa)
            rows.append((f"W{w}", d, o, 0.0, wa))
        wells[f"W{w}"] = (dates, oil, water)
    hist = spark.createDataFrame(rows, "well_id string, production_date date, oil_bbl double, "
                                       "gas_mcf double, water_bbl double")
    got = {r.well_id: r.asDict() for r in with_features(well_series(hist)).collect()}
    for wid, (dates, oil, water) in wells.items():
        exp = _expected(dates, oil, water)
        for k, v in exp.items():
            g = got[wid][k]
            if v is None or g is None:
                assert v is None and g is None, (wid, k, g, v)
            else:
                assert math.isclose(g, v, rel_tol=1e-9, abs_tol=1e-9), (wid, k, g, v)


def test_type_curves_equal_percentiles_and_collect_no_volumes(spark):
    oil = [5.0, 5.0, 5.0, 8.0, 13.0, 1.5, 40.0]
    rows = [(f"w{i}", "Basin", None if i % 7 == 0 else "Shale", dt.date(2020, 1 + m, 1), x * (m + 1)) for i, x in enumerate(oil * 3) for m in (0, 1)]
    stored = spark.createDataFrame(rows, "well_id string, basin string, formation string, production_date date, oil_bbl double")
    found = type_curves(stored)
    assert "percentile" not in found._jdf.queryExecution().executedPlan().toString()
    expected = {}
    for _, _, formation, date, x in rows:
        expected.setdefault((formation, date.month - 1), []).append(x)
    assert len(expected) == 4
    got = {(r.formation, r.month_on_stream): r for r in found.collect()}
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert got[key].wells == len(values)
        assert np.allclose([got[key].oil_p10, got[key].oil_p50, got[key].oil_p90], np.percentile(values, [10, 50, 90]), rtol=1e-12)
