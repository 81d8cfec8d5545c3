"""Nearest neighbours equal a search of all pairs. The wells are made up for the tests."""

from __future__ import annotations

import math
import random
from statistics import median

import pytest

from wellscope.operators.offsets import compare_with_offsets

SCHEMA = "well_id string, basin string, formation string, latitude double, longitude double, variance_pct double, flagged boolean"


def km(a: tuple, b: tuple) -> float:
    lat1, lon1, lat2, lon2 = map(math.radians, (a[3], a[4], b[3], b[4]))
    half = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, half)))


def check(found: list, wells: list[tuple]) -> None:
    known = [w for w in wells if all(x is not None and not math.isnan(x) for x in w[3:5])]
    assert {r.well_id for r in found} == {w[0] for w in known} and len(found) == len(known)
    rows = {r.well_id: r for r in found}
    for w in known:
        near = sorted((km(w, o), o[0], o) for o in known if o[1:3] == w[1:3] and o[0] != w[0])[:5]
        r = rows[w[0]]
        distances = {o[0]: km(w, o) for o in known}
        assert [distances[i] for i in r.neighbour_ids] == pytest.approx([d for d, *_ in near], abs=1e-6)
        assert (r.farthest_km, r.neighbour_variance_pct) == (pytest.approx((near[-1][0], median(distances_of(rows, r))), abs=1e-6) if near else (None, None))
        assert r.neighbours_flagged == sum(rows[i].flagged for i in r.neighbour_ids)


def distances_of(rows: dict, row) -> list[float]:
    return [rows[i].variance_pct for i in row.neighbour_ids]


def test_neighbours_equal_a_search_of_all_pairs(spark):
    rng, wells = random.Random(3), []
    for i in range(500):
        centre = rng.choice([(35.0, -97.0, 0.01), (35.2, -97.5, 1.0), (0.0, 179.99, 0.05), (89.9, 0.0, 0.1), (-40.0, 10.0, 20.0)])
        lat, lon = centre[0] + rng.uniform(-1, 1) * centre[2], centre[1] + rng.uniform(-1, 1) * centre[2]
        wells.append((f"w{i:04}", rng.choice("AB"), rng.choice("XY"), min(lat, 90.0), lon if lon <= 180 else lon - 360, rng.random(), rng.random() < 0.3))
    wells += [(f"pad{i:02}", "A", "X", 35.0, -97.0, rng.random(), i % 2 == 0) for i in range(40)]  # many wells at one place
    wells += [("alone", "C", "X", 1.0, 1.0, 0.5, True), ("unknown", "A", "X", None, 1.0, 0.5, True), ("nan", "A", "X", 1.0, math.nan, 0.5, True)]
    wells += [(f"few{i}", "D", "X", float(i), 1.0, 0.1 * i, True) for i in range(4)]
    found = compare_with_offsets(spark.createDataFrame(wells, SCHEMA)).collect()
    check(found, wells)
    rows = {r.well_id: r for r in found}
    assert rows["pad39"].neighbour_ids == [f"pad{i:02}" for i in range(5)]
    assert rows["pad00"].neighbour_ids == [f"pad{i:02}" for i in range(1, 6)]
