from __future__ import annotations

import hashlib
import math
import random

from wellscope.llm import clustering
from wellscope.llm.clustering import cluster_vectors


def plain_clusters(rows: list, size: int, k: int, rounds: int = 3) -> set:
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v, *_ in rows
            if v is not None and len(v) == size and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:k]]

    def nearest(v: list) -> tuple[int, int]:
        return min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), i) for i, c in enumerate(centroids))

    for _ in range(rounds):
        groups: dict = {}
        for _, v in kept:
            groups.setdefault(nearest(v)[1], []).append(v)
        centroids = [[sum(x) // len(groups[i]) for x in zip(*groups[i], strict=True)] if i in groups else c for i, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    return {(i, c, d, sum(x for _, x, y in found if y == c), sum(x for _, x, _ in found),
             hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()) for i, d, c in found}


def test_clusters_equal_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(clustering, "CHUNK_ROWS", 100)
    rng = random.Random(2)
    middles = [[rng.uniform(-1, 1) for _ in range(7)] for _ in range(7)]
    rows = [(i, [x + rng.gauss(0, 0.2) for x in rng.choice(middles)], "clash") for i in range(700)]
    rows += [(1000 + i, middles[0], "clash") for i in range(300)]
    rows += [(5000, None, ""), (5001, [], ""), (5002, [1.0] * 6, ""), (5003, [1.0] * 6 + [None], ""), (5004, [math.nan] * 7, ""), (5005, [math.inf] * 7, "")]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, distance string").repartition(3)
    found = [tuple(r) for r in cluster_vectors(frame, size=7, n_clusters=9).collect()]
    assert len(found) == 1000 and set(found) == plain_clusters(rows, 7, 9)


def test_few_repeated_and_huge_vectors(spark):
    rows = [(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [3.0, 3.0]), (2, [1e300, -1e300])]
    found = cluster_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), size=2, n_clusters=16).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in found) == [(0, 0), (1, 0), (1, 0), (2, 0)]
    assert cluster_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
