from __future__ import annotations

import random
from collections import defaultdict

import pytest

from wellscope.llm.mixing import mix


def plain_targets(sizes: dict, most: int = 3) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight, total, target = {s: i % 3 + 1 for i, s in enumerate(order)}, sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in target]
        share = (total - sum(target.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if share * weight[s] > most * sizes[s]]
        if not over:
            return target | {s: share * weight[s] for s in rest}
        target |= {s: most * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rng, rows = random.Random(4), []
    for source, n in (("b", 3000), ("é", 40), ("a", 300), (None, 700), ("Z", 90), ("", 400)):
        rows += [(len(rows) + i, "w\t" * rng.randrange(1, 60), source, 0) for i in range(n)]
    rows += [(1, None, "a", 0), (None, "", "a", 0), (2, "x y", "none", 0), (2, "x y", "none", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    found, sizes = mix(docs).collect(), defaultdict(int)
    assert len(found) == len(rows)
    for _, text, source, _ in rows:
        sizes[source] += len((text or "").split())
    targets, taken = plain_targets(sizes), defaultdict(int)
    assert sum(targets.values()) == pytest.approx(sum(sizes.values()))
    by_target = {(round(t, 3), sizes[s]): s for s, t in targets.items()}
    for r in found:
        source = by_target[round(r.target, 3), r.source_size]
        assert r.taken <= 3 * r.size and r.taken == r.copies * r.size
        taken[source] += r.taken
    for source, target in targets.items():
        assert abs(taken[source] - target) <= 30, source
    assert sorted(map(str, found)) == sorted(map(str, mix(docs.repartition(7)).collect()))
    assert mix(docs.limit(0)).count() == 0
    assert [tuple(r)[1:] for r in mix(docs.where("text is null")).collect()] == [(0, 0, 0.0, 0, 0)]


def test_clean_documents_come_first(spark):
    rows = [(i, ("word# " if i % 2 else "words ") * 20, "abc"[i % 3]) for i in range(6000)]
    taken = {r.doc_id: r.copies for r in mix(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    first = [i for i, _, s in rows if s == "a"]  # half of this source is taken
    clean, noisy = (sum(taken[i] for i in first if i % 2 == k) for k in (0, 1))
    assert abs(clean + noisy - 1000) <= 1 and clean > 1.5 * noisy
