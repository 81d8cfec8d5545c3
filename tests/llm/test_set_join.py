from __future__ import annotations

import random

from wellscope.llm import set_join
from wellscope.llm.set_join import similar_documents


def shingles(text: str | None) -> frozenset:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    return frozenset(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


def plain_components(rows: list) -> set:
    sets = [shingles(x) for _, x, *_ in rows]
    label = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and label[i] != label[j] and 100 * len(a & b) >= 80 * len(a | b):
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    least: dict = {}
    for (i, *_), group in zip(rows, label, strict=True):
        least[group] = min(i, least.get(group, i))
    return {(i, len(s), least[g]) for (i, *_), s, g in zip(rows, sets, label, strict=True)}


def texts_with_copies(rng: random.Random) -> list:
    words = [f"w{i}" for i in range(3000)]
    passage = rng.choices(words, k=40)
    texts = [None, "", " \n", "one", "ONE", "one two three four", "one two three four five", "a\x1cb c d e"]
    for _ in range(40):
        base = rng.choices(words, k=rng.choice([6, 30, 120, 400])) + passage * rng.choice([0, 1])
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 3, 12])):
            near = list(base)
            for _ in range(rng.choice([0, 1, len(near) // 45, len(near) // 30])):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("\n".join(near))
    rng.shuffle(texts)
    return texts


def test_components_equal_all_pairs(spark, monkeypatch):
    rows = [(1000 - i, x, "clash") for i, x in enumerate(texts_with_copies(random.Random(4)))]
    frame = spark.createDataFrame(rows, "doc_id long, text string, n string").repartition(3)
    expected = plain_components(rows)
    assert len({c for *_, c in expected}) < len(rows) - 50
    assert set(map(tuple, similar_documents(frame).collect())) == expected
    monkeypatch.setattr(set_join, "GROUP_TOKENS", 500)
    monkeypatch.setattr(set_join, "LOT_TOKENS", 3000)
    assert set(map(tuple, similar_documents(frame).collect())) == expected


def test_null_and_repeated_ids(spark):
    rows = [(None, "a b c d e f"), (None, "a b c d e f"), (7, "A b c d e f"), (8, "x"), (8, "x"), (9, "y"), (9, "z"), (None, None)]
    found = similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(None, 2, 7), (None, 2, 7), (7, 2, 7), (8, 1, 8), (8, 1, 8), (9, 1, 9), (9, 1, 9), (None, 0, None)], key=str)
    assert similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
