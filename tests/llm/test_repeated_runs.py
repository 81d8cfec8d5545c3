from __future__ import annotations

import random

import pytest

from wellscope.llm.repeated_runs import delete_repeated_runs, find_runs, without_repeated_runs


def repeated_words(texts: dict[int, str], size: int = 50) -> dict[int, set[int]]:
    """Places of words in windows that stand earlier, without overlap, when every window is looked up."""
    first, base, gone = {}, 0, {}
    for i in sorted(texts):
        words = texts[i].split()
        gone[i] = set()
        for k in range(len(words) - size + 1):
            if base + k >= first.setdefault(tuple(words[k:k + size]), base + k) + size:
                gone[i].update(range(k, k + size))
        base += len(words)
    return gone


def check(spark, texts: dict[int, str]) -> int:
    """Compare the operator with the plain search; returns how many texts lose words."""
    frame = spark.createDataFrame([(i, x, 0) for i, x in texts.items()], "doc_id long, text string, start int").repartition(5)
    found = {r.doc_id: r for r in delete_repeated_runs(frame).collect()}
    gone = repeated_words(texts)
    assert set(found) == {i for i in texts if gone[i]}
    for i, row in found.items():
        assert {k for run in row.runs for k in range(run.start, run.end)} == gone[i], i
        assert row.text.split() == [w for k, w in enumerate(texts[i].split()) if k not in gone[i]]
        assert row.n_deleted == len(gone[i]) and all(run.first_id <= i for run in row.runs)
    return len(found)


def test_deletes_what_stands_earlier(spark):
    rng = random.Random(12)

    def prose(n):
        return [f"w{int(rng.paretovariate(0.4)) % 5000}" for _ in range(n)]

    passages = [prose(n) for n in (50, 60, 70, 40, 200)]
    texts = {}
    for i in range(150):
        text = prose(rng.randrange(10, 200))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(text))
            text[at:at] = rng.choice(passages)
        texts[i] = rng.choice([" ", "\n", " \t"]).join(text)
    texts[150] = texts[7] + "\n" + " ".join(passages[4])
    texts[151] = " ".join(x if k % 90 else "new" for k, x in enumerate(" ".join([texts[3], texts[4], texts[5]]).split()))
    texts[152] = texts[151]
    assert check(spark, texts) > 60


def test_finds_passages_of_few_words_and_those_first_seen_in_parts(spark):
    rng = random.Random(5)
    texts = {}
    for case in range(60):
        few = [rng.choice([f"{case}{x}" for x in "abcde"]) for _ in range(60)]
        whole = [f"p{case}x{k}" for k in range(60)]
        around = [[f"s{case}y{k}y{j}" for k in range(20)] for j in range(8)]
        for part in (few, [*around[0], *few, *around[1]], whole[:45], [*around[2], *whole[15:]], whole, [*whole, *around[3], *whole], [*around[4], *whole]):
            texts[len(texts)] = " ".join(part)
    assert check(spark, texts) == 60 * 3


def test_odd_rows(spark):
    long = " ".join(f"x{i * i}" for i in range(80))
    same = "again " * 100_000
    rows = [(5, long), (5, long), (2, f"a\n{long}"), (None, long), (None, None), (7, ""), (8, same), (9, same), (10, "again " * 60), (5, "another text " * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    runs = {(r.doc_id, r.first_id, r.start, r.end) for r in find_runs(docs).collect()}
    assert runs == {(5, 2, 0, 80), (None, 5, 0, 80), (8, 8, 50, 100_000), (9, 8, 0, 100_000), (10, 8, 0, 60)}
    rest = sorted((r.doc_id or 0, r.text) for r in without_repeated_runs(docs.where("text is not null")).collect())
    assert rest == [(0, ""), (2, f"a\n{long}"), (5, ""), (5, ""), (5, "another text " * 9), (7, ""), (8, "again " * 50), (9, ""), (10, "")]
    assert without_repeated_runs(docs).columns == docs.columns and without_repeated_runs(docs).count() == len(rows)
    assert find_runs(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_runs(docs, min_words=20)
