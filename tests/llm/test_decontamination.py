"""All benchmark items and documents are made up for the tests."""

from __future__ import annotations

import random
import re

from wellscope.llm.decontamination import find_leaks, without_leaks


def plain_tokens(text: str | None) -> list[str]:
    return re.findall(r"\w+", (text or "").lower())


def plain_leaks(text: str | None, item: str | None) -> set[int]:
    """Try every place."""
    words, sought, found = plain_tokens(text), plain_tokens(item), set()
    for first in range(-len(sought), len(words)):
        equal = [0 <= first + i < len(words) and words[first + i] == x for i, x in enumerate(sought)]
        best = max((sum(equal[i:i + 13]) for i in range(max(1, len(equal) - 12))), default=0)
        if len(sought) >= 8 and best >= (11 if len(sought) >= 13 else len(sought)):
            found.add(first)
    return found


def test_leaks_equal_a_search_of_every_place(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["Été", "naïve"]
    items = [" ".join(rng.choice(words) for _ in range(n)) + "?" for n in (40, 25, 13, 12, 9, 7, 1)] + [None, "", "...", " ".join(["b"] * 30)]
    items += ["Which of these " + items[0], items[1]]
    docs = [None, "", "--", "b " * 60, "one two"]
    for _ in range(150):
        text = [rng.choice(words) for _ in range(rng.randrange(60))]
        part = rng.choice(items[:6]).split()
        part = part[rng.randrange(3):len(part) - rng.randrange(3)]
        for _ in range(rng.randrange(5)):
            part[rng.randrange(len(part))] = "new"
        at = rng.randrange(len(text) + 1)
        docs.append(rng.choice([" ", "\n", ", "]).join([*text[:at], *part, *text[at:]]).upper())
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = [(i, x, -1, "a") for i, x in enumerate(docs)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, at int, tokens string")
    found = {(r.doc_id, r.item_id, r.first_token) for r in find_leaks(frame, bench).collect()}
    expected = {(i, j, k) for i, x in enumerate(docs) for j, y in enumerate(items) for k in plain_leaks(x, y)}
    assert found == expected
    assert len({i for i, _, _ in found}) > 50
    clean = without_leaks(frame, bench)
    assert clean.columns == frame.columns
    assert {r.doc_id for r in clean.collect()} == set(range(len(docs))) - {i for i, _, _ in found}


def test_odd_rows(spark):
    item = " ".join(f"t{i}" for i in range(20))
    bench = spark.createDataFrame([(1, item), (1, item), (None, None)], "item_id long, text string")
    docs = spark.createDataFrame([(None, item), (5, item), (5, item), (5, "x"), (6, "y " * 200_000 + item)], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.n_equal) for r in find_leaks(docs, bench).collect()) == [(0, 20), (5, 20), (5, 20), (6, 20)]
    assert [r.doc_id for r in without_leaks(docs, bench).collect()] == [5]
    assert find_leaks(docs.limit(0), bench).count() == 0 and find_leaks(docs, bench.limit(0)).count() == 0
