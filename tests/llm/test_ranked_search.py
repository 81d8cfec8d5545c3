from __future__ import annotations

import math
import random
import re
from collections import Counter

from wellscope.llm import ranked_search
from wellscope.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms_of(text: str | None) -> list[str]:
    return TERM.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def plain_search(docs: list, items: list, top: int = 10) -> set:
    counts = [(i, Counter(terms_of(x))) for i, x, *_ in docs]
    counts = [(i, c) for i, c in counts if c]
    total, held, found = sum(sum(c.values()) for _, c in counts), Counter(t for _, c in counts for t in c), set()
    wanted: dict = {}
    for item, text in items:
        wanted.setdefault(item, set()).update(terms_of(text))
    for item, terms in wanted.items():
        scores = []
        for i, c in counts:
            m = 10 + 90 * sum(c.values()) * len(counts) // total
            score = sum(math.floor(1000 * math.log((2 * len(counts) + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scores += [(-score, i)] * (score > 0)
        found |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)}
    return found


def test_results_equal_scoring_every_document(spark, monkeypatch):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(400)] + ["Été", "ß", "A", "x-y", "1.5"]
    chances = [1 / (i + 1) for i in range(len(words))]
    texts = [None, "", " .,;\n", "a", "A", "éTÉ été", "w399 " * 3000]
    texts += [" ".join(rng.choices(words, chances, k=rng.choice([1, 8, 60, 300]))) for _ in range(900)]
    texts += texts[20:60] * 3
    docs = [(i * 2, x, "clash") for i, x in enumerate(texts)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([1, 3, 12])))) for i in range(40)]
    items += [(3, "w5 extra"), (3, "w5 extra"), (90, None), (91, "nowhere"), (92, texts[30]), (93, "")]
    frame = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    expected = plain_search(docs, items)
    monkeypatch.setattr(ranked_search, "BUCKET_DOCS", 50)
    monkeypatch.setattr(ranked_search, "RUN_DOCS", 200)
    assert set(map(tuple, search_documents(frame, asked).collect())) == expected
    monkeypatch.setattr(ranked_search, "PASS_TERMS", 40)
    assert set(map(tuple, search_documents(frame, asked).collect())) == expected
    assert search_documents(frame.limit(0), asked).count() == search_documents(frame, asked.limit(0)).count() == 0


def test_repeated_and_null_ids_rank_one_after_the_other(spark):
    docs = spark.createDataFrame([(None, "red fox"), (4, "red fox"), (4, "red fox"), (5, "blue"), (6, None)], "doc_id long, text string")
    items = spark.createDataFrame([(None, "Fox!")], "item_id long, text string")
    assert [(r.item_id, r.rank, r.doc_id) for r in search_documents(docs, items).orderBy("rank").collect()] == [(None, 1, 4), (None, 2, 4), (None, 3, None)]
