"""Retrieval against a plain-Python cosine ranking (questions made up for the tests)."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from wellscope.operators import retrieval


def _brute_force(docs, questions, stops, k=5):
    tok = re.compile(r"\b\w\w+\b")
    doc_terms = {d: Counter(t for t in tok.findall(text.lower()) if t not in stops) for d, text in docs}
    n = len(docs) + 1
    df = Counter(t for c in doc_terms.values() for t in c)
    out = {}
    for qid, text in questions:
        qt = Counter(t for t in tok.findall(text.lower()) if t not in stops)
        if not qt:
            continue
        dfq = {t: df.get(t, 0) + (1 if t in qt else 0) for t in set(df) | set(qt)}
        idf = {t: math.log((1 + n) / (1 + v)) + 1 for t, v in dfq.items()}
        qv = {t: c * idf[t] for t, c in qt.items()}
        qnorm = math.sqrt(sum(v * v for v in qv.values()))
        scores = []
        for d, c in doc_terms.items():
            dv = {t: x * idf[t] for t, x in c.items()}
            dot = sum(qv[t] * dv[t] for t in qv if t in dv)
            if dot <= 0:
                continue
            scores.append((-(dot / (qnorm * math.sqrt(sum(v * v for v in dv.values())))), d))
        scores.sort()
        if scores:
            out[qid] = [(d, -s) for s, d in scores[:k]]
    return out


@pytest.mark.parametrize("common_docs", [1, 3, 1000])
def test_retrieval_matches_brute_force(spark, common_docs):
    words = ["alpha", "beta", "gamma", "delta", "kestrel", "trough", "pallid", "arch", "risk", "leakage"]
    docs = []
    for i in range(40):
        body = " ".join(words[(i * j) % len(words)] for j in range(1, 2 + i % 7))
        docs.append((i, f"Well W{i} basin {words[i % 4]} risk {i % 5} {body}."))
    questions = [(1, "which wells are highest risk in kestrel trough"), (2, "alpha beta"),
                 (3, "alpha beta"), (4, "zzz qqq"), (5, "risk risk leakage gamma w7"),
                 (6, "the and of"), (7, "basin delta")]
    ddf = spark.createDataFrame(docs, "doc_id long, text string")
    qdf = spark.createDataFrame(questions, "question_id long, question string")
    stops = retrieval.stop_words()
    got = {}
    for r in retrieval.retrieve(ddf, qdf, stops=stops, common_docs=common_docs).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.doc_id, r.score))
    want = _brute_force(docs, questions, set(stops))
    assert set(got) == set(want)
    for qid, rows in got.items():
        rows.sort()
        assert [d for _, d, _ in rows] == [d for d, _ in want[qid]], qid
        for (_, _, s), (_, ws) in zip(rows, want[qid]):
            assert math.isclose(s, ws, rel_tol=1e-9)


def test_retrieval_with_large_classes_matches_brute_force(spark):
    # many documents with identical common words form one large class
    docs = [(i, f"Well W{i} basin kestrel risk low category normal {'alpha' if i % 9 == 0 else ''}")
            for i in range(300)]
    questions = [(1, "kestrel risk"), (2, "alpha risk"), (3, "normal w17 w250")]
    ddf = spark.createDataFrame(docs, "doc_id long, text string")
    qdf = spark.createDataFrame(questions, "question_id long, question string")
    stops = retrieval.stop_words()
    got = {}
    for r in retrieval.retrieve(ddf, qdf, stops=stops, common_docs=20).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.doc_id))
    want = _brute_force(docs, questions, set(stops))
    assert {q: [d for _, d in sorted(v)] for q, v in got.items()} == {q: [d for d, _ in v] for q, v in want.items()}


def test_common_terms_are_scored_in_memory_in_many_blocks(spark, monkeypatch):
    # every document has its own number, and all numbers are common
    monkeypatch.setattr(retrieval, "BLOCK_DOCS", 40)
    monkeypatch.setattr(retrieval, "BLOCK_BAGS", 3)
    docs = [(i, f"Well basin {'kestrel' if i % 2 else 'pallid'} risk {10 + i % 37} leakage {10 + i % 41} payback {10 + i % 43}") for i in range(600)]
    questions = [(i, f"risk payback {10 + i}") for i in range(10)] + [(10, "kestrel leakage"), (11, "kestrel pallid")]
    ddf = spark.createDataFrame(docs, "doc_id long, text string")
    qdf = spark.createDataFrame(questions, "question_id long, question string")
    got = {}
    for r in retrieval.retrieve(ddf, qdf, common_docs=5).collect():
        got.setdefault(r.question_id, []).append((r.rank, r.score))
    want = _brute_force(docs, questions, set(retrieval.stop_words()))
    assert {q: [s for _, s in sorted(v)] for q, v in got.items()} == {q: pytest.approx([s for _, s in v], rel=1e-9) for q, v in want.items()}


def test_documents_of_large_tables_have_numbers_of_their_own(spark):
    rows = spark.range(300_000, numPartitions=4).select(F.sha2(F.col("id").cast("string"), 256).alias("well_id"), F.col("id").cast("string").alias("text"))
    numbered = retrieval.consecutive_ids(rows, [F.col("well_id")], start=7)
    found = numbered.agg(F.count_distinct("doc_id"), F.min("doc_id"), F.max("doc_id"), F.max("text")).first()
    assert tuple(found) == (300_000, 7, 300_006, "99999")
    order = Window.orderBy("doc_id")
    assert numbered.select("well_id", F.lag("well_id").over(order).alias("before")).where("before >= well_id").count() == 0


def test_common_terms_are_not_shuffled(spark, monkeypatch, capsys):
    monkeypatch.setattr(retrieval, "COMMON_TERM_DOCS", 3)
    docs = spark.createDataFrame([(i, f"pump report north{i} north{i // 2}") for i in range(40)], "doc_id long, text string")
    postings, terms, _, _ = retrieval.corpus_index(docs, ["the"])
    weighted = retrieval.with_idf(postings, terms)
    assert {(r.term, r.df) for r in weighted.where("df > 3").collect()} == {("pump", 40), ("report", 40)}
    assert weighted.count() == postings.count()
    weighted.where("df > 3").explain()
    assert "BroadcastHashJoin" in capsys.readouterr().out
