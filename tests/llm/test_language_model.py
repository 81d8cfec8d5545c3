from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import pytest

from wellscope.llm import language_model
from wellscope.llm.language_model import PRIOR, score


def tokens(text: str | None) -> list[str]:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lowered), "<end>"]


def plain_model(rows: list[tuple]) -> tuple:
    """Word counts and the functions for word frequency and for a word after another, with plain dictionaries."""
    words, pairs = Counter(), Counter()
    for i, text, *_ in rows:
        if i is None or zlib.crc32(str(i).encode()) % 10:
            words.update(tokens(text))
            pairs.update(zip(["<end>", *tokens(text)], tokens(text)))
    total, distinct = sum(words.values()), len(words)

    def frequency(word):
        return (words[word] + 0.1) / (total + 0.1 * (distinct + 1))

    def probability(before, word):
        return (pairs[before, word] + PRIOR * frequency(word)) / (words[before] + PRIOR)

    return words, frequency, probability


def plain_scores(rows: list[tuple]) -> dict:
    words, frequency, probability = plain_model(rows)
    found = {}
    for i, text, _ in rows:
        t = tokens(text)
        found[i] = (i is not None and zlib.crc32(str(i).encode()) % 10 == 0, len(t), sum(words[w] > 0 for w in t), sum(words.values()),
                    sum(math.log10(frequency(w)) for w in t), sum(math.log10(probability(a, b)) for a, b in zip(["<end>", *t], t)))
    return found


def test_scores_equal_a_plain_model(spark):
    rng, rows = random.Random(4), []
    follow = {w: [rng.randrange(200) for _ in range(4)] for w in range(200)}
    for i in range(400):
        w, text = rng.randrange(200), []
        for _ in range(rng.randrange(60)):
            text.append(rng.choice(["W", "w"]) + str(w) if rng.random() < 0.97 else f"é{rng.randrange(10**6)}")
            w = rng.choice(follow[w])
        rows.append((i, rng.choice([" ", "\n", "\t "]).join(text), 1.0))
    rows += [(1000, None, 1.0), (1001, "", 1.0), (1002, " \n", 1.0), (None, "w1 w2", 1.0), (1003, "w5 " * 300_000, 1.0)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = {r[0]: tuple(r)[1:] for r in score(frame).collect()}
    expected = plain_scores(rows)
    assert found.keys() == expected.keys()
    for i, row in expected.items():
        assert found[i][:4] == row[:4]
        assert found[i][4] == pytest.approx(row[4], rel=1e-9)
        assert found[i][5] == pytest.approx(row[5], abs=2e-4 * row[1])
    held = [x for x in found.values() if x[0]]
    assert sum(x[5] for x in held) > sum(x[4] for x in held) + 0.1 * sum(x[1] for x in held)


def test_probabilities_after_a_word_sum_to_one(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choice("abcdefgh") for _ in range(rng.randrange(9)))) for i in range(200)]
    held = [i for i in range(1000, 2000) if zlib.crc32(str(i).encode()) % 10 == 0]
    words = [*"abcdefgh", "unseen"]
    asked = [*zip(held, ["a", *(f"a {w}" for w in words)])]
    found = {r.doc_id: 10 ** r.score for r in score(spark.createDataFrame(rows + asked, "doc_id long, text string")).collect()}
    ends = {w: plain_model(rows)[2](w, "<end>") for w in words}
    first = found[held[0]] / ends["a"]  # the probability of a text that starts with "a"
    after = [found[i] / first / ends[w] for i, w in zip(held[1:], words)]
    assert sum(after) + ends["a"] == pytest.approx(1, abs=2e-3)


def test_rare_words_keep_their_pairs_in_any_corpus(spark, monkeypatch):
    """No setting may change a score: neither which words count as hot, nor the number of shards."""
    rows = [(i, f"name{i % 90} surname{i % 90} the the of") for i in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    expected = {r.doc_id: r.score for r in score(frame).collect()}
    for setting, value in (("HOT", 1), ("HOT", 8), ("SHARD_TOKENS", 50), ("GATHERED_TOKENS", 10)):
        with monkeypatch.context() as patch:
            patch.setattr(language_model, setting, value)
            assert {r.doc_id: r.score for r in score(frame).collect()} == pytest.approx(expected, abs=1e-9)


def test_odd_tables(spark):
    schema = "doc_id long, text string"
    assert score(spark.createDataFrame([], schema)).count() == 0
    held = next(i for i in range(100) if zlib.crc32(str(i).encode()) % 10 == 0)
    only = score(spark.createDataFrame([(held, "a b"), (held, "a b")], schema)).collect()
    assert [tuple(r) for r in only] == [(held, True, 3, 0, 0, 0.0, 0.0)] * 2
