from __future__ import annotations

import random
import re
from collections import Counter

import corpus_pipeline
from wellscope.llm.line_frequency import judge

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    marked = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(marked))


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(1)
    odd = [None, "", " \n\n\t", "a", "a b", "a b c", "a b c a b c", "x x x x", "é# ß\nÉ# ß\né# ß\né# ß\r\n", "\n a\na\n a", "日本 語\x1c$", "w " * 30_000]
    made = ["".join(rng.choice(["a", "b", "B", "é", " ", " ", "\n", "\t", "&"]) for _ in range(rng.randrange(300))) for _ in range(200)]
    texts = [t for x in odd + made for t in (x, x)]
    docs = spark.createDataFrame([(i, x, None, 5) for i, x in enumerate(texts)], "doc_id long, text string, source string, lines int").coalesce(2)
    found = {r.doc_id: r for r in judge(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected, r = plain_measures(text), found[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text
        assert r.base_failed == (expected[0] < 50 or 100 * expected[4] > 50 * expected[0])
    assert judge(docs.limit(0)).count() == 0


def test_documents_of_shared_lines_go_and_copies_stay(spark):
    rng = random.Random(2)

    def line(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    menu = [line(15) for _ in range(4)]
    copy = "\n".join(line(12) for _ in range(8))
    rows = [(i, "\n".join([line(30), *(x.upper() if i % 2 else x for x in menu), line(5)]), "a") for i in range(40)]
    rows += [(100 + i, copy, "a") for i in range(60)]
    rows += [(200 + i, "\n".join([*(line(30) for _ in range(3)), menu[0]]), "a") for i in range(30)]
    rows += [(300 + i, "\n".join([line(30), *menu, line(5)]), "b") for i in range(20)]
    kept = {r.doc_id for r in judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect() if r.kept}
    assert kept == {i for i, _, _ in rows if i >= 100}


def test_pages_of_mostly_shared_lines_go_and_near_copies_stay(spark):
    rng = random.Random(3)

    def line(n):
        return " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))

    pages, copies = [], []
    for host, share in (("a", 75), ("b", 80), ("c", 85)):
        menu = [line(share // 5) for _ in range(10)]
        pages += [("\n".join([*menu, line(2 * (100 - share))]), host) for _ in range(40)]
    for _ in range(20):  # 20 texts, each 10 times with another ending
        copy = [line(20) for _ in range(10)]
        copies += [("\n".join(["One line for all twenty", *copy, line(5)]), "d") for _ in range(10)]
    rows = [(i, *x) for i, x in enumerate(pages + copies)]
    found = judge(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(7)).collect()
    assert {r.doc_id for r in found if r.kept} == set(range(len(pages), len(rows)))


def test_kept_texts_lose_their_frequent_lines(spark):
    rng = random.Random(4)
    own = ["\n".join(" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(2)) + "\n\n" * (i % 2) for i in range(30)]
    rows = [(i, f"Home  and News\n{x}\nhome and news\n\nAll rights reserved", i, "a") for i, x in enumerate(own)]
    rows += [(99, f"Home and News\n{own[0]}", 99, "b"), (None, None, 0, "b"), (5, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, row int, source string")
    kept = corpus_pipeline.keep_good_documents(spark, docs, "")
    assert kept.columns == docs.columns
    assert {tuple(r) for r in kept.collect()} == {(i, f"{x}\n", i, "a") for i, x in enumerate(own)} | {rows[30]}
