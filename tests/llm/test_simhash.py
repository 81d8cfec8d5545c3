from __future__ import annotations

import random

import numpy as np
import xxhash

from wellscope.llm.components import smallest_labels, star_links
from wellscope.llm.simhash import GrayIndex, close_links, near_duplicates


def plain_code(text: str | None) -> int:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(codes: list[int], limit: int = 2) -> list[int]:
    label = list(range(len(codes)))
    for i in range(len(codes)):
        for j in range(i):
            if (codes[i] ^ codes[j]).bit_count() <= limit and label[i] != label[j]:
                low, high = sorted((label[i], label[j]))
                label = [low if x == high else x for x in label]
    return label


def test_groups_equal_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(300)] + ["Été", "ß", "A"]
    texts = [None, "", " \n", "One", "one", "one two", " ", "a\x1cb c d e"]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([5, 200, 900]))]
        texts.append(" ".join(base))
        for _ in range(6):
            near = list(base)
            near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("\n".join(near))
    rows = [(i * 3 + 1, x, "clash") for i, x in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string")
    codes = [plain_code(x) for x in texts]
    groups = plain_groups(codes)
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert found == {i: (f"{c:016x}", rows[g][0]) for (i, _, _), c, g in zip(rows, codes, groups, strict=True)}
    assert len(set(groups)) < len(texts) - 20
    assert near_duplicates(docs.limit(0)).count() == 0
    odd = spark.createDataFrame([(None, "x y z"), (None, None), (4, "x y z"), (4, "x y z")], "doc_id long, text string")
    assert sorted(map(tuple, near_duplicates(odd).select("doc_id", "component_id").collect()), key=str) == [
        (4, 4), (4, 4), (None, 4), (None, None)]


def test_index_finds_every_close_code(spark):
    rng = np.random.default_rng(3)
    seeds = rng.integers(0, 2**64, 40, np.uint64)
    flips = np.bitwise_or(np.uint64(1) << rng.integers(0, 64, 3000, np.uint64), np.uint64(1) << rng.integers(0, 64, 3000, np.uint64))
    codes = np.unique(np.concatenate([seeds, rng.choice(seeds, 3000) ^ flips]))
    index = GrayIndex(codes)
    found = {(int(codes[q]), int(index.codes[c])) for a, b in index.search(codes, 2) for q, c in zip(a, b, strict=True)}
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    assert found == {(int(codes[i]), int(codes[j])) for i, j in zip(*np.nonzero(near), strict=True)}
    frame = spark.createDataFrame([(int(x),) for x in codes.view(np.int64)], "code long")
    labels = {r.code: r.label for r in smallest_labels(close_links(frame, 2, len(codes))).collect()}
    i, j = np.nonzero(near & (codes[:, None] != codes[None, :]))
    assert len(set(labels.values())) == len(set(star_links(np.stack([codes[i], codes[j]]))[1].tolist()))
    assert all(labels[int(a)] == labels[int(b)] for a, b in zip(codes[i].view(np.int64), codes[j].view(np.int64), strict=True))


def test_long_chain_of_links_becomes_one_component(spark):
    chain = spark.createDataFrame([(i, i + 1) for i in range(300)] + [(900, 901)], "a long, b long")
    labels = {r.code: r.label for r in smallest_labels(chain).collect()}
    assert labels == {i: 0 for i in range(301)} | {900: 900, 901: 900}
