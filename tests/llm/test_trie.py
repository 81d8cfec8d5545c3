from __future__ import annotations

import mmap

import numpy as np

from wellscope.llm.trie import STEP, EliasFano, Trie


def test_sequences_equal_plain_arrays():
    rng = np.random.default_rng(1)
    for n, top in ((0, 1), (1, 1), (1, 10**15), (500, 3), (3000, 10**4), (3000, 2**61), (70_000, 10**6)):
        values = np.sort(rng.integers(0, top, n))
        coded = EliasFano(memoryview(EliasFano.encode(values)))
        assert (coded.at(np.arange(n)) == values).all()
        sought = np.concatenate([values, values + 1, rng.integers(0, top + 5, 500)])
        assert (coded.first_not_below(sought) == np.searchsorted(values, sought)).all()
    assert len(EliasFano.encode(np.sort(rng.integers(0, 10**6, 70_000)))) < 70_000


def test_trie_finds_its_pairs_in_a_mapped_file(tmp_path):
    rng = np.random.default_rng(2)
    words = np.unique(rng.integers(0, 2**64, 60, np.uint64))
    pairs = np.unique(np.concatenate([np.arange(60), rng.integers(0, 60, 4000)]) << 32 | rng.integers(0, 3000, 4060) * 1_400_003)
    values, counts = rng.random(len(pairs)) * 9 + 1, rng.integers(1, 10**12, 60)
    (tmp_path / "trie").write_bytes(Trie.encode(words, counts, pairs >> 32, pairs & 0xFFFFFFFF, values))
    with open(tmp_path / "trie", "rb") as file:
        trie = Trie(memoryview(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)))
    asked = np.concatenate([words, np.array([0, 2**64 - 1], np.uint64)])
    sought = np.concatenate([rng.permutation(pairs), rng.integers(0, 62, 4000) << 32 | rng.integers(0, 3001, 4000) * 1_400_003, [61 << 32 | 2**32 - 1]])
    n, found = trie.find(asked, sought >> 32, sought & 0xFFFFFFFF)
    known = np.isin(sought, pairs)
    assert n.tolist() == [*counts.tolist(), 0, 0]
    assert ((found > 0) == known).all()
    assert np.abs(found[known] - values[np.searchsorted(pairs, sought[known])]).max() <= STEP
    none = np.zeros(0, np.int64)
    n, found = Trie(Trie.encode(none.astype(np.uint64), none, none, none, none.astype(float))).find(asked, sought >> 32, sought & 0xFFFFFFFF)
    assert not n.any() and not found.any()
