"""Near-duplicate documents by SimHash and a hierarchical index in Gray order."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.llm.components import smallest_labels, star_links
from wellscope.llm.words import column_of
from wellscope.session import materialize

# Seed of the shingle hash, shingles whose bits are summed at once, and children of an index node.
SEED = 42
BLOCK = 1 << 15
FAN_OUT = 16
# Codes that a group of the index should hold on average, and the bits that tell groups apart at least.
GROUP_CODES = 1 << 16
LEAST_PREFIX_BITS = 8


def fingerprint(text: str, shingle_words: int = 3) -> bytes:
    """The 64-bit SimHash of a text as 8 bytes, most significant first."""
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    joined, size = b" ".join(words), min(shingle_words, len(words))
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends[:-1])]
    set_bits, spans = np.zeros(64, np.int64), list(zip(starts, ends[size - 1:], strict=False))
    for i in range(0, len(spans), BLOCK):
        digests = b"".join([xxhash.xxh64_digest(joined[s:e], SEED) for s, e in spans[i:i + BLOCK]])
        set_bits += np.unpackbits(np.frombuffer(digests, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * set_bits > len(spans)).tobytes()


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """The id and the fingerprint (``code``, a signed long) of every text."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = b"".join(fingerprint(x.as_py(), shingle_words) for x in column_of(batch, "_text"))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.frombuffer(codes, ">i8").astype(np.int64))],
                                             names=[id_column, "code"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(hashed, f"{id_column} {kind}, code long")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Place of each code in the Gray sequence, in which neighbours differ in one bit."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class GrayIndex:
    """Codes in Gray order below nodes that hold the bits their codes share.

    A node keeps only those shared bits that its parent lacks. A search adds up
    differences on the way down and leaves out a whole node once they exceed the limit.
    """

    def __init__(self, codes: np.ndarray):
        self.codes = codes[np.argsort(gray_rank(codes))]
        ones, any_ones, levels = self.codes, self.codes, []
        while True:
            levels.append((ones, ~(ones ^ any_ones)))
            if len(ones) <= FAN_OUT:
                break
            first = np.arange(0, len(ones), FAN_OUT)
            ones, any_ones = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(any_ones, first)
        self.levels = []
        for depth, (pattern, shared) in enumerate(levels):
            if depth + 1 < len(levels):
                shared = shared & ~np.repeat(levels[depth + 1][1], FAN_OUT)[:len(shared)]
            self.levels.append((pattern, shared))

    def search(self, queries: np.ndarray, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (query, code) of places at most ``limit`` bits apart, a block of queries at a time."""
        for start in range(0, len(queries), 4096):
            block = queries[start:start + 4096]
            top = len(self.levels[-1][0])
            query, node = np.repeat(np.arange(len(block)), top), np.tile(np.arange(top), len(block))
            differ = np.zeros(len(query), np.uint8)
            for depth in range(len(self.levels) - 1, -1, -1):
                pattern, shared = self.levels[depth]
                differ = differ + np.bitwise_count((block[query] ^ pattern[node]) & shared[node])
                near = differ <= limit
                query, node, differ = query[near], node[near], differ[near]
                if depth:
                    query, differ = np.repeat(query, FAN_OUT), np.repeat(differ, FAN_OUT)
                    node = (node[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
                    inside = node < len(self.levels[depth - 1][0])
                    query, node, differ = query[inside], node[inside], differ[inside]
            yield query + start, node


def close_links(codes: DataFrame, max_bits: int, n_codes: int) -> DataFrame:
    """Links (a, b) that join all distinct codes at most ``max_bits`` bits apart.

    Groups of the index are the top nodes of the Gray order: their codes share
    the leading bits. A code visits its own group and those groups after it whose
    leading bits differ in few enough places, so each pair meets once. Groups
    return one link for each linked code, not all pairs.
    """
    bits = max(LEAST_PREFIX_BITS, math.ceil(math.log2(max(n_codes, 1) / GROUP_CODES)))
    masks = [sum(1 << x for x in places) for n in range(min(max_bits, bits) + 1) for places in combinations(range(bits), n)]
    home = F.shiftrightunsigned("code", 64 - bits)
    visits = (codes.select("code", home.alias("home"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
              .select("code", F.col("home").bitwiseXOR(F.col("mask")).alias("prefix"), (F.col("mask") == 0).alias("own"))
              .where(F.col("own") | (F.col("prefix") > F.shiftrightunsigned("code", 64 - bits))))

    def linked(group: pa.Table) -> pa.Table:
        found = group["code"].to_numpy().astype(np.int64).view(np.uint64)
        own = group["own"].to_numpy(zero_copy_only=False)
        links = [np.zeros((2, 0), np.uint64)]
        if own.any():
            index = GrayIndex(found[own])
            for query, at in index.search(found, max_bits):
                a, b = found[query], index.codes[at]
                keep = (a < b) | ~own[query]
                links.append(star_links(np.stack([a[keep], b[keep]])))
        a, b = star_links(np.concatenate(links, axis=1)).view(np.int64)
        return pa.table({"a": a, "b": b})

    return visits.groupBy("prefix").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``max_bits`` bits.

    Returns the id, ``fingerprint`` (16 hexadecimal digits) and ``component_id``,
    the smallest id in the group. Words are parted by space and control
    characters, A-Z count as a-z, and a text of fewer words than a shingle is one shingle.

    Null and empty texts have fingerprint zero and are linked like any other.
    Repeated rows stay, in one group. Null ids are passed over when the smallest
    is chosen; a group of null ids only has a null ``component_id``. Other columns are left out.
    """
    coded = materialize(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    smallest = materialize(coded.groupBy("code").agg(F.min(id_column).alias("smallest")), "codes")
    links = materialize(close_links(smallest.select("code"), max_bits, smallest.count()), "links")
    labels = smallest_labels(links)
    roots = (smallest.join(labels, "code").groupBy("label").agg(F.min("smallest").alias("linked")))
    groups = materialize(
        smallest.join(labels.join(roots, "label"), "code", "left")
        .select("code", F.coalesce("linked", "smallest").alias("component_id")), "groups")
    return coded.join(groups, "code").select(id_column, F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id")
