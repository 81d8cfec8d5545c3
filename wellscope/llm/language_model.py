"""Score texts with a bigram model learnt from the corpus itself, held in files of Elias-Fano tries.

A word ``w`` after a word ``c`` has the probability (n(c, w) + PRIOR * p(w)) / (n(c) + PRIOR), where p is the smoothed
frequency of words; after any ``c`` these sum to 1. It equals p(w) * PRIOR / (n(c) + PRIOR), times 1 + n(c, w) / (PRIOR * p(w))
if the pair is known. Every token of a text is a context once, so the first part needs word counts only, and the second one
only the count of the pair and of its last word. Pairs are therefore kept, counted and asked for where their last word is.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wellscope.llm.trie import Trie
from wellscope.llm.words import Words, byte_slices, column_of, mixed
from wellscope.session import materialize, shuffle_partitions, work_dir

# Stands for the end of a text among word hashes.
END = np.uint64(2**64 - 1)
# Distinct words, or tokens, that a task gathers before it hands them on.
GATHERED_WORDS = 2_000_000
GATHERED_TOKENS = 4_000_000
# Text bytes whose tokens are asked for together.
ASKED_BYTES = 6_000_000
SMOOTHING = 0.1
# How many tokens spread by word frequency are added to what followed a context. Of 10, 30, 100 and 1,000, 100 was best on held-out texts.
PRIOR = 100.0
# Words that make up at least 1 / HOT of all tokens (so HOT at most) have their pairs spread over all shards.
HOT = 1 << 16
# Training tokens for which a shard is made, beyond the session's number of shuffle partitions.
SHARD_TOKENS = 1 << 26


def merged_counts(words: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Add up the counts of equal words."""
    distinct, back = np.unique(np.concatenate(words), return_inverse=True)
    return distinct, np.bincount(back, np.concatenate(counts), len(distinct)).astype(np.int64)


def word_counts(docs: DataFrame, text_column: str) -> DataFrame:
    """How often each word hash occurs, ends of texts included: columns word, n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, counts = [], []
        for batch in batches:
            for part in byte_slices(column_of(batch, "_text")):
                distinct, n = np.unique(Words(part, any_case=True).hashes, return_counts=True)
                words, counts = [*words, distinct, np.array([END])], [*counts, n, np.array([len(part)])]
                if sum(map(len, words)) > 2 * GATHERED_WORDS:
                    words, counts = ([x] for x in merged_counts(words, counts))
                    if len(words[0]) > GATHERED_WORDS:
                        yield pa.RecordBatch.from_arrays([pa.array(words[0].view(np.int64)), pa.array(counts[0])], names=["word", "n"])
                        words, counts = [], []
        if words:
            distinct, n = merged_counts(words, counts)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n)], names=["word", "n"])

    return docs.select(docs[text_column].alias("_text")).mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Totals(NamedTuple):
    """Totals over all training tokens, and the words that are too frequent for one shard."""

    n_tokens: int
    n_distinct: int
    hot: np.ndarray
    hot_counts: np.ndarray

    def log_frequency(self, counts: np.ndarray) -> np.ndarray:
        """The log10 smoothed share of words with these counts."""
        return np.log10((counts + SMOOTHING) / (self.n_tokens + SMOOTHING * (self.n_distinct + 1)))

    def hot_places(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which words are hot, and where these stand among the hot ones."""
        if not len(self.hot):
            return np.zeros(len(words), bool), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.hot, words), len(self.hot) - 1)
        found = self.hot[place] == words
        return found, place[found]


def count_totals(training: DataFrame, text_column: str) -> Totals:
    """Count all words; only totals and the hot words' counts reach the driver."""
    counts = materialize(word_counts(training, text_column), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("words")).first()
    hot = counts.where(F.col("n") >= total.n / HOT).toArrow()
    words, n = hot["word"].to_numpy().view(np.uint64), hot["n"].to_numpy()
    order = np.argsort(words)
    return Totals(total.n, total.words, words[order], n[order])


def tokens_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's word, the upper half of the hash of the word before it, and its text; each text ends with END and follows an END."""
    words = Words(texts, any_case=True)
    hashes = np.insert(words.hashes, words.first[1:], END)
    return hashes, (np.roll(hashes, 1) >> np.uint64(32)).astype(np.uint32), np.repeat(np.arange(len(texts)), words.counts() + 1)


def planes(values: np.ndarray) -> bytes:
    """First the low byte of all values, then the next one, and so on: small numbers leave planes of zeros, which compress well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def packed(words: np.ndarray, contexts: np.ndarray, values: np.ndarray, totals: Totals, shards: int) -> list[list[bytes]]:
    """What goes to each shard, of tokens sorted by word: distinct words, how many tokens each has, and the tokens' contexts and values."""
    shard = words % np.uint64(shards)
    hot = totals.hot_places(words)[0]
    shard[hot] = mixed(words[hot] ^ mixed(contexts[hot].astype(np.uint64))) % np.uint64(shards)
    order = np.argsort(shard.astype(np.uint16 if shards <= 1 << 16 else np.uint32), kind="stable")
    words, shard = words[order], shard[order]
    first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (shard[1:] != shard[:-1])))
    lengths = np.diff(np.append(first, len(words))).astype(np.uint32)
    numbers = np.arange(shards, dtype=np.uint64)
    word_ends, ends = (np.searchsorted(x, numbers, "right").tolist() for x in (shard[first], shard))
    return [[pack(x[a:b]) for a, b in zip([0, *e], e, strict=False)]
            for x, e, pack in ((words[first], word_ends, np.ndarray.tobytes), (lengths, word_ends, planes),
                               (contexts[order], ends, np.ndarray.tobytes), (values[order], ends, planes))]


def unpacked(table: pa.Table, value_type: type) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The packed tokens of all rows, end to end: words, each token's place among them, contexts and values."""
    words, contexts = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in (("words", np.uint64), ("contexts", np.uint32)))
    lengths, values = (np.concatenate([from_planes(x, kind) for x in table[name].to_pylist()])
                       for name, kind in (("lengths", np.uint32), ("n", value_type)))
    return words, np.repeat(np.arange(len(words)), lengths), contexts, values


def pair_counts(words: np.ndarray, contexts: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words; and of distinct pairs, sorted: the word's place among these, the context and the count."""
    distinct, back = np.unique(words, return_inverse=True)
    pairs = back.astype(np.uint64) << np.uint64(32) | contexts
    if counts is None:
        pairs, n = np.unique(pairs, return_counts=True)
    else:
        pairs, back = np.unique(pairs, return_inverse=True)
        n = np.bincount(back, counts, len(pairs)).astype(np.int64)
    return distinct, (pairs >> np.uint64(32)).astype(np.int64), (pairs & np.uint64(0xFFFFFFFF)).astype(np.uint32), n


def shared_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Spark path, and the path there."""
    return fs.FileSystem.from_uri("/" + path[5:].lstrip("/") if path.startswith("file:") else path)


def open_trie(path: str) -> Trie:
    """Map a trie's file into memory; a file system that cannot do so is read instead."""
    system, name = shared_folder(path)
    file = pa.memory_map(name) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(name)
    return Trie(memoryview(file.read_buffer()))


def learn_tries(training: DataFrame, text_column: str, totals: Totals, shards: int, path: str) -> list[int]:
    """Write one file for each shard that has training tokens, named by its number; returns these numbers.

    Tasks add up equal pairs before they hand them on. A repeated task replaces its file by an equal one.
    """
    known = training.sparkSession.sparkContext.broadcast(tuple(totals))

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        parts, size = [], 0
        for batch in batches:
            for part in byte_slices(column_of(batch, "_text")):
                parts.append(tokens_of(part)[:2])
                size += len(parts[-1][0])
                if size >= GATHERED_TOKENS:
                    yield tuple(map(np.concatenate, zip(*parts, strict=True)))
                    parts, size = [], 0
        if parts:
            yield tuple(map(np.concatenate, zip(*parts, strict=True)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, contexts in gathered(batches):
            distinct, place, contexts, n = pair_counts(words, contexts)
            columns = packed(distinct[place], contexts, n.astype(np.uint32), Totals(*known.value), shards)
            batch = pa.RecordBatch.from_arrays([pa.array(np.arange(shards, dtype=np.int32)), *(pa.array(x, pa.binary()) for x in columns)],
                                               names=["shard", "words", "lengths", "contexts", "n"])
            yield batch.filter(pa.array([bool(x) for x in columns[0]]))

    def write(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        totals, shard = Totals(*known.value), key[0].as_py()
        words, place, contexts, n = unpacked(table, np.uint32)
        words, place, contexts, n = pair_counts(words[place], contexts, n)
        counts = np.bincount(place, n, len(words)).astype(np.int64)
        hot, where = totals.hot_places(words)
        counts[hot] = totals.hot_counts[where]
        gain = np.log10(1 + n / (PRIOR * 10 ** totals.log_frequency(counts)[place]))
        system, folder = shared_folder(path)
        system.create_dir(folder)
        part = os.path.join(folder, f"{shard}-{uuid.uuid4().hex}")
        with system.open_output_stream(part) as file:
            file.write(Trie.encode(words, counts, place, contexts.astype(np.int64), gain))
        system.move(part, os.path.join(folder, str(shard)))
        return pa.table({"shard": pa.array([shard], pa.int32())})

    rows = training.select(F.col(text_column).alias("_text")).mapInArrow(count, "shard int, words binary, lengths binary, contexts binary, n binary")
    return [r.shard for r in rows.groupBy("shard").applyInArrow(write, "shard int").collect()]


def is_held_out(id_column: Column) -> Column:
    """A tenth of all ids, by the CRC-32 of their text; a null id is never held out."""
    return F.coalesce(F.crc32(id_column.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def score(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The log10 probability of every text under a model of the texts that are not held out.

    Returns the id, held_out, n_tokens (words in any case, and one end), n_known
    (tokens seen in training), train_tokens, base_score (by word frequency
    alone) and score (by bigrams smoothed with word frequency).

    Each batch of texts asks every shard for the tokens whose pairs it keeps; tasks that
    answer map the shard's file, and any number of them can serve one shard.
    Null and empty texts are an end only. Repeated rows are scored row by row;
    other columns are left out.
    """
    spark, kind = docs.sparkSession, docs.schema[id_column].dataType.simpleString()
    rows = docs.select(docs[id_column].alias("_id"), is_held_out(docs[id_column]).alias("_held"), docs[text_column].alias("_text"))
    training, path = rows.where("not _held"), work_dir(spark, f"tries-{uuid.uuid4().hex}")
    totals = count_totals(training, "_text")
    shards = max(shuffle_partitions(spark), totals.n_tokens // SHARD_TOKENS)
    learnt = frozenset(learn_tries(training, "_text", totals, shards, path))
    known, n_training = spark.sparkContext.broadcast(tuple(totals)), totals.n_tokens
    own = f"batch long, ids array<{kind}>, held binary, sizes binary"
    own_names = ["batch", "ids", "held", "sizes"]

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, totals = TaskContext.get().partitionId() << 32, Totals(*known.value)
        for batch in batches:
            start = 0
            for part in byte_slices(column_of(batch, "_text"), ASKED_BYTES):
                ids, held = (batch.column(i).slice(start, len(part)) for i in (0, 1))
                words, contexts, text = tokens_of(part)
                order = np.argsort(words, kind="stable")
                columns = packed(words[order], contexts[order], text[order].astype(np.uint16), totals, shards)
                mine = number % shards  # the shard that passes on what the batch itself knows
                once = [pa.array([x.tobytes() if i == mine else None for i in range(shards)], pa.binary())
                        for x in (held.to_numpy(zero_copy_only=False), np.bincount(text, minlength=len(part)))]
                listed = pa.ListArray.from_arrays(pa.array(np.where(np.arange(shards + 1) > mine, len(part), 0), pa.int32()), ids)
                asking = pa.array([i == mine or bool(x) for i, x in enumerate(columns[0])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(shards, number)), listed, *once, pa.array(np.arange(shards, dtype=np.int32)), *(pa.array(x, pa.binary()) for x in columns)],
                    names=[*own_names, "shard", "words", "lengths", "contexts", "n"]).filter(asking)
                start, number = start + len(part), number + 1

    def answer(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        totals, shard = Totals(*known.value), key[0].as_py()
        words, place, contexts, text = unpacked(table, np.uint16)
        counts, gain = np.zeros(len(words), np.int64), np.zeros(len(place))
        if shard in learnt:
            counts, gain = open_trie(os.path.join(path, str(shard))).find(words, place, contexts.astype(np.int64))
        hot, where = totals.hot_places(words)  # a shard may lack a hot word whose pairs it would keep
        counts[hot] = totals.hot_counts[where]
        frequency = totals.log_frequency(counts)
        alone = frequency + np.log10(PRIOR / (counts + PRIOR))
        values = np.stack([alone[place] + gain, frequency[place], (counts > 0)[place]])
        ends = np.cumsum([len(x) // 2 for x in table["n"].to_pylist()]).tolist()
        texts, sums = [], []
        for a, b in zip([0, *ends], ends, strict=False):
            here = np.unique(text[a:b])
            texts.append(here.tobytes())
            sums.append(np.stack([np.bincount(text[a:b], x[a:b])[here] for x in values], axis=1).tobytes() if b > a else b"")
        return table.select(own_names).append_column("texts", pa.array(texts, pa.binary())).append_column("sums", pa.array(sums, pa.binary()))

    def add_up(table: pa.Table) -> pa.Table:
        own = table.filter(table["held"].is_valid())
        held, sizes = (np.frombuffer(own[name][0].as_py(), kind) for name, kind in (("held", bool), ("sizes", np.int64)))
        text = np.frombuffer(b"".join(table["texts"].to_pylist()), np.uint16)
        values = np.frombuffer(b"".join(table["sums"].to_pylist())).reshape(-1, 3)
        total, base, n_known = (np.bincount(text, x, len(held)) for x in values.T)
        return pa.table([own["ids"].combine_chunks().flatten(), pa.array(held), pa.array(sizes), pa.array(np.rint(n_known).astype(np.int64)),
                         pa.array(base), pa.array(total)], names=[id_column, "held_out", "n_tokens", "n_known", "base_score", "score"])

    asked = rows.mapInArrow(ask, f"{own}, shard int, words binary, lengths binary, contexts binary, n binary")
    return (asked.groupBy("shard", F.shiftright("batch", 2)).applyInArrow(answer, f"{own}, texts binary, sums binary")
            .groupBy("batch").applyInArrow(add_up, f"{id_column} {kind}, held_out boolean, n_tokens long, n_known long, base_score double, score double")
            .select(id_column, "held_out", "n_tokens", "n_known", F.lit(n_training).cast("long").alias("train_tokens"), "base_score", "score"))
