"""Token ids of a corpus in files compressed by Re-Pair grammars, with access to any part."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellscope.llm.words import Words, byte_slices, bytes_of, column_of, gathered
from wellscope.session import shuffle_partitions

# Text bytes encoded at once, and words whose ids a worker remembers.
BATCH_BYTES = 200_000
REMEMBERED_WORDS = 2_000_000
# A rule must replace this many pairs to pay; a round that shortens the ids by less than this share is the last.
LEAST_USES = 8
LEAST_GAIN = 0.04
SLOTS = 1 << 18
# Rules that a grammar has room for at least; a vocabulary that leaves fewer of the 65,536 short symbols takes long ones.
LEAST_RULES = 1 << 13

_LETTER = np.array([i < 128 and chr(i).isalpha() for i in range(256)])
_MARK = np.array([33 <= i < 127 and not chr(i).isalpha() and chr(i) != "'" for i in range(256)])

SHARD = "shard long, base long, symbols binary, rules binary, lengths binary, ids array<{id}>, symbol_ends array<long>, token_ends array<long>"


def symbol_kind(base: int) -> type:
    """The integers that hold a shard's symbols."""
    return np.uint16 if base + LEAST_RULES <= 1 << 16 else np.uint32


class WordIds:
    """Token ids of distinct pieces of text, found once and then remembered.

    A piece is a word with the white space before it, or what follows its letters from a mark or digit on. Tokenizers
    part text there too, so ``word,`` needs no ids of its own beside ``word`` and ``,``.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.size = self.tokenizer.get_vocab_size()
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = [x.content for x in added.values()]
        # A special string that takes nothing from its neighbours can part pieces, so that many are encoded as one text.
        self.parting = next(((i, x.content) for i, x in added.items() if x.special and not (x.lstrip or x.rstrip or x.single_word or x.normalized)
                             and not any(x.content.startswith(x.content[k:]) for k in range(1, len(x.content)))), None)
        self.forget()

    def forget(self) -> None:
        self.hashes, self.starts, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def encoded(self, spans: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all spans, end to end, and how many each has."""
        text = "".join(spans)
        if self.parting and not any(x in text for x in self.special):
            number, parting = self.parting
            ids = np.array(self.tokenizer.encode_batch_fast([parting.join(spans)], add_special_tokens=False)[0].ids, np.uint32)
            parts = ids == number
            if parts.sum() == len(spans) - 1:
                return ids[~parts], np.diff(np.flatnonzero(np.concatenate([[True], parts, [True]]))) - 1
        found = [x.ids for x in self.tokenizer.encode_batch_fast(spans, add_special_tokens=False)]
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def learn(self, words: Words, new: np.ndarray, hashes: np.ndarray) -> None:
        """Encode words of ascending hashes in batches of equal bytes."""
        text = words.data.tobytes()
        starts, ends = words.starts[new], words.ends[new]
        batch = np.cumsum(ends - starts) // BATCH_BYTES
        found = [self.encoded([text[s:e].decode() for s, e in zip(starts[part].tolist(), ends[part].tolist(), strict=True)])
                 for part in np.split(np.arange(len(new)), np.flatnonzero(np.diff(batch)) + 1)]
        ids, lengths = (np.concatenate(x) for x in zip(*found, strict=True))
        place = np.searchsorted(self.hashes, hashes)
        self.starts = np.insert(self.starts, place, len(self.ids) + np.cumsum(lengths) - lengths)
        self.lengths = np.insert(self.lengths, place, lengths)
        self.hashes = np.insert(self.hashes, place, hashes)
        self.ids = np.concatenate([self.ids, ids])

    def pieces(self, texts: pa.Array) -> Words:
        """Cut texts into pieces; special strings stay whole."""
        data = bytes_of(texts)
        cuts = np.zeros(len(data), bool)
        cuts[1:] = _LETTER[data[:-1]] & _MARK[data[1:]]
        text = data.tobytes()
        for special in map(str.encode, self.special):
            at = text.find(special)
            while at >= 0:
                cuts[at + 1:at + len(special)] = False
                at = text.find(special, at + 1)
        return Words(texts, with_space=True, cuts=cuts)

    def of(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and where each text ends."""
        words = self.pieces(texts)
        coded = pa.array(words.hashes).dictionary_encode()
        distinct, back = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        order = np.argsort(distinct)
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        distinct, back = distinct[order], number[back]
        if len(self.hashes) > REMEMBERED_WORDS:
            self.forget()
        place = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
        known = self.hashes[place] == distinct if len(self.hashes) else np.zeros(len(distinct), bool)
        if not known.all():
            at = np.zeros(len(distinct), np.int64)
            at[back] = np.arange(len(back))
            self.learn(words, at[~known], distinct[~known])
            place = np.searchsorted(self.hashes, distinct)
        place = place[back]
        lengths = self.lengths[place]
        sums = np.concatenate([[0], np.cumsum(lengths)])
        ends = sums[words.first[1:]]
        return np.insert(gathered(self.ids, self.starts[place], lengths), ends, end_id), ends + np.arange(1, len(texts) + 1)


def slot_of(pairs: np.ndarray) -> np.ndarray:
    """Where a pair stands in a table of SLOTS places."""
    if pairs.dtype == np.uint32:
        return (pairs * np.uint32(0x9E3779B1)) >> np.uint32(14)
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int64)


def frequent_pairs(pairs: np.ndarray, most: int) -> np.ndarray:
    """Pairs that occur often enough for a rule, most frequent first; of pairs that share a slot only the first."""
    ordered = np.sort(pairs)
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    count = np.diff(np.append(first, len(ordered)))
    often = np.flatnonzero(count >= LEAST_USES)
    found = ordered[first[often[np.argsort(-count[often], kind="stable")]]]
    _, single = np.unique(slot_of(found), return_index=True)
    return found[np.sort(single)][:most]


def chosen_places(rank: np.ndarray, none: int) -> np.ndarray:
    """Places of pairs to replace: none overlap, and the more frequent pair goes first."""
    same = np.flatnonzero((rank[1:] == rank[:-1]) & (rank[1:] < none)) + 1
    if len(same):  # in a run like aaaa, every other pair
        run = np.flatnonzero(np.append(True, np.diff(same) != 1))
        place = np.arange(len(same)) - np.repeat(run, np.diff(np.append(run, len(same))))
        rank[same[place % 2 == 0]] = none
    first = rank < none
    first[1:] &= rank[1:] < rank[:-1]
    first[:-1] &= rank[:-1] < rank[1:]
    return np.flatnonzero(first)


def compress(ids: np.ndarray, ends: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace frequent pairs of ids by new symbols, again and again.

    Returns the symbols, the rules (rule i makes symbol ``base`` + i from two
    symbols) and where each text ends among the symbols; no symbol spans two texts.
    """
    short = symbol_kind(base) is np.uint16
    max_symbols = 1 << 16 if short else base + (1 << 16)
    # A pair is one number of two halves, 16 or 32 bits each.
    kind, half = (np.uint32, np.uint32(16)) if short else (np.uint64, np.uint64(32))
    symbols, rules = ids.astype(kind), [np.zeros(0, kind)]
    closes = np.zeros(len(ids), bool)
    closes[ends - 1] = True
    n_rules = 0
    while len(symbols) > 1 and n_rules < max_symbols - base:
        pairs = symbols[:-1] << half | symbols[1:]
        inner = ~closes[:-1]
        found = frequent_pairs(pairs[inner], max_symbols - base - n_rules)
        if not len(found):
            break
        table = np.zeros(SLOTS, np.int32)
        table[slot_of(found)] = np.arange(len(found))
        rank = table[slot_of(pairs)]
        rank = np.where((found[rank] == pairs) & inner, rank, len(found))
        at = chosen_places(rank, len(found))
        used = np.bincount(rank[at], minlength=len(found)) >= LEAST_USES
        at = at[used[rank[at]]]
        if not len(at):
            break
        number = np.cumsum(used) - 1 + base + n_rules
        symbols[at] = number[rank[at]]
        closes[at] = closes[at + 1]
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, closes = symbols[keep], closes[keep]
        rules.append(found[used])
        n_rules += int(used.sum())
        if len(at) < LEAST_GAIN * len(symbols):
            break
    pairs = np.concatenate(rules)
    return symbols, np.stack([pairs >> half, pairs & ((kind(1) << half) - kind(1))], axis=1), np.flatnonzero(closes) + 1


class Shard:
    """One written run of texts, read back whole or in part."""

    def __init__(self, base: int, symbols: bytes, rules: bytes, lengths: bytes):
        kind = symbol_kind(base)
        self.base, self.symbols = base, np.frombuffer(symbols, kind)
        self.rules, self.lengths = np.frombuffer(rules, kind).reshape(-1, 2).astype(np.int64), np.frombuffer(lengths, np.uint32).astype(np.int64)

    def size_of(self, symbols: np.ndarray) -> np.ndarray:
        """How many ids each symbol stands for."""
        rule = symbols.astype(np.int64) - self.base
        return np.where(rule < 0, 1, self.lengths[np.maximum(rule, 0)]) if len(self.lengths) else np.ones(len(symbols), np.int64)

    def expand(self, symbols: np.ndarray) -> np.ndarray:
        """The ids that a run of symbols stands for, one level of rules at a time."""
        symbols = symbols.astype(np.int64)
        while (made := symbols >= self.base).any():
            at = np.cumsum(1 + made) - 1 - made
            out = np.repeat(symbols, 1 + made)
            out[at[made]], out[at[made] + 1] = self.rules[symbols[made] - self.base].T
            symbols = out
        return symbols.astype(np.uint32)

    def all_ids(self) -> np.ndarray:
        """Every id; each rule is expanded once."""
        made = self.expand(np.arange(self.base, self.base + len(self.rules)))
        starts = np.concatenate([np.cumsum(self.lengths) - self.lengths, np.arange(self.base) + len(made)])
        flat, symbols = np.concatenate([made, np.arange(self.base, dtype=np.uint32)]), self.symbols.astype(np.int64)
        return gathered(flat, starts[np.where(symbols < self.base, symbols + len(self.rules), symbols - self.base)], self.size_of(symbols))

    def ids(self, symbol_start: int, symbol_end: int, first: int = 0, n: int | None = None) -> np.ndarray:
        """``n`` ids of a text from its ``first`` on; only the symbols that hold them are expanded."""
        symbols = self.symbols[symbol_start:symbol_end]
        ends = np.cumsum(self.size_of(symbols))
        total = int(ends[-1]) if len(ends) else 0
        last = total if n is None else min(total, first + n)
        if first >= last:
            return np.zeros(0, np.uint32)
        a, b = np.searchsorted(ends, first, "right"), np.searchsorted(ends, last, "left") + 1
        skipped = int(ends[a - 1]) if a else 0
        return self.expand(symbols[a:b])[first - skipped:last - skipped]


def packed(ids: np.ndarray, ends: np.ndarray, base: int) -> dict[str, bytes | list]:
    """The columns of a shard."""
    symbols, rules, symbol_ends = compress(ids, ends, base)
    lengths = np.ones(base + len(rules), np.uint32)
    for i, (a, b) in enumerate(rules.astype(np.int64).tolist()):
        lengths[base + i] = lengths[a] + lengths[b]
    kind = symbol_kind(base)
    return {"base": base, "symbols": symbols.astype(kind).tobytes(), "rules": rules.astype(kind).tobytes(), "lengths": lengths[base:].tobytes(),
            "symbol_ends": symbol_ends, "token_ends": ends}


_workers: dict[int, WordIds] = {}


def worker_ids(tokenizer_json: str) -> WordIds:
    """This worker's ids of pieces, kept from task to task.

    Spark sends functions defined inside others with copies of the globals they name, so they must not name ``_workers``.
    """
    key = hash(tokenizer_json)
    if key not in _workers:
        _workers[key] = WordIds(tokenizer_json)
    return _workers[key]


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Encode every text and write the ids in the order of the id column (nulls first).

    The files under ``path`` are Parquet; a row is a shard of about 2 MB of
    text with a grammar of its own, so a task holds one shard at a time and a
    reader can start anywhere. ``tokenizer_json`` must be a byte-level tokenizer
    that starts a new word at white space and after a run of letters. Each text is closed by ``end_id``.

    Null and empty texts hold the end id only. Texts of equal ids stand in the
    order of their hashes; repeated rows stay. Other columns are left out.
    """
    kind = docs.schema[id_column].dataType.simpleString()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, shard = worker_ids(tokenizer_json), TaskContext.get().partitionId() << 32
        for batch in batches:
            start = 0
            for part in byte_slices(column_of(batch, "_text")):
                row = packed(*words.of(part, end_id), max(words.size, end_id + 1))
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), batch.column(0).slice(start, len(part)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard]), *(pa.array([row[x]]) for x in ("base", "symbols", "rules", "lengths")), ids,
                     *(pa.array([row[x]], pa.list_(pa.int64())) for x in ("symbol_ends", "token_ends"))],
                    names=["shard", "base", "symbols", "rules", "lengths", "ids", "symbol_ends", "token_ends"])
                start, shard = start + len(part), shard + 1

    (docs.select(docs[id_column].alias("_id"), docs[text_column].alias("_text"))
     .repartitionByRange(shuffle_partitions(docs.sparkSession), "_id", F.xxhash64("_text"))
     .sortWithinPartitions("_id", F.xxhash64("_text"))
     .mapInArrow(encode, SHARD.format(id=kind)).write.parquet(path))


def shard_starts(shards: DataFrame) -> DataFrame:
    """How many ids stand before each shard: sums over the shards of a file, and over files."""
    sizes = shards.select("shard", F.shiftright("shard", 32).alias("file"), F.element_at("token_ends", -1).alias("n"))
    files = (sizes.groupBy("file").agg(F.sum("n").alias("n"))
             .select("file", F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before")))
    within = F.coalesce(F.sum("n").over(Window.partitionBy("file").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return sizes.withColumn("within", within).join(files, "file").select("shard", (F.col("before") + F.col("within")).alias("shard_start"))


def read_documents(shards: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """Decode all texts of written files: id, start (ids before it), n_tokens and the CRC-32 of its ids."""
    kind = shards.schema["ids"].dataType.elementType.simpleString()

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                number, base, symbols, rules, lengths = (batch.column(k)[i].as_py() for k in range(5))
                ends = batch.column(6)[i].values.to_numpy()
                starts = np.append(0, ends[:-1])
                ids = memoryview(Shard(base, symbols, rules, lengths).all_ids().astype("<u4")).cast("B")
                sums = [zlib.crc32(ids[4 * s:4 * e]) for s, e in zip(starts.tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(ends), number)), batch.column(5)[i].values, pa.array(starts), pa.array(ends - starts), pa.array(sums, pa.int64())],
                    names=["shard", id_column, "offset", "n_tokens", "ids_crc32"])

    found = (shards.select("shard", "base", "symbols", "rules", "lengths", "ids", "token_ends")
             .mapInArrow(decode, f"shard long, {id_column} {kind}, offset long, n_tokens long, ids_crc32 long"))
    return (found.join(shard_starts(shards), "shard")
            .select(id_column, (F.col("shard_start") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))
