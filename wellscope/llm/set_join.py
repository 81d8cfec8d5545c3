"""Documents linked by the Jaccard similarity of their word shingles, found by prefixes under several token orders."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.llm.components import smallest_labels, star_links
from wellscope.llm.words import Words, byte_slices, column_of, gathered, mixed, rolled, summed
from wellscope.session import materialize, shuffle_partitions

# Tokens that one group of a shuffle compares, and tokens that a task gathers before it sends them.
GROUP_TOKENS = 1 << 21
LOT_TOKENS = 1 << 23
# Token orders whose prefixes a pair must share, and candidates of a text tried before the rest.
ORDERS = 3
FIRST_TRIED = 16


def token_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of each text in ascending order, and how many they are.

    A token is the hash of ``size`` words in a row, or of all words if there are fewer.
    """
    words = Words(texts, any_case=True)
    n = np.where(words.counts() < size, np.minimum(words.counts(), 1), words.counts() - size + 1)
    starts = gathered(np.arange(len(words)), words.first[:-1], n)
    tokens = rolled(words.hashes, starts, np.minimum(starts + size, np.repeat(words.first[1:], n)))
    text = np.repeat(np.arange(len(n)), n)
    order = np.lexsort((tokens, text))
    tokens, text = tokens[order], text[order]
    first = np.ones(len(tokens), bool)
    first[1:] = (tokens[1:] != tokens[:-1]) | (text[1:] != text[:-1])
    return tokens[first], np.bincount(text[first], minlength=len(n))


def packed(values: np.ndarray, n: np.ndarray) -> list[bytes]:
    """Cut values into runs of the given lengths, as bytes."""
    data, ends = values.tobytes(), (values.itemsize * np.cumsum(n)).tolist()
    return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]


def joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    """The numbers in a column of bytes, end to end; null holds none."""
    return np.frombuffer(b"".join(x or b"" for x in column.to_pylist()), kind)


def least_overlap(n: np.ndarray, percent: int) -> np.ndarray:
    """Tokens that a text must share with each text linked to it."""
    return (percent * n + 99) // 100


def signed_texts(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """For every text its number of tokens, a hash of its set, and ``near``: whether other texts may hold enough of its tokens.

    Half of all tokens, chosen by their hash, meet in groups that tell which of them occur in
    more than one text. Linked texts lack few of each other's tokens, so a text with too many of its own is linked with none.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    homes = max(shuffle_partitions(docs.sparkSession), text_bytes // (12 * GROUP_TOKENS))
    kind = docs.schema["id"].dataType.simpleString()
    own = f"ids array<{kind}>, marks array<bigint>, n binary, chosen binary, sets array<binary>"
    own_names = ["ids", "marks", "n", "chosen", "sets"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, parts, gathered_tokens = TaskContext.get().partitionId() << 32, [], 0

        def lot() -> pa.RecordBatch:
            ids, marks, n, keys, tokens = zip(*parts, strict=True)
            n, tokens = np.concatenate(n), np.concatenate(tokens)
            text, taken = np.repeat(np.arange(len(n)), n), tokens >> np.uint64(63) == 0
            text, tokens = text[taken].astype(np.uint32), tokens[taken]
            home = (tokens % np.uint64(homes)).astype(np.int64)
            order, sizes = np.argsort(home, kind="stable"), np.bincount(home, minlength=homes)
            mine = np.arange(homes) == number % homes
            values = [pa.concat_arrays(ids), pa.concat_arrays(marks), n, np.bincount(text, minlength=len(n)), pa.array([x for k in keys for x in k], pa.binary())]
            columns = [pa.array([x.tobytes() if i else None for i in mine], pa.binary()) if isinstance(x, np.ndarray)
                       else pa.ListArray.from_arrays(pa.array(np.where(np.arange(homes + 1) > number % homes, len(x), 0), pa.int32()), x) for x in values]
            return pa.RecordBatch.from_arrays(
                [pa.array(np.arange(homes)), pa.array(np.full(homes, number)), pa.array(packed((tokens >> np.uint64(31)).astype(np.uint32)[order], sizes), pa.binary()),
                 pa.array(packed(text[order], sizes), pa.binary()), *columns], names=["home", "lot", "tokens", "texts", *own_names])

        for batch in batches:
            start = 0
            for part in byte_slices(column_of(batch, "text")):
                tokens, n = token_sets(part, size)
                keys = [xxhash.xxh3_128_digest(x) for x in packed(tokens, n)]
                parts.append((batch.column(0).slice(start, len(part)), batch.column(1).slice(start, len(part)), n, keys, tokens))
                start, gathered_tokens = start + len(part), gathered_tokens + len(tokens)
                if gathered_tokens >= LOT_TOKENS:
                    yield lot()
                    number, parts, gathered_tokens = number + 1, [], 0
        if parts:
            yield lot()

    def compare(group: pa.Table) -> pa.Table:
        tokens, texts = joined(group["tokens"], np.uint32), joined(group["texts"], np.uint32)
        _, back, times = np.unique(tokens, return_inverse=True, return_counts=True)
        shared, ends = times[back] > 1, np.cumsum([len(x) // 4 for x in group["texts"].to_pylist()])
        found = [np.unique(texts[a:b][shared[a:b]], return_counts=True) for a, b in zip([0, *ends], ends, strict=False)]
        columns = [pa.array([x[i].astype(np.uint32).tobytes() for x in found], pa.binary()) for i in (0, 1)]
        return pa.table([group["lot"], *columns, *(group[x] for x in own_names)], names=["lot", "texts", "shared", *own_names])

    def judge(group: pa.Table) -> pa.Table:
        mine = group.filter(pa.array([x is not None for x in group["n"].to_pylist()]))
        n, chosen = joined(mine["n"], np.int64), joined(mine["chosen"], np.int64)
        shared = np.bincount(joined(group["texts"], np.uint32), joined(group["shared"], np.uint32), len(n))
        near = (n > 0) & (chosen - shared <= n - least_overlap(n, percent))
        ids, marks, sets = (mine[x].combine_chunks().flatten() for x in ("ids", "marks", "sets"))
        return pa.table({"id": ids, "mark": marks, "n": n, "set": sets, "near": near})

    return (docs.mapInArrow(send, f"home long, lot long, tokens binary, texts binary, {own}")
            .groupBy("home").applyInArrow(compare, f"lot long, texts binary, shared binary, {own}")
            .groupBy("lot").applyInArrow(judge, f"id {kind}, mark long, n long, set binary, near boolean"))


def candidate_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Blocks (row, block) of sets such that linked sets share a block: the first order of tokens, rarest first.

    ``sets`` has columns row and tokens. A set whose shared tokens are too few for a link is in no block.
    """
    entries = sets.select("row", F.explode("tokens").alias("token"))
    times = entries.groupBy("token").agg(F.count("*").alias("times")).where("times > 1")
    needed = F.ceil(F.size("tokens") * percent / 100).cast("int")
    shared = entries.join(times, "token").groupBy("row").agg(F.sort_array(F.collect_list(F.struct("times", "token"))).alias("shared"))
    prefix = (shared.join(sets.select("row", needed.alias("needed")), "row").where(F.size("shared") >= F.col("needed"))
              .select("row", F.explode(F.slice("shared", 1, F.size("shared") - F.col("needed") + 1)).alias("entry")).select("row", "entry.token"))
    prefix = materialize(prefix, "prefixes")
    leader = prefix.groupBy("token").agg(F.min("row").alias("leader"), F.count("*").alias("n")).where("n > 1")
    links = prefix.join(leader, "token").select(F.col("row").alias("a"), F.col("leader").alias("b"))
    return smallest_labels(links).select(F.col("code").alias("row"), F.col("label").alias("block"))


class Index:
    """The sets of a group, and for each token the sets that hold it, or have it in a prefix under some order."""

    def __init__(self, tokens: np.ndarray, n: np.ndarray, percent: int):
        self.n, self.percent, self.ends = n, percent, np.concatenate([[0], np.cumsum(n)])
        _, self.tokens, times = np.unique(tokens, return_inverse=True, return_counts=True)
        holder = np.repeat(np.arange(len(n)), n)
        size = n - least_overlap(n, percent) + 1
        self.prefixes, self.postings = [], []
        for order in range(ORDERS):
            rank = times[self.tokens] if order == 0 else mixed(tokens ^ np.uint64(order))
            places = gathered(np.lexsort((self.tokens, rank, holder)), self.ends[:-1], size)
            held = self.tokens[places]
            by_token = np.argsort(held, kind="stable")
            self.prefixes.append(np.split(held, np.cumsum(size)[:-1]))
            self.postings.append((np.searchsorted(held[by_token], np.arange(len(times) + 1)), np.repeat(np.arange(len(n)), size)[by_token]))

    def candidates(self, i: int) -> np.ndarray:
        """Earlier sets that share a prefix token with set ``i`` under every order."""
        found = None
        for prefix, (start, holders) in zip(self.prefixes, self.postings, strict=True):
            here = np.unique(gathered(holders, start[prefix[i]], start[prefix[i] + 1] - start[prefix[i]]))
            here = here[:np.searchsorted(here, i)]
            found = here if found is None else np.intersect1d(found, here, assume_unique=True)
            if not len(found):
                break
        return found

    def linked(self, i: int, others: np.ndarray) -> np.ndarray:
        """Which of the sets are similar enough to set ``i``."""
        own, held = np.sort(self.tokens[self.ends[i]:self.ends[i + 1]]), gathered(self.tokens, self.ends[others], self.n[others])
        same = own[np.minimum(np.searchsorted(own, held), len(own) - 1)] == held
        both = summed(same, np.concatenate([[0], np.cumsum(self.n[others])]))
        return 100 * both >= self.percent * (self.n[i] + self.n[others] - both)


def verified_links(rows: np.ndarray, known: np.ndarray, tokens: np.ndarray, n: np.ndarray, percent: int) -> np.ndarray:
    """Links that join all similar sets of a group; those with one ``known`` label count as joined."""
    order = np.argsort(n, kind="stable")
    starts = np.cumsum(n) - n
    index = Index(gathered(tokens, starts[order], n[order]), n[order], percent)
    rows, label = rows[order], np.unique(known[order], return_inverse=True)[1]
    links = []
    for i in range(len(n)):
        left = index.candidates(i)
        left = left[100 * index.n[left] >= percent * n[order[i]]]
        for stop in (FIRST_TRIED, len(left)):
            left = left[label[left] != label[i]]
            tried, left = left[-stop:] if stop else left[:0], left[:-stop] if stop else left
            for j in tried[index.linked(i, tried)] if len(tried) else ():
                if label[j] != label[i]:
                    links.append((rows[i], rows[j]))
                    label[label == label[i]] = label[j]
    return np.array(links, np.int64).reshape(-1, 2).T


def similar_sets(sets: DataFrame, percent: int) -> DataFrame:
    """The group of each linked set: columns row and label, the smallest row in the group.

    Small blocks share a task. A large block is cut into parts; first each part is searched, then each pair
    of parts, where sets already joined are not compared again.
    """
    blocks = materialize(candidate_blocks(sets, percent), "blocks")
    held = sets.select("row", "tokens").join(blocks, "row")
    size = held.groupBy("block").agg(F.sum(F.size("tokens")).alias("size"))
    parts = materialize(size.select("block", "size", F.ceil(F.col("size") / GROUP_TOKENS).alias("parts")), "block_sizes")
    total, largest = parts.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("parts"), F.lit(1))).first()
    groups = max(shuffle_partitions(sets.sparkSession), math.ceil(total / GROUP_TOKENS))
    placed = held.join(parts, "block").withColumn("part", F.pmod(F.xxhash64("row"), F.col("parts"))).withColumn("known", F.col("row"))

    def verify(group: pa.Table) -> pa.Table:
        lists = group["tokens"].combine_chunks()
        a, b = verified_links(group["row"].to_numpy(), group["known"].to_numpy(), lists.flatten().to_numpy().view(np.uint64),
                              lists.value_lengths().to_numpy().astype(np.int64), percent)
        return pa.table({"a": a, "b": b})

    columns = ["row", "known", "tokens"]
    alone = F.when(F.col("parts") == 1, F.pmod(F.xxhash64("block"), F.lit(groups)))
    first = placed.select(F.coalesce(alone, F.xxhash64("block", "part")).alias("home"), *columns)
    links = materialize(first.groupBy("home").applyInArrow(verify, "a long, b long"), "links")
    labels = smallest_labels(links)
    if largest > 1:
        known = (placed.where("parts > 1").drop("known").join(labels.select(F.col("code").alias("row"), F.col("label").alias("known")), "row", "left")
                 .withColumn("known", F.coalesce("known", "row"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).where("other <> part"))
        pairs = known.select(F.xxhash64("block", F.least("part", "other"), F.greatest("part", "other")).alias("home"), *columns)
        links = materialize(links.union(pairs.groupBy("home").applyInArrow(verify, "a long, b long")), "links")
        labels = smallest_labels(links)
    return labels.select(F.col("code").alias("row"), "label")


def similar_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Join documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns the id, n_shingles (distinct runs of ``shingle_words`` words, A-Z as a-z; all words as one run if there are fewer)
    and component_id, the smallest id reachable by links. Equal sets are compared once, whatever their number.

    Null texts and texts without words have no shingles and are linked with nothing: their component_id is their own id.
    Repeated rows are linked copies. Null ids are passed over when the smallest is chosen. Other columns are left out.
    """
    texts = docs.select(docs[id_column].alias("id"), F.xxhash64(docs[text_column]).alias("mark"), docs[text_column].alias("text"))
    signed = materialize(signed_texts(texts, shingle_words, percent), "signed_texts")
    classes = materialize(signed.where("near").groupBy("set").agg(F.min(F.struct(F.col("id").isNull().alias("none"), "id", "mark")).alias("first")), "classes")
    chosen = classes.select("set", F.col("first.id").alias("first_id"), F.col("first.mark").alias("first_mark"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(column_of(batch, "text")):
                tokens, n = token_sets(part, shingle_words)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(n)]), pa.int32()), pa.array(tokens.view(np.int64)))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), lists], names=["set", "tokens"])
                start += len(part)

    same = (F.col("mark") == F.col("first_mark")) & F.col("id").eqNullSafe(F.col("first_id"))
    sets = (texts.join(chosen, same).select("set", "text").mapInArrow(cut, "set binary, tokens array<long>")
            .select(F.monotonically_increasing_id().alias("row"), "set", "tokens"))
    sets = materialize(sets, "token_sets")
    labels = similar_sets(sets, percent)
    members = sets.select("row", "set").join(labels, "row", "left").select("set", F.coalesce("label", "row").alias("label"))
    members = materialize(members.join(classes.select("set", F.col("first.id").alias("id")), "set"), "members")
    smallest = members.groupBy("label").agg(F.min("id").alias("component_id"))
    groups = materialize(members.join(smallest, "label").select("set", "component_id").distinct(), "groups")
    linked = signed.withColumn("set", F.when(F.col("near"), F.col("set"))).join(groups, "set", "left")
    return linked.select(F.col("id").alias(id_column), F.col("n").alias("n_shingles"),
                         F.when(F.col("near"), F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
