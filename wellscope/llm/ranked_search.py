"""Ranked lexical search: the best documents for each query, by vectors in order of length."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellscope.llm.words import Words, byte_slices, column_of, gathered, summed
from wellscope.session import materialize

# Documents sorted by length at a time, documents in a bucket, and pairs (query, term) answered in one pass.
RUN_DOCS = 1 << 16
BUCKET_DOCS = 1 << 12
PASS_TERMS = 1 << 21
# Terms consist of ASCII letters and digits and of everything outside ASCII.
_GAPS = np.array([i < 128 and not chr(i).isalnum() for i in range(256)])


class Queries(NamedTuple):
    """Queries as sparse vectors: term numbers and weights, the heaviest first, and the length of what is left from each term on."""

    ids: pa.Array
    terms: list[np.ndarray]
    weights: list[np.ndarray]
    rest: list[np.ndarray]


def text_terms(rows: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """The distinct pairs of an id and a term's hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(column_of(batch, "_text")):
                words = Words(part, any_case=True, gaps=_GAPS)
                row = np.repeat(np.arange(start, start + len(part)), words.counts())
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), pa.array(words.hashes.view(np.int64))], names=["id", "term"])
                start += len(part)

    kind = rows.schema[id_column].dataType.simpleString()
    return rows.select(rows[id_column], rows[text_column].alias("_text")).mapInArrow(cut, f"id {kind}, term long").distinct()


def term_vectors(docs: DataFrame, id_column: str, text_column: str, vocabulary: np.ndarray) -> DataFrame:
    """Each document's id, number of terms, and those in the sorted ``vocabulary`` with their occurrences."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for part in byte_slices(column_of(batch, "_text")):
                words = Words(part, any_case=True, gaps=_GAPS)
                place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
                known = vocabulary[place] == words.hashes
                text = np.repeat(np.arange(len(part)), words.counts())[known]
                found, n = np.unique(text * len(vocabulary) + place[known], return_counts=True)
                ends = pa.array(np.searchsorted(found, np.arange(len(part) + 1) * len(vocabulary)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(x.astype(np.int32))) for x in (found % len(vocabulary), n)]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(start, len(part)), pa.array(words.counts().astype(np.int64)), *lists],
                                                 names=["id", "n", "terms", "counts"])
                start += len(part)

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(
        count, f"id {kind}, n long, terms array<int>, counts array<int>")


class Run:
    """Impact vectors of some documents, the longest first, searched bucket by bucket."""

    def __init__(self, table: pa.Table, n_docs: int, n_terms: int):
        self.ids = table["id"].combine_chunks()
        size = 10 + 90 * table["n"].to_numpy() * n_docs // n_terms
        lists = table["terms"].combine_chunks()
        per_doc = lists.value_lengths().to_numpy()
        terms, tf = lists.flatten().to_numpy(), table["counts"].combine_chunks().flatten().to_numpy().astype(np.int64)
        impacts = 10**9 * tf // (1000 * tf + 8 * np.repeat(size, per_doc))
        starts = np.cumsum(per_doc) - per_doc
        length = np.sqrt(np.bincount(np.repeat(np.arange(len(per_doc)), per_doc), impacts.astype(float) ** 2, len(per_doc)))
        self.order = np.argsort(-length, kind="stable")[:np.count_nonzero(length)]
        self.length, self.per_doc = length[self.order], per_doc[self.order]
        self.terms, self.impacts = (gathered(x, starts[self.order], self.per_doc) for x in (terms, impacts))
        self.ends = np.concatenate([[0], np.cumsum(self.per_doc)])

    def search(self, queries: Queries, vocabulary_size: int, best: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (query, rows, scores) of all documents that may be among the best of a query.

        ``best`` holds each query's highest scores so far, in ascending order, and is kept up to date. A query leaves a
        bucket out if its length times the bucket's does not reach its lowest score. Else only the
        heaviest terms, without which no document can reach it, give candidates.
        """
        lengths, weight_of = np.array([x[0] for x in queries.rest]), np.zeros(vocabulary_size, np.int64)
        for first in range(0, len(self.order), BUCKET_DOCS):
            last = min(first + BUCKET_DOCS, len(self.order))
            own = slice(self.ends[first], self.ends[last])
            by_term = np.argsort(self.terms[own], kind="stable")
            terms, impacts = self.terms[own][by_term], self.impacts[own][by_term]
            docs = np.repeat(np.arange(last - first), self.per_doc[first:last])[by_term]
            needed = np.maximum(best[:, 0], 1) * (1 - 1e-9)
            for q in np.flatnonzero(lengths * self.length[first] >= needed):
                rest, weights = queries.rest[q], queries.weights[q]
                heavy = np.count_nonzero(rest * self.length[first] >= needed[q])
                start, end = (np.searchsorted(terms, queries.terms[q][:heavy], side) for side in ("left", "right"))
                part = np.bincount(gathered(docs, start, end - start),
                                   gathered(impacts, start, end - start) * np.repeat(weights[:heavy], end - start), last - first)
                bound = part + (rest[heavy] if heavy < len(rest) else 0) * self.length[first:last]
                near = np.flatnonzero((part > 0) & (bound >= needed[q])) + first
                if len(near):
                    weight_of[queries.terms[q]] = weights
                    at, n = self.ends[near], self.per_doc[near]
                    scores = summed(gathered(self.impacts, at, n) * weight_of[gathered(self.terms, at, n)], np.concatenate([[0], np.cumsum(n)]))
                    weight_of[queries.terms[q]] = 0
                    good = scores >= max(best[q, 0], 1)
                    best[q] = np.sort(np.concatenate([best[q], scores[good]]))[-best.shape[1]:]
                    yield q, self.order[near[good]], scores[good]


def search_pass(docs: DataFrame, pairs: pa.Table, id_column: str, text_column: str, item_kind: str, top: int) -> DataFrame:
    """The best documents for the queries in ``pairs``: columns item, id, score; up to ``top`` for a query from each run of documents."""
    terms = pairs["term"].to_numpy().view(np.uint64)
    vocabulary = np.unique(terms)
    vectors = materialize(term_vectors(docs, id_column, text_column, vocabulary), "term_vectors")
    n_docs, n_terms = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(1))).first()
    holding = dict(vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding.get(i, 0) + 1))) for i in range(len(vocabulary))])

    ids = pairs["id"].combine_chunks().dictionary_encode("encode")
    item, place = ids.indices.to_numpy(), np.searchsorted(vocabulary, terms)
    order = np.lexsort((place, -weight[place], item))
    split = np.split(place[order], np.flatnonzero(np.diff(item[order])) + 1)
    weights = [weight[x] for x in split]
    queries = Queries(ids.dictionary, split, weights, [np.sqrt(np.cumsum(w[::-1].astype(float) ** 2))[::-1] for w in weights])

    def searched(table: pa.Table, best: np.ndarray) -> pa.RecordBatch:
        run = Run(table, n_docs, n_terms)
        found = list(run.search(queries, len(weight), best))
        query = np.repeat([q for q, _, _ in found], [len(x) for _, x, _ in found]).astype(np.int64)
        row, score = (np.concatenate([np.zeros(0, np.int64), *(x[i] for x in found)]) for i in (1, 2))
        rank = pc.rank(run.ids.take(pa.array(row)), null_placement="at_end").to_numpy()
        order = np.lexsort((rank, -score, query))
        query, row, score = query[order], row[order], score[order]
        high = (np.arange(len(query)) - np.searchsorted(query, query) < top) & (score >= best[query, 0])
        return pa.RecordBatch.from_arrays([queries.ids.take(pa.array(query[high])), run.ids.take(pa.array(row[high])), pa.array(score[high])],
                                          names=["item", "id", "score"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, waiting, rows = np.zeros((len(split), top), np.int64), [], 0
        for batch in batches:
            waiting.append(batch)
            rows += batch.num_rows
            if rows >= RUN_DOCS:
                yield searched(pa.Table.from_batches(waiting), best)
                waiting, rows = [], 0
        if rows:
            yield searched(pa.Table.from_batches(waiting), best)

    return vectors.mapInArrow(search, f"item {item_kind}, id {docs.schema[id_column].dataType.simpleString()}, score long")


def search_documents(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     item_id_column: str = "item_id", item_text_column: str = "text", top: int = 10) -> DataFrame:
    """The ``top`` documents with the highest scores above 0 for each item: the item's id, rank, the document's id, score.

    A term that few documents hold weighs more, and counts more the more often and the shorter
    the document is; scores are whole numbers. Documents are vectors of these term impacts. Every task sorts its documents by the vectors' length
    and searches the longest first, so that an item's lowest score among the best soon rules out whole buckets, by
    Cauchy-Schwarz, and inside a bucket all documents without the item's rarest terms.

    Items are fetched to the driver in passes of about PASS_TERMS terms, each over all documents, however many items there are.
    Rows with one item id are one item with the terms of all of them; a null id is an item too. Null, empty and term-free texts match nothing. Equal scores
    go by ascending document id, nulls last; repeated documents rank one after the other. Other columns are left out.
    """
    pairs = materialize(text_terms(items, item_id_column, item_text_column), "item_terms")
    passes, item_kind = max(1, math.ceil(pairs.count() / PASS_TERMS)), items.schema[item_id_column].dataType.simpleString()
    found = None
    for i in range(passes):
        part = pairs.where(F.pmod(F.xxhash64("id"), F.lit(passes)) == i).toArrow()
        if part.num_rows:
            best = search_pass(docs, part, id_column, text_column, item_kind, top)
            found = best if found is None else found.union(best)
    if found is None:
        found = docs.limit(0).select(F.lit(None).cast(item_kind).alias("item"), docs[id_column].alias("id"), F.lit(0).cast("long").alias("score"))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(F.col("item").alias(item_id_column), "rank", F.col("id").alias(id_column), "score"))
