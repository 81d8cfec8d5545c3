"""Quality rules from word statistics and from lines that many documents of a host share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wellscope.llm.words import Words, byte_slices, bytes_of, column_of, mixed, rolled, summed
from wellscope.session import materialize

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# Places of a text's sketch, and the share of them in which near copies agree at least.
SKETCH_PLACES = 512
NEAR_COPY = 0.8
# Sketches that a task holds at a time.
HELD_SKETCHES = 100_000

_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_WORD_CHAR = np.array([(b & 0xC0) != 0x80 and b not in b"\t\n\v\f\r " for b in range(256)])


def window_hashes(words: Words, row: np.ndarray, size: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """The first word of each window of ``size`` words inside one text, and the windows' hashes."""
    first = np.arange(max(0, len(words) - size + 1))
    first = first[row[first] == row[first + size - 1]]
    return first, rolled(words.hashes, first, first + size)


def repeat_words(first: np.ndarray, windows: np.ndarray, row: np.ndarray, size: int = 3) -> np.ndarray:
    """Whether each word lies in a window of words that its text holds twice or more."""
    _, back, count = np.unique(windows ^ mixed(row[first].astype(np.uint64) + np.uint64(1)), return_inverse=True, return_counts=True)
    marked = np.zeros(len(row), bool)
    for i in range(size):
        marked[first[count[back] > 1] + i] = True
    return marked


def sketches(words: Words, first: np.ndarray, windows: np.ndarray, row: np.ndarray, size: int = 3) -> pa.Array:
    """For each text a byte for each of SKETCH_PLACES parts of its windows: 0 if it has none there, else drawn from the least.

    The share of equal bytes estimates the share of windows that two texts
    have in common. A text shorter than a window counts as one.
    """
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < size))
    values = np.concatenate([windows, rolled(words.hashes, words.first[short], words.first[short + 1])])
    n_texts, none = len(words.counts()), np.uint32(2**32 - 1)
    least = np.full(n_texts * SKETCH_PLACES, none)
    at = np.concatenate([row[first], short]) * SKETCH_PLACES + (values % np.uint64(SKETCH_PLACES)).astype(np.int64)
    np.minimum.at(least, at, (values >> np.uint64(32)).astype(np.uint32))
    data = np.where(least == none, 0, least % 255 + 1).astype(np.uint8)
    ends = np.arange(n_texts + 1, dtype=np.int32) * np.int32(SKETCH_PLACES)
    return pa.Array.from_buffers(pa.binary(), n_texts, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def measured(texts: pa.Array) -> dict[str, np.ndarray | list]:
    """Measures of each text, its distinct normalised lines with the words they hold, and which of these each of its lines is (-1: blank)."""
    words = Words(texts)
    rows = np.repeat(np.arange(len(texts)), words.counts())
    breaks = np.flatnonzero(bytes_of(texts) == 10)
    inner = np.sort(np.concatenate([breaks + 1, words.offsets[1:-1]]))
    starts, ends = np.append(0, inner), np.append(inner, len(words.data))
    line_row = np.clip(np.searchsorted(words.offsets, starts, "right") - 1, 0, len(texts) - 1)
    first = np.searchsorted(words.starts, np.append(starts, len(words.data)))
    full = np.diff(first) > 0
    starts, ends, line_row, first, last = starts[full], ends[full], line_row[full], first[:-1][full], first[1:][full]
    closed = words.data[ends - 1] == 10
    salt = mixed(line_row.astype(np.uint64) + np.uint64(1))
    _, earliest = np.unique(words.hashes_of(starts, ends - closed) ^ salt, return_index=True)
    repeated = np.ones(len(starts), bool)
    repeated[earliest] = False
    lines = rolled(words.hashes_of(words.starts, words.ends, any_case=True), first, last)
    _, at, back = np.unique(lines ^ salt, return_index=True, return_inverse=True)
    held = np.bincount(back, last - first, len(at)).astype(np.int64)
    order = np.argsort(at)
    windows = window_hashes(words, rows)
    at, held = at[order], held[order]
    line_ends = np.searchsorted(line_row[at], np.arange(len(texts) + 1)).astype(np.int32)
    number = np.empty(len(at), np.int32)
    number[order] = np.arange(len(at))
    breaks_before = np.searchsorted(breaks, words.offsets)
    which = np.full(len(breaks) + len(texts), -1, np.int32)
    which[np.searchsorted(breaks, starts) + line_row] = number[back] - line_ends[line_row]
    return {
        "n_words": words.counts(),
        "word_chars": summed(_WORD_CHAR[words.data], words.offsets),
        "n_symbols": summed(_SYMBOL[words.data], words.offsets),
        "n_dup_lines": np.bincount(line_row[repeated], minlength=len(texts)),
        "n_repeat_words": summed(repeat_words(*windows, rows), words.first),
        "sketch": sketches(words, *windows, rows),
        "lines": pa.ListArray.from_arrays(line_ends, lines[at].view(np.int64)),
        "held": pa.ListArray.from_arrays(line_ends, held),
        "which": pa.ListArray.from_arrays((breaks_before + np.arange(len(texts) + 1)).astype(np.int32), which),
    }


def measure(docs: DataFrame, id_column: str, host_column: str, text_column: str) -> DataFrame:
    """One row for each text: a number of its own, its id, host and hash, its measures and its lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            start = 0
            for part in byte_slices(column_of(batch, "_text")):
                found = measured(part)
                ids = [batch.column(i).slice(start, len(part)) for i in (0, 1, 2)]
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(row, row + len(part))), *ids, *(pa.array(x) if isinstance(x, np.ndarray) else x for x in found.values())],
                                                 names=["row", id_column, "host", "text_hash", *found])
                start, row = start + len(part), row + len(part)

    kind, host = (docs.schema[x].dataType.simpleString() for x in (id_column, host_column))
    return docs.select(docs[id_column], docs[host_column].alias("host"), F.xxhash64(docs[text_column], docs[host_column]), docs[text_column].alias("_text")).mapInArrow(
        run, f"row long, {id_column} {kind}, host {host}, text_hash long, {', '.join(f'{x} long' for x in MEASURES)}, "
        "sketch binary, lines array<long>, held array<long>, which array<int>")


def different_texts(texts: DataFrame, max_documents: int) -> DataFrame:
    """For each line of a host, sketches of texts that hold it and are no near copies of each other, as each task finds them.

    ``texts`` has columns host, sketch and lines. A line with more than
    ``max_documents`` such texts is settled: it gives one row without a sketch.
    Rows of one line must follow each other if its result is to be final.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[tuple, np.ndarray | None] = {}
        n_held = 0

        def rows() -> pa.RecordBatch:
            out = [(*key, None if x is None else x.tobytes()) for key, kept in found.items() for x in ([None] if kept is None else kept)]
            return pa.RecordBatch.from_pylist([dict(zip(schema.names, x, strict=True)) for x in out], schema)

        for batch in batches:
            schema = pa.schema([("host", batch.schema.field("host").type), ("line", pa.int64()), ("sketch", pa.binary())])
            for host, sketch, lines in zip(*(batch.column(x).to_pylist() for x in ("host", "sketch", "lines")), strict=True):
                new = None if sketch is None else np.frombuffer(sketch, np.uint8)[None]
                for line in lines:
                    key = host, line
                    kept = found.get(key, new)
                    if new is None or kept is None:
                        found[key] = None
                    elif kept is new:
                        found[key], n_held = new, n_held + 1
                    elif not (((kept == new) & (new > 0)).sum(1) >= NEAR_COPY * ((kept | new) > 0).sum(1)).any():
                        found[key], n_held = np.concatenate([kept, new]) if len(kept) < max_documents else None, n_held + 1
                    if n_held >= HELD_SKETCHES:
                        last = found.pop(key)
                        yield rows()
                        found, n_held = {key: last}, 0
        if found:
            yield rows()

    host = texts.schema["host"].dataType.simpleString()
    return texts.select("host", "sketch", "lines").mapInArrow(run, f"host {host}, line long, sketch binary")


def frequent_lines(texts: DataFrame, max_documents: int) -> DataFrame:
    """Lines that more than ``max_documents`` texts of a host hold, where near copies count as one text."""
    found = different_texts(texts, max_documents).repartition("host", "line").sortWithinPartitions("host", "line")
    return (different_texts(found.select("host", "sketch", F.array("line").alias("lines")), max_documents)
            .where("sketch is null").select("host", "line"))


def judge(docs: DataFrame, id_column: str = "doc_id", host_column: str = "source", text_column: str = "text",
          min_words: int = 50, max_repeat_percent: int = 50, max_documents: int = 20, max_lost_percent: int = 50) -> DataFrame:
    """Measure every text, take away lines that many documents share, and decide whether to keep it.

    ``base_failed``: fewer than ``min_words`` words, or too many words in
    repeated three-word windows. Beyond that, lines (in any letter case and
    spacing) that more than ``max_documents`` documents of a host share are
    taken away, where near copies count as one document; a text that loses at
    least ``max_lost_percent`` of its words (``n_frequent_words``) is not kept.
    ``text`` is what is left of a kept text, and null for others.

    Null and empty texts have no words and fail. A null host is a host of its
    own. Repeated rows are judged one by one and alike. Other columns are left out.
    """
    texts = materialize(measure(docs, id_column, host_column, text_column), "measures")
    lines = (texts.select("row", "host", F.posexplode(F.arrays_zip("lines", "held")).alias("place", "x"))
             .select("row", "host", "place", F.col("x.lines").alias("line"), F.col("x.held").alias("held")))

    def among(lines: DataFrame, chosen: DataFrame) -> DataFrame:
        chosen = chosen.select(F.col("host").alias("h"), F.col("line").alias("l"))
        return lines.join(chosen, (F.col("line") == F.col("l")) & F.col("host").eqNullSafe(F.col("h"))).drop("h", "l")

    often = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > max_documents)
    shared = materialize(among(lines, materialize(often, "common_lines")), "shared_lines")
    holders = (shared.groupBy("row").agg(F.first("host").alias("host"), F.collect_list("line").alias("lines"))
               .join(texts.select("row", "sketch"), "row"))
    lost = (among(shared, materialize(frequent_lines(holders, max_documents), "frequent_lines"))
            .groupBy("row").agg(F.sum("held").alias("lost"), F.collect_list("place").alias("gone")))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    lost_words = F.coalesce("lost", F.lit(0))
    kept = ~failed & (100 * lost_words < max_lost_percent * F.col("n_words"))
    stays = F.transform("which", lambda line: ~F.array_contains("gone", line))
    judged = (texts.select("row", id_column, "text_hash", "which", *MEASURES).join(materialize(lost, "lost_lines"), "row", "left")
              .select(F.col(id_column).alias("judged_id"), "text_hash", *MEASURES, failed.alias("base_failed"), kept.alias("kept"),
                      lost_words.alias("n_frequent_words"), F.when(kept & F.col("gone").isNotNull(), stays).alias("stays")).dropDuplicates(["judged_id", "text_hash"]))
    left = F.array_join(F.filter(F.split("text", "\n", -1), lambda line, i: F.get("stays", i)), "\n")
    return (docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"), F.xxhash64(docs[text_column], docs[host_column]).alias("hash"))
            .join(judged, (F.col("hash") == F.col("text_hash")) & F.col("id").eqNullSafe(F.col("judged_id")))
            .select(F.col("id").alias(id_column), *MEASURES, "base_failed", "kept", "n_frequent_words",
                    F.when(F.col("kept"), F.when(F.col("stays").isNull(), F.col("text")).otherwise(left)).alias("text")))
