"""Token counts of whole texts under a given tokenizer."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellscope.llm.words import Words, byte_slices, column_of, offsets_of

# Bytes of text handed to the tokenizer at once, and words whose lengths a worker remembers.
BATCH_BYTES = 200_000
REMEMBERED_WORDS = 3_000_000


class WordLengths:
    """Tokens in each distinct word, found once and then remembered."""

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.hashes, self.lengths = np.zeros(0, np.uint64), np.zeros(0, np.int32)

    def encoded_lengths(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Encode words in batches of equal bytes and keep only how many tokens each gives."""
        text, found = data.tobytes(), []
        batch = np.cumsum(ends - starts) // BATCH_BYTES
        for part in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(batch)) + 1):
            words = [text[s:e].decode() for s, e in zip(starts[part].tolist(), ends[part].tolist(), strict=True)]
            found += map(len, self.tokenizer.encode_batch_fast(words, add_special_tokens=False))
        return np.array(found, np.int32)

    def of(self, words: Words) -> np.ndarray:
        """Tokens in each word of a column."""
        distinct, at, back = np.unique(words.hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self.hashes, distinct)
        known = np.zeros(len(distinct), bool)
        inside = place < len(self.hashes)
        known[inside] = self.hashes[place[inside]] == distinct[inside]
        lengths = np.zeros(len(distinct), np.int32)
        lengths[known] = self.lengths[place[known]]
        if not known.all():
            new = at[~known]
            lengths[~known] = self.encoded_lengths(words.data, words.starts[new], words.ends[new])
            if len(self.hashes) > REMEMBERED_WORDS:
                self.hashes, self.lengths, place = self.hashes[:0], self.lengths[:0], np.zeros_like(place)
            self.hashes = np.insert(self.hashes, place[~known], distinct[~known])
            self.lengths = np.insert(self.lengths, place[~known], lengths[~known])
        return lengths[back]


_workers: dict[int, WordLengths] = {}


def count_tokens(docs: DataFrame, tokenizer_json: str, id_column: str = "doc_id", text_column: str = "text",
                 limit: int = 2048) -> DataFrame:
    """Count the tokens of every text; returns the id, n_bytes, n_tokens and over_limit.

    ``tokenizer_json`` is the content of a tokenizer file that drops white space
    and never joins what white space parts. So white space is a safe place to
    cut, however long the text: each distinct word is encoded once per worker,
    in batches of equal bytes, and only lengths come back. Begin and end tokens
    are not added; special strings inside a text count as the tokenizer reads them.

    A null text counts as empty (0 tokens). Repeated rows and null ids are
    counted row by row; other columns are left out.
    """
    schema = f"{id_column} {docs.schema[id_column].dataType.simpleString()}, n_bytes long, n_tokens long, over_limit boolean"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(tokenizer_json)
        lengths = _workers.get(key) or _workers.setdefault(key, WordLengths(tokenizer_json))
        for batch in batches:
            texts, n = column_of(batch, "_text"), [np.zeros(0, np.int64)]
            for part in byte_slices(texts):
                words = Words(part)
                sums = np.concatenate([[0], np.cumsum(lengths.of(words), dtype=np.int64)])
                n.append(sums[words.first[1:]] - sums[words.first[:-1]])
            tokens = np.concatenate(n)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets_of(texts))), pa.array(tokens), pa.array(tokens > limit)],
                names=[id_column, "n_bytes", "n_tokens", "over_limit"])

    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(count, schema)
