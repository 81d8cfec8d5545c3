from __future__ import annotations

import os
import random
import zlib

import numpy as np

from wellscope.llm.token_files import Shard, WordIds, compress, packed, read_documents, write_tokens


def test_grammar_round_trip_whole_and_in_part():
    rng = random.Random(3)
    for size, kinds in ((1, 3), (50, 1), (3000, 2), (3000, 40), (20_000, 300)):
        texts = [[rng.randrange(kinds) for _ in range(rng.randrange(1, 1 + size))] for _ in range(5)] + [[7], [1] * 200]
        ids, ends = np.array(sum(texts, []), np.uint32), np.cumsum([len(x) for x in texts])
        row = packed(ids, ends, 300)
        shard = Shard(row["base"], row["symbols"], row["rules"], row["lengths"])
        assert shard.all_ids().tolist() == ids.tolist()
        for text, start, end in zip(texts, [0, *row["symbol_ends"]], row["symbol_ends"], strict=False):
            assert shard.ids(start, end).tolist() == text
            first, n = rng.randrange(len(text) + 2), rng.randrange(50)
            assert shard.ids(start, end, first, n).tolist() == text[first:first + n]
    for base in (300, 50_257, 65_536, 128_000):
        ids = np.tile(np.arange(base - 8, base, dtype=np.uint32), 500)
        symbols, rules, _ = compress(ids, np.array([4000]), base)
        assert len(symbols) < 600 and len(rules) >= 7
        row = packed(ids, np.array([4000]), base)
        assert (Shard(base, row["symbols"], row["rules"], row["lengths"]).all_ids() == ids).all()


def test_files_hold_the_tokenizer_ids_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    rng = random.Random(9)
    texts = [None, "", " ", "a", "It's  the\n\n end. \t", "x<|endoftext|>  y <|endoftext|>", "a\xa0  b　  c \x85\n d\x1c  e  ", "ñé  日本 語 한", "z" * 3000,
             "word  two\n" * 120_000, "\xa0", "  "]
    texts += ["".join(rng.choice("ab é\xa0  \n\t'1.") for _ in range(rng.randrange(80))) for _ in range(300)]
    rows = [(i * 7 % 1000, x, 3) for i, x in enumerate(texts)] + [(None, "last", 3)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, shard int").repartition(3)
    write_tokens(frame, str(tmp_path / "ids"), content, end_id=2)
    shards = spark.read.parquet(str(tmp_path / "ids"))
    found = {r.doc_id: tuple(r)[1:] for r in read_documents(shards).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    assert len(found) == len(rows)
    for i, text, _ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert found[i] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())), text
        start += len(ids)
    write_tokens(frame.limit(0), str(tmp_path / "none"), content, end_id=2)
    assert read_documents(spark.read.parquet(str(tmp_path / "none"))).count() == 0


def test_pieces_are_encoded_as_one_text_with_the_ids_they_have_alone():
    from tokenizers import AddedToken, Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    greedy = Tokenizer.from_file(path)
    greedy.add_special_tokens([AddedToken("<x><", special=True, normalized=False), AddedToken("<|endoftext|>", special=True, lstrip=True, normalized=False)])
    few = ["one", " two", "\n\n three", ",", "12", " ", "<|endof", "text", "<x>"]
    for tokenizer, parting in ((plain, (50256, "<|endoftext|>")), (greedy, None)):
        words = WordIds(tokenizer.to_str())
        assert words.parting == parting
        for spans in (few, few[:1], [*few, " a<|endoftext|>b"]):
            ids, lengths = words.encoded(spans)
            alone = [tokenizer.encode(x, add_special_tokens=False).ids for x in spans]
            assert ids.tolist() == sum(alone, []) and lengths.tolist() == [len(x) for x in alone]


def test_workers_keep_their_ids_from_task_to_task(spark, tmp_path, monkeypatch):
    """A tokenizer is read once in a worker, however many tasks and jobs the worker runs."""
    import pickle

    from pyspark import cloudpickle

    from wellscope.llm import token_files

    sent = []
    monkeypatch.setattr(type(spark.range(0)), "mapInArrow", lambda frame, function, schema: sent.append(cloudpickle.dumps(function)) or frame.select("_id"))
    frame = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    write_tokens(frame, str(tmp_path / "ids"), "{}", end_id=2)
    function = pickle.loads(sent[0])
    assert function.__globals__.get("worker_ids") is token_files.worker_ids and "_workers" not in function.__globals__
