from __future__ import annotations

import os

from wellscope.llm.token_counts import count_tokens


def test_counts_equal_the_tokenizer_on_whole_texts(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        content = file.read()
    texts = ["", None, " \t\n", "It's  The END.", "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|>", "é é\ńx  日本語。\x00\x1c",
             "x" * 5000, "one two\x0bthree\x0c" * 90_000, "It's  The END.", "  a　b \r\n"]
    rows = [(i, x, 7) for i, x in enumerate(texts)] + [(None, "a b", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    found = {(r.doc_id): r for r in count_tokens(docs, content).collect()}
    tokenizer = Tokenizer.from_file(path)
    for i, text, _ in rows:
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_bytes, found[i].n_tokens, found[i].over_limit) == (len((text or "").encode()), n, n > 2048)
    assert count_tokens(docs.limit(0), content).collect() == []
