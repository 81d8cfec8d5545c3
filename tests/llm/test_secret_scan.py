"""All credentials in these texts are made up for the tests."""

from __future__ import annotations

import hashlib
import re

from wellscope.llm.secret_scan import find_secrets

BASE = (("assign", re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")),
        ("access", re.compile(r"AKIA[A-Z0-9]+")), ("hex", re.compile(r"[0-9a-f]+")))


def plain_spans(text: str) -> list[str]:
    found = []
    for order, (kind, pattern) in enumerate(BASE):
        for m in pattern.finditer(text):
            if len(m[2]) >= 6 if order == 0 else len(m[0]) >= (20 if order == 1 else 24):
                found.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
    return [x[2] for x in sorted(found)]


def spans_of(spark, texts):
    rows = [(i, x, "a") for i, x in enumerate(texts)]
    return [r for r in sorted(find_secrets(spark.createDataFrame(rows, "doc_id long, text string, spans string").coalesce(1)).collect())]


def test_fixed_patterns_equal_a_plain_search(spark):
    hexes = "0123456789abcdef" * 2
    texts = [None, "", "password=abc", "été Password : 'hunter22' token=\"zzzzzz\"", "AKIA" + "A1" * 8, "AKIA" + "A" * 15, hexes, "x" + hexes[:24], hexes[:23],
             hexes[:12], hexes[12:], "ſecret=abcdef toKen=abcdef", "api_key=secret=abcdefg apikey: ABCDEF-9", "a " * 60_000 + "SECRET=" + hexes, f"token={hexes}"]
    for row, text in zip(spans_of(spark, texts), texts, strict=True):
        base = plain_spans(text or "")
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(x.startswith(k) for x in base) for k in ("assign", "access", "hex"))
        assert row.base_sha256 == hashlib.sha256(",".join(base).encode()).hexdigest()
        assert [x for x in row.spans.split(",") if x and not x.startswith("literal")] == base
    assert find_secrets(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_literals_follow_names_and_constants(spark):
    texts = ['KEY = "q9Zt-44kLmP0x"\nclient.private_key = KEY\n', '{"credential": "Zx81-kkPq-7731"}', 'db_pwd := "aB3" + "9xQ2-LLpo7Z"',
             'password_file = "/etc/app/Passwords1"', 'private_key = "your-key-goes-here-1A"', 'title = "q9Zt-44kLmP0x"', "The secret of the old house: nobody knew.",
             "passphrase: Tr0ub4dor&3xyz # note", "the token was lost; she said: nothing = everything"]
    found = [[r.spans and [t[int(a):int(b)] for a, b in re.findall(r"literal:(\d+):(\d+)", r.spans)]] for r, t in zip(spans_of(spark, texts), texts, strict=True)]
    assert [x[0] or [] for x in found] == [["q9Zt-44kLmP0x"], ["Zx81-kkPq-7731"], ["9xQ2-LLpo7Z"], [], [], [], [], ["Tr0ub4dor&3xyz"], []]


def test_literals_follow_subscripts_types_and_long_constants(spark):
    pieces = [f"q9Zt-44kLmP{i:04}" for i in range(100)]
    texts = ['accessKey = "Zx81-kkPq-7731"', 'privateKey: "Zx81-kkPq-7731"', 'config["db_pwd"] = "Zx81-kkPq-7731"', "files['db']['pwd'] = 'Zx81-kkPq-7731'",
             'db_pwd: str = "Zx81-kkPq-7731"', 'db_pwd: Optional[dict[str, str]] | None = "Zx81-kkPq-7731"', 'note: db_pwd = "Zx81-kkPq-7731"',
             'c["k"] = "Zx81-kkPq-7731"\nauth_pwd = c["k"]', 'db_pwd = settings["Zx81-kkPq-7731"]', 'title: str = "Zx81-kkPq-7731"  # pwd']
    texts.append("KEY = " + " + ".join(f'"{x}"' for x in pieces) + "\ndb_pwd = KEY\n")
    doubled = 'k0 = "Zx81-kkPq-7731"\n' + "".join(f"k{i + 1} = k{i} + k{i}\n" for i in range(200)) + "db_pwd = k200\n"
    found = [[t[int(a):int(b)] for a, b in re.findall(r"literal:(\d+):(\d+)", r.spans)] for r, t in zip(spans_of(spark, [*texts, doubled]), [*texts, doubled], strict=True)]
    assert found == [["Zx81-kkPq-7731"]] * 8 + [[], [], pieces, ["Zx81-kkPq-7731"]]


def test_names_are_judged_by_whole_words(spark):
    secret = ["account_private_key", "profile_pwd", "hostname_passphrase", "Authorization", "dbpassword", "awsAccessKey2", "CREDENTIALS", "config['private']['key']"]
    other = ["tokenizer", "password_file", "token_count", "author", "monkey", "secretFilename", "keyboard", "access"]
    rows = spans_of(spark, [f'{x} = "Zx81-kkPq-7731"' for x in secret + other])
    assert ["literal" in r.spans or "assign" in r.spans for r in rows] == [True] * len(secret) + [False] * len(other)
