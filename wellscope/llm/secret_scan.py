"""Secrets in texts: fixed patterns, and literals assigned to names that sound secret."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from wellscope.llm.words import bytes_of, byte_slices, column_of, offsets_of

KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_IS_HEX = np.isin(np.arange(256), list(b"0123456789abcdef"))

# How much the words of a name tell about its value: secrets, and what merely goes with one.
SECRET_WORDS = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 2, "apikey": 3, "accesskey": 3, "privatekey": 3,
    "credential": 3, "auth": 2, "authorization": 3,
}
OTHER_WORDS = {"file": -3, "filename": -3, "path": -3, "url": -3, "name": -3, "length": -3, "count": -3, "type": -3, "hint": -3, "author": -3}
_SECRET_PARTS = sorted({"key" if x.endswith("key") else x for x in SECRET_WORDS})
_PLACEHOLDER = re.compile(r"example|change_?me|your[_-]|placeholder|dummy|x{4}|\*{3}|<|\$\{|%\(", re.I)
LEAST_SCORE = 4

_TOKEN = re.compile(r'''"(?P<double>(?:[^"\\\n]|\\.)*)"|'(?P<single>(?:[^'\\\n]|\\.)*)'|(?P<name>[A-Za-z_][\w.-]*)(?![^\s"';,{}()\[\]:=+#])'''
                    r'''|(?P<assign>:=|=>|=(?!=)|:(?!:))|(?P<plus>\+)(?=[\s"'])|(?P<stop>[\n;,{}()\[\]#])|(?P<bare>[^\s"';,{}()\[\]:=#]+)''')


def name_score(name: str) -> int:
    """How secret the value of a name should be.

    A secret word may follow others without a gap (dbpassword) or be parted in
    two (api_key); what speaks against a secret must be a word of its own.
    """
    found = [re.sub(r"(?<!s)s$", "", x) for x in re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1_\2", name).lower())]
    joined = (*found, *(a + b for a, b in pairwise(found)))
    return (sum(score for word, score in SECRET_WORDS.items() if any(x.endswith(word) for x in joined))
            + sum(score for word, score in OTHER_WORDS.items() if word in found))


def literal_score(literal: str) -> int:
    """How much a literal looks like a made secret and not like a word or a placeholder."""
    if len(literal) < 8 or re.search(r"\s", literal) or _PLACEHOLDER.search(literal):
        return -9
    kinds = sum(bool(re.search(x, literal)) for x in (r"[a-z]", r"[A-Z]", r"\d", r"[^\w]"))
    return (kinds >= 2) + (kinds >= 3) + (len(literal) >= 16)


def whole_name(text: str, tokens: list[tuple[str, int, int]], i: int) -> tuple[tuple[str, ...], int]:
    """The parts of the name at token ``i``, subscripts included, and the place of the token after it."""
    kind, start, end = tokens[i]
    parts, i = [text[start:end]], i + 1
    while kind == "name" and i + 2 < len(tokens) and tokens[i + 1][0] in ("name", "double", "single", "bare"):
        if (tokens[i][0], tokens[i + 2][0]) != ("stop", "stop") or text[tokens[i][1]] + text[tokens[i + 2][1]] != "[]":
            break
        parts.append(text[slice(*tokens[i + 1][1:])])
        close, i = tokens[i + 2][2], i + 3
        if i < len(tokens) and tokens[i][:2] == ("bare", close) and text[close] == ".":
            parts.append(text[close + 1:tokens[i][2]])
            i += 1
    return tuple(parts), i


def type_before_value(text: str, tokens: list[tuple[str, int, int]], i: int) -> tuple[int, int] | None:
    """If a type and = follow from token ``i`` on: the places of the type's last name and of the =."""
    depth, last, expected = 0, i, True
    for at in range(i, len(tokens)):
        kind, start, end = tokens[at]
        mark = text[start] if kind == "stop" else ""
        if kind == "assign":
            return (last, at) if not depth and not expected and text[start:end] == "=" else None
        if mark == "[" and not expected or mark == "]" and depth:
            depth += 1 if mark == "[" else -1
        elif depth and mark in ("", ","):
            continue
        elif text[start:end] == "|":
            expected = True
        elif kind in ("name", "bare") and expected:
            last, expected = at, False
        else:
            return None
    return None


def assigned_literals(text: str) -> list[tuple[int, int]]:
    """Spans of literals that reach a name that sounds secret.

    Reads source and configuration syntax as pairs of a name and a value: a
    literal, literals joined by +, or a name that had a value before, whose
    literals are then passed on. A name may have subscripts and a type.
    """
    values: dict[tuple[str, ...], int] = {}
    # Each value is a list of spans and of earlier values (by number), with the highest score of a name that it has reached.
    made: list[list[tuple[int, int] | int]] = []
    reached: list[int] = []
    tokens = [(m.lastgroup, *m.span(m.lastgroup)) for m in _TOKEN.finditer(text)]
    found, i = set(), 0
    while i + 2 < len(tokens):
        if tokens[i][0] not in ("name", "double", "single"):
            i += 1
            continue
        name, after = whole_name(text, tokens, i)
        if after >= len(tokens) or tokens[after][0] != "assign":
            i += 1
            continue
        names, i = [name], after + 1
        typed = type_before_value(text, tokens, i) if text[slice(*tokens[after][1:])] == ":" else None
        if typed:  # what looks like a type may be the name itself, after a label
            names.append(whole_name(text, tokens, typed[0])[0])
            i = typed[1] + 1
        value: list[tuple[int, int] | int] = []
        while i < len(tokens) and tokens[i][0] in ("name", "double", "single", "bare"):
            kind, start, end = tokens[i]
            name, after = whole_name(text, tokens, i)
            if after < len(tokens) and tokens[after][0] == "assign" and kind != "bare":
                break  # the next pair
            if kind == "name" and name in values:
                value.append(values[name])
            elif len(name) == 1:
                value.append((start, end))
            i = after
            if i >= len(tokens) or tokens[i][0] != "plus":
                break
            i += 1
        made.append(value)
        reached.append(0)
        values.update(dict.fromkeys(names, len(made) - 1))
        score = max(name_score(x) for parts in names for x in (".".join(parts), parts[-1]))
        waiting = [len(made) - 1]
        while waiting:
            at = waiting.pop()
            if reached[at] < score:
                reached[at] = score
                waiting += [x for x in made[at] if isinstance(x, int)]
                found.update(x for x in made[at] if not isinstance(x, int) and score + literal_score(text[x[0]:x[1]]) >= LEAST_SCORE)
    return sorted(found)


def secret_spans(text: str, may_hold_hex: bool = True) -> list[tuple[int, int, int]]:
    """All spans as (start, place of the kind in KINDS, end), sorted; code points, end exclusive."""
    lowered, spans = text.lower().replace("_", "").replace("-", ""), []
    named = any(x in lowered for x in _SECRET_PARTS)
    if named:
        spans += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        spans += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    if may_hold_hex:
        spans += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if named and ("=" in text or ":" in text):
        spans.sort()
        starts = np.array([x[0] for x in spans])
        reach = np.maximum.accumulate([x[2] for x in spans]) if spans else starts
        for start, end in assigned_literals(text):
            at = np.searchsorted(starts, start, "right") - 1
            if at < 0 or reach[at] <= start:
                spans.append((start, 3, end))
    return sorted(spans)


def listed(spans: list[tuple[int, int, int]]) -> str:
    """Spans as kind:start:end, joined by commas."""
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Find secrets in every text.

    Returns the id, how many spans each fixed pattern gave (n_assign, n_access,
    n_hex), a digest of those spans, and ``spans``: these and the ``literal``
    spans that reading assignments adds outside them.

    Null and empty texts have no spans. Repeated rows and null ids are treated
    row by row; other columns are left out.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for part in byte_slices(column_of(batch, "_text")):
                gaps = np.flatnonzero(~np.concatenate([[False], _IS_HEX[bytes_of(part)], [False]]))
                long, offsets = np.diff(gaps) > 24, offsets_of(part)
                starts, ends = gaps[:-1][long], gaps[1:][long] - 1
                has_hex = np.searchsorted(starts, offsets[1:]) > np.searchsorted(ends, offsets[:-1], "right")
                for text, may in zip(part.to_pylist(), has_hex.tolist(), strict=True):
                    spans = secret_spans(text, may)
                    base = [x for x in spans if x[1] < 3]
                    rows.append((*(sum(x[1] == k for x in base) for k in range(3)), hashlib.sha256(listed(base).encode()).hexdigest(), listed(spans)))
            columns = list(zip(*rows, strict=True)) or [()] * 5
            kinds = [pa.int64()] * 3 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                             names=[id_column, "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(docs[id_column], docs[text_column].alias("_text")).mapInArrow(
        scan, f"{id_column} {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")
