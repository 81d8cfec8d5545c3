"""All chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from wellscope.llm import chat
from wellscope.llm.chat import format_chats


def least_cost(roles: list[str | None]) -> int:
    """Try every labelling."""
    best = None
    for labels in itertools.product((1, 2, 3), repeat=len(roles)):
        cost, last = 0, chat.START
        for role, label in zip(roles, labels, strict=True):
            own = chat.ROLES.index(role) + 1 if role in chat.ROLES else 0
            cost += 0 if own == label else chat.RELABEL if own else chat.LABEL_UNKNOWN
            if label == last:
                cost += chat.MERGE
            elif (last, label) in chat.MISSING:
                cost += chat.INSERT * len(chat.MISSING[last, label])
            else:
                cost = 10**9
            last = label
        cost += chat.INSERT * len(chat.ENDING[last])
        best = cost if best is None else min(best, cost)
    return best or 0


def test_repairs_are_legal_and_cheapest(spark, monkeypatch):
    monkeypatch.setattr(chat, "PIECE_TURNS", 4)  # so that short conversations come in pieces, too
    rng = random.Random(6)
    chats = [[rng.choice([*chat.ROLES, "tool", None]) for _ in range(rng.randrange(1, 8))] for _ in range(80)]
    rows = [(i, k, role, f"t{k}", 0) for i, roles in enumerate(chats) for k, role in enumerate(roles)]
    rng.shuffle(rows)
    found = format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, label int")).collect()
    assert {r.piece for r in found} == {0, 1}
    for i, roles in enumerate(chats):
        parts = sorted((r for r in found if r.conv_id == i), key=lambda r: r.piece)
        text = "".join(r.text for r in parts)
        assert re.fullmatch(r"s?(ua)+", "".join(x[0] for x in re.findall(r"<\|(system|user|assistant)\|>\n", text)))
        assert re.findall(r"t\d", text) == [f"t{k}" for k in range(len(roles))]
        assert text.count("<|end|>\n") == text.count("|>\n") / 2
        unknown = sum(x not in chat.ROLES for x in roles)
        merged, changed, inserted = (sum(r[n] for r in parts) for n in ("n_merged", "n_relabelled", "n_inserted"))
        assert chat.MERGE * merged + chat.RELABEL * (changed - unknown) + chat.LABEL_UNKNOWN * unknown + chat.INSERT * inserted == least_cost(roles)


def test_odd_rows(spark):
    rows = [(1, 0, " User ", None), (1, 0, " User ", None), (None, None, None, None), (2, 5, "assistant", "x" * 100_000), (2, None, "user", "first")]
    found = {r.conv_id: r for r in format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found[1].text == "<|user|>\n\n<|end|>\n<|assistant|>\n<|end|>\n" and found[1].n_merged == 1
    assert found[2].text.startswith("<|user|>\nfirst<|end|>\n<|assistant|>\nxxx")
    assert found[None].n_turns == 1
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).collect() == []
