"""Repair the turn order of conversations at least cost, then render them."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellscope.session import materialize

ROLES = ("system", "user", "assistant")
START, SYSTEM, USER, ASSISTANT = range(4)
MERGE, INSERT, RELABEL, LABEL_UNKNOWN = 2, 3, 5, 1
FAR = 1 << 40

# Empty turns to insert before a turn of the second role may follow the first; pairs not listed are never legal.
MISSING = {
    (START, SYSTEM): (), (START, USER): (), (START, ASSISTANT): (USER,),
    (SYSTEM, USER): (), (SYSTEM, ASSISTANT): (USER,), (USER, ASSISTANT): (), (ASSISTANT, USER): (),
}
# Empty turns that a conversation needs to end on the assistant.
ENDING = {START: (), SYSTEM: (USER, ASSISTANT), USER: (ASSISTANT,), ASSISTANT: ()}

_STEP = np.full((4, 4), FAR)
for (_last, _next), _gap in MISSING.items():
    _STEP[_last, _next] = INSERT * len(_gap)
_STEP[range(1, 4), range(1, 4)] = MERGE
_LABEL = np.array([[FAR, *((0 if role == label else RELABEL if role else LABEL_UNKNOWN) for label in (1, 2, 3))] for role in range(4)])

# Turns that one task row holds at most; longer conversations are repaired in pieces.
PIECE_TURNS = 1024


def passage_costs(roles: Iterable[int]) -> np.ndarray:
    """Least cost of a run of turns from each role before it to each last role in it."""
    costs = np.where(np.eye(4, dtype=bool), 0, FAR)
    for role in roles:
        costs = np.minimum((costs[:, :, None] + _STEP[None]).min(axis=1) + _LABEL[role], FAR)
    return costs


def best_labels(roles: list[int], before: int, last: int) -> list[int]:
    """The cheapest labels of a run of turns between two known roles; the first role wins ties."""
    costs, chosen = np.where(np.arange(4) == before, 0, FAR), []
    for role in roles:
        ways = costs[:, None] + _STEP
        chosen.append(ways.argmin(axis=0))
        costs = np.minimum(ways.min(axis=0) + _LABEL[role], FAR)
    labels = []
    for came_from in reversed(chosen):
        labels.append(last)
        last = int(came_from[last])
    return labels[::-1]


def best_joints(costs: list[np.ndarray]) -> list[int]:
    """The role at the end of each piece of a conversation on its cheapest way to a legal end."""
    total, chosen = np.where(np.arange(4) == START, 0, FAR), []
    for piece in costs:
        ways = total[:, None] + piece
        chosen.append(ways.argmin(axis=0))
        total = ways.min(axis=0)
    last = int((total + [INSERT * len(ENDING[x]) for x in range(4)]).argmin())
    joints = []
    for came_from in reversed(chosen):
        joints.append(last)
        last = int(came_from[last])
    return joints[::-1]


def rendered(texts: list[str], labels: list[int], before: int, ends: bool) -> tuple[str, int]:
    """The text of a run of repaired turns, and how many empty turns it got."""
    parts, inserted = [], 0
    for text, label in zip(texts, labels, strict=True):
        if label == before:
            parts.append(f"\n{text}")
        else:
            gap = MISSING[before, label]
            parts += ["<|end|>\n"] * (before != START)
            parts += [f"<|{ROLES[x - 1]}|>\n<|end|>\n" for x in gap] + [f"<|{ROLES[label - 1]}|>\n{text}"]
            inserted += len(gap)
        before = label
    if ends and before != START:
        parts += ["<|end|>\n"] + [f"<|{ROLES[x - 1]}|>\n<|end|>\n" for x in ENDING[before]]
        inserted += len(ENDING[before])
    return "".join(parts), inserted


def format_chats(turns: DataFrame, id_column: str = "conv_id", order_column: str = "turn", role_column: str = "role",
                 text_column: str = "text") -> DataFrame:
    """Render each conversation after the cheapest repair of its roles.

    Legal: at most one system turn, at the start, then user and assistant in
    turn, the assistant last. Turns are merged into the one before, relabelled,
    or preceded by empty turns, whichever costs least in all.

    One row for each conversation whose turns are numbered up to 1,023; longer ones
    give several rows (``piece``) that join to the whole text, so no task holds more. Their
    repair is still the cheapest for the whole: each piece first states its cost
    between any two roles. Columns: id, piece, n_turns, n_merged, n_relabelled,
    n_inserted, text.

    Roles in any case count; null and other roles may take any label at little
    cost. Null texts are empty. A null order counts as 0; turns of
    equal order stand in order of role and text. Null ids form one conversation. Other columns are left out.
    """
    role = F.coalesce(F.array_position(F.array(*map(F.lit, ROLES)), F.lower(F.trim(role_column))), F.lit(0)).cast("int")
    rows = turns.select(turns[id_column], F.coalesce(turns[order_column], F.lit(0)).alias("place"), role.alias("label"),
                        F.coalesce(turns[text_column], F.lit("")).alias("text"))
    # Ranks within stretches of the order column, so that no conversation is sorted by one task.
    rows = rows.withColumn("stretch", F.floor(F.col("place") / PIECE_TURNS))
    within = Window.partitionBy(id_column, "stretch").orderBy("place", "label", "text")
    rows = rows.withColumn("part", F.floor((F.row_number().over(within) - 1) / PIECE_TURNS))
    pieces = materialize(
        rows.groupBy(id_column, "stretch", "part")
        .agg(F.array_sort(F.collect_list(F.struct("place", "label", "text"))).alias("turns"))
        .select(id_column, "stretch", "part", F.col("turns.label").alias("labels"), F.col("turns.text").alias("texts")), "chat_pieces")
    kind = turns.schema[id_column].dataType.simpleString()

    def state_costs(batches):
        for batch in batches:
            costs = [passage_costs(x).ravel().tolist() for x in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(costs, pa.list_(pa.int64()))], names=[id_column, "stretch", "part", "costs"])

    def joints(batches):
        for batch in batches:
            out = []
            for costs in batch.column(1).to_pylist():
                ends = best_joints([np.array(x["costs"]).reshape(4, 4) for x in costs])
                out.append([{"stretch": x["stretch"], "part": x["part"], "piece": i, "before": b, "last": e, "ends": i == len(ends) - 1}
                            for i, (x, b, e) in enumerate(zip(costs, [START, *ends], ends, strict=False))])
            step = pa.struct([("stretch", pa.int64()), ("part", pa.int64()), ("piece", pa.int64()), ("before", pa.int64()), ("last", pa.int64()), ("ends", pa.bool_())])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(out, pa.list_(step))], names=[id_column, "way"])

    def render(batches):
        for batch in batches:
            found = []
            for row in batch.select(["labels", "texts", "before", "last", "ends"]).to_pylist():
                labels = best_labels(row["labels"], row["before"], row["last"])
                text, inserted = rendered(row["texts"], labels, row["before"], row["ends"])
                merged = sum(a == b for a, b in zip([row["before"], *labels], labels, strict=False))
                found.append((len(labels), merged, sum(a != b for a, b in zip(row["labels"], labels, strict=True)), inserted, text))
            columns = list(zip(*found, strict=True)) or [()] * 5
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *map(pa.array, columns, [pa.int64()] * 4 + [pa.string()])],
                                             names=[id_column, "piece", "n_turns", "n_merged", "n_relabelled", "n_inserted", "text"])

    ways = (pieces.select(id_column, "stretch", "part", "labels").mapInArrow(state_costs, f"{id_column} {kind}, stretch long, part long, costs array<long>")
            .groupBy(id_column).agg(F.array_sort(F.collect_list(F.struct("stretch", "part", "costs"))).alias("costs"))
            .mapInArrow(joints, f"{id_column} {kind}, way array<struct<stretch:long,part:long,piece:long,before:long,last:long,ends:boolean>>")
            .select(F.col(id_column).alias("id"), F.inline("way"))
            .withColumnsRenamed({"stretch": "s", "part": "p"}))
    return (pieces.join(ways, F.col(id_column).eqNullSafe(F.col("id")) & (F.col("stretch") == F.col("s")) & (F.col("part") == F.col("p")))
            .select(id_column, "piece", "labels", "texts", "before", "last", "ends")
            .mapInArrow(render, f"{id_column} {kind}, piece long, n_turns long, n_merged long, n_relabelled long, n_inserted long, text string"))
