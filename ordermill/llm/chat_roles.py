"""Chat conversations with legal turns, repaired at the least cost, and rendered.

A legal conversation may begin with a system turn; then user and assistant take turns,
the user first.  A source turn can be kept, merged into the turn before it, or given
another role, and an empty turn can be put before it.  Each has a cost.  The cheapest
repair is a shortest path through the automaton of legal turns, found by dynamic
programming.

Costs of successive stretches combine like matrix products, from each state to each
state.  So a long conversation is cut over many tasks: each finds the costs of its
stretch, the few stretches are put together, and each then repairs its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from ordermill.llm.common import bound_batches
from ordermill.session import materialize

ROLES = ["system", "user", "assistant"]
#: States of the automaton: nothing yet, or the role of the turn that is open.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: (SYSTEM, USER), SYSTEM: (USER,), USER: (ASSISTANT,), ASSISTANT: (USER,)}
MERGE, RELABEL, GUESS, INSERT = 1.0, 2.0, 0.5, 3.0
#: Other names of the roles.
ALIASES = {"human": "user", "prompter": "user", "customer": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant", "ai": "assistant", "developer": "system"}


def _ways(state: int, role: int) -> dict[int, tuple[float, str, tuple[int, ...]]]:
    """Cheapest ``(cost, action, inserted turns)`` from a state to each next one, for a turn of ``role`` (0: unknown)."""
    out: dict[int, tuple[float, str, tuple[int, ...]]] = {}
    for new in (SYSTEM, USER, ASSISTANT):
        label = 0.0 if new == role else RELABEL if role else GUESS
        name = "keep" if new == role else "relabel"
        options = []
        if new in NEXT[state]:
            options.append((label, name, ()))
        if new == state:
            options.append((MERGE + label, "merge", ()))
        options += [(INSERT + label, name, (between,)) for between in NEXT[state] if new in NEXT[between]]
        if options:
            out[new] = min(options, key=lambda o: o[0])
    return out


WAYS = [[_ways(state, role) for role in range(4)] for state in range(4)]
#: The same as cost matrices by role.
COSTS = np.array([[[WAYS[s][r][t][0] if t in WAYS[s][r] else np.inf for t in range(4)] for s in range(4)] for r in range(4)])


def stretch_costs(roles: list[int]) -> np.ndarray:
    """Least cost from each state to each state over some turns."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + COSTS[role][None]).min(axis=1)
    return total


def repair(roles: list[int], enter: int = START, leave: int | None = None) -> list[tuple[int, str, tuple[int, ...]]]:
    """``(new role, action, inserted turns)`` per turn, at the least cost; ties go to the earlier role in ``ROLES``."""
    best, back = {enter: 0.0}, []
    for role in roles:
        new: dict[int, tuple[float, int]] = {}
        for state, cost in sorted(best.items()):
            for to, way in WAYS[state][role].items():
                if to not in new or cost + way[0] < new[to][0]:
                    new[to] = (cost + way[0], state)
        back.append({to: state for to, (_, state) in new.items()})
        best = {to: cost for to, (cost, _) in new.items()}
    state = leave if leave is not None else min(sorted(best), key=best.get)
    out = []
    for role, came in zip(reversed(roles), reversed(back), strict=True):
        before = came[state]
        out.append((state, *WAYS[before][role][state][1:]))
        state = before
    return out[::-1]


def repair_chats(turns: DataFrame, opening: str = "<|im_start|>{role}\n", closing: str = "<|im_end|>\n", conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Repair and render every conversation: a row per source turn.

    Columns: ``conv_col, turn_col, place, role, action, inserted, rendered``.  ``place``
    orders a conversation's rows; ``rendered`` joined in that order is its text, with the
    markers of turns, and with merged texts parted by an empty line.  ``action`` is keep,
    merge or relabel, and ``inserted`` lists the empty turns put before.

    Turns are ordered by number, then role and text; those without a number come first.
    A row that repeats another in all four columns is left out.  Unknown or null roles are
    guessed from their neighbours, null texts are empty.  Markers that a text itself
    contains are broken up.  Rows without a conversation id make up one conversation.
    """
    bound_batches(turns.sparkSession)
    spoken = F.lower(F.trim(F.coalesce(F.col(role_col).cast("string"), F.lit(""))))
    plain = turns.select(F.col(conv_col).alias("conv"), F.col(turn_col).alias("turn"), spoken.alias("said"),
                         F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).distinct()
    order = ["conv", "turn", "said", "text"]
    ranged = materialize(plain.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "chat-turns")
    conv_type, turn_type = (ranged.schema[c].dataType.simpleString() for c in ("conv", "turn"))
    number = {name: k + 1 for k, name in enumerate(ROLES)}
    number |= {other: number[name] for other, name in ALIASES.items()}

    # Only conversations that reach over parts need their stretches put together, one row per stretch.
    spread = ranged.groupBy("conv").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low < high")

    def costs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[tuple, np.ndarray] = {}  # one entry per conversation that the part shares with another
        for batch in batches:
            rows = zip(*(c.to_pylist() for c in batch.columns), strict=True)
            for key, own in groupby(rows, key=lambda r: r[:2]):
                now = stretch_costs([number.get(r[2], 0) for r in own])
                totals[key] = (totals[key][:, :, None] + now[None]).min(axis=1) if key in totals else now
        if totals:
            yield pa.RecordBatch.from_pydict({"conv": pa.array([k[0] for k in totals], ranged_types[0]), "part": pa.array([k[1] for k in totals], pa.int32()),
                                              "costs": pa.array([m.ravel().tolist() for m in totals.values()], pa.list_(pa.float64()))})

    ranged_types = [to_arrow_type(ranged.schema[c].dataType) for c in ("conv", "turn")]
    shared = ranged.join(spread.select(F.col("conv").alias("_c")), F.col("conv").eqNullSafe(F.col("_c")), "left_semi")
    stretches = shared.repartition("conv", "part").sortWithinPartitions("part", *order).select("conv", "part", "said").mapInArrow(
        costs, f"conv {conv_type}, part int, costs array<double>")

    def connect(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("part")
        tables = [np.array(c).reshape(4, 4) for c in rows["costs"]]
        best, back = np.array([0, np.inf, np.inf, np.inf]), []
        for table in tables:
            ways = best[:, None] + table
            back.append(ways.argmin(axis=0))
            best = ways.min(axis=0)
        state, ends = int(best.argmin()), []
        for came in reversed(back):
            ends.append((int(came[state]), state))
            state = int(came[state])
        enter, leave = zip(*reversed(ends), strict=True)
        return rows[["conv", "part"]].assign(enter=enter, leave=leave, last=rows["part"] == rows["part"].max())

    joints = stretches.groupBy("conv").applyInPandas(connect, f"conv {conv_type}, part int, enter int, leave int, last boolean")
    joints = joints.withColumnsRenamed({"conv": "_c", "part": "_p"})
    ready = ranged.join(joints, ranged["conv"].eqNullSafe(F.col("_c")) & (ranged["part"] == F.col("_p")), "left").select(*order, "part", "enter", "leave", "last")
    marks = [m for m in (opening.split("{role}")[0].strip(), closing.strip()) if len(m) > 1]

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def finish(rows: list[tuple]) -> pa.RecordBatch:
            enter, leave, last = rows[0][5:]
            enter = START if enter is None else enter
            done = repair([number.get(r[2], 0) for r in rows], enter, leave)
            out, state = [], enter
            for k, (row, (role, action, inserted)) in enumerate(zip(rows, done, strict=True)):
                text = row[3]
                for mark in marks:
                    text = text.replace(mark, mark[0] + " " + mark[1:])
                if action == "merge":
                    text = "\n\n" + text
                else:
                    empty = "".join(opening.format(role=ROLES[i - 1]) + closing for i in inserted)
                    text = (closing if state != START else "") + empty + opening.format(role=ROLES[role - 1]) + text
                if k == len(rows) - 1 and last is not False:
                    text += closing
                out.append((row[0], row[1], (row[4] << 32) + k, ROLES[role - 1], action, [ROLES[i - 1] for i in inserted], text))
                state = role
            columns = list(zip(*out, strict=True))
            kinds = [*ranged_types, pa.int64(), pa.string(), pa.string(), pa.list_(pa.string()), pa.string()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names=[conv_col, turn_col, "place", "role", "action", "inserted", "rendered"])

        held: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if held and (row[0] != held[0][0] or row[4] != held[0][4]):
                    yield finish(held)
                    held = []
                held.append(row)
        if held:
            yield finish(held)

    return ready.repartition("conv", "part").sortWithinPartitions("part", *order).mapInArrow(
        render, f"`{conv_col}` {conv_type}, `{turn_col}` {turn_type}, place bigint, role string, action string, inserted array<string>, rendered string")
