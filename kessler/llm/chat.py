"""Chat conversations with repaired roles, rendered as training text.

A conversation is legal if it has at most one system turn, at the start, and then user
and assistant turns in alternation that end with the assistant. Others are repaired at
the least cost: a turn can be merged into the one before it, get another role, or an
empty turn can be put in. Dynamic programming over the states of this automaton finds
the cheapest repair; legal conversations cost nothing and stay as they are.

In rendered text, marks inside a turn are escaped, so that ``parse`` gives back exactly
the repaired turns.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Roles that may follow each role; None is the start.
NEXT = {None: ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
LAST = "assistant"
MERGE, RELABEL, LABEL, INSERT = 1, 2, 1, 3

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
_SCHEMA = "conv_id long, n_turns int, cost int, turns array<struct<role:string,text:string>>, rendered string"


def repair(turns: list[tuple[str | None, str]]) -> tuple[int, list[tuple[str, str]]]:
    """``(cost, legal turns)`` of the cheapest repair; no turns need no repair.

    Giving a role to a turn without a known one costs ``LABEL``, changing a known one
    ``RELABEL``. Of equally cheap repairs the one with fewer inserted turns wins.
    """
    if not turns:
        return 0, []
    # State: role of the last turn so far -> (cost, inserted turns, way back).
    states = _with_insertions({None: (0, 0, None)})
    for role, _ in turns:
        after: dict = {}
        for last, (cost, inserted, _) in states.items():
            moves = [(new, 0) for new in NEXT[last]] + ([(last, MERGE)] if last else [])
            for new, extra in moves:
                change = 0 if new == role else RELABEL if role and role in NEXT else LABEL
                step = (cost + extra + change, inserted, (states[last], last, "merge" if extra else "add"))
                if new not in after or step[:2] < after[new][:2]:
                    after[new] = step
        states = _with_insertions(after)
    state, last, path = states[LAST], LAST, []
    cost = state[0]
    while state[2]:
        before, role_before, what = state[2]
        path.append((what, last))
        state, last = before, role_before
    out: list[tuple[str, str]] = []
    texts = iter(text for _, text in turns)
    for what, role in reversed(path):
        if what == "insert":
            out.append((role, ""))
        elif what == "merge":
            out[-1] = (role, f"{out[-1][1]}\n{next(texts)}" if out[-1][1] else next(texts))
        else:
            out.append((role, next(texts)))
    return cost, out


def _with_insertions(states: dict) -> dict:
    """Also the states that are reached by putting in empty turns."""
    found, waiting = dict(states), list(states)
    while waiting:
        last = waiting.pop(0)
        for new in NEXT[last]:
            step = (found[last][0] + INSERT, found[last][1] + 1, (found[last], last, "insert"))
            if new not in found or step[:2] < found[new][:2]:
                found[new] = step
                waiting.append(new)
    return found


def render(turns: list[tuple[str, str]]) -> str:
    """One block per turn; a backslash is put into anything that looks like a mark."""
    return "".join(f"{OPEN}{role}\n{re.sub(r'<(\\*)\|', r'<\1\\|', text)}{CLOSE}\n" for role, text in turns)


def parse(rendered: str) -> list[tuple[str, str]]:
    """The turns that ``render`` was given."""
    blocks = re.findall(f"{re.escape(OPEN)}(\\w+)\n(.*?){re.escape(CLOSE)}\n", rendered, re.DOTALL)
    return [(role, re.sub(r"<(\\*)\\\|", r"<\1|", text)) for role, text in blocks]


def format_conversations(
    turns: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """``(conv_id, n_turns, cost, turns, rendered)``: one row per conversation.

    Turns are ordered by number, null last, then role and text. Numbered rows repeated
    in full count once; equal turns without a number can be real and all stay. Role names are trimmed and lower-cased. Null texts are empty. A row
    without ``conv_id`` is a conversation of its own. A conversation is one row of the
    result and is put together in one task, so it has to fit in memory. Extra columns
    are ignored.
    """
    alone = F.when(F.col(conv_id).isNull(), F.monotonically_increasing_id())
    known = F.lower(F.trim(F.col(role).cast("string")))
    numbered, unnumbered = F.when(~F.col("row.unnumbered"), F.col("row")), F.when(F.col("row.unnumbered"), F.col("row"))
    listed = (
        turns.select(
            F.col(conv_id).cast("long").alias("conv_id"),
            alone.alias("alone"),
            F.struct(
                F.col(turn).isNull().alias("unnumbered"),
                F.col(turn).alias("turn"),
                known.alias("role"),
                F.coalesce(F.col(text), F.lit("")).alias("text"),
            ).alias("row"),
        )
        .groupBy("conv_id", "alone")
        .agg(F.array_sort(F.concat(F.collect_set(numbered), F.collect_list(unnumbered))).alias("rows"))
        .select("conv_id", F.transform("rows", lambda r: F.struct(r["role"].alias("role"), r["text"].alias("text"))).alias("turns"))
    )

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in batches:
            given = [[(t["role"], t["text"]) for t in row] for row in batch.column(1).to_pylist()]
            repaired = [repair(row) for row in given]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(row) for row in given], pa.int32()),
                    pa.array([cost for cost, _ in repaired], pa.int32()),
                    pa.array([[{"role": r, "text": t} for r, t in row] for _, row in repaired], pair),
                    pa.array([render(row) for _, row in repaired], pa.string()),
                ],
                ["conv_id", "n_turns", "cost", "turns", "rendered"],
            )

    return listed.mapInArrow(formatted, _SCHEMA)
