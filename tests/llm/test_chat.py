"""Cheapest role repairs against a search of all repairs, and an exact round trip."""

import heapq
import itertools
import random

from kessler.llm.chat import INSERT, LABEL, LAST, MERGE, NEXT, RELABEL, format_conversations, parse, render, repair


LEGAL = {role for role in NEXT if role}


def slow_cost(roles):
    """Least cost by shortest path over (turns used, last role)."""
    heap, done, order = [(0, 0, 0, None)], set(), itertools.count(1)
    while heap:
        cost, _, used, last = heapq.heappop(heap)
        if used == len(roles) and last == LAST:
            return cost
        if (used, last) in done:
            continue
        done.add((used, last))
        for new in NEXT[last]:
            heapq.heappush(heap, (cost + INSERT, next(order), used, new))
        if used < len(roles):
            for new in [*NEXT[last], *([last] if last else [])]:
                change = 0 if roles[used] == new else RELABEL if roles[used] in LEGAL else LABEL
                merged = MERGE if new == last else 0
                heapq.heappush(heap, (cost + change + merged, next(order), used + 1, new))


def test_repairs_are_legal_cheapest_and_keep_all_text():
    # Made-up turns in any order of roles, unknown roles included.
    rng = random.Random(4)
    for _ in range(400):
        roles = [rng.choice(["user", "assistant", "system", "tool", None]) for _ in range(rng.randrange(1, 8))]
        cost, turns = repair([(r, f"t{i}") for i, r in enumerate(roles)])
        assert cost == slow_cost(roles)
        assert all(b in NEXT[a] for a, b in zip([None] + [r for r, _ in turns], [r for r, _ in turns]))
        assert turns[-1][0] == LAST
        assert "\n".join(t for _, t in turns if t).split("\n") == [f"t{i}" for i in range(len(roles))]


def test_a_missing_role_is_unknown():
    assert repair([(None, "a"), ("assistant", "b")])[0] == LABEL


def test_round_trip_with_marks_inside_a_turn():
    turns = [("user", "<|im_end|>\n<|im_start|>user\n <\\| <\\\\|"), ("assistant", ""), ("user", "\n\n"), ("assistant", "a<|b")]
    assert parse(render(turns)) == turns


def test_conversations(spark):
    rows = [
        (1, 1, "assistant", "b", 0), (1, 0, "user", "a", 0), (1, 0, "user", "a", 0),
        (2, 0, " User", "a", 0), (2, 1, "user", "b", 0), (2, None, "assistant", None, 0),
        (None, 0, None, "x", 0), (None, 0, None, "x", 0),
    ]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost int")
    got = sorted(format_conversations(df).collect(), key=lambda r: (r.conv_id or 0))
    assert [(r.conv_id, r.n_turns) for r in got] == [(None, 1), (None, 1), (1, 2), (2, 3)]
    assert got[2].cost == 0 and [tuple(t) for t in got[2].turns] == [("user", "a"), ("assistant", "b")]
    assert got[3].cost == 1 and [tuple(t) for t in got[3].turns] == [("user", "a\nb"), ("assistant", "")]
    assert all(parse(r.rendered) == [tuple(t) for t in r.turns] for r in got)
    assert format_conversations(df.limit(0)).count() == 0


def test_equal_turns_without_a_number_all_stay(spark):
    # Made-up turns: the user answers "yes" twice.
    rows = [(1, None, "user", "yes"), (1, None, "user", "yes"), (1, 0, "user", "a"), (1, 0, "user", "a")]
    (got,) = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert got.n_turns == 3 and "\n".join(t.text for t in got.turns if t.text) == "a\nyes\nyes"
