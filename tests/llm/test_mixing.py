"""Targets by repeated resharing, words taken per source, and the curriculum's order."""

import random

import pytest

from kessler.llm.mixing import curriculum, mix, source_plan

SCHEMA = "doc_id long, text string, source string, target int"


def slow_targets(sizes):
    names = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(names)}
    target, full = {}, set()
    while True:
        free = [s for s in names if s not in full]
        left = 1.5 * sum(sizes.values()) - sum(2 * sizes[s] for s in full)
        target = {s: 2 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in free) for s in names}
        over = {s for s in free if target[s] > 2 * sizes[s]}
        if not over:
            return target
        full |= over


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(8)
    rows = []
    for i in range(900):
        source = rng.choice(["big"] * 12 + ["a", "Z", "é", "tiny", None])
        rows.append((i, " ".join(["w"] * rng.randrange(1, 60)), source, 0))
    rows += [(2000, None, "a", 0), (2001, "", "void", 0), (None, "one two", "a", 0), (5, rows[5][1], rows[5][2], 0)]
    return rows, spark.createDataFrame(rows, SCHEMA)


def test_targets_and_taken_words(docs):
    rows, df = docs
    sizes = {}
    for _, text, source, _ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").split())
    got = mix(df, source_plan(df)).collect()
    assert len(got) == len(rows)
    target, taken = slow_targets(sizes), {}
    for r in got:
        assert r.source_size == sizes[r.source] and abs(r.target - target[r.source]) < 1e-6
        assert r.taken <= 2 * r.size and r.taken == r.size * len(r.positions)
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[r.source] = taken.get(r.source, 0) + r.taken
    assert all(abs(taken[s] - target[s]) <= 3 for s in sizes)
    assert sorted(map(str, got)) == sorted(map(str, mix(df.repartition(5), source_plan(df)).collect()))


def test_curriculum_follows_the_ramps(docs):
    rows, df = docs
    mixed = mix(df, source_plan(df))
    ordered = curriculum(df, mixed)
    assert ordered.columns == df.columns
    got = ordered.collect()
    assert sum(len((r.text or "").split()) for r in got) == sum(r.taken for r in mixed.collect())
    # "Z" comes first by code point, so its weight rises: more of it is in the second half.
    places = [i for i, r in enumerate(got) if r.source == "Z"]
    assert sum(p > len(got) / 2 for p in places) > 0.55 * len(places)


def test_empty_table(docs):
    df = docs[1].limit(0)
    assert mix(df, source_plan(df)).count() == 0


def test_gap_behind_a_very_long_document_is_filled(spark):
    # Made-up sizes: a document with a third of all words blocks the last pass of its source.
    for seed in range(3):
        rng = random.Random(seed)
        sizes = [3000] + [rng.randrange(20, 200) for _ in range(60)]
        rows = [(i, f"{seed} " + "w " * (n - 1), s, 0) for s in ("a", "b", "c") for i, n in enumerate(sizes)]
        df = spark.createDataFrame(rows, SCHEMA)
        taken = {}
        for r in mix(df, source_plan(df)).collect():
            assert r.taken <= 2 * r.size
            taken.setdefault(r.source, [r.target, 0])[1] += r.taken
        assert all(abs(words - target) < 20 for target, words in taken.values())
