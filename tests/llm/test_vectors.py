"""Vector search and near-duplicate vectors against brute force."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from kessler.llm import small_world
from kessler.llm.prefix_forest import nearest
from kessler.llm.small_world import near_duplicate_vectors

SCHEMA = "vec_id long, embedding array<float>, shard int"
ODD = [None, [], [0.0] * 16, [float("nan")] + [1.0] * 15, [float("inf")] + [1.0] * 15, [None] + [1.0] * 15, [1.0, 2.0]]


def made_up_vectors(n=700, dims=16, seed=1):
    """Clustered vectors with equal ones, scaled ones and near copies."""
    rng = np.random.default_rng(seed)
    centres = rng.standard_normal((12, dims))
    x = centres[rng.integers(0, 12, n)] + 0.7 * rng.standard_normal((n, dims))
    x[50:90] = x[7]
    x[90:100] = 2 * x[8]
    x[100:180] = x[9] + 0.05 * rng.standard_normal((80, dims))
    return x.astype(np.float32)


def cosines(x):
    x = x.astype(np.float64)
    u = x / np.sqrt((x * x).sum(1, keepdims=True))
    return u @ u.T


@pytest.fixture(scope="module")
def table(spark):
    x = made_up_vectors()
    rows = [(i, v.tolist(), 0) for i, v in enumerate(x)] + [(10_000 + i, v, 0) for i, v in enumerate(ODD)]
    return x, spark.createDataFrame(rows, SCHEMA)


def test_nearest_against_brute_force(table):
    x, df = table
    got = {}
    for r in nearest(df, df.where(F.col("vec_id") % 10 == 0), shards=3).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    scores = cosines(x)
    hits = total = 0
    for q in range(0, len(x), 10):
        others = [i for i in range(len(x)) if i != q]
        truth = sorted(others, key=lambda i: (-round(scores[q, i], 12), i))[:5]
        assert sorted(got[q]) == [1, 2, 3, 4, 5]
        for vec_id, score in got[q].values():
            assert abs(score - scores[q, vec_id]) < 1e-12
        hits += len({v for v, _ in got[q].values()} & set(truth))
        total += 5
    assert hits / total > 0.95
    assert [got[50][r][0] for r in range(1, 6)] == [7, 51, 52, 53, 54]
    assert 10_000 not in got


def test_nearest_with_few_candidates(spark):
    df = spark.createDataFrame([(0, [1.0, 0.0], 0), (1, [1.0, 1.0], 0), (1, [1.0, 1.0], 0)], SCHEMA)
    got = nearest(df, df.where("vec_id = 0")).collect()
    assert [(r.query_id, r.rank, r.vec_id) for r in got] == [(0, 1, 1)]
    assert nearest(df.limit(0), df.limit(0)).count() == 0


def test_nearest_with_several_vectors_for_an_id(spark):
    rows = [(1, [1.0, 0.0], 0), (1, [0.0, 1.0], 0), (2, [1.0, 1.0], 0), (3, [1.0, 0.0], 0), (4, [0.0, 1.0], 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = nearest(df.where("vec_id < 3"), df.where("vec_id > 2"), k=2).collect()
    assert sorted((r.query_id, r.rank, r.vec_id, round(r.score, 3)) for r in got) == [
        (3, 1, 1, 1.0), (3, 2, 2, 0.707), (4, 1, 1, 1.0), (4, 2, 2, 0.707),
    ]
    both = nearest(df.where("vec_id > 2"), df.where("vec_id = 1")).collect()
    assert sorted((r.vec_id, r.score) for r in both) == [(3, 1.0), (4, 1.0)]


def check_groups(x, df):
    got = {r.vec_id: r for r in near_duplicate_vectors(df, shards=2).collect()}
    assert len(got) == len(x) + len(ODD)
    linked = cosines(x) >= 0.9
    np.fill_diagonal(linked, False)
    assert [got[i].n_links for i in range(len(x))] == linked.sum(1).tolist()
    component = np.arange(len(x))
    for _ in range(len(x)):
        low = np.minimum(component, np.where(linked, component[None, :], len(x)).min(1))
        if (low == component).all():
            break
        component = low
    assert [got[i].component_id for i in range(len(x))] == component.tolist()
    assert all(got[i].kept == (got[i].component_id == i) for i in got)
    for i in range(10_000, 10_000 + len(ODD)):
        assert (got[i].n_links, got[i].component_id) == (0, i)


def test_near_duplicates_against_all_pairs(table):
    check_groups(*table)


def test_no_vectors(table):
    assert near_duplicate_vectors(table[1].limit(0)).count() == 0


def test_graph_search_finds_neighbours():
    x = made_up_vectors(6000, 32, seed=4)
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    layers = small_world.build_layers(u)
    assert [len(l) for l in layers] == [6000, 375, 23]
    queries = np.arange(300, 700)
    truth = np.argsort(-(u[queries] @ u.T), axis=1)[:, :5]
    places, _ = small_world.search_layers(u, layers, u[queries], 64)
    assert np.mean([np.isin(t, p).mean() for t, p in zip(truth, places)]) > 0.9


def test_rare_links_are_found_when_audited_queries_have_none():
    # Made-up vectors: the 400 queries with a near copy come after the 256 that are audited.
    rng = np.random.default_rng(6)
    x = rng.standard_normal((6000, 64))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x[:400] + 0.14 * rng.standard_normal((400, 64))
    ids = np.arange(10_000, 10_656)
    ids = ids[np.argsort((ids * 2654435761) % (1 << 32))]
    block = pd.DataFrame({"vec_id": ids, "embedding": [*rng.standard_normal((256, 64)), *near]})
    shard = pd.DataFrame({"shard": 0, "vec_id": np.arange(6000), "copies": 1, "embedding": list(x)})
    found = small_world._search_shard(small_world._index_shard(shard), block, 0.6)
    unit = np.stack(block["embedding"])
    linked = (unit / np.linalg.norm(unit, axis=1, keepdims=True)) @ x.T >= 0.6
    assert not linked[:256].any() and linked[256:].sum() > 300
    assert found["n_links"].sum() == linked.sum()
