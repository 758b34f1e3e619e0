"""Connected components on chains, hubs, cycles and odd edges."""

import random

from kessler.operators.graph import component_roots, connected_components


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}


def test_random_graph_with_chain_and_hub(spark):
    rng = random.Random(7)
    chain = list(range(1000, 1130))
    rng.shuffle(chain)
    edges = list(zip(chain, chain[1:]))
    edges += [(5000, 5001 + i) for i in range(60)]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(90)]
    edges = [(a, b) for a, b in edges if a != b]
    df = spark.createDataFrame(edges + edges[:5], "src long, dst long")
    rows = connected_components(df).collect()
    expected = union_find(edges)
    assert {r["node"]: r["component"] for r in rows} == expected
    assert len(rows) == len(expected)
    sizes = {}
    for root in expected.values():
        sizes[root] = sizes.get(root, 0) + 1
    assert all(r["component_size"] == sizes[r["component"]] for r in rows)


def test_no_usable_links(spark):
    df = spark.createDataFrame([(1, 1), (None, 2)], "src long, dst long")
    assert component_roots(df).count() == 0
