"""Connected components against a union-find over the same edges."""


import pandas as pd

from conftest import sf_dir
from reelhouse.operators.graph import component_sizes, connected_components, thinned
from reelhouse.plans import analytics as A
from reelhouse.plans.inputs import StagedInputs


def _union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in edges:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), []).append(node)
    out = set()
    for nodes in groups.values():
        users = [n[1] for n in nodes if n[0] == "u"]
        movies = [n for n in nodes if n[0] == "m"]
        out.add((min(users), len(users), len(movies)))
    return out


def test_components_match_union_find(spark):
    path = sf_dir("sf0.01")
    kept = StagedInputs(spark, path).kept.select("user_id", "movie_id").toPandas()
    want = _union_find(zip(kept.user_id, kept.movie_id))
    got = {tuple(r) for r in A.user_movie_components(spark, path).collect()}
    assert got == want


def test_chain_needs_several_rounds(spark):
    # A made-up chain u1-m1-u2-m2-...-u6 plus a separate pair.
    edges = [(i, i) for i in range(1, 6)] + [(i + 1, i) for i in range(1, 6)] + [(100, 50)]
    df = spark.createDataFrame(pd.DataFrame(edges, columns=["user_id", "movie_id"]))
    got = {tuple(r) for r in component_sizes(df).collect()}
    assert got == {(1, 6, 5), (100, 1, 1)}


def test_long_chain_is_one_component(spark):
    # A made-up chain of 600 links whose numbers jump about, so no end is near the smallest.
    edges = [(i * 7919 % 601, (i + 1) * 7919 % 601) for i in range(600)]
    df = spark.createDataFrame(edges, "src long, dst long")
    assert {r.component for r in connected_components(df).collect()} == {0}


def test_a_node_with_very_many_edges_is_thinned_out(spark):
    # Made-up edges: every source is linked to node 1, and to one of 25 others.
    edges = spark.range(2, 40_002, 2).selectExpr("id AS src", "explode(array(1, 100001 + id % 50)) AS dst")
    few = thinned(edges.selectExpr("src", "CAST(dst AS long) AS dst"), edges_per_group=10_000).localCheckpoint()
    assert few.count() < 0.6 * edges.count()
    assert connected_components(few).filter("component = 1").count() == 20_026
