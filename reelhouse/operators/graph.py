"""Connected components of a graph held as an edge table.

Every node points to a node of its component with a smaller or equal id, at
first to itself. Each round, an edge lets a node and the node it points to move
to the smallest id that the other end has reached in two steps. Pointers halve
their way to the root, so the rounds grow with the logarithm of a component's
diameter. Rounds repeat until nothing changes. Each is checkpointed to cut
lineage, and its joins are plain shuffle joins, so adaptive execution splits a
node with very many edges.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (``src``, ``dst``: long).

    The component is its smallest node. Directions, repeated edges and self
    loops do not matter; rows with a null end are left out.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.select(F.col("src").cast("long"), F.col("dst").cast("long")).dropna()
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct().checkpoint()
    points = both.groupBy(F.col("src").alias("node")).agg(F.least(F.min("dst"), F.col("src")).alias("parent")).checkpoint()
    state = None
    while True:
        above = points.select(F.col("node").alias("parent"), F.col("parent").alias("grand"))
        two_up = points.join(above, "parent")
        reached = (
            both.join(two_up.select(F.col("node").alias("dst"), "grand"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("grand").alias("seen"))
        )
        moves = two_up.join(reached, "node").select(
            F.inline(
                F.array(
                    F.struct("node", F.least("parent", "grand", "seen").alias("parent")),
                    F.struct(F.col("parent").alias("node"), F.least("grand", "seen").alias("parent")),
                )
            )
        )
        points = moves.groupBy("node").agg(F.min("parent").alias("parent")).checkpoint()
        # Pointers only ever move down, so an unchanged total means that none moved.
        total = points.agg(F.sum(F.col("parent").cast("decimal(38,0)"))).first()[0]
        if total == state:
            return points.select("node", F.col("parent").alias("component"))
        state = total


def _smallest_linked(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of some edges, and for each the smallest node that these edges link it to."""
    nodes, at = np.unique(np.concatenate([src, dst]), return_inverse=True)
    a, b = at[: len(src)], at[len(src) :]
    root = np.arange(len(nodes))
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while (root[root] != root).any():
            root = root[root]
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return nodes, nodes[root]


def thinned(edges: DataFrame, edges_per_group: int = 1_000_000) -> DataFrame:
    """Fewer edges (``src``, ``dst``: long, not null) with the same nodes and components.

    Groups of edges with common sources are replaced by one edge from each of
    their nodes to the smallest node it is linked to. A node with very many edges
    keeps at most one for each group, or as many as a group has nodes.
    """

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += len(batch)
            if rows >= edges_per_group:
                yield smallest(held)
                held, rows = [], 0
        if held:
            yield smallest(held)

    def smallest(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = [np.concatenate([batch[name].to_numpy() for batch in held]) for name in ("src", "dst")]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in _smallest_linked(*ends)], ["src", "dst"])

    return edges.repartition("src").mapInArrow(linked, "src long, dst long")


def bipartite_components(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Label every user and movie of ``edges`` (``user_id``, ``movie_id``).

    Returns ``(user_labels, movie_labels)`` with a ``component`` column holding
    the smallest user id of the node's component.
    """
    # Users take even and movies odd numbers of one id space.
    numbered = edges.select((2 * F.col("user_id").cast("long")).alias("src"), (2 * F.col("movie_id").cast("long") + 1).alias("dst"))
    labels = connected_components(thinned(numbered.dropna()))
    is_user = F.pmod("node", F.lit(2)) == 0
    users = labels.filter(is_user).select("component", F.expr("node div 2").alias("user_id"))
    smallest = users.groupBy("component").agg(F.min("user_id").alias("user"))
    movies = labels.filter(~is_user).select("component", F.expr("(node - 1) div 2").alias("movie_id"))
    return (
        users.join(smallest, "component").select("user_id", F.col("user").alias("component")),
        movies.join(smallest, "component").select("movie_id", F.col("user").alias("component")),
    )


def component_sizes(edges: DataFrame) -> DataFrame:
    """One row per component: ``component_id`` (smallest user id), user and movie counts."""
    users, movies = bipartite_components(edges)
    u = users.groupBy(F.col("component").alias("component_id")).agg(F.count(F.lit(1)).alias("user_count"))
    m = movies.groupBy(F.col("component").alias("component_id")).agg(F.count(F.lit(1)).alias("movie_count"))
    return u.join(m, "component_id").select(
        F.col("component_id").cast("int").alias("component_id"), "user_count", "movie_count"
    )
