"""Find tree roots and connected components in a number of iterations logarithmic in their size.

All nodes in a component converge on one root, which skews the join keys, so every join here is salted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loopledger.operators.skew import salted_join
from loopledger.workspace import materialize


def find_roots(forest: DataFrame) -> DataFrame:
    """Return each node's ``root`` and depth (``steps``), given rows of ``id`` and ``parent`` (null for a root).

    Every parent must have its own row, and the graph must be acyclic. Uses pointer jumping: in each
    iteration, unresolved nodes take their current ancestor's pointer, doubling the distance covered.
    """
    has_parent = F.col("parent").isNotNull()
    nodes = materialize(
        forest.select(
            "id",
            F.coalesce("parent", "id").alias("root"),
            has_parent.cast("int").alias("steps"),
            (~has_parent).alias("arrived"),
        )
    )
    resolved = nodes.filter("arrived")
    while not (unresolved := nodes.filter("not arrived")).isEmpty():
        ancestors = resolved.unionByName(unresolved).withColumnRenamed("id", "ancestor")
        pointers = unresolved.select(
            "id", F.col("root").alias("ancestor"), F.col("steps").alias("taken")
        )
        joined = salted_join(pointers, ancestors, "ancestor", ["id"])
        nodes = materialize(
            joined.select(
                "id",
                "root",
                (F.col("taken") + F.col("steps")).alias("steps"),
                "arrived",
            )
        )
        resolved = resolved.unionByName(nodes.filter("arrived"))
    return resolved.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node ``id`` with the minimum id in its ``component``, given edges between ``a`` and ``b``.

    Each iteration hooks every node to its minimum neighbour and contracts the resulting trees. The number
    of nodes that still have an edge at least halves every two iterations.
    """
    edges = materialize(edges.select("a", "b").distinct())
    contractions = []
    while True:
        roots = find_roots(_hook_to_min_neighbour(edges)).select("id", "root")
        contractions.append(roots)
        edges = materialize(_contract_edges(edges, roots))
        if edges.isEmpty():
            break
    labels = contractions.pop().withColumnRenamed("root", "component")
    for roots in reversed(contractions):
        labels = salted_join(
            roots, labels.withColumnRenamed("id", "root"), "root", ["id"], "left"
        ).select("id", F.coalesce("component", "root").alias("component"))
    return labels


def _hook_to_min_neighbour(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(
        F.explode(F.array("a", "b")).alias("id"), F.least("a", "b").alias("lower")
    )
    return endpoints.groupBy("id").agg(
        F.nullif(F.min("lower"), F.col("id")).alias("parent")
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    for side in ("a", "b"):
        edges = salted_join(
            edges,
            roots.withColumnsRenamed({"id": side, "root": f"root_{side}"}),
            side,
            ["a", "b"],
        )
    return (
        edges.filter("root_a != root_b")
        .select(
            F.least("root_a", "root_b").alias("a"),
            F.greatest("root_a", "root_b").alias("b"),
        )
        .distinct()
    )
