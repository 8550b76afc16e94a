"""Resolve chains of parent links to their root nodes."""

from pyspark.sql import DataFrame

from milepost.sources.scratch import materialize


def find_chain_heads(edges: DataFrame) -> DataFrame:
    """Return the root (``head``) of each ``node``, given its ``parent``, which is null for a root.

    Every parent must be a node, and the graph must be acyclic. Uses pointer jumping: each iteration
    advances a node to its ancestor's furthest known ancestor, so a chain of n edges takes about
    log2(n) iterations.
    """
    pointers = materialize(
        edges.selectExpr(
            "node", "coalesce(parent, node) AS head", "parent IS NULL AS settled"
        )
    )
    updated = pointers
    while not (unresolved := updated.where("NOT settled")).isEmpty():
        ancestors = pointers.withColumnRenamed("node", "ancestor")
        jumps = unresolved.selectExpr("node", "head AS ancestor").join(
            ancestors, "ancestor"
        )
        updated = materialize(jumps.drop("ancestor"))
        pointers = pointers.where("settled").unionByName(updated)
    return pointers.drop("settled")
