"""Connected components by iterative graph contraction, without collecting any of the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipworks.llm.scratch import ScratchSpace
from clipworks.operators.joins import join_lookup


def connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return ``node, root`` for each endpoint of ``edges`` (``a, b``). Nodes share a root iff they are connected.

    Each iteration maps every node to the minimum of itself and its neighbours, then drops self-loops.
    The first iteration orders by node id, which immediately contracts stars centred on their smallest
    node. Later iterations order by hash, which roughly halves a chain regardless of its numbering.
    """
    edges = scratch.store(edges.filter("a != b"))
    mappings = []
    while not mappings or not edges.isEmpty():
        priority = F.xxhash64 if mappings else F.col
        min_endpoint = F.least(
            *(
                F.struct(
                    priority(endpoint).alias("priority"), F.col(endpoint).alias("root")
                )
                for endpoint in "ab"
            )
        )
        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        mapping = scratch.store(
            endpoints.groupBy("node").agg(F.min("first").root.alias("root"))
        )
        for endpoint in "ab":
            edges = (
                join_lookup(edges, mapping.toDF(endpoint, "root"), endpoint)
                .withColumn(endpoint, F.col("root"))
                .drop("root")
            )
        remaining_edges = edges.filter("a != b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        )
        edges = scratch.store(remaining_edges.distinct())
        mappings.append(mapping)

    roots = mappings.pop()
    for mapping in reversed(mappings):
        resolved = join_lookup(mapping, roots.toDF("root", "final"), "root", "left")
        roots = resolved.select("node", F.coalesce("final", "root").alias("root"))
    return roots
