"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetline.llm.storage import written


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b), the component being its smallest node.

    Alternates two steps until nothing changes. Each links the neighbours of a
    node to its smallest neighbour: first the larger neighbours, then the
    smaller ones. The smallest neighbour is an aggregate and is joined back, so
    a node with very many links is never gathered in one task. Links with a
    null end and links of a node to itself say nothing and are left out.
    """
    pair = F.sort_array(F.array("a", "b"))
    edges = written(
        links.where(F.col("a") != F.col("b")).select(pair[1].alias("u"), pair[0].alias("v")).distinct(), "links"
    )
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        edges = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(edges.where("u != v").distinct(), "links")
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        near = edges.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = written(near.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _state(edges: DataFrame) -> tuple:
    """The number of links and a checksum that doesn't depend on their order."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
