"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletlake.sources.frames import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each `node` of the undirected edges (`source`, `target`) with a representative of its `component`.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours, then contracts the
    graph to the edges between those groups. A new hash seed removes a constant fraction of the nodes regardless
    of topology, so even a long chain needs only O(log n) iterations. Each seed is used twice: a hub takes its
    lowest neighbour's hash in the first iteration, so its other neighbours merge into it in the second.

    Adjacency lists are never collected, and each iteration is materialized to shared storage. `edges` is read
    twice, and self-loops are ignored.
    """
    mappings = []
    remaining_edges = edges.filter(F.col("source") != F.col("target"))
    for iteration in count():
        mapping = materialize(
            _find_min_hash_neighbours(remaining_edges, seed=iteration // 2)
        )
        mappings.append(mapping)
        remaining_edges = materialize(
            _normalize_edges(
                _relabel(
                    _relabel(remaining_edges, "source", mapping), "target", mapping
                )
            )
        )
        if remaining_edges.isEmpty():
            break

    labels = mappings.pop()
    while mappings:
        labels = _relabel(mappings.pop(), "component", labels)
    return labels


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `component`: the lowest-hash node among itself and its neighbours."""

    def hash_node(column: str) -> Column:
        return F.xxhash64(column, F.lit(seed))

    min_hash_endpoint = F.when(
        hash_node("source") <= hash_node("target"), F.col("source")
    ).otherwise(F.col("target"))
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"),
        min_hash_endpoint.alias("component"),
    )
    return endpoints.groupBy("node").agg(
        F.min_by("component", hash_node("component")).alias("component")
    )


def _normalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = F.least("source", "target").alias("source"), F.greatest(
        "source", "target"
    ).alias("target")
    return (
        edges.filter(F.col("source") != F.col("target")).select(*endpoints).distinct()
    )


def _relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace the nodes in `column` with their components. Unmapped nodes have converged and keep their label."""
    replacements = mapping.select(
        F.col("node").alias(column), F.col("component").alias("renamed")
    )
    return (
        df.join(replacements, column, "left")
        .withColumn(column, F.coalesce("renamed", column))
        .drop("renamed")
    )
