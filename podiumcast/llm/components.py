"""Connected components of a document graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podiumcast.operators.joins import size_aware_join
from podiumcast.scratch import materialize


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient edges from larger to smaller id, drop self-loops and duplicates, and materialize to truncate lineage."""
    src = F.greatest(*edges.columns).alias("doc_id")
    dst = F.least(*edges.columns).alias("component_id")
    return materialize(
        edges.select(src, dst).filter("doc_id != component_id").distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with an edge to a smaller id has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("component_id", "doc_id")).alias("is_upper", "end")
    )
    return (
        endpoints.groupBy("end")
        .agg(((F.max("is_upper") == 1) & (F.count("*") > 1)).alias("odd"))
        .filter("odd")
        .isEmpty()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``doc_id`` to its ``component_id``, the smallest reachable id. Component roots are omitted.

    ``edges`` has two id columns. In each iteration a document keeps only the edge to its smallest
    neighbour, and all edges are rewired to the smallest neighbours of their endpoints. Paths halve in
    length, and no step collects a whole component or adjacency list in a single task.
    """
    edges = _canonicalize_edges(edges)
    while not _is_star_forest(edges):
        src_min_neighbours = materialize(
            edges.groupBy("doc_id").agg(F.min("component_id").alias("upper_least"))
        )
        dst_min_neighbours = src_min_neighbours.toDF("component_id", "lower_least")
        joined = size_aware_join(
            edges.join(src_min_neighbours, "doc_id"),
            dst_min_neighbours,
            ["component_id"],
            "left",
        )
        new_src = F.when(
            F.col("component_id") == F.col("upper_least"), F.col("doc_id")
        ).otherwise(F.col("upper_least"))
        edges = _canonicalize_edges(
            joined.select(
                new_src.alias("upper"),
                F.coalesce("lower_least", "component_id").alias("lower"),
            )
        )
    return edges
