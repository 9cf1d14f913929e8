"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never increases, and each step roughly halves the length of long chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import estimate_input_bytes, lookup_join
from tallyhouse.session import materialize

_INPUT_BYTES_PER_TASK = 4 * 1024 * 1024
_MAX_TASKS = 2**20


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node id in its connected component.

    ``links`` has two columns of node ids. Root nodes have no row of their own in the result.
    """
    edges = links.select(
        F.greatest(*links.columns).alias("high"), F.least(*links.columns).alias("low")
    )
    edges = _store_edges(edges.where(F.col("high") != F.col("low")))
    while not _is_star_forest(edges):
        edges = _store_edges(_small_star(_store_edges(_large_star(edges))))
    return edges.toDF("node", "root")


def _store_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate, coalesce and materialize the edges.

    The edge count never increases, so a small graph needs at most one task and file per core.
    """
    tasks_by_size = min(
        estimate_input_bytes(edges) // _INPUT_BYTES_PER_TASK, _MAX_TASKS
    )
    num_partitions = max(
        tasks_by_size, edges.sparkSession.sparkContext.defaultParallelism
    )
    return materialize(edges.distinct().coalesce(num_partitions), "edges")


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("high", "low")
    return lookup_join(edges, min_neighbours, "low", row_id="high", how="left").select(
        "high", F.coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_high = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    return lookup_join(edges, _find_min_neighbours(edges), "high", row_id="low").select(
        new_high.alias("high"), F.col("lowest").alias("low")
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    return (
        endpoints.groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("end") == "high").alias("has_lower"),
        )
        .where(F.col("has_lower") & (F.col("degree") > 1))
        .isEmpty()
    )
