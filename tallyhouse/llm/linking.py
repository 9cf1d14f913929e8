"""Link similar members within groups of any size, without materializing all pairs.

Each group is hash-partitioned into blocks that fit in a task, and one member, the pivot, is
replicated to every block. A task returns only a spanning forest of its block. Members connected
to the pivot are transitively connected to one another, so a large group of duplicates takes
linear work. Only the remaining members are then compared across blocks, and no link is lost.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.staging import store
from tallyhouse.llm.tasks import Columns, map_groups
from tallyhouse.operators.joins import lookup_join

# Takes a row index and candidate row indices in a batch; returns a mask of the similar candidates.
SimilarityPredicate = Callable[[int, np.ndarray], np.ndarray]
SimilarityPredicateFactory = Callable[[pa.RecordBatch], SimilarityPredicate]


def link_within_groups(
    members: DataFrame, comparer: SimilarityPredicateFactory
) -> DataFrame:
    """Return (``node``, ``root``) edges spanning the components of each group's similarity graph.

    ``members`` must have the integer columns ``group`` and ``node``, a ``load`` column with the
    fraction of a block that each member occupies, and the columns that ``comparer`` reads.
    """
    members = store(members, "members")
    large_groups = store(
        members.groupBy("group")
        .agg(F.ceil(F.sum("load")).alias("blocks"), F.min("node").alias("pivot"))
        .where("blocks > 1"),
        "crowds",
    )
    forest = store(
        _build_spanning_forest(_assign_blocks(members, large_groups), comparer),
        "forest",
    )
    if not large_groups.isEmpty():
        cross_block_edges = _build_spanning_forest(
            _assign_block_pairs(members, large_groups, forest), comparer
        )
        forest = forest.union(store(cross_block_edges, "forest"))
    return forest.select("node", "root")


def _assign_blocks(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    num_blocks = F.coalesce("blocks", F.lit(1))
    tile_ids = F.when(
        F.col("node") == F.col("pivot"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(F.pmod(F.xxhash64("node"), num_blocks)))
    return lookup_join(
        members, large_groups, "group", row_id="node", how="left"
    ).select(
        *members.columns,
        F.explode(tile_ids).alias("tile"),
        F.lit(False).alias("settled"),
    )


def _assign_block_pairs(
    members: DataFrame, large_groups: DataFrame, forest: DataFrame
) -> DataFrame:
    """Assign members to block pairs (tiles) in which at least one block is not linked to the pivot.

    ``settled`` marks the members already linked to the pivot. Unlinked blocks are numbered first.
    """
    is_linked = F.col("settled")
    large_group_members = store(
        lookup_join(members, large_groups, "group", row_id="node")
        .join(forest, ["group", "node"], "left")
        .select(
            *members.columns,
            (F.coalesce("root", "node") == F.col("pivot")).alias("settled"),
        ),
        "crowded",
    )
    block_counts = large_group_members.groupBy("group").agg(
        F.ceil(F.sum(F.when(~is_linked, F.col("load")))).alias("loose_blocks"),
        F.ceil(F.sum(F.when(is_linked, F.col("load")))).alias("settled_blocks"),
    )
    num_unlinked = F.col("loose_blocks")
    node_hash = F.xxhash64("node")
    num_blocks = num_unlinked + F.col("settled_blocks")
    block_id = F.when(
        is_linked, num_unlinked + F.pmod(node_hash, "settled_blocks")
    ).otherwise(F.pmod(node_hash, num_unlinked))
    paired_blocks = F.sequence(
        F.lit(0), F.when(is_linked, num_unlinked).otherwise(num_blocks) - 1
    )
    return (
        lookup_join(
            large_group_members,
            store(block_counts.dropna(), "crowds"),
            "group",
            row_id="node",
        )
        .withColumn("other", F.explode(F.array_remove(paired_blocks, block_id)))
        .select(
            *large_group_members.columns,
            (
                F.least(block_id, "other") * num_blocks + F.greatest(block_id, "other")
            ).alias("tile"),
        )
    )


def _build_spanning_forest(
    tiles: DataFrame, comparer: SimilarityPredicateFactory
) -> DataFrame:
    link_fn = partial(_link_tiles, comparer)
    return map_groups(
        tiles, ["group", "tile"], link_fn, "group long, node long, root long", ["node"]
    )


def _link_tiles(
    comparer: SimilarityPredicateFactory, batch: pa.RecordBatch, bounds: np.ndarray
) -> Columns:
    is_similar = comparer(batch)
    is_linked = batch["settled"].to_numpy(zero_copy_only=False)
    roots = np.arange(len(batch))
    for start, end in pairwise(bounds):
        rows = np.arange(start, end)
        _flood_fill(
            is_similar, roots, list(rows[is_linked[rows]]), rows[~is_linked[rows]]
        )
    child_rows = np.flatnonzero(roots != np.arange(len(batch)))
    nodes = batch["node"]
    return (
        batch["group"].take(child_rows),
        nodes.take(child_rows),
        nodes.take(roots[child_rows]),
    )


def _flood_fill(
    is_similar: SimilarityPredicate,
    roots: np.ndarray,
    frontier: list[int],
    unvisited: np.ndarray,
) -> None:
    """Label connected components in ``roots``, comparing each row only with unvisited rows."""
    roots[frontier] = frontier[:1]
    while len(unvisited) > (0 if frontier else 1):
        if not frontier:
            frontier = [unvisited[0]]
            unvisited = unvisited[1:]
        row = frontier.pop()
        matches = is_similar(row, unvisited)
        roots[unvisited[matches]] = roots[row]
        frontier.extend(unvisited[matches])
        unvisited = unvisited[~matches]
