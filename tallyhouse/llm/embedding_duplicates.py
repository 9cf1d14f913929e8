"""Find near-duplicate embeddings with a product-quantised inverted index (IVF-PQ).

Identical vectors are deduplicated into one node. Each node is a member of one inverted list and a
query against the lists it probes. A cell is one list restricted to one label, and oversized cells
are split into tiles of bounded size. Within a tile, distance table lookups select the candidate
pairs that cannot be ruled out given the known quantisation error, and exact cosine similarity
verifies them. Tasks return link counts and a spanning forest, never the matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.config import ConfigError
from tallyhouse.llm.arrays import RaggedArray
from tallyhouse.llm.product_quantiser import (
    PqIndex,
    cosine_to_euclidean,
    normalize_vectors,
)
from tallyhouse.llm.staging import store, store_with_row_id
from tallyhouse.llm.tasks import SLICE_BYTES, Columns, map_groups, map_slices
from tallyhouse.operators.components import find_connected_components
from tallyhouse.operators.joins import lookup_join

COSINE_THRESHOLD = 0.98
SAMPLE_ROWS = 32_768
PROBE_DEVIATIONS = 3.0
BLOCK_ROWS = 1024

_ROW_MARGIN = 64
_DISTANCE_TOLERANCE = 5e-3
_COSINE_TOLERANCE = 1e-15


def find_similar_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    sample_rows: int = SAMPLE_ROWS,
    probe_deviations: float = PROBE_DEVIATIONS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link rows with the same ``label`` and an ``embedding`` cosine similarity >= ``threshold``.

    Return one row per input row with ``vec_id``, ``n_links`` (the number of directly linked rows),
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether the row has
    that id). The index is fitted on at most ``sample_rows`` vectors, but all vectors are indexed.
    There are no false positives; raising ``probe_deviations`` improves recall (see
    `measure_recall`).

    A row is never linked if its label or vector is null, or if its vector is empty, all zeros, or
    has a null or non-finite element. Vectors of different lengths are never linked. Duplicate rows
    are linked to each other, and null ids are ignored when choosing the minimum. Other columns are
    ignored, and empty input gives an empty result.
    """
    if not 0 < threshold < 1:
        raise ConfigError("the cosine threshold must lie between 0 and 1")
    prepared = store_with_row_id(_prepare_embeddings(embeddings), "vectors")
    nodes = store(
        prepared.dropna(subset="digest")
        .groupBy("digest", "scope")
        .agg(
            F.min("row").alias("node"),
            F.count("*").alias("copies"),
            F.min("vec_id").alias("least_id"),
            F.first("embedding").alias("embedding"),
        ),
        "distinct-vectors",
    )
    links = nodes.select(
        "node", (F.col("copies") - 1).alias("links"), F.col("node").alias("root")
    )
    if num_nodes := nodes.count():
        index = PqIndex.fit(
            _sample_embeddings(nodes, num_nodes, sample_rows),
            num_nodes,
            threshold,
            probe_deviations,
        )
        index_bc = nodes.sparkSession.sparkContext.broadcast(index)
        indexed = store(_index_nodes(nodes, index_bc), "index")
        links = links.union(
            _link_dense_clusters(indexed.where(F.col("home") >= len(index.centroids)))
        )
        links = links.union(
            _search_neighbour_links(indexed, index_bc, threshold, block_rows)
        )
    components = _compute_components(nodes, store(links, "links"))
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    return lookup_join(prepared, components, "digest", row_id="row", how="left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    results: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    query_every: int = 20,
) -> float:
    """Return the link recall of a `find_similar_vectors` result, or 1.0 if no true links exist.

    Ground truth is a blocked brute-force comparison of the rows whose id is divisible by
    ``query_every`` against all rows.
    """
    is_query = F.pmod("vec_id", F.lit(query_every)) == 0
    prepared = store_with_row_id(
        _prepare_embeddings(embeddings).dropna(subset="digest"), "vectors"
    )
    assignments = prepared.select(
        F.col("row").alias("node"),
        F.col("scope").alias("cell"),
        "embedding",
        F.explode(
            F.when(is_query, F.lit([True, False])).otherwise(F.lit([True]))
        ).alias("resides"),
    )

    def count_links(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        vectors = RaggedArray.from_lists(batch["embedding"])
        nodes = batch["node"].to_numpy()
        num_links = 0
        for queries, members in _iter_tiles(batch, offsets):
            is_similar = _meets_cosine_threshold(vectors, queries, members, threshold)
            num_links += (is_similar & (nodes[queries, None] != nodes[members])).sum()
        return [np.array([num_links])]

    counts = map_groups(
        _assign_tiles(assignments, BLOCK_ROWS),
        ["cell", "tile"],
        count_links,
        "links long",
    )
    true_links = counts.agg(F.sum("links")).first()[0]
    found_links = results.where(is_query).agg(F.sum("n_links")).first()[0]
    return found_links / true_links if true_links else 1.0


def _prepare_embeddings(embeddings: DataFrame) -> DataFrame:
    """Add a blocking key (``scope``) and a 128-bit ``digest``, which is null for invalid rows."""

    def is_finite(element: Column) -> Column:
        return F.coalesce(F.abs(element) < float("inf"), F.lit(False))

    is_valid = (
        F.col("label").isNotNull()
        & F.forall("embedding", is_finite)
        & F.exists("embedding", lambda element: element != 0)
    )
    digest = F.struct(
        F.xxhash64("label", "embedding").alias("high"),
        F.xxhash64(F.lit(1), "embedding", "label").alias("low"),
    )
    return embeddings.select(
        "vec_id",
        "embedding",
        F.xxhash64("label", F.size("embedding")).alias("scope"),
        F.when(is_valid, digest).alias("digest"),
    )


def _sample_embeddings(
    nodes: DataFrame, num_nodes: int, sample_rows: int
) -> RaggedArray:
    bucket = F.pmod(F.col("digest.low"), F.lit(num_nodes))
    sampled = nodes.where(bucket < sample_rows + _ROW_MARGIN).select(
        "digest.high", "embedding"
    )
    ordered = sampled.orderBy("high").limit(sample_rows).toArrow()
    return RaggedArray.from_lists(ordered["embedding"].combine_chunks())


def _index_nodes(nodes: DataFrame, index_bc: Broadcast[PqIndex]) -> DataFrame:
    """Add each node's list (``home``), ``probes``, PQ ``code`` and quantisation ``error``."""

    def index_slice(batch: pa.RecordBatch) -> Columns:
        index = index_bc.value
        unit_vectors = normalize_vectors(
            RaggedArray.from_lists(batch["embedding"]), index.width
        )
        list_ids, probes = index.route(unit_vectors)
        codes, errors = index.encode(unit_vectors, list_ids)
        packed = RaggedArray(
            codes.ravel(), np.arange(len(codes) + 1) * codes.shape[1]
        ).to_binary()
        return [*batch.columns, list_ids, probes.to_lists(), packed, errors]

    vectors = nodes.select("scope", "node", "copies", "embedding")
    index_schema = StructType.fromDDL(
        "home long, probes array<long>, code binary, error float"
    )
    return map_slices(
        vectors,
        index_slice,
        StructType([*vectors.schema, *index_schema]),
        SLICE_BYTES // 4,
    )


def _link_dense_clusters(members: DataFrame) -> DataFrame:
    """Count links in dense clusters by aggregation.

    All members of a dense cluster are linked to each other, so no pairwise comparison is needed.
    """
    members = members.select(F.struct("scope", "home").alias("spot"), "node", "copies")
    clusters = members.groupBy("spot").agg(
        F.sum("copies").alias("all"), F.min("node").alias("root")
    )
    return lookup_join(members, store(clusters, "spots"), "spot", row_id="node").select(
        "node", (F.col("all") - F.col("copies")).alias("links"), "root"
    )


def _search_neighbour_links(
    indexed: DataFrame, index_bc: Broadcast[PqIndex], threshold: float, block_rows: int
) -> DataFrame:
    """Return the link count (``links``) and component ``root`` of each linked ``node`` per tile.

    To avoid double counting, a pair is counted only where the node with the lower id probes the
    list that the node with the higher id is assigned to.
    """

    def search_tiles(batch: pa.RecordBatch, offsets: np.ndarray) -> Columns:
        index = index_bc.value
        vectors = RaggedArray.from_lists(batch["embedding"])
        nodes, copies, errors = (
            batch[name].to_numpy() for name in ("node", "copies", "error")
        )
        codes = RaggedArray.from_bytes(batch["code"]).values.reshape(len(batch), -1)
        unit_vectors = normalize_vectors(vectors, index.width)
        link_counts = np.zeros(len(batch), np.int64)
        roots = np.arange(len(batch))
        for queries, members in _iter_tiles(batch, offsets):
            list_id = batch["list"][members[0]].as_py()
            approx_distances = index.distances(
                unit_vectors[queries], list_id, codes[members]
            )
            is_candidate = (
                approx_distances
                <= cosine_to_euclidean(threshold)
                + errors[members]
                + _DISTANCE_TOLERANCE
            )
            is_candidate &= nodes[queries, None] < nodes[members]
            if is_candidate.any():
                query_mask = is_candidate.any(axis=1)
                member_mask = is_candidate.any(axis=0)
                queries = queries[query_mask]
                members = members[member_mask]
                adjacency = is_candidate[query_mask][:, member_mask]
                adjacency &= _meets_cosine_threshold(
                    vectors, queries, members, threshold
                )
                link_counts[queries] += adjacency @ copies[members]
                link_counts[members] += copies[queries] @ adjacency
                src, dst = np.nonzero(adjacency)
                _union_components(roots, queries[src], members[dst])
        return (
            nodes[link_counts > 0],
            link_counts[link_counts > 0],
            nodes[roots[link_counts > 0]],
        )

    lists = F.posexplode(F.array_prepend("probes", F.col("home"))).alias("stop", "list")
    assignments = indexed.select(
        "scope", "node", "copies", "embedding", "code", "error", lists
    )
    cell_cols = {"cell": F.xxhash64("scope", "list"), "resides": F.col("stop") == 0}
    tiles = _assign_tiles(
        assignments.withColumns(cell_cols).drop("scope", "stop"), block_rows
    )
    return map_groups(
        tiles, ["cell", "tile"], search_tiles, "node long, links long, root long"
    )


def _assign_tiles(assignments: DataFrame, block_rows: int) -> DataFrame:
    """Add ``tile``, replicating rows to pair each member block of a cell with each query block."""
    is_member = F.col("resides")
    oversized_cells = (
        assignments.groupBy("cell")
        .agg(
            F.ceil(F.count_if(is_member) / block_rows).alias("resident_blocks"),
            F.ceil(F.count_if(~is_member) / block_rows).alias("visitor_blocks"),
        )
        .where("resident_blocks > 1 OR visitor_blocks > 1")
    )
    member_blocks, query_blocks = (
        F.greatest(name, F.lit(1)) for name in ("resident_blocks", "visitor_blocks")
    )
    block = F.pmod(
        F.xxhash64("node"), F.when(is_member, member_blocks).otherwise(query_blocks)
    )
    other_block = F.col("other")
    other_block_ids = F.sequence(
        F.lit(0), F.when(is_member, query_blocks).otherwise(member_blocks) - 1
    )
    tile = F.when(is_member, block * query_blocks + other_block).otherwise(
        other_block * query_blocks + block
    )
    return (
        lookup_join(
            assignments,
            store(oversized_cells, "crowds"),
            "cell",
            row_id="node",
            how="left",
        )
        .withColumn("other", F.explode(other_block_ids))
        .select(*assignments.columns, tile.alias("tile"))
    )


def _iter_tiles(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the query and member row indices of each tile that has both."""
    is_member = batch["resides"].to_numpy(zero_copy_only=False)
    for start, end in pairwise(offsets):
        rows = np.arange(start, end)
        member_mask = is_member[start:end]
        if member_mask.any() and not member_mask.all():
            yield rows[~member_mask], rows[member_mask]


def _meets_cosine_threshold(
    vectors: RaggedArray, queries: np.ndarray, members: np.ndarray, threshold: float
) -> np.ndarray:
    dim = len(vectors[queries[0]])
    similarities = (
        normalize_vectors(vectors.take(queries), dim)
        @ normalize_vectors(vectors.take(members), dim).T
    )
    return similarities >= threshold - _COSINE_TOLERANCE


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge the given edges into ``roots`` in place (union-find), using the lowest row as root."""
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
        src, dst = roots[src], roots[dst]
        src, dst = src[src != dst], dst[src != dst]


def _compute_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the ``n_links`` and ``component_id`` of each linked ``digest``."""
    degrees = (
        links.groupBy("node").agg(F.sum("links").alias("n_links")).where("n_links > 0")
    )
    linked_nodes = (
        nodes.select("digest", "node", "least_id")
        .join(degrees, "node")
        .join(find_connected_components(links.select("node", "root")), "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
    )
    linked_nodes = store(linked_nodes, "components")
    component_ids = store(
        linked_nodes.groupBy("root").agg(F.min("least_id").alias("component_id")),
        "names",
    )
    return lookup_join(linked_nodes, component_ids, "root", row_id="node").select(
        "digest", "n_links", "component_id"
    )
