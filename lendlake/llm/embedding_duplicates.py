"""Near-duplicate embedding detection: LSH over binary codes, verified by cosine similarity."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.linking import replicate_to_tiles, assign_clusters
from lendlake.llm.quantisation import HammingCodes, normalise_vectors
from lendlake.llm.sampling import bounded_sample
from lendlake.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ship_package,
    slice_by_weight,
)
from lendlake.operators.lookup import lookup_join
from lendlake.operators.sizes import get_shuffle_partitions
from lendlake.sources.scratch import materialize, materialize_with_metrics

# Target bucket size from random collisions. Keys gain one bit each time the largest label doubles.
VECTORS_PER_BUCKET = 128
VECTORS_PER_BLOCK = 512
_FEWEST_KEY_BITS, _MOST_KEY_BITS = 12, 30
# Small tiles are batched into cells of about this many rows.
_ROWS_PER_CELL = 4_096
_PAIRS_PER_BATCH = 1 << 14
_TILE_COLUMNS = ["bucket", "low", "high"]


def cluster_duplicate_embeddings(
    embeddings: DataFrame,
    *,
    threshold: float = 0.93,
    recall: float = 0.99,
    sample_size: int = 10_000,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    `component_id` is the smallest id in the row's connected component. Two rows are linked if they
    share a non-null `label` and their `embedding`s have a cosine similarity of at least `threshold`,
    in double precision. Pairs below the threshold are never linked. The codes are fitted on at most
    `sample_size` vectors to reach `recall` for pairs at the threshold, and higher recall for closer
    pairs; every vector is indexed.

    Identical vectors are deduplicated before comparison. Large buckets are split into tiles, which
    return only a count and one edge per vector, so candidate pairs are never shuffled.

    A vector that is null, empty or zero, or has a null or non-finite component, is never linked,
    nor are vectors of different lengths. Each row counts as a separate vector, even if its id is
    null or duplicated. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("The threshold must lie in (0, 1] and the recall in (0, 1).")
    ship_package(embeddings.sparkSession)
    hashed = embeddings.select(
        "vec_id", "label", "embedding", _embedding_hash().alias("identity")
    )
    nodes = materialize(
        hashed.dropna(subset="identity")
        .groupBy("identity")
        .agg(
            F.min("vec_id").alias("first"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("label", "embedding")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = materialize(
        _find_neighbours(
            nodes, _fit_hamming_codes(nodes, threshold, recall, sample_size), threshold
        )
    )
    counts = edges.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    clusters = assign_clusters(
        nodes.drop("label", "embedding"), edges.select("node", "linked_to")
    )
    cluster_lookup = clusters.join(counts, "node", "left")
    assigned = lookup_join(
        hashed.select("vec_id", "identity"),
        cluster_lookup,
        "identity",
        spread_by="vec_id",
    )
    n_links = F.coalesce(F.col("copies") - 1, F.lit(0)) + F.coalesce(
        "neighbours", F.lit(0)
    )
    component = F.coalesce("leader", "vec_id")
    return assigned.select(
        "vec_id",
        n_links.alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _embedding_hash() -> Column:
    """Return a 128-bit hash of the label and embedding, or null if the row cannot be linked."""
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_valid = (
        F.col("label").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    hashes = (
        F.xxhash64(F.lit(half), "label", "embedding").alias(half)
        for half in ("high", "low")
    )
    return F.when(is_valid, F.struct(*hashes))


def _fit_hamming_codes(
    nodes: DataFrame, threshold: float, recall: float, sample_size: int
) -> HammingCodes:
    (max_label_count,) = nodes.groupBy("label").count().agg(F.max("count")).first()
    key_bits = math.ceil(math.log2((max_label_count or 1) / VECTORS_PER_BUCKET))
    key_bits = min(max(key_bits, _FEWEST_KEY_BITS), _MOST_KEY_BITS)
    sample = bounded_sample(
        nodes.select("embedding"), sample_size, "embedding"
    ).toArrow()[0]
    unit_vectors = np.ones((1, 1))
    if len(sample):
        unit_vectors = normalise_vectors(
            sample, int(np.median(pc.list_value_length(sample)))
        )
    return HammingCodes.fit(unit_vectors, key_bits, threshold, recall)


def _find_neighbours(
    nodes: DataFrame, codes: HammingCodes, threshold: float
) -> DataFrame:
    """Return a `neighbours` row count and a `linked_to` node for each linked `node` in each cell.

    The LSH tables hold only codes. An embedding is joined in only for tiles where it has a candidate.
    """
    tiles, n_rows = _build_lsh_tiles(nodes, codes)
    n_cells = max(math.ceil(n_rows / _ROWS_PER_CELL), 4 * get_shuffle_partitions(nodes))
    cell_id = F.pmod(F.xxhash64(*_TILE_COLUMNS), F.lit(n_cells))
    radius = codes.radius

    def filter_candidates(cell: pa.Table) -> pa.Table:
        cell = _sort_by_tile(cell)
        has_candidate = np.zeros(len(cell), bool)
        for left, right in _iter_candidate_pairs(cell, radius):
            has_candidate[left] = has_candidate[right] = True
        return cell.filter(has_candidate)

    def verify_candidates(cell: pa.Table) -> pa.Table:
        cell = _sort_by_tile(cell)
        unit_vectors = normalise_vectors(cell["embedding"])
        copies = cell["copies"].to_numpy()
        node_ids, node_indices = np.unique(cell["node"].to_numpy(), return_inverse=True)
        neighbour_counts = np.zeros(len(node_ids), np.int64)
        roots = np.arange(len(node_ids))
        for left, right in _iter_candidate_pairs(cell, radius):
            is_similar = (
                np.einsum("ij,ij->i", unit_vectors[left], unit_vectors[right])
                >= threshold
            )
            left, right = left[is_similar], right[is_similar]
            np.add.at(neighbour_counts, node_indices[left], copies[right])
            np.add.at(neighbour_counts, node_indices[right], copies[left])
            roots = _union_components(roots, node_indices[left], node_indices[right])
        edges = pa.table(
            {
                "node": node_ids,
                "neighbours": neighbour_counts,
                "linked_to": node_ids[roots],
            }
        )
        return edges.filter(neighbour_counts > 0)

    return (
        tiles.groupBy(cell_id)
        .applyInArrow(filter_candidates, tiles.schema)
        .join(nodes.select("node", "copies", "embedding"), "node")
        .groupBy(cell_id)
        .applyInArrow(verify_candidates, "node long, neighbours long, linked_to long")
    )


def _build_lsh_tiles(nodes: DataFrame, codes: HammingCodes) -> tuple[DataFrame, int]:
    """Return the tile rows for all buckets with more than one node, and their row count."""
    broadcast_codes = nodes.sparkSession.sparkContext.broadcast(codes)

    @F.arrow_udf("array<int>")
    def encode_vectors(vectors: pa.Array) -> pa.Array:
        keys = broadcast_codes.value.keys(
            normalise_vectors(vectors, len(broadcast_codes.value.centre))
        )
        return to_list_array(np.arange(len(keys) + 1) * keys.shape[1], keys.ravel())

    blocking_key = F.struct("label", F.size("embedding").alias("length")).alias(
        "comparable"
    )
    encoded = materialize(
        nodes.select("node", blocking_key, encode_vectors("embedding").alias("code"))
    )
    entries = encoded.select("*", F.posexplode("code").alias("table", "key"))
    bucket_keys = ["comparable", "table", "key"]
    buckets, metrics = materialize_with_metrics(
        entries.groupBy(bucket_keys)
        .count()
        .filter("count > 1")
        .withColumn("blocks", F.ceil(F.col("count") / VECTORS_PER_BLOCK).cast("int"))
        .withColumn("bucket", F.monotonically_increasing_id()),
        sent=F.sum(F.col("count") * F.col("blocks")),
    )
    members = lookup_join(
        entries, buckets, bucket_keys, "inner", spread_by="node", exploded=True
    )
    tiles = replicate_to_tiles(
        members.withColumn("block", F.pmod(F.hash("node"), "blocks")), "blocks"
    )
    return (
        tiles.select(*_TILE_COLUMNS, "block", "table", "node", "code"),
        metrics["sent"] or 0,
    )


def _sort_by_tile(cell: pa.Table) -> pa.Table:
    return cell.sort_by([(name, "ascending") for name in (*_TILE_COLUMNS, "block")])


def _iter_candidate_pairs(
    cell: pa.Table, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs that share a tile and are within the Hamming radius.

    A pair is emitted only for the first table in which its keys match, so it appears exactly once.
    """
    codes = pc.list_flatten(cell["code"]).to_numpy().reshape(len(cell), -1)
    bucket, low, high, block, table = (
        cell[name].to_numpy() for name in (*_TILE_COLUMNS, "block", "table")
    )
    tile_ends = _find_run_ends(bucket, low, high)
    block_ends = _find_run_ends(bucket, low, high, block)
    right_starts = np.where(low == high, np.arange(len(cell)) + 1, block_ends)
    pair_counts = tile_ends - right_starts
    for batch in slice_by_weight(pair_counts, _PAIRS_PER_BATCH):
        offsets = lengths_to_offsets(pair_counts[batch])
        parent_indices = offsets_to_parent_indices(offsets)
        left = batch.start + parent_indices
        right = right_starts[left] + np.arange(len(left)) - offsets[parent_indices]
        diff_bits = codes[left] ^ codes[right]
        first_matches = np.flatnonzero((diff_bits == 0).argmax(axis=1) == table[left])
        within_radius = first_matches[
            np.bitwise_count(diff_bits[first_matches]).sum(axis=1) <= radius
        ]
        yield left[within_radius], right[within_radius]


def _find_run_ends(*columns: np.ndarray) -> np.ndarray:
    """For each row, return the exclusive end index of its run of equal values."""
    changes = np.flatnonzero(np.diff(columns).any(axis=0)) + 1
    bounds = np.concatenate([[0], changes, [len(columns[0])]])
    return np.repeat(bounds[1:], np.diff(bounds))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges by union-find and return each node's root, the smallest node in its component."""
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots
