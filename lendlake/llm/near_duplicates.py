"""Cluster near-duplicate documents, using Order MinHash for candidates and alignment to verify.

Exact duplicates are first collapsed into one node. Nodes with a matching sketch share a bucket, and
the clusters are the connected components of all similar pairs within buckets. Bucket size is not
capped, but candidate pairs are never materialized: each task processes a block of a bucket and
returns only the edges that merge two clusters.

Buckets too large for one block are hash-partitioned into several. A large group of near duplicates
fills many such buckets, each partitioned differently, so this first pass connects most of the group
in linear time. A second pass compares only the nodes still outside their bucket's main (largest)
cluster against the bucket's other blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.linking import replicate_to_tiles, assign_clusters
from lendlake.llm.order_minhash import OrderMinHash
from lendlake.llm.tasks import (
    to_list_array,
    to_numpy_arrays,
    apply_text_udf,
    sanitise_text,
)
from lendlake.llm.words import spaced_words
from lendlake.operators.components import component_labels
from lendlake.operators.lookup import lookup_join
from lendlake.sources.scratch import materialize, materialize_with_metrics

# Target average number of words per block. Each text counts as at least _MIN_WORDS words.
WORDS_PER_BLOCK = 200_000
_MIN_WORDS = 500


def cluster_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return `doc_id`, `cluster_id` (the cluster's minimum id), `cluster_size` and `kept` per row.

    Whole texts are compared as case-insensitive, whitespace-separated words. A text shorter than
    one shingle only matches texts with the same words, so null, empty and blank texts form one
    cluster. Each row is clustered by its own text, even if its id is null or duplicated. `kept`
    flags the row with the minimum id and any exact copies of that row. Other columns are ignored.
    """
    return _assign_cluster_ids(docs, method).select(
        "row.doc_id",
        F.col("leader.doc_id").alias("cluster_id"),
        F.col("class_size").alias("cluster_size"),
        (F.col("row") == F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep exactly one row per cluster, the one with the minimum id, with all its columns."""
    _, nodes = _compute_sketches(docs, method)
    clusters = assign_clusters(
        nodes.drop("keys"), _find_duplicate_edges(docs, nodes, method)
    )
    leaders = materialize(
        clusters.filter("first = leader").select(F.col("first").alias("row"))
    )
    return _fetch_content(docs, F.struct("*"), leaders).select("content.*")


def _assign_cluster_ids(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    sketched_rows, nodes = _compute_sketches(docs, method)
    clusters = assign_clusters(
        nodes.drop("keys"), _find_duplicate_edges(docs, nodes, method)
    )
    clusters_by_digest = clusters.select("first.digest", "leader", "class_size")
    return lookup_join(
        sketched_rows.select("row", "row.digest"),
        clusters_by_digest,
        "digest",
        spread_by="row",
    )


def _row_key() -> Column:
    """Build the composite key that identifies a row and sorts null ids last."""
    digest = F.unhex(F.md5(sanitise_text())).alias("digest")
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", digest).alias(
        "row"
    )


def _compute_sketches(
    docs: DataFrame, method: OrderMinHash
) -> tuple[DataFrame, DataFrame]:
    """Return all rows with their sketches, and a table with one `node` per distinct text.

    Each node has its `first` row key, number of `copies`, `weight` and sketch `keys`.
    """

    def sketch_texts(texts: pa.Array) -> pa.StructArray:
        words = to_numpy_arrays(_hash_words(texts))
        keys = [method.sketch(method.shingles(text)) for text in words]
        fields = pa.array(map(len, words), pa.int32()), pa.array(
            keys, pa.list_(pa.int64())
        )
        return pa.StructArray.from_arrays(fields, ["words", "keys"])

    sketches = apply_text_udf(
        docs.sparkSession, sketch_texts, "struct<words int, keys array<long>>"
    )
    sketched_rows = materialize(docs.select(_row_key(), sketches.alias("sketch")))
    texts = sketched_rows.groupBy("row.digest").agg(
        F.min("row").alias("first"),
        F.count("*").alias("copies"),
        F.greatest(F.first("sketch.words"), F.lit(_MIN_WORDS)).alias("weight"),
        F.first("sketch.keys").alias("keys"),
    )
    nodes = texts.drop("digest").withColumn("node", F.monotonically_increasing_id())
    return sketched_rows, materialize(nodes)


def _find_duplicate_edges(
    docs: DataFrame, nodes: DataFrame, method: OrderMinHash
) -> DataFrame:
    members, metrics = materialize_with_metrics(
        _get_bucket_members(nodes), blocks=F.max("blocks")
    )
    candidates = nodes.join(members.select("node"), "node", "left_semi")
    texts = _fetch_content(
        docs, F.col("text"), materialize(candidates.selectExpr("first AS row", "node"))
    )
    word_hashes = apply_text_udf(docs.sparkSession, _hash_words, "array<int>").alias(
        "words"
    )
    words = materialize(
        texts.withColumnRenamed("content", "text").select("node", word_hashes)
    )

    block = F.pmod(F.xxhash64("bucket", "node"), "blocks")
    blocks = members.withColumns({"low": block, "high": block, "known": F.col("node")})
    edges = materialize(_verify_candidates(blocks, words, method))
    if (metrics["blocks"] or 1) == 1:
        return edges
    tiles = _build_unresolved_tiles(members.filter("blocks > 1"), edges, words, method)
    return edges.union(_verify_candidates(tiles, words, method))


def _get_bucket_members(nodes: DataFrame) -> DataFrame:
    """Return `bucket`, `blocks`, `node` and `weight` for each member of a multi-node bucket.

    The bucket id is a hash of its members, so sketch keys with the same nodes yield one bucket.
    """
    node_keys = nodes.select(F.explode("keys").alias("key"), "node", "weight")
    buckets = materialize(
        node_keys.groupBy("key")
        .agg(
            F.count("*").alias("members"),
            F.bit_xor(F.xxhash64("node")).alias("bucket"),
            _num_blocks(F.sum("weight")).alias("blocks"),
        )
        .filter("members > 1")
    )
    members = lookup_join(
        node_keys, buckets, "key", "inner", spread_by="node", exploded=True
    )
    return members.select("bucket", "blocks", "node", "weight").distinct()


def _build_unresolved_tiles(
    members: DataFrame, edges: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Build tiles comparing each bucket's unresolved nodes with each other and its main cluster.

    Unresolved nodes (those outside the main cluster) occupy the first blocks. Blocks of the main
    cluster do not need to be compared with each other.
    """
    candidates = members.join(
        _find_isolated_members(members, words, method), "node", "left_anti"
    )
    labelled = materialize(
        candidates.join(component_labels(edges), "node", "left").select(
            "bucket", "node", "weight", F.coalesce("label", "node").alias("known")
        )
    )
    bucket_layouts = materialize(
        labelled.groupBy("bucket", "known")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max_by("known", "weight").alias("main"),
            _num_blocks(F.max("weight")).alias("main_blocks"),
            _num_blocks(F.sum("weight") - F.max("weight")).alias("stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    node_hash = F.xxhash64("node")
    unresolved_blocks = F.col("stray_blocks")
    main_blocks = F.col("main_blocks")
    is_main = F.col("known") == F.col("main")
    block = F.when(
        is_main, unresolved_blocks + F.pmod(node_hash, main_blocks)
    ).otherwise(F.pmod(node_hash, unresolved_blocks))
    partitioned = lookup_join(
        labelled, bucket_layouts, "bucket", "inner", spread_by="node"
    ).withColumn("block", block)
    tiles = replicate_to_tiles(
        partitioned,
        F.when(is_main, unresolved_blocks).otherwise(unresolved_blocks + main_blocks),
    )
    # Every tile compares all of its rows, so pairing a block with itself is redundant.
    return tiles.filter("low < high")


def _find_isolated_members(
    members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return the members that have too many unique shingles to be similar to any other member.

    This prunes buckets of otherwise unrelated documents that share a boilerplate passage.
    """

    @F.arrow_udf("array<long>")
    def compute_shingles(texts: pa.Array) -> pa.Array:
        shingles = [
            method.shingles(text).view(np.int64) for text in to_numpy_arrays(texts)
        ]
        return pa.array(shingles, pa.list_(pa.int64()))

    texts = words.join(members.select("node"), "node", "left_semi")
    return (
        texts.select("node", compute_shingles("words").alias("shingles"))
        .select(
            "node",
            F.size("shingles").alias("length"),
            F.explode("shingles").alias("shingle"),
        )
        .groupBy("shingle")
        .agg(
            F.min("node").alias("node"),
            F.max("node").alias("last"),
            F.max("length").alias("of"),
        )
        .filter("node = last")
        .groupBy("node", "of")
        .count()
        .filter((F.col("of") - F.col("count")) / F.col("of") < method.threshold)
        .select("node")
    )


def _verify_candidates(
    tiles: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return edges connecting each tile's similar nodes, skipping pairs in one `known` cluster."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = [method.shingles(text) for text in to_numpy_arrays(tile["words"])]
        pairs = np.array(
            list(method.links(shingles, tile["known"].to_numpy())), int
        ).reshape(-1, 2)
        return pa.table(list(tile["node"].to_numpy()[pairs.T]), ["a", "b"])

    # Use a sort-merge join: both sides grow with the corpus, and the word arrays are too large for
    # a hash join.
    return (
        tiles.select("bucket", "low", "high", "node", "known")
        .join(words.hint("merge"), "node")
        .groupBy("bucket", "low", "high")
        .applyInArrow(find_tile_edges, "a long, b long")
    )


def _fetch_content(docs: DataFrame, content: Column, row_keys: DataFrame) -> DataFrame:
    """Join `content` to each `row` in `row_keys` and deduplicate, shuffling the documents once.

    Deduplication needs that shuffle anyway, so `row_keys` is never broadcast.
    """
    keyed_docs = docs.select(_row_key(), content.alias("content"))
    return row_keys.hint("merge").join(keyed_docs, "row").dropDuplicates(["row"])


def _hash_words(texts: pa.Array) -> pa.ListArray:
    words = spaced_words(texts)
    return to_list_array(words.offsets, words.hashes().astype(np.int32))


def _num_blocks(weight: Column) -> Column:
    return F.ceil(weight / WORDS_PER_BLOCK).cast("int")
