"""Tiling and clustering helpers shared by text and embedding near-duplicate detection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.components import component_labels
from lendlake.operators.lookup import lookup_join
from lendlake.sources.scratch import materialize


def replicate_to_tiles(df: DataFrame, num_partners: Column | str) -> DataFrame:
    """Replicate each row to pair its `block` with the first `num_partners` blocks of its bucket.

    A tile is a pair of blocks, `low` and `high`. Tiling allows an all-pairs comparison of a bucket
    of any size, without a task holding more than two of its blocks or shuffling any row pairs.
    """
    num_partners = (
        F.col(num_partners) if isinstance(num_partners, str) else num_partners
    )
    replicated = df.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), num_partners - 1))
    )
    tile_columns = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    return replicated.withColumns(tile_columns).drop("partner")


def assign_clusters(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add the `leader` and `class_size` of each node's cluster (connected component of `edges`).

    `leader` is the minimum `first` in the cluster, and `class_size` is the sum of its `copies`.
    """
    labels = component_labels(edges)
    clusters = materialize(
        nodes.join(labels, "node")
        .groupBy("label")
        .agg(F.min("first").alias("leader"), F.sum("copies").alias("class_size"))
    )
    assignments = lookup_join(labels, clusters, "label", spread_by="node").drop("label")
    singleton_defaults = {"leader": "first", "class_size": "copies"}
    return nodes.join(assignments, "node", "left").withColumns(
        {
            name: F.coalesce(name, fallback)
            for name, fallback in singleton_defaults.items()
        }
    )
