"""Community detection in bipartite graphs by modularity-maximising label propagation.

The two sides alternate, moving each node to the community with the highest modularity gain (Barber
and Clark, 2009). Nodes on one side are independent, so a whole side can be updated in parallel.
That alone converges to a local optimum with many tiny communities, so each iteration also merges
small communities into larger ones (Liu and Murata, 2010).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.lookup import lookup_join
from lendlake.operators.sizes import prepare_shuffle_join, get_shuffle_partitions
from lendlake.operators.skew import SALT_COLUMN, HotKeys, find_hot_keys
from lendlake.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
)


def find_communities(edges: DataFrame, min_gain: float) -> tuple[DataFrame, DataFrame]:
    """Detect communities in `edges`, which has one (`left`, `right`, `weight`) row per node pair.

    Returns the left and right nodes, each with its community `label` and weighted `degree`.
    Stops when an iteration improves modularity by no more than `min_gain`.
    """
    if min_gain <= 0:
        raise ValueError("The least gain must be positive.")
    edges, metrics = materialize_with_metrics(edges, total=F.sum("weight"))
    total_weight = metrics["total"] or 1
    right_nodes = _compute_degrees(edges, "right").toDF("right", "degree")
    right_nodes = materialize(right_nodes.withColumn("label", F.xxhash64("right")))
    enriched_edges = lookup_join(
        edges, _compute_degrees(edges, "left"), "left", spread_by="right"
    )
    enriched_edges = lookup_join(
        enriched_edges,
        _compute_degrees(edges, "right"),
        "right",
        spread_by="left",
        keys_from=edges,
    )
    edges = materialize(enriched_edges)
    with _PartitionedEdges(edges, "left", "right") as by_left, _PartitionedEdges(
        edges, "right", "left"
    ) as by_right:
        left_checkpoint = IterationCheckpoint(gain=F.sum("gain"))
        right_checkpoint = IterationCheckpoint(gain=F.sum("gain"))
        modularity = 0.0
        while True:
            left_nodes = left_checkpoint.save(
                _reassign_labels(by_left, by_right, right_nodes, total_weight)
            )
            right_nodes = right_checkpoint.save(
                _reassign_labels(by_right, by_left, left_nodes, total_weight)
            )
            prev_modularity, modularity = (
                modularity,
                (right_checkpoint.measured["gain"] or 0) / total_weight,
            )
            if modularity - prev_modularity <= min_gain:
                return left_nodes.drop("gain"), right_nodes.drop("gain")
            right_nodes = _merge_communities(
                left_nodes,
                right_nodes,
                _inter_community_weights(left_nodes, right_nodes, by_left, by_right),
                total_weight,
            )


class _PartitionedEdges:
    """Cached edges, partitioned by the nodes of one side. Hot keys are detected once and salted."""

    def __init__(self, edges: DataFrame, side: str, other: str):
        self.side = side
        self._hot = find_hot_keys(edges.select(side)) or HotKeys(F.lit(1))
        self._partitions = get_shuffle_partitions(edges)
        self.edges = self.gather(edges, spread_by=other).sortWithinPartitions(
            side, SALT_COLUMN
        )

    def __enter__(self) -> _PartitionedEdges:
        self.edges.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.edges.unpersist()

    def gather(self, df: DataFrame, spread_by: str) -> DataFrame:
        """Salt and repartition `df`, which has one row per edge, the same way as this side's edges."""
        return self._hot.spread(df, spread_by).repartition(
            self._partitions, self.side, SALT_COLUMN
        )

    def attach(self, partitioned_df: DataFrame, nodes: DataFrame) -> DataFrame:
        """Join this side's node columns onto the output of `gather` without reshuffling it."""
        return partitioned_df.join(
            prepare_shuffle_join(self._hot.repeat(nodes)), [self.side, SALT_COLUMN]
        )


def _compute_degrees(edges: DataFrame, side: str) -> DataFrame:
    return edges.groupBy(side).agg(F.sum("weight").alias(f"{side}_degree"))


def _reassign_labels(
    active: _PartitionedEdges,
    fixed: _PartitionedEdges,
    fixed_nodes: DataFrame,
    total_weight: int,
) -> DataFrame:
    """Assign each active node the label with the highest gain (observed minus expected weight)."""
    side, other = active.side, fixed.side
    volumes = fixed_nodes.groupBy("label").agg(F.sum("degree").alias("volume"))
    labels = lookup_join(
        fixed_nodes.select(other, "label"), volumes, "label", spread_by=other
    )
    labelled_edges = fixed.attach(fixed.edges, labels).select(
        side, "weight", F.col(f"{side}_degree").alias("degree"), "label", "volume"
    )
    gain = F.col("weight") - F.col("degree") * (F.col("volume") / total_weight)
    return (
        active.gather(labelled_edges, spread_by="label")
        .groupBy(side, SALT_COLUMN, "degree", "label", "volume")
        .agg(F.sum("weight").alias("weight"))
        .groupBy(side, "degree")
        .agg(_best_label("label", gain).alias("label"), F.max(gain).alias("gain"))
    )


def _merge_communities(
    left_nodes: DataFrame,
    right_nodes: DataFrame,
    community_edges: DataFrame,
    total_weight: int,
) -> DataFrame:
    """Merge each community into its best partner, if larger, and return the relabelled right nodes."""
    volumes = materialize(
        left_nodes.select(
            "label", F.col("degree").alias("left"), F.lit(0).alias("right")
        )
        .union(right_nodes.select("label", F.lit(0), "degree"))
        .groupBy("label")
        .agg(F.sum("left").cast("double").alias("left"), F.sum("right").alias("right"))
    )
    partner_volumes = volumes.toDF("partner", "their_left", "their_right")
    pairs = lookup_join(community_edges, volumes, "label", spread_by="partner")
    pairs = lookup_join(
        pairs, partner_volumes, "partner", spread_by="label", keys_from=community_edges
    )
    gain = (
        F.col("weight")
        - F.expr("left * their_right + right * their_left") / total_weight
    )
    is_larger = F.expr("(their_left + their_right, partner) > (left + right, label)")
    both_directions = F.stack(
        F.lit(2), "label", "partner", is_larger, "partner", "label", ~is_larger
    )
    merge_candidates = materialize(
        pairs.filter(gain > 0)
        .select(
            both_directions.alias("label", "partner", "is_larger"), gain.alias("gain")
        )
        .groupBy("label")
        .agg(
            _best_label("partner", F.col("gain"), only_if=F.col("is_larger")).alias(
                "partner"
            )
        )
        .dropna()
    )
    # A community that is itself a merge source cannot be a merge target.
    merge_sources = merge_candidates.select(F.col("label").alias("partner"))
    merges = lookup_join(
        merge_candidates, merge_sources, "partner", "left_anti", spread_by="label"
    )
    new_label = F.coalesce("partner", "label").alias("label")
    joined_df = lookup_join(right_nodes, merges, "label", spread_by="right")
    return materialize(joined_df.select("right", "degree", new_label))


def _inter_community_weights(
    left_nodes: DataFrame,
    right_nodes: DataFrame,
    by_left: _PartitionedEdges,
    by_right: _PartitionedEdges,
) -> DataFrame:
    """Sum the edge weights between each pair of communities, ordered so `label` < `partner`."""
    labelled_edges = by_left.attach(
        by_left.edges, left_nodes.selectExpr("left", "label AS a")
    )
    return materialize(
        by_right.attach(
            by_right.gather(labelled_edges, "left"),
            right_nodes.selectExpr("right", "label AS b"),
        )
        .filter(F.col("a") != F.col("b"))
        .groupBy(
            F.least("a", "b").alias("label"), F.greatest("a", "b").alias("partner")
        )
        .agg(F.sum("weight").alias("weight"))
    )


def _best_label(label_col: str, gain: Column, only_if: Column | bool = True) -> Column:
    """Select the label with the highest gain, breaking ties deterministically by hash."""
    return F.max_by(
        F.when(F.lit(only_if), F.col(label_col)), gain + F.hash(label_col) * 1e-16
    )
