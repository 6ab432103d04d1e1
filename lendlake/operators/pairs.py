"""Find frequently co-occurring items without enumerating all pairs of a large basket.

Two items share two baskets exactly when they lie on a 4-cycle in the bipartite item-basket graph.
Each cycle is enumerated only from its highest-degree vertex (Chiba and Nishizeki, 1985; Wang et
al., 2019). The cost per entry is then the smaller of its basket's size and its item's frequency,
so neither a very large basket nor an item that is in every basket causes a quadratic blowup.

Any vertex ordering gives the same result. So a large basket whose overlaps with others contain
more pairs than the basket itself is ranked lowest, and enumerated like a small one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.lookup import lookup_join
from lendlake.sources.scratch import materialize, materialize_with_metrics

# Baskets up to this size rank below every item in the vertex ordering.
SMALL_BASKET_SIZE = 32
# Approximate number of right-side rows per block when a group is self-joined.
PARTNERS_PER_BLOCK = 1_000
# Overlaps are estimated from a 1-in-N item sample. This affects the strategy, never the result.
SAMPLED_ITEMS = 4


def find_frequent_pairs(
    rows: DataFrame,
    basket_cols: Sequence[str],
    item_col: str,
    small_basket_size: int = SMALL_BASKET_SIZE,
) -> DataFrame:
    """Return item pairs `a` < `b` in two or more baskets, with the count `together` and `lift`."""
    entries = materialize(rows.select(*basket_cols, item_col).distinct())
    # Use numeric surrogate keys for baskets and items in the many shuffles and sorts that follow.
    surrogate_key = F.monotonically_increasing_id()
    basket_sizes = (
        entries.groupBy(*basket_cols)
        .agg(F.count("*").alias("size"))
        .withColumn("basket", surrogate_key)
    )
    basket_sizes, basket_metrics = materialize_with_metrics(
        basket_sizes, number=F.count("*"), largest=F.max("size")
    )
    frequencies = entries.groupBy(item_col).agg(F.count("*").alias("frequency"))
    items = materialize(
        frequencies.filter("frequency > 1").withColumn("item", surrogate_key)
    )

    ranked = lookup_join(
        entries, items, item_col, "inner", spread_by=F.struct(*basket_cols)
    )
    ranked = lookup_join(
        ranked,
        basket_sizes.filter("size > 1"),
        basket_cols,
        "inner",
        spread_by="item",
        keys_from=entries,
    )
    ranked = _rank_baskets(ranked, F.col("size"), small_basket_size)

    if (basket_metrics["largest"] or 0) <= small_basket_size:
        pairs = _generate_pairs_by_item(ranked)
    else:
        flagged = lookup_join(
            ranked, _find_high_overlap_baskets(ranked), "basket", spread_by="item"
        )
        ranked = _rank_baskets(
            flagged,
            F.when(F.col("crowded"), 0).otherwise(F.col("size")),
            small_basket_size,
        )
        # Each count is a lower bound, and the one from the highest-ranked vertex is exact.
        pair_counts = _generate_pairs_by_item(ranked).unionByName(
            _found_from_baskets(ranked)
        )
        pairs = pair_counts.groupBy("a", "b").agg(F.max("together").alias("together"))
    return _with_lift(materialize(pairs), items, basket_metrics["number"])


def _rank_baskets(
    entries: DataFrame, rank: Column, small_basket_size: int
) -> DataFrame:
    """Add each entry's basket `rank`, and `item_leads`: whether its item outranks the basket."""
    item_leads = (rank <= F.greatest("frequency", F.lit(small_basket_size))).alias(
        "item_leads"
    )
    vertex_cols = ["basket", "size", "item", "frequency"]
    return materialize(entries.select(*vertex_cols, rank.alias("rank"), item_leads))


def _find_high_overlap_baskets(ranked: DataFrame) -> DataFrame:
    """Return baskets whose overlaps with others have an estimated pair count above their own."""
    sampled = ranked.filter(F.xxhash64("item") % SAMPLED_ITEMS == 0)
    overlaps = (
        _find_shared_items(sampled)
        .groupBy("basket", "rank", "other", "other_rank")
        .count()
    )
    both_baskets = F.stack(F.lit(2), "basket", "rank", "other", "other_rank").alias(
        "basket", "size"
    )
    estimated_overlap_pairs = (
        F.sum(F.col("count") * (F.col("count") - 1.0)) * SAMPLED_ITEMS**2
    )
    return materialize(
        overlaps.filter("count > 1")
        .select(both_baskets, "count")
        .groupBy("basket")
        .agg((estimated_overlap_pairs > F.max("size") ** 2).alias("crowded"))
        .filter("crowded")
    )


def _generate_pairs_by_item(ranked: DataFrame) -> DataFrame:
    """Pair each item with the less frequent items in the baskets that it outranks."""
    anchors = ranked.filter("item_leads").select("basket", "size", "frequency", "item")
    other_items = ranked.select(anchors.columns).toDF(
        "basket", "size", "other_frequency", "other"
    )
    return (
        _block_join(anchors, other_items, ["basket"], "size")
        .filter("(frequency, item) > (other_frequency, other)")
        .groupBy(
            F.least("item", "other").alias("a"), F.greatest("item", "other").alias("b")
        )
        .agg(F.count("*").alias("together"))
        .filter("together > 1")
    )


def _found_from_baskets(ranked: DataFrame) -> DataFrame:
    """Intersect large baskets with lower-ranked ones; any two shared items form a frequent pair."""
    basket_pair_cols = ["basket", "other"]
    shared_items = materialize(
        _find_shared_items(ranked).select(*basket_pair_cols, "item")
    )
    overlaps = (
        shared_items.groupBy(basket_pair_cols)
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    overlap_items = lookup_join(
        shared_items, overlaps, basket_pair_cols, "inner", spread_by="item"
    )
    overlap_items = materialize(overlap_items.withColumnRenamed("other", "second"))
    return (
        _block_join(
            overlap_items,
            overlap_items.withColumnRenamed("item", "other"),
            ["basket", "second"],
            "size",
        )
        .filter("item < other")
        .groupBy(F.col("item").alias("a"), F.col("other").alias("b"), "basket")
        .agg((F.count("*") + 1).alias("together"))
        .drop("basket")
    )


def _find_shared_items(ranked: DataFrame) -> DataFrame:
    """Join each `item` that its `basket` outranks to every lower-ranked `other` basket with it."""
    anchors = ranked.filter("NOT item_leads").select(
        "item", "frequency", "rank", "basket"
    )
    other_baskets = ranked.select(anchors.columns).toDF(
        "item", "frequency", "other_rank", "other"
    )
    joined = _block_join(anchors, other_baskets, ["item"], "frequency")
    return joined.filter("(rank, basket) > (other_rank, other)")


def _block_join(
    rows: DataFrame, right_df: DataFrame, join_keys: list[str], group_size_col: str
) -> DataFrame:
    """Join on `join_keys`, hashing `right_df` into blocks by `other` and replicating `rows`."""
    num_blocks = F.ceil(F.col(group_size_col) / PARTNERS_PER_BLOCK)
    replicated = rows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    salted = right_df.withColumn("block", F.pmod(F.xxhash64("other"), num_blocks)).drop(
        group_size_col
    )
    # A broadcast join would leave all the work in the few tasks that scan `rows`.
    return replicated.join(salted.hint("merge"), [*join_keys, "block"])


def _with_lift(pairs: DataFrame, items: DataFrame, num_baskets: int) -> DataFrame:
    """Map surrogate keys back to item values, and add `lift`: observed over expected count."""
    joined = lookup_join(pairs, items.toDF("one", "with_a", "a"), "a", spread_by="b")
    joined = lookup_join(
        joined, items.toDF("other", "with_b", "b"), "b", spread_by="a", keys_from=pairs
    )
    lift = (
        F.col("together")
        * float(num_baskets)
        / (F.col("with_a").cast("double") * F.col("with_b"))
    )
    result = joined.select(
        F.least("one", "other"), F.greatest("one", "other"), "together", lift
    )
    return result.toDF("a", "b", "together", "lift")
