"""Tests that the many-to-one lookup join matches a plain join under any strategy and handles skew."""

import pytest
from pyspark.sql import functions as F

from lendlake.operators.lookup import flag_matches, lookup_join
from lendlake.operators.sizes import should_broadcast, materialise_for_size_estimate
from lendlake.operators.skew import find_hot_keys, gather
from lendlake.sources.scratch import materialize
from tests.support import assert_same_rows, get_executed_plan, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
SHUFFLE_JOIN_SETTINGS = {
    BROADCAST_THRESHOLD_KEY: -1,
    "spark.sql.adaptive.enabled": False,
}


@pytest.fixture(scope="module")
def rows(spark):
    """Return 90,000 skewed rows: a third have key 0 and a few have a null key."""
    key = F.expr("CASE WHEN id % 3 = 0 THEN 0 WHEN id % 100 != 1 THEN id % 5000 END")
    return materialize(spark.range(90_000).select("id", key.alias("key")))


@pytest.fixture(scope="module")
def table(spark):
    even_keys_df = spark.range(0, 40_000, 2).toDF("key")
    return materialize(even_keys_df.withColumn("value", F.xxhash64("key")))


def largest_task_share(df) -> float:
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["10m", -1])
def test_lookup_join_matches_plain_join(spark, rows, table, how, threshold):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        joined_df = lookup_join(rows, table, "key", how, spread_by="id")
        assert ("Broadcast" in get_executed_plan(joined_df)) == (threshold != -1)
        assert_same_rows(
            joined_df, rows.join(table, "key", how).select(joined_df.columns)
        )


def test_hot_key_is_spread_across_partitions(spark, rows, table):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        assert largest_task_share(rows.join(table, "key", "left")) > 1 / 3
        assert (
            largest_task_share(lookup_join(rows, table, "key", spread_by="id")) < 1 / 5
        )


def test_hot_keys_are_replicated_in_proportion_to_frequency(spark):
    key_expr = "CASE WHEN id < 2000000 THEN 0 WHEN id < 2200000 THEN 1 WHEN id < 2230000 THEN 2 END"
    keys_df = spark.range(6_000_000).selectExpr(f"coalesce({key_expr}, id) AS key")
    replica_counts_df = (
        find_hot_keys(keys_df).repeat(spark.range(4).toDF("key")).groupBy("key").count()
    )
    assert dict(replica_counts_df.collect()) == {
        0: pytest.approx(43, abs=2),
        1: 5,
        2: 1,
        3: 1,
    }


def test_hot_key_sampling_is_cached(rows, table, monkeypatch):
    assert find_hot_keys(rows.select("key"))
    assert not find_hot_keys(rows.select("id")) and not find_hot_keys(
        table.select("key")
    )
    monkeypatch.setattr(type(rows), "sample", None)
    assert find_hot_keys(rows.select("key"))


def test_gather_splits_only_hot_key_across_partitions(spark, rows):
    with settings(spark, SHUFFLE_JOIN_SETTINGS):
        repartitioned_df = gather(rows, rows.select("key"), spread_by="id")
        key_partitions_df = repartitioned_df.select(
            "key", F.spark_partition_id()
        ).distinct()
        assert largest_task_share(repartitioned_df) < 1 / 5
        assert_same_rows(
            key_partitions_df.groupBy("key").count().filter("count > 1").select("key"),
            [(0,)],
        )


def test_small_input_prefilters_large_lookup_table_with_semi_join(spark, table):
    small_df = materialize(
        spark.range(5, numPartitions=1).withColumn("key", F.col("id"))
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "5k"}):
        joined_df = lookup_join(small_df, table, "key", spread_by="id")
        assert "LeftSemi, BuildRight" in get_executed_plan(joined_df)
        assert_same_rows(
            joined_df, small_df.join(table, "key", "left").select(joined_df.columns)
        )


def test_exploded_input_is_not_broadcast(spark, table):
    exploded_df = spark.range(1).select(
        F.explode(F.sequence("id", F.lit(100_000))).alias("key")
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "5k"}):
        joined_df = lookup_join(
            exploded_df, table, "key", spread_by="key", exploded=True
        )
        assert "Broadcast" not in get_executed_plan(joined_df)


@pytest.mark.parametrize("usually", [True, False])
@pytest.mark.parametrize("threshold", ["10m", "60k", -1])
def test_flag_matches_result_is_independent_of_match_hint(
    spark, rows, table, usually, threshold
):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        flagged_df = flag_matches(
            rows, table.select("key"), "known", usually=usually, spread_by="id"
        )
        assert ("Exchange hashpartitioning" in get_executed_plan(flagged_df)) == (
            threshold == -1
        )
        correct_count = F.count_if(F.col("known").eqNullSafe(F.col("key") % 2 == 0))
        assert_same_rows(
            flagged_df.agg(F.count("*"), correct_count), [(90_000, 90_000)]
        )


def test_table_near_threshold_is_broadcast_only_for_much_larger_input(spark):
    lookup_df = spark.range(1_000_000).toDF("key")
    for size, expected in [
        (1_000_000, "ShuffledHashJoin"),
        (100_000_000, "BroadcastHashJoin"),
    ]:
        input_df = spark.range(size).toDF("key")
        assert expected in get_executed_plan(
            lookup_join(input_df, lookup_df, "key", "left_anti", spread_by="key")
        )


def test_shuffled_hash_join_is_used_only_for_small_partitions(spark):
    df = spark.range(5_000_000).toDF("key")
    for num_partitions, expected in [(8, "SortMergeJoin"), (64, "ShuffledHashJoin")]:
        with settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            assert expected in get_executed_plan(
                lookup_join(df, df, "key", "left_anti", spread_by="key")
            )


def test_small_aggregate_is_broadcastable_once_materialized(spark, rows):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "20k"}):
        totals_df = rows.groupBy((F.col("id") % 2).alias("parity")).count()
        assert not should_broadcast(totals_df, rows)
        assert should_broadcast(materialise_for_size_estimate(totals_df), rows)
