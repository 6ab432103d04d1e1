"""Tests for serial numbering and window-style operators across partition boundaries."""

import pytest
from pyspark.sql import functions as F

from lendlake.operators.ordering import (
    assign_serial,
    first_per_key,
    last_per_key,
    with_offset_values,
    with_running_aggregate,
)
from tests.support import assert_same_rows


def test_serial_numbers_follow_sort_order_without_gaps(spark, large):
    words_df = spark.range(500, numPartitions=7).select(
        F.col("id").cast("string").alias("word")
    )
    sorted_words = sorted(map(str, range(500)), reverse=True)
    numbered_df = assign_serial(words_df, [F.desc("word")], "no", start=2**40)
    assert_same_rows(
        numbered_df.select("no", "word"), enumerate(sorted_words, start=2**40)
    )


@pytest.mark.parametrize("offset", [-1, 1, 6])
def test_offset_values_cross_block_boundaries(spark, large, offset):
    numbered_df = spark.range(1, 21).withColumn("square", F.col("id") * F.col("id"))
    assert_same_rows(
        with_offset_values(numbered_df, "id", offset, other="square").select(
            "id", "other"
        ),
        [
            (n, (n + offset) ** 2 if 1 <= n + offset <= 20 else None)
            for n in range(1, 21)
        ],
    )


def test_running_max_carries_across_all_null_blocks(spark, large):
    values = {("a", 2): 5, ("a", 3): 1, ("a", 16): 7, (None, 8): 6}
    rows = [
        (key, seq, values.get((key, seq)))
        for key in ("a", "b", None)
        for seq in [*range(20), 99]
    ]
    df = spark.createDataFrame(rows, "key string, no int, mark int")

    def compute_running_max(key, seq):
        window_values = [
            value
            for (row_key, row_seq), value in values.items()
            if row_key == key and row_seq <= seq
        ]
        return max(window_values, default=None)

    assert_same_rows(
        with_running_aggregate(df, "key", "no", F.max, reached=F.col("mark")),
        [(key, seq, value, compute_running_max(key, seq)) for key, seq, value in rows],
    )


def test_first_and_last_per_key_return_entire_rows(spark):
    rows = [
        ("a", 2, None),
        ("a", 1, "z"),
        ("a", 1, "z"),
        (None, 4, "y"),
        (None, 3, None),
    ]
    df = spark.createDataFrame(rows, "key string, turn int, value string")
    assert_same_rows(
        first_per_key(df, ["key"], ["turn"]), [("a", 1, "z"), (None, 3, None)]
    )
    assert_same_rows(
        last_per_key(df, ["key"], ["turn"]), [("a", 2, None), (None, 4, "y")]
    )
