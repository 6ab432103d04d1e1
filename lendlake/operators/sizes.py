"""Choose join strategies by size: which side can be broadcast or held in memory.

The threshold is the session's `spark.sql.autoBroadcastJoinThreshold`, and the sizes are Spark's
estimates from the input files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.sources.scratch import materialize

# Size cutoffs, as fractions of the broadcast threshold.
_SAFE_SIZE_FRACTION = 1 / 4
_MIN_PRUNE_FRACTION = 1 / 32


def should_broadcast(df: DataFrame, other_df: DataFrame) -> bool:
    """Return whether `df` is well under the threshold, or within it and much the smaller side.

    Estimates are based on compressed files, so a table near the threshold may have millions of
    rows. Broadcasting those is only worthwhile if it avoids a far larger shuffle.
    """
    threshold = _get_broadcast_threshold(df)
    size = estimate_size_bytes(df)
    return size <= threshold * _SAFE_SIZE_FRACTION or size <= min(
        threshold, estimate_size_bytes(other_df) // 2
    )


def prepare_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a table with one row per key, if it fits in memory.

    If each partition is well under the threshold, a hash join avoids sorting either side. The hint
    also overrides a broadcast that Spark would choose from the size estimate alone. A larger table
    falls back to a sort-merge join, which can spill to disk.
    """
    threshold = _get_broadcast_threshold(df)
    fits_in_memory = estimate_size_bytes(df) <= max(
        threshold, threshold * _SAFE_SIZE_FRACTION * get_shuffle_partitions(df)
    )
    return df.hint("shuffle_hash") if fits_in_memory else df


def prune_by_keys(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Pre-filter `df` to the keys in `keys_df` with a broadcast semi join, if `keys_df` is small.

    This is only an optimization for a later join or aggregation. If there are too many keys, or
    `df` is too small to benefit, it is returned unchanged.
    """
    threshold = _get_broadcast_threshold(df)
    size = estimate_size_bytes(df)
    if size > threshold * _MIN_PRUNE_FRACTION and estimate_size_bytes(keys_df) <= min(
        threshold, size // 2
    ):
        broadcast_keys = F.broadcast(keys_df.distinct())
        return df.join(broadcast_keys, keys_df.columns, "left_semi").select(df.columns)
    return df


def materialise_for_size_estimate(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame that is probably small, unless its plan already shows that it is.

    Spark estimates the output of a filter or an aggregation to be as large as its input.
    """
    return (
        df
        if estimate_size_bytes(df) <= _get_broadcast_threshold(df) * _SAFE_SIZE_FRACTION
        else materialize(df)
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins. PySpark has no public API for it."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
