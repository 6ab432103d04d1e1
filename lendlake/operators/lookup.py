"""Skew-aware many-to-one joins, for data where one key may account for a large share of the rows.

Two parameters are shared. `spread_by`, used for salting, is a column that varies within a key.
`keys_from` is a cheaper DataFrame that contains all join keys of `rows`, such as the source table
they were derived from; it avoids recomputing `rows` just to inspect their keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.sizes import (
    should_broadcast,
    prepare_shuffle_join,
    prune_by_keys,
    materialise_for_size_estimate,
)
from lendlake.operators.skew import SALT_COLUMN, find_hot_keys


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    spread_by: Column | str,
    keys_from: DataFrame | None = None,
    exploded: bool = False,
) -> DataFrame:
    """Join `rows` to `lookup_df`, which must have at most one row per join key.

    A small lookup table is broadcast. Otherwise both sides are shuffled, with hot keys salted
    across many tasks. If `rows` is the small side, the lookup table is first pruned to its keys,
    so that a small feed never shuffles a large table. Rows marked `exploded` are never treated
    as small, because Spark's size estimate does not account for the explode.

    `how` is inner, left, left_semi or left_anti. For a stream, `keys_from` is required, and only
    needs to be a representative sample.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    probe_keys = (rows if keys_from is None else keys_from).select(join_keys)
    if not (rows.isStreaming or exploded):
        lookup_df = prune_by_keys(lookup_df, probe_keys)
    if should_broadcast(lookup_df, probe_keys):
        joined = rows.join(F.broadcast(lookup_df), join_keys, how)
    elif hot_keys := find_hot_keys(probe_keys):
        replicated = prepare_shuffle_join(hot_keys.repeat(lookup_df))
        joined = hot_keys.spread(rows, spread_by).join(
            replicated, [*join_keys, SALT_COLUMN], how
        )
    else:
        joined = rows.join(prepare_shuffle_join(lookup_df), join_keys, how)
    added_cols = [
        column
        for column in joined.columns
        if column not in (*rows.columns, SALT_COLUMN)
    ]
    return joined.select(*rows.columns, *added_cols)


def flag_matches(
    rows: DataFrame,
    keys_df: DataFrame,
    flag_col: str,
    *,
    usually: bool,
    spread_by: Column | str,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Add `flag_col`: whether the row's key exists in `keys_df`, or null for a null key.

    `keys_df` must be a single column of unique values. If it is large, only the distinct keys of
    `rows` are compared with it, to find those that differ from the expected result, `usually`.
    These exceptions are typically few enough to broadcast, which avoids shuffling `rows`.
    """
    (join_key,) = keys_df.columns
    probe_keys = (rows if keys_from is None else keys_from).select(join_key)
    if should_broadcast(keys_df, probe_keys):
        lookup_keys, flag_value = keys_df, True
    else:
        lookup_keys = materialise_for_size_estimate(
            filter_distinct_keys(probe_keys, keys_df, not usually)
        )
        flag_value = not usually
    lookup_df = lookup_keys.withColumn(flag_col, F.lit(flag_value))
    flagged = lookup_join(
        rows, lookup_df, join_key, spread_by=spread_by, keys_from=probe_keys
    )
    default_flag = F.when(F.col(join_key).isNotNull(), not flag_value)
    return flagged.withColumn(flag_col, F.coalesce(flag_col, default_flag))


def filter_distinct_keys(rows: DataFrame, keys_df: DataFrame, known: bool) -> DataFrame:
    """Return the distinct non-null keys of `rows` that are in `keys_df` if `known`, else the rest.

    `keys_df` must be a single column of unique values.
    """
    probe_keys = rows.select(keys_df.columns).dropna()
    if not should_broadcast(keys_df, probe_keys):
        keys_df = prepare_shuffle_join(prune_by_keys(keys_df, probe_keys))
    return probe_keys.distinct().join(
        keys_df, keys_df.columns, "left_semi" if known else "left_anti"
    )
