"""Skew-tolerant version history (SCD Type 2), as-of joins and sessionization."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import time_bucket
from lendlake.functions.logic import is_distinct_from
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import assign_serial, with_offset_values
from lendlake.operators.sizes import prune_by_keys


def build_version_history(
    initial: DataFrame, changes: DataFrame, key: str, value: str, time: str
) -> DataFrame:
    """Build an SCD Type 2 history with columns key, `version_no`, value, `valid_from` and `valid_to`.

    `initial` has one row per key, and `changes` at most one per key and time. Changes to unknown
    keys and no-op changes are ignored.
    """
    change_events = changes.select(key, value, F.col(time).alias("valid_from"))
    sort_columns = [key, "valid_from"]
    ordered = assign_serial(change_events, sort_columns, "_no")
    with_previous = with_offset_values(
        ordered, "_no", -1, _key_before=key, _before=value
    )
    initial_values = initial.select(key, F.col(value).alias("_initial"))
    with_previous = lookup_join(
        with_previous, initial_values, key, "inner", spread_by="_no", keys_from=ordered
    )
    previous_value = F.when(
        is_distinct_from(key, "_key_before"), F.col("_initial")
    ).otherwise(F.col("_before"))
    effective_changes = with_previous.filter(
        is_distinct_from(value, previous_value)
    ).select(change_events.columns)

    version_starts = assign_serial(effective_changes, sort_columns, "_no")
    first_changes = version_starts.groupBy(key).agg(
        F.min("_no").alias("_first"), F.min("valid_from").alias("valid_to")
    )
    versions = with_offset_values(
        version_starts, "_no", 1, _next_key=key, _next_from="valid_from"
    )
    versions = lookup_join(
        versions,
        first_changes.drop("valid_to"),
        key,
        spread_by="_no",
        keys_from=version_starts,
    ).select(
        key,
        (F.col("_no") - F.col("_first") + 2).cast("int").alias("version_no"),
        value,
        "valid_from",
        F.when(F.col("_next_key") == F.col(key), F.col("_next_from")).alias("valid_to"),
    )
    initial_versions = initial.join(first_changes, key, "left").select(
        key, F.lit(1), value, F.lit(None), "valid_to"
    )
    return versions.union(initial_versions)


def join_as_of_day(
    rows: DataFrame,
    changes: DataFrame,
    key: str,
    day: str,
    value: str,
    *,
    spread_by: str,
) -> DataFrame:
    """Add the maximum `value` among the key's changes on or before each row's day, or null if none.

    Both sides are first reduced to one row per key and day. This bounds each window partition by
    the number of days and avoids a range join against all changes for the key.
    """
    lookup_keys = prune_by_keys(rows.select(key, day).dropna(), changes.select(key))
    daily_values = (
        changes.select(key, day, value)
        .unionByName(lookup_keys.distinct(), allowMissingColumns=True)
        .groupBy(key, day)
        .agg(F.max(value).alias(value))
    )
    running_window = Window.partitionBy(key).orderBy(day)
    as_of_values = daily_values.withColumn(
        value, F.max(value).over(running_window)
    ).filter(F.col(value).isNotNull())
    return lookup_join(rows, as_of_values, [key, day], spread_by=spread_by)


def with_session_start(
    events: DataFrame, key: str, time: str, max_gap: timedelta, spread_by: str
) -> DataFrame:
    """Add `session_start`, starting a new session for a key after any gap longer than `max_gap`.

    Events are grouped into time buckets of length `max_gap`. A bucket cannot span two sessions, so
    only its first and last timestamps need to be compared, regardless of its event count.
    """
    bucketed = events.withColumn("_slot", time_bucket(F.col(time), max_gap))
    buckets = bucketed.groupBy(key, "_slot").agg(
        F.min(time).alias("_from"), F.max(time).alias("_to")
    )
    bucket_window = Window.partitionBy(key).orderBy("_slot")
    is_same_session = F.col("_from") - F.lag("_to").over(bucket_window) <= max_gap
    boundaries = buckets.withColumn(
        "_opens", F.when(is_same_session, None).otherwise(F.col("_from"))
    )
    session_starts = boundaries.select(
        key, "_slot", F.max("_opens").over(bucket_window).alias("session_start")
    )
    return lookup_join(
        bucketed, session_starts, [key, "_slot"], "inner", spread_by=spread_by
    ).drop("_slot")
