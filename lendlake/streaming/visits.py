"""Streaming job that sessionizes members' lending requests into desk visits."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.lookup import lookup_join
from lendlake.operators.temporal import with_session_start
from lendlake.schema import ISSUE_REQUESTS
from lendlake.sources.runs import TargetPath
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables
from lendlake.streaming.live_tables import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    LiveOutput,
    LiveTable,
    StreamOptions,
)

# Upserting by key deduplicates requests that are delivered more than once.
MEMBER_REQUESTS = LiveTable(
    "member_requests",
    ("member_id", "request_seq"),
    "request_seq bigint, member_id string, isbn string, requested_at timestamp_ntz",
)
VISITS = LiveTable(
    "visits",
    ("member_id", "first_at"),
    "member_id string, first_at timestamp_ntz, last_at timestamp_ntz, requests bigint,"
    " distinct_books bigint",
)


def stream_member_visits(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    pause_minutes: int = 30,
) -> DataFrame:
    """Sessionize each member's requests into visits, split at gaps longer than `pause_minutes`.

    A late-arriving request can merge two visits, so each batch recomputes the visits that its
    requests could extend, along with all later visits of the same members.
    """
    session_gap = timedelta(minutes=pause_minutes)

    def update_visits(batch: Batch, new_requests: DataFrame) -> None:
        requests = batch.merge(MEMBER_REQUESTS, new_requests.distinct())
        affected_visits = batch.before(VISITS, requests)
        if not batch.is_new(VISITS):
            lookback_times = requests.select(
                "member_id", F.col("requested_at") - session_gap
            )
            affected_visits = materialize(
                _filter_since_earliest(affected_visits, "last_at", lookback_times)
            )
            start_times = affected_visits["member_id", "first_at"].union(
                requests["member_id", "requested_at"]
            )
            request_history = batch.current(MEMBER_REQUESTS, requests)
            requests = materialize(
                _filter_since_earliest(request_history, "requested_at", start_times)
            )
        batch.replace(
            VISITS, affected_visits, _sessionize_requests(requests, session_gap)
        )

    output = LiveOutput(spark, target, "stream_member_visits", pace)
    raw_requests = output.stream(open_tables(spark, source), ISSUE_REQUESTS)
    member_requests = raw_requests.select(MEMBER_REQUESTS.struct.names).dropna(
        subset="member_id"
    )
    output.follow(member_requests, update_visits)
    return output.read(VISITS)


def _sessionize_requests(requests: DataFrame, session_gap: timedelta) -> DataFrame:
    return (
        with_session_start(
            requests, "member_id", "requested_at", session_gap, "request_seq"
        )
        .groupBy("member_id", F.col("session_start").alias("first_at"))
        .agg(
            F.max("requested_at").alias("last_at"),
            F.count("*").alias("requests"),
            F.count_distinct("isbn").alias("distinct_books"),
        )
    )


def _filter_since_earliest(
    df: DataFrame, time_column: str, cutoffs: DataFrame
) -> DataFrame:
    """Keep each member's rows at or after their earliest time in `cutoffs` (member_id, time)."""
    cutoffs = cutoffs.toDF("member_id", "since")
    lower_bounds = cutoffs.groupBy("member_id").agg(F.min("since").alias("since"))
    joined = lookup_join(
        df, lower_bounds, "member_id", "inner", spread_by=F.struct(*df.columns)
    )
    return joined.filter(F.col(time_column) >= F.col("since")).select(df.columns)
