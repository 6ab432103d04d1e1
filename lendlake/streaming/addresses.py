"""Streaming job that applies address changes to the members table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.ordering import last_per_key
from lendlake.operators.screening import get_accepted_rows
from lendlake.plans.maintenance.addresses import (
    CHANGE_ORDER_COLUMNS,
    validate_address_changes,
)
from lendlake.schema import ADDRESS_CHANGES, LONG, MEMBERS, TIMESTAMP
from lendlake.sources.runs import TargetPath
from lendlake.sources.tables import TableSource, open_tables
from lendlake.streaming.live_tables import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    LiveOutput,
    LiveTable,
    StreamOptions,
)

# Members, plus the timestamp and sequence number of their latest address change, if any.
LIVE_MEMBERS = LiveTable(
    MEMBERS.name,
    ("member_id",),
    MEMBERS.struct.add("changed_at", TIMESTAMP).add("change_seq", LONG),
)


def stream_member_addresses(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Upsert address changes into a copy of the members table and return the latest per member.

    The streaming state holds each member's latest change, so an out-of-order change never
    overwrites a newer one.
    """
    db = open_tables(spark, source)

    def upsert_members(batch: Batch, latest_changes: DataFrame) -> None:
        batch.merge(
            LIVE_MEMBERS,
            db[MEMBERS].drop("member_address").join(latest_changes, "member_id"),
        )

    output = LiveOutput(spark, target, "stream_member_addresses", pace)
    changes = get_accepted_rows(
        validate_address_changes(output.stream(db, ADDRESS_CHANGES))
    )
    output.start_from(LIVE_MEMBERS, db[MEMBERS].to(LIVE_MEMBERS.schema))
    output.follow(
        last_per_key(changes, ["member_id"], CHANGE_ORDER_COLUMNS), upsert_members
    )
    updated_members = output.read(LIVE_MEMBERS).dropna(subset="change_seq")
    return updated_members.select("member_id", "member_address", *CHANGE_ORDER_COLUMNS)
