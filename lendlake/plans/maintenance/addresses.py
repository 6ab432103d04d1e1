"""Member address jobs: current address, address history and point-in-time lookup.

Changes are ordered by `changed_at`, then `change_seq`, so late or duplicate deliveries do not
affect the result. A null address is a valid change that clears the address.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.changes import update_by_key
from lendlake.operators.loans import get_loans, with_member
from lendlake.operators.ordering import last_per_key
from lendlake.operators.screening import (
    get_accepted_rows,
    get_rejected_rows,
    validate_rows,
)
from lendlake.operators.temporal import join_as_of_day, build_version_history
from lendlake.schema import ADDRESS_CHANGES, MEMBERS
from lendlake.sources.runs import QUARANTINE, TargetPath, start_run
from lendlake.sources.tables import TableSource, open_tables

CHANGE_ORDER_COLUMNS = ["changed_at", "change_seq"]


def update_member_addresses(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Apply each member's latest address change and return the updated members table.

    Writes `members` and quarantines changes whose address is too long.
    """
    db = open_tables(spark, source)
    changes = validate_address_changes(db[ADDRESS_CHANGES])
    members = update_by_key(db[MEMBERS], get_latest_addresses(changes), "member_id")
    with start_run(db, target, "update_member_addresses") as run:
        return run.write_all(
            {MEMBERS.name: members, QUARANTINE: get_rejected_rows(changes)}
        )[MEMBERS.name]


def member_address_history(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Build each member's address history with validity periods (SCD Type 2).

    Version 1 is the stored address and has no start; the latest version has no end. A change that
    repeats the current address does not create a new version.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "member_address_history") as run:
        accepted = get_accepted_rows(validate_address_changes(db[ADDRESS_CHANGES]))
        deduplicated = last_per_key(
            accepted, ["member_id", "changed_at"], ["change_seq"]
        )
        history = build_version_history(
            db[MEMBERS], deduplicated, "member_id", "member_address", "changed_at"
        )
        return run.write("member_address_history", history)


def address_at_loan(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return each loan of a known member with their address as of the end of the issue date.

    `change_seq` identifies the change that set the address, and is null for the stored address.
    """
    db = open_tables(spark, source)
    changes = get_accepted_rows(validate_address_changes(db[ADDRESS_CHANGES])).select(
        "member_id",
        F.col("changed_at").cast("date").alias("issued_date"),
        F.struct(*CHANGE_ORDER_COLUMNS, "member_address").alias("change"),
    )
    loans = get_loans(db).select("issued_id", "member_id", "issued_date")
    joined = join_as_of_day(
        loans, changes, "member_id", "issued_date", "change", spread_by="issued_id"
    )
    change = F.col("change")
    address = F.when(change.isNull(), F.col("member_address")).otherwise(
        change["member_address"]
    )
    return with_member(joined, db, "member_address", how="inner").select(
        "issued_id", "member_id", address.alias("member_address"), "change.change_seq"
    )


def validate_address_changes(changes: DataFrame) -> DataFrame:
    """Trim excess padding and set a rejection reason on changes whose address is too long."""
    return (
        validate_rows(changes, MEMBERS, "change_seq")
        .refuse_long_text("member_address")
        .rows
    )


def get_latest_addresses(validated_changes: DataFrame) -> DataFrame:
    latest = last_per_key(
        get_accepted_rows(validated_changes), ["member_id"], CHANGE_ORDER_COLUMNS
    )
    return latest.select("member_id", "member_address")
