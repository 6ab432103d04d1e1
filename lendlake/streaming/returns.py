"""Streaming jobs that match loans with returns, regardless of arrival order.

Without a watermark, Spark's stream-stream join could never evict state. These jobs instead keep
only pending rows: loans that a return could still affect, and returns without such a loan.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.loans import LOAN_COLUMN_ALIASES
from lendlake.policy import BUSINESS_DATE, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import LOANS, RETURNS
from lendlake.sources.runs import TargetPath
from lendlake.sources.tables import TableSource, Tables, open_tables
from lendlake.streaming.live_tables import (
    DEFAULT_STREAM_OPTIONS,
    TOMBSTONE_COLUMN,
    Batch,
    LiveOutput,
    LiveTable,
    StreamOptions,
)

PENDING_LOANS = LiveTable(
    "pending",
    ("issued_id",),
    "issued_id string, has_loan boolean, member_id string, issued_date date,"
    " has_return boolean, undated_return boolean, return_date date",
)
ALERTS = LiveTable(
    "alerts",
    ("issued_id",),
    "issued_id string, member_id string, alert_date date, cleared_date date",
)
UNRETURNED_LOANS = LiveTable(
    "still_out",
    ("member_id", "issued_id"),
    "member_id string, issued_id string, issued_date date",
)
MEMBER_OPEN_LOANS = LiveTable(
    "member_open_loans",
    ("member_id",),
    "member_id string, loans bigint, open_loans bigint, oldest_open_date date",
)


def stream_overdue_alerts(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
) -> DataFrame:
    """Raise an alert for each loan that becomes overdue by `run_date`, and clear it on return.

    The table stores every loan without an on-time return, along with its first overdue date, so an
    alert can become active without new input. An on-time return retracts the alert no matter how
    late the record arrives. A return with a null date counts as on time.
    """
    alert_date = terms.first_overdue_date()
    return_date = F.col("return_date")
    never_overdue = (
        alert_date.isNull() | F.col("undated_return") | (return_date < alert_date)
    )

    def update_alerts(batch: Batch, events: DataFrame) -> None:
        old_pending, new_pending = _merge_pending_events(
            batch, events, settled=never_overdue
        )
        date_columns = {"alert_date": alert_date, "cleared_date": return_date}
        batch.replace(
            ALERTS,
            old_pending,
            new_pending.filter("has_loan").withColumns(date_columns),
        )

    output = LiveOutput(spark, target, "stream_overdue_alerts", pace)
    output.follow(_read_loan_events(open_tables(spark, source), output), update_alerts)
    return output.read(ALERTS).filter(F.col("alert_date") <= run_date)


def stream_member_open_loans(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Maintain each borrower's loan count, open loan count and oldest open loan date.

    A return can close a member's oldest open loan, which a running aggregate cannot retract, so
    each batch re-aggregates the open loans of the members it affects.
    """

    def update_member_counts(batch: Batch, events: DataFrame) -> None:
        pending_snapshots = _merge_pending_events(
            batch, events, settled=F.col("has_return")
        )
        old_open_loans, new_open_loans = (
            snapshot.dropna(subset="member_id") for snapshot in pending_snapshots
        )
        batch.replace(UNRETURNED_LOANS, old_open_loans, new_open_loans)
        borrowers = events.select("member_id").dropna()
        affected_members = borrowers.union(old_open_loans.select("member_id"))
        one = F.lit(1)
        zero = F.lit(0)
        null_date = F.lit(None)
        counts = (
            batch.before(MEMBER_OPEN_LOANS, affected_members)
            .select(
                "member_id",
                "loans",
                zero.alias("open_loans"),
                null_date.alias("open_since"),
            )
            .union(borrowers.select("member_id", one, zero, null_date))
            .union(
                batch.current(UNRETURNED_LOANS, affected_members).select(
                    "member_id", zero, one, "issued_date"
                )
            )
            .dropna(subset="member_id")
            .groupBy("member_id")
            .agg(
                F.sum("loans").alias("loans"),
                F.sum("open_loans").cast("long").alias("open_loans"),
                F.min("open_since").alias("oldest_open_date"),
            )
        )
        batch.merge(MEMBER_OPEN_LOANS, counts)

    output = LiveOutput(spark, target, "stream_member_open_loans", pace)
    output.follow(
        _read_loan_events(open_tables(spark, source), output), update_member_counts
    )
    return output.read(MEMBER_OPEN_LOANS)


def _read_loan_events(db: Tables, output: LiveOutput) -> DataFrame:
    """Union loans and returns into one event stream with the PENDING_LOANS schema."""
    loans = output.stream(db, LOANS).withColumnsRenamed(LOAN_COLUMN_ALIASES)
    returns = output.stream(db, RETURNS).dropna(subset="issued_id")
    is_return = ~F.col("has_loan")
    return (
        loans.withColumn("has_loan", F.lit(True))
        .unionByName(
            returns.withColumn("has_loan", F.lit(False)), allowMissingColumns=True
        )
        .withColumn("has_return", is_return)
        .withColumn("undated_return", is_return & F.col("return_date").isNull())
        .select(PENDING_LOANS.struct.names)
    )


def _merge_pending_events(
    batch: Batch, events: DataFrame, settled: Column
) -> tuple[DataFrame, DataFrame]:
    """Merge a batch's events into the pending state by loan id, evicting `settled` loans.

    Returns the pending rows for those loan ids before and after the merge.
    """
    old_pending = batch.before(PENDING_LOANS, events)
    state_columns = [
        "has_loan",
        "member_id",
        "issued_date",
        "has_return",
        "undated_return",
    ]
    agg_exprs = [
        *(F.max(c).alias(c) for c in state_columns),
        F.min("return_date").alias("return_date"),
    ]
    merged = events.unionByName(old_pending).groupBy("issued_id").agg(*agg_exprs)
    should_evict = F.coalesce(F.col("has_loan") & settled, F.lit(False))
    return old_pending, batch.merge(
        PENDING_LOANS, merged.withColumn(TOMBSTONE_COLUMN, should_evict)
    )
