"""Incrementally refresh the saved loan counts without recounting old loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.loans import get_loans, count_loans
from lendlake.plans.reports.books import LOAN_COUNTS_TABLE
from lendlake.schema import BOOKS
from lendlake.sources import files
from lendlake.sources.runs import (
    TargetPath,
    iter_published_runs,
    resolve_target,
    start_run,
)
from lendlake.sources.saved import mark_saved
from lendlake.sources.tables import TableSource, Tables, open_tables

_LOANS_PER_ISBN_TABLE = "loans_per_isbn"
_SNAPSHOT_PREFIX = "counts-before-"


def refresh_book_loan_counts(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    since: date = date(2024, 5, 1),
) -> DataFrame:
    """Merge counts of loans issued on or after `since` into a snapshot of all other loan counts.

    The snapshot is saved under the target and never recomputed, so `since` should be early enough
    to cover late-arriving loans, and deleting or repairing older loans requires a new target. Each
    refresh starts from the snapshot, so no loan is counted twice. The snapshot covers every ISBN
    referenced by a loan, so books that are added or retitled later are handled correctly.
    Returns `count_before`, `book_count` and `action` for each book with loans.
    """
    db = open_tables(spark, source)
    target = resolve_target(spark, target, "refresh_book_loan_counts")
    snapshot = _build_counts_snapshot(db, target, since)
    new_counts = _count_loans_by_isbn(db, F.col("issued_date") >= since)
    book_counts = (
        db[BOOKS]
        .select("isbn", "book_title")
        .join(_merge_counts(snapshot, new_counts), "isbn")
    )
    with start_run(db, target, "refresh_book_loan_counts", since=since) as run:
        merged = run.write("merged", book_counts)
        run.write(LOAN_COUNTS_TABLE, merged.select("isbn", "book_title", "book_count"))
        mark_saved(run, LOAN_COUNTS_TABLE)
    return merged


def _build_counts_snapshot(db: Tables, target: str, cutoff: date) -> DataFrame:
    """Snapshot the counts of undated loans and loans before `cutoff`, reusing earlier snapshots."""
    issued_date = F.col("issued_date")
    snapshot_date, snapshot = _find_latest_snapshot(db.spark, target, cutoff)
    if snapshot_date == cutoff:
        return snapshot
    if snapshot is None:
        counts = _count_loans_by_isbn(db, issued_date.isNull() | (issued_date < cutoff))
    else:
        new_counts = _count_loans_by_isbn(
            db, (issued_date >= snapshot_date) & (issued_date < cutoff)
        )
        counts = _merge_counts(snapshot, new_counts).selectExpr(
            "isbn", "book_count AS loans"
        )
    with start_run(
        db, f"{target}/{_SNAPSHOT_PREFIX}{cutoff}", "settle_book_loan_counts"
    ) as run:
        return run.write(_LOANS_PER_ISBN_TABLE, counts)


def _find_latest_snapshot(
    spark: SparkSession, target: str, max_date: date
) -> tuple[date, DataFrame] | tuple[None, None]:
    snapshot_dates = map(
        date.fromisoformat, files.list_suffixes(spark, target, _SNAPSHOT_PREFIX)
    )
    for day in sorted((day for day in snapshot_dates if day <= max_date), reverse=True):
        if run := next(
            iter_published_runs(spark, f"{target}/{_SNAPSHOT_PREFIX}{day}"), None
        ):
            return day, run.read(_LOANS_PER_ISBN_TABLE, "isbn string, loans bigint")
    return None, None


def _count_loans_by_isbn(db: Tables, condition: Column) -> DataFrame:
    return count_loans(get_loans(db).filter(condition).dropna(subset="isbn"), "isbn")


def _merge_counts(snapshot: DataFrame, new_counts: DataFrame) -> DataFrame:
    before = F.zeroifnull("before")
    added = F.zeroifnull("added")
    action = (
        F.when(before == 0, "inserted")
        .when(added > 0, "updated")
        .otherwise("unchanged")
    )
    return (
        snapshot.toDF("isbn", "before")
        .join(new_counts.toDF("isbn", "added"), "isbn", "full")
        .select(
            "isbn",
            before.alias("count_before"),
            (before + added).alias("book_count"),
            action.alias("action"),
        )
    )
