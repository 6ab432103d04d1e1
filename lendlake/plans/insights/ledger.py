"""The loan ledger: one denormalized row per loan, partitioned by month."""

from __future__ import annotations

import os
from calendar import monthrange
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import format_month
from lendlake.functions.money import money_or_zero
from lendlake.operators.loans import (
    get_loans,
    with_book,
    with_branch,
    with_fines,
    with_member,
    with_returns,
)
from lendlake.operators.ordering import union_all
from lendlake.schema import LOANS
from lendlake.sources.runs import (
    TargetPath,
    iter_published_runs,
    resolve_target,
    start_run,
)
from lendlake.sources.tables import TableSource, Tables, open_tables

UNKNOWN_MONTH = "unknown"

LEDGER_COLUMNS = {
    "issued_id": "string",
    "issued_date": "date",
    "issue_month": "string",
    "member_name": "string",
    "book_title": "string",
    "category": "string",
    "rental_price": "double",
    "branch_id": "string",
    "returned": "boolean",
    "return_date": "date",
    "fined": "decimal(18,2)",
}


def loan_ledger(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    month: str | None = None,
) -> DataFrame:
    """Write each loan with its member, book, branch, return and fines, partitioned by month.

    If `month` is given (yyyy-MM or 'unknown'), only that partition is rebuilt and replaced.
    Returns the full ledger under the target.
    """
    db = open_tables(spark, source)
    target = resolve_target(spark, target, "loan_ledger")
    filtered_db = (
        db.replace({LOANS: db[LOANS].filter(_is_issued_in_month(month))})
        if month
        else db
    )
    with start_run(db, target, "loan_ledger", month=month) as run:
        # Rebalance to get well-sized files and to split skewed months across several tasks.
        ledger_df = _build_ledger_rows(filtered_db).hint("rebalance", "issue_month")
        run.write("loan_ledger", ledger_df, partition_by=["issue_month"])
    return read_ledger(spark, target)


def read_ledger(spark: SparkSession, target: str | os.PathLike) -> DataFrame:
    """Read the current ledger, taking each month from the latest run that covered it."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in LEDGER_COLUMNS.items()
    )
    run_dfs, seen_months = [], []
    for run in (
        run for run in iter_published_runs(spark, target) if run.has("loan_ledger")
    ):
        month = run.description()["parameters"]["month"]
        if month not in seen_months:
            run_df = run.read("loan_ledger", schema)
            run_dfs.append(run_df.filter(~F.col("issue_month").isin(seen_months)))
        if month is None:
            break
        seen_months.append(month)
    if not run_dfs:
        raise FileNotFoundError(f"No ledger has been published under {target}.")
    return union_all(run_dfs).select(*LEDGER_COLUMNS)


def _build_ledger_rows(db: Tables) -> DataFrame:
    loans = with_fines(with_returns(get_loans(db), db), db)
    loans = with_member(with_branch(loans, db), db, "member_name")
    return (
        with_book(loans, db, "book_title", "category", "rental_price")
        .withColumn(
            "issue_month", F.coalesce(format_month("issued_date"), F.lit(UNKNOWN_MONTH))
        )
        .withColumn("fined", money_or_zero("fined"))
        .select(*LEDGER_COLUMNS)
    )


def _is_issued_in_month(month: str) -> Column:
    if month == UNKNOWN_MONTH:
        return F.col("issued_date").isNull()
    first_day = date.fromisoformat(f"{month}-01")
    last_day = first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
    return F.col("issued_date").between(first_day, last_day)
