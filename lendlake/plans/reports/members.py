"""Reports on members and their overdue loans."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import format_date
from lendlake.operators.loans import (
    get_loans,
    filter_open_loans,
    with_book,
    with_member,
)
from lendlake.plans.reports.parameters import DEFAULT_REPORT_PARAMETERS
from lendlake.policy import BUSINESS_DATE, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import MEMBERS
from lendlake.sources.catalog import Catalog
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables


def member_by_id(
    spark: SparkSession, source: TableSource, *, member_id: str = "C104"
) -> DataFrame:
    """Look up one member by their exact id."""
    return open_tables(spark, source)[MEMBERS].filter(F.col("member_id") == member_id)


def members_registered(
    spark: SparkSession,
    source: TableSource,
    *,
    start: date = DEFAULT_REPORT_PARAMETERS.registered_from,
    days: int = DEFAULT_REPORT_PARAMETERS.registered_days,
) -> DataFrame:
    """List the members who registered from `start` to `start + days` inclusive, earliest first."""
    members = open_tables(spark, source)[MEMBERS]
    in_period = F.col("reg_date").between(start, start + timedelta(days=days))
    return members.filter(in_period).orderBy("reg_date", "member_id")


def overdue_loans(
    spark: SparkSession,
    source: TableSource,
    *,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
) -> DataFrame:
    """List each overdue open loan of a known member and book, with its days past due."""
    db = open_tables(spark, source)
    overdue = filter_open_loans(get_loans(db).filter(terms.is_overdue(run_date)), db)
    overdue_with_member = with_member(overdue, db, "member_name", how="inner")
    return with_book(overdue_with_member, db, "book_title", how="inner").select(
        "member_id",
        "member_name",
        "book_title",
        "issued_date",
        format_date(terms.due_date()).alias("due_date"),
        terms.days_past_due(run_date).alias("days_past_due"),
    )


def active_members(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    database: str | None = None,
    start: date = DEFAULT_REPORT_PARAMETERS.active_from,
    end: date = DEFAULT_REPORT_PARAMETERS.active_to,
) -> DataFrame:
    """Create a table of the members who borrowed in a date range. Fails if it already exists."""
    db = open_tables(spark, source)
    with start_run(db, target, "active_members", start=start, end=end) as run:
        borrowers = get_borrowers_between(db, start, end)
        return Catalog(run, database).create_table_as("active_members", borrowers)


def get_borrowers_between(db: Tables, start: date, end: date) -> DataFrame:
    """Return the members with a loan issued from `start` to `end` inclusive."""
    loans = get_loans(db).filter(F.col("issued_date").between(start, end))
    return db[MEMBERS].join(
        loans.select("member_id").distinct(), "member_id", "left_semi"
    )
