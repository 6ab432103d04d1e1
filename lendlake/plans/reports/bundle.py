"""Batch job that publishes all analysis reports in a single run."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.loans import filter_open_loans
from lendlake.operators.profile import count_rows
from lendlake.plans.reports import books, members, staff
from lendlake.plans.reports.parameters import (
    DEFAULT_REPORT_PARAMETERS,
    ReportParameters,
)
from lendlake.policy import BUSINESS_DATE, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import LOANS, RETURNS
from lendlake.sources.catalog import Catalog
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, Tables, open_tables

REPORTS_SAVED_AS_TABLES = ("expensive_books", "active_members")
ANALYSIS_REPORTS = (
    *REPORTS_SAVED_AS_TABLES,
    "books_in_category",
    "branch_performance",
    "employee_managers",
    "income_by_category",
    "members_registered",
    "overdue_loans",
    "top_employees",
    "unreturned_books",
)


def run_analysis_reports(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    database: str | None = None,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
    parameters: ReportParameters = DEFAULT_REPORT_PARAMETERS,
) -> DataFrame:
    """Run the ten analysis reports on the same snapshot of the tables and publish them together.

    Each report is written to its own directory, and two are also registered as catalog tables.
    Returns one row per `report` with the `row_count` written.
    """
    db = open_tables(spark, source)
    settings = {"run_date": run_date, "terms": terms, "parameters": parameters}
    with start_run(db, target, "run_analysis_reports", **settings) as run:
        reports = {
            **_build_general_reports(db, parameters),
            **_build_open_loan_reports(db, run_date, terms),
        }
        outputs = run.write_all(reports)
        catalog = Catalog(run, database)
        for name in REPORTS_SAVED_AS_TABLES:
            catalog.replace_table(name, outputs[name])
    return count_rows("report", row_count=outputs)


def _build_general_reports(
    db: Tables, params: ReportParameters
) -> dict[str, DataFrame]:
    spark = db.spark
    return {
        "branch_performance": staff.branch_performance(spark, db),
        "top_employees": staff.top_employees(
            spark, db, top=params.top, min_loans=params.min_loans
        ),
        "employee_managers": staff.employee_managers(spark, db),
        "income_by_category": books.income_by_category(spark, db),
        "books_in_category": books.books_in_category(
            spark, db, category=params.category
        ),
        "expensive_books": books.get_books_above_price(db, params.min_price),
        "active_members": members.get_borrowers_between(
            db, params.active_from, params.active_to
        ),
        "members_registered": members.members_registered(
            spark, db, start=params.registered_from, days=params.registered_days
        ),
    }


def _build_open_loan_reports(
    db: Tables, run_date: date, terms: LoanTerms
) -> dict[str, DataFrame]:
    """Build the two open-loan reports, joining loans to returns only once for both."""
    open_loans = materialize(
        filter_open_loans(db[LOANS].drop("issued_book_name", "issued_emp_id"), db)
    )
    open_loans_db = db.replace({LOANS: open_loans, RETURNS: db[RETURNS].limit(0)})
    return {
        "unreturned_books": books.unreturned_books(db.spark, open_loans_db),
        "overdue_loans": members.overdue_loans(
            db.spark, open_loans_db, run_date=run_date, terms=terms
        ),
    }
