"""Reports on employees and branches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.loans import (
    get_loans,
    count_loans,
    with_book,
    with_known_branch,
    with_returns,
)
from lendlake.plans.reports.parameters import DEFAULT_REPORT_PARAMETERS
from lendlake.schema import BRANCH, EMPLOYEES, LOANS
from lendlake.sources.tables import TableSource, open_tables


def employee_managers(spark: SparkSession, source: TableSource) -> DataFrame:
    """List each employee with their branch manager, excluding unknown branches and managers."""
    db = open_tables(spark, source)
    manager_names = (
        db[EMPLOYEES].select("emp_id", "emp_name").toDF("manager_id", "manager_name")
    )
    managers = (
        db[BRANCH].select("branch_id", "manager_id").join(manager_names, "manager_id")
    )
    return (
        db[EMPLOYEES]
        .join(managers, "branch_id")
        .select("emp_id", "emp_name", "manager_id", "manager_name")
    )


def loans_by_employee(
    spark: SparkSession, source: TableSource, *, emp_id: str = "E104"
) -> DataFrame:
    """List the ISBN and title recorded on every loan issued by the given employee."""
    loans = open_tables(spark, source)[LOANS].filter(F.col("issued_emp_id") == emp_id)
    return loans.select("issued_book_isbn", "issued_book_name")


def repeat_issuers(
    spark: SparkSession, source: TableSource, *, more_than: int = 1
) -> DataFrame:
    """List the employee ids that issued more than `more_than` loans, including unknown ids."""
    counts = count_loans(open_tables(spark, source)[LOANS], "issued_emp_id")
    return counts.filter(F.col("loans") > more_than).withColumnRenamed(
        "loans", "books_amount"
    )


def top_employees(
    spark: SparkSession,
    source: TableSource,
    *,
    top: int = DEFAULT_REPORT_PARAMETERS.top,
    min_loans: int = DEFAULT_REPORT_PARAMETERS.min_loans,
) -> DataFrame:
    """Return the `top` employees by rental revenue among those with at least `min_loans` loans.

    All loans of known books count, returned or not. A null revenue ranks first.
    """
    db = open_tables(spark, source)
    return (
        with_book(get_loans(db), db, "rental_price", how="inner")
        .groupBy("emp_id")
        .agg(
            F.count("*").alias("books_issued"),
            F.sum("rental_price").alias("total_revenue"),
        )
        .filter(F.col("books_issued") >= min_loans)
        .join(db[EMPLOYEES].select("emp_id"), "emp_id")
        .orderBy(F.desc_nulls_first("total_revenue"), "emp_id")
        .limit(top)
    )


def branch_performance(spark: SparkSession, source: TableSource) -> DataFrame:
    """Report each branch's books issued, returned and not returned, and its revenue.

    A loan of a known book counts once per return, or once if it has none. Only returns earn
    revenue, which is null for a branch that has earned nothing.
    """
    db = open_tables(spark, source)
    loans = with_known_branch(with_returns(get_loans(db), db), db)
    is_returned = F.col("returned")
    return_count = F.col("returns")
    return (
        with_book(loans, db, "rental_price", how="inner")
        .groupBy("branch_id")
        .agg(
            F.sum(F.when(is_returned, return_count).otherwise(1)).alias("books_issued"),
            F.sum(return_count).alias("books_returned"),
            F.count_if(~is_returned).alias("books_not_returned"),
            F.sum(F.when(is_returned, F.col("rental_price") * return_count)).alias(
                "revenue"
            ),
        )
        .orderBy("branch_id")
    )
