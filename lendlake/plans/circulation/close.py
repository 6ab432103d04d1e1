"""End-of-day processing."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.money import sum_money
from lendlake.operators.loans import get_loans, filter_open_loans
from lendlake.plans.circulation.fines import charge_fines, find_loans_to_fine
from lendlake.plans.circulation.lending import (
    build_lending_writes,
    write_lending_outcomes,
)
from lendlake.policy import BUSINESS_DATE, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import EMPLOYEES, LOANS
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables


def daily_close(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
    paid: bool = True,
) -> DataFrame:
    """Close a business day: process issue requests, charge fines and aggregate totals by branch.

    The updated `issued_status`, `books` and `fines` are published together with the returned
    `branch_summary`. Loans without a branch are grouped under a null `branch_id`.
    """
    db = open_tables(spark, source)
    with start_run(
        db, target, "daily_close", run_date=run_date, terms=terms, paid=paid
    ) as run:
        fulfilled = write_lending_outcomes(run, db)
        run.write_all(build_lending_writes(run, db, fulfilled, run_date))
        db = db.as_written(run, LOANS)
        # Joining loans to returns is the most expensive step, so write it once for both later stages.
        loans = get_loans(db).select("issued_id", "issued_date", "emp_id")
        open_loans = run.write("open_loans", filter_open_loans(loans, db))
        fines = charge_fines(
            run, db, find_loans_to_fine(open_loans, db, run_date, terms), terms, paid
        )
        return run.write(
            "branch_summary", _build_branch_summary(db, fulfilled, open_loans, fines)
        )


def _build_branch_summary(
    db: Tables, fulfilled: DataFrame, open_loans: DataFrame, new_fines: DataFrame
) -> DataFrame:
    """Aggregate the union of all, new and open loans by employee, then roll up by branch."""
    loan_columns = ["issued_id", "emp_id"]
    open_with_fines = open_loans.join(new_fines, "issued_id", "left").withColumn(
        "is_open", F.lit(True)
    )
    entries = (
        get_loans(db)
        .select(loan_columns)
        .unionByName(
            fulfilled.select(*loan_columns, "request_seq"), allowMissingColumns=True
        )
        .unionByName(
            open_with_fines.select(*loan_columns, "is_open", "fine_amount"),
            allowMissingColumns=True,
        )
    )
    count_columns = {
        "new_loans": "request_seq",
        "open_loans": "is_open",
        "new_fines": "fine_amount",
    }
    per_employee = entries.groupBy("emp_id").agg(
        *(F.count(column).alias(name) for name, column in count_columns.items()),
        F.sum("fine_amount").alias("fined"),
    )
    totals = [F.sum(name).alias(name) for name in count_columns]
    return (
        per_employee.join(db[EMPLOYEES], "emp_id", "left")
        .groupBy("branch_id")
        .agg(*totals, sum_money("fined").alias("amount_fined"))
    )
