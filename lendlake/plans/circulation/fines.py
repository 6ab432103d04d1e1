"""Jobs that charge fines for overdue loans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.changes import assign_serial_keys
from lendlake.operators.loans import (
    get_loans,
    filter_unfined_loans,
    filter_open_loans,
    with_returns,
)
from lendlake.policy import BUSINESS_DATE, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import FINE_AMOUNT, FINES, REASON
from lendlake.sources.runs import QUARANTINE, Run, TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables

MISSED_RUN_DATES = (
    date(2024, 3, 1),
    date(2024, 4, 1),
    date(2024, 5, 1),
    date(2024, 6, 1),
)


def assess_late_fines(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
    paid: bool = True,
) -> DataFrame:
    """Charge one fine for each overdue open loan that has none yet, and return the new fines.

    The job is idempotent and never increases an existing fine. New fines are marked as paid unless
    `paid` is false. Writes `fines`; loans whose fine overflows the amount column are quarantined.
    """
    db = open_tables(spark, source)
    settings = {"run_date": run_date, "terms": terms, "paid": paid}
    with start_run(db, target, "assess_late_fines", **settings) as run:
        open_loans = filter_open_loans(get_loans(db), db)
        return charge_fines(
            run, db, find_loans_to_fine(open_loans, db, run_date, terms), terms, paid
        )


def catch_up_fine_runs(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    run_dates: Sequence[date] = MISSED_RUN_DATES,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
    paid: bool = True,
) -> DataFrame:
    """Backfill missed fine runs, each using only the returns made on or before its run date.

    A loan is fined by the first run in which it is overdue and still open, so all runs are computed
    in one pass over the loans. A return with a null date is treated as preceding every run.
    """
    db = open_tables(spark, source)
    sorted_dates = sorted(set(run_dates))
    if not sorted_dates:
        raise ValueError("At least one run date is needed.")
    fine_date = F.coalesce(
        *[F.when(terms.is_overdue(day), day) for day in sorted_dates]
    )
    candidates = (
        get_loans(db)
        .filter(terms.is_overdue(sorted_dates[-1]))
        .withColumn("fine_date", fine_date)
    )
    returned_after_run = (F.col("undated_returns") == 0) & (
        F.col("return_date") > F.col("fine_date")
    )
    open_at_run = with_returns(candidates, db).filter(
        ~F.col("returned") | returned_after_run
    )
    with start_run(
        db, target, "catch_up_fine_runs", days=sorted_dates, terms=terms, paid=paid
    ) as run:
        return charge_fines(run, db, filter_unfined_loans(open_at_run, db), terms, paid)


def find_loans_to_fine(
    open_loans: DataFrame, db: Tables, run_date: date, terms: LoanTerms
) -> DataFrame:
    """Return the overdue open loans that have no fine, with `fine_date` set to `run_date`."""
    overdue = open_loans.filter(terms.is_overdue(run_date))
    return filter_unfined_loans(overdue, db).withColumn("fine_date", F.lit(run_date))


def charge_fines(
    run: Run, db: Tables, loans: DataFrame, terms: LoanTerms, paid: bool
) -> DataFrame:
    """Fine each loan as of its `fine_date`, write the fines table and return the new fines."""
    amount_due = terms.fine(F.col("fine_date")).alias("amount_due")
    fines_due = run.write(
        "fines_due", loans.select("issued_id", "issued_date", "fine_date", amount_due)
    )
    amount = F.col("amount_due").try_cast(FINE_AMOUNT)
    valid_fines = fines_due.filter(amount.isNotNull()).select(
        "issued_id",
        "fine_date",
        amount.alias("fine_amount"),
        F.lit(paid).alias("is_paid"),
    )
    new_fines = assign_serial_keys(
        valid_fines, db, FINES, ["fine_date", "issued_id"]
    ).select(FINES.columns)
    tables = {
        "new_fines": new_fines,
        **db.appending(run, FINES, new_fines),
        QUARANTINE: fines_due.filter(amount.isNull()).withColumn(
            REASON, F.lit("numeric_range")
        ),
    }
    return run.write_all(tables)["new_fines"]
