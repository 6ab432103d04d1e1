"""Consistency audits for rows that satisfy all constraints but contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.logic import is_distinct_from
from lendlake.functions.text import folded
from lendlake.operators.changes import update_by_key
from lendlake.operators.integrity import build_check, run_checks
from lendlake.operators.loans import (
    get_loans,
    count_loans,
    filter_open_loans,
    with_book,
    with_known_period,
    with_returns,
)
from lendlake.operators.lookup import lookup_join
from lendlake.operators.sizes import prune_by_keys, materialise_for_size_estimate
from lendlake.policy import AVAILABLE, LENT_OUT, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import BOOKS, FINES, RETURNS
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables


def reconcile_availability(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Find and correct books whose availability flag does not match their open loans.

    Returns the mismatches and writes `books` with only those flags updated.
    """
    db = open_tables(spark, source)
    open_loan_count = F.zeroifnull("loans")
    expected_status = F.when(open_loan_count > 0, LENT_OUT).otherwise(AVAILABLE)
    mismatches = (
        db[BOOKS]
        .join(count_loans(filter_open_loans(get_loans(db), db), "isbn"), "isbn", "left")
        .select(
            "isbn",
            "status",
            open_loan_count.alias("open_loans"),
            expected_status.alias("expected_status"),
        )
        .filter(is_distinct_from("status", "expected_status"))
    )
    with start_run(db, target, "reconcile_availability") as run:
        written_mismatches = run.write("disagreements", mismatches)
        corrections = written_mismatches.select(
            "isbn", F.col("expected_status").alias("status")
        )
        run.write(BOOKS.name, update_by_key(db[BOOKS], corrections, "isbn"))
    return written_mismatches


def audit_returns(spark: SparkSession, source: TableSource) -> DataFrame:
    """List return records that would distort reports, one row per `problem`.

    The problems are 'no_loan', 'no_date', 'before_issue', 'other_book', and 'repeat' for all but
    the earliest return of a loan.
    """
    db = open_tables(spark, source)
    is_undated = F.col("return_date").isNull()
    sort_key = F.struct(is_undated.alias("undated"), "return_date", "return_id")
    first_returns = (
        db[RETURNS]
        .groupBy("issued_id")
        .agg(F.min(sort_key)["return_id"].alias("first_return"))
    )
    loans = (
        get_loans(db)
        .select("issued_id", "issued_date", "isbn")
        .join(first_returns, "issued_id")
    )
    problems = {
        "no_loan": F.col("first_return").isNull(),
        "no_date": is_undated,
        "before_issue": F.col("return_date") < F.col("issued_date"),
        "other_book": F.col("return_book_isbn") != F.col("isbn"),
        "repeat": F.col("return_id") != F.col("first_return"),
    }
    returns_with_loans = lookup_join(
        db[RETURNS], loans, "issued_id", spread_by="return_id"
    )
    return _list_problems(returns_with_loans, ["return_id", "issued_id"], problems)


def audit_fines(
    spark: SparkSession, source: TableSource, *, terms: LoanTerms = DEFAULT_LOAN_TERMS
) -> DataFrame:
    """List stored fines that are inconsistent with the loan terms, one row per `problem`.

    The problems are 'no_loan'; 'repeat' for all but a loan's earliest fine; 'not_overdue' and
    'after_return', as of the fine date; and 'other_amount' if a different amount was due then.
    """
    db = open_tables(spark, source)
    fines, fine_date = db[FINES], F.col("fine_date")
    fined_loan_ids = fines.select("issued_id")
    first_fine_id = F.min(F.struct(fine_date, "fine_id"))["fine_id"].alias("first_fine")
    loans = with_returns(
        prune_by_keys(get_loans(db).select("issued_id", "issued_date"), fined_loan_ids),
        db.replace({RETURNS: prune_by_keys(db[RETURNS], fined_loan_ids)}),
    ).join(fines.groupBy("issued_id").agg(first_fine_id), "issued_id")
    problems = {
        "no_loan": F.col("first_fine").isNull(),
        "repeat": F.col("fine_id") != F.col("first_fine"),
        "not_overdue": fine_date < terms.first_overdue_date(),
        "after_return": fine_date > F.col("return_date"),
        "other_amount": F.col("fine_amount") != terms.fine(fine_date),
    }
    fines_with_loans = lookup_join(fines, loans, "issued_id", spread_by="fine_id")
    return _list_problems(fines_with_loans, ["fine_id", "issued_id"], problems)


def audit_loan_titles(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find loans whose recorded title differs from the catalogue title for their ISBN.

    `mismatch` is 'missing' if one title is null, otherwise 'case_or_spacing' or 'different'.
    """
    db = open_tables(spark, source)
    loan_title = F.col("issued_book_name")
    catalogue_title = F.col("book_title")
    mismatch = (
        F.when(loan_title.isNull() | catalogue_title.isNull(), "missing")
        .when(folded(loan_title) == folded(catalogue_title), "case_or_spacing")
        .otherwise("different")
    )
    return (
        with_book(get_loans(db), db, "book_title", how="inner")
        .filter(is_distinct_from(loan_title, catalogue_title))
        .select(
            "issued_id", "isbn", loan_title, catalogue_title, mismatch.alias("mismatch")
        )
    )


def double_entered_loans(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find likely duplicate loans, which inflate revenue and fines.

    Returns one row per member, book and issue date with multiple `loans`, along with the lowest
    loan id and the number of `open_loans`.
    """
    db = open_tables(spark, source)
    dedup_keys = ["member_id", "isbn", "issued_date"]
    loans = (
        get_loans(db)
        .dropna(subset=dedup_keys)
        .withColumn("digest", F.xxhash64(*dedup_keys))
    )
    # Counting by hash is cheap and leaves few candidates to join with returns and compare exactly.
    duplicate_hashes = (
        loans.groupBy("digest").count().filter(F.col("count") > 1).select("digest")
    )
    candidates = lookup_join(
        loans,
        materialise_for_size_estimate(duplicate_hashes),
        "digest",
        "inner",
        spread_by="issued_id",
    )
    return (
        with_returns(candidates, db)
        .groupBy(dedup_keys)
        .agg(
            F.count("*").alias("loans"),
            F.min("issued_id").alias("first_issued_id"),
            F.count_if(~F.col("returned")).alias("open_loans"),
        )
        .filter(F.col("loans") > 1)
    )


def loans_of_books_already_out(spark: SparkSession, source: TableSource) -> DataFrame:
    """For each loan, count earlier loans of the same ISBN that were still open on its issue date.

    A single availability flag cannot represent overlapping loans. Loans issued or returned on that
    date are not counted, and loans with a count of 0 are omitted. The count is a daily running
    total per book, which avoids a self-join.
    """
    db = open_tables(spark, source)
    periods = with_known_period(get_loans(db).dropna(subset="isbn"), db)
    loans = materialize(
        periods.select("issued_id", "isbn", "issued_date", "return_date")
    )
    issue_event = F.struct("issued_date", F.lit(1).alias("out"), F.lit(0).alias("back"))
    return_event = F.struct(
        F.col("return_date").alias("issued_date"),
        F.lit(0).alias("out"),
        F.lit(1).alias("back"),
    )
    daily_counts = (
        loans.withColumn(
            "overnight", is_distinct_from("return_date", "issued_date").cast("int")
        )
        .select("isbn", "overnight", F.inline(F.array(issue_event, return_event)))
        .dropna(subset="issued_date")
        .groupBy("isbn", "issued_date")
        .agg(
            *[
                F.sum(F.col(event) * F.col("overnight")).alias(event)
                for event in ("out", "back")
            ]
        )
    )
    running_window = Window.partitionBy("isbn").orderBy("issued_date")
    already_out = F.sum(F.col("out") - F.col("back")).over(running_window) - F.col(
        "out"
    )
    overlap_counts = daily_counts.select(
        "isbn", "issued_date", already_out.alias("already_out")
    )
    return lookup_join(
        loans.select("issued_id", "isbn", "issued_date"),
        overlap_counts.filter(F.col("already_out") > 0),
        ["isbn", "issued_date"],
        "inner",
        spread_by="issued_id",
    )


def _list_problems(
    df: DataFrame, id_columns: list[str], problems: dict[str, Column]
) -> DataFrame:
    checks = [
        build_check(condition, problem=F.lit(name))
        for name, condition in problems.items()
    ]
    return run_checks(df, id_columns, checks)
