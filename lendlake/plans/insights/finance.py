"""Reports on rental revenue, fines and outstanding balances."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import format_month, month_start
from lendlake.functions.logic import rollup_grain
from lendlake.functions.money import MONEY, money_or_zero, sum_money
from lendlake.operators.loans import (
    get_loans,
    filter_open_loans,
    with_book,
    with_branch,
    with_fines,
    with_returns,
)
from lendlake.operators.lookup import lookup_join
from lendlake.policy import BUSINESS_DATE, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import FINES, MEMBERS
from lendlake.sources.tables import TableSource, open_tables


def member_statements(
    spark: SparkSession,
    source: TableSource,
    *,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
) -> DataFrame:
    """Summarize loans, rent and unpaid fines per member, including members with no loans.

    Each loan is counted once regardless of how many returns or fines it has. A fine with a null
    payment status is not counted as unpaid.
    """
    db = open_tables(spark, source)
    loans = with_fines(with_returns(get_loans(db).dropna(subset="member_id"), db), db)
    is_open = ~F.col("returned")
    totals = (
        with_book(loans, db, "rental_price")
        .groupBy("member_id")
        .agg(
            F.count("*").alias("loans"),
            F.count_if(is_open).alias("open_loans"),
            F.count_if(is_open & terms.is_overdue(run_date)).alias("overdue_loans"),
            F.sum("rental_price").alias("rent_total"),
            F.sum("unpaid").alias("unpaid_fines"),
            F.max("issued_date").alias("last_loan_date"),
        )
    )
    zero_fill_columns = ["loans", "open_loans", "overdue_loans", "rent_total"]
    return (
        db[MEMBERS]
        .join(totals, "member_id", "left")
        .select(
            "member_id",
            *[F.zeroifnull(name).alias(name) for name in zero_fill_columns],
            money_or_zero("unpaid_fines").alias("unpaid_fines"),
            "last_loan_date",
        )
    )


def overdue_aging(
    spark: SparkSession,
    source: TableSource,
    *,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
) -> DataFrame:
    """Aggregate open loans, borrowers and rental value by branch and days-past-due band.

    The `age_band` is 'not_due', 'grace', 'overdue', 'over_a_year' or 'undated'. Loans without a
    branch are grouped under a null `branch_id`.
    """
    db = open_tables(spark, source)
    days_past_due = terms.days_past_due(run_date)
    age_band = (
        F.when(days_past_due.isNull(), "undated")
        .when(days_past_due <= 0, "not_due")
        .when(days_past_due <= terms.grace_days, "grace")
        .when(days_past_due <= 365, "overdue")
        .otherwise("over_a_year")
    )
    return (
        with_book(
            with_branch(filter_open_loans(get_loans(db), db), db), db, "rental_price"
        )
        .groupBy("branch_id", age_band.alias("age_band"))
        .agg(
            F.count("*").alias("loans"),
            F.count_distinct("member_id").alias("borrowers"),
            F.sum("rental_price").alias("rental_value"),
        )
    )


def unbilled_late_days(
    spark: SparkSession,
    source: TableSource,
    *,
    run_date: date = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
) -> DataFrame:
    """Report the late fees that accrued on each loan but were never billed.

    These arise because a fine is not updated once issued and a returned loan is no longer fined.
    Late days accrue until the loan's first dated return or `run_date`, whichever is earlier.
    """
    db = open_tables(spark, source)
    # Safe to filter early: a loan not overdue on the run date was not overdue before it either.
    loans = with_returns(get_loans(db).filter(terms.is_overdue(run_date)), db)
    end_date = F.least("return_date", F.lit(run_date))
    has_end_date = ~F.col("returned") | F.col("return_date").isNotNull()
    late_loans = loans.filter(
        has_end_date & (terms.days_past_due(end_date) > terms.grace_days)
    )
    billed_amount = money_or_zero("fined")
    return (
        with_fines(late_loans, db)
        .select(
            "issued_id",
            "returned",
            terms.days_past_due(end_date).alias("days_late"),
            billed_amount.alias("fined"),
            (terms.fine(end_date) - billed_amount).cast(MONEY).alias("unbilled"),
        )
        .filter(F.col("unbilled") > 0)
    )


def fine_collection(spark: SparkSession, source: TableSource) -> DataFrame:
    """Report charged, paid and unpaid fines per branch and month, with a running unpaid balance.

    A fine with a null payment status counts as charged, but as neither paid nor unpaid.
    """
    db = open_tables(spark, source)
    loan_branches = with_branch(get_loans(db), db).select("issued_id", "branch_id")
    amount = F.col("fine_amount")
    is_paid = F.col("is_paid")
    cumulative_window = Window.partitionBy("branch_id").orderBy("fine_month")
    return (
        lookup_join(db[FINES], loan_branches, "issued_id", spread_by="fine_id")
        .groupBy("branch_id", format_month("fine_date").alias("fine_month"))
        .agg(
            F.count("*").alias("fine_count"),
            sum_money(amount).alias("charged"),
            sum_money(F.when(is_paid, amount)).alias("paid"),
            sum_money(F.when(~is_paid, amount)).alias("unpaid"),
        )
        .withColumn(
            "unpaid_to_date", F.sum("unpaid").over(cumulative_window).cast(MONEY)
        )
    )


def revenue_rollup(spark: SparkSession, source: TableSource) -> DataFrame:
    """Roll up rental revenue for all loans and for returned loans by branch, month and category.

    `grain` distinguishes subtotal rows from groups with null keys. It is 'category', 'month',
    'branch' or 'all'.
    """
    db = open_tables(spark, source)
    loans = with_branch(with_returns(get_loans(db), db), db)
    # Pre-aggregate at the finest grain before the rollup, so each loan is aggregated only once.
    base_totals = (
        with_book(loans, db, "category", "rental_price", how="inner")
        .groupBy(
            "branch_id", month_start("issued_date").alias("issue_month"), "category"
        )
        .agg(
            F.count("*").alias("loans"),
            F.sum("rental_price").alias("income"),
            F.sum(F.when(F.col("returned"), F.col("rental_price"))).alias(
                "returned_income"
            ),
        )
        .withColumn("issue_month", format_month("issue_month"))
    )
    sum_exprs = [
        F.sum(name).alias(name) for name in ("loans", "income", "returned_income")
    ]
    return (
        base_totals.rollup("branch_id", "issue_month", "category")
        .agg(
            rollup_grain("category", "month", "branch", "all").alias("grain"),
            *sum_exprs,
        )
        .select("grain", *base_totals.columns)
    )
