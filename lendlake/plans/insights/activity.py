"""Time-series, cohort and survival analyses of lending activity."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import (
    calendar_months_between,
    explode_date_range,
    format_month,
    month_start,
)
from lendlake.operators.loans import (
    get_loans,
    get_dated_loans,
    with_book,
    with_known_branch,
    with_known_period,
)
from lendlake.policy import (
    BUSINESS_DATE,
    HISTORY_END,
    HISTORY_START,
    DEFAULT_LOAN_TERMS,
    LoanTerms,
)
from lendlake.schema import BRANCH, MEMBERS
from lendlake.sources.tables import TableSource, open_tables


def daily_open_loans(
    spark: SparkSession,
    source: TableSource,
    *,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
) -> DataFrame:
    """Compute daily counts of issued, returned, open and overdue loans for each branch.

    Each loan produces at most four dated events, and the balances are running sums of those events,
    so the cost does not grow with loan duration.
    """
    db = open_tables(spark, source)
    issued_by_end = get_loans(db).filter(F.col("issued_date") <= end)
    loans = with_known_branch(with_known_period(issued_by_end, db), db)
    return_date = F.col("return_date")
    overdue_from = terms.first_overdue_date()
    becomes_overdue = return_date.isNull() | (return_date > overdue_from)
    event_dates = {
        "issued": F.col("issued_date"),
        "returned": return_date,
        "turned_overdue": F.when(becomes_overdue, overdue_from),
        "returned_overdue": F.when(becomes_overdue, return_date),
    }
    events = loans.select(
        "branch_id",
        F.posexplode(F.array(*event_dates.values())).alias("event", "business_date"),
    )
    calendar = db[BRANCH].select(
        "branch_id", explode_date_range(start, end).alias("business_date")
    )
    daily_counts = (
        events.unionByName(calendar, allowMissingColumns=True)
        .filter(F.col("business_date") <= end)
        .groupBy("branch_id", "business_date")
        .agg(
            *[
                F.count_if(F.col("event") == pos).alias(name)
                for pos, name in enumerate(event_dates)
            ]
        )
    )

    def running_balance(inflow_col: str, outflow_col: str) -> Column:
        running_window = Window.partitionBy("branch_id").orderBy("business_date")
        return F.sum(F.col(inflow_col) - F.col(outflow_col)).over(running_window)

    return daily_counts.select(
        "branch_id",
        "business_date",
        "issued",
        "returned",
        running_balance("issued", "returned").alias("open_loans"),
        running_balance("turned_overdue", "returned_overdue").alias("overdue_loans"),
    ).filter(F.col("business_date") >= start)


def rolling_active_members(
    spark: SparkSession,
    source: TableSource,
    *,
    start: date = HISTORY_START,
    end: date = HISTORY_END,
    days: int = 21,
) -> DataFrame:
    """Compute the exact daily count of members who borrowed in the trailing `days`-day window.

    Each borrowing date starts an active interval that ends when it leaves the window or the member
    borrows again. A member's intervals never overlap, so they can be summed without a distinct
    count per day.
    """
    db = open_tables(spark, source)
    issued_date = F.col("issued_date")
    borrowing_days = (
        get_loans(db)
        .filter(issued_date.between(start - timedelta(days=days - 1), end))
        .select("member_id", issued_date)
        .distinct()
    )
    next_issued_date = F.lead(issued_date).over(
        Window.partitionBy("member_id").orderBy(issued_date)
    )
    last_active = F.date_sub(
        F.least(next_issued_date, F.date_add(issued_date, days)), 1
    )
    active_counts = (
        borrowing_days.withColumn("last_active", last_active)
        .join(db[MEMBERS].select("member_id"), "member_id")
        .groupBy(issued_date, "last_active")
        .agg(F.count("*").alias("members"))
        .select(
            explode_date_range(issued_date, F.col("last_active")).alias(
                "business_date"
            ),
            "members",
        )
        .filter(F.col("business_date").between(start, end))
    )
    calendar = spark.range(1).select(explode_date_range(start, end), F.lit(0))
    active_members = F.sum("members").alias("active_members")
    return active_counts.union(calendar).groupBy("business_date").agg(active_members)


def member_cohorts(spark: SparkSession, source: TableSource) -> DataFrame:
    """Compute the share of each monthly registration cohort that borrows in that and each later month.

    `months_since` counts calendar months from registration; loans in earlier months are excluded.
    """
    db = open_tables(spark, source)
    members = (
        db[MEMBERS]
        .select("member_id", month_start("reg_date").alias("cohort"))
        .dropna()
    )
    loan_months = get_dated_loans(db).select(
        "member_id", month_start("issued_date").alias("month")
    )
    active_counts = (
        loan_months.distinct()
        .join(members, "member_id")
        .filter(F.col("month") >= F.col("cohort"))
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("active_members"))
    )
    cohort_sizes = members.groupBy("cohort").agg(F.count("*").alias("cohort_size"))
    return active_counts.join(cohort_sizes, "cohort").select(
        format_month("cohort").alias("cohort"),
        calendar_months_between("month", "cohort").alias("months_since"),
        "cohort_size",
        "active_members",
        (F.col("active_members") / F.col("cohort_size")).alias("active_share"),
    )


def return_curve(
    spark: SparkSession, source: TableSource, *, run_date: date = BUSINESS_DATE
) -> DataFrame:
    """Estimate, for each category, the share of loans still open by number of days since issue.

    Uses the Kaplan-Meier estimator. Loans not returned by `run_date` are right-censored: they count
    as at risk only for as long as they have been observed.
    """
    db = open_tables(spark, source)
    issued_loans = get_loans(db).filter(F.col("issued_date") <= run_date)
    loans = with_book(with_known_period(issued_loans, db), db, "category", how="inner")
    days_out = F.datediff(F.least("return_date", F.lit(run_date)), "issued_date")
    durations = loans.groupBy("category", days_out.alias("days_out")).agg(
        F.count("*").alias("watched"),
        F.count_if(F.col("return_date") <= run_date).alias("returned"),
    )
    category_window = Window.partitionBy("category")
    at_risk = F.sum("watched").over(category_window.orderBy(F.desc("days_out")))
    conditional_survival = 1 - F.col("returned") / F.col("at_risk")
    return (
        durations.select("category", "days_out", at_risk.alias("at_risk"), "returned")
        .filter(F.col("returned") > 0)
        .withColumn(
            "share_still_out",
            F.product(conditional_survival).over(category_window.orderBy("days_out")),
        )
    )
