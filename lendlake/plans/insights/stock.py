"""Inventory reports: top books, idle books, editions and books borrowed together."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.dates import format_month, month_start
from lendlake.functions.text import folded
from lendlake.operators.loans import get_loans, count_loans, get_dated_loans
from lendlake.operators.pairs import find_frequent_pairs
from lendlake.policy import AVAILABLE, BUSINESS_DATE
from lendlake.schema import BOOKS
from lendlake.sources.tables import TableSource, open_tables


def top_books_per_category(
    spark: SparkSession, source: TableSource, *, top: int = 3
) -> DataFrame:
    """Rank the most borrowed books per category and month, breaking ties by ascending ISBN."""
    db = open_tables(spark, source)
    monthly_counts = count_loans(
        get_dated_loans(db), "isbn", month_start("issued_date").alias("issue_month")
    )
    rank_window = Window.partitionBy("category", "issue_month").orderBy(
        F.desc("loans"), "isbn"
    )
    return (
        monthly_counts.join(db[BOOKS], "isbn")
        .withColumn("place", F.row_number().over(rank_window))
        # Spark applies this limit before the shuffle as well, so a large category stays cheap.
        .filter(F.col("place") <= top)
        .withColumn("issue_month", format_month("issue_month"))
        .select("category", "issue_month", "place", "isbn", "book_title", "loans")
    )


def idle_books(
    spark: SparkSession,
    source: TableSource,
    *,
    run_date: date = BUSINESS_DATE,
    days: int = 180,
) -> DataFrame:
    """List the books that have no dated loan or were last lent over `days` days before `run_date`."""
    db = open_tables(spark, source)
    last_issued = F.col("last_issued_date")
    loan_stats = (
        get_loans(db)
        .groupBy("isbn")
        .agg(
            F.count("*").alias("loans"), F.max("issued_date").alias("last_issued_date")
        )
    )
    return (
        db[BOOKS]
        .join(loan_stats, "isbn", "left")
        .filter(last_issued.isNull() | (last_issued < run_date - timedelta(days=days)))
        .select(
            "isbn",
            "book_title",
            "category",
            F.zeroifnull("loans").alias("loans"),
            last_issued,
        )
    )


def title_editions(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find the works with multiple ISBNs, and aggregate their availability and loan counts.

    Books are editions of the same work if title and author match, ignoring case and whitespace.
    """
    db = open_tables(spark, source)
    title = folded("book_title")
    author = folded("author")
    return (
        db[BOOKS]
        .filter((F.trim("book_title") != "") & (F.trim("author") != ""))
        .join(count_loans(get_loans(db), "isbn"), "isbn", "left")
        .groupBy(title, author)
        .agg(
            F.min("isbn").alias("first_isbn"),
            F.count("*").alias("editions"),
            F.count_if(F.col("status") == AVAILABLE).alias("available"),
            F.sum(F.zeroifnull("loans")).alias("loans"),
        )
        .filter(F.col("editions") > 1)
        .select("first_isbn", "editions", "available", "loans")
    )


def books_borrowed_together(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find the pairs of books that were borrowed together on at least two visits.

    A visit is one member's loans on a single day. `lift` is the ratio of a pair's observed
    co-occurrence to the co-occurrence expected by chance.
    """
    loans = get_loans(open_tables(spark, source)).select(
        "member_id", "issued_date", "isbn"
    )
    pairs = find_frequent_pairs(loans.dropna(), ["member_id", "issued_date"], "isbn")
    return pairs.toDF("isbn_a", "isbn_b", "visits_together", "lift")
