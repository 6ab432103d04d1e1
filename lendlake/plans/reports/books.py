"""Reports on the book catalogue and its loan activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.loans import get_loans, count_loans, filter_open_loans
from lendlake.plans.reports.parameters import DEFAULT_REPORT_PARAMETERS
from lendlake.schema import BOOKS
from lendlake.sources.catalog import Catalog
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables

LOAN_COUNTS_TABLE = "book_issued_count"


def book_by_isbn(
    spark: SparkSession, source: TableSource, *, isbn: str = "990-0-041-27731-1"
) -> DataFrame:
    """Look up one book by its exact ISBN."""
    return open_tables(spark, source)[BOOKS].filter(F.col("isbn") == isbn)


def books_in_category(
    spark: SparkSession,
    source: TableSource,
    *,
    category: str = DEFAULT_REPORT_PARAMETERS.category,
) -> DataFrame:
    """List the books in a category. The match is case- and whitespace-sensitive."""
    return open_tables(spark, source)[BOOKS].filter(F.col("category") == category)


def income_by_category(spark: SparkSession, source: TableSource) -> DataFrame:
    """Aggregate rental income and loan count by category, highest income first.

    Every loan of a known book counts, returned or not; `books_quantity` counts loans, not titles.
    A category whose prices are all null has a null income and sorts first.
    """
    db = open_tables(spark, source)
    return (
        _get_books_with_loan_counts(db)
        .groupBy("category")
        .agg(
            F.sum(F.col("rental_price") * F.col("loans")).alias("total_income"),
            F.sum("loans").alias("books_quantity"),
        )
        .orderBy(F.desc_nulls_first("total_income"))
    )


def unreturned_books(spark: SparkSession, source: TableSource) -> DataFrame:
    """List the books with at least one open loan, regardless of their `status` flag."""
    db = open_tables(spark, source)
    open_loan_isbns = filter_open_loans(get_loans(db), db).select("isbn").distinct()
    books = db[BOOKS].select("isbn", "book_title", "author", "category")
    return books.join(open_loan_isbns, "isbn", "left_semi")


def expensive_books(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    database: str | None = None,
    min_price: float = DEFAULT_REPORT_PARAMETERS.min_price,
) -> DataFrame:
    """Create or replace the table of books priced strictly above `min_price`."""
    db = open_tables(spark, source)
    with start_run(db, target, "expensive_books", min_price=min_price) as run:
        return Catalog(run, database).replace_table(
            "expensive_books", get_books_above_price(db, min_price)
        )


def book_loan_counts(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the saved table of loan counts per book and return it, highest count first."""
    db = open_tables(spark, source)
    with start_run(db, target, "book_loan_counts") as run:
        loan_counts = Catalog(run, database).replace_table(
            LOAN_COUNTS_TABLE, count_loans_per_book(db)
        )
    return loan_counts.orderBy(F.desc("book_count"), "isbn")


def get_books_above_price(db: Tables, min_price: float) -> DataFrame:
    """Return the books priced strictly above `min_price`, including those priced NaN.

    Spark orders NaN above every number, but Parquet statistics ignore it, so the filter needs an
    explicit `isnan` check.
    """
    return db[BOOKS].filter(
        (F.col("rental_price") > min_price) | F.isnan("rental_price")
    )


def count_loans_per_book(db: Tables) -> DataFrame:
    """Return `isbn`, `book_title` and `book_count` for every book with at least one loan."""
    return _get_books_with_loan_counts(db).select(
        "isbn", "book_title", F.col("loans").alias("book_count")
    )


def _get_books_with_loan_counts(db: Tables) -> DataFrame:
    return db[BOOKS].join(count_loans(get_loans(db), "isbn"), "isbn")
