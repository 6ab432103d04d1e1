"""Drop and recreate saved tables, then query them by name in SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.plans.reports.books import (
    LOAN_COUNTS_TABLE,
    get_books_above_price,
    count_loans_per_book,
)
from lendlake.plans.reports.members import get_borrowers_between
from lendlake.plans.reports.parameters import (
    DEFAULT_REPORT_PARAMETERS,
    ReportParameters,
)
from lendlake.schema import LOANS
from lendlake.sources.catalog import Catalog
from lendlake.sources.runs import TargetPath, resolve_target, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables
from lendlake.statements import drop_tables, query

ACTIVE_BORROWERS_OF_EXPENSIVE_BOOKS_SQL = """
    WITH readers AS (
        SELECT DISTINCT issued_book_isbn AS isbn, issued_member_id AS member_id FROM issued_status
    ), borrowers AS (
        SELECT isbn, count(*) AS active_borrowers
        FROM readers LEFT SEMI JOIN active_members USING (member_id)
        GROUP BY isbn
    )
    SELECT isbn, book_title, rental_price,
           coalesce(book_count, 0) AS book_count, coalesce(active_borrowers, 0) AS active_borrowers
    FROM expensive_books
    LEFT JOIN (SELECT isbn, book_count FROM book_issued_count) USING (isbn)
    LEFT JOIN borrowers USING (isbn)
"""


def query_saved_tables(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    database: str | None = None,
    parameters: ReportParameters = DEFAULT_REPORT_PARAMETERS,
) -> DataFrame:
    """Recreate three saved tables and query them for the loan activity of each expensive book.

    `expensive_books`, `active_members` and `book_issued_count` are dropped if they exist and then
    saved in one run. The SQL resolves them by name in the target, as any later `query` call does.
    Returns each book with its loan count (`book_count`) and number of `active_borrowers`.
    """
    db = open_tables(spark, source)
    target = resolve_target(spark, target, "query_saved_tables")
    reports = {
        "expensive_books": get_books_above_price(db, parameters.min_price),
        "active_members": get_borrowers_between(
            db, parameters.active_from, parameters.active_to
        ),
        LOAN_COUNTS_TABLE: count_loans_per_book(db),
    }
    drop_tables(spark, target=target, names=list(reports), database=database)
    with start_run(db, target, "query_saved_tables", parameters=parameters) as run:
        catalog = Catalog(run, database)
        for name, df in run.write_all(reports).items():
            catalog.create_table_as(name, df)
    query_source = Tables(spark, target).replace({LOANS: db[LOANS]})
    return query(spark, query_source, sql=ACTIVE_BORROWERS_OF_EXPENSIVE_BOOKS_SQL)
