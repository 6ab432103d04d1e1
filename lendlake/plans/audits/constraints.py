"""Audits of key, NOT NULL, range and length constraints. Valid input produces no rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.concurrency import map_concurrently
from lendlake.operators import integrity
from lendlake.operators.ordering import union_all
from lendlake.operators.screening import get_accepted_rows
from lendlake.schema import (
    ADDRESS_CHANGES,
    BOOK_INTAKE,
    BOOKS,
    IMPORT_LINES,
    ISSUE_REQUESTS,
    LOANS,
    STORED_TABLES,
)
from lendlake.sources.deliveries import FINE_SLIPS, split_lines
from lendlake.sources.tables import TableSource, open_tables


def check_primary_keys(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find null and duplicate primary keys that pending inserts would add to books and loans.

    Stored rows are checked together with `book_intake` and `issue_requests`. Redelivered requests
    are deduplicated first.
    """
    db = open_tables(spark, source)
    requests = db[ISSUE_REQUESTS].select("request_seq", "issued_id").distinct()
    return union_all(
        integrity.check_primary_key(
            db[spec].select(spec.key).union(pending.select(spec.key)), spec
        )
        for spec, pending in ((BOOKS, db[BOOK_INTAKE]), (LOANS, requests))
    )


def check_foreign_keys(spark: SparkSession, source: TableSource) -> DataFrame:
    """List non-null values of the seven foreign keys that have no matching parent row."""
    db = open_tables(spark, source)
    check_args = [
        (db[spec], spec, fk, db[fk.parent])
        for spec in STORED_TABLES
        for fk in spec.links
    ]
    return union_all(
        map_concurrently(
            spark, lambda args: integrity.check_foreign_key(*args), check_args
        )
    )


def check_fine_values(spark: SparkSession, source: TableSource) -> DataFrame:
    """Check incoming fine slips for NULLs in required fields and for out-of-range amounts.

    Amounts are rounded to cents first. Malformed lines and invalid values are not reported here;
    `insert_fine_slips` quarantines them.
    """
    slips = get_accepted_rows(
        split_lines(open_tables(spark, source)[IMPORT_LINES], FINE_SLIPS)
    )
    checks = [
        *integrity.not_null_checks(FINE_SLIPS.fields),
        *integrity.numeric_range_checks(FINE_SLIPS.fields),
    ]
    return integrity.run_checks(slips, ["line_id"], checks)


def check_text_lengths(spark: SparkSession, source: TableSource) -> DataFrame:
    """Find feed values that exceed the length limit of their target column."""
    db = open_tables(spark, source)
    violations = union_all(
        integrity.check_length(db[feed], feed)
        .withColumnRenamed(feed.key, "row_seq")
        .select(F.lit(feed.name).alias("table_name"), "*")
        for feed in (BOOK_INTAKE, ADDRESS_CHANGES, ISSUE_REQUESTS)
    )
    # Deduplicate redelivered rows last, so that only the few violations are shuffled.
    return violations.distinct()
