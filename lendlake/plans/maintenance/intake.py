"""Ingest catalogue rows into the books table by batch insert, insert-if-absent or upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.changes import select_new_rows, upsert
from lendlake.operators.lookup import lookup_join
from lendlake.operators.screening import (
    RowValidator,
    get_accepted_rows,
    get_rejected_rows,
    validate_rows,
)
from lendlake.schema import BOOK_INTAKE, BOOKS, REASON
from lendlake.sources.runs import QUARANTINE, Run, TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables


def insert_book_batches(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Insert each batch of new books atomically and return the outcome of every batch.

    A row is invalid if its text is too long, or its ISBN is null, already stored or a duplicate of
    any earlier row's. Writes `books` and quarantines all rows of rejected batches.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "insert_book_batches") as run:
        batches, validated = validate_intake_batches(run, db)
        run.write_all(
            {
                **db.appending(run, BOOKS, get_accepted_rows(validated)),
                QUARANTINE: get_rejected_rows(validated),
            }
        )
    return batches


def insert_books_if_absent(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Insert and return the incoming books that are not yet in the catalogue.

    Uses the first valid row per ISBN and never updates existing books, so the job is idempotent.
    Writes `books` and quarantines invalid rows.
    """
    db = open_tables(spark, source)
    validated = _validate_intake_rows(db).rows
    with start_run(db, target, "insert_books_if_absent") as run:
        new_books = run.write(
            "new_books",
            select_new_rows(
                db[BOOKS], get_accepted_rows(validated), "isbn", "intake_seq"
            ),
        )
        run.write_all(
            {
                **db.appending(run, BOOKS, new_books),
                QUARANTINE: get_rejected_rows(validated),
            }
        )
    return new_books


def upsert_books(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Upsert incoming rows into the catalogue and return every book with the `action` taken.

    Uses the last valid row per ISBN. Existing books keep their availability flag, since the
    library's value is more reliable than a supplier's. Writes `books` and quarantines invalid rows.
    """
    db = open_tables(spark, source)
    validated = _validate_intake_rows(db).rows
    with start_run(db, target, "upsert_books") as run:
        upserted = upsert(
            db[BOOKS],
            get_accepted_rows(validated),
            "isbn",
            "intake_seq",
            keep=["status"],
        )
        merged = run.write("merged", upserted)
        run.write_all(
            {
                BOOKS.name: merged.select(BOOKS.columns),
                QUARANTINE: get_rejected_rows(validated),
            }
        )
    return merged


def validate_intake_batches(run: Run, db: Tables) -> tuple[DataFrame, DataFrame]:
    """Return the batch outcomes, and the intake with a reason on every row of a rejected batch."""
    validator = (
        _validate_intake_rows(db)
        .refuse_repeated_keys(count_refused=True)
        .refuse_stored_keys(db)
    )
    validated = run.write("judged_intake", validator.rows)
    batches = run.write(
        "batches",
        validated.groupBy("batch_id")
        .agg(F.count("*").alias("row_count"), F.count(REASON).alias("bad_rows"))
        .withColumn(
            "outcome", F.when(F.col("bad_rows") == 0, "inserted").otherwise("refused")
        ),
    )
    rejected_batches = batches.filter(F.col("bad_rows") > 0).select(
        "batch_id", "bad_rows"
    )
    reason = F.coalesce(REASON, F.when(F.col("bad_rows") > 0, "batch_refused"))
    flagged = lookup_join(
        validated, rejected_batches, "batch_id", spread_by="intake_seq"
    )
    return batches, flagged.withColumn(REASON, reason).drop("bad_rows")


def _validate_intake_rows(db: Tables) -> RowValidator:
    return (
        validate_rows(db[BOOK_INTAKE], BOOKS, "intake_seq")
        .refuse_long_text()
        .refuse_null_keys()
    )
