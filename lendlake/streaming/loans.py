"""Streaming jobs that process loans and loan import files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lendlake.operators.loans import get_loans, with_book, with_branch
from lendlake.operators.screening import get_accepted_rows, validate_rows
from lendlake.schema import IMPORT_LINES, LOANS, REASON, TEXT
from lendlake.sources.deliveries import (
    TABLE_FILE_KINDS,
    parse_lines,
    get_rejected_lines,
)
from lendlake.sources.runs import QUARANTINE, TargetPath
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables
from lendlake.streaming.live_tables import (
    DEFAULT_STREAM_OPTIONS,
    Batch,
    LiveOutput,
    LiveTable,
    StreamOptions,
)

BRANCH_INCOME = LiveTable(
    "branch_income",
    ("issued_date", "branch_id"),
    "branch_id string, issued_date date, loans bigint, income double",
)
# Each imported loan keeps its source line, since a late line with a lower line_id may supersede it.
IMPORTED_LOANS = LiveTable(
    "imported_loans", ("issued_id",), StructType([*LOANS.struct, *IMPORT_LINES.struct])
)
REJECTED_LINES = LiveTable(
    QUARANTINE, ("line_id",), IMPORT_LINES.struct.add(REASON, TEXT)
)


def stream_branch_income(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Incrementally aggregate the loan count and rental income per branch and day.

    Book and employee lookups run per micro-batch, so each batch moves only the books that it
    references, and a book that is a hot key in that batch is spread across several tasks.
    """
    db = open_tables(spark, source)

    def update_totals(batch: Batch, new_loans: DataFrame) -> None:
        batch_db = db.replace({LOANS: new_loans})
        loans = with_branch(
            with_book(get_loans(batch_db), batch_db, "rental_price", how="inner"),
            batch_db,
        )
        batch.add(
            BRANCH_INCOME, loans.selectExpr("*", "1 AS loans", "rental_price AS income")
        )

    output = LiveOutput(spark, target, "stream_branch_income", pace)
    output.follow(
        output.stream(db, LOANS).drop("issued_member_id", "issued_book_name"),
        update_totals,
    )
    return output.read(BRANCH_INCOME)


def stream_import_loans(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest the lines of loan files as they arrive, and return the new loans.

    For each new `issued_id`, the valid line with the lowest `line_id` is kept, even if it arrives
    last. All other lines are quarantined. Foreign keys are checked against stored rows only.
    """
    db = open_tables(spark, source)

    def ingest_lines(batch: Batch, lines: DataFrame) -> None:
        validator = (
            validate_rows(lines, LOANS, "line_id").refuse_long_text().refuse_null_keys()
        )
        validated = materialize(
            validator.refuse_stored_keys(db).refuse_orphans(db).rows
        )
        previous_imports = batch.before(IMPORTED_LOANS, get_accepted_rows(validated))
        duplicate_validator = validate_rows(
            validated.unionByName(previous_imports, allowMissingColumns=True),
            LOANS,
            "line_id",
        )
        results = materialize(duplicate_validator.refuse_repeated_keys().rows)
        batch.merge(IMPORTED_LOANS, get_accepted_rows(results))
        batch.merge(REJECTED_LINES, get_rejected_lines(results))

    output = LiveOutput(spark, target, "stream_import_loans", pace)
    lines = output.stream(db, IMPORT_LINES)
    output.follow(parse_lines(lines, TABLE_FILE_KINDS[LOANS]), ingest_lines)
    return output.read(IMPORTED_LOANS).select(LOANS.columns)
