"""Import desk slips: partial records that contain a subset of a table's columns."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.changes import fill_defaults, assign_serial_keys
from lendlake.operators.screening import validate_rows
from lendlake.policy import BUSINESS_DATE
from lendlake.schema import FINES, IMPORT_LINES, RETURNS
from lendlake.sources.deliveries import (
    FINE_SLIPS,
    RETURN_SLIPS,
    DeliveryPath,
    parse_lines,
    get_rejected_lines,
    with_delivery,
)
from lendlake.sources.runs import QUARANTINE, Run, TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables


def insert_return_slips(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    delivery: DeliveryPath = None,
) -> DataFrame:
    """Insert returns from delivered slips, filling the missing columns with null.

    Ids are not normalized. The first valid slip for each new `return_id` is inserted and returned,
    even if its loan already has a return. Writes `return_status` and a quarantine table.
    """
    db = with_delivery(open_tables(spark, source), delivery, RETURN_SLIPS)
    with start_run(db, target, "insert_return_slips") as run:
        return record_return_slips(run, db)


def insert_fine_slips(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    delivery: DeliveryPath = None,
    run_date: date = BUSINESS_DATE,
) -> DataFrame:
    """Insert manually issued fines with sequential ids in input order, and return them.

    An omitted date defaults to `run_date` and an omitted payment status to unpaid; an explicit NULL
    is not replaced. Amounts are rounded to cents. This is not idempotent: slips have no key, so a
    redelivered slip is inserted again. Writes `fines` and a quarantine table.
    """
    db = with_delivery(open_tables(spark, source), delivery, FINE_SLIPS)
    with start_run(db, target, "insert_fine_slips", run_date=run_date) as run:
        parsed_df = run.write(
            "parsed", parse_lines(db[IMPORT_LINES], FINE_SLIPS, run_date)
        )
        validator = (
            validate_rows(parsed_df, FINES, "line_id")
            .refuse_missing_values()
            .refuse_orphans(db)
        )
        rejected_df = run.write(QUARANTINE, get_rejected_lines(validator.rows))
        accepted_df = parsed_df.join(rejected_df, "line_id", "left_anti").select(
            "line_id", *FINES.columns[1:]
        )
        fines = assign_serial_keys(accepted_df, db, FINES, ["line_id"]).select(
            "line_id", *FINES.columns
        )
        run.write_all(db.appending(run, FINES, fines))
    return fines


def record_return_slips(run: Run, db: Tables) -> DataFrame:
    """Append the valid slips to the returns table, quarantine the rest, and return the new rows."""
    parsed_df = run.write("parsed", parse_lines(db[IMPORT_LINES], RETURN_SLIPS))
    validator = (
        validate_rows(parsed_df, RETURNS, "line_id")
        .refuse("too_long", F.length("return_id") > RETURNS.limits["return_id"])
        .refuse_null_keys()
        .refuse_orphans(db, ["issued_id"])
        .refuse_repeated_keys()
        .refuse_stored_keys(db)
    )
    rejected_df = run.write(QUARANTINE, get_rejected_lines(validator.rows))
    accepted_df = parsed_df.join(rejected_df, "line_id", "left_anti")
    returns = fill_defaults(accepted_df, RETURNS).select(RETURNS.columns)
    run.write_all(db.appending(run, RETURNS, returns))
    return returns
