"""Apply all routine maintenance changes in a single run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.concurrency import map_concurrently
from lendlake.operators.changes import update_by_key
from lendlake.operators.lookup import lookup_join
from lendlake.operators.profile import count_rows
from lendlake.operators.screening import get_accepted_rows, get_rejected_rows
from lendlake.plans.maintenance.addresses import (
    get_latest_addresses,
    validate_address_changes,
)
from lendlake.plans.maintenance.deletions import apply_delete_requests
from lendlake.plans.maintenance.intake import validate_intake_batches
from lendlake.plans.reports.books import LOAN_COUNTS_TABLE, count_loans_per_book
from lendlake.schema import ADDRESS_CHANGES, BOOK_INTAKE, BOOKS, FINES, LOANS, MEMBERS
from lendlake.sources.runs import QUARANTINE, Run, TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables


def run_maintenance(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Insert book batches, update addresses, delete loans and their fines, and recount book loans.

    The new `books`, `members`, `issued_status`, `fines` and `book_issued_count` are published
    together; rejected changes are written under `quarantine/` and `deletions/`. Returns each `step`
    with its `rows_affected` and its table's `rows_after`.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "run_maintenance") as run:
        independent_steps = _insert_books, _update_members, _delete_loans
        inserted_books, updated_members, deleted_loans = map_concurrently(
            spark, lambda step: step(run, db), independent_steps
        )
        updated_db = db.as_written(run, BOOKS, MEMBERS, LOANS, FINES)
        counts = run.write(LOAN_COUNTS_TABLE, count_loans_per_book(updated_db))
    deleted_fines = lookup_join(
        db[FINES], deleted_loans, "issued_id", "left_semi", spread_by="fine_id"
    )
    step_results = {
        "insert_books": (inserted_books, updated_db[BOOKS]),
        "update_members": (updated_members, updated_db[MEMBERS]),
        "delete_loans": (deleted_loans, updated_db[LOANS]),
        "delete_fines": (deleted_fines, updated_db[FINES]),
        "count_books": (counts, counts),
    }
    return count_rows(
        "step",
        rows_affected={step: affected for step, (affected, _) in step_results.items()},
        rows_after={step: table for step, (_, table) in step_results.items()},
    )


def _insert_books(run: Run, db: Tables) -> DataFrame:
    """Append the accepted batches to the books table and return the inserted rows."""
    _, intake = validate_intake_batches(run, db)
    quarantine = {f"{QUARANTINE}/{BOOK_INTAKE.name}": get_rejected_rows(intake)}
    run.write_all({**db.appending(run, BOOKS, get_accepted_rows(intake)), **quarantine})
    return get_accepted_rows(intake)


def _update_members(run: Run, db: Tables) -> DataFrame:
    """Write the updated members table and return the members with an accepted address change."""
    changes = validate_address_changes(db[ADDRESS_CHANGES])
    latest = run.write("latest_addresses", get_latest_addresses(changes))
    quarantine = {f"{QUARANTINE}/{ADDRESS_CHANGES.name}": get_rejected_rows(changes)}
    run.write_all(
        {MEMBERS.name: update_by_key(db[MEMBERS], latest, "member_id"), **quarantine}
    )
    return db[MEMBERS].join(latest, "member_id", "left_semi")


def _delete_loans(run: Run, db: Tables) -> DataFrame:
    """Write the remaining loans and fines, and return the deleted loan IDs."""
    outcomes = apply_delete_requests(run, db, [LOANS])[LOANS.name]
    return outcomes.filter(F.col("outcome") == "deleted").select("issued_id")
