"""Process delete requests while preserving referential integrity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.changes import delete_cascade, classify_deletes
from lendlake.operators.ordering import union_all
from lendlake.schema import (
    BOOKS,
    BRANCH,
    DELETE_REQUESTS,
    EMPLOYEES,
    FINES,
    LOANS,
    MEMBERS,
    TableSpec,
)
from lendlake.sources.runs import Run, TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables


def delete_loans(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Delete the requested loans and their fines, and return the outcome for each loan ID.

    Requests for loans that have a return are 'refused'. Writes `issued_status` and `fines`.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "delete_loans") as run:
        outcomes = apply_delete_requests(run, db, [LOANS])
    fines_deleted = F.col("cascaded_rows").alias("fines_deleted")
    return outcomes[LOANS.name].select("issued_id", "outcome", fines_deleted)


def delete_cascade_fines(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Delete the requested loans as `delete_loans` does, and return the remaining fines."""
    db = open_tables(spark, source)
    with start_run(db, target, "delete_cascade_fines") as run:
        apply_delete_requests(run, db, [LOANS])
    return run.read(FINES.name, FINES.struct)


def delete_unreferenced_rows(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Delete the requested members, books, employees and branches that no foreign key references.

    Each request is checked against the tables as stored, so one deletion never unblocks another.
    Writes all four tables and returns the outcome and `blocking_rows` for each key.
    """
    db = open_tables(spark, source)
    specs = [MEMBERS, BOOKS, EMPLOYEES, BRANCH]
    with start_run(db, target, "delete_unreferenced_rows") as run:
        outcomes = apply_delete_requests(run, db, specs)
    return union_all(
        outcomes[spec.name].select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_key"),
            "outcome",
            "blocking_rows",
        )
        for spec in specs
    )


def apply_delete_requests(
    run: Run, db: Tables, specs: list[TableSpec]
) -> dict[str, DataFrame]:
    """Write the delete outcomes for `specs`, then the affected tables, and return the outcomes."""
    classified = {
        spec.name: classify_deletes(db, spec, _get_requested_keys(db, spec))
        for spec in specs
    }
    outcomes = run.write_all(classified, "deletions")
    remaining = {
        affected_spec.name: df
        for spec in specs
        for affected_spec, df in delete_cascade(db, spec, outcomes[spec.name]).items()
    }
    run.write_all(remaining)
    return outcomes


def _get_requested_keys(db: Tables, spec: TableSpec) -> DataFrame:
    requests = db[DELETE_REQUESTS].filter(F.col("table_name") == spec.name)
    return requests.select(F.col("row_key").alias(spec.key)).dropna()
