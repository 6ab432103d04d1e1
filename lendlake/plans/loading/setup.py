"""Create, load, bucket and profile the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.concurrency import map_concurrently
from lendlake.operators.loans import fines_per_loan, aggregate_returns_per_loan
from lendlake.operators.ordering import union_all
from lendlake.operators.profile import count_rows, profile_columns
from lendlake.operators.screening import (
    get_accepted_rows,
    get_rejected_rows,
    validate_rows,
)
from lendlake.operators.sizes import get_shuffle_partitions
from lendlake.schema import (
    IMPORT_EXPORT_TABLES,
    FINES,
    LOANS,
    RETURNS,
    STORED_TABLES,
    TableSpec,
    group_by_dependency_level,
)
from lendlake.sources.catalog import Catalog, compute_bucket_id
from lendlake.sources.runs import QUARANTINE, Run, TargetPath, start_run
from lendlake.sources.tables import PER_LOAN_SUFFIX, TableSource, Tables, open_tables


def create_and_load_tables(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    database: str | None = None,
) -> DataFrame:
    """Recreate and load the seven stored tables, enforcing referential integrity.

    Parent tables load before child tables. A row whose parent was not loaded is written to
    `quarantine/<table>`, and this cascades to its own child rows. Returns the number of rows read,
    loaded and quarantined per table, counted from the files.
    """
    source_db = open_tables(spark, source)
    with start_run(source_db, target, "create_and_load_tables") as run:
        catalog = Catalog(run, database)
        for spec in STORED_TABLES:
            catalog.declare_table(spec.name, spec.struct)
        db, quarantined = source_db, {}
        for level in group_by_dependency_level(STORED_TABLES):
            db, orphans = _load_dependency_level(run, db, level)
            quarantined.update(orphans)
    return count_rows(
        "table_name",
        rows_read={spec.name: source_db[spec] for spec in STORED_TABLES},
        rows_loaded={spec.name: catalog.table(spec.name) for spec in STORED_TABLES},
        rows_quarantined=quarantined,
    )


def bucket_loan_tables(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    database: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Save the loans and the per-loan aggregates of returns and fines, bucketed by `issued_id`.

    Joining loans to returns is the largest shuffle in most reports. Reading through
    `tables.with_catalog(database)` avoids that shuffle until one of the three tables changes.
    Each saved table has one row per loan id, so a hot key cannot skew a bucket. Returns the
    `row_count` and `largest_bucket` of each table. `buckets` defaults to the session's shuffle
    partition count and should not be much lower, as joins use that count to estimate task memory.
    """
    db = open_tables(spark, source)
    buckets = buckets or get_shuffle_partitions(db[LOANS])
    per_loan = {
        LOANS: db[LOANS],
        RETURNS: aggregate_returns_per_loan(db),
        FINES: fines_per_loan(db),
    }
    with start_run(db, target, "bucket_loan_tables", buckets=buckets) as run:
        catalog = Catalog(run, database)

        def save_bucketed_table(spec: TableSpec) -> DataFrame:
            name = spec.name if spec == LOANS else spec.name + PER_LOAN_SUFFIX
            source_fingerprint = db.fingerprint(spec)
            bucketed_df = catalog.replace_bucketed(
                name, per_loan[spec], "issued_id", buckets, source_fingerprint
            )
            bucket_sizes = bucketed_df.groupBy(
                compute_bucket_id("issued_id", buckets)
            ).count()
            return bucket_sizes.select(
                F.lit(name).alias("table_name"),
                F.zeroifnull(F.sum("count")).alias("row_count"),
                F.zeroifnull(F.max("count")).alias("largest_bucket"),
            )

        return union_all(map_concurrently(spark, save_bucketed_table, per_loan))


def explore_tables(spark: SparkSession, source: TableSource) -> DataFrame:
    """Profile the imported tables: count the rows, nulls and distinct values of every column.

    Covers the six tables that are delivered as files. Raises SchemaMismatch if a table's stored
    schema differs from its declared columns and types.
    """
    db = open_tables(spark, source)
    map_concurrently(spark, db.verify_schema, IMPORT_EXPORT_TABLES)
    return union_all(
        profile_columns(db[spec]).select(F.lit(spec.name).alias("table_name"), "*")
        for spec in IMPORT_EXPORT_TABLES
    )


def _load_dependency_level(
    run: Run, db: Tables, level: list[TableSpec]
) -> tuple[Tables, dict[str, DataFrame]]:
    """Load tables whose parents are already loaded. Return the updated tables and their orphan rows."""
    outputs = {}
    for spec in level:
        validated_df = validate_rows(db[spec], spec, spec.key).refuse_orphans(db).rows
        outputs[spec.name] = get_accepted_rows(validated_df)
        if spec.links:
            outputs[f"{QUARANTINE}/{spec.name}"] = get_rejected_rows(validated_df)
    written_tables = run.write_all(outputs)
    orphans = {
        spec.name: written_tables[f"{QUARANTINE}/{spec.name}"]
        for spec in level
        if spec.links
    }
    return db.replace({spec: written_tables[spec.name] for spec in level}), orphans
