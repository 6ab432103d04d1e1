"""Lossless backup and restore of the seven stored tables.

A backup is a run that holds the tables under `backup/`, as Parquet to preserve values exactly,
and a `backup_manifest` with the row count and checksum of each source table.
"""

from __future__ import annotations

import os
import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lendlake.errors import Refusal
from lendlake.operators.ordering import union_all
from lendlake.operators.profile import compare_copies, count_rows, row_digest
from lendlake.schema import DATE, DOUBLE, FINE_AMOUNT, STORED_TABLES, TEXT, TableSpec
from lendlake.sources import files
from lendlake.sources.runs import (
    Run,
    TargetPath,
    iter_published_runs,
    resolve_target,
    start_run,
)
from lendlake.sources.tables import TableSource, Tables, open_tables

_FOLDER, _MANIFEST = "backup", "backup_manifest"
# No stored table has more than one column of any of these types.
_TYPED_VALUE_COLUMNS = {
    "date_value": DATE,
    "number_value": DOUBLE,
    "fine_amount": FINE_AMOUNT,
    "is_paid": BooleanType(),
}


class IncompleteBackup(Refusal):
    """Raised when a backup is incomplete or does not match its manifest."""


def back_up_tables(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Back up the seven stored tables, and verify the backup by reading it as `restore` would.

    Returns one row per table with `rows_stored` in the source, `rows_read` from the backup, and
    `rows_altered` by the round trip, which should be zero.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "back_up_tables") as run:
        _write_backup(run, db)
        report = union_all(
            compare_copies(db[spec], backup_df, spec.key)
            .select(F.lit(spec.name), "*")
            .toDF("table_name", "rows_stored", "rows_read", "rows_altered")
            for spec, backup_df in _read_backup(run).items()
        )
        return run.write("backup_report", report)


def restore(
    spark: SparkSession, *, backup: str | os.PathLike, target: str
) -> DataFrame:
    """Overwrite a target's seven tables from a backup, reverting all later changes.

    `backup` is either the run folder of one backup or a target with several, in which case the
    latest is used. Fails before writing anything unless every table matches the manifest. Rows are
    not validated or modified. Returns each table's `row_count`.
    """
    backup_run = _find_backup(spark, backup)
    tables = _read_backup(backup_run)
    with start_run(Tables(spark), target, "restore", backup=backup_run.folder) as run:
        written_tables = run.write_all({spec.name: df for spec, df in tables.items()})
    return count_rows("table_name", row_count=written_tables)


def restore_tables(
    spark: SparkSession,
    source: TableSource,
    *,
    backup: TargetPath = None,
    target: TargetPath = None,
) -> DataFrame:
    """Test recovery: back up the tables, restore them to a target, and return the restored rows.

    Each row has `table_name`, `row_key`, the remaining `text_values` in column order, and
    `date_value`, `number_value`, `fine_amount` and `is_paid` where its table has such a column.
    """
    db = open_tables(spark, source)
    with start_run(db, backup, "restore_tables") as run:
        _write_backup(run, db)
    target = resolve_target(spark, target, "restore_tables")
    restore(spark, backup=run.folder, target=target)
    restored_db = Tables(spark, target)
    return union_all(
        _to_common_schema(restored_db[spec], spec) for spec in STORED_TABLES
    )


def _write_backup(run: Run, db: Tables) -> None:
    backup_tables = {f"{_FOLDER}/{spec.name}": db[spec] for spec in STORED_TABLES}
    run.write_all(
        {
            **backup_tables,
            _MANIFEST: _build_manifest({spec: db[spec] for spec in STORED_TABLES}),
        }
    )


def _find_backup(spark: SparkSession, backup: str | os.PathLike) -> Run:
    folder = files.qualify_path(spark, os.fspath(backup))
    for run in (
        Run(spark, *posixpath.split(folder)),
        *iter_published_runs(spark, folder),
    ):
        backup_paths = f"{run.folder}/{_FOLDER}", run.path(_MANIFEST)
        if run.is_published() and any(
            files.exists(spark, path) for path in backup_paths
        ):
            return run
    raise IncompleteBackup(f"{folder} holds no finished backup.")


def _read_backup(run: Run) -> dict[TableSpec, DataFrame]:
    names = {spec: f"{_FOLDER}/{spec.name}" for spec in STORED_TABLES}
    if missing := [name for name in (*names.values(), _MANIFEST) if not run.has(name)]:
        raise IncompleteBackup(f"{run.folder} lacks {', '.join(missing)}.")
    tables = {spec: run.read(name, spec.struct) for spec, name in names.items()}
    actual_manifest = _build_manifest(tables)
    if mismatches := set(actual_manifest.collect()) - set(
        run.read(_MANIFEST, actual_manifest.schema).collect()
    ):
        table_names = ", ".join(sorted(row.table_name for row in mismatches))
        raise IncompleteBackup(
            f"In {run.folder}, the rows of {table_names} are not those backed up."
        )
    return tables


def _build_manifest(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Return one row per table with its `row_count` and an order-independent `checksum`."""
    return union_all(
        df.select(
            F.lit(spec.name).alias("table_name"),
            F.count("*").alias("row_count"),
            F.bit_xor(row_digest(df)).alias("checksum"),
        )
        for spec, df in tables.items()
    )


def _to_common_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    text_columns = [field.name for field in spec.fields[1:] if field.type == TEXT]
    column_by_type = {field.type: F.col(field.name) for field in spec.fields}
    return df.select(
        F.lit(spec.name).alias("table_name"),
        F.col(spec.key).cast("string").alias("row_key"),
        F.array(*text_columns).alias("text_values"),
        *(
            column_by_type.get(data_type, F.lit(None).cast(data_type)).alias(name)
            for name, data_type in _TYPED_VALUE_COLUMNS.items()
        ),
    )
