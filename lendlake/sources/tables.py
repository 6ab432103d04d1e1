"""Job input: snapshots of the stored tables and feeds, read with their declared schemas."""

from __future__ import annotations

import copy
import hashlib
import json
import os
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.errors import Refusal
from lendlake.schema import ALL_TABLES, FEED_TABLES, STORED_TABLES, TableSpec
from lendlake.sources import files
from lendlake.sources.runs import Run, iter_published_runs, start_run
from lendlake.sources.saved import get_saved_table_paths

# Suffix of a table folder that contains only appended rows rather than the full table.
_APPEND_SUFFIX = ".added"
# Suffix of a catalog table that aggregates a stored table to one row per loan.
PER_LOAN_SUFFIX = "_per_loan"
# Catalog table property that records which version of the stored table it was built from.
SOURCE_VERSION_PROPERTY = "lendlake.made_from"


class SchemaMismatchError(Refusal):
    """Raised when a table's files do not match its declared schema."""


class StaleTableError(Refusal):
    """Raised when a catalog table is out of date with the stored table it was built from."""


class Tables:
    """A snapshot of the tables, indexed by table spec: `db[BOOKS]`.

    Each table resolves to the Parquet file or folder `<name>.parquet` in the first of `folders`
    that contains it. In a folder with job output, it resolves to the latest published run that
    contains it, plus any rows appended by later runs. One folder can therefore be both source and
    target for successive jobs. Runs published after the snapshot is created, and files that arrive
    after a table is first accessed, are not visible.
    """

    def __init__(self, spark: SparkSession, *folders: str | os.PathLike):
        self.spark = spark
        self._folders: list[str] = []
        for folder in (
            files.qualify_path(spark, os.fspath(folder)) for folder in folders
        ):
            self._folders += [
                *(run.folder for run in iter_published_runs(spark, folder)),
                folder,
            ]
        self._opened: dict[TableSpec, DataFrame] = {}
        self._given: dict[TableSpec, DataFrame] = {}
        self._per_loan: dict[TableSpec, DataFrame] = {}
        self._versions: tuple[object, ...] = ()

    @classmethod
    def empty(cls, spark: SparkSession) -> Tables:
        """Return a snapshot in which all stored tables and feeds are empty."""
        tables = {
            spec: create_empty_df(spark, spec.struct)
            for spec in (*STORED_TABLES, *FEED_TABLES)
        }
        return cls(spark).replace(tables, version="empty")

    def __getitem__(self, spec: TableSpec) -> DataFrame:
        if spec in self._given:
            return self._given[spec]
        if spec not in self._opened:
            self._opened[spec] = self.spark.read.schema(spec.struct).parquet(
                *self._parts(spec)
            )
        return self._opened[spec]

    def __contains__(self, spec: TableSpec) -> bool:
        return spec in self._given or any(self._stamps(spec))

    def replace(
        self, overrides: Mapping[TableSpec, DataFrame], version: object = None
    ) -> Tables:
        """Return a new snapshot with some tables overridden by DataFrames from any source.

        An interrupted job on this snapshot can resume only if a `version` identifies their content.
        """
        snapshot = copy.copy(self)
        snapshot._given = {**self._given, **overrides}
        snapshot._per_loan = {
            spec: self._per_loan[spec] for spec in self._per_loan.keys() - overrides
        }
        snapshot._versions = (*self._versions, version or uuid.uuid4().hex)
        return snapshot

    def after(self, run: Run) -> Tables:
        """Return a new snapshot including the changes of a published run computed from this one."""
        snapshot = self._on_folders([run.folder, *self._folders])
        snapshot._given = {
            spec: self[spec] for spec in self._given if not run.has(spec.name)
        }
        return snapshot

    def without_runs_of(self, target: str) -> Tables:
        """Return a new snapshot that excludes all runs under a fully qualified target."""
        return self._on_folders(
            [f for f in self._folders if not f.startswith(f"{target}/run-")]
        )

    def with_catalog(self, database: str) -> Tables:
        """Return this snapshot backed by the table copies and summaries in a catalog database.

        Raises StaleTableError if a table has changed since they were built, as a job would then
        miss the newer rows. A snapshot without folders has nothing to compare, and skips the check.
        """
        if not self.spark.catalog.databaseExists(database):
            raise Refusal(f"The catalog has no database {database}.")
        catalog_tables = self._in_catalog(database, "")
        snapshot = copy.copy(self) if self._folders else self.replace(catalog_tables)
        snapshot._opened = {**self._opened, **catalog_tables}
        snapshot._per_loan = self._in_catalog(database, PER_LOAN_SUFFIX)
        return snapshot

    def per_loan(self, spec: TableSpec) -> DataFrame | None:
        """Return the catalog's per-loan summary of a table, or None if this snapshot has none."""
        return self._per_loan.get(spec)

    def publish(self, target: str | os.PathLike) -> None:
        """Atomically publish this snapshot's overridden tables as a new run."""
        with start_run(self, target, "publish") as run:
            run.write_all(
                {spec.name: df.to(spec.struct) for spec, df in self._given.items()}
            )

    def appending(
        self, run: Run, spec: TableSpec, validated_df: DataFrame
    ) -> dict[str, DataFrame]:
        """Return the DataFrames, keyed by output name, that a run must write to append to a table.

        If the run's target already contains the table, only the new rows are needed. Any other
        target also gets a copy of the existing rows, so that it is self-contained.
        """
        new_df = validated_df.select(spec.columns)
        target_paths = Tables(self.spark, run.target)._parts(spec)
        if spec not in self._given and self._parts(spec) == target_paths:
            return {spec.name + _APPEND_SUFFIX: new_df}
        return {spec.name: self[spec].unionByName(new_df)}

    def as_written(self, run: Run, *specs: TableSpec) -> Tables:
        """Return a new snapshot with the given tables as written by a run, published or not."""

        def read_written_table(spec: TableSpec) -> DataFrame:
            if run.has(spec.name):
                return run.read(spec.name, spec.struct)
            return self[spec].unionByName(
                run.read(spec.name + _APPEND_SUFFIX, spec.struct)
            )

        return self.replace({spec: read_written_table(spec) for spec in specs})

    def rival_of(self, run: Run) -> Run | None:
        """Return a run that conflicts with `run`, or None.

        A conflict is another run published to the same target since this snapshot was created,
        where both runs modify stored tables.
        """
        if run.target not in self._folders or not _changes_stored_tables(run):
            return None
        published_runs = iter_published_runs(self.spark, run.target)
        concurrent_runs = (
            other for other in published_runs if other.folder not in self._folders
        )
        return next(filter(_changes_stored_tables, concurrent_runs), None)

    def location(self, spec: TableSpec) -> str:
        """Return a table's path. Raises if the table is overridden or spans multiple paths."""
        if spec in self._given or len(paths := self._parts(spec)) > 1:
            raise Refusal(
                f"The table {spec.name} does not lie in a single file or folder."
            )
        return paths[0]

    def create_views(self) -> None:
        """Register every table in this snapshot, including saved tables, as a temp view."""
        for spec in ALL_TABLES:
            if spec in self:
                self[spec].createOrReplaceTempView(spec.name)
        for name, path in get_saved_table_paths(self.spark, self._folders).items():
            if path:
                self.spark.read.parquet(path).createOrReplaceTempView(name)
            else:
                self.spark.catalog.dropTempView(name)

    def verify_schema(self, spec: TableSpec) -> None:
        """Raise SchemaMismatchError unless the table has exactly its declared columns and types."""
        df = (
            self[spec]
            if spec in self._given
            else self.spark.read.parquet(*self._parts(spec))
        )
        actual = df.schema.simpleString()
        expected = spec.struct.simpleString()
        if actual != expected:
            raise SchemaMismatchError(
                f"{spec.name} is stored as {actual} but declared as {expected}."
            )

    def fingerprint(self, *specs: TableSpec) -> str:
        """Hash the file metadata and override versions of the given tables (all by default)."""
        specs = specs or ALL_TABLES
        file_metadata = [
            (self._parts(spec), self._stamps(spec)) for spec in specs if self._folders
        ]
        versions = self._versions if self._given.keys() & specs else ()
        return hashlib.sha256(repr((file_metadata, versions)).encode()).hexdigest()

    def _on_folders(self, folders: list[str]) -> Tables:
        snapshot = copy.copy(self)
        snapshot._folders, snapshot._opened, snapshot._per_loan = folders, {}, {}
        return snapshot

    def _in_catalog(self, database: str, suffix: str) -> dict[TableSpec, DataFrame]:
        names = {spec: f"{database}.{spec.name}{suffix}" for spec in STORED_TABLES}
        existing = {
            spec: name
            for spec, name in names.items()
            if self.spark.catalog.tableExists(name)
        }
        for spec, name in existing.items():
            if self._folders and not self._is_current(spec, name):
                raise StaleTableError(
                    f"{spec.name} has changed since {name} was made; make it again."
                )
        return {spec: self.spark.table(name) for spec, name in existing.items()}

    def _is_current(self, spec: TableSpec, name: str) -> bool:
        """Check that a catalog table was built from, or points to, the current stored table."""
        describe_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
        )
        metadata = json.loads(describe_df.first()[0])
        if metadata.get("table_properties", {}).get(
            SOURCE_VERSION_PROPERTY
        ) == self.fingerprint(spec):
            return True
        return self._parts(spec) == [
            files.qualify_path(self.spark, metadata["location"])
        ]

    def _stamps(self, spec: TableSpec) -> list[tuple[int, ...] | None]:
        paths = self._parts(spec) if self._folders else []
        return [files.get_path_signature(self.spark, path) for path in paths]

    def _parts(self, spec: TableSpec) -> list[str]:
        """Return the paths of a table's appended rows, newest first, followed by its base path."""
        if not self._folders:
            raise KeyError(
                f"No folder or DataFrame was given for the table {spec.name}."
            )
        append_paths = []
        *overlays, base = [f"{folder}/{spec.name}" for folder in self._folders]
        for stem in overlays:
            if files.exists(self.spark, f"{stem}.parquet"):
                return [*append_paths, f"{stem}.parquet"]
            if files.exists(self.spark, f"{stem}{_APPEND_SUFFIX}.parquet"):
                append_paths.append(f"{stem}{_APPEND_SUFFIX}.parquet")
        return [*append_paths, f"{base}.parquet"]


TableSource = str | os.PathLike | Tables


def open_tables(spark: SparkSession, source: TableSource) -> Tables:
    """Open a folder as a snapshot, or return `source` unchanged if it already is one."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` tells the optimizer it is empty, so no tasks run."""
    return spark.createDataFrame([], schema).limit(0)


def load_values(
    spark: SparkSession,
    spec: TableSpec,
    rows: Iterable[Sequence[object]],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Create a DataFrame from literal rows. Values may be strings and are cast to column types."""
    fields = spec.pick(*columns) if columns else spec.fields
    string_rows = [
        [None if value is None else str(value) for value in row] for row in rows
    ]
    raw_df = spark.createDataFrame(
        string_rows, ", ".join(f"{field.name} string" for field in fields)
    )
    return raw_df.select([F.col(field.name).cast(field.type) for field in fields])


def _changes_stored_tables(run: Run) -> bool:
    return any(
        run.has(spec.name) or run.has(spec.name + _APPEND_SUFFIX)
        for spec in STORED_TABLES
    )
