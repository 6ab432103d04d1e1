"""Test helpers for building small tables and comparing results with SQL or with each other."""

from __future__ import annotations

import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from lendlake.jobs import Job, get_reference_sql
from lendlake.operators import components, ordering, pairs, skew
from lendlake.schema import FEED_TABLES, STORED_TABLES, TableSpec
from lendlake.sources.runs import Run

SPECS_BY_NAME = {spec.name: spec for spec in (*STORED_TABLES, *FEED_TABLES)}

# Matches cross joins, row-at-a-time Python UDFs, broadcasts and single-partition windows.
_UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|BatchEvalPython|BroadcastExchange"
    r"|Window .*\n.*Sort .*\n.*Exchange SinglePartition"
)


class SimulatedJobFailure(Exception):
    """Raised to simulate a job failing mid-run."""


def write_tables(folder: Path, **rows: Iterable[Sequence]) -> Path:
    """Write every table and feed to a folder, leaving each empty unless rows are passed for it."""
    assert rows.keys() <= SPECS_BY_NAME.keys()
    for name, spec in SPECS_BY_NAME.items():
        add_file(folder, spec, rows.get(name, ()))
    return folder


def add_file(folder: Path, spec: TableSpec, rows: Iterable[Sequence]) -> None:
    """Append a Parquet file to a table. Values may be strings; short rows are padded with nulls."""
    schema = to_arrow_schema(spec.struct)
    padded = [(*row, *[None] * (len(schema) - len(row))) for row in rows]
    columns = [
        pa.array(
            [None if row[index] is None else str(row[index]) for row in padded],
            pa.string(),
        )
        for index in range(len(schema))
    ]
    path = folder / f"{spec.name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.table(columns, schema.names).cast(schema), path / f"{uuid.uuid4()}.parquet"
    )


def make_import_lines(kind: str, *lines: str) -> list[tuple]:
    """Build `import_lines` rows for one file. The header has line_id 0; data lines start at 1."""
    return [
        (i, f"{kind}.csv", kind, i + 1, line)
        for i, line in enumerate(("header", *lines))
    ]


def query_duckdb_table(folder: Path, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in a folder and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in SPECS_BY_NAME:
            path = folder / f"{name}.parquet"
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def query_duckdb_rows(folder: Path, query: str) -> list[tuple]:
    return collect_rows(query_duckdb_table(folder, query))


def collect_rows(result: DataFrame | pa.Table | Iterable[Sequence]) -> list[tuple]:
    """Collect rows as plain tuples, preserving their order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected) -> None:
    """Compare rows in any order, counting duplicates and rounding doubles to 9 significant digits."""
    assert _normalize_rows(actual) == _normalize_rows(expected)


def assert_matches_reference_sql(
    result: DataFrame | pa.Table, job: Job, folder: Path
) -> None:
    """Assert that a result has the same columns, types and rows as the job's reference SQL."""
    actual = result.toArrow() if isinstance(result, DataFrame) else result
    expected = query_duckdb_table(folder, get_reference_sql(job))
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_scalable_plan(rows: DataFrame) -> DataFrame:
    assert not _UNSCALABLE_PLAN_PATTERN.search(
        get_executed_plan(rows)
    ), get_executed_plan(rows)
    return rows


@contextmanager
def settings(spark: SparkSession, values: dict[str, object]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable broadcasts, lower skew and batch thresholds, and fail writes with unscalable plans."""
    large_data_settings = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 10,
    }
    original_init = DataFrameWriter.__init__
    with settings(spark, large_data_settings), pytest.MonkeyPatch.context() as patch:
        patch.setattr(skew, "SAMPLE_SHARE", 1.0)
        patch.setattr(skew, "HOT_ROWS", 5)
        patch.setattr(components, "BATCHES_PER_CHUNK", 3)
        patch.setattr(ordering, "ROWS_PER_BLOCK", 4)
        patch.setattr(pairs, "PARTNERS_PER_BLOCK", 3)
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda self, rows: original_init(self, assert_scalable_plan(rows)),
        )
        yield


@contextmanager
def stopped_at(
    table: str, error: type[Exception] = SimulatedJobFailure
) -> Iterator[None]:
    """Inject a failure while `table` is written, leaving a corrupt part file, and expect `error`."""
    original_writer = Run.writer

    def failing_writer(
        run: Run, name: str, rows: DataFrame, extension: str = "parquet"
    ):
        if name != table:
            return original_writer(run, name, rows, extension)
        folder = Path(run.path(name, extension).removeprefix("file:"))
        folder.mkdir(parents=True, exist_ok=True)
        (folder / "part-0").write_text("A torn file, made up for the test.")
        raise SimulatedJobFailure

    with pytest.MonkeyPatch.context() as patch, pytest.raises(error):
        patch.setattr(Run, "writer", failing_writer)
        yield


def simulate_executor_loss(spark: SparkSession) -> None:
    """Drop all shuffle output and cached blocks, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def losing_executors(spark: SparkSession) -> Iterator[None]:
    """Simulate the loss of all executors after every write."""

    def with_executor_loss(write):
        return lambda *args, **kwargs: (
            write(*args, **kwargs),
            simulate_executor_loss(spark),
        )

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter,
                method,
                with_executor_loss(getattr(DataFrameWriter, method)),
            )
        yield


@contextmanager
def shuffle_files(spark: SparkSession) -> Iterator[dict[Path, int]]:
    """Yield the sizes of shuffle files created in the block, updated after every Parquet write."""
    disk_manager = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    local_dirs = [Path(folder) for folder in disk_manager.localDirsString()]
    original_write = DataFrameWriter.parquet
    sizes = {}

    def list_shuffle_files() -> set[Path]:
        return {
            file for folder in local_dirs for file in folder.glob("*/shuffle_*.data")
        }

    def write_and_record_sizes(*args, **kwargs) -> None:
        original_write(*args, **kwargs)
        for file in list_shuffle_files() - existing_files:
            # Spark may clean up the shuffle files of finished queries at any time.
            with suppress(FileNotFoundError):
                sizes[file] = file.stat().st_size

    existing_files = list_shuffle_files()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", write_and_record_sizes)
        yield sizes


def _normalize_rows(result) -> list[tuple]:
    def normalize_value(value):
        if isinstance(value, float):
            return "NaN" if math.isnan(value) else float(f"{value:.9g}") + 0.0
        return value

    return sorted(
        (tuple(map(normalize_value, row)) for row in collect_rows(result)), key=repr
    )
