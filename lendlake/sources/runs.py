"""Versioned job output: each run is a numbered folder of tables that are published atomically.

    <target>/run-000001/_RUN.json          job name, parameters and input fingerprint
                        <table>.parquet/   one folder per table, same layout as an input folder
                        _PUBLISHED         commit marker, written last

Parquet supports neither in-place updates nor multi-table commits, so a job never modifies its input
or previous output. Instead, it supersedes that output by publishing a newer run. An interrupted job
resumes its unpublished run and reuses the tables it had already written.
"""

from __future__ import annotations

import json
import logging
import os
import posixpath
import uuid
from collections.abc import Iterator, Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from lendlake.concurrency import map_concurrently
from lendlake.errors import Refusal
from lendlake.sources import files
from lendlake.sources.scratch import get_shared_folder

if TYPE_CHECKING:
    from lendlake.sources.tables import Tables

TargetPath = str | os.PathLike | None

# Name of the table where a job writes rejected rows along with their rejection reason.
QUARANTINE = "quarantine"

_log = logging.getLogger(__name__)


class ConcurrentModificationError(Refusal):
    """Raised when another job has modified the stored tables that a run was computed from."""


class Run:
    """A folder of write-once tables, published when its `with` block exits without an error."""

    def __init__(
        self, spark: SparkSession, target: str, name: str, source: Tables | None = None
    ):
        self.spark = spark
        self.target = target
        self.folder = f"{target}/{name}"
        self._source = source

    def __enter__(self) -> Run:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_value is not None or self.is_published():
            return
        if self._source and (conflicting_run := self._source.rival_of(self)):
            raise ConcurrentModificationError(
                f"{conflicting_run.folder} has changed the tables meanwhile; run the job again."
            )
        files.create(self.spark, f"{self.folder}/_PUBLISHED")
        _log.info("Published %s", self.folder)

    @property
    def number(self) -> int:
        return int(self.folder.rpartition("-")[2])

    def is_published(self) -> bool:
        return files.exists(self.spark, f"{self.folder}/_PUBLISHED")

    def description(self) -> dict:
        """Return the `_RUN.json` metadata, or an empty dict if the run died before writing it."""
        path = f"{self.folder}/_RUN.json"
        text = (
            files.read_text(self.spark, path) if files.exists(self.spark, path) else ""
        )
        return json.loads(text or "{}")

    def note(self, name: str, text: str = "") -> str:
        """Write a small text file unless a previous attempt did, and return the stored content."""
        path = f"{self.folder}/{name}"
        if not files.exists(self.spark, path):
            temp_path = f"{self.folder}/_unfinished-{uuid.uuid4().hex}"
            files.create(self.spark, temp_path, text)
            files.rename(self.spark, temp_path, path)
        return files.read_text(self.spark, path)

    def path(self, name: str, extension: str = "parquet") -> str:
        return f"{self.folder}/{name}.{extension}"

    def has(self, name: str, extension: str = "parquet") -> bool:
        """Return whether Spark has committed the table's write."""
        return files.exists(self.spark, f"{self.path(name, extension)}/_SUCCESS")

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        return reader.parquet(self.path(name))

    def write(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a table unless this run has already committed it, then read it back."""
        if not self.has(name):
            self.writer(name, rows).save(
                format="parquet", partitionBy=partition_by or None
            )
        written_df = self.read(name, rows.schema)
        return written_df.select(rows.columns) if partition_by else written_df

    def write_all(
        self, tables: Mapping[str, DataFrame], subfolder: str = ""
    ) -> dict[str, DataFrame]:
        """Write independent tables concurrently, optionally into a subfolder."""

        def write_table(name: str) -> DataFrame:
            return self.write(posixpath.join(subfolder, name), tables[name])

        return dict(zip(tables, map_concurrently(self.spark, write_table, tables)))

    def writer(
        self, name: str, rows: DataFrame, extension: str = "parquet"
    ) -> DataFrameWriter:
        """Return a writer for an uncommitted table, moving aside any earlier partial output."""
        path = self.path(name, extension)
        if files.has_entries(self.spark, path):
            files.rename(
                self.spark, path, f"{self.folder}/_unfinished-{uuid.uuid4().hex}"
            )
        _log.info("Writing %s", path)
        committer_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
        return rows.write.mode("append").options(path=path, **committer_options)


def start_run(db: Tables, target: TargetPath, job: str, **parameters: object) -> Run:
    """Start a run under `target`, or resume the last one if it is unpublished and has equal metadata.

    Without a target, the run is written to a new folder inside the cluster's shared folder. A
    target supports one job at a time. If two jobs do modify its stored tables concurrently, the
    second to finish raises ConcurrentModificationError instead of overwriting the first's changes.
    """
    spark = db.spark
    target = resolve_target(spark, target, job)
    metadata = {"job": job, "parameters": parameters, "input": db.fingerprint()}
    metadata_json = json.dumps(metadata, default=str, indent=2)
    last_number = max(files.numbers(spark, target, "run-"), default=0)
    last_run = _get_run_by_number(spark, target, last_number, db)
    if (
        last_number
        and not last_run.is_published()
        and last_run.description() == json.loads(metadata_json)
    ):
        _log.info("Resuming %s", last_run.folder)
        return last_run
    run = _get_run_by_number(spark, target, last_number + 1, db)
    files.create(spark, f"{run.folder}/_RUN.json", metadata_json)
    return run


def resolve_target(spark: SparkSession, target: TargetPath, job: str) -> str:
    """Return the fully qualified `target`, defaulting to a new folder in the shared folder."""
    folder = (
        target or f"{get_shared_folder(spark)}/lendlake-output/{job}-{uuid.uuid4().hex}"
    )
    return files.qualify_path(spark, os.fspath(folder))


def iter_published_runs(
    spark: SparkSession, target: str | os.PathLike
) -> Iterator[Run]:
    """Iterate over the published runs under a target, newest first."""
    folder = os.fspath(target)
    runs = (
        _get_run_by_number(spark, folder, number)
        for number in files.numbers(spark, folder, "run-")
    )
    return (run for run in runs if run.is_published())


def latest_run(spark: SparkSession, target: str | os.PathLike) -> Run:
    """Return the latest published run under a target."""
    run = next(iter_published_runs(spark, target), None)
    if run is None:
        raise FileNotFoundError(f"Nothing has been published under {target}.")
    return run


def _get_run_by_number(
    spark: SparkSession, target: str, number: int, source: Tables | None = None
) -> Run:
    return Run(spark, target, f"run-{number:06d}", source)
