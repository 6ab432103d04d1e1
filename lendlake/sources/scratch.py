"""Intermediate tables, stored in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import logging
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lendlake.sources.files import ManagedFolder

_log = logging.getLogger(__name__)
_scratch_scope: ContextVar[ManagedFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="lendlake-"))
    return context.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame and read it back to truncate lineage and get accurate size statistics."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession))


def materialize_with_metrics(
    df: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute the named aggregates over it in the same pass."""
    checkpoint = IterationCheckpoint(**aggregates)
    return checkpoint.save(df), checkpoint.measured


class IterationCheckpoint:
    """A checkpoint of an iterative computation's latest state. Each save deletes the previous one.

    The named aggregates are observed during each write and exposed in `measured`.
    """

    def __init__(self, **aggregates: Column):
        self.measured: dict[str, Any] = {}
        self._aggregates = [expr.alias(name) for name, expr in aggregates.items()]
        self._folder: ManagedFolder | None = None

    def save(self, df: DataFrame) -> DataFrame:
        observation = Observation()
        folder = create_scratch_folder(df.sparkSession)
        saved_df = _write_and_reload(df.observe(observation, *self._aggregates), folder)
        self.measured = observation.get
        _log.info("Measured %s", self.measured)
        if self._folder:
            self._folder.remove()
        self._folder = folder
        return saved_df


def clear_scratch(spark: SparkSession) -> None:
    """Remove this session's intermediate tables. Call it once all results have been consumed."""
    _get_session_scratch_folder(spark).remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the intermediate tables created inside the `with` block on exit."""
    folder = create_scratch_folder(spark)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Return a new temporary folder that is cleaned up along with the intermediate tables."""
    return ManagedFolder(
        spark, (_scratch_scope.get() or _get_session_scratch_folder(spark)).path
    )


@cache
def _get_session_scratch_folder(spark: SparkSession) -> ManagedFolder:
    return ManagedFolder(spark, f"{get_shared_folder(spark)}/lendlake-scratch")


def _write_and_reload(df: DataFrame, folder: ManagedFolder) -> DataFrame:
    df.write.parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)
