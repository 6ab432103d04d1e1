"""Register a run's tables in the Spark catalog so that they can be queried in SQL.

The tables are external: dropping one removes the catalog entry and keeps the data files.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendlake.errors import Refusal
from lendlake.sources import files
from lendlake.sources.runs import Run, iter_published_runs
from lendlake.sources.saved import mark_dropped, mark_saved, get_saved_table_paths
from lendlake.sources.tables import SOURCE_VERSION_PROPERTY


class TableExistsError(Refusal):
    """Raised when a table name is already in use."""


def compute_bucket_id(column: str, num_buckets: int) -> Column:
    """Return the bucket id that Spark assigns to a row when bucketing by `column`."""
    return F.pmod(F.hash(column), F.lit(num_buckets))


class Catalog:
    """Manages a run's tables in a Spark database, which defaults to one database per target."""

    def __init__(self, run: Run, database: str | None = None):
        self._run = run
        self._spark = run.spark
        digest = hashlib.sha256(run.target.encode()).hexdigest()
        self.database = database or f"lendlake_{digest[:16]}"
        self._spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :folder",
            {"name": self.database, "folder": f"{run.target}/_database"},
        )

    def create_table_as(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as a new table. Raises TableExistsError if it is in the catalog or target."""
        # A resumed run may find a table that it created before it was interrupted.
        if self._is_saved(name) or (self._exists(name) and not self._run.has(name)):
            raise TableExistsError(f"The table {self._qualified(name)} exists already.")
        return self.replace_table(name, df)

    def replace_table(self, name: str, df: DataFrame) -> DataFrame:
        """Save `df` as a table, replacing any existing one only after the write completes."""
        self.declare_table(name, self._run.write(name, df).schema)
        mark_saved(self._run, name)
        return self.table(name)

    def drop_table(self, name: str) -> bool:
        """Drop a saved table from the catalog and the target. Returns whether it existed."""
        existed = self._is_saved(name) or self._exists(name)
        self._drop(name)
        self._spark.catalog.dropTempView(name)
        mark_dropped(self._run, name)
        return existed

    def replace_bucketed(
        self,
        name: str,
        df: DataFrame,
        column: str,
        num_buckets: int,
        source_version: str,
    ) -> DataFrame:
        """Save `df` as a bucketed, sorted table that Spark can join without a shuffle.

        `source_version` is the fingerprint of the stored table that `df` was derived from.
        """
        if not self._run.has(name):
            # Rebalancing writes one file per bucket, but splits very large buckets across tasks.
            bucketed_df = df.withColumn(
                "_bucket", compute_bucket_id(column, num_buckets)
            )
            writer = self._run.writer(
                name, bucketed_df.hint("rebalance", "_bucket").drop("_bucket")
            )
            # Bucketed writes require saveAsTable, so write through a temporary staging table.
            staging_table = f"{name}_draft"
            self._drop(staging_table)
            writer.bucketBy(num_buckets, column).sortBy(column)
            writer.saveAsTable(self._qualified(staging_table), format="parquet")
            self._drop(staging_table)
        bucket_clause = (
            f"CLUSTERED BY ({column}) SORTED BY ({column}) INTO {num_buckets} BUCKETS"
        )
        properties_clause = (
            f"TBLPROPERTIES ('{SOURCE_VERSION_PROPERTY}' = '{source_version}')"
        )
        self.declare_table(name, df.schema, f"{bucket_clause} {properties_clause}")
        return self.table(name)

    def declare_table(
        self, name: str, schema: StructType, ddl_clauses: str = ""
    ) -> None:
        """Drop the table if it exists and recreate it over its directory in the run."""
        self._drop(name)
        files.create_folder(self._spark, self._run.path(name))
        self._spark.sql(
            f"CREATE TABLE IDENTIFIER(:name) ({schema.toDDL()}) USING parquet {ddl_clauses}"
            " LOCATION :folder",
            {"name": self._qualified(name), "folder": self._run.path(name)},
        )

    def table(self, name: str) -> DataFrame:
        """Refresh the table's cached file listing and return it as a DataFrame."""
        self._spark.catalog.refreshTable(self._qualified(name))
        return self._spark.table(self._qualified(name))

    def _drop(self, name: str) -> None:
        if not self._exists(name):
            return
        qualified_name = self._qualified(name)
        if self._spark.catalog.getTable(qualified_name).tableType != "EXTERNAL":
            raise TableExistsError(
                f"{qualified_name} is not an external table; dropping it would lose data."
            )
        self._spark.sql(
            "DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": qualified_name}
        )

    def _is_saved(self, name: str) -> bool:
        run_folders = [
            run.folder for run in iter_published_runs(self._spark, self._run.target)
        ]
        return bool(get_saved_table_paths(self._spark, run_folders).get(name))

    def _exists(self, name: str) -> bool:
        return self._spark.catalog.tableExists(self._qualified(name))

    def _qualified(self, name: str) -> str:
        return f"{self.database}.{name}"
