"""Streaming sink: keyed tables that each micro-batch updates atomically and exactly once.

    <target>/_checkpoint/                             Spark offsets and state
             _sources/<table>                         source location of each streamed table
             batch-000015/<table>.changes.parquet/    delta layer: rows for the keys a batch changed
             batch-000016/<table>.since-9.parquet/    compacted changes of batches 9 to 16

The cost of a batch scales with its input rather than with table size, since it writes only its
changes. Every 8th batch compacts the changes of the last 8, every 64th those of the last 64, and
so on, so each row is rewritten only a logarithmic number of times. Large layers are partitioned by
a hash of their first key column, and a batch reads only the partitions of the keys it affects.

A micro-batch is published in the same way as a batch job run. If Spark retries it after a failure,
it keeps the output that it has already written.
"""

from __future__ import annotations

import re
import threading
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from lendlake.errors import Refusal
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import last_per_key, union_all
from lendlake.schema import TableSpec
from lendlake.sources import files
from lendlake.sources.runs import Run, TargetPath, resolve_target
from lendlake.sources.scratch import materialize, create_scratch_folder, scratch_scope
from lendlake.sources.tables import Tables, create_empty_df

# State is never evicted, so it must stay off the heap. Existing session settings take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# A streaming query copies the session config on startup, so queries must start one at a time.
_query_start_lock = threading.Lock()

TOMBSTONE_COLUMN = "_removed"

# A layer gets roughly one hash bucket (a "slot" partition) per BYTES_PER_SLOT of data.
BYTES_PER_SLOT = 32 << 20
MAX_BUCKETS = 1 << 16
_BUCKET_COLUMN = "slot"


@dataclass(frozen=True)
class StreamOptions:
    """Micro-batch size, trigger and compaction options for a streaming job.

    `files_per_batch` limits the size of a micro-batch. If `poll_seconds` is set, the job polls for
    new files until it is stopped. Delta layers are compacted in groups of `changes_per_merge`.
    """

    files_per_batch: int | None = 1_000
    poll_seconds: int | None = None
    changes_per_merge: int = 8

    def __post_init__(self) -> None:
        if self.changes_per_merge < 2:
            raise Refusal("It takes at least two changes to merge.")


DEFAULT_STREAM_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class LiveTable:
    """A table with one row per `key`. Key comparisons are null-safe.

    The first key column is the group key: rows that share it can be looked up together.
    """

    name: str
    key: tuple[str, ...]
    schema: StructType | str

    @cached_property
    def struct(self) -> StructType:
        return (
            StructType.fromDDL(self.schema)
            if isinstance(self.schema, str)
            else self.schema
        )

    @property
    def group(self) -> str:
        return self.key[0]


@dataclass(frozen=True)
class _DeltaLayer:
    """The changes made to a table by batches `first` through `run.number`."""

    table: LiveTable
    run: Run
    name: str
    first: int

    @cached_property
    def slots(self) -> int:
        """The layer's bucket count n, a power of two. Bucket ids range from n to 2n - 1."""
        bucket_ids = files.numbers(
            self.run.spark, self.run.path(self.name), f"{_BUCKET_COLUMN}="
        )
        return 1 << (max(bucket_ids, default=1).bit_length() - 1)

    def size(self) -> int:
        return files.get_path_signature(self.run.spark, self.run.path(self.name))[1]

    def read(self, group_hashes: Collection[int] | None = None) -> DataFrame:
        """Read the layer, tombstones included, optionally pruned to the buckets of `group_hashes`."""
        layer_schema = StructType(
            [*self.table.struct, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        rows = self.run.read(self.name, layer_schema)
        if group_hashes is not None and self.slots > 1:
            bucket_ids = sorted(
                {self.slots + group_hash % self.slots for group_hash in group_hashes}
            )
            rows = rows.filter(
                f"{_BUCKET_COLUMN} IN ({', '.join(map(str, [0, *bucket_ids]))})"
            )
        return rows.select(layer_schema.names)


class Batch(Run):
    """The live tables as of one micro-batch. Batch 0 holds the initial state."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        number: int,
        pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ):
        super().__init__(spark, target, f"batch-{number:06d}")
        self._pace = pace

    def current(
        self, table: LiveTable, affected_keys: DataFrame | None = None
    ) -> DataFrame:
        """Read a table with all changes so far, including any that this batch has written.

        If `affected_keys` is given, read only the groups that appear in it.
        """
        return self._read(table, self._layers(table, self.number), affected_keys)

    def before(self, table: LiveTable, affected_keys: DataFrame) -> DataFrame:
        """Read and materialize the groups in `affected_keys` as of the previous batch."""
        layers = self._layers(table, self.number - 1)
        rows = self._read(table, layers, affected_keys)
        return materialize(rows) if layers else rows

    def is_new(self, table: LiveTable) -> bool:
        """Return True if no earlier batch has written the table."""
        return not self._layers(table, self.number - 1)

    def replace(
        self, table: LiveTable, old_rows: DataFrame, new_rows: DataFrame
    ) -> None:
        """Upsert `new_rows` and delete the keys that appear only in `old_rows`."""
        if not self.is_new(table):
            deleted_keys = old_rows.select(*table.key).subtract(
                new_rows.select(*table.key)
            )
            new_rows = new_rows.withColumn(TOMBSTONE_COLUMN, F.lit(False)).unionByName(
                deleted_keys.withColumn(TOMBSTONE_COLUMN, F.lit(True)),
                allowMissingColumns=True,
            )
        self.merge(table, new_rows)

    def add(self, table: LiveTable, increments: DataFrame) -> None:
        """Increment the running totals per key. A total stays null while only nulls are added."""
        sum_exprs = [
            F.sum(name).alias(name)
            for name in table.struct.names
            if name not in table.key
        ]
        totals = increments.groupBy(*table.key).agg(*sum_exprs)
        if not self.is_new(table):
            totals = materialize(totals)
            totals = (
                totals.unionByName(self.before(table, totals))
                .groupBy(*table.key)
                .agg(*sum_exprs)
            )
        self.merge(table, totals)

    def merge(self, table: LiveTable, rows: DataFrame) -> DataFrame:
        """Upsert rows by key and return them as written, excluding tombstones.

        A row whose TOMBSTONE_COLUMN is true deletes its key instead.
        """
        changes = (
            rows
            if TOMBSTONE_COLUMN in rows.columns
            else rows.withColumn(TOMBSTONE_COLUMN, F.lit(False))
        )
        new_layer = _DeltaLayer(table, self, f"{table.name}.changes", self.number)
        written = self.write(
            new_layer.name, changes.select(*table.struct.names, TOMBSTONE_COLUMN)
        )
        self._merge_layers(table, [*self._layers(table, self.number - 1), new_layer])
        return _drop_tombstones(written)

    def _merge_layers(self, table: LiveTable, layers: list[_DeltaLayer]) -> None:
        """Compact the latest layers if compaction is due or this batch's layer needs bucketing."""
        span = 1
        while self.number and self.number % (span * self._pace.changes_per_merge) == 0:
            span *= self._pace.changes_per_merge
        to_compact = [
            layer for layer in layers if layer.run.number > self.number - span
        ]
        num_buckets = min(
            1
            << (sum(map(_DeltaLayer.size, to_compact)) // BYTES_PER_SLOT).bit_length(),
            MAX_BUCKETS,
        )
        if len(to_compact) == num_buckets == 1:
            return
        rows = _get_latest_per_key(table, [layer.read() for layer in to_compact])
        if len(to_compact) == len(layers):
            rows = rows.filter(~F.col(TOMBSTONE_COLUMN))
        bucketed = rows.withColumn(
            _BUCKET_COLUMN, num_buckets + _compute_group_bucket(table, num_buckets)
        ).hint("rebalance", _BUCKET_COLUMN)
        self.write(
            f"{table.name}.since-{to_compact[0].first}",
            bucketed,
            partition_by=[_BUCKET_COLUMN],
        )

    def _layers(self, table: LiveTable, last: int) -> list[_DeltaLayer]:
        """Return the fewest layers that cover all changes through batch `last`, oldest first."""
        layers = []
        compacted_prefix = f"{table.name}.since-"
        while last >= 0:
            batch = Batch(self.spark, self.target, last)
            suffixes = files.list_suffixes(self.spark, batch.folder, compacted_prefix)
            start_batches = sorted(
                int(suffix.removesuffix(".parquet")) for suffix in suffixes
            )
            candidates = [
                _DeltaLayer(table, batch, f"{compacted_prefix}{start}", start)
                for start in start_batches
            ]
            candidates.append(_DeltaLayer(table, batch, f"{table.name}.changes", last))
            if layer := next(
                (candidate for candidate in candidates if batch.has(candidate.name)),
                None,
            ):
                layers.insert(0, layer)
                last = layer.first
            last -= 1
        return layers

    def _read(
        self,
        table: LiveTable,
        layers: list[_DeltaLayer],
        affected_keys: DataFrame | None,
    ) -> DataFrame:
        if not layers:
            return create_empty_df(self.spark, table.struct)
        if affected_keys is None or layers[0].first == self.number:
            return _drop_tombstones(
                _overlay_layers(table, *(layer.read() for layer in layers))
            )
        group_hashes = None
        if (num_buckets := max(layer.slots for layer in layers)) > 1:
            (group_hashes,) = affected_keys.agg(
                F.collect_set(_compute_group_bucket(table, num_buckets))
            ).first()
        # Wrap the join key in a struct to make the join null-safe.
        group_key = F.struct(table.group).alias("_group")
        rows = _union_layers([layer.read(group_hashes) for layer in layers]).select(
            "*", group_key
        )
        affected_groups = affected_keys.select(group_key).distinct()
        matched = lookup_join(
            rows, affected_groups, "_group", "left_semi", spread_by=table.key[-1]
        )
        return _drop_tombstones(
            last_per_key(matched.drop("_group"), table.key, ["_layer"]).drop("_layer")
        )


class LiveOutput:
    """Manages the target directory of one streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        target: TargetPath,
        job: str = "",
        pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
    ):
        self._spark = spark
        self._target = resolve_target(spark, target, job)
        self._pace = pace

    def stream(self, db: Tables, spec: TableSpec) -> DataFrame:
        """Read a table as a file stream that also picks up files added later.

        Spark tracks processed files by path, so it would reprocess a table that was rewritten to
        another location. A target is therefore pinned to the source location that it first read.
        """
        location = db.location(spec)
        marker_path = f"{self._target}/_sources/{spec.name}"
        if not files.exists(self._spark, marker_path):
            files.create(self._spark, marker_path, location)
        elif (pinned_location := files.read_text(self._spark, marker_path)) not in (
            location,
            "",
        ):
            raise Refusal(
                f"{spec.name} has moved from {pinned_location} to {location}; use a new target."
            )
        reader = self._spark.readStream.schema(spec.struct)
        if self._pace.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self._pace.files_per_batch)
        # A file may arrive long after it was written; by default it would be skipped after a week.
        reader = reader.option("maxFileAge", "36500d")
        # Use a glob pattern so that the path can be a single file as well as a directory.
        return reader.parquet(re.sub(r"[^/]+$", r"{\g<0>}", location))

    def start_from(self, table: LiveTable, rows: DataFrame) -> None:
        """Seed a table with its initial rows, unless the job has been started before."""
        with Batch(self._spark, self._target, 0) as batch:
            batch.merge(table, rows)

    def follow(
        self, stream: DataFrame, process_batch: Callable[[Batch, DataFrame], None]
    ) -> None:
        """Run a stream in update mode until it catches up, or indefinitely if polling is enabled.

        `process_batch` receives the new or changed rows of each micro-batch and updates the tables.
        Any intermediate tables that it creates are deleted as soon as the batch ends.
        """

        def handle_micro_batch(rows: DataFrame, batch_id: int) -> None:
            # Plan the merges in the caller's session, because AQE is disabled in the stream's own.
            batch = Batch(self._spark, self._target, batch_id + 1, self._pace)
            with scratch_scope(self._spark), batch:
                staging_path = create_scratch_folder(self._spark).path
                rows.write.parquet(staging_path)
                process_batch(
                    batch, self._spark.read.schema(rows.schema).parquet(staging_path)
                )

        poll_seconds = self._pace.poll_seconds
        trigger = (
            {"processingTime": f"{poll_seconds} seconds"}
            if poll_seconds
            else {"availableNow": True}
        )
        with _query_start_lock, _session_defaults(self._spark, STATE_STORE_SETTINGS):
            query = (
                stream.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self._target}/_checkpoint")
                .foreachBatch(handle_micro_batch)
                .trigger(**trigger)
                .start()
            )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def read(self, table: LiveTable) -> DataFrame:
        """Read a table as of the latest published batch. Safe to call while the job is running."""
        batch_numbers = files.numbers(self._spark, self._target, "batch-")
        batches = (Batch(self._spark, self._target, number) for number in batch_numbers)
        latest_batch = next((batch for batch in batches if batch.is_published()), None)
        return (
            latest_batch.current(table)
            if latest_batch
            else create_empty_df(self._spark, table.struct)
        )


def _overlay_layers(
    table: LiveTable, base_layer: DataFrame, *newer_layers: DataFrame
) -> DataFrame:
    """Like `_get_latest_per_key`, but avoid grouping the base layer, usually by far the largest."""
    if not newer_layers:
        return base_layer
    changed_keys = union_all(newer_layers).select(
        F.struct(*table.key).alias("_changed")
    )
    unchanged_rows = base_layer.join(
        changed_keys, F.struct(*table.key) == F.col("_changed"), "left_anti"
    )
    return unchanged_rows.unionByName(_get_latest_per_key(table, newer_layers))


def _get_latest_per_key(table: LiveTable, layers: Sequence[DataFrame]) -> DataFrame:
    """Return the row for each key from the newest layer that contains it."""
    if len(layers) == 1:
        return layers[0]
    return last_per_key(_union_layers(layers), table.key, ["_layer"]).drop("_layer")


def _union_layers(layers: Sequence[DataFrame]) -> DataFrame:
    return union_all(
        layer.withColumn("_layer", F.lit(index)) for index, layer in enumerate(layers)
    )


def _compute_group_bucket(table: LiveTable, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(table.group), F.lit(num_buckets)).cast("int")


def _drop_tombstones(changes: DataFrame) -> DataFrame:
    return changes.filter(~F.col(TOMBSTONE_COLUMN)).drop(TOMBSTONE_COLUMN)


@contextmanager
def _session_defaults(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
