"""Storage for a tokenized corpus in ORC files, sorted and indexed for fast lookup by document id.

A store is a folder with two ORC tables. `documents` has one file per shard, each covering a range
of document ids. `shards` holds each shard's global token offset. It is written last, so a store
without it is incomplete and cannot be read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.llm.encoding import make_document_encoder
from lendlake.llm.tasks import split_batches, sanitise_text

_ENCODED_SCHEMA = "doc_id long, start_in_shard long, n_tokens long, ids array<int>"
_DOCUMENT_SCHEMA = f"{_ENCODED_SCHEMA}, shard int"
_SHARD_SCHEMA = "shard int, shard_start long"


@dataclass(frozen=True)
class OrcLayout:
    """ORC writer settings. Stripes are the unit of parallel reads, and row groups of skipping."""

    stripe_bytes: int = 16 << 20
    rows_per_index_entry: int = 1_000
    bloom_false_positives: float = 0.01

    def options(self) -> dict[str, object]:
        return {
            "compression": "zstd",
            # This format version uses RLE v2, which compresses integers better.
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "COMPRESSION",
            "orc.stripe.size": self.stripe_bytes,
            # Each row is a whole document, so check the stripe size frequently.
            "orc.rows.between.memory.checks": 100,
            "orc.create.index": True,
            "orc.row.index.stride": self.rows_per_index_entry,
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": self.bloom_false_positives,
        }


def write_token_store(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Encode every `text`, append `end_id`, and write a new store in ascending `doc_id` order.

    The texts are range-partitioned in a single shuffle, using the session's shuffle partition
    count, and encoded as they are written. Spark's commit protocol discards output from failed
    tasks.

    Null or empty text is encoded as just `end_id`, and each text is one row regardless of length.
    Null ids sort first. Rows with duplicate ids are all written, ordered by a hash of their text.
    Other columns are ignored, and empty input produces an empty store. The write fails if the
    folder already contains a store.
    """
    spark = docs.sparkSession
    encode = make_document_encoder(spark, tokenizer_path, end_id)

    def encode_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in split_batches(batches):
            ids = encode(batch["text"])
            offsets = tokens_written + ids.offsets.to_numpy().astype(np.int64)
            tokens_written = offsets[-1]
            position_columns = {
                "start_in_shard": offsets[:-1],
                "n_tokens": np.diff(offsets),
            }
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **position_columns, "ids": ids}
            )

    (
        docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .mapInArrow(encode_shard, _ENCODED_SCHEMA)
        .withColumn("shard", F.spark_partition_id())
        .write.options(**layout.options())
        .orc(f"{folder}/documents")
    )
    # The unpartitioned window is cheap because there is only one row per write task.
    shard_sizes_df = (
        _read_documents(spark, folder)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("tokens"))
    )
    shard_start = F.sum("tokens").over(Window.orderBy("shard")) - F.col("tokens")
    shard_sizes_df.select("shard", shard_start.alias("shard_start")).write.orc(
        f"{folder}/shards"
    )


def read_token_store(
    spark: SparkSession, folder: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read a token store, optionally filtered to `doc_ids`.

    Returns `doc_id`, `start` (the global token offset), `n_tokens` and `ids` for each document.

    Spark splits a file's stripes across tasks. The `doc_ids` filter, like any later filter on
    `doc_id`, is pushed down to the ORC reader, which skips stripes and row groups using min/max
    statistics and Bloom filters.
    """
    documents_df = _read_documents(spark, folder)
    if doc_ids is not None:
        documents_df = documents_df.filter(F.col("doc_id").isin(list(doc_ids)))
    shard_offsets_df = spark.read.schema(_SHARD_SCHEMA).orc(f"{folder}/shards")
    start = F.col("shard_start") + F.col("start_in_shard")
    joined_df = documents_df.join(F.broadcast(shard_offsets_df), "shard")
    return joined_df.select("doc_id", start.alias("start"), "n_tokens", "ids")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_DOCUMENT_SCHEMA).orc(f"{folder}/documents")
