"""Read and write web pages as WARC 1.1 archives with one gzip member per record.

Tasks open the archives through `pyarrow.fs`, so the folder must be on a file system it supports:
a shared mount, HDFS, S3 or GCS.
"""

from __future__ import annotations

import gzip
import io
import math
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.errors import Refusal
from lendlake.llm.gzip_members import (
    RECORD_END,
    CorruptArchiveError,
    iter_records_in_range,
)
from lendlake.llm.tasks import SLICE_BYTES, ship_package
from lendlake.operators.lookup import lookup_join
from lendlake.sources import files
from lendlake.sources.scratch import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# WARC-Target-URI for pages with a null URL.
DEFAULT_TARGET_URI = "about:blank"

_SMALLEST_RANGE = 256 << 10
_LARGEST_RANGE = 128 << 20
_RANGES_PER_CORE = 4
_RECORD_SCHEMA = """file string, offset long, length long, fields map<string, string>,
    http_head string, payload binary"""


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
) -> int:
    """Write one record per (`page_id`, `url`, `html`) row to a new folder and return the count.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest id becomes
    a response record and the rest become revisit records. Duplicates are found by grouping digests
    only. Each task writes one archive to a temporary path and renames it on completion, so a retry
    overwrites its file and a failed task publishes none. `captured_at` defaults to the current time.

    A null html becomes an empty payload, and a null url becomes DEFAULT_TARGET_URI. A page with a
    null id is a revisit if a duplicate has an id, and a response otherwise. All rows that share the
    smallest id are responses. Other columns are ignored, and empty input produces no archives.
    """
    spark = pages.sparkSession
    if files.has_entries(spark, folder):
        raise Refusal(f"{folder} is not empty.")
    ship_package(spark)
    files.create_folder(spark, folder)
    folder_uri = files.qualify_path(spark, folder)

    def write_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        task, (file_system, path) = TaskContext.get(), _resolve_filesystem(folder_uri)
        temp_path = f"{path}/_attempt-{task.taskAttemptId()}"
        record_count = 0
        with file_system.open_output_stream(temp_path, buffer_size=1 << 20) as archive:
            for batch in chain([first_batch], batches):
                record_count += len(batch)
                for record in batch["record"]:
                    archive.write(
                        gzip.compress(record.as_py(), compresslevel=6, mtime=0)
                    )
        file_system.move(temp_path, f"{path}/part-{task.partitionId():06d}.warc.gz")
        yield pa.record_batch({"records": [record_count]})

    record = _build_record(captured_at or datetime.now(UTC)).alias("record")
    records_df = _with_revisit_originals(pages, min_revisit_bytes).select(record)
    (record_count,) = (
        records_df.mapInArrow(write_archive, "records long")
        .agg(F.sum("records"))
        .first()
    )
    files.create(spark, f"{folder}/_SUCCESS")
    return record_count or 0


def read_warc(
    spark: SparkSession, folder: str, *, range_bytes: int | None = None
) -> DataFrame:
    """Read the `*.warc.gz` files in a folder, from any WARC writer, as one row per record.

    Files are split into ranges of `range_bytes`, by default a few per core and at most 128 MB. No
    index is needed: each task scans its range for the gzip magic bytes, validates each candidate by
    decoding it, and reads the records that start in the range. A corrupt archive fails the read
    instead of silently dropping rows.

    The columns are the gzip member's `file`, `offset` and `length`, plus `record_type`, `page_id`,
    `url`, `refers_to`, `payload`, `payload_bytes`, `payload_digest` and all header `fields`. Size
    and SHA-256 are computed from the payload, or taken from the headers for revisit records, which
    have no payload.
    """
    ship_package(spark)
    files_df = spark.read.format("binaryFile").load(folder, pathGlobFilter="*.warc.gz")
    archives_df = files_df.select("path", F.col("length").alias("size")).where(
        "size > 0"
    )
    total_bytes = archives_df.agg(F.sum("size")).first()[0] or 1
    target_bytes = total_bytes // (
        _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    task_bytes = min(max(target_bytes, _SMALLEST_RANGE), _LARGEST_RANGE)
    range_bytes = range_bytes or task_bytes
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for file_range in chain.from_iterable(batch.to_pylist() for batch in batches):
            for row in _read_range(**file_range):
                rows.append(row)
                buffered_bytes += len(row["payload"]) + row["length"]
                if buffered_bytes >= SLICE_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    range_starts = F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes))
    return _extract_record_columns(
        archives_df.withColumn("start", F.explode(range_starts))
        .withColumn("end", F.least("size", F.col("start") + range_bytes))
        .repartition(math.ceil(total_bytes / task_bytes))
        .mapInArrow(scan_ranges, _RECORD_SCHEMA)
    )


def _with_revisit_originals(pages: DataFrame, min_bytes: int) -> DataFrame:
    """Return each page with its `payload`, `digest` and, for revisits, the `original` page."""
    url = F.coalesce(F.col("url").cast("string"), F.lit(DEFAULT_TARGET_URI))
    for unsafe_char in " \t\r\n":
        url = F.replace(url, F.lit(unsafe_char), F.lit(quote(unsafe_char)))
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages.select(
        F.col("page_id").cast("long"), url.alias("url"), payload.alias("payload")
    ).withColumn("digest", F.sha2("payload", 256))
    digests_df = materialize(
        hashed_df.withColumn("size", F.length("payload")).drop("payload")
    )
    page_ref = F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))
    duplicates_df = materialize(
        digests_df.where(F.col("size") >= min_bytes)
        .groupBy("digest")
        .agg(F.min(page_ref).alias("original"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies")
    )
    joined_df = lookup_join(
        hashed_df, duplicates_df, "digest", spread_by="page_id", keys_from=digests_df
    )
    is_original = F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined_df.withColumn("original", F.when(~is_original, F.col("original")))


def _build_record(captured_at: datetime) -> Column:
    """Build the uncompressed WARC record, omitting header fields whose value is null."""
    is_revisit = F.col("original").isNotNull()
    http_head = F.format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        F.length("payload"),
    )
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    date = F.lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "url"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("url"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(
            is_revisit, _record_id("original.page_id", "original.url")
        ),
        "WARC-Refers-To-Target-URI": F.col("original.url"),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.col("original.page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_head) + F.length(body),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    headers = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit(""), http_head)
    return F.concat(headers.cast("binary"), body, F.lit(RECORD_END))


def _record_id(page_id_col: str, url_col: str) -> Column:
    """Build a name-based UUID, so a revisit can reference its original without a lookup."""
    name_hash = F.md5(
        F.concat_ws(" ", F.col(page_id_col).cast("string"), url_col, "digest")
    )
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified Hadoop path to a PyArrow file system and path."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe=":/@"))


def _read_range(path: str, size: int, start: int, end: int) -> Iterator[dict]:
    file_system, fs_path = _resolve_filesystem(path)
    with io.BufferedReader(file_system.open_input_file(fs_path), 1 << 20) as stream:
        try:
            if stream.seek(0, io.SEEK_END) != size:
                raise CorruptArchiveError("changed since it was listed")
            for offset, length, fields, block in iter_records_in_range(
                stream, size, start, end
            ):
                http_head = b""
                if fields.get("content-type", "").startswith("application/http"):
                    http_head, _, block = block.partition(b"\r\n\r\n")
                metadata = {
                    "file": path,
                    "offset": offset,
                    "length": length,
                    "fields": fields,
                }
                yield metadata | {
                    "http_head": http_head.decode("latin-1"),
                    "payload": block,
                }
        except CorruptArchiveError as exc:
            raise CorruptArchiveError(f"{path} has {exc}.") from None


def _extract_record_columns(records: DataFrame) -> DataFrame:
    fields = F.col("fields")
    is_revisit = fields["warc-type"] == "revisit"
    declared_size = F.regexp_extract("http_head", r"(?im)^content-length:\s*(\d+)", 1)
    declared_digest = F.regexp_substr(
        fields["warc-payload-digest"], F.lit("(?<=^sha256:).{64}$")
    )
    size = F.when(is_revisit, declared_size.try_cast("long")).otherwise(
        F.length("payload")
    )
    digest = F.when(is_revisit, F.lower(declared_digest)).otherwise(
        F.sha2("payload", 256)
    )
    return records.select(
        "file",
        "offset",
        "length",
        fields["warc-type"].alias("record_type"),
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["refers-to-page-id"].try_cast("long").alias("refers_to"),
        F.when(~is_revisit, F.col("payload")).alias("payload"),
        size.alias("payload_bytes"),
        digest.alias("payload_digest"),
        "fields",
    )
