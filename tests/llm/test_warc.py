"""Tests that pages round-trip through WARC and each record is read once for any file split."""

import gzip
import io
import random

import duckdb
import pytest
from pyspark.errors import PythonException

from lendlake import Refusal
from lendlake.jobs import get_reference_sql
from lendlake.llm.gzip_members import (
    GZIP_MAGIC,
    CorruptArchiveError,
    iter_records_in_range,
)
from lendlake.llm.jobs import archived_pages
from lendlake.llm.warc import DEFAULT_TARGET_URI, read_warc, write_warc
from tests.llm.texts import to_arrow_table, with_clashing_columns, write_corpus
from tests.support import assert_same_rows

# These pages and URLs are synthetic test data.
PAGES = [
    (5, "http://example.com/a", "é" * 50),
    (2, "http://example.com/a b\r\nWARC-Type: other", "é" * 50),
    (2, "http://example.com/again", "é" * 50),
    (None, None, "é" * 50),
    (6, "http://example.com/small", "x" * 99),
    (7, "http://example.com/small", "x" * 99),
    (8, None, None),
    (9, "http://example.com/empty", ""),
    (None, "http://example.com/unnamed", "y" * 200),
    (None, "http://example.com/unnamed", "y" * 200),
    (
        10,
        "http://example.com/inner",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n",
    ),
    (11, "http://example.com/long", random.Random(0).randbytes(400_000).hex()),
    *(
        (page_id, "http://example.com/hot", "<p>hot</p>" * 20)
        for page_id in range(100, 160)
    ),
]


def query_reference_records(corpus):
    with duckdb.connect() as connection:
        connection.execute(f"CREATE VIEW pages AS FROM '{corpus}/pages.parquet'")
        return connection.sql(get_reference_sql(archived_pages)).to_arrow_table()


def build_gzip_member(block: bytes, level: int = 6) -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type:\r\n resource\r\ncontent-length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_ranges(archive: bytes, range_bytes: int) -> list[bytes]:
    size = len(archive)
    return [
        record.block
        for start in range(0, size, range_bytes)
        for record in iter_records_in_range(
            io.BytesIO(archive), size, start, min(start + range_bytes, size)
        )
    ]


def test_sample_and_empty_corpus_round_trip(spark, sample, empty_corpus):
    for corpus in (str(sample), empty_corpus):
        assert_same_rows(archived_pages(spark, corpus), query_reference_records(corpus))


def test_duplicate_payloads_become_revisits_of_smallest_page_id(spark, tmp_path, large):
    actual = archived_pages(spark, write_corpus(tmp_path, pages=PAGES)).collect()
    assert_same_rows(actual, query_reference_records(tmp_path))
    revisits = {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    }
    assert revisits == {5: 2, None: 2} | dict.fromkeys(range(101, 160), 100)


def test_small_byte_ranges_match_plain_gzip_reader(spark, tmp_path):
    output_dir = tmp_path / "two words"
    pages_df = with_clashing_columns(
        spark.createDataFrame(to_arrow_table("pages", PAGES))
    )
    assert write_warc(pages_df, str(output_dir)) == len(PAGES)
    decompressed = b"".join(
        gzip.decompress(path.read_bytes()) for path in output_dir.glob("*.warc.gz")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == len(PAGES)

    records = read_warc(spark, str(output_dir), range_bytes=1_000).collect()
    assert (
        len({(record.file, record.offset) for record in records})
        == len(records)
        == len(PAGES)
    )
    by_id = {record.page_id: record for record in records}
    assert (
        by_id[11].payload.decode() == PAGES[11][2]
        and by_id[8].url == DEFAULT_TARGET_URI
    )
    assert by_id[101].payload is None
    assert by_id[101].fields["warc-refers-to"] == by_id[100].fields["warc-record-id"]
    with pytest.raises(Refusal, match="not empty"):
        write_warc(pages_df, str(output_dir))


@pytest.mark.parametrize("step", [1, 2, 7, 100, 10_000])
def test_nested_archive_is_not_parsed_as_records(step):
    nested_archive = build_gzip_member(b"inner one") + build_gzip_member(b"inner two")
    blocks = [
        b"first",
        nested_archive,
        GZIP_MAGIC * 9,
        gzip.compress(b"no record"),
        b"",
        nested_archive,
    ]
    assert (
        read_in_ranges(
            b"".join(build_gzip_member(block, level=0) for block in blocks), step
        )
        == blocks
    )


def test_nested_archive_spanning_many_ranges_is_not_parsed_as_records():
    rng = random.Random(0)
    blocks = [
        b"first",
        b"".join(build_gzip_member(rng.randbytes(9_000)) for _ in range(30)),
        b"last",
    ]
    assert (
        read_in_ranges(
            b"".join(build_gzip_member(block, level=0) for block in blocks), 20_000
        )
        == blocks
    )


@pytest.mark.parametrize("step", [40, 10_000])
def test_truncated_member_raises_corrupt_archive_error(step):
    # Each archive is corrupted on purpose.
    members = [build_gzip_member(f"record {i}".encode()) for i in range(6)]
    for corrupt_index in range(len(members)):
        archive = b"".join(
            member[:-9] if i == corrupt_index else member
            for i, member in enumerate(members)
        )
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(archive, step)


def test_whole_file_gzip_is_rejected_with_filename_in_error(spark, tmp_path):
    (tmp_path / "whole.warc.gz").write_bytes(
        gzip.compress(gzip.decompress(build_gzip_member(b"x") * 3))
    )
    with pytest.raises(
        PythonException, match="whole.warc.gz has no whole record at byte 0"
    ):
        read_warc(spark, str(tmp_path)).collect()
