"""Tests that the ORC token store round-trips token IDs in order and supports data skipping."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyarrow import orc
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from lendlake.llm.jobs import stored_token_ids
from lendlake.llm.token_store import OrcLayout, read_token_store, write_token_store
from tests.llm.texts import create_documents_df, generate_random_words, read_rows
from tests.support import collect_rows, settings

DOCUMENT_ROWS = [
    (2 * i, " ".join(generate_random_words(random.Random(i), 100)))
    for i in range(2_000)
]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory, tokenizer_path):
    """Write a single-file token store with many small stripes and only even document IDs."""
    store_dir = tmp_path_factory.mktemp("store")
    layout = OrcLayout(stripe_bytes=64 << 10)
    with settings(spark, {"spark.sql.shuffle.partitions": 1}):
        docs_df = create_documents_df(spark, DOCUMENT_ROWS[::-1])
        write_token_store(
            docs_df, str(store_dir), tokenizer_path, end_id=0, layout=layout
        )
    return store_dir


def count_scanned_rows(spark, store_dir, doc_id: int) -> int:
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        lookup_df = read_token_store(spark, str(store_dir), [doc_id])
        lookup_df.collect()
    scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_documents_round_trip_in_id_order(spark, corpus, library_ids):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        actual = sorted(
            stored_token_ids(spark, corpus).collect(), key=lambda row: row.start
        )
    encoded = [
        (doc_id, np.array([*library_ids(text), 0], "<u4"))
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert Counter(
        (row.doc_id, row.n_tokens, row.ids_crc32) for row in actual
    ) == Counter((doc_id, len(ids), zlib.crc32(ids)) for doc_id, ids in encoded)
    sort_keys = [(row.doc_id is not None, row.doc_id) for row in actual]
    assert sort_keys == sorted(sort_keys)
    assert [row.start for row in actual] == list(
        np.cumsum([0, *(r.n_tokens for r in actual)])[:-1]
    )


def test_file_has_indexed_stripes_readable_by_pyarrow(store, library_ids):
    (path,) = (store / "documents").glob("*.orc")
    orc_file = orc.ORCFile(path)
    assert (
        orc_file.nstripes > 4
        and orc_file.row_index_stride == 1_000
        and orc_file.file_version == "0.12"
    )
    assert orc_file.read_stripe(0)["ids"][0].as_py() == [
        *library_ids(DOCUMENT_ROWS[0][1]),
        0,
    ]


def test_single_file_is_split_across_partitions(spark, store):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "128k"}):
        partition_counts_df = (
            read_token_store(spark, str(store)).groupBy(F.spark_partition_id()).count()
        )
        row_counts = [count for _, count in collect_rows(partition_counts_df)]
    assert len(row_counts) > 4 and sum(row_counts) == len(DOCUMENT_ROWS)


def test_lookup_scans_one_stripe_and_bloom_filter_skips_missing_id(spark, store):
    assert 0 < count_scanned_rows(spark, store, 1_010) <= len(DOCUMENT_ROWS) / 4
    assert count_scanned_rows(spark, store, 1_011) == 0


def test_existing_store_is_not_overwritten(spark, store, tokenizer_path):
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        write_token_store(
            create_documents_df(spark, DOCUMENT_ROWS[:1]),
            str(store),
            tokenizer_path,
            end_id=0,
        )
