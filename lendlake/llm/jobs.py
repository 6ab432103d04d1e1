"""Jobs that apply each operator to a full corpus table and return one verifiable row per result.

A corpus directory contains the `documents`, `labels`, `pages` and `embeddings` tables, each stored
as `<name>.parquet`. `tokenizer_dir` defaults to the directory set by TOKENIZER_DIR. Jobs that write
files write to `target`, which defaults to a scratch directory for the session.
"""

from __future__ import annotations

import zlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs, pack_token_ids
from lendlake.llm.embedding_duplicates import cluster_duplicate_embeddings
from lendlake.llm.language import identify_language, train_language_model
from lendlake.llm.near_duplicates import cluster_near_duplicates
from lendlake.llm.packing import pack_documents, unpack_pieces
from lendlake.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from lendlake.llm.sampling import held_out
from lendlake.llm.tasks import to_numpy_arrays
from lendlake.llm.token_counts import count_tokens
from lendlake.llm.token_store import read_token_store, write_token_store
from lendlake.llm.vocabulary import RankedTokens, resolve_tokenizer_path
from lendlake.llm.warc import read_warc, write_warc
from lendlake.operators.sizes import estimate_size_bytes
from lendlake.sources.scratch import create_scratch_folder

TOKENIZER_FILENAME = "byte_bpe_50k.json"
MULTILINGUAL_RANKS_FILENAME = "byte_bpe_multi_50k.tiktoken"
PACKING_END_ID, STORE_END_ID = 1, 0

_LEAST_TASK_BYTES = 1 << 20
_MOST_TASK_BYTES = 128 << 20


def read_corpus_table(spark: SparkSession, corpus: str, table_name: str) -> DataFrame:
    """Read a corpus table, repartitioning small tables with few files to avoid idle cores."""
    df = spark.read.parquet(f"{corpus}/{table_name}.parquet")
    num_cores = spark.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _LEAST_TASK_BYTES)
    if (
        size_bytes <= num_cores * _MOST_TASK_BYTES
        and len(df.inputFiles()) < num_partitions
    ):
        return df.repartition(num_partitions)
    return df


def packed_pieces(
    spark: SparkSession, corpus: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return the position of each piece."""
    docs_df = read_corpus_table(spark, corpus, "documents")
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    pieces_df = unpack_pieces(
        pack_documents(docs_df, tokenizer_path, end_id=PACKING_END_ID)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def stored_token_ids(
    spark: SparkSession,
    corpus: str,
    *,
    target: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents' token IDs to an ORC store, then read them back and compute checksums."""
    docs_df = read_corpus_table(spark, corpus, "documents")
    target = target or create_scratch_folder(spark).path
    write_token_store(
        docs_df,
        target,
        resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir),
        end_id=STORE_END_ID,
    )
    checksum = F.arrow_udf(_compute_checksums, "long")("ids").alias("ids_crc32")
    return read_token_store(spark, target).select(
        "doc_id", "start", "n_tokens", checksum
    )


def archived_pages(
    spark: SparkSession, corpus: str, *, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each record's metadata."""
    target = target or create_scratch_folder(spark).path
    write_warc(read_corpus_table(spark, corpus, "pages"), target)
    return read_warc(spark, target).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_quality(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a quality model, excluding held-out labels, and score every document."""
    docs_df = read_corpus_table(spark, corpus, "documents")
    train_labels_df = read_corpus_table(spark, corpus, "labels").filter(~held_out())
    predicted = (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    scored_df = score_quality(docs_df, train_quality_model(docs_df, train_labels_df))
    return scored_df.select("doc_id", held_out().alias("held_out"), "score", predicted)


def document_languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Train a language ID model, excluding held-out documents, and classify every document."""
    docs_df = read_corpus_table(spark, corpus, "documents")
    return identify_language(
        docs_df, train_language_model(docs_df.filter(~held_out()))
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
        F.size("language.spans").alias("n_spans"),
    )


def document_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Assign each document a near-duplicate cluster (5-word shingles, similarity threshold 0.8)."""
    return cluster_near_duplicates(read_corpus_table(spark, corpus, "documents"))


def byte_pair_round_trip(
    spark: SparkSession, corpus: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document with the multilingual BPE ranks, and hash both outputs."""
    vocabulary = RankedTokens.read(
        resolve_tokenizer_path(MULTILINGUAL_RANKS_FILENAME, tokenizer_dir)
    )
    return encode_byte_pairs(
        read_corpus_table(spark, corpus, "documents"), vocabulary
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(pack_token_ids("ids", vocabulary), 256).alias("ids_sha256"),
        F.sha2(decode_byte_pairs("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Cluster embeddings within each label by linking pairs with cosine similarity >= 0.93."""
    return cluster_duplicate_embeddings(read_corpus_table(spark, corpus, "embeddings"))


def document_token_counts(
    spark: SparkSession,
    corpus: str,
    *,
    limit: int = 1024,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents with more than `limit` tokens."""
    docs_df = read_corpus_table(spark, corpus, "documents")
    over_limit = (F.col("n_tokens") > limit).alias("over_limit")
    counts_df = count_tokens(
        docs_df, resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def _compute_checksums(lists: pa.Array) -> pa.Array:
    """Compute the CRC-32 of each token ID list, encoded as little-endian uint32 values."""
    return pa.array(
        [zlib.crc32(ids.astype("<u4")) for ids in to_numpy_arrays(lists)], pa.int64()
    )
