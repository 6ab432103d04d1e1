"""Tests that BPE encoding matches tiktoken and that decoding restores the original bytes."""

import base64
import hashlib
import random

import numpy as np
import pytest
import tiktoken
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from lendlake.llm.byte_pairs import decode_byte_pairs, encode_byte_pairs
from lendlake.llm.jobs import MULTILINGUAL_RANKS_FILENAME, byte_pair_round_trip
from lendlake.llm.vocabulary import (
    RankedTokens,
    split_at_merge_boundaries,
    resolve_tokenizer_path,
)
from lendlake.llm.words import SPLIT_PATTERN
from tests.llm.texts import create_documents_df, read_rows, generate_edge_case_texts
from tests.support import assert_same_rows, collect_rows, settings


@pytest.fixture(scope="module")
def tokens():
    return RankedTokens.read(resolve_tokenizer_path(MULTILINGUAL_RANKS_FILENAME))


@pytest.fixture(scope="module")
def library(tokens):
    options = {
        "pat_str": SPLIT_PATTERN,
        "mergeable_ranks": tokens.ids,
        "special_tokens": {},
    }
    return tiktoken.Encoding("ranks", **options)


def test_round_trip_digests_match_tiktoken_and_source_text(spark, corpus, library):
    expected = []
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        digests = (
            hashlib.sha256(content).hexdigest()
            for content in (ids, (text or "").encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert_same_rows(byte_pair_round_trip(spark, corpus), expected)


def test_edge_cases_and_long_words_round_trip_across_batches(spark, tokens, library):
    rng = random.Random(0)
    long_words = [
        "a" * 100_001,
        " " * 4_097 + "x",
        "ab" * 3_001,
        "=" * 33,
        "中文" * 500,
    ]
    long_words += [
        "".join(rng.choices(alphabet, k=1_000)) for alphabet in ("ab", "0123", "etaoin")
    ]
    texts = [*generate_edge_case_texts(3_000), *long_words]
    docs_df = create_documents_df(spark, enumerate(texts)).coalesce(2)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 50}):
        encoded_df = encode_byte_pairs(docs_df, tokens, sampled=1_000)
        actual = sorted(
            collect_rows(
                encoded_df.withColumn("bytes", decode_byte_pairs("ids", tokens))
            )
        )
    assert actual == [
        (i, library.encode_ordinary(t), t.encode()) for i, t in enumerate(texts)
    ]


def test_word_splits_only_at_boundaries_no_token_spans():
    prefixes = RankedTokens({b"ab": 0, b"bc": 1, b"xyz": 2}, {}).prefixes()
    assert split_at_merge_boundaries("abcxyxyzäab", prefixes) == [
        "abc",
        "x",
        "y",
        "xyz",
        "ä",
        "ab",
    ]


def test_long_random_words_match_tiktoken(spark, tokens, library):
    rng = random.Random(0)
    script_ranges = [
        range(ord("a"), ord("z") + 1),
        range(0x4E00, 0x6000),
        range(0x0E01, 0x0E2F),
    ]
    texts = [
        "".join(map(chr, rng.choices(code_points, k=200_000)))
        for code_points in script_ranges
    ]
    texts.append(f"short words {texts[0][:500]} between {texts[0][:500]}, twice")
    encoded_df = encode_byte_pairs(create_documents_df(spark, enumerate(texts)), tokens)
    assert sorted(collect_rows(encoded_df)) == list(
        enumerate(map(library.encode_ordinary, texts))
    )


def test_decode_handles_partial_utf8_and_rejects_unknown_id(spark, tokens):
    def decode_ids(ids):
        decoded_col = decode_byte_pairs(F.lit(ids).cast("array<int>"), tokens)
        return spark.range(1, numPartitions=1).select(decoded_col.alias("bytes"))

    assert decode_ids([tokens.ids[b"\xe4"]]).first()[0] == b"\xe4"
    assert decode_ids(None).first()[0] is None
    with pytest.raises(SparkRuntimeException, match="No token has the id 60000"):
        decode_ids([1, 60_000]).collect()


def test_rejects_ranks_not_derivable_from_merges(tmp_path):
    vocabulary = [*(bytes([byte]) for byte in range(256)), b"abc"]
    lines = (
        f"{base64.b64encode(token).decode()} {rank}\n"
        for rank, token in enumerate(vocabulary)
    )
    (tmp_path / "ranks").write_text("".join(lines))
    with pytest.raises(ValueError, match="not merged from two earlier tokens"):
        RankedTokens.read(tmp_path / "ranks")
