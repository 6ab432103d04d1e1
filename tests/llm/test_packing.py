"""Tests that packing keeps each token exactly once, bins by size class and limits padding."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendlake.llm.jobs import packed_pieces
from lendlake.llm.packing import (
    MIXED_CLASS,
    HarmonicClasses,
    pack_documents,
    unpack_pieces,
)
from tests.llm.texts import create_documents_df, generate_random_words, read_rows
from tests.support import get_executed_plan, collect_rows


def test_pieces_cover_each_token_once_and_sequences_have_no_gaps(
    spark, corpus, library_ids
):
    pieces = packed_pieces(spark, corpus).collect()
    expected = Counter()
    for doc_id, text in read_rows(corpus, "documents", "doc_id", "text"):
        ids = np.array([*library_ids(text), 1], "<u4")
        for start, length in HarmonicClasses().cut(len(ids)):
            expected[
                doc_id, start, length, zlib.crc32(ids[start : start + length]), len(ids)
            ] += 1
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values(), default=0) <= 2048
    assert sum(sequence_lengths.values()) >= 0.99 * 2048 * (len(sequence_lengths) - 1)


@pytest.mark.parametrize(
    "sizes", [HarmonicClasses(), HarmonicClasses(16, 4, 0), HarmonicClasses(1)]
)
def test_splits_cover_document_contiguously_at_any_length(sizes):
    for num_tokens in range(1, 2 * sizes.capacity + 2):
        starts, lengths = zip(*sizes.cut(num_tokens))
        assert np.cumsum([0, *lengths]).tolist() == [*starts, num_tokens]
        assert 1 <= min(lengths) and max(lengths) <= sizes.capacity


def test_splits_only_lengths_that_need_excess_padding():
    sizes = HarmonicClasses()
    assert list(sizes.cut(1000)) == [(0, 1000)]
    assert list(sizes.cut(1500)) == [(0, 1024), (1024, 409), (1433, 67)]
    assert list(HarmonicClasses(max_padding=1).cut(3548)) == [(0, 2048), (2048, 1500)]


def test_class_k_bin_holds_k_pieces_of_that_class(spark, tokenizer_path, library_ids):
    rng = random.Random(0)
    texts = [
        " ".join(generate_random_words(rng, rng.randrange(60))) for _ in range(400)
    ]
    sizes = HarmonicClasses(capacity=128, classes=8, max_padding=0.1)
    # Each task fills its own bins, so the partition count must not depend on the core count.
    docs_df = create_documents_df(spark, enumerate(texts)).coalesce(2)
    packed_df = pack_documents(docs_df, tokenizer_path, end_id=1, sizes=sizes)
    assert "Exchange" not in get_executed_plan(packed_df)

    single_class_bins = [
        row for row in packed_df.collect() if row.size_class != MIXED_CLASS
    ]
    assert {row.size_class for row in single_class_bins} == set(range(1, 8))
    for row in single_class_bins:
        assert [128 // piece.length for piece in row.pieces] == [
            row.size_class
        ] * row.size_class
        assert row.n_tokens >= 0.9 * 128

    ids_by_doc = defaultdict(list)
    for doc_id, _, ids in sorted(
        collect_rows(unpack_pieces(packed_df).select("doc_id", "start", "ids"))
    ):
        ids_by_doc[doc_id] += np.frombuffer(ids, "<u4").tolist()
    assert list(ids_by_doc.values()) == [[*library_ids(text), 1] for text in texts]


def test_packing_is_independent_of_row_order_within_partition(spark, tokenizer_path):
    rows = [(i % 50, "word " * i) for i in range(100)]
    packed_forward, packed_reversed = (
        collect_rows(
            pack_documents(
                create_documents_df(spark, ordered_rows).coalesce(1),
                tokenizer_path,
                end_id=1,
            )
        )
        for ordered_rows in (rows, rows[::-1])
    )
    assert packed_forward == packed_reversed
