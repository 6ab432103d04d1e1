"""Tests that transducer token counts match the tokenizers library for any chunk boundaries."""

import random

import pyarrow as pa
import pytest

from lendlake.llm import token_counts
from lendlake.llm.jobs import document_token_counts
from lendlake.llm.token_counts import count_tokens, count_batch_tokens
from lendlake.llm.transducer import CountingTransducer
from lendlake.llm.vocabulary import ByteLevelRules, resolve_tokenizer_path
from tests.llm.texts import create_documents_df, read_rows, generate_edge_case_texts
from tests.support import assert_same_rows, get_executed_plan


@pytest.fixture(scope="module")
def machine(tokenizer_path):
    return CountingTransducer(
        ByteLevelRules.parse(tokenizer_path.read_text(encoding="utf-8"))
    )


def test_counts_match_reference_tokenizer(spark, corpus, library_ids):
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            (count := len(library_ids(text))),
            count > 1024,
        )
        for doc_id, text in read_rows(corpus, "documents", "doc_id", "text")
    ]
    assert_same_rows(document_token_counts(spark, corpus), expected)


@pytest.mark.parametrize("chunk_length", [1, 3, 16, 256])
def test_counts_are_independent_of_chunk_boundaries(
    machine, library_ids, monkeypatch, chunk_length
):
    monkeypatch.setattr(token_counts, "CHUNK_LENGTH", chunk_length)
    monkeypatch.setattr(token_counts, "CHUNKS_PER_SCAN", 1_000)
    monkeypatch.setattr(token_counts, "MAX_TRANSITIONS", 2_000)
    texts = generate_edge_case_texts(min(100 * chunk_length, 5_000), seed=chunk_length)
    texts.append("".join(texts))
    assert count_batch_tokens(machine, pa.array(texts)).to_pylist() == [
        len(library_ids(t)) for t in texts
    ]


def test_long_words_are_counted_with_bounded_state_size(machine, library_ids):
    digits = "".join(random.Random(0).choices("0123456789", k=20_000))
    texts = [
        "x" + "a" * 100_001,
        " " * 5_000 + "b",
        "=" * 30_001 + "ab" * 7_001,
        "abc" * 9_000,
    ]
    texts.append(digits)
    assert count_batch_tokens(machine, pa.array(texts)).to_pylist() == [
        len(library_ids(t)) for t in texts
    ]
    assert max(len(pending) for *_, pending in machine.states) < 300


def test_preserves_other_columns_and_avoids_shuffle(spark, tokenizer_path):
    counts_df = count_tokens(
        create_documents_df(spark, [(1, "a<|endoftext|>")]), tokenizer_path
    )
    assert "Exchange" not in get_executed_plan(counts_df)
    assert_same_rows(counts_df.select("n_bytes", "n_tokens", "ids"), [(14, 2, "extra")])


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        count_tokens(
            create_documents_df(spark, []), resolve_tokenizer_path("word_bpe_49k.json")
        )
