"""Tests that the vectorised word splitters and caching encoder match reference implementations."""

import numpy as np
import pyarrow as pa
import pytest
import regex
from tokenizers import Tokenizer

from lendlake.llm import encoding, words
from lendlake.llm.tasks import slice_by_weight
from lendlake.llm.vocabulary import resolve_tokenizer_path
from tests.llm.texts import generate_edge_case_texts

REFERENCE_PATTERNS = {
    words.spaced_words: r"\S+",
    words.letter_words: r"\p{M}*\p{L}[\p{L}\p{M}]*",
    words.words_and_signs: r"[\p{L}\p{M}]+|\p{N}+|[^\s\p{L}\p{M}\p{N}]+",
    words.tokenizer_words: words.SPLIT_PATTERN,
}


@pytest.mark.parametrize("cutter", REFERENCE_PATTERNS)
@pytest.mark.parametrize(
    "texts", [generate_edge_case_texts(5_000), [], ["", ""], [" "]]
)
def test_splitters_match_reference_patterns(cutter, texts):
    split_result = cutter(pa.array(["left out", *texts])[1:])
    flat_words = split_result.distinct.take(split_result.numbers).to_pylist()
    actual = [
        flat_words[start:end]
        for start, end in zip(split_result.offsets, split_result.offsets[1:])
    ]
    assert actual == [regex.findall(REFERENCE_PATTERNS[cutter], text) for text in texts]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_across_cache_hits_and_evictions(name, monkeypatch):
    monkeypatch.setattr(encoding, "MEMO_BYTES", 50_000)
    tokenizer_json = resolve_tokenizer_path(name).read_text(encoding="utf-8")
    encoder = encoding.Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    for seed in (0, 0, 1, 2, 3, 4):
        texts = generate_edge_case_texts(500, seed)
        expected = [
            encoded.ids
            for encoded in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert encoder.encode(pa.array(texts)).to_pylist() == expected


def test_slices_cover_all_items_and_exceed_limit_by_at_most_one_item():
    weights = np.array([3, 0, 4, 50, 1, 1, 9, 9, 0])
    batches = [weights[batch_slice] for batch_slice in slice_by_weight(weights, 10)]
    assert np.concatenate(batches).tolist() == weights.tolist()
    assert all(len(batch) and batch[:-1].sum() < 10 for batch in batches)
