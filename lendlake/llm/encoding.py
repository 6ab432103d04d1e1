"""Tokenize text with the tokenizers library, caching the token ids of each word per worker."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from lendlake.llm.tasks import (
    to_list_array,
    lengths_to_offsets,
    ship_package,
    slice_by_weight,
)
from lendlake.llm.vocabulary import ByteLevelRules
from lendlake.llm.words import tokenizer_words

# Size limits for the per-worker word cache and for the text passed in one tokenizer call.
MEMO_BYTES = 48 << 20
_BYTES_PER_CALL = 1 << 16


def make_document_encoder(
    spark: SparkSession, tokenizer_path: str | Path, end_id: int
) -> Callable[[pa.Array], pa.ListArray]:
    """Return an executor-side function that encodes each text to token ids and appends `end_id`.

    The tokenizer file is read on the driver and broadcast, so executors need no local copy. No
    other special tokens are added; a special token string within a text is encoded as that token.
    """
    ship_package(spark)
    definition = spark.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def encode(texts: pa.Array) -> pa.ListArray:
        ids = _load_encoder(definition.value).encode(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], end_id)
        return to_list_array(offsets + np.arange(len(offsets)), terminated_ids)

    return encode


class Encoder:
    """Tokenizer wrapper that caches token ids per word for byte-level BPE.

    Byte-level BPE never merges across words, so a text's ids are the concatenation of its words'
    ids. Other tokenizer types bypass the cache and encode whole texts.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = None
        if rules := ByteLevelRules.parse(definition):
            self._specials = rules.specials
            self._token_bytes = np.zeros(max(rules.lengths) + 1, np.int64)
            self._token_bytes[list(rules.lengths)] = list(rules.lengths.values())
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._token_bytes is None:
            encodings = self._tokenizer.encode_batch_fast(
                texts.to_pylist(), add_special_tokens=False
            )
            return pa.array(
                [encoding.ids for encoding in encodings], pa.list_(pa.int32())
            )
        has_special_token = np.zeros(len(texts), bool)
        for special_token in self._specials:
            has_special_token |= pc.match_substring(texts, special_token).to_numpy(
                zero_copy_only=False
            )
        words = tokenizer_words(texts, uncut=has_special_token)
        ids = self._recall(words.distinct).take(words.numbers)
        return to_list_array(ids.offsets.to_numpy()[words.offsets], ids.values)

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct `words`, encoding only the cache misses."""
        if self._words.nbytes + self._ids.nbytes > MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = slice_by_weight(pc.binary_length(misses).to_numpy(), _BYTES_PER_CALL)
        self._ids = pa.concat_arrays(
            [self._ids, *(self._ask(misses[batch]) for batch in batches)]
        )
        self._words = pa.concat_arrays([self._words, misses])
        return self._ids.take(cache_indices)

    def _ask(self, words: pa.Array) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(
            [words.to_numpy(zero_copy_only=False).tolist()] if len(words) else [],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        word_offsets = lengths_to_offsets(pc.binary_length(words).to_numpy())
        return to_list_array(
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), word_offsets),
            ids,
        )


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> Encoder:
    # Spark already runs one worker per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
