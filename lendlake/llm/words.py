"""Tokenize batches of text into dictionary-encoded words, so each distinct word is processed once."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from tokenizers.pre_tokenizers import ByteLevel

# Character classes. Byte-level tokenizers treat combining marks as OTHER.
OTHER, LETTER, NUMBER, SPACE, MARK = range(5)
# The pre-tokenization regex of byte-level tokenizers, and the contractions it matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch. Text i has the words `numbers[offsets[i]:offsets[i + 1]]`.

    `numbers` are indices into `distinct`, and `starts` are byte offsets into the concatenated texts.
    """

    distinct: pa.Array
    numbers: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a case-insensitive 64-bit hash of every word."""
        lowercased = pc.utf8_lower(self.distinct).to_numpy(zero_copy_only=False)
        distinct_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
        )
        return distinct_hashes[self.numbers]

    def cut_up(
        self, max_bytes: int, split_fn: Callable[[str], list[str]]
    ) -> TokenizedTexts:
        """Split words longer than `max_bytes`. All parts inherit the word's start offset."""
        is_long = pc.binary_length(self.distinct).to_numpy() > max_bytes
        if not is_long.any():
            return self
        whole_words = pa.ListArray.from_arrays(
            np.arange(len(is_long) + 1, dtype=np.int32), self.distinct
        )
        split_words = pa.array(
            map(split_fn, self.distinct.filter(is_long).to_pylist()), whole_words.type
        )
        indices = np.where(
            is_long, len(is_long) + np.cumsum(is_long) - 1, np.arange(len(is_long))
        )
        parts = pa.concat_arrays([whole_words, split_words]).take(indices)
        encoded = parts.values.dictionary_encode()
        part_ids = pa.ListArray.from_arrays(parts.offsets, encoded.indices).take(
            self.numbers
        )
        part_offsets = part_ids.offsets.to_numpy()
        starts = np.repeat(self.starts, np.diff(part_offsets))
        return TokenizedTexts(
            encoded.dictionary,
            part_ids.values.to_numpy(),
            part_offsets[self.offsets],
            starts,
        )


def spaced_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on whitespace."""
    data, text_offsets = utf8_bytes(texts)
    is_non_space = _classify_bytes(data) != SPACE
    return _split_at_boundaries(
        data, text_offsets, _mark_boundaries(is_non_space, text_offsets), is_non_space
    )


def letter_words(texts: pa.Array) -> TokenizedTexts:
    """Extract runs of letters, including their combining marks."""
    data, text_offsets = utf8_bytes(texts)
    classes = _classify_bytes(data)
    is_letter = classes == LETTER
    return _split_at_boundaries(
        data,
        text_offsets,
        _mark_boundaries(is_letter | (classes == MARK), text_offsets),
        is_letter,
    )


def words_and_signs(texts: pa.Array) -> TokenizedTexts:
    """Split texts into separate runs of letters, digits and other non-whitespace characters."""
    data, text_offsets = utf8_bytes(texts)
    classes = _classify_bytes(data)
    classes[classes == MARK] = LETTER
    return _split_at_boundaries(
        data, text_offsets, _mark_boundaries(classes, text_offsets), classes != SPACE
    )


def tokenizer_words(texts: pa.Array, uncut: np.ndarray | None = None) -> TokenizedTexts:
    """Split texts into matches of SPLIT_PATTERN. Texts flagged in `uncut` remain a single word."""
    data, text_offsets = utf8_bytes(texts)
    classes = _classify_bytes(data)
    classes[classes == MARK] = OTHER
    is_boundary = _mark_boundaries(classes, text_offsets)

    # Split off the last whitespace character before a word. If it is a space, prefix it to the word.
    follows_space = np.zeros(len(data) + 1, bool)
    follows_space[1:-1] = (classes[:-1] == SPACE) & is_boundary[1:-1]
    follows_space[text_offsets] = False
    word_starts = np.flatnonzero(follows_space)
    space_positions = word_starts - 1
    is_boundary[word_starts[data[space_positions] == ord(" ")]] = False
    while (is_continuation := is_continuation_byte(data[space_positions])).any():
        space_positions -= is_continuation
    is_boundary[space_positions] = True

    apostrophes = np.flatnonzero(is_boundary[:-1] & (data == ord("'")))
    remaining_bytes = (
        text_offsets[np.searchsorted(text_offsets, apostrophes, "right")] - apostrophes
    )
    for contraction in CONTRACTIONS:
        matches = apostrophes[remaining_bytes >= len(contraction)]
        for i, byte in enumerate(contraction.encode()):
            matches = matches[data[matches + i] == byte]
        is_boundary[matches + 1] = False
        is_boundary[matches + len(contraction)] = True

    for text_index in () if uncut is None else np.flatnonzero(uncut):
        is_boundary[text_offsets[text_index] + 1 : text_offsets[text_index + 1]] = False
    return _split_at_boundaries(data, text_offsets, is_boundary)


@cache
def kind_of(character: str) -> int:
    """Classify a character using the tokenizers library, whose Unicode version takes precedence."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, example in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(example + character)) == 1:
            return (
                MARK
                if char_class == OTHER and unicodedata.category(character)[0] == "M"
                else char_class
            )
    return SPACE


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of non-null texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_string())
    _, offsets_buffer, data = texts.buffers()
    text_offsets = np.frombuffer(offsets_buffer, np.int64)[texts.offset :][
        : len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[text_offsets[0] : text_offsets[-1]],
        text_offsets - text_offsets[0],
    )


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 bytes that do not start a character."""
    return data & 0xC0 == 0x80


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit values."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def extend_hash(hashes: np.ndarray, items: np.ndarray | int) -> np.ndarray:
    """Update each sequence hash with one more item. The high bits depend on every item."""
    return (hashes + items) * 0x9E3779B97F4A7C15


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Return, for each byte, the class of the character it belongs to."""
    ascii_classes = bytes(kind_of(chr(code)) for code in range(128)).ljust(256, b"\0")
    classes = np.frombuffer(bytearray(data).translate(ascii_classes), np.uint8)
    non_ascii_positions = np.flatnonzero(data >= 128)
    non_ascii_bytes = data[non_ascii_positions]
    code_points = pa.array(
        np.frombuffer(non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4")
    )
    encoded = code_points.dictionary_encode()
    class_lookup = np.array(
        [kind_of(chr(code)) for code in encoded.dictionary.to_pylist()], np.uint8
    )
    classes[non_ascii_positions] = class_lookup[encoded.indices.to_numpy()][
        np.cumsum(~is_continuation_byte(non_ascii_bytes)) - 1
    ]
    return classes


def _mark_boundaries(values: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return a mask that is true at text boundaries and wherever the value changes."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[text_offsets] = True
    return is_boundary


def _split_at_boundaries(
    data: np.ndarray,
    text_offsets: np.ndarray,
    is_boundary: np.ndarray,
    byte_mask: np.ndarray | None = None,
) -> TokenizedTexts:
    """Split `data` at each boundary. Given `byte_mask`, keep only tokens with a flagged byte."""
    boundaries = np.flatnonzero(is_boundary)
    starts = boundaries[:-1]
    tokens = pa.LargeStringArray.from_buffers(
        len(starts), pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    if byte_mask is not None:
        token_mask = np.logical_or.reduceat(byte_mask, starts)
        tokens = tokens.filter(token_mask)
        starts = starts[token_mask]
    encoded = tokens.dictionary_encode()
    offsets = np.searchsorted(starts, text_offsets)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), offsets, starts
    )
