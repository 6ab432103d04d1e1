"""Order MinHash (Marçais et al., 2019), a locality-sensitive hash for edit similarity.

A text is represented as a sequence of shingles. The similarity of two texts is the fraction of
matching columns in their optimal alignment using only insertions and deletions. This equals their
Jaccard similarity if the shared shingles are in the same order; reordering passages lowers it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from lendlake.llm.words import extend_hash, mix_hashes

_RANKS_PER_BATCH = 1 << 21
_BITS_PER_SHINGLE = 8
_NARROWEST_BAND = 64


@dataclass(frozen=True)
class OrderMinHash:
    """Sketch texts with `sketches` hash functions, each selecting its `picks` smallest shingles.

    The selected shingles are kept in text order. Texts with similarity s match on a given sketch
    with a probability of about s ** picks or more. With the defaults, the false negative rate for
    pairs exactly at the threshold is 3 in 100,000.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    picks: int = 4
    sketches: int = 20

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Hash each window of `shingle_words` word hashes. A shorter text yields one shingle."""
        words = words.astype(np.uint64)
        hashes = np.ones(max(1, len(words) - self.shingle_words + 1), np.uint64)
        for offset in range(min(len(words), self.shingle_words)):
            hashes = extend_hash(hashes, words[offset : offset + len(hashes)])
        return mix_hashes(hashes)

    def sketch(self, shingles: np.ndarray) -> np.ndarray:
        """Return one key per hash function, treating each occurrence of a shingle as distinct."""
        occurrence_hashes = mix_hashes(shingles + _count_prior_occurrences(shingles))
        num_picks = min(self.picks, len(occurrence_hashes))
        num_batches = math.ceil(
            len(occurrence_hashes) * self.sketches / _RANKS_PER_BATCH
        )
        min_indices = [
            np.argpartition(
                np.outer(factors, occurrence_hashes), num_picks - 1, axis=1
            )[:, :num_picks].copy()
            for factors in np.array_split(
                self._factors, min(num_batches, self.sketches)
            )
        ]
        keys = self._factors
        for selected_hashes in occurrence_hashes[
            np.sort(np.vstack(min_indices), axis=1)
        ].T:
            keys = extend_hash(keys, selected_hashes)
        return keys.view(np.int64)

    def allowed_edits(self, total_length: np.ndarray | int) -> np.ndarray:
        """Return the maximum insertions and deletions at which two sequences meet the threshold."""
        return np.floor(
            total_length * (1 - self.threshold) / (1 + self.threshold) + 1e-9
        )

    def links(
        self, sequences: list[np.ndarray], classes: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield a minimal set of verified index pairs that connects all similar shingle sequences.

        `classes` holds the initial cluster labels. Pairs already in the same cluster, initially or
        after a merge, are skipped. So are pairs whose bitmaps differ in too many bits, since the
        Hamming distance is a lower bound on the edit distance.
        """
        classes = classes.copy()
        lengths = np.array([len(sequence) for sequence in sequences])
        bitmaps = _parity_bitmaps(sequences, lengths)
        for i in range(len(sequences) - 1):
            candidates = i + np.flatnonzero(classes[i:] != classes[i])
            if not len(candidates):
                return
            edit_limits = self.allowed_edits(lengths[candidates] + lengths[i])
            within_limit = (
                np.bitwise_count(bitmaps[candidates] ^ bitmaps[i]).sum(axis=1)
                <= edit_limits
            )
            for j, max_edits in zip(
                candidates[within_limit].tolist(), edit_limits[within_limit].astype(int)
            ):
                if classes[j] != classes[i] and is_within_edit_distance(
                    sequences[i], sequences[j], max_edits
                ):
                    classes[classes == classes[j]] = classes[i]
                    yield i, j

    @cached_property
    def _factors(self) -> np.ndarray:
        return mix_hashes(np.arange(1, self.sketches + 1, dtype=np.uint64)) | 1


def is_within_edit_distance(
    sequence: np.ndarray, other: np.ndarray, max_edits: int
) -> bool:
    """Check whether two sequences differ by at most `max_edits` insertions and deletions.

    Items found in only one sequence always cost an edit, and a common prefix or suffix costs none.
    The remainder is aligned in a diagonal band, which is widened until it covers all allowed edits.
    """
    total_length = len(sequence) + len(other)
    sequence, other = sequence[_is_in(sequence, other)], other[_is_in(other, sequence)]
    max_edits -= total_length - len(sequence) - len(other)
    for _ in range(2):
        shorter = min(len(sequence), len(other))
        prefix_length = np.append(sequence[:shorter] == other[:shorter], False).argmin()
        sequence = sequence[prefix_length:][::-1]
        other = other[prefix_length:][::-1]
    shorter, longer = sorted((sequence, other), key=len)
    if len(shorter) + len(longer) <= max_edits:
        return True
    band = len(longer) - len(shorter)
    while band <= max_edits:
        band = min(max_edits, max(4 * band, _NARROWEST_BAND))
        if _banded_edit_distance(shorter, longer, band) <= max_edits:
            return True
        band += 1
    return False


def _banded_edit_distance(shorter: np.ndarray, longer: np.ndarray, band: int) -> int:
    """Return the banded edit distance: exact if it is at most `band`, otherwise an upper bound."""
    length_diff = len(longer) - len(shorter)
    margin = (band - length_diff) // 2
    # One DP cell per diagonal: the highest match count so far of an alignment ending on it.
    matches = np.zeros(length_diff + 2 * margin + 1, np.int32)
    item_ids = np.unique_inverse(np.concatenate([shorter, longer])).inverse_indices
    padded = np.pad(item_ids[len(shorter) :], margin, constant_values=-1)
    for row, item in enumerate(item_ids[: len(shorter)].tolist()):
        next_matches = matches + (padded[row : row + len(matches)] == item)
        np.maximum(next_matches[:-1], matches[1:], out=next_matches[:-1])
        np.maximum.accumulate(next_matches, out=matches)
    return len(shorter) + len(longer) - 2 * int(matches[length_diff + margin])


def _is_in(items: np.ndarray, values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return (
        sorted_values.take(np.searchsorted(sorted_values, items), mode="clip") == items
    )


def _count_prior_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Return the number of earlier occurrences of each shingle."""
    order = np.argsort(shingles, kind="stable")
    sorted_shingles = shingles[order]
    counts = np.empty(len(shingles), np.uint64)
    counts[order] = np.arange(len(shingles)) - np.searchsorted(
        sorted_shingles, sorted_shingles
    )
    return counts


def _parity_bitmaps(sequences: list[np.ndarray], lengths: np.ndarray) -> np.ndarray:
    """Build one bitmap per sequence, in which each of its shingles toggles one bit."""
    width = math.ceil(lengths.mean() * _BITS_PER_SHINGLE / 64)
    shingles = np.concatenate(sequences)
    rows = np.repeat(np.arange(len(sequences)), lengths)
    bitmaps = np.zeros(len(sequences) * width, np.uint64)
    flat_indices = rows * width + ((shingles >> 6) % width).view(np.int64)
    np.bitwise_xor.at(bitmaps, flat_indices, np.uint64(1) << (shingles & 63))
    return bitmaps.reshape(len(sequences), width)
