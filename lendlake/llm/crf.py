"""A linear-chain conditional random field over words (Lafferty, McCallum and Pereira, 2001)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendlake.llm.tasks import lengths_to_offsets, offsets_to_parent_indices
from lendlake.llm.words import TokenizedTexts, extend_hash, letter_words

FEATURE_BITS = 18
LONGEST_NGRAM, LONGEST_AFFIX = 3, 4
# Training concatenates this many passages, each in a random language, into one code-switched chain.
PASSAGES_PER_CHAIN = 4
_CHAINS_PER_LANGUAGE = 4
_LEARNING_RATE, _TRANSITION_RATE = 0.05, 0.5
_NGRAM, _PREFIX, _SUFFIX, _LEXICON = range(1, 5)


@dataclass(frozen=True)
class WordCrf:
    """Word-level language tagger with hashed feature weights and language transition weights."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls, passages: dict[str, list[str]], lexicons: dict[str, list[str]], steps: int
    ) -> WordCrf:
        """Train with AdaGrad, maximising the likelihood of chains built from monolingual passages."""
        languages = sorted(passages)
        n_languages = len(languages)
        crf = cls(
            languages,
            [
                pc.utf8_lower(pa.array(lexicons[name], pa.large_string()))
                for name in languages
            ],
            np.zeros((n_languages, 1 << FEATURE_BITS), np.float32),
            np.zeros((n_languages, n_languages), np.float32),
        )
        accumulators = np.full_like(crf.weights, 1e-2), np.full_like(
            crf.transitions, 1e-2
        )
        rng = np.random.default_rng(0)
        for _ in range(steps if n_languages > 1 else 0):
            text_labels = rng.integers(
                n_languages,
                size=n_languages * _CHAINS_PER_LANGUAGE * PASSAGES_PER_CHAIN,
            )
            passage_pools = (passages[languages[label]] for label in text_labels)
            texts = pa.array([pool[rng.integers(len(pool))] for pool in passage_pools])
            crf._learn(letter_words(texts), text_labels, *accumulators)
        return crf

    def posteriors(self, words: TokenizedTexts) -> np.ndarray:
        """Return each word's posterior probability of each language, given its whole text."""
        scores = self._scores(*self._features(words.distinct), len(words.distinct))
        return forward_backward(scores[words.numbers], words.offsets, self.transitions)[
            0
        ]

    def _learn(
        self,
        words: TokenizedTexts,
        text_labels: np.ndarray,
        weight_acc: np.ndarray,
        transition_acc: np.ndarray,
    ) -> None:
        """Take one AdaGrad step. The gradient is the expected counts minus the observed counts."""
        labels = text_labels[offsets_to_parent_indices(words.offsets)]
        chain_offsets = words.offsets[::PASSAGES_PER_CHAIN]
        word_indices, features = self._features(words.distinct)
        scores = self._scores(word_indices, features, len(words.distinct))
        errors, transition_grad = forward_backward(
            scores[words.numbers], chain_offsets, self.transitions
        )
        errors[np.arange(len(labels)), labels] -= 1
        same_chain = np.diff(offsets_to_parent_indices(chain_offsets)) == 0
        np.subtract.at(
            transition_grad, (labels[:-1][same_chain], labels[1:][same_chain]), 1
        )

        active_features, inverse = np.unique(features, return_inverse=True)
        word_errors = (
            np.bincount(words.numbers, language_errors) for language_errors in errors.T
        )
        gradient = np.array(
            [np.bincount(inverse, sums[word_indices]) for sums in word_errors]
        )
        weight_acc[:, active_features] += gradient**2
        self.weights[:, active_features] -= (
            _LEARNING_RATE * gradient / np.sqrt(weight_acc[:, active_features])
        )
        transition_acc += transition_grad**2
        self.transitions[:] -= (
            _TRANSITION_RATE * transition_grad / np.sqrt(transition_acc)
        )

    def _scores(
        self, word_indices: np.ndarray, features: np.ndarray, n_words: int
    ) -> np.ndarray:
        sums = [
            np.bincount(word_indices, weights[features], n_words)
            for weights in self.weights
        ]
        return np.column_stack(sums).astype(np.float32)

    def _features(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return word indices and their hashed character n-gram, affix and lexicon features."""
        lowered = pc.utf8_lower(words)
        joined = "".join(lowered.to_numpy(zero_copy_only=False))
        code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        lengths = pc.utf8_length(lowered).to_numpy()
        offsets = lengths_to_offsets(lengths)
        char_to_word = offsets_to_parent_indices(offsets)

        feature_groups = []
        ngrams = np.zeros(len(code_points) + 1, np.uint64)
        for size in range(1, LONGEST_AFFIX + 1):
            ngrams = extend_hash(ngrams[:-1], code_points[size - 1 :])
            if size <= LONGEST_NGRAM:
                within_word = np.flatnonzero(
                    char_to_word[size - 1 :] == char_to_word[: len(ngrams)]
                )
                feature_groups.append(
                    (
                        char_to_word[within_word],
                        extend_hash(ngrams[within_word], _NGRAM),
                    )
                )
            long_enough = np.flatnonzero(lengths >= size)
            feature_groups.append(
                (long_enough, extend_hash(ngrams[offsets[long_enough]], _PREFIX))
            )
            feature_groups.append(
                (
                    long_enough,
                    extend_hash(ngrams[offsets[long_enough + 1] - size], _SUFFIX),
                )
            )
        for index, lexicon in enumerate(self.lexicons):
            matches = np.flatnonzero(
                pc.is_in(lowered, lexicon).to_numpy(zero_copy_only=False)
            )
            feature_groups.append(
                (
                    matches,
                    extend_hash(np.full(len(matches), index, np.uint64), _LEXICON),
                )
            )
        word_indices, hashes = map(np.concatenate, zip(*feature_groups))
        return word_indices, (hashes >> (64 - FEATURE_BITS)).view(np.int64)


def forward_backward(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's label marginals and the expected transition counts over all chains.

    Items are packed by position, longest chains first, so one slice holds the same position of
    every chain that is long enough and each step is vectorized across chains.
    """
    lengths = np.diff(offsets)
    chain_ids = offsets_to_parent_indices(offsets)
    positions = np.arange(len(scores)) - offsets[chain_ids]
    step_offsets = lengths_to_offsets(np.bincount(positions))
    packed_indices = (
        step_offsets[positions] + np.argsort(np.argsort(-lengths))[chain_ids]
    )
    emissions = np.empty_like(scores)
    emissions[packed_indices] = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    ones = np.ones((len(transitions), 1), scores.dtype)
    time_steps = range(1, len(step_offsets) - 1)

    def get_step_slices(position: int) -> tuple[slice, slice]:
        prev_start, start, end = step_offsets[position - 1 : position + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    forward = emissions / (emissions @ ones)
    scales = np.ones((len(scores), 1), scores.dtype)
    for prev, curr in map(get_step_slices, time_steps):
        unscaled = forward[prev] @ exp_transitions * emissions[curr]
        scales[curr] = scale = unscaled @ ones
        forward[curr] = unscaled / scale

    emissions /= scales
    backward = np.ones_like(scores)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in map(get_step_slices, reversed(time_steps)):
        message = emissions[curr] * backward[curr]
        backward[prev] = message @ exp_transitions.T
        expected += forward[prev].T @ message
    joint = forward * backward
    return (joint / (joint @ ones))[packed_indices], expected * exp_transitions
