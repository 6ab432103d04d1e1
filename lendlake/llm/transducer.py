"""A deterministic finite-state transducer that counts the tokens of a byte-level BPE tokenizer.

It composes three stages: special token matching, pre-tokenization into words, and BPE merging. A
state holds the input that these stages have buffered because later characters could still change
its tokenization. The state space is finite but too large to enumerate, so transitions are compiled
lazily on first use.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import accumulate

import numpy as np

from lendlake.llm.vocabulary import ByteLevelRules, merge_bytes
from lendlake.llm.words import CONTRACTIONS, MARK, OTHER, SPACE, extend_hash, kind_of

# Input symbols are Unicode code points plus this end-of-text sentinel.
END_OF_TEXT = 0x110000
_SYMBOL_BITS = 21
_EMPTY_SLOT = np.iinfo(np.uint64).max

# Fields: a possible special token prefix, the current word's character class, buffered characters
# not yet assigned to a word, and the current word's bytes whose tokens are not yet final.
State = tuple[str, int | None, str, bytes]
START_STATE: State = ("", None, "", b"")
# Markers that the first two stages emit alongside text.
_WORD_END, _SPECIAL = 0, 1


class CountingTransducer:
    """Transducer that caches compiled transitions in a hash table with vectorised lookups."""

    def __init__(self, rules: ByteLevelRules):
        self._rules = rules
        tokens = (left + right for left, right in rules.merges)
        self._unfinished = {
            token[:end] for token in tokens for end in range(1, len(token))
        }
        self._boundaries = lru_cache(1 << 16)(self._boundaries)
        self._split = lru_cache(1 << 16)(self._split)
        self.forget()

    def forget(self) -> None:
        """Clear all compiled transitions. This invalidates existing state ids."""
        self.states: list[State] = []
        self.transitions = 0
        self._numbers: dict[State, int] = {}
        self._allocate(1 << 16)
        self.number(START_STATE)

    def number(self, state: State) -> int:
        """Return a state's id (its index in `states`), registering it if new. START_STATE is 0."""
        state_id = self._numbers.setdefault(state, len(self.states))
        if state_id == len(self.states):
            self.states.append(state)
        return state_id

    def run(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run each state over its column of `symbols`, returning final states and token counts."""
        counts = np.zeros(len(states), np.int64)
        for row in symbols:
            keys = states.astype(np.uint64) << _SYMBOL_BITS | row
            slots, missing = self._find(keys)
            if len(missing):
                capacity = len(self._keys)
                self._compile(np.unique(keys[missing]))
                stale = missing if capacity == len(self._keys) else slice(None)
                slots[stale] = self._find(keys[stale])[0]
            states, emitted = self._targets.take(slots, axis=0).T
            counts += emitted
        return states, counts

    def _compile(self, keys: np.ndarray) -> None:
        sources, symbols = (
            part.tolist() for part in np.divmod(keys, 1 << _SYMBOL_BITS)
        )
        targets = np.array(list(map(self._transition, sources, symbols)), np.int32)
        self.transitions += len(keys)
        if 2 * self.transitions > len(self._keys):
            occupied = self._keys != _EMPTY_SLOT
            keys = np.concatenate([self._keys[occupied], keys])
            targets = np.concatenate([self._targets[occupied], targets])
            self._allocate(1 << (2 * self.transitions).bit_length())
        while len(keys):
            slots, _ = self._find(keys)
            self._keys[slots] = keys
            inserted = self._keys[slots] == keys
            self._targets[slots[inserted]] = targets[inserted]
            keys, targets = keys[~inserted], targets[~inserted]

    def _allocate(self, capacity: int) -> None:
        self._keys = np.full(capacity, _EMPTY_SLOT, np.uint64)
        self._targets = np.zeros((capacity, 2), np.int32)

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up keys by linear probing.

        Returns each key's matching or first empty slot, and the indices of the missing keys.
        """
        slot_mask = len(self._keys) - 1
        slots = (extend_hash(keys, 1) >> (64 - slot_mask.bit_length())).view(np.int64)
        initial_misses = probing = np.flatnonzero(self._keys[slots] != keys)
        while len(probing):
            stored_keys = self._keys[slots[probing]]
            probing = probing[
                (stored_keys != _EMPTY_SLOT) & (stored_keys != keys[probing])
            ]
            slots[probing] = (slots[probing] + 1) & slot_mask
        return slots, initial_misses[self._keys[slots[initial_misses]] == _EMPTY_SLOT]

    def _transition(self, source: int, symbol: int) -> tuple[int, int]:
        """Return the next state id and the number of tokens finalised by reading `symbol`."""
        special_prefix, char_class, buffer, pending = self.states[source]
        special_prefix, char_class, buffer, outputs = self._split(
            special_prefix, char_class, buffer, symbol
        )
        emitted = 0
        for item in outputs:
            if item == _SPECIAL:
                emitted += 1
            elif item == _WORD_END:
                emitted = emitted + self._boundaries(pending).bit_count()
                pending = b""
            else:
                pending += item.encode()

        # For any continuation, some token either starts at the end of the pending bytes or spans
        # it, and the bytes before that token merge independently of the rest. A boundary is final
        # if it occurs for every possible start of that token.
        final_mask = self._boundaries(pending)
        for start in range(len(pending)):
            if final_mask and pending[start:] in self._unfinished:
                final_mask &= self._boundaries(pending[:start])
        target = self.number(
            (special_prefix, char_class, buffer, pending[final_mask.bit_length() :])
        )
        return target, emitted + final_mask.bit_count()

    def _boundaries(self, word: bytes) -> int:
        """Return a bitmask marking the last byte of each token in `word`."""
        ends = accumulate(map(len, merge_bytes(word, self._rules.merges)))
        return sum(1 << end for end in ends) >> 1

    def _split(
        self, special_prefix: str, char_class: int | None, buffer: str, symbol: int
    ) -> tuple:
        """Advance the first two stages, returning their next state and the input for BPE merging."""
        specials, outputs = self._rules.specials, []
        special_prefix += "" if symbol == END_OF_TEXT else chr(symbol)
        while special_prefix:
            if symbol != END_OF_TEXT and any(
                token != special_prefix and token.startswith(special_prefix)
                for token in specials
            ):
                break
            special = max(
                filter(special_prefix.startswith, specials), key=len, default=""
            )
            char_class, buffer, items = _split_step(
                char_class, buffer, "" if special else special_prefix[0]
            )
            outputs += [*items, _SPECIAL] if special else items
            special_prefix = special_prefix[len(special) or 1 :]
        if symbol == END_OF_TEXT:
            char_class, buffer, items = _split_step(char_class, buffer, "")
            outputs += items
        return special_prefix, char_class, buffer, outputs


def _split_step(
    char_class: int | None, buffer: str, char: str
) -> tuple[int | None, str, list]:
    """Advance the byte-level pre-tokenizer pattern by one character. An empty string ends the text."""
    next_class = kind_of(char) if char else None
    next_class = OTHER if next_class == MARK else next_class
    if buffer.startswith("'"):
        candidate = buffer + char
        if candidate in CONTRACTIONS:
            return None, "", [candidate, _WORD_END]
        if char and any(
            contraction.startswith(candidate) for contraction in CONTRACTIONS
        ):
            return None, candidate, []
        char_class = OTHER
        outputs = ["'"]
        replay_chars = [*buffer[1:], char]
    elif buffer and next_class == SPACE:
        return SPACE, char, [buffer]
    elif buffer and not char:
        return None, "", [buffer, _WORD_END]
    elif buffer == " ":
        return next_class, "", [_WORD_END, buffer + char]
    elif buffer:
        char_class = None
        outputs = [_WORD_END, buffer]
        replay_chars = [char]
    elif char and next_class == char_class:
        return char_class, "", [char]
    elif next_class == SPACE or char == "'":
        return None, char, [_WORD_END]
    else:
        return next_class, "", [_WORD_END, char]
    buffer = ""
    for replay_char in replay_chars:
        char_class, buffer, items = _split_step(char_class, buffer, replay_char)
        outputs += items
    return char_class, buffer, outputs
