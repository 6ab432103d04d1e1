"""Parsers for byte-level BPE tokenizer files."""

from __future__ import annotations

import base64
import json
import math
import os
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

Merges = dict[tuple[bytes, bytes], int]

_SINGLE_BYTES = [bytes([byte]) for byte in range(256)]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path to `name` in `folder`, which defaults to the TOKENIZER_DIR env variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR.")
    return Path(folder, name)


def merge_bytes(word: bytes, merges: Merges) -> list[bytes]:
    """Tokenize a short word with BPE, merging the lowest-rank pair first and the leftmost on ties."""
    parts = [_SINGLE_BYTES[byte] for byte in word]
    ranks = [merges.get(pair, math.inf) for pair in pairwise(parts)]
    while (min_rank := min(ranks, default=math.inf)) < math.inf:
        index = ranks.index(min_rank)
        parts[index] += parts.pop(index + 1)
        del ranks[index]
        if index < len(ranks):
            ranks[index] = merges.get((parts[index], parts[index + 1]), math.inf)
        if index:
            ranks[index - 1] = merges.get((parts[index - 1], parts[index]), math.inf)
    return parts


def split_at_merge_boundaries(word: str, prefixes: dict[bytes, bool]) -> list[str]:
    """Split a word at every character boundary that no vocabulary token spans.

    No merge can cross such a boundary, so tokenizing the parts gives the same tokens as tokenizing
    the whole word. `prefixes` is the result of `RankedTokens.prefixes`.
    """
    data = word.encode()
    split_points = []
    max_token_end = 0
    for start, byte in enumerate(data):
        if start >= max_token_end and byte & 0xC0 != 0x80:
            split_points.append(start)
        end = start + 2
        while (
            end <= len(data) and (is_token := prefixes.get(data[start:end])) is not None
        ):
            if is_token:
                max_token_end = max(max_token_end, end)
            end += 1
    return [
        data[start:end].decode() for start, end in pairwise([*split_points, len(data)])
    ]


@dataclass(frozen=True)
class RankedTokens:
    """Token ids from a BPE rank file, and the merge that produces each multi-byte token."""

    ids: dict[bytes, int]
    merges: Merges

    @classmethod
    def read(cls, path: str | Path) -> RankedTokens:
        """Read a file with a base64-encoded token and its rank on each line.

        Raises ValueError if the ranks could not have been produced by BPE training.
        """
        lines = map(bytes.split, filter(None, Path(path).read_bytes().splitlines()))
        ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        if not all(byte in ids for byte in _SINGLE_BYTES):
            raise ValueError(f"{path} has no token for some bytes.")
        merges: Merges = {}
        for token in sorted((token for token in ids if len(token) > 1), key=ids.get):
            parts = tuple(merge_bytes(token, merges))
            if len(parts) != 2:
                raise ValueError(
                    f"In {path}, {token!r} is not merged from two earlier tokens."
                )
            merges[parts] = ids[token]
        return cls(ids, merges)

    def prefixes(self) -> dict[bytes, bool]:
        """Map every token prefix to whether it is itself a token."""
        token_prefixes = (
            token[:end] for token in self.ids for end in range(1, len(token) + 1)
        )
        return {prefix: prefix in self.ids for prefix in token_prefixes}


@dataclass(frozen=True)
class ByteLevelRules:
    """The ranked merges, special tokens and token byte lengths from a `tokenizer.json`."""

    merges: Merges
    specials: tuple[str, ...]
    lengths: dict[int, int]

    @classmethod
    def parse(cls, definition: str) -> ByteLevelRules | None:
        """Parse a tokenizer definition, returning None unless it is plain byte-level BPE."""
        config = json.loads(definition)
        model = config["model"]
        added_tokens = config["added_tokens"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        unsupported_options = (
            "dropout",
            "continuing_subword_prefix",
            "end_of_word_suffix",
            "ignore_merges",
        )
        if (
            (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
            or config["normalizer"]
            or pre_tokenizer["add_prefix_space"]
            or not pre_tokenizer.get("use_regex", True)
            or any(map(model.get, unsupported_options))
            or any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        ):
            return None
        alphabet = _byte_alphabet()
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            tuple(part.translate(alphabet).encode("latin-1") for part in pair): rank
            for rank, pair in enumerate(pairs)
        }
        lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
        lengths |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        return cls(merges, tuple(token["content"] for token in added_tokens), lengths)


def _byte_alphabet() -> dict[int, int]:
    """Map the code points from U+0100 that encode space and non-printable bytes back to bytes."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, start=0x100))
