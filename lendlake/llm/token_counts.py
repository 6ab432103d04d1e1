"""Exact token counts without materialising tokens, using a transducer vectorised over text chunks.

A chunk's entry state depends on the previous chunk and is not known in advance. Each chunk is
therefore summarised as a map from entry states to exit states and token counts, and a prefix scan
composes the maps (Ladner and Fischer, 1980; Mytkowicz, Musuvathi and Schulte, 2014).
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.tasks import lengths_to_offsets, apply_text_udf, sanitise_text
from lendlake.llm.transducer import END_OF_TEXT, START_STATE, CountingTransducer
from lendlake.llm.vocabulary import ByteLevelRules

CHUNK_LENGTH = 256
CHUNKS_PER_SCAN = 1 << 13
# Maximum number of compiled transitions that a worker caches between scans.
MAX_TRANSITIONS = 1_000_000
# Number of preceding symbols used to predict a chunk's entry state.
_LOOKBACK_LENGTH = 24


def count_tokens(docs: DataFrame, tokenizer_path: str | Path) -> DataFrame:
    """Add `n_bytes` and `n_tokens` for each `text`, matching the tokenizers library's counts.

    The file must define a plain byte-level BPE tokenizer. No special tokens are added, and a
    special token that appears in the text counts as one token. No shuffle is needed.

    Null or empty text has a count of 0, and long text is simply split into more chunks. All rows
    are preserved regardless of id, and existing `n_bytes` and `n_tokens` columns are overwritten.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if ByteLevelRules.parse(tokenizer_json) is None:
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer.")
    definition = spark.sparkContext.broadcast(tokenizer_json)
    n_tokens = apply_text_udf(
        spark,
        lambda texts: count_batch_tokens(_compile_transducer(definition.value), texts),
        "long",
    )
    n_bytes = F.octet_length(sanitise_text()).cast("long")
    return docs.withColumns({"n_bytes": n_bytes, "n_tokens": n_tokens})


def count_batch_tokens(transducer: CountingTransducer, texts: pa.Array) -> pa.Array:
    """Count the tokens in each text by differencing the cumulative count at text boundaries."""
    # Pad each text to whole chunks with at least one END_OF_TEXT, which resets to START_STATE.
    chunk_offsets = lengths_to_offsets(
        pc.utf8_length(texts).to_numpy() // CHUNK_LENGTH + 1
    )
    symbols = np.full(chunk_offsets[-1] * CHUNK_LENGTH, END_OF_TEXT, np.uint32)
    for start, text in zip(chunk_offsets * CHUNK_LENGTH, texts.to_pylist()):
        symbols[start : start + len(text)] = np.frombuffer(
            text.encode("utf-32-le"), "<u4"
        )
    chunks = symbols.reshape(-1, CHUNK_LENGTH)

    cumulative_counts = np.zeros(len(chunks) + 1, np.int64)
    state = START_STATE
    for scan_start in range(0, len(chunks), CHUNKS_PER_SCAN):
        if transducer.transitions > MAX_TRANSITIONS:
            transducer.forget()
        columns = np.ascontiguousarray(
            chunks[scan_start : scan_start + CHUNKS_PER_SCAN].T
        )
        exit_states, next_indices, counts = _build_state_maps(
            transducer, columns, transducer.number(state)
        )
        entry_indices, totals = _prefix_scan(next_indices, counts)
        cumulative_counts[scan_start + 1 :][: len(totals)] = (
            cumulative_counts[scan_start] + totals
        )
        state = transducer.states[exit_states[-1, entry_indices[-1]]]
    return pa.array(np.diff(cumulative_counts[chunk_offsets]))


def _build_state_maps(
    transducer: CountingTransducer, columns: np.ndarray, initial_state: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a state map for each chunk.

    For each chunk and entry state, returns the exit state, that state's index in the next chunk's
    map, and the token count.

    A map only needs to cover the exit states of the previous map. It starts with one predicted
    state, which is almost always correct, and entries are added until none are missing. A missing
    state is added to an exponentially growing number of subsequent chunks, because long repetitive
    input propagates the same state across many chunks.
    """
    predicted_states, _ = transducer.run(
        np.zeros(columns.shape[1] - 1, np.int32), columns[-_LOOKBACK_LENGTH:, :-1]
    )
    entry_states = np.append(initial_state, predicted_states)[:, None]
    exit_states, counts = (
        result[:, None] for result in transducer.run(entry_states[:, 0], columns)
    )
    lookahead = 1
    while True:
        next_indices = np.where(exit_states[:-1] < 0, 0, -1)
        for entry_index in range(entry_states.shape[1]):
            next_indices[exit_states[:-1] == entry_states[1:, [entry_index]]] = (
                entry_index
            )
        unmatched_chunks, entry_index = np.nonzero(next_indices < 0)
        if not len(unmatched_chunks):
            return (
                exit_states,
                np.vstack([next_indices, np.zeros_like(exit_states[:1])]),
                counts,
            )
        new_states = np.full(len(entry_states) + lookahead, -1)
        for distance in range(lookahead, 0, -1):
            new_states[unmatched_chunks + distance] = exit_states[
                unmatched_chunks, entry_index
            ]
        new_states = new_states[: len(entry_states)]
        rerun_chunks = np.flatnonzero(new_states >= 0)
        results = np.full((2, len(entry_states)), -1)
        results[:, rerun_chunks] = transducer.run(
            new_states[rerun_chunks], columns[:, rerun_chunks]
        )
        entry_states, exit_states, counts = map(
            np.column_stack,
            zip((entry_states, exit_states, counts), (new_states, *results)),
        )
        lookahead = min(2 * lookahead, len(entry_states))


def _prefix_scan(
    next_indices: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each chunk's actual entry index and inclusive cumulative count, in log2(n) steps."""
    stride = 1
    while stride < len(next_indices):
        gather_indices = next_indices[:-stride].copy()
        counts[stride:] = counts[:-stride] + np.take_along_axis(
            counts[stride:], gather_indices, axis=1
        )
        next_indices[stride:] = np.take_along_axis(
            next_indices[stride:], gather_indices, axis=1
        )
        stride *= 2
    return np.append(0, next_indices[:-1, 0]), counts[:, 0]


@lru_cache(maxsize=1)
def _compile_transducer(definition: str) -> CountingTransducer:
    return CountingTransducer(ByteLevelRules.parse(definition))
