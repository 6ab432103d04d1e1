"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985)."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lendlake.llm.encoding import make_document_encoder
from lendlake.llm.tasks import to_numpy_arrays, split_batches, sanitise_text

ID_BYTES = 4
# Size class for sequences with no fixed piece count, built from very short or leftover pieces.
MIXED_CLASS = 0

_SEQUENCE_SCHEMA = """size_class int, n_tokens long, ids binary,
    pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"""
_TOKENS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class HarmonicClasses:
    """Size classes for harmonic bin packing.

    Class k covers lengths in (capacity / (k + 1), capacity / k], and each of its bins holds k
    pieces. Lengths that fit in a bin at least `classes` times belong to MIXED_CLASS. A piece whose
    length would leave more than `max_padding` of its bin empty is split at the maximum length of
    the next class, which fills bins with minimal padding. With `max_padding` set to 1, only
    documents longer than `capacity` are split.
    """

    capacity: int = 2048
    classes: int = 32
    max_padding: float = 1 / 32

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.classes < 2 or not 0 <= self.max_padding <= 1:
            raise ValueError(f"{self} cannot hold any document.")

    def class_of(self, length: int) -> int:
        pieces_per_bin = self.capacity // length
        return pieces_per_bin if pieces_per_bin < self.classes else MIXED_CLASS

    def cut(self, doc_tokens: int) -> Iterator[tuple[int, int]]:
        """Split a document into pieces, yielding the start and length of each."""
        start = 0
        while start < doc_tokens:
            length = min(doc_tokens - start, self.capacity)
            size_class = self.class_of(length)
            if (
                size_class != MIXED_CLASS
                and size_class * length < (1 - self.max_padding) * self.capacity
            ):
                length = self.capacity // (size_class + 1)
            yield start, length
            start += length


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str | Path,
    *,
    end_id: int,
    sizes: HarmonicClasses = HarmonicClasses(),
) -> DataFrame:
    """Tokenize documents and pack them into training sequences.

    Returns one row per sequence with `sequence_id`, `size_class`, `n_tokens`, `ids` and `pieces`.
    `ids` holds unpadded token ids as little-endian unsigned 32-bit integers. Each piece records its
    `doc_id`, its `start` within that document's `doc_tokens`, its `length` and its `offset` in the
    sequence.

    No shuffle is needed: each task packs its own partition, keeping one open bin per size class.
    Documents are processed in id order, so a retried task produces the same sequences. Sequence ids
    are unique but not consecutive.

    Null or empty text is encoded as just `end_id`, and long text is split into multiple pieces.
    Every row is packed, including rows with null or duplicate ids. Other columns are ignored, and
    empty input produces empty output.
    """
    encode = make_document_encoder(docs.sparkSession, tokenizer_path, end_id)
    schema = to_arrow_schema(StructType.fromDDL(_SEQUENCE_SCHEMA))

    def iter_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[_Piece]:
        for batch in split_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), to_numpy_arrays(encode(batch["text"]))
            ):
                for start, length in sizes.cut(len(ids)):
                    yield _Piece(
                        doc_id,
                        start,
                        len(ids),
                        ids[start : start + length].astype("<u4"),
                    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            closed_bin.as_row(size_class)
            for size_class, closed_bin in _fill_bins(iter_pieces(batches), sizes)
        )
        while batch_rows := list(islice(rows, _TOKENS_PER_BATCH // sizes.capacity + 1)):
            yield pa.RecordBatch.from_pylist(batch_rows, schema)

    return (
        docs.select(F.col("doc_id").cast("long"), sanitise_text().alias("text"))
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, _SEQUENCE_SCHEMA)
        .select(F.monotonically_increasing_id().alias("sequence_id"), "*")
    )


def unpack_pieces(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, each with its own slice of `ids`."""
    pieces_df = sequences_df.select(
        "sequence_id", "size_class", "ids", F.inline("pieces")
    )
    byte_start = F.col("offset") * ID_BYTES + 1
    byte_length = F.col("length") * ID_BYTES
    return pieces_df.withColumn(
        "ids", F.substring("ids", byte_start.cast("int"), byte_length.cast("int"))
    )


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray


@dataclass
class _Bin:
    pieces: list[_Piece] = field(default_factory=list)
    tokens: int = 0

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.tokens += len(piece.ids)

    def as_row(self, size_class: int) -> dict:
        piece_metadata, offset = [], 0
        for doc_id, start, doc_tokens, ids in self.pieces:
            piece_metadata.append((doc_id, start, len(ids), doc_tokens, offset))
            offset += len(ids)
        ids = b"".join(piece.ids for piece in self.pieces)
        return {
            "size_class": size_class,
            "n_tokens": offset,
            "ids": ids,
            "pieces": piece_metadata,
        }


def _fill_bins(
    pieces: Iterable[_Piece], sizes: HarmonicClasses
) -> Iterator[tuple[int, _Bin]]:
    """Pack pieces into bins, yielding each bin with its size class as soon as it is full.

    A class k bin is full at k pieces, and a MIXED_CLASS bin when the next piece does not fit.
    Pieces left in open bins at the end are repacked into MIXED_CLASS bins.
    """
    open_bins: dict[int, _Bin] = defaultdict(_Bin)
    for piece in pieces:
        size_class = sizes.class_of(len(piece.ids))
        if open_bins[size_class].tokens + len(piece.ids) > sizes.capacity:
            yield size_class, open_bins.pop(size_class)
        open_bins[size_class].add(piece)
        if len(open_bins[size_class].pieces) == size_class:
            yield size_class, open_bins.pop(size_class)
    remaining_pieces = [
        piece for open_bin in open_bins.values() for piece in open_bin.pieces
    ]
    for mixed_bin in _first_fit_decreasing(remaining_pieces, sizes.capacity):
        yield MIXED_CLASS, mixed_bin


def _first_fit_decreasing(pieces: list[_Piece], capacity: int) -> list[_Bin]:
    bins: list[_Bin] = []
    for piece in sorted(pieces, key=lambda piece: -len(piece.ids)):
        target_bin = next(
            (
                candidate
                for candidate in bins
                if candidate.tokens + len(piece.ids) <= capacity
            ),
            None,
        )
        if target_bin is None:
            bins.append(target_bin := _Bin())
        target_bin.add(piece)
    return bins
