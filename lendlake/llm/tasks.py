"""Helpers for processing text with Arrow inside Spark tasks, in slices of bounded byte size."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from lendlake.sources import files
from lendlake.sources.scratch import get_shared_folder

# Target bytes of text that a task processes at once. A single larger text is never split.
SLICE_BYTES = 4 << 20
# Smaller target for feature extraction, as features use about 40x the memory of their text.
_FEATURE_SLICE_BYTES = 1 << 20


@cache
def ship_package(spark: SparkSession) -> None:
    """Ship this package to the session's Python workers, unless it was loaded from an archive."""
    package_dir = Path(__file__).parent.parent
    if not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{get_shared_folder(spark)}/{package_dir.name}-{uuid.uuid4().hex}.zip"
    files.create(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.qualify_path(spark, path))


def sanitise_text(column: Column | str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply `func` to the sanitised `text` column as an Arrow UDF, one slice at a time."""
    ship_package(spark)

    @F.arrow_udf(return_type)
    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = _iter_text_slices(texts, _FEATURE_SLICE_BYTES)
        return pa.concat_arrays([func(texts[row_slice]) for row_slice in slices])

    return apply_in_slices(sanitise_text())


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about SLICE_BYTES of `text`."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _iter_text_slices(batch["text"], SLICE_BYTES)
    )


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return contiguous slices whose total weight, excluding the last item, is below `limit`."""
    split_points = (
        np.flatnonzero(np.diff(lengths_to_offsets(weights)[:-1] // limit)) + 1
    )
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_points.tolist(), len(weights)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to Arrow-style offsets: the start of each list, then the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flattened list array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_numpy_arrays(list_array: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert a column of numeric lists to one NumPy array per row."""
    values = pc.list_flatten(list_array).to_numpy()
    offsets = lengths_to_offsets(pc.list_value_length(list_array).to_numpy())
    return [values[start:end] for start, end in pairwise(offsets.tolist())]


def _iter_text_slices(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Yield slices of about `target_bytes`, then release unused memory from the Arrow pool."""
    yield from slice_by_weight(pc.binary_length(texts).to_numpy(), target_bytes)
    pa.default_memory_pool().release_unused()
