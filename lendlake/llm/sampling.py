"""Holdout splitting and deterministic sampling of training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.errors import Refusal

MAX_STRATA = 256
# Oversample slightly in the hash filter so that a sample rarely falls short of the requested size.
_OVERSAMPLING_FACTOR = 1.2
_HASH_BUCKETS = 1 << 40


def held_out(id_column: str = "doc_id") -> Column:
    """Return a predicate for the 20% holdout set, which is excluded from all training.

    A document is held out if the CRC32 of its id as a string is 0 modulo 5, or if its id is null.
    """
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 5 == 0, F.lit(True))


def bounded_sample(
    df: DataFrame, size: int, key: str, per: str | None = None
) -> DataFrame:
    """Sample at most `size` distinct rows, either overall or per non-null value of column `per`.

    Rows are selected by a hash of `key`, so the sample is independent of partitioning and
    duplicates do not displace other rows. A filter in the scan first reduces the input to roughly
    the requested size.
    """
    stratum = F.col(per).cast("string") if per else F.lit("")
    counts = dict(
        df.filter(stratum.isNotNull()).groupBy(stratum).count().take(MAX_STRATA + 1)
    )
    if len(counts) > MAX_STRATA:
        raise Refusal(f"{per} has more than {MAX_STRATA} different values.")
    if not counts:
        return df.limit(0)
    fractions = [_OVERSAMPLING_FACTOR * size / count for count in counts.values()]
    fraction = F.map_from_arrays(F.lit(list(counts)), F.lit(fractions))[stratum]
    hash_bucket = F.pmod(F.xxhash64(key), F.lit(_HASH_BUCKETS))
    candidates_df = df.filter(hash_bucket < fraction * _HASH_BUCKETS).distinct()
    if not per:
        return candidates_df.orderBy(hash_bucket).limit(size)
    row_number = F.row_number().over(Window.partitionBy(per).orderBy(hash_bucket))
    return (
        candidates_df.withColumn("_place", row_number)
        .filter(F.col("_place") <= size)
        .select(df.columns)
    )
