"""Detect hot keys and salt them to mitigate data skew."""

from __future__ import annotations

import math
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendlake.operators.sizes import estimate_size_bytes, get_shuffle_partitions

SALT_COLUMN = "_salt"

# A key is hot if its row count, estimated from a sample, exceeds HOT_ROWS. Only the hottest keys
# are salted; any other key has less than 1 / MAX_HOT_KEYS of the rows and is shuffled normally.
# Sampling affects only partitioning, never query results.
HOT_ROWS = 20_000
MAX_HOT_KEYS = 1_000
SAMPLE_SHARE = 0.01
# Salt buckets are sized so that this many add up to the row count of an average task.
SALTS_PER_TASK = 16


@dataclass(frozen=True)
class HotKeys:
    """Salting strategy. `salts` is the number of salt buckets per key: 1 unless the key is hot."""

    salts: Column

    def spread(self, rows: DataFrame, spread_by: Column | str) -> DataFrame:
        """Add a salt to each row. It is a hash of `spread_by`, so task retries are deterministic."""
        return rows.withColumn(SALT_COLUMN, F.pmod(F.hash(spread_by), self.salts))

    def repeat(self, table: DataFrame) -> DataFrame:
        """Replicate each row once per salt value of its key."""
        return table.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self.salts - 1))
        )


def find_hot_keys(keys: DataFrame) -> HotKeys | None:
    """Detect hot values of the key formed by all columns of `keys`, or return None if there are none.

    Salts are allocated in proportion to key frequency, about SALTS_PER_TASK per task in total.
    Samples are cached, so the same columns of the same files are sampled only once.
    """
    counts = dict(_sample_key_counts(_SampleRequest(keys, SAMPLE_SHARE, HOT_ROWS)))
    rows_per_salt = counts.pop(None, 0) / (
        SALTS_PER_TASK * get_shuffle_partitions(keys)
    )
    salts = {
        hashed: math.ceil(count / rows_per_salt)
        for hashed, count in counts.items()
        if count > rows_per_salt
    }
    if not salts:
        return None
    key_hash = _key_hash(keys)
    salts_by_hash = F.map_from_arrays(F.lit(list(salts)), F.lit(list(salts.values())))
    # Map lookups are linear scans, so rule out non-hot keys with a set membership test first.
    return HotKeys(
        F.when(key_hash.isin(list(salts)), salts_by_hash[key_hash]).otherwise(1)
    )


def gather(rows: DataFrame, keys: DataFrame, spread_by: Column | str) -> DataFrame:
    """Repartition by key and salt in one shuffle, splitting hot keys across partitions.

    `keys` holds the key columns, with a distribution representative of `rows`. Any grouping that
    includes them and SALT_COLUMN needs no further shuffle, and grouping by the key alone shuffles
    very little data.
    """
    hot_keys = find_hot_keys(keys) or HotKeys(F.lit(1))
    return hot_keys.spread(rows, spread_by).repartition(*keys.columns, SALT_COLUMN)


@dataclass(unsafe_hash=True)
class _SampleRequest:
    """Cache key for a sample. DataFrames are compared by semantic plan hash and estimated size."""

    keys: DataFrame = field(compare=False)
    share: float
    hot_rows: int
    plan: tuple[int, int] = field(init=False)

    def __post_init__(self) -> None:
        self.plan = self.keys.semanticHash(), estimate_size_bytes(self.keys)


@lru_cache(maxsize=64)
def _sample_key_counts(sample: _SampleRequest) -> list[Row]:
    """Return sampled row counts for the hottest key hashes, plus the total under a null hash."""
    return (
        sample.keys.sample(sample.share, seed=1)
        .rollup(_key_hash(sample.keys).alias("key_hash"))
        .count()
        .filter(F.col("count") > sample.hot_rows * sample.share)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )


def _key_hash(keys: DataFrame) -> Column:
    """Hash the key to handle null and composite keys uniformly. A collision only salts a non-hot key."""
    return F.xxhash64(*keys.columns)
