"""First/last rows, row numbers, lag/lead and running totals without unbounded window partitions."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlake.operators.lookup import lookup_join
from lendlake.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in these low bits and the partition id above.
_ROW_BITS = 33
# Number of rows per block, which bounds the size of a window partition.
ROWS_PER_BLOCK = 4_096


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same columns, matching the columns by name."""
    return reduce(DataFrame.unionByName, dfs)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`. Each task shuffles only one row per key."""
    return _extreme_per_key(rows, keys, order_by, F.min)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. Each task shuffles only one row per key."""
    return _extreme_per_key(rows, keys, order_by, F.max)


def _extreme_per_key(rows: DataFrame, keys, order_by, agg_func) -> DataFrame:
    other_cols = [column for column in rows.columns if column not in (*keys, *order_by)]
    aggregated = rows.groupBy(*keys).agg(
        agg_func(F.struct(*order_by, *other_cols)).alias("_chosen")
    )
    return aggregated.select(*keys, "_chosen.*").select(rows.columns)


def assign_serial(
    rows: DataFrame, order_by: Sequence[Column | str], output_col: str, start: int = 1
) -> DataFrame:
    """Number rows consecutively from `start`. `order_by` must uniquely identify each row.

    Each task sorts and numbers one range partition. Range boundaries are sampled, so the result is
    materialized before the partition sizes, one count per task, are accumulated into offsets.
    """
    partitioned = rows.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    indexed = materialize(
        partitioned.withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_BITS).cast("int")
    partition_sizes = dict(indexed.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=start)
    )
    offset = F.expr(f"array({offsets})")[partition_id]
    return indexed.withColumn(
        output_col, offset + row_index_in_partition(F.col(output_col))
    )


def row_number_by_key(
    rows: DataFrame, key: str, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Number the rows of each non-null key from 1, like `row_number` but safe for skewed keys."""
    numbered = assign_serial(rows, [key, *order_by], output_col)
    first_serials = numbered.groupBy(key).agg(F.min(output_col).alias("_first"))
    joined = lookup_join(numbered, first_serials, key, spread_by=output_col)
    return joined.withColumn(output_col, F.col(output_col) - F.col("_first") + 1).drop(
        "_first"
    )


def row_index_in_partition(row_id: Column) -> Column:
    """Extract the zero-based index within the partition from a `monotonically_increasing_id`."""
    return row_id.bitwiseAND((1 << _ROW_BITS) - 1)


def with_offset_values(
    numbered: DataFrame, serial: str, offset: int, **columns: str
) -> DataFrame:
    """Add values from the row `offset` positions away in a gapless `serial`, as new_name="column".

    This replaces `lag` and `lead` where a window partition may be too large for one task. The
    rows are split into blocks, and boundary rows are replicated to the adjacent block.
    """
    own_block, target_block = (
        F.floor((F.col(serial) - shift) / ROWS_PER_BLOCK) for shift in (0, offset)
    )
    block_window = Window.partitionBy("_block").orderBy(serial)
    return (
        numbered.withColumn("_block", F.explode(F.sequence(own_block, target_block)))
        .withColumns(
            {
                name: F.lead(column, offset).over(block_window)
                for name, column in columns.items()
            }
        )
        .filter(F.col("_block") == own_block)
        .drop("_block")
    )


def with_running_aggregate(
    rows: DataFrame,
    key: str,
    position_col: str,
    agg_func: Callable[[Column | str], Column],
    *,
    own_row: bool = True,
    **values: Column,
) -> DataFrame:
    """Add the running max, min or sum of each value per key, ordered by numeric `position_col`.

    A key may have too many rows for one task, so its rows are split into blocks. Each block gets
    an extra first row that holds the aggregate of all preceding blocks.
    """
    block_id = F.floor(F.col(position_col) / ROWS_PER_BLOCK)
    blocked = rows.withColumns({**values, "_block": block_id})
    preceding_blocks = (
        Window.partitionBy(key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_rows = blocked.groupBy(key, "_block").agg(
        *[
            agg_func(agg_func(name)).over(preceding_blocks).alias(name)
            for name in values
        ]
    )
    block_window = Window.partitionBy(key, "_block").orderBy(
        F.asc_nulls_first(position_col)
    )
    running_window = block_window.rowsBetween(
        Window.unboundedPreceding, 0 if own_row else -1
    )
    return (
        blocked.unionByName(carry_rows, allowMissingColumns=True)
        .withColumns({name: agg_func(name).over(running_window) for name in values})
        .dropna(subset=position_col)
        .drop("_block")
    )
