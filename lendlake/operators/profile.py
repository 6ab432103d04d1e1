"""Table-level row counts, column profiling and reconciliation."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.ordering import union_all


def count_rows(label_col: str, **measures: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows of named DataFrames: one row per name in `label_col`, and one column per measure.

    The count is 0 where a measure has no DataFrame for a name.
    """
    counts = union_all(
        df.select(F.lit(name), F.lit(measure), F.count("*")).toDF(
            label_col, "measure", "rows"
        )
        for measure, tables in measures.items()
        for name, df in tables.items()
    )
    totals = [
        F.sum(F.when(F.col("measure") == measure, F.col("rows")).otherwise(0)).alias(
            measure
        )
        for measure in measures
    ]
    return counts.groupBy(label_col).agg(*totals)


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts for every column in a single scan."""
    column_stats = [
        F.struct(
            F.lit(column).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(column).isNull()).alias("null_count"),
            F.count_distinct(column).alias("distinct_count"),
        )
        for column in df.columns
    ]
    return df.agg(F.array(*column_stats).alias("figures")).select(F.inline("figures"))


def row_digest(df: DataFrame) -> Column:
    """Hash all values of a row. `xxhash64` skips nulls, so null indicators are hashed too."""
    return F.xxhash64(*df.columns, *[F.isnull(column) for column in df.columns])


def compare_copies(original_df: DataFrame, copy_df: DataFrame, key: str) -> DataFrame:
    """Return one row of counts: `original` rows, `copy` rows, and rows `lacking` from the copy.

    Only each row's key and a digest of its values are shuffled.
    """
    digests = union_all(
        df.select(key, row_digest(df).alias("digest"), F.lit(side).alias("side"))
        for side, df in (("original", original_df), ("copy", copy_df))
    )
    side_counts = [
        F.count_if(F.col("side") == side).alias(side) for side in ("original", "copy")
    ]
    missing_count = F.greatest(F.col("original") - F.col("copy"), F.lit(0))
    return (
        digests.groupBy(key, "digest")
        .agg(*side_counts)
        .withColumn("lacking", missing_count)
        .agg(
            *[
                F.zeroifnull(F.sum(name)).alias(name)
                for name in ("original", "copy", "lacking")
            ]
        )
    )
