"""Data quality checks for the declared constraints. Each check returns one row per violation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from lendlake.functions.records import is_out_of_range
from lendlake.functions.text import exceeds_length, unpadded_length
from lendlake.operators.lookup import flag_matches
from lendlake.schema import Field, ForeignKey, TableSpec


def check_primary_key(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return duplicate and null primary keys with their row counts."""
    key = F.col("row_key")
    return (
        df.groupBy(F.col(spec.key).cast("string").alias("row_key"))
        .agg(F.count("*").alias("row_count"))
        .filter(key.isNull() | (F.col("row_count") > 1))
        .select(
            F.lit(spec.name).alias("table_name"),
            key,
            F.when(key.isNull(), "null_key").otherwise("duplicate_key").alias("rule"),
            "row_count",
        )
    )


def check_foreign_key(
    df: DataFrame, spec: TableSpec, fk: ForeignKey, parent_df: DataFrame
) -> DataFrame:
    """Return orphan rows, whose non-null foreign key has no match in the parent table."""
    non_null_df = df.select(spec.key, fk.column).filter(F.col(fk.column).isNotNull())
    parent_keys = select_parent_keys(parent_df, fk)
    flagged_df = flag_matches(
        non_null_df, parent_keys, "known", usually=True, spread_by=spec.key
    )
    return flagged_df.filter(~F.col("known")).select(
        F.lit(spec.name).alias("table_name"),
        F.lit(fk.column).alias("column_name"),
        F.col(spec.key).cast("string").alias("row_key"),
        F.col(fk.column).alias("bad_value"),
    )


def check_length(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Report values that exceed their column's maximum length, ignoring trailing spaces."""
    checks = (
        build_check(
            exceeds_length(column, limit),
            column_name=F.lit(column),
            max_length=F.lit(limit),
            actual_length=unpadded_length(column),
        )
        for column, limit in spec.limits.items()
    )
    return run_checks(df, [spec.key], checks)


def not_null_checks(fields: Sequence[Field]) -> list[Column]:
    """Build checks for `run_checks` that flag nulls in required columns."""
    return [
        _build_value_check(F.col(field.name).isNull(), field, "not_null")
        for field in fields
        if field.required
    ]


def numeric_range_checks(fields: Sequence[Field]) -> list[Column]:
    """Build checks for `run_checks` that flag numeric strings that overflow their decimal type."""
    return [
        _build_value_check(
            is_out_of_range(F.col(field.name), field.type), field, "numeric_range"
        )
        for field in fields
        if isinstance(field.type, DecimalType)
    ]


def run_checks(
    df: DataFrame, passthrough_cols: Sequence[str], checks: Iterable[Column]
) -> DataFrame:
    """Run all checks in one scan. Each is a struct of output columns, or null if the row passes."""
    exploded_df = df.select(
        *passthrough_cols, F.explode(F.array(*checks)).alias("finding")
    )
    return exploded_df.filter(F.col("finding").isNotNull()).select(
        *passthrough_cols, "finding.*"
    )


def select_parent_keys(parent_df: DataFrame, fk: ForeignKey) -> DataFrame:
    """Select the parent table's primary key, aliased to the child's foreign key column."""
    return parent_df.select(F.col(fk.parent.key).alias(fk.column))


def build_check(is_violation: Column, **details: Column) -> Column:
    """Build a check for `run_checks` that reports `details` where `is_violation` is true."""
    return F.when(
        is_violation, F.struct(*[value.alias(name) for name, value in details.items()])
    )


def _build_value_check(is_violation: Column, field: Field, rule: str) -> Column:
    bad_value = F.col(field.name).cast("string")
    return build_check(
        is_violation,
        column_name=F.lit(field.name),
        rule=F.lit(rule),
        bad_value=bad_value,
    )
