"""Bulk inserts, updates and deletes. Each returns the new rows without writing to storage."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.errors import Refusal
from lendlake.functions.logic import any_of, is_distinct_from
from lendlake.functions.text import trim_excess_padding, exceeds_length
from lendlake.operators.integrity import check_primary_key
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import (
    assign_serial,
    first_per_key,
    last_per_key,
    union_all,
)
from lendlake.operators.screening import get_rejected_rows, validate_rows
from lendlake.operators.sizes import prune_by_keys
from lendlake.policy import BUSINESS_DATE
from lendlake.schema import REASON, TableSpec, get_child_tables
from lendlake.sources.tables import Tables


class ConstraintViolation(Refusal):
    """Raised when a change violates a constraint and is rejected in its entirety."""


def fill_defaults(
    df: DataFrame, spec: TableSpec, today: date = BUSINESS_DATE
) -> DataFrame:
    """Add missing columns with their default value, or null. Explicit nulls are preserved."""
    missing_fields = [field for field in spec.fields if field.name not in df.columns]
    return df.withColumns(
        {f.name: F.lit(f.default_on(today)).cast(f.type) for f in missing_fields}
    )


def assign_serial_keys(
    df: DataFrame, db: Tables, spec: TableSpec, order_by: Sequence[str]
) -> DataFrame:
    """Assign serial keys in `order_by` order, continuing from the table's maximum key."""
    max_key = db[spec].agg(F.max(spec.key)).first()[0]
    return assign_serial(df, order_by, spec.key, start=(max_key or 0) + 1)


def append_rows(db: Tables, spec: TableSpec, df: DataFrame) -> DataFrame:
    """Return the table with already validated rows appended."""
    return db[spec].unionByName(df.select(spec.columns))


def insert_rows(
    db: Tables, spec: TableSpec, df: DataFrame, today: date = BUSINESS_DATE
) -> Tables:
    """Insert all rows, or raise if any violates a constraint. Columns may be omitted."""
    return db.replace(
        {spec: append_rows(db, spec, validate_insert(db, spec, df, today))}
    )


def validate_insert(
    db: Tables, spec: TableSpec, df: DataFrame, today: date
) -> DataFrame:
    """Return the rows as an insert would store them, or raise if any violates a constraint."""
    _raise_on_unknown_columns(df.columns, spec)
    if spec.fields[0].serial and spec.key not in df.columns:
        df = assign_serial_keys(df, db, spec, df.columns)
    filled_df = fill_defaults(df, spec, today)
    validation = (
        validate_rows(
            filled_df.select([F.col(f.name).cast(f.type) for f in spec.fields]),
            spec,
            spec.key,
        )
        .refuse_long_text()
        .refuse_missing_values()
        .refuse_stored_keys(db)
        .refuse_orphans(db)
    )
    row_violations = get_rejected_rows(validation.rows).select(
        F.col(spec.key).cast("string"), REASON
    )
    key_violations = check_primary_key(validation.offered, spec).select(
        "row_key", "rule"
    )
    _raise_on_violations(
        row_violations.union(key_violations), f"Insert into {spec.name}"
    )
    return validation.offered.select(spec.columns)


def select_new_rows(
    target_df: DataFrame, source_df: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Return the first source row for each key not in the target (insert-if-absent)."""
    deduplicated_df = first_per_key(source_df, [key], [order_by])
    existing_keys = prune_by_keys(target_df.select(key), source_df.select(key))
    return deduplicated_df.join(existing_keys, key, "left_anti").select(
        target_df.columns
    )


def update_where(
    df: DataFrame, condition: Column, values: Mapping[str, object]
) -> DataFrame:
    """Set columns on rows matching `condition`. All values are evaluated against the old row."""
    return df.withColumns(
        {
            name: F.when(condition, value)
            .otherwise(F.col(name))
            .cast(df.schema[name].dataType)
            for name, value in values.items()
        }
    )


def update_rows(
    db: Tables, spec: TableSpec, condition: Column, values: Mapping[str, object]
) -> Tables:
    """Update all rows matching `condition`, or raise if the update violates a constraint."""
    _raise_on_unknown_columns(values, spec)
    if spec.key in values:
        raise ConstraintViolation(f"The key of {spec.name} cannot be updated.")
    limits = {name: limit for name, limit in spec.limits.items() if name in values}
    trimmed_values = {
        name: trim_excess_padding(F.lit(values[name]), limit)
        for name, limit in limits.items()
    }
    values = {**values, **trimmed_values}
    validation = (
        validate_rows(
            update_where(db[spec].filter(condition), condition, values), spec, spec.key
        )
        .refuse(
            "too_long",
            any_of(exceeds_length(name, limit) for name, limit in limits.items()),
        )
        .refuse_missing_values()
        .refuse_orphans(db, list(values))
    )
    _raise_on_violations(
        get_rejected_rows(validation.rows).select(spec.key, REASON),
        f"Update of {spec.name}",
    )
    return db.replace({spec: update_where(db[spec], condition, values)})


def update_by_key(target_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    """Overwrite matching rows with values from `updates_df`, nulls included. Its keys must be unique."""
    columns = [name for name in updates_df.columns if name != key]
    joined_df = target_df.join(
        updates_df.select(key, F.struct(*columns).alias("_new")), key, "left"
    )
    values = {name: F.col("_new")[name] for name in columns}
    return update_where(joined_df, F.col("_new").isNotNull(), values).select(
        target_df.columns
    )


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    key: str,
    order_by: str,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Upsert the latest source row for each key. Existing rows retain their `keep` columns.

    Adds an `action` column: 'inserted', 'updated' or 'unchanged'.
    """
    columns = [name for name in target_df.columns if name != key]
    latest_df = last_per_key(
        source_df.select(order_by, *target_df.columns), [key], [order_by]
    )
    old, new = F.col("_old"), F.col("_new")
    joined_df = target_df.select(key, F.struct(*columns).alias("_old")).join(
        latest_df.select(key, F.struct(*columns).alias("_new")), key, "full"
    )
    is_changed = any_of(
        is_distinct_from(old[name], new[name]) for name in columns if name not in keep
    )
    action = F.when(old.isNull(), "inserted").when(
        new.isNotNull() & is_changed, "updated"
    )

    def merge_column(name: str) -> Column:
        return (F.coalesce(old, new) if name in keep else F.coalesce(new, old))[
            name
        ].alias(name)

    return joined_df.select(
        key, *map(merge_column, columns), action.otherwise("unchanged").alias("action")
    )


def classify_deletes(db: Tables, spec: TableSpec, keys: DataFrame) -> DataFrame:
    """Determine the delete outcome for each distinct key. `keys` must have the table's key column.

    Returns the key; `outcome` ('not_found', 'refused' or 'deleted'); `blocking_rows`, the number of
    child rows that restrict the delete; and `cascaded_rows`, the number deleted by cascade.
    """
    # Aggregate before joining, so a hot key with many child rows costs no more than any other.
    key_sources = [(db[spec], spec.key, "stored")] + [
        (db[child], fk.column, "cascaded" if fk.cascades else "blocking")
        for child, fk in get_child_tables(spec)
    ]
    occurrences_df = union_all(
        df.select(F.col(column).alias(spec.key), F.lit(role).alias("role"))
        for df, column, role in key_sources
    )
    requested_df = keys.select(spec.key, F.lit("asked").alias("role"))
    role_counts = [
        F.count_if(F.col("role") == role).alias(role)
        for role in ("asked", "stored", "blocking", "cascaded")
    ]
    counts_df = (
        prune_by_keys(occurrences_df, keys)
        .unionByName(requested_df)
        .groupBy(spec.key)
        .agg(*role_counts)
    )
    exists = F.col("stored") > 0
    is_blocked = F.col("blocking") > 0
    return counts_df.filter(F.col("asked") > 0).select(
        spec.key,
        F.when(~exists, "not_found")
        .when(is_blocked, "refused")
        .otherwise("deleted")
        .alias("outcome"),
        F.when(exists, F.col("blocking")).otherwise(0).alias("blocking_rows"),
        F.when(exists & ~is_blocked, F.col("cascaded"))
        .otherwise(0)
        .alias("cascaded_rows"),
    )


def delete_cascade(
    db: Tables, spec: TableSpec, outcomes_df: DataFrame
) -> dict[TableSpec, DataFrame]:
    """Apply the deletes allowed by `classify_deletes`, with cascades, and return the affected tables."""
    deleted_keys = outcomes_df.filter(F.col("outcome") == "deleted").select(spec.key)
    updated_tables = {spec: db[spec].join(deleted_keys, spec.key, "left_anti")}
    for child, fk in get_child_tables(spec):
        if fk.cascades:
            updated_tables[child] = lookup_join(
                db[child],
                deleted_keys.toDF(fk.column),
                fk.column,
                "left_anti",
                spread_by=child.key,
            )
    return updated_tables


def delete_where(db: Tables, spec: TableSpec, condition: Column) -> Tables:
    """Delete all rows matching `condition`, or raise if a foreign key restricts any of the deletes."""
    outcomes_df = classify_deletes(
        db, spec, db[spec].filter(condition).select(spec.key)
    )
    blocked_df = outcomes_df.filter(F.col("outcome") == "refused").select(
        spec.key, F.lit("still_in_use")
    )
    _raise_on_violations(blocked_df, f"Delete from {spec.name}")
    return db.replace(delete_cascade(db, spec, outcomes_df))


def _raise_on_unknown_columns(columns: Iterable[str], spec: TableSpec) -> None:
    if unknown := [name for name in columns if name not in spec.columns]:
        raise ConstraintViolation(
            f"The table {spec.name} has no column {' or '.join(unknown)}."
        )


def _raise_on_violations(violations: DataFrame, operation: str) -> None:
    examples = [f"{key!r}: {reason}" for key, reason in violations.take(5)]
    if examples:
        raise ConstraintViolation(
            f"{operation} refused, for example {'; '.join(examples)}."
        )
