"""Correct data entry errors where the intended value is unambiguous."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.concurrency import map_concurrently
from lendlake.functions.text import folded
from lendlake.operators.changes import update_where
from lendlake.operators.integrity import build_check, run_checks, select_parent_keys
from lendlake.operators.lookup import filter_distinct_keys, lookup_join
from lendlake.operators.ordering import first_per_key
from lendlake.policy import AVAILABLE, LENT_OUT
from lendlake.schema import BOOKS, LOANS, ForeignKey, TableSpec
from lendlake.sources.runs import Run, TargetPath, start_run
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, Tables, open_tables


def repair_loan_references(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Repair mistyped member, ISBN and employee foreign keys on loans.

    Orphaned loans are excluded from most reports. An unmatched ID is replaced if it matches exactly
    one parent key, ignoring case, spaces and hyphens. Writes `issued_status` and returns each
    repair's `column_name`, `old_value` and `new_value`.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "repair_loan_references") as run:
        loans = db[LOANS]
        for corrections in map_concurrently(
            spark, lambda fk: _find_key_corrections(db, fk), LOANS.links
        ):
            join_key = corrections.columns[0]
            loans = lookup_join(
                loans, corrections, join_key, spread_by=LOANS.key, keys_from=db[LOANS]
            )
        return _apply_corrections(run, LOANS, loans, [fk.column for fk in LOANS.links])


def standardize_books(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Standardize availability flags and categories that differ only in case or whitespace.

    Otherwise, a book flagged 'Yes' cannot be lent, and reports group 'history' separately from
    'History'. Each category uses its most frequent spelling. Writes `books` and returns each
    change's `column_name`, `old_value` and `new_value`.
    """
    db = open_tables(spark, source)
    normalized_status = F.when(
        folded("status").isin(AVAILABLE, LENT_OUT), folded("status")
    )
    with start_run(db, target, "standardize_books") as run:
        books = lookup_join(
            db[BOOKS],
            _get_canonical_categories(db[BOOKS]),
            "category",
            spread_by="isbn",
        )
        return _apply_corrections(
            run,
            BOOKS,
            books.withColumn(_corrected_column_name("status"), normalized_status),
            ["category", "status"],
        )


def _apply_corrections(
    run: Run, spec: TableSpec, df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Write the table with any available corrections applied, then write and return a change log."""
    repaired, checks = df, []
    for column in columns:
        old = F.col(column)
        new = F.col(_corrected_column_name(column))
        repaired = update_where(repaired, old != new, {column: new})
        change = {"column_name": F.lit(column), "old_value": old, "new_value": new}
        checks.append(build_check(old != new, **change))
    repairs = run_checks(df, [spec.key], checks)
    return run.write_all(
        {spec.name: repaired.select(spec.columns), "repairs": repairs}
    )["repairs"]


def _find_key_corrections(db: Tables, fk: ForeignKey) -> DataFrame:
    """Map each orphaned foreign key value to the parent key it uniquely matches once normalized."""
    parent_keys = select_parent_keys(db[fk.parent], fk)
    unambiguous = (
        parent_keys.groupBy(_normalize_key(fk.column).alias("bare"))
        .agg(
            F.count("*").alias("keys"),
            F.min(fk.column).alias(_corrected_column_name(fk.column)),
        )
        .filter((F.col("keys") == 1) & (F.col("bare") != ""))
    )
    unmatched = filter_distinct_keys(db[LOANS], parent_keys, known=False).withColumn(
        "bare", _normalize_key(fk.column)
    )
    return materialize(
        unmatched.join(unambiguous, "bare").select(
            fk.column, _corrected_column_name(fk.column)
        )
    )


def _get_canonical_categories(books: DataFrame) -> DataFrame:
    """Map each category to its most frequent spelling, breaking ties by code point order."""
    negated_counts = books.groupBy("category").agg((-F.count("*")).alias("rarity"))
    spellings = (
        materialize(negated_counts)
        .withColumn("name", folded("category"))
        .filter("name != ''")
    )
    canonical = first_per_key(spellings, ["name"], ["rarity", "category"]).select(
        "name", F.col("category").alias(_corrected_column_name("category"))
    )
    return materialize(
        spellings.join(canonical, "name").select(
            "category", _corrected_column_name("category")
        )
    )


def _normalize_key(column: str) -> Column:
    return F.translate(F.lower(column), " -", "")


def _corrected_column_name(column: str) -> str:
    return f"meant_{column}"
