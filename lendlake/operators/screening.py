"""Validate incoming rows against a table's declared constraints and record rejection reasons."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.functions.logic import any_of
from lendlake.functions.text import trim_excess_padding, exceeds_length
from lendlake.operators.integrity import select_parent_keys
from lendlake.operators.lookup import flag_matches, lookup_join
from lendlake.operators.sizes import materialise_for_size_estimate
from lendlake.schema import REASON, TableSpec
from lendlake.sources.tables import Tables


@dataclass(frozen=True)
class RowValidator:
    """Applies validation rules to incoming rows. Each row keeps its first rejection reason.

    Start with `validate_rows`, chain the rules in order of precedence, and read `rows`.
    """

    rows: DataFrame
    spec: TableSpec
    order: str
    offered: DataFrame

    def refuse(self, reason: str, condition: Column) -> RowValidator:
        first_reason = F.coalesce(REASON, F.when(condition, reason))
        return replace(self, rows=self.rows.withColumn(REASON, first_reason))

    def refuse_long_text(self, *columns: str) -> RowValidator:
        """Trim excess padding in `columns` (default: all); reject rows still over a length limit."""
        limits = {
            column: self.spec.limits[column] for column in columns or self.spec.limits
        }
        trimmed = {
            column: trim_excess_padding(F.col(column), limit)
            for column, limit in limits.items()
        }
        too_long = any_of(
            exceeds_length(column, limit) for column, limit in limits.items()
        )
        rows = self.refuse("too_long", too_long).rows
        return replace(
            self,
            rows=rows.withColumns(trimmed),
            offered=self.offered.withColumns(trimmed),
        )

    def refuse_null_keys(self) -> RowValidator:
        return self.refuse("null_key", F.col(self.spec.key).isNull())

    def refuse_missing_values(self) -> RowValidator:
        required_cols = [field.name for field in self.spec.fields if field.required]
        return self.refuse(
            "not_null", any_of(F.col(name).isNull() for name in required_cols)
        )

    def refuse_stored_keys(self, db: Tables) -> RowValidator:
        existing_keys = db[self.spec].select(self.spec.key)
        return self._refuse_by_match("duplicate_key", existing_keys, found=True)

    def refuse_repeated_keys(self, count_refused: bool = False) -> RowValidator:
        """Reject duplicate keys of an earlier valid row, or any earlier row if `count_refused`."""
        key = self.spec.key
        candidates = self.offered if count_refused else get_accepted_rows(self.rows)
        first_occurrences = materialise_for_size_estimate(
            candidates.groupBy(key)
            .agg(F.min(self.order).alias("_first"), F.count("*").alias("_rows"))
            .filter(F.col("_rows") > 1)
            .drop("_rows")
        )
        rows = lookup_join(
            self.rows,
            first_occurrences,
            key,
            spread_by=self.order,
            keys_from=self.offered,
        )
        is_duplicate = F.col(self.order) > F.col("_first")
        return (
            replace(self, rows=rows)
            .refuse("duplicate_key", is_duplicate)
            ._without("_first")
        )

    def refuse_orphans(
        self, db: Tables, columns: Sequence[str] | None = None
    ) -> RowValidator:
        """Reject rows with a non-null foreign key, among `columns` if given, that has no parent."""
        validator = self
        for foreign_key in self.spec.links:
            if columns is None or foreign_key.column in columns:
                parent_keys = select_parent_keys(db[foreign_key.parent], foreign_key)
                validator = validator._refuse_by_match(
                    "orphan", parent_keys, found=False
                )
        return validator

    def _refuse_by_match(
        self, reason: str, keys_df: DataFrame, found: bool
    ) -> RowValidator:
        skew_options = {"spread_by": self.order, "keys_from": self.offered}
        rows = flag_matches(
            self.rows, keys_df, "_found", usually=not found, **skew_options
        )
        return (
            replace(self, rows=rows)
            .refuse(reason, F.col("_found") == found)
            ._without("_found")
        )

    def _without(self, column: str) -> RowValidator:
        return replace(self, rows=self.rows.drop(column))


def validate_rows(
    df: DataFrame, spec: TableSpec, order_col: str, keys_from: DataFrame | None = None
) -> RowValidator:
    """Create a validator for `df` against `spec`. `order_col` is unique and sets row precedence.

    `keys_from` is used in place of `df` to detect hot keys, as in `lookup_join`.
    """
    if REASON not in df.columns:
        df = df.withColumn(REASON, F.lit(None).cast("string"))
    return RowValidator(df, spec, order_col, df if keys_from is None else keys_from)


def get_accepted_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REASON).isNull()).drop(REASON)


def get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter(F.col(REASON).isNotNull())
