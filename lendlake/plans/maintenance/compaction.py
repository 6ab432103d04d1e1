"""Compact the stored tables into sorted files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.operators.profile import count_rows
from lendlake.schema import LOANS, STORED_TABLES, TableSpec
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.tables import TableSource, open_tables


def compact_tables(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Rewrite each stored table as sorted files, including all rows appended by earlier runs.

    Sorting enables data skipping: key lookups and loan date range queries can use file statistics
    to prune most files. Loans are sorted by date and the other tables by key. Returns each table's
    `rows_before` and `rows_after`, counted from the files.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "compact_tables") as run:
        compacted = run.write_all(
            {
                spec.name: db[spec].orderBy(_get_sort_columns(spec))
                for spec in STORED_TABLES
            }
        )
    original = {spec.name: db[spec] for spec in STORED_TABLES}
    return count_rows("table_name", rows_before=original, rows_after=compacted)


def _get_sort_columns(spec: TableSpec) -> list[str]:
    """Return the sort columns, always ending with the key so a skewed date is split across tasks."""
    return ["issued_date", spec.key] if spec == LOANS else [spec.key]
