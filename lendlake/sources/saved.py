"""Results saved as named tables, which later sessions can discover from the folder alone.

A run writes a marker file for each table it saves or drops. For each name, the latest published
marker takes precedence. Dropping a table is a soft delete: no files are removed.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import SparkSession

from lendlake.errors import Refusal
from lendlake.schema import ALL_TABLES
from lendlake.sources import files
from lendlake.sources.runs import Run

_SAVED, _DROPPED = "_SAVED-", "_DROPPED-"


def saved_name(name: str) -> str:
    """Lowercase a saved table's name, rejecting declared table names and invalid identifiers."""
    if name.lower() in (spec.name for spec in ALL_TABLES):
        raise Refusal(f"{name} is the name of a declared table.")
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise Refusal(
            f"{name} is not a letter followed by letters, digits and underscores."
        )
    return name.lower()


def mark_saved(run: Run, name: str) -> None:
    run.note(_SAVED + name)


def mark_dropped(run: Run, name: str) -> None:
    run.note(_DROPPED + name)


def get_saved_table_paths(
    spark: SparkSession, folders: Sequence[str]
) -> dict[str, str | None]:
    """Map each saved table to its path, or None if dropped. `folders` must be newest first."""
    paths: dict[str, str | None] = {}
    for folder in reversed(folders):
        paths |= dict.fromkeys(files.list_suffixes(spark, folder, _DROPPED))
        for name in files.list_suffixes(spark, folder, _SAVED):
            paths[name] = f"{folder}/{name}.parquet"
    return paths
