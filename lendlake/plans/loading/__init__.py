"""Data ingestion and export: initial load, text file imports, CSV export and backups."""

from lendlake.plans.loading.backups import back_up_tables, restore_tables
from lendlake.plans.loading.export import export_csv_files
from lendlake.plans.loading.imports import (
    import_csv_files,
    import_insert_scripts,
    load_member_values,
    read_books_csv,
)
from lendlake.plans.loading.reconcile import reconcile_returns_csv
from lendlake.plans.loading.setup import (
    bucket_loan_tables,
    create_and_load_tables,
    explore_tables,
)
from lendlake.plans.loading.slips import insert_fine_slips, insert_return_slips

__all__ = [
    "back_up_tables",
    "bucket_loan_tables",
    "create_and_load_tables",
    "explore_tables",
    "export_csv_files",
    "import_csv_files",
    "import_insert_scripts",
    "insert_fine_slips",
    "insert_return_slips",
    "load_member_values",
    "read_books_csv",
    "reconcile_returns_csv",
    "restore_tables",
]
