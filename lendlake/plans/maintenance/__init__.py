"""Table maintenance: apply insert, update and delete feeds, and refresh materialized counts."""

from lendlake.plans.maintenance.addresses import (
    address_at_loan,
    member_address_history,
    update_member_addresses,
)
from lendlake.plans.maintenance.archive import archive_settled_loans
from lendlake.plans.maintenance.compaction import compact_tables
from lendlake.plans.maintenance.counts import refresh_book_loan_counts
from lendlake.plans.maintenance.deletions import (
    delete_cascade_fines,
    delete_loans,
    delete_unreferenced_rows,
)
from lendlake.plans.maintenance.intake import (
    insert_book_batches,
    insert_books_if_absent,
    upsert_books,
)
from lendlake.plans.maintenance.repairs import repair_loan_references, standardize_books
from lendlake.plans.maintenance.sequence import run_all_scripts
from lendlake.plans.maintenance.upkeep import run_maintenance

__all__ = [
    "address_at_loan",
    "archive_settled_loans",
    "compact_tables",
    "delete_cascade_fines",
    "delete_loans",
    "delete_unreferenced_rows",
    "insert_book_batches",
    "insert_books_if_absent",
    "member_address_history",
    "refresh_book_loan_counts",
    "repair_loan_references",
    "run_all_scripts",
    "run_maintenance",
    "standardize_books",
    "update_member_addresses",
    "upsert_books",
]
