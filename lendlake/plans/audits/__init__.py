"""Data quality audits for constraint violations and inconsistencies that constraints do not catch."""

from lendlake.plans.audits.consistency import (
    audit_fines,
    audit_loan_titles,
    audit_returns,
    double_entered_loans,
    loans_of_books_already_out,
    reconcile_availability,
)
from lendlake.plans.audits.constraints import (
    check_fine_values,
    check_foreign_keys,
    check_primary_keys,
    check_text_lengths,
)
from lendlake.plans.audits.register import numbered_loan_register

__all__ = [
    "audit_fines",
    "audit_loan_titles",
    "audit_returns",
    "check_fine_values",
    "check_foreign_keys",
    "check_primary_keys",
    "check_text_lengths",
    "double_entered_loans",
    "loans_of_books_already_out",
    "numbered_loan_register",
    "reconcile_availability",
]
