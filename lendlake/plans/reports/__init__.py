"""Operational reports on books, members, staff and branches."""

from lendlake.plans.reports.books import (
    book_by_isbn,
    book_loan_counts,
    books_in_category,
    expensive_books,
    income_by_category,
    unreturned_books,
)
from lendlake.plans.reports.bundle import run_analysis_reports
from lendlake.plans.reports.members import (
    active_members,
    member_by_id,
    members_registered,
    overdue_loans,
)
from lendlake.plans.reports.saved import query_saved_tables
from lendlake.plans.reports.staff import (
    branch_performance,
    employee_managers,
    loans_by_employee,
    repeat_issuers,
    top_employees,
)

__all__ = [
    "active_members",
    "book_by_isbn",
    "book_loan_counts",
    "books_in_category",
    "branch_performance",
    "employee_managers",
    "expensive_books",
    "income_by_category",
    "loans_by_employee",
    "member_by_id",
    "members_registered",
    "overdue_loans",
    "query_saved_tables",
    "repeat_issuers",
    "run_analysis_reports",
    "top_employees",
    "unreturned_books",
]
