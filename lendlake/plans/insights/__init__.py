"""Analytics jobs for finance, inventory and member activity."""

from lendlake.plans.insights.activity import (
    daily_open_loans,
    member_cohorts,
    return_curve,
    rolling_active_members,
)
from lendlake.plans.insights.estimates import (
    approx_active_members,
    approx_loan_days,
    approx_popular_books,
    approx_shared_borrowers,
)
from lendlake.plans.insights.finance import (
    fine_collection,
    member_statements,
    overdue_aging,
    revenue_rollup,
    unbilled_late_days,
)
from lendlake.plans.insights.ledger import loan_ledger
from lendlake.plans.insights.stock import (
    books_borrowed_together,
    idle_books,
    title_editions,
    top_books_per_category,
)

__all__ = [
    "approx_active_members",
    "approx_loan_days",
    "approx_popular_books",
    "approx_shared_borrowers",
    "books_borrowed_together",
    "daily_open_loans",
    "fine_collection",
    "idle_books",
    "loan_ledger",
    "member_cohorts",
    "member_statements",
    "overdue_aging",
    "return_curve",
    "revenue_rollup",
    "rolling_active_members",
    "title_editions",
    "top_books_per_category",
    "unbilled_late_days",
]
