"""Lending business rules that jobs take as parameters."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default run date for jobs called from Python, fixed so that results are reproducible. The CLI
# passes the current date.
BUSINESS_DATE = date(2024, 6, 1)

# Default date range for daily reports.
HISTORY_START = date(2022, 1, 1)
HISTORY_END = BUSINESS_DATE - timedelta(days=1)

# Valid values of a book's availability flag. A loan requires an exact match on AVAILABLE.
AVAILABLE = "yes"
LENT_OUT = "no"


@dataclass(frozen=True)
class LoanTerms:
    """Due date, grace period and fine rules for a loan.

    A loan is due after `loan_days` and is overdue once more than `grace_days` past due.
    An overdue loan accrues `daily_fine` for every day past due, including the grace period.
    The methods return column expressions over a loan's `issued_date`.
    """

    loan_days: int = 30
    grace_days: int = 30
    daily_fine: Decimal = Decimal("1.00")

    @property
    def days_until_overdue(self) -> int:
        return self.loan_days + self.grace_days + 1

    def due_date(self) -> Column:
        return F.date_add("issued_date", self.loan_days)

    def first_overdue_date(self) -> Column:
        return F.date_add("issued_date", self.days_until_overdue)

    def days_past_due(self, as_of: date | Column) -> Column:
        return F.datediff(F.lit(as_of), self.due_date())

    def is_overdue(self, as_of: date) -> Column:
        """Return a predicate that is true if the loan is overdue on `as_of`.

        Compares the raw column with a literal to allow predicate pushdown to the Parquet scan.
        """
        return F.col("issued_date") <= F.lit(
            as_of - timedelta(days=self.days_until_overdue)
        )

    def fine(self, as_of: date | Column) -> Column:
        return self.days_past_due(as_of) * F.lit(self.daily_fine)


DEFAULT_LOAN_TERMS = LoanTerms()
