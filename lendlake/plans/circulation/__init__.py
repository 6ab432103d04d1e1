"""Circulation batch jobs: issuing books, charging fines and running the daily close."""

from lendlake.plans.circulation.close import daily_close
from lendlake.plans.circulation.fines import assess_late_fines, catch_up_fine_runs
from lendlake.plans.circulation.holds import hold_queues
from lendlake.plans.circulation.lending import (
    availability_notices,
    issue_books,
    replay_issue_calls,
)
from lendlake.plans.circulation.returns import return_books

__all__ = [
    "assess_late_fines",
    "availability_notices",
    "catch_up_fine_runs",
    "daily_close",
    "hold_queues",
    "issue_books",
    "replay_issue_calls",
    "return_books",
]
