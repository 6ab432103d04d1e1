"""Streaming jobs that incrementally update tables as new source or feed files arrive.

Each call processes the files added since the last call with the same `target` and returns the
resulting table. No job uses a watermark, because rows can arrive a year late and must still be
counted. State is kept on disk for as long as late data could need it, and results are corrected
when that data arrives.
"""

from lendlake.streaming.addresses import stream_member_addresses
from lendlake.streaming.loans import stream_branch_income, stream_import_loans
from lendlake.streaming.requests import stream_issue_books, stream_request_windows
from lendlake.streaming.returns import stream_member_open_loans, stream_overdue_alerts
from lendlake.streaming.visits import stream_member_visits

__all__ = [
    "stream_branch_income",
    "stream_import_loans",
    "stream_issue_books",
    "stream_member_addresses",
    "stream_member_open_loans",
    "stream_member_visits",
    "stream_overdue_alerts",
    "stream_request_windows",
]
