"""Parameters of the analysis reports and their defaults."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class ReportParameters:
    """Filters and thresholds for the reports. Date ranges are inclusive."""

    category: str = "History"
    registered_from: date = date(2021, 6, 1)
    registered_days: int = 180
    min_price: float = 5.5
    active_from: date = date(2024, 3, 1)
    active_to: date = date(2024, 3, 21)
    top: int = 3
    min_loans: int = 2


DEFAULT_REPORT_PARAMETERS = ReportParameters()
