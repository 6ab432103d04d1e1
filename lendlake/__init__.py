"""Apache Spark ingestion, maintenance, circulation and reporting jobs for a book lending service."""

from lendlake.errors import Refusal
from lendlake.policy import LoanTerms
from lendlake.sources.runs import latest_run
from lendlake.sources.tables import Tables

__all__ = ["LoanTerms", "Refusal", "Tables", "latest_run"]
