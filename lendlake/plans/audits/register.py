"""Sequentially numbered loan register for auditors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.ordering import assign_serial
from lendlake.schema import LOANS
from lendlake.sources.tables import TableSource, open_tables


def numbered_loan_register(spark: SparkSession, source: TableSource) -> DataFrame:
    """Assign all loans gapless serial numbers from 1, so that auditors can verify completeness.

    Loans are ordered by issue date, nulls last, and then lexicographically by id.
    """
    loans = open_tables(spark, source)[LOANS].select("issued_id", "issued_date")
    numbered = assign_serial(
        loans, [F.asc_nulls_last("issued_date"), "issued_id"], "serial_no"
    )
    return numbered.select("serial_no", *loans.columns)
