"""Job that processes book returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.changes import update_by_key
from lendlake.operators.loans import get_loans, filter_open_loans
from lendlake.plans.loading.slips import record_return_slips
from lendlake.policy import AVAILABLE
from lendlake.schema import BOOKS
from lendlake.sources.deliveries import RETURN_SLIPS, DeliveryPath, with_delivery
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.tables import TableSource, open_tables


def return_books(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    delivery: DeliveryPath = None,
) -> DataFrame:
    """Record incoming return slips and mark the returned books as available.

    Slips are validated as in `insert_return_slips`. A book's status is reset once its last open
    loan is closed. Publishes `return_status` and `books` together, and returns one row per returned
    book with its `loans_closed`, remaining `open_loans` and new `status`.
    """
    db = with_delivery(open_tables(spark, source), delivery, RETURN_SLIPS)
    new_status = F.when(F.col("open_loans") == 0, AVAILABLE).otherwise(F.col("status"))
    with start_run(db, target, "return_books") as run:
        slips_per_loan = record_return_slips(run, db).groupBy("issued_id").count()
        returned_books = run.write(
            "returned_books",
            filter_open_loans(get_loans(db), db)
            .join(slips_per_loan, "issued_id", "left")
            .groupBy("isbn")
            .agg(
                F.count("count").alias("loans_closed"),
                F.count_if(F.col("count").isNull()).alias("open_loans"),
            )
            .filter(F.col("loans_closed") > 0)
            .join(db[BOOKS].select("isbn", "status"), "isbn")
            .withColumn("status", new_status),
        )
        run.write(
            BOOKS.name,
            update_by_key(db[BOOKS], returned_books.select("isbn", "status"), "isbn"),
        )
    return returned_books
