"""Hold queues for unavailable books."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.logic import is_distinct_from
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import row_number_by_key
from lendlake.plans.circulation.lending import served_requests
from lendlake.policy import AVAILABLE
from lendlake.schema import BOOKS, ISSUE_REQUESTS, MEMBERS
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables


def hold_queues(spark: SparkSession, source: TableSource) -> DataFrame:
    """Build hold queues for requested books that would be unavailable after `issue_books` runs.

    Each registered member is queued once per requested book, unless the book is issued to them.
    `place` ranks members by their `first_request` for the book. Nothing is written.
    """
    db = open_tables(spark, source)
    requests = db[ISSUE_REQUESTS]
    unavailable_books = materialize(
        db[BOOKS]
        .join(served_requests(db), "isbn", "left")
        .filter(
            is_distinct_from("status", F.lit(AVAILABLE))
            | F.col("request_seq").isNotNull()
        )
        .select("isbn", F.col("member_id").alias("lent_to"))
    )
    first_requests = requests.groupBy("isbn", "member_id").agg(
        F.min("request_seq").alias("first_request")
    )
    for lookup in (unavailable_books, db[MEMBERS].select("member_id")):
        join_key = lookup.columns[0]
        first_requests = lookup_join(
            first_requests,
            lookup,
            join_key,
            "inner",
            spread_by="first_request",
            keys_from=requests,
        )
    holds = first_requests.filter(is_distinct_from("member_id", "lent_to")).drop(
        "lent_to"
    )
    queues = row_number_by_key(holds, "isbn", ["first_request"], "place")
    return queues.select("isbn", "place", "member_id", "first_request")
