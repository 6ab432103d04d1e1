"""Streaming jobs that process lending requests, which can arrive late or be duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import hour_start
from lendlake.functions.logic import is_distinct_from
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import first_per_key
from lendlake.plans.circulation.lending import requests_to_loans, get_eligible_requests
from lendlake.policy import AVAILABLE, LENT_OUT
from lendlake.schema import BOOKS, EMPLOYEES, ISSUE_REQUESTS, LOANS, TEXT
from lendlake.sources.runs import TargetPath
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, Tables, open_tables
from lendlake.streaming.live_tables import (
    DEFAULT_STREAM_OPTIONS,
    TOMBSTONE_COLUMN,
    Batch,
    LiveOutput,
    LiveTable,
    StreamOptions,
)

# A claim is the first request for a loan id, provided that the request is eligible.
CLAIMS = LiveTable(
    "claims", ("issued_id",), ISSUE_REQUESTS.struct.add("book_title", TEXT)
)
CLAIMS_BY_BOOK = LiveTable("claims_by_book", ("isbn", "issued_id"), CLAIMS.schema)
NEW_LOANS = LiveTable("new_loans", ("issued_book_isbn",), LOANS.struct)
LIVE_BOOKS = LiveTable(BOOKS.name, ("isbn",), BOOKS.struct)
HOURLY_REQUESTS = LiveTable(
    "hourly_requests",
    ("hour_start", "branch_id"),
    "branch_id string, hour_start timestamp_ntz, requests bigint, unavailable_requests bigint",
)


def stream_issue_books(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Apply the rules of `issue_books` to lending requests as they arrive; return the new loans.

    A late-arriving request can supersede one with a higher sequence number, either for the same
    book or for the same loan id, which frees that book for the next request. Each batch therefore
    reallocates the books whose claims changed, and publishes `new_loans` and `books` atomically.
    """
    db = open_tables(spark, source)

    def allocate_books(batch: Batch, first_requests: DataFrame) -> None:
        affected_isbns = _update_claims(batch, db, first_requests)
        first_claims = first_per_key(
            batch.current(CLAIMS_BY_BOOK, affected_isbns), ["isbn"], ["request_seq"]
        )
        allocations = materialize(
            affected_isbns.distinct().join(first_claims, "isbn", "left")
        )
        loans = requests_to_loans(allocations, F.col("requested_at").cast("date"))
        batch.merge(
            NEW_LOANS, loans.withColumn(TOMBSTONE_COLUMN, F.col("issued_id").isNull())
        )
        status = F.when(F.col("issued_id").isNull(), AVAILABLE).otherwise(LENT_OUT)
        status_updates = allocations.select("isbn", status.alias("status"))
        batch.merge(LIVE_BOOKS, db[BOOKS].drop("status").join(status_updates, "isbn"))

    output = LiveOutput(spark, target, "stream_issue_books", pace)
    requests = output.stream(db, ISSUE_REQUESTS).dropna(subset="issued_id")
    output.start_from(LIVE_BOOKS, db[BOOKS])
    output.follow(
        first_per_key(requests, ["issued_id"], ["request_seq"]), allocate_books
    )
    return output.read(NEW_LOANS)


def stream_request_windows(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Count requests per branch and hour, in total and for books not stored as available."""
    db = open_tables(spark, source)
    lookup_tables = db[BOOKS].select("isbn", "status"), db[EMPLOYEES].select(
        "emp_id", "branch_id"
    )

    def update_counts(batch: Batch, new_requests: DataFrame) -> None:
        enriched = new_requests
        for lookup in lookup_tables:
            enriched = lookup_join(
                enriched,
                lookup,
                lookup.columns[0],
                spread_by="request_seq",
                keys_from=new_requests,
            )
        derived_columns = {
            "hour_start": hour_start(F.col("requested_at")),
            "requests": F.lit(1),
            "unavailable_requests": is_distinct_from("status", F.lit(AVAILABLE)).cast(
                "int"
            ),
        }
        batch.add(HOURLY_REQUESTS, enriched.withColumns(derived_columns))

    output = LiveOutput(spark, target, "stream_request_windows", pace)
    requests = output.stream(db, ISSUE_REQUESTS).drop("issued_id", "member_id")
    output.follow(requests.dropDuplicates(["request_seq"]), update_counts)
    return output.read(HOURLY_REQUESTS)


def _update_claims(batch: Batch, db: Tables, first_requests: DataFrame) -> DataFrame:
    """Update claims from the new first request per loan id, and return the affected ISBNs."""
    new_claims = materialize(get_eligible_requests(first_requests, db, first_requests))
    superseded_claims = batch.before(CLAIMS, first_requests)
    for table in (CLAIMS, CLAIMS_BY_BOOK):
        batch.replace(table, superseded_claims, new_claims)
    return new_claims.select("isbn").union(superseded_claims.select("isbn"))
