"""Jobs that process book issue requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.text import format_notice
from lendlake.operators.changes import update_by_key
from lendlake.operators.loans import LOAN_COLUMN_ALIASES
from lendlake.operators.lookup import flag_matches, lookup_join
from lendlake.operators.matching import greedy_matching
from lendlake.operators.ordering import first_per_key
from lendlake.operators.screening import get_accepted_rows, validate_rows
from lendlake.policy import AVAILABLE, BUSINESS_DATE, LENT_OUT
from lendlake.schema import BOOKS, ISSUE_REQUESTS, LOANS
from lendlake.sources.runs import Run, TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables

# Notice templates. The first % is a placeholder for the book's ISBN and the second for its title.
AVAILABLE_NOTICE = "Id: %, Book: % -> Is available and now will be issued!"
UNAVAILABLE_NOTICE = (
    "At this moment Id: %, Book: %, is not available and cannot be issued!"
)


def issue_books(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    run_date: date = BUSINESS_DATE,
    requests: DataFrame | None = None,
) -> DataFrame:
    """Process a batch of requests, issuing each available book once and marking it unavailable.

    Each book is issued to its earliest valid request. A loan id is valid only on the first request
    that uses it. Writes `issued_status`, `books` and `outcomes`, and returns `outcomes`: each
    request is 'issued', 'unavailable' at its position in the sequence, or 'rejected' as invalid.
    `requests` defaults to the source's `issue_requests`.
    """
    db = open_tables(spark, source)
    if requests is not None:
        db = db.replace({ISSUE_REQUESTS: requests})
    with start_run(db, target, "issue_books", run_date=run_date) as run:
        fulfilled = write_lending_outcomes(run, db)
        tables = {
            **build_lending_writes(run, db, fulfilled, run_date),
            "outcomes": _get_request_outcomes(db, fulfilled),
        }
        return run.write_all(tables)["outcomes"]


def replay_issue_calls(spark: SparkSession, source: TableSource) -> DataFrame:
    """Return the outcome each request would have if requests were processed sequentially.

    Unlike in `issue_books`, a failed request leaves its loan id free for a later one, so the
    outcomes for different books depend on each other. Nothing is written.
    """
    db = open_tables(spark, source)
    candidates = get_eligible_requests(
        _deduplicate_requests(db), db, db[ISSUE_REQUESTS]
    )
    return _get_request_outcomes(
        db, greedy_matching(candidates, "request_seq", "isbn", "issued_id")
    )


def availability_notices(spark: SparkSession, source: TableSource) -> DataFrame:
    """Format an availability notice for each request, as a dry run against the stored book status."""
    db = open_tables(spark, source)
    books = db[BOOKS].select(
        "isbn",
        F.col("isbn").alias("book_id"),
        "book_title",
        F.col("status").alias("book_status"),
    )
    requests = db[ISSUE_REQUESTS].select("request_seq", "isbn").distinct()
    notice = F.when(
        F.col("book_status") == AVAILABLE,
        format_notice(AVAILABLE_NOTICE, "book_id", "book_title"),
    ).otherwise(format_notice(UNAVAILABLE_NOTICE, "book_id", "book_title"))
    requests_with_books = _lookup_for_requests(
        requests, books, "left", db[ISSUE_REQUESTS]
    )
    return requests_with_books.drop("isbn").withColumn("notice", notice)


def write_lending_outcomes(run: Run, db: Tables) -> DataFrame:
    """Write the fulfilled requests, so that all table updates derive from the same result."""
    return run.write("served_requests", served_requests(db))


def served_requests(db: Tables) -> DataFrame:
    """Return the earliest valid request for each available book, with its `book_title`."""
    requests = db[ISSUE_REQUESTS]
    first_per_loan_id = first_per_key(requests, ["issued_id"], ["request_seq"])
    return first_per_key(
        get_eligible_requests(first_per_loan_id, db, requests),
        ["isbn"],
        ["request_seq"],
    )


def build_lending_writes(
    run: Run, db: Tables, fulfilled: DataFrame, run_date: date
) -> dict[str, DataFrame]:
    """Build the writes that apply the fulfilled requests to the loans and books tables."""
    status_updates = fulfilled.select("isbn", F.lit(LENT_OUT).alias("status"))
    return {
        **db.appending(run, LOANS, requests_to_loans(fulfilled, F.lit(run_date))),
        BOOKS.name: update_by_key(db[BOOKS], status_updates, "isbn"),
    }


def get_eligible_requests(
    requests: DataFrame, db: Tables, raw_requests: DataFrame
) -> DataFrame:
    """Return the requests that could be fulfilled in isolation, with their `book_title`.

    `raw_requests` is the source table that `requests` was derived from.
    """
    # Loan ids are not trimmed, so padding counts towards the length limit.
    within_limit = requests.filter(F.length("issued_id") <= LOANS.limits["issued_id"])
    existing_ids = db[LOANS].select("issued_id")
    flagged = flag_matches(
        within_limit,
        existing_ids,
        "stored",
        usually=False,
        spread_by="request_seq",
        keys_from=raw_requests,
    )
    new_requests = flagged.filter(~F.col("stored")).drop("stored")
    validation = validate_rows(
        new_requests, ISSUE_REQUESTS, "request_seq", raw_requests
    ).refuse_orphans(db)
    return _lookup_for_requests(
        get_accepted_rows(validation.rows),
        _get_available_books(db),
        "inner",
        raw_requests,
    )


def requests_to_loans(fulfilled: DataFrame, issued_date: Column) -> DataFrame:
    """Convert fulfilled requests to the schema of the loans table."""
    alias_to_column = {alias: column for column, alias in LOAN_COLUMN_ALIASES.items()}
    loans = fulfilled.withColumnsRenamed(
        {**alias_to_column, "book_title": "issued_book_name"}
    )
    return loans.withColumn("issued_date", issued_date).select(LOANS.columns)


def _get_request_outcomes(db: Tables, fulfilled: DataFrame) -> DataFrame:
    """Classify each request. One left unfulfilled while its book was available must be invalid."""
    book_availability = (
        _get_available_books(db)
        .unionByName(fulfilled, allowMissingColumns=True)
        .groupBy("isbn")
        .agg(F.lit(True).alias("was_available"), F.min("request_seq").alias("lent_at"))
    )
    raw_requests = db[ISSUE_REQUESTS]
    requests = raw_requests.select("request_seq", "issued_id", "isbn").distinct()
    requests = _lookup_for_requests(requests, book_availability, "left", raw_requests)
    request_seq = F.col("request_seq")
    fulfilled_seq = F.col("lent_at")
    outcome = (
        F.when(
            F.col("was_available").isNull() | (request_seq > fulfilled_seq),
            "unavailable",
        )
        .when(request_seq == fulfilled_seq, "issued")
        .otherwise("rejected")
    )
    return requests.select("request_seq", "issued_id", "isbn", outcome.alias("outcome"))


def _deduplicate_requests(db: Tables) -> DataFrame:
    return db[ISSUE_REQUESTS].drop("requested_at").distinct()


def _get_available_books(db: Tables) -> DataFrame:
    return db[BOOKS].filter(F.col("status") == AVAILABLE).select("isbn", "book_title")


def _lookup_for_requests(
    requests: DataFrame, lookup: DataFrame, how: str, raw_requests: DataFrame
) -> DataFrame:
    join_key = lookup.columns[0]
    return lookup_join(
        requests, lookup, join_key, how, spread_by="request_seq", keys_from=raw_requests
    )
