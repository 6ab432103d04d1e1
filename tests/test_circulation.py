"""Tests that batch loans, returns and fines follow the same rules as sequential processing."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from lendlake import LoanTerms, Tables, latest_run
from lendlake.plans import circulation, maintenance
from lendlake.policy import BUSINESS_DATE
from lendlake.schema import BOOKS, FINES, ISSUE_REQUESTS, LOANS, RETURNS
from lendlake.sources.tables import load_values
from tests.awkward import generate_edge_case_tables
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_import_lines,
    collect_rows,
    query_duckdb_rows,
    stopped_at,
)


def process_requests_sequentially(folder, failures_use_up_ids: bool) -> list[tuple]:
    def query_keys(query):
        return {key for (key,) in query_duckdb_rows(folder, query)}

    available_isbns = query_keys("SELECT isbn FROM books WHERE status = 'yes'")
    used_ids = query_keys("SELECT issued_id FROM issued_status") | {None}
    member_ids = query_keys("SELECT member_id FROM members") | {None}
    emp_ids = query_keys("SELECT emp_id FROM employees") | {None}
    outcomes = []
    for seq, loan_id, member_id, isbn, emp_id, _ in sorted(
        set(query_duckdb_rows(folder, "FROM issue_requests"))
    ):
        is_valid = (
            loan_id not in used_ids
            and len(loan_id) <= 15
            and member_id in member_ids
            and emp_id in emp_ids
        )
        outcome = (
            "unavailable"
            if isbn not in available_isbns
            else "issued" if is_valid else "rejected"
        )
        if outcome == "issued":
            available_isbns.remove(isbn)
        if outcome == "issued" or failures_use_up_ids:
            used_ids.add(loan_id)
        outcomes.append((seq, loan_id, isbn, outcome))
    return outcomes


def make_loan_with_age(days: int) -> tuple:
    return f"IS{days}", None, None, BUSINESS_DATE - timedelta(days=days)


def test_replay_matches_sequential_processing(spark, sample):
    expected = process_requests_sequentially(sample, failures_use_up_ids=False)
    assert expected != process_requests_sequentially(sample, failures_use_up_ids=True)
    assert_same_rows(circulation.replay_issue_calls(spark, sample), expected)


def test_replay_matches_sequential_processing_on_edge_cases(spark, awkward, large):
    expected = process_requests_sequentially(awkward, failures_use_up_ids=False)
    assert_same_rows(circulation.replay_issue_calls(spark, awkward), expected)


def test_loans_books_and_outcomes_are_consistent_after_restart(
    spark, awkward, tmp_path
):
    with stopped_at("books"):
        circulation.issue_books(spark, awkward, target=tmp_path)
    outcomes = collect_rows(circulation.issue_books(spark, awkward, target=tmp_path))
    assert_same_rows(
        outcomes, process_requests_sequentially(awkward, failures_use_up_ids=True)
    )
    new_loans = {
        isbn: loan_id for _, loan_id, isbn, outcome in outcomes if outcome == "issued"
    }
    db = Tables(spark, tmp_path, awkward)
    existing_loans = query_duckdb_rows(
        awkward, "SELECT issued_book_isbn, issued_id FROM issued_status"
    )
    statuses = dict(
        query_duckdb_rows(awkward, "SELECT isbn, status FROM books")
    ) | dict.fromkeys(new_loans, "no")
    assert new_loans
    assert_same_rows(
        db[LOANS]["issued_book_isbn", "issued_id"],
        [*existing_loans, *new_loans.items()],
    )
    assert_same_rows(db[BOOKS]["isbn", "status"], statuses.items())
    assert circulation.issue_books(spark, db).filter("outcome = 'issued'").isEmpty()


def test_book_can_be_reissued_only_after_return(spark, tables):
    lake = tables(
        books=[("i1", "Ages", None, None, "yes")],
        members=[("C1",)],
        import_lines=make_import_lines("return_slips", '"RS1","IS1","2024-07-09"'),
    )
    run_date = date(2024, 7, 1)

    def request_loan(loan_id: str) -> str:
        request_df = load_values(
            spark, ISSUE_REQUESTS, [(1, loan_id, "C1", "i1", None, run_date)]
        )
        outcomes_df = circulation.issue_books(
            spark, lake, target=lake, run_date=run_date, requests=request_df
        )
        return outcomes_df.first().outcome

    assert [request_loan("IS1"), request_loan("IS2")] == ["issued", "unavailable"]
    assert_same_rows(
        circulation.return_books(spark, lake, target=lake), [("i1", 1, 0, "yes")]
    )
    assert [request_loan("IS1"), request_loan("IS2")] == ["rejected", "issued"]
    db = Tables(spark, lake)
    assert_same_rows(
        db[LOANS],
        [(loan_id, "C1", "Ages", run_date, "i1", None) for loan_id in ("IS1", "IS2")],
    )
    assert_same_rows(db[RETURNS], [("RS1", "IS1", None, date(2024, 7, 9), None)])


def test_fines_start_after_grace_period_and_overflow_is_quarantined(
    spark, tables, tmp_path
):
    folder = tables(
        issued_status=[make_loan_with_age(days) for days in (60, 61, 10_029, 10_030)]
    )
    fines_df = circulation.assess_late_fines(spark, folder, target=tmp_path)
    assert_same_rows(
        fines_df.drop("fine_date"), [(1, "IS10029", 9999, True), (2, "IS61", 31, True)]
    )
    quarantine_df = latest_run(spark, tmp_path).read("quarantine")
    assert_same_rows(quarantine_df["issued_id", "amount_due"], [("IS10030", 10_000)])


def test_loan_terms_and_paid_flag_are_configurable(spark, tables):
    terms = LoanTerms(loan_days=7, grace_days=2, daily_fine=Decimal("0.25"))
    folder = tables(issued_status=[make_loan_with_age(9), make_loan_with_age(10)])
    fines_df = circulation.assess_late_fines(spark, folder, terms=terms, paid=False)
    assert_same_rows(fines_df, [(1, "IS10", BUSINESS_DATE, Decimal("0.75"), False)])


@pytest.mark.parametrize(
    "job", [circulation.assess_late_fines, circulation.catch_up_fine_runs]
)
def test_fine_jobs_are_idempotent_across_restarts_and_reruns(
    spark, awkward, tmp_path, job
):
    with stopped_at("new_fines"):
        job(spark, awkward, target=tmp_path)
    new_fines_df = job(spark, awkward, target=tmp_path)
    assert_matches_reference_sql(new_fines_df, job, awkward)
    db = Tables(spark, tmp_path, awkward)
    assert_same_rows(
        db[FINES], query_duckdb_rows(awkward, "FROM fines") + collect_rows(new_fines_df)
    )
    assert job(spark, db).isEmpty()


def test_daily_close_recovers_from_failure_at_every_stage(spark, awkward, tmp_path):
    for stage in (
        "served_requests",
        "issued_status",
        "open_loans",
        "fines",
        "branch_summary",
    ):
        with stopped_at(stage):
            circulation.daily_close(spark, awkward, target=tmp_path)
    summary_df = circulation.daily_close(spark, awkward, target=tmp_path)
    assert_matches_reference_sql(summary_df, circulation.daily_close, awkward)
    before = Tables(spark, awkward)
    after = Tables(spark, tmp_path)
    added_counts = [
        after[spec].count() - before[spec].count() for spec in (LOANS, FINES)
    ]
    assert_same_rows(summary_df.groupBy().sum("new_loans", "new_fines"), [added_counts])


def test_in_place_daily_close_appends_only_new_loans_and_fines(spark, tables):
    lake = tables(**generate_edge_case_tables())
    initial_db = Tables(spark, lake)
    summary_df = circulation.daily_close(spark, lake, target=lake)
    assert_matches_reference_sql(summary_df, circulation.daily_close, lake)
    next_day = BUSINESS_DATE + timedelta(days=1)
    combined_df = summary_df.union(
        circulation.daily_close(spark, lake, target=lake, run_date=next_day)
    )
    added_counts = [
        Tables(spark, lake)[spec].count() - initial_db[spec].count()
        for spec in (LOANS, FINES)
    ]
    assert_same_rows(
        combined_df.groupBy().sum("new_loans", "new_fines"), [added_counts]
    )
    assert not [
        *lake.glob("run-*/issued_status.parquet"),
        *lake.glob("run-*/fines.parquet"),
    ]
    # A later rewrite of the table includes the appended rows, which must not be read twice.
    remaining_df = maintenance.delete_cascade_fines(spark, lake, target=lake)
    assert_same_rows(Tables(spark, lake)[FINES], remaining_df)
    assert remaining_df.filter(remaining_df.fine_date == next_day).count() > 0
