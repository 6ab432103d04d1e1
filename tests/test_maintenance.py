"""Tests for the persisted output, idempotency and restart safety of the maintenance jobs."""

from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from lendlake import Tables, latest_run
from lendlake.plans import audits, circulation, maintenance, reports
from lendlake.schema import BOOKS, FINES, LOANS, MEMBERS, STORED_TABLES
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SPECS_BY_NAME,
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    query_duckdb_rows,
    stopped_at,
)


@pytest.fixture
def after(spark, awkward, tmp_path):
    """Return a function that loads the edge-case tables as updated by jobs targeting tmp_path."""
    return lambda: Tables(spark, tmp_path, awkward)


def test_invalid_row_rejects_entire_batch(spark, tables, tmp_path):
    intake_rows = [
        (1, 1, "a"),
        (2, 1, "stored"),
        (3, 2, "a"),
        (4, 3, "b", "t".ljust(70)),
    ]
    input_dir = tables(books=[("stored",)], book_intake=intake_rows)
    batches_df = maintenance.insert_book_batches(spark, input_dir, target=tmp_path)
    run = latest_run(spark, tmp_path)
    assert_same_rows(
        batches_df, [(1, 2, 1, "refused"), (2, 1, 1, "refused"), (3, 1, 0, "inserted")]
    )
    assert_same_rows(
        run.read("books").select("isbn", "book_title"),
        [("stored", None), ("b", "t".ljust(60))],
    )
    assert_same_rows(
        run.read("quarantine").select("intake_seq", "reason"),
        [(1, "batch_refused"), (2, "duplicate_key"), (3, "duplicate_key")],
    )


def test_insert_books_if_absent_is_idempotent(spark, awkward, tmp_path, after):
    inserted_rows = collect_rows(
        maintenance.insert_books_if_absent(spark, awkward, target=tmp_path)
    )
    assert_same_rows(
        after()[BOOKS], query_duckdb_rows(awkward, "FROM books") + inserted_rows
    )
    assert maintenance.insert_books_if_absent(spark, after()).isEmpty()


def test_upsert_books_is_idempotent(spark, awkward, tmp_path, after):
    upserted_df = maintenance.upsert_books(spark, awkward, target=tmp_path).drop(
        "action"
    )
    rerun_df = maintenance.upsert_books(spark, after())
    assert_same_rows(
        rerun_df, [(*book, "unchanged") for book in collect_rows(upserted_df)]
    )
    reasons_df = (
        latest_run(spark, tmp_path).read("quarantine").select("reason").distinct()
    )
    assert_same_rows(reasons_df, [("null_key",), ("too_long",)])


def test_update_member_addresses_is_idempotent(spark, awkward, tmp_path, after):
    members_df = maintenance.update_member_addresses(spark, awkward, target=tmp_path)
    assert_same_rows(maintenance.update_member_addresses(spark, after()), members_df)
    assert_same_rows(
        latest_run(spark, tmp_path).read("quarantine").drop("reason"),
        query_duckdb_rows(
            awkward,
            "FROM address_changes WHERE length(rtrim(member_address, ' ')) > 60",
        ),
    )


def test_address_history_adds_version_only_when_address_changes(spark, tables):
    may, june, july = (datetime(2023, month, 1) for month in (5, 6, 7))
    changes = [(1, "C1", "Row", may), (2, "C1", "Quay", june), (3, "C1", None, june)]
    input_dir = tables(
        members=[("C1", None, "Row")],
        address_changes=[*changes, (4, "C1", "Row", july)] * 2,
    )
    assert_same_rows(
        maintenance.member_address_history(spark, input_dir).drop("member_id"),
        [(1, "Row", None, june), (2, None, june, july), (3, "Row", july, None)],
    )


def test_delete_loans_keeps_loans_and_fines_consistent_after_restart(
    spark, awkward, tmp_path, after
):
    with stopped_at("fines"):
        maintenance.delete_loans(spark, awkward, target=tmp_path)
    assert_same_rows(after()[LOANS], query_duckdb_rows(awkward, "FROM issued_status"))
    outcomes = collect_rows(maintenance.delete_loans(spark, awkward, target=tmp_path))
    deleted_ids = {loan_id for loan_id, outcome, _ in outcomes if outcome == "deleted"}
    remaining_loans = [
        loan
        for loan in query_duckdb_rows(awkward, "FROM issued_status")
        if loan[0] not in deleted_ids
    ]
    assert deleted_ids
    assert_same_rows(after()[LOANS], remaining_loans)
    assert_matches_reference_sql(
        after()[FINES], maintenance.delete_cascade_fines, awkward
    )


def test_delete_unreferenced_rows_adds_no_foreign_key_violations(
    spark, sample, tmp_path
):
    outcomes = collect_rows(
        maintenance.delete_unreferenced_rows(spark, sample, target=tmp_path)
    )
    db = Tables(spark, tmp_path, sample)
    deleted_keys = {
        (table, key) for table, key, outcome, _ in outcomes if outcome == "deleted"
    }
    assert deleted_keys
    for table in ("members", "books", "employees", "branch"):
        remaining_rows = [
            row
            for row in query_duckdb_rows(sample, f"FROM {table}")
            if (table, row[0]) not in deleted_keys
        ]
        assert_same_rows(db[SPECS_BY_NAME[table]], remaining_rows)
    assert_matches_reference_sql(
        audits.check_foreign_keys(spark, db), audits.check_foreign_keys, sample
    )


def test_run_maintenance_applies_each_step_once_after_restart(
    spark, awkward, tmp_path, after
):
    with stopped_at("book_issued_count"):
        maintenance.run_maintenance(spark, awkward, target=tmp_path)
    steps_df = maintenance.run_maintenance(spark, awkward, target=tmp_path)
    assert_matches_reference_sql(steps_df, maintenance.run_maintenance, awkward)
    assert_matches_reference_sql(
        after()[MEMBERS], maintenance.update_member_addresses, awkward
    )
    assert_matches_reference_sql(
        after()[FINES], maintenance.delete_cascade_fines, awkward
    )
    counts_df = latest_run(spark, tmp_path).read("book_issued_count")
    assert_same_rows(counts_df, reports.book_loan_counts(spark, after()))


def test_loan_count_refresh_is_incremental_and_idempotent(spark, awkward, tmp_path):
    refresh = maintenance.refresh_book_loan_counts
    with stopped_at("merged"):
        refresh(spark, awkward, target=tmp_path, since=date(2024, 3, 1))
    db = Tables(spark, awkward)
    recent_loans_db = db.replace(
        {LOANS: db[LOANS].filter("issued_date >= '2024-03-01'")}
    )
    for _ in range(2):
        assert_matches_reference_sql(
            refresh(spark, recent_loans_db, target=tmp_path), refresh, awkward
        )


def test_loan_count_refresh_picks_up_retitled_and_new_books(spark, tables, tmp_path):
    loans = [(f"IS{isbn}", None, None, "2024-01-01", isbn) for isbn in "ab"]
    for books in ([("a", "Old")], [("a", "New"), ("b", "Added")]):
        input_dir = tables(books=books, issued_status=loans)
        counts_df = maintenance.refresh_book_loan_counts(
            spark, input_dir, target=tmp_path
        )
        assert_same_rows(counts_df, [(*book, 1, 1, "unchanged") for book in books])


def test_repairs_only_unambiguous_references(spark, tables, tmp_path):
    input_dir = tables(
        members=[("C1",)],
        books=[("9-1",), ("8-1",), ("81-",)],
        issued_status=[
            ("IS1", "c1 ", None, None, "91"),
            ("IS2", "C1", None, None, "81"),
        ],
    )
    assert_same_rows(
        maintenance.repair_loan_references(spark, input_dir, target=tmp_path),
        [
            ("IS1", "issued_member_id", "c1 ", "C1"),
            ("IS1", "issued_book_isbn", "91", "9-1"),
        ],
    )
    assert_same_rows(
        Tables(spark, tmp_path)[LOANS],
        [("IS1", "C1", None, None, "9-1", None), ("IS2", "C1", None, None, "81", None)],
    )


@pytest.mark.parametrize(
    "job", [maintenance.standardize_books, audits.reconcile_availability]
)
def test_corrections_update_only_reported_books_and_are_idempotent(
    spark, awkward, tmp_path, after, job
):
    reported_isbns_df = job(spark, awkward, target=tmp_path).select("isbn").distinct()
    changed_df = after()[BOOKS].exceptAll(Tables(spark, awkward)[BOOKS])
    assert_same_rows([book[:1] for book in collect_rows(changed_df)], reported_isbns_df)
    assert job(spark, after()).isEmpty()


def test_compaction_rewrites_all_rows_as_sorted_files_in_one_run(spark, tables, large):
    lake_dir = tables(**generate_edge_case_tables())
    circulation.assess_late_fines(spark, lake_dir, target=lake_dir)
    original_db = Tables(spark, lake_dir)
    maintenance.compact_tables(spark, lake_dir, target=lake_dir)
    for spec in STORED_TABLES:
        assert_same_rows(Tables(spark, lake_dir)[spec], original_db[spec])
        assert all(
            "run-000002" in path for path in Tables(spark, lake_dir)[spec].inputFiles()
        )
    part_files = sorted(lake_dir.glob("run-000002/issued_status.parquet/part-*"))
    issued_dates = [
        day
        for path in part_files
        for day in pq.read_table(path)["issued_date"].to_pylist()
        if day
    ]
    assert len(part_files) > 1
    assert issued_dates == sorted(issued_dates)
