"""Check that streaming jobs produce the same tables regardless of arrival order or restarts."""

import random
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from lendlake import Refusal, Tables, streaming
from lendlake.operators.skew import HotKeys
from lendlake.schema import IMPORT_LINES, ISSUE_REQUESTS, LOANS, RETURNS
from lendlake.sources.scratch import create_scratch_folder
from lendlake.streaming import live_tables
from lendlake.streaming.addresses import LIVE_MEMBERS
from lendlake.streaming.live_tables import (
    TOMBSTONE_COLUMN,
    Batch,
    LiveOutput,
    LiveTable,
    StreamOptions,
)
from lendlake.streaming.loans import REJECTED_LINES
from lendlake.streaming.requests import LIVE_BOOKS
from lendlake.streaming.returns import PENDING_LOANS
from tests.awkward import generate_edge_case_tables
from tests.support import (
    SPECS_BY_NAME,
    add_file,
    assert_matches_reference_sql,
    assert_same_rows,
    make_import_lines,
    collect_rows,
    settings,
    stopped_at,
)

# Each case is a job, its streaming source tables, and the last table its micro-batches write to.
STREAM_CASES = [
    (streaming.stream_branch_income, ["issued_status"], "branch_income"),
    (streaming.stream_import_loans, ["import_lines"], "quarantine"),
    (streaming.stream_issue_books, ["issue_requests"], "books"),
    (streaming.stream_member_addresses, ["address_changes"], "members"),
    (
        streaming.stream_member_open_loans,
        ["issued_status", "return_status"],
        "member_open_loans",
    ),
    (streaming.stream_member_visits, ["issue_requests"], "visits"),
    (streaming.stream_overdue_alerts, ["issued_status", "return_status"], "alerts"),
    (streaming.stream_request_windows, ["issue_requests"], "hourly_requests"),
]


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def make_request(
    sequence_no: int, time: str, loan_id: str = "N1", isbn: str = "a"
) -> tuple:
    return (
        sequence_no,
        loan_id,
        "C1",
        isbn,
        None,
        datetime.fromisoformat(f"2024-05-20 {time}"),
    )


@pytest.mark.parametrize(("job", "streamed", "last_table"), STREAM_CASES)
def test_result_is_independent_of_arrival_order_batching_and_crashes(
    spark, tables, tmp_path, large, job, streamed, last_table
):
    rows_by_table = generate_edge_case_tables(seed=2)
    for name in streamed:
        random.Random(name).shuffle(rows_by_table[name])
    source_dir = tables(
        **{**rows_by_table, **{name: rows_by_table[name][::3] for name in streamed}}
    )
    job_kwargs = {
        "target": tmp_path,
        "pace": StreamOptions(files_per_batch=1, changes_per_merge=2),
    }
    assert_matches_reference_sql(job(spark, source_dir, **job_kwargs), job, source_dir)

    for name in streamed:
        add_file(source_dir, SPECS_BY_NAME[name], rows_by_table[name][1::3])
        add_file(source_dir, SPECS_BY_NAME[name], rows_by_table[name][2::3])
    with stopped_at(f"{last_table}.changes", StreamingQueryException):
        job(spark, source_dir, **job_kwargs)
    assert_matches_reference_sql(job(spark, source_dir, **job_kwargs), job, source_dir)


def test_replaying_published_but_uncommitted_batch_is_idempotent(
    spark, awkward, tmp_path
):
    job = streaming.stream_request_windows
    job(spark, awkward, target=tmp_path)
    for commit_file in (tmp_path / "_checkpoint" / "commits").iterdir():
        commit_file.unlink()
    assert_matches_reference_sql(job(spark, awkward, target=tmp_path), job, awkward)


def test_rewritten_source_table_is_not_double_counted(spark, tables, tmp_path):
    lake_dir = tables(books=[("i1",)], issued_status=[("IS1", None, None, None, "i1")])
    streaming.stream_branch_income(spark, lake_dir, target=tmp_path / "first")
    db = Tables(spark, lake_dir)
    db.replace({LOANS: db[LOANS]}).publish(lake_dir)
    with pytest.raises(Refusal, match="issued_status has moved"):
        streaming.stream_branch_income(spark, lake_dir, target=tmp_path / "first")
    recomputed_df = streaming.stream_branch_income(
        spark, lake_dir, target=tmp_path / "second"
    )
    assert_same_rows(recomputed_df, [(None, None, 1, None)])


def test_small_batch_prunes_partitions_of_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(live_tables, "BYTES_PER_SLOT", 4_000)
    table = LiveTable("totals", ("key",), "key bigint, total bigint")
    with Batch(spark, str(tmp_path), 0) as batch:
        batch.add(
            table, spark.range(10_000).selectExpr("nullif(id, 0) AS key", "1 AS total")
        )
    updates_df = spark.createDataFrame([(5, 2), (None, 3)], table.struct)
    partition_dirs = [*tmp_path.glob("batch-000000/totals.since-0.parquet/slot=*")]
    required_partitions = collect_rows(
        updates_df.select(
            len(partition_dirs) + F.pmod(F.xxhash64("key"), F.lit(len(partition_dirs)))
        )
    )
    assert len(partition_dirs) >= 8
    # Corrupt the files outside the required partitions so that reading any of them would fail.
    for path in tmp_path.rglob("part-*"):
        if path.parent.name not in [
            f"slot={partition_id}" for (partition_id,) in required_partitions
        ]:
            path.write_text("unreadable")
    with Batch(spark, str(tmp_path), 1) as batch:
        batch.add(table, updates_df)
        assert_same_rows(batch.current(table, updates_df), [(5, 3), (None, 4)])


def test_compaction_rewrites_older_rows_less_often_and_honors_tombstones(
    spark, tmp_path
):
    table = LiveTable("numbers", ("key",), "key bigint")
    for batch_id in range(8):
        changes = [(batch_id, False), (batch_id - 3, True)]
        with Batch(
            spark, str(tmp_path), batch_id, StreamOptions(changes_per_merge=2)
        ) as batch:
            batch.merge(
                table,
                spark.createDataFrame(changes, f"key long, {TOMBSTONE_COLUMN} boolean"),
            )
    compacted = sorted(
        (path.parent.name[-1], path.name) for path in tmp_path.glob("*/*.since-*")
    )
    assert compacted == [
        (last_batch, f"numbers.since-{first_batch}.parquet")
        for last_batch, first_batch in ("21", "41", "65")
    ]
    assert_same_rows(LiveOutput(spark, tmp_path).read(table), [(5,), (6,), (7,)])


def test_hot_key_in_later_batch_is_salted_and_scratch_is_cleaned_up(
    spark, tables, tmp_path, large, monkeypatch
):
    source_dir = tables(books=[("a", None, None, 2.0)])
    scratch_root = Path(create_scratch_folder(spark).path.removeprefix("file:")).parent
    paths_before = set(scratch_root.glob("*"))
    original_spread = HotKeys.spread
    salted_row_counts = []

    def spy_spread(hot_keys, rows, spread_by):
        salted_row_counts.append(rows.count())
        return original_spread(hot_keys, rows, spread_by)

    monkeypatch.setattr(HotKeys, "spread", spy_spread)
    for ids in (range(2), range(2, 50)):
        add_file(source_dir, LOANS, [(f"IS{i}", None, None, None, "a") for i in ids])
    stream_options = StreamOptions(files_per_batch=1)
    income_df = streaming.stream_branch_income(
        spark, source_dir, target=tmp_path, pace=stream_options
    )
    assert_same_rows(income_df, [(None, None, 50, 100.0)])
    assert (
        set(salted_row_counts) == {48} and set(scratch_root.glob("*")) == paths_before
    )


def test_late_request_merges_two_visits(spark, tables, tmp_path):
    source_dir = tables(
        issue_requests=[make_request(1, "10:00"), make_request(3, "11:00")]
    )
    assert (
        streaming.stream_member_visits(spark, source_dir, target=tmp_path).count() == 2
    )
    add_file(
        source_dir,
        ISSUE_REQUESTS,
        [make_request(2, "10:30", isbn="b"), make_request(1, "10:00")],
    )
    assert_same_rows(
        streaming.stream_member_visits(spark, source_dir, target=tmp_path),
        [("C1", datetime(2024, 5, 20, 10), datetime(2024, 5, 20, 11), 3, 2)],
    )


def test_late_request_for_same_loan_id_restores_book_availability(
    spark, tables, tmp_path
):
    books = [(isbn, None, None, None, "yes") for isbn in "ab"]
    source_dir = tables(
        books=books, members=[("C1",)], issue_requests=[make_request(2, "10:00")]
    )
    streaming.stream_issue_books(spark, source_dir, target=tmp_path)
    add_file(source_dir, ISSUE_REQUESTS, [make_request(1, "09:00", isbn="b")])
    loans_df = streaming.stream_issue_books(spark, source_dir, target=tmp_path)
    availability_df = (
        LiveOutput(spark, tmp_path).read(LIVE_BOOKS).select("isbn", "status")
    )
    assert_same_rows(loans_df.select("issued_id", "issued_book_isbn"), [("N1", "b")])
    assert_same_rows(availability_df, [("a", "yes"), ("b", "no")])


def test_alerts_fire_by_run_date_and_are_cleared_or_retracted(spark, tables, tmp_path):
    source_dir = tables(
        issued_status=[
            (loan_id, None, None, "2024-04-02") for loan_id in ("IS1", "IS2")
        ]
    )

    def run_alerts(day: int):
        run_date = date(2024, 6, day)
        alerts_df = streaming.stream_overdue_alerts(
            spark, source_dir, target=tmp_path, run_date=run_date
        )
        return alerts_df.select("issued_id", "cleared_date")

    assert_same_rows(run_alerts(1), [])
    assert_same_rows(run_alerts(2), [("IS1", None), ("IS2", None)])
    timely_return = ("RS1", "IS1", None, "2024-06-01")
    overdue_return = ("RS2", "IS2", None, "2024-06-02")
    add_file(source_dir, RETURNS, [timely_return, overdue_return])
    assert_same_rows(run_alerts(3), [("IS2", date(2024, 6, 2))])


def test_closed_loan_is_evicted_from_state_but_still_counted(spark, tables, tmp_path):
    source_dir = tables(return_status=[("RS1", "IS1")])
    assert streaming.stream_member_open_loans(
        spark, source_dir, target=tmp_path
    ).isEmpty()
    add_file(
        source_dir,
        LOANS,
        [("IS1", "C1", None, "2024-01-01"), ("IS2", "C1", None, "2024-02-01")],
    )
    streaming.stream_member_open_loans(spark, source_dir, target=tmp_path)
    assert_same_rows(
        LiveOutput(spark, tmp_path).read(PENDING_LOANS).select("issued_id"), [("IS2",)]
    )
    add_file(source_dir, RETURNS, [("RS2", "IS1")])
    counts_df = streaming.stream_member_open_loans(spark, source_dir, target=tmp_path)
    assert_same_rows(counts_df, [("C1", 2, 1, date(2024, 2, 1))])


def test_late_arriving_earlier_line_quarantines_later_duplicate(
    spark, tables, tmp_path
):
    line_template = '"N1",NULL,"{}",NULL,NULL,NULL'
    _, earlier_line, later_line = make_import_lines(
        "issued_status", line_template.format("first"), line_template.format("second")
    )
    source_dir = tables(import_lines=[later_line])
    streaming.stream_import_loans(spark, source_dir, target=tmp_path)
    add_file(source_dir, IMPORT_LINES, [earlier_line])
    loans_df = streaming.stream_import_loans(spark, source_dir, target=tmp_path)
    rejected_df = LiveOutput(spark, tmp_path).read(REJECTED_LINES)
    assert_same_rows(loans_df.select("issued_book_name"), [("first",)])
    assert_same_rows(rejected_df, [(*later_line, "duplicate_key")])


def test_live_members_table_retains_unchanged_members(spark, tables, tmp_path):
    source_dir = tables(
        members=[("C1", "Ona", "Row"), ("C2", "Tiv", "Quay")],
        address_changes=[(1, "C1", None, datetime(2024, 1, 1))],
    )
    streaming.stream_member_addresses(spark, source_dir, target=tmp_path)
    members_df = (
        LiveOutput(spark, tmp_path)
        .read(LIVE_MEMBERS)
        .select("member_name", "member_address")
    )
    assert_same_rows(members_df, [("Ona", None), ("Tiv", "Quay")])
