"""Backups, the archive and the whole sequence lose no row and hold none twice."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from lendlake import Tables, latest_run
from lendlake.plans import audits, circulation, loading, maintenance, reports
from lendlake.plans.loading.backups import IncompleteBackup, restore
from lendlake.plans.maintenance import sequence
from lendlake.schema import (
    ARCHIVE_TABLES,
    BOOKS,
    FINES,
    LOANS,
    MEMBERS,
    RETURNS,
    STORED_TABLES,
)
from lendlake.statements import insert
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_rows,
    query_duckdb_rows,
    stopped_at,
)


@pytest.fixture
def lake(tables):
    return tables(
        books=[("a", "NULL", "", 0.125), ("b", "two\r\nlines", " é ", float("nan"))],
        issued_status=[("IS1", "nobody", None, "2020-01-01", "a")],
        fines=[(7, "IS1", "2020-04-01", "31.00", None)],
    )


def test_a_restore_undoes_later_changes_and_alters_no_value(spark, lake, tmp_path):
    report = loading.back_up_tables(spark, lake, target=tmp_path).filter(
        "rows_stored > 0"
    )
    assert_same_rows(
        report, [("books", 2, 2, 0), ("issued_status", 1, 1, 0), ("fines", 1, 1, 0)]
    )
    insert(spark, lake, target=lake, table="members", sql="SELECT 'C9' AS member_id")
    restore(spark, backup=tmp_path, target=lake)
    for spec in STORED_TABLES:
        assert_same_rows(
            Tables(spark, lake)[spec], query_duckdb_rows(lake, f"FROM {spec.name}")
        )


def test_an_incomplete_backup_is_refused_before_the_target_changes(
    spark, lake, tmp_path
):
    def assert_refused(message: str) -> None:
        with pytest.raises(IncompleteBackup, match=message):
            restore(spark, backup=tmp_path, target=lake)
        assert not [*lake.glob("run-*")]

    with stopped_at("backup/fines"):
        loading.back_up_tables(spark, lake, target=tmp_path)
    assert_refused("no finished backup")
    loading.back_up_tables(spark, lake, target=tmp_path)
    for path in tmp_path.glob("run-*/backup/books.parquet/part-*"):
        path.unlink()
    assert_refused("rows of books are not those backed up")
    next(tmp_path.glob("run-*/backup/fines.parquet/_SUCCESS")).unlink()
    assert_refused("lacks backup/fines")


def test_settled_loans_move_with_their_returns_and_fines(spark, tables):
    old, late = "2023-01-01", "2023-06-01"
    names = ["plain", "paid", "open", "unpaid", "unclear", "late", "undated"]
    returned = [
        *((name, old) for name in names if name != "open"),
        ("paid", old),
        ("late", late),
    ]
    returned += [("undated", None), ("unknown", old), (None, old)]
    fined = [("paid", True), ("unpaid", True), ("unpaid", False), ("unclear", None)]
    lake = tables(
        issued_status=[(name, None, None, old) for name in names],
        return_status=[
            (f"R{no}", name, None, day) for no, (name, day) in enumerate(returned)
        ],
        fines=[(no, name, old, "1.00", paid) for no, (name, paid) in enumerate(fined)],
    )

    def archive(**options):
        moved = maintenance.archive_settled_loans(spark, lake, target=lake, **options)
        return moved.drop("issued_date")

    with stopped_at("archived_fines"):
        archive()
    assert_same_rows(archive(), [("plain", 1, 0), ("paid", 2, 1)])
    assert_same_rows(archive(cutoff=date(2023, 6, 2)), [("late", 2, 0)])
    db = Tables(spark, lake)
    for spec, archived in ARCHIVE_TABLES.items():
        assert_same_rows(
            db[spec].union(db[archived]), query_duckdb_rows(lake, f"FROM {spec.name}")
        )
        assert (
            db[spec].filter(F.col("issued_id").isin("plain", "paid", "late")).isEmpty()
        )
    assert db[ARCHIVE_TABLES[RETURNS]].count() == 5


def test_saved_tables_can_be_made_and_asked_again_in_one_target(
    spark, awkward, tmp_path
):
    job = reports.query_saved_tables
    for _ in range(2):
        assert_matches_reference_sql(job(spark, awkward, target=tmp_path), job, awkward)


def test_the_sequence_equals_its_jobs_and_keeps_its_day_over_a_restart(
    spark, awkward, tmp_path, monkeypatch
):
    days = iter([date(2024, 7, 1), date(2024, 7, 2)])
    monkeypatch.setattr(
        sequence, "date", type("Clock", (date,), {"today": lambda: next(days)})
    )
    together = tmp_path / "together"
    apart = tmp_path / "apart"
    with stopped_at("fines_due"):
        maintenance.run_all_scripts(spark, awkward, target=together, run_date=None)
    counts = maintenance.run_all_scripts(spark, awkward, target=together, run_date=None)
    assert len([*together.glob("run-*")]) == 5

    def state() -> Tables:
        return Tables(spark, apart, awkward)

    def step(job, specs, **options) -> list[tuple]:
        job(spark, state(), target=apart, **options)
        return [(job.__name__, spec.name, state()[spec].count()) for spec in specs]

    day = {"run_date": date(2024, 7, 1)}
    expected = step(loading.create_and_load_tables, STORED_TABLES)
    expected += step(maintenance.run_maintenance, (BOOKS, MEMBERS, LOANS, FINES))
    lent_books = latest_run(spark, apart).read("book_issued_count").count()
    expected.append(("run_maintenance", "book_issued_count", lent_books))
    written = collect_rows(reports.run_analysis_reports(spark, state(), **day))
    expected += [("run_analysis_reports", *report) for report in written]
    expected += step(circulation.assess_late_fines, (FINES,), **day)
    expected += step(circulation.issue_books, (LOANS, BOOKS), **day)
    assert len(expected) == 25
    assert_same_rows(counts, expected)
    for spec in (LOANS, FINES):
        assert_same_rows(Tables(spark, together)[spec], state()[spec])
    assert audits.check_foreign_keys(spark, together).isEmpty()
