"""Tests for the standard reports, using a small hand-checkable dataset, and their query plans."""

from datetime import date

import pytest

from lendlake import LoanTerms, latest_run
from lendlake.jobs import JOBS
from lendlake.plans import reports
from lendlake.sources.catalog import TableExistsError
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    get_executed_plan,
    collect_rows,
    settings,
    stopped_at,
    write_tables,
)


@pytest.fixture(scope="module")
def library(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("library"),
        branch=[("B2", "E1"), ("B1", "E1"), ("B3", "gone")],
        employees=[
            ("E1", "Ona", None, None, "B1"),
            ("E2", "Tiv", None, None, "B1"),
            ("E3", "Zan", None, None, "B2"),
            ("E4", "Vel", None, None, "B3"),
        ],
        books=[
            ("h", "Ages", "History", 5.5),
            ("c", "Clues", "Crime", 7.0),
            ("p", "Odes", "Poetry", None),
        ],
        members=[
            ("C1", "Ely", None, "2021-11-28"),
            ("C2", "Ruo", None, "2021-06-01"),
            ("C3", "Ume", None, "2021-11-29"),
        ],
        issued_status=[
            ("IS1", "C1", None, "2024-03-21", "h", "E1"),
            ("IS2", "C2", None, "2024-04-01", "c", "E1"),
            ("IS3", "C2", None, "2024-04-02", "c", "E2"),
            ("IS4", "C3", None, None, "h", "E2"),
            ("IS5", "C3", None, "2024-05-30", "p", "E3"),
            ("IS6", "C3", None, "2024-05-30", "p", "E3"),
        ],
        return_status=[("RS1", "IS1"), ("RS2", "IS1")],
    )


def test_income_by_category_sorts_descending_with_nulls_first(spark, library):
    income_df = reports.income_by_category(spark, library)
    assert collect_rows(income_df) == [
        ("Poetry", None, 2),
        ("Crime", 14.0, 2),
        ("History", 11.0, 2),
    ]


def test_members_registered_uses_inclusive_range_and_sorts_oldest_first(spark, library):
    assert [
        row[0] for row in collect_rows(reports.members_registered(spark, library))
    ] == ["C2", "C1"]


def test_branch_performance_counts_duplicate_returns_and_excludes_unreturned_revenue(
    spark, library
):
    performance_df = reports.branch_performance(spark, library)
    assert collect_rows(performance_df) == [
        ("B1", 5, 2, 3, 11.0),
        ("B2", 2, 0, 2, None),
    ]


def test_top_employees_rank_null_revenue_first_and_break_ties_by_id(spark, library):
    top_two_df = reports.top_employees(spark, library, top=2)
    assert collect_rows(top_two_df) == [("E3", 2, None), ("E1", 2, 12.5)]
    assert collect_rows(reports.top_employees(spark, library, min_loans=3)) == []


def test_loan_is_overdue_after_60_days(spark, library):
    overdue_df = reports.overdue_loans(spark, library)
    assert collect_rows(overdue_df) == [
        ("C2", "Ruo", "Clues", date(2024, 4, 1), "2024-05-01", 31)
    ]


def test_overdue_loans_accepts_custom_run_date_and_terms(spark, library):
    overdue_df = reports.overdue_loans(
        spark,
        library,
        run_date=date(2024, 4, 17),
        terms=LoanTerms(loan_days=14, grace_days=0),
    )
    assert_same_rows(overdue_df.select("days_past_due"), [(2,), (1,)])


def test_nan_price_is_not_pruned_by_parquet_statistics(spark, tables):
    input_dir = tables(
        books=[("cheap", None, None, 1.0), ("odd", None, None, float("nan"))]
    )
    assert_same_rows(
        reports.expensive_books(spark, input_dir).select("isbn"), [("odd",)]
    )


def test_saved_table_is_replaced_and_queryable_by_name(spark, library, tmp_path):
    for price, expected in [(5.0, [("c",), ("h",)]), (5.5, [("c",)])]:
        reports.expensive_books(
            spark, library, target=tmp_path, database="shop", min_price=price
        )
        assert_same_rows(spark.sql("SELECT isbn FROM shop.expensive_books"), expected)


def test_managed_table_is_never_dropped(spark, library):
    spark.sql("CREATE DATABASE theirs")
    spark.range(3).write.saveAsTable("theirs.expensive_books")
    with pytest.raises(TableExistsError):
        reports.expensive_books(spark, library, database="theirs")
    assert spark.table("theirs.expensive_books").count() == 3


def test_active_members_raises_if_table_exists_in_catalog_or_target(
    spark, library, tmp_path
):
    saved_df = reports.active_members(spark, library, target=tmp_path, database="club")
    for destination in ({"database": "club"}, {"target": tmp_path}):
        with pytest.raises(TableExistsError):
            reports.active_members(spark, library, end=date(2024, 6, 1), **destination)
    assert_same_rows(saved_df.select("member_id"), [("C1",)])
    assert_same_rows(spark.table("club.active_members"), saved_df)


def test_book_loan_counts_are_sorted_descending(spark, sample):
    counts = [
        count for _, _, count in collect_rows(reports.book_loan_counts(spark, sample))
    ]
    assert counts == sorted(counts, reverse=True)


def test_all_analysis_reports_are_complete_after_restart(spark, awkward, tmp_path):
    with stopped_at("overdue_loans"):
        reports.run_analysis_reports(spark, awkward, target=tmp_path)
    counts = collect_rows(
        reports.run_analysis_reports(spark, awkward, target=tmp_path, database="ten")
    )
    assert len(counts) == 10
    for name, _ in counts:
        assert_matches_reference_sql(
            latest_run(spark, tmp_path).read(name), JOBS[name], awkward
        )
    for name in ("expensive_books", "active_members"):
        assert_matches_reference_sql(spark.table(f"ten.{name}"), JOBS[name], awkward)


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("books_in_category", "EqualTo(category,History)"),
        ("member_by_id", "EqualTo(member_id,C104)"),
        ("members_registered", "LessThanOrEqual(reg_date,2021-11-28)"),
        ("overdue_loans", "LessThanOrEqual(issued_date,2024-04-01)"),
        ("income_by_category", "ReadSchema: struct<issued_book_isbn:string>"),
        ("branch_performance", "ReadSchema: struct<issued_id:string>"),
        ("top_employees", "TakeOrderedAndProject"),
        ("top_books_per_category", "3, Partial"),
    ],
)
def test_filters_projections_and_limits_are_pushed_down(spark, sample, job, expected):
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1_000}):
        assert expected in get_executed_plan(JOBS[job](spark, sample))
