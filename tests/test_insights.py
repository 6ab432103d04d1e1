"""Tests for the accuracy of approximate aggregates and the partitioning of the loan ledger."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lendlake import Tables, latest_run
from lendlake.plans import insights
from lendlake.schema import LOANS
from tests.support import assert_same_rows, collect_rows, query_duckdb_rows

EXACT_BORROWERS_SQL = """
    SELECT CASE grouping(branch_id, month) WHEN 0 THEN 'month' WHEN 1 THEN 'branch' ELSE 'all' END,
           branch_id, month, count(*), count(DISTINCT issued_member_id)
    FROM (SELECT *, strftime(issued_date, '%Y-%m') AS month FROM issued_status)
    LEFT JOIN employees ON emp_id = issued_emp_id
    WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL
    GROUP BY ROLLUP (branch_id, month)
"""
EXACT_DURATIONS_SQL = """
    SELECT category, list(days) FROM (
        SELECT category, min(return_date) - issued_date AS days
        FROM issued_status JOIN return_status USING (issued_id)
        JOIN books ON isbn = issued_book_isbn
        GROUP BY issued_id, issued_date, category
    ) WHERE days >= 0 GROUP BY category
"""
BORROWERS_BY_BRANCH_SQL = """
    SELECT branch_id, list(DISTINCT issued_member_id)
    FROM issued_status JOIN employees ON emp_id = issued_emp_id JOIN branch USING (branch_id)
    WHERE issued_member_id IS NOT NULL GROUP BY branch_id
"""


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request):
    if request.param == "awkward":
        request.getfixturevalue("large")
    return request.getfixturevalue(request.param)


def test_approx_active_members_is_within_five_percent(spark, folder):
    exact = {row[:4]: row[4] for row in query_duckdb_rows(folder, EXACT_BORROWERS_SQL)}
    estimated = {
        row[:4]: row[4]
        for row in collect_rows(insights.approx_active_members(spark, folder))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    exact = dict(query_duckdb_rows(folder, EXACT_DURATIONS_SQL))
    estimated = collect_rows(insights.approx_loan_days(spark, folder))
    assert {row[0]: row[1] for row in estimated} == {
        name: len(exact[name]) for name in exact
    }
    for category, loan_count, *percentiles in estimated:
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            assert value in exact[category]
            assert (
                sum(days < value for days in exact[category]) / loan_count
                <= quantile + 0.005
            )
            assert (
                sum(days <= value for days in exact[category]) / loan_count
                >= quantile - 0.005
            )


def test_shared_borrowers_are_estimated_for_every_branch_pair(spark, folder):
    borrowers = {
        branch: set(members)
        for branch, members in query_duckdb_rows(folder, BORROWERS_BY_BRANCH_SQL)
    }
    estimated = collect_rows(insights.approx_shared_borrowers(spark, folder))
    pairs = [(a, b) for a in borrowers for b in borrowers if a < b]
    assert_same_rows([row[:2] for row in estimated], pairs)
    for a, b, estimate in estimated:
        intersection_size = len(borrowers[a] & borrowers[b])
        union_size = len(borrowers[a] | borrowers[b])
        assert (
            abs(estimate - intersection_size)
            <= 0.1 * intersection_size + 0.005 * union_size + 1
        )


def test_shared_borrowers_estimate_with_saturated_sketches(spark, tables):
    employees = [(f"E{i}", None, None, None, f"B{i}") for i in (0, 1)]
    db = Tables(spark, tables(branch=[("B0",), ("B1",)], employees=employees))
    loans_df = spark.range(200_000).select(
        F.col("id").alias("issued_id"),
        (F.col("id") % 180_000).alias("issued_member_id"),
        F.concat(F.lit("E"), F.expr("id DIV 100000")).alias("issued_emp_id"),
    )
    pairs_df = insights.approx_shared_borrowers(
        spark, db.replace({LOANS: loans_df.to(LOANS.struct)})
    )
    assert collect_rows(pairs_df) == [("B0", "B1", pytest.approx(20_000, rel=0.1))]


def test_single_month_rerun_overwrites_only_that_partition(spark, tables, tmp_path):
    def run_ledger(loans, month=None):
        folder = tables(
            issued_status=[(loan_id, None, None, day) for loan_id, day in loans]
        )
        ledger_df = insights.loan_ledger(spark, folder, target=tmp_path, month=month)
        return dict(collect_rows(ledger_df.select("issued_id", "issue_month")))

    run_ledger([("a", "2024-01-31"), ("b", "2024-02-01"), ("c", None)])
    partition_dirs = Path(latest_run(spark, tmp_path).path("loan_ledger")).glob(
        "issue_month=*"
    )
    assert {path.name.split("=")[1] for path in partition_dirs} == {
        "2024-01",
        "2024-02",
        "unknown",
    }
    new_loans = [("x", "2024-01-15"), ("y", "2024-02-29")]
    assert run_ledger(new_loans, month="2024-02") == {
        "a": "2024-01",
        "y": "2024-02",
        "c": "unknown",
    }
    assert run_ledger(new_loans, month="unknown") == {"a": "2024-01", "y": "2024-02"}
    assert run_ledger(new_loans) == {"x": "2024-01", "y": "2024-02"}
