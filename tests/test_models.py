"""Tests that models beat a baseline on held-out data, avoid leakage and handle edge cases."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendlake import Tables
from lendlake.operators.changes import update_where
from lendlake.plans import models
from lendlake.plans.models.categories import FEATURE_WEIGHTS
from lendlake.plans.models.recommendations import AUTHOR_AFFINITY, READER_PSEUDOCOUNT
from lendlake.schema import BOOKS, LOANS, RETURNS
from tests.support import (
    assert_same_rows,
    assert_scalable_plan,
    collect_rows,
    query_duckdb_rows,
    query_duckdb_table,
)

LATE_AND_CATEGORY_SHARE_SQL = """
    WITH loans AS (
        SELECT issued_id, issued_date, category, issued_date < '2024-01-01' AS trains,
               count(*) FILTER (return_date <= issued_date + 30) = 0 AS late
        FROM issued_status
        LEFT JOIN return_status USING (issued_id) LEFT JOIN books ON isbn = issued_book_isbn
        GROUP BY ALL
    )
    SELECT issued_id, late, coalesce(
        avg(late::INT) FILTER (trains AND category IS NOT NULL) OVER (PARTITION BY category),
        avg(late::INT) FILTER (trains) OVER ()) AS risk
    FROM loans QUALIFY issued_date BETWEEN '2024-02-01' AND '2024-04-30'
"""
DAILY_LOANS_SQL = """
    SELECT branch_id, issued_date, count(*)
    FROM issued_status JOIN employees ON emp_id = issued_emp_id GROUP BY ALL
"""
FIRST_READS_SQL = """
    SELECT member_id, isbn, min(issued_date) < '2024-03-01'
    FROM issued_status JOIN members ON member_id = issued_member_id
    JOIN books ON isbn = issued_book_isbn
    WHERE issued_date IS NOT NULL GROUP BY ALL
"""
MEMBER_FEATURES_SQL = """
    SELECT member_id, count(*), DATE '2024-06-01' - max(issued_date),
           avg((NOT EXISTS (FROM return_status r WHERE r.issued_id = l.issued_id))::INT)
    FROM issued_status l JOIN members ON member_id = issued_member_id
    WHERE issued_date <= '2024-06-01' GROUP BY member_id
"""


def roc_auc(loans: pd.DataFrame) -> float:
    n_late = loans.late.sum()
    n_on_time = (~loans.late).sum()
    return (loans.risk.rank()[loans.late].sum() - n_late * (n_late + 1) / 2) / (
        n_late * n_on_time
    )


def split_reads_by_cutoff(input_dir) -> tuple[dict[str, set], dict[str, set]]:
    train_reads = defaultdict(set)
    test_reads = defaultdict(set)
    for member, isbn, is_before_cutoff in query_duckdb_rows(input_dir, FIRST_READS_SQL):
        (train_reads if is_before_cutoff else test_reads)[member].add(isbn)
    return train_reads, test_reads


def test_late_return_auc_beats_category_baseline(spark, large_sample):
    predictions = models.predict_late_returns(spark, large_sample).toArrow()
    baseline = query_duckdb_table(large_sample, LATE_AND_CATEGORY_SHARE_SQL)
    assert_same_rows(predictions.drop("risk"), baseline.drop("risk"))
    assert roc_auc(predictions.to_pandas()) > roc_auc(baseline.to_pandas()) + 0.05


def test_late_return_risks_do_not_leak_future_returns(spark, awkward, large):
    db = Tables(spark, awkward)
    truncated_db = db.replace(
        {RETURNS: db[RETURNS].where("return_date < '2024-02-01'")}
    )
    risks, truncated_risks = (
        dict(collect_rows(models.predict_late_returns(spark, source).drop("late")))
        for source in (db, truncated_db)
    )
    assert risks.keys() == {
        row[0] for row in query_duckdb_rows(awkward, LATE_AND_CATEGORY_SHARE_SQL)
    }
    assert all(0 <= risk <= 1 for risk in risks.values())
    assert risks == pytest.approx(truncated_risks)


def test_forecasts_beat_seasonal_naive_baseline(spark, large_sample):
    daily_loans = Counter(
        {row[:2]: row[2] for row in query_duckdb_rows(large_sample, DAILY_LOANS_SQL)}
    )
    last_week = {
        day.weekday(): day for day in pd.date_range(end="2024-05-03", periods=7).date
    }
    rows = collect_rows(models.forecast_branch_loans(spark, large_sample))
    assert len(rows) == 28 * len(query_duckdb_rows(large_sample, "FROM branch"))
    model_sse = baseline_sse = 0
    for branch, day, actual, forecast in rows:
        assert actual == daily_loans[branch, day]
        model_sse += (actual - forecast) ** 2
        baseline_sse += (actual - daily_loans[branch, last_week[day.weekday()]]) ** 2
    assert model_sse < 0.75 * baseline_sse


def test_forecasts_ignore_future_loans_and_are_zero_without_history(
    spark, awkward, large
):
    db = Tables(spark, awkward)
    truncated_db = db.replace({LOANS: db[LOANS].where("issued_date <= '2024-05-03'")})
    forecasts, truncated_forecasts = (
        {
            row[:2]: row[3]
            for row in collect_rows(models.forecast_branch_loans(spark, source))
        }
        for source in (db, truncated_db)
    )
    assert forecasts == pytest.approx(truncated_forecasts)
    branches_with_history = {
        branch
        for branch, day, _ in query_duckdb_rows(awkward, DAILY_LOANS_SQL)
        if day and date(2022, 1, 1) <= day <= date(2024, 5, 3)
    }
    assert {branch for (branch, _), forecast in forecasts.items() if forecast == 0}
    for (branch, _), forecast in forecasts.items():
        assert (
            0 < forecast < math.inf
            if branch in branches_with_history
            else forecast == 0
        )


@pytest.mark.parametrize("days", [21, 450])
def test_constant_demand_gives_flat_forecast_for_short_and_long_history(
    spark, tables, days
):
    dates = pd.date_range(end="2024-05-03", periods=days).date
    loans = [
        (f"{day}/{i}", None, None, day, None, "E1") for day in dates for i in range(4)
    ]
    dimension_tables = {
        "branch": [("B1",)],
        "employees": [("E1", None, None, None, "B1")],
    }
    rows = models.forecast_branch_loans(
        spark, tables(issued_status=loans, **dimension_tables)
    ).collect()
    assert [row.forecast for row in rows] == pytest.approx([4] * 28, rel=0.02)


def test_forecast_captures_trend_with_under_a_year_of_history(spark, tables):
    indexed_dates = enumerate(pd.date_range(end="2024-05-03", periods=300).date)
    loans = [
        (f"{day_index}/{i}", None, None, day, None, "E1")
        for day_index, day in indexed_dates
        for i in range(day_index // 9)
    ]
    dimension_tables = {
        "branch": [("B1",)],
        "employees": [("E1", None, None, None, "B1")],
    }
    input_dir = tables(issued_status=loans, **dimension_tables)
    rows = sorted(collect_rows(models.forecast_branch_loans(spark, input_dir)))
    assert rows[0][3] != pytest.approx(rows[21][3]) and rows[0][3] == pytest.approx(
        33, rel=0.15
    )


def test_recommendation_hit_rate_beats_popularity_baseline(spark, large_sample):
    train_reads, test_reads = split_reads_by_cutoff(large_sample)
    reader_counts = Counter(isbn for books in train_reads.values() for isbn in books)
    most_popular = sorted(reader_counts, key=lambda isbn: (-reader_counts[isbn], isbn))
    recommendations = defaultdict(set)
    for member, _, isbn, _ in collect_rows(models.recommend_books(spark, large_sample)):
        recommendations[member].add(isbn)
    assert recommendations.keys() == train_reads.keys()
    model_hits = baseline_hits = 0
    for member, books in train_reads.items():
        assert len(recommendations[member] - books) == 10
        baseline = [
            isbn for isbn in most_popular[: len(books) + 10] if isbn not in books
        ][:10]
        model_hits += not test_reads[member].isdisjoint(recommendations[member])
        baseline_hits += not test_reads[member].isdisjoint(baseline)
    assert model_hits > 1.25 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark, awkward, large):
    train_reads, _ = split_reads_by_cutoff(awkward)
    authors = {
        isbn: " ".join((author or "").lower().split())
        for isbn, author in query_duckdb_rows(awkward, "SELECT isbn, author FROM books")
    }
    reader_counts = {
        isbn: READER_PSEUDOCOUNT + sum(isbn in b for b in train_reads.values())
        for isbn in authors
    }

    def compute_score(isbn: str, books: set) -> float:
        author_books = {other for other in authors if authors[other] == authors[isbn]}
        affinity = AUTHOR_AFFINITY * len(books & author_books) if authors[isbn] else 0
        return reader_counts[isbn] * (
            1 / sum(reader_counts.values())
            + affinity / sum(map(reader_counts.get, author_books))
        )

    rows = collect_rows(assert_scalable_plan(models.recommend_books(spark, awkward)))
    for member, books in train_reads.items():
        top_scores = sorted(
            (compute_score(isbn, books) for isbn in authors.keys() - books),
            reverse=True,
        )[:10]
        recommendations = sorted(row[1:] for row in rows if row[0] == member)
        assert [rank for rank, _, _ in recommendations] == list(
            range(1, len(top_scores) + 1)
        )
        assert [score for _, _, score in recommendations] == pytest.approx(top_scores)
        assert [
            compute_score(isbn, books) for _, isbn, _ in recommendations
        ] == pytest.approx(top_scores)
    assert {row[0] for row in rows} == train_reads.keys()


def test_category_suggestions_halve_majority_class_baseline_errors(spark, sample):
    rows = [
        row
        for row in collect_rows(models.suggest_book_categories(spark, sample))
        if row[1]
    ]
    baseline_errors = len(rows) - max(
        Counter(category for _, category, _ in rows).values()
    )
    assert (
        sum(category != suggested for _, category, suggested in rows)
        <= baseline_errors / 2
    )


def test_category_suggestion_does_not_leak_own_label(spark, awkward, large):
    db = Tables(spark, awkward)
    is_target_book = F.col("isbn") == "I-3"
    suggestions = set()
    for label in ("History", "Seen nowhere else", None):
        books_df = update_where(db[BOOKS], is_target_book, {"category": label})
        suggestions_df = models.suggest_book_categories(
            spark, db.replace({BOOKS: books_df})
        )
        suggestions.add(
            assert_scalable_plan(suggestions_df)
            .where(is_target_book)
            .first()
            .suggested_category
        )
    assert len(suggestions) == 1
    assert suggestions.isdisjoint({None, "", "Seen nowhere else"})


def test_category_suggestions_match_brute_force_scoring(spark, tables, large):
    rng = np.random.default_rng(0)
    cardinalities = {"book_title": 150, "category": 40, "author": 25, "publisher": 3}
    books = pd.DataFrame(
        {name: rng.zipf(1.3, 300) % count for name, count in cardinalities.items()}
    )
    books = books.astype(str).assign(isbn=books.index.astype(str))
    books.loc[::7, "category"] = None

    def predict_category(book: pd.Series) -> str:
        train_books = books.drop(book.name).dropna()
        prior = train_books.category.value_counts(normalize=True)
        score = np.log(prior)
        for feature, smoothing in FEATURE_WEIGHTS.items():
            matching_labels = train_books.category[
                train_books[feature] == book[feature]
            ]
            lift = (matching_labels.value_counts() / prior + smoothing) / (
                len(matching_labels) + smoothing
            )
            score += np.log(lift.fillna(1).clip(lower=1))
        return score.round(9).sort_index().idxmax()

    rows = books.assign(rental_price=None, status=None)[BOOKS.columns].to_numpy()
    suggestions_df = models.suggest_book_categories(spark, tables(books=rows)).drop(
        "category"
    )
    assert_same_rows(
        suggestions_df, zip(books.isbn, books.apply(predict_category, axis=1))
    )


def test_sole_labelled_book_gets_no_suggestion(spark, tables):
    input_dir = tables(books=[("a", "Ages", "History"), ("b", None, "")])
    suggestions_df = models.suggest_book_categories(spark, input_dir)
    assert_same_rows(suggestions_df, [("a", "History", None), ("b", "", "History")])


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_segments_have_low_inertia_and_match_nearest_centroid(request, spark, size):
    input_dir = request.getfixturevalue(size)
    result = models.segment_members(spark, input_dir).toArrow()
    assert_same_rows(
        result.drop("segment"), query_duckdb_rows(input_dir, MEMBER_FEATURES_SQL)
    )
    members = result.to_pandas()
    features = np.column_stack(
        [np.log(members.loans), members.days_since_loan, members.open_share]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(members.segment) == set(range(5))
    centroids = np.array(
        [features[members.segment == segment].mean(axis=0) for segment in range(5)]
    )
    squared_distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == members.segment).mean() >= 0.95
    assert (
        squared_distances[members.index, members.segment].sum()
        <= 0.45 * (features**2).sum()
    )


def test_members_with_identical_features_share_a_segment(spark, tables):
    members = [(f"C{i}",) for i in range(7)]
    loans = [(f"IS{member}", member, None, "2024-05-01") for (member,) in members]
    segments_df = models.segment_members(
        spark, tables(members=members, issued_status=loans)
    )
    assert_same_rows(segments_df.drop("member_id"), [(1, 31, 1.0, 0)] * 7)
