"""Approximate dashboard metrics that trade a small error for much less shuffling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import format_month, month_start
from lendlake.functions.logic import rollup_grain
from lendlake.operators.loans import (
    get_loans,
    count_loans,
    get_dated_loans,
    with_book,
    with_branch,
    with_known_branch,
    with_returns,
)
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import assign_serial
from lendlake.operators.sizes import materialise_for_size_estimate
from lendlake.schema import BOOKS
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables

# Log2 of the sketch sizes. They give standard errors of about 0.8% and 1.1%.
_HLL_LG_CONFIG_K = 14
_THETA_LG_NOM_ENTRIES = 13
# The relative rank error of a percentile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def approx_active_members(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the distinct borrowers per branch and month, per branch, and overall.

    The totals merge the monthly HyperLogLog sketches, which avoids both double counting and a
    second pass over the loans. `grain` is 'month', 'branch' or 'all'.
    """
    db = open_tables(spark, source)
    monthly_sketches = (
        with_branch(get_dated_loans(db).dropna(subset="member_id"), db)
        .groupBy("branch_id", month_start("issued_date").alias("issue_month"))
        .agg(
            F.count("*").alias("loans"),
            F.hll_sketch_agg(F.xxhash64("member_id"), _HLL_LG_CONFIG_K).alias(
                "borrowers"
            ),
        )
        .withColumn("issue_month", format_month("issue_month"))
    )
    return (
        monthly_sketches.rollup("branch_id", "issue_month")
        .agg(
            rollup_grain("month", "branch", "all").alias("grain"),
            F.sum("loans").alias("loans"),
            F.hll_sketch_estimate(F.hll_union_agg("borrowers")).alias("borrowers"),
        )
        .select("grain", *monthly_sketches.columns)
    )


def approx_loan_days(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the median, 90th and 99th percentile of loan duration in days per category."""
    db = open_tables(spark, source)
    loan_days = F.datediff("return_date", "issued_date")
    quantiles = {"p50_days": 0.5, "p90_days": 0.9, "p99_days": 0.99}
    percentiles = F.percentile_approx(
        loan_days, list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        with_book(with_returns(get_dated_loans(db), db), db, "category", how="inner")
        .filter(loan_days >= 0)
        .groupBy("category")
        .agg(
            F.count("*").alias("loans"),
            *[percentiles[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )


def approx_popular_books(
    spark: SparkSession, source: TableSource, *, one_in: int = 1_000
) -> DataFrame:
    """Find the books that account for at least 1 / `one_in` of their category's loans.

    An estimate would be enough, but the counts are exact: a sketch per category would require
    joining the category to every loan, which costs more than aggregating per book before the join.
    """
    db = open_tables(spark, source)
    books = db[BOOKS].select("isbn", "category")
    book_counts = materialize(books.join(count_loans(get_loans(db), "isbn"), "isbn"))
    # Wrap the join key in a struct so that null categories match too.
    book_counts = book_counts.withColumn("group", F.struct("category"))
    totals = materialise_for_size_estimate(
        book_counts.groupBy("group").agg(F.sum("loans").alias("category_loans"))
    )
    return (
        lookup_join(book_counts, totals, "group", "inner", spread_by="isbn")
        .filter(F.col("loans") * one_in >= F.col("category_loans"))
        .select(
            "isbn",
            "category",
            "category_loans",
            F.col("loans").alias("estimated_loans"),
        )
    )


def approx_shared_borrowers(spark: SparkSession, source: TableSource) -> DataFrame:
    """Estimate the number of shared borrowers for each pair of branches that have borrowers.

    Loans are aggregated into one Theta sketch of bounded size per branch, and each output row
    intersects two sketches. This avoids a member-level self-join.
    """
    db = open_tables(spark, source)
    sketches = (
        with_known_branch(get_loans(db).dropna(subset="member_id"), db)
        .groupBy("branch_id")
        .agg(
            F.theta_sketch_agg(F.xxhash64("member_id"), _THETA_LG_NOM_ENTRIES).alias(
                "borrowers"
            )
        )
    )
    indexed_branches = assign_serial(sketches, ["branch_id"], "place")
    preceding_indexes = F.explode(F.sequence(F.lit(1), F.col("place") - 1))
    exploded_branches = indexed_branches.filter(F.col("place") > 1).withColumn(
        "place", preceding_indexes
    )
    pairs = lookup_join(
        exploded_branches.toDF("branch_b", "borrowers_b", "place"),
        indexed_branches.toDF("branch_a", "borrowers_a", "place"),
        "place",
        spread_by="branch_b",
        exploded=True,
    )
    shared_count = F.theta_sketch_estimate(
        F.theta_intersection("borrowers_a", "borrowers_b")
    )
    return pairs.select("branch_a", "branch_b", shared_count.alias("shared_borrowers"))
