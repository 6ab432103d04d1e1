"""Predict the probability that a loan is not returned by its due date."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.concurrency import map_concurrently
from lendlake.operators.loans import get_loans, with_book, with_branch, with_returns
from lendlake.operators.lookup import lookup_join
from lendlake.policy import DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.sources.scratch import materialize, materialize_with_metrics
from lendlake.sources.tables import TableSource, open_tables

# Target encoding smoothing per feature, as a pseudo-count of loans at the overall late rate.
# A member's late rate is informative after a few loans; categories and branches vary much less.
FEATURE_SMOOTHING = {"member_id": 4, "category": 25, "branch_id": 250}


def predict_late_returns(
    spark: SparkSession,
    source: TableSource,
    *,
    train_before: date = date(2024, 1, 1),
    start: date = date(2024, 2, 1),
    end: date = date(2024, 4, 30),
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
) -> DataFrame:
    """Return the predicted `risk` and actual `late` label for loans issued from `start` to `end`.

    Fits a logistic regression on the member, category and branch late rates of loans issued before
    `train_before`. All training loans fall due before `start`, which prevents data leakage.
    """
    if train_before + timedelta(days=terms.loan_days) > start:
        raise ValueError(
            "Every training loan must fall due before the first loan to be scored."
        )
    db = open_tables(spark, source)
    is_train = F.col("issued_date") < train_before
    selected_loans = get_loans(db).filter(
        is_train | F.col("issued_date").between(start, end)
    )
    is_late = F.coalesce(F.col("return_date") > terms.due_date(), F.lit(True))
    enriched_loans = with_book(
        with_branch(with_returns(selected_loans, db), db), db, "category"
    )
    loans, metrics = materialize_with_metrics(
        enriched_loans.select(
            "issued_id", "issued_date", is_late.alias("late"), *FEATURE_SMOOTHING
        ),
        loans=F.count_if(is_train),
        late=F.count_if(is_train & F.col("late")),
    )
    base_rate = (metrics["late"] + 0.5) / (metrics["loans"] + 1)
    if metrics["late"] in (0, metrics["loans"]):
        return loans.filter(~is_train).select(
            "issued_id", "late", F.lit(base_rate).alias("risk")
        )

    train_df = loans.filter(is_train)
    target_stats = map_concurrently(
        spark, lambda feature: _get_target_stats(train_df, feature), FEATURE_SMOOTHING
    )
    risk = _fit_late_probability(
        _target_encode(train_df, target_stats, base_rate, leave_out_own=True)
    )
    scoring_df = _target_encode(
        loans.filter(~is_train), target_stats, base_rate, leave_out_own=False
    )
    return scoring_df.select("issued_id", "late", risk.alias("risk"))


def _get_target_stats(train_df: DataFrame, feature: str) -> DataFrame:
    """Count total (`seen`) and late (`seen_late`) training loans for each value of a feature."""
    counts = F.count("*").alias("seen"), F.count_if("late").alias("seen_late")
    return materialize(train_df.groupBy(feature).agg(*counts))


def _target_encode(
    loans: DataFrame,
    target_stats: list[DataFrame],
    base_rate: float,
    leave_out_own: bool,
) -> DataFrame:
    """Replace each feature value with the log odds of its smoothed late rate in the training set.

    Set `leave_out_own` for training loans, so each loan's own label does not leak into its features.
    """
    own_count, own_late_count = (
        (1, F.col("late").cast("int")) if leave_out_own else (0, 0)
    )
    loan_count = F.col("seen") - own_count
    late_count = F.col("seen_late") - own_late_count
    encoded = loans
    for (feature, smoothing), stats in zip(FEATURE_SMOOTHING.items(), target_stats):
        late_rate = F.coalesce(
            (late_count + smoothing * base_rate) / (loan_count + smoothing),
            F.lit(base_rate),
        )
        encoded = lookup_join(
            encoded, stats, feature, spread_by="issued_id", keys_from=loans
        )
        encoded = encoded.withColumn(
            feature, F.log(late_rate / (1 - late_rate))
        ).select(loans.columns)
    return encoded


def _fit_late_probability(train_df: DataFrame) -> Column:
    """Fit a logistic regression and return its probability as an expression over the features."""
    # Bin the features so similar loans collapse into one weighted row, which keeps iterations cheap.
    binned_features = [
        (F.rint(F.col(feature) * 20) / 20).alias(feature)
        for feature in FEATURE_SMOOTHING
    ]
    weighted_df = materialize(
        train_df.groupBy("late", *binned_features).count()
    ).select(
        array_to_vector(F.array(*FEATURE_SMOOTHING)).alias("features"),
        F.col("late").cast("double").alias("label"),
        "count",
    )
    model = LogisticRegression(weightCol="count", regParam=1e-3, tol=1e-4).fit(
        weighted_df
    )
    weighted_terms = (
        F.col(feature) * float(weight)
        for feature, weight in zip(FEATURE_SMOOTHING, model.coefficients)
    )
    return 1 / (1 + F.exp(-sum(weighted_terms, F.lit(model.intercept))))
