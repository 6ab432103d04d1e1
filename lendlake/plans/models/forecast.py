"""Forecast daily loan volume per branch."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.dates import explode_date_range
from lendlake.operators.loans import get_loans, count_loans, with_known_branch
from lendlake.policy import HISTORY_START
from lendlake.schema import BRANCH
from lendlake.sources.scratch import materialize_with_metrics
from lendlake.sources.tables import TableSource, open_tables

# A branch's level is estimated from its full history, then updated over each of these windows.
RECENT_WINDOW_DAYS = (224, 56, 14)
# Number of loans a window needs to carry the same weight as the prior level estimate.
PRIOR_LOAN_COUNT = 500
# Scale trend and annual seasonality down so they are regularized more strongly than the weekday
# features. They then take effect gradually, as the history gets long enough to support them.
SLOW_TERM_SCALE = 0.25


def forecast_branch_loans(
    spark: SparkSession,
    source: TableSource,
    *,
    train_from: date = HISTORY_START,
    train_to: date = date(2024, 5, 3),
    days: int = 28,
) -> DataFrame:
    """Forecast each branch's daily loans for desk staff planning.

    Returns forecast and actual loans for the `days` days after `train_to`. A single Poisson
    regression fits day-of-week effects, annual seasonality and trend across all branches. Each
    branch scales that curve by its own level, which adapts quickly to recent weeks at high-volume
    branches and slowly at low-volume ones, where recent counts are mostly noise.
    """
    db = open_tables(spark, source)
    forecast_end = train_to + timedelta(days=days)
    business_date = F.col("business_date")
    loans = get_loans(db).filter(F.col("issued_date").between(train_from, forecast_end))
    counts = count_loans(with_known_branch(loans, db), "branch_id", "issued_date")
    calendar = db[BRANCH].select(
        "branch_id", explode_date_range(train_from, forecast_end), F.lit(0)
    )
    series, metrics = materialize_with_metrics(
        counts.union(calendar)
        .groupBy("branch_id", F.col("issued_date").alias("business_date"))
        .agg(F.sum("loans").alias("loans")),
        opened=F.min(
            F.when((business_date <= train_to) & (F.col("loans") > 0), business_date)
        ),
    )
    # Exclude days before the first loan, since they carry no information about demand.
    first_loan_date = metrics["opened"]
    history = series.filter(
        business_date.between(first_loan_date or train_from, train_to)
    )
    curve = _fit_curve(history, train_to) if first_loan_date else F.lit(1.0)
    levels = history.groupBy("branch_id").agg(
        _estimate_branch_level(curve, train_to).alias("level")
    )
    return (
        series.filter(business_date > train_to)
        .join(levels, "branch_id")
        .select(
            "branch_id",
            business_date,
            F.col("loans").alias("actual_loans"),
            (F.col("level") * curve).alias("forecast"),
        )
    )


def _fit_curve(history: DataFrame, train_to: date) -> Column:
    """Fit a Poisson regression and return the expected total loans on each `business_date`."""
    features = [
        (F.weekday("business_date") == weekday).cast("double") for weekday in range(7)
    ]
    years = F.datediff("business_date", F.lit(train_to)) / 365.25
    long_term_features = years, F.sin(years * math.tau), F.cos(years * math.tau)
    features += [feature * SLOW_TERM_SCALE for feature in long_term_features]
    daily_totals = history.groupBy("business_date").agg(F.sum("loans").alias("label"))
    train_df = daily_totals.withColumn(
        "features", array_to_vector(F.array(*features))
    ).persist()
    try:
        model = GeneralizedLinearRegression(
            family="poisson", regParam=1e-3, tol=1e-3
        ).fit(train_df)
    finally:
        train_df.unpersist()
    weighted_terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return F.exp(sum(weighted_terms, F.lit(model.intercept)))


def _estimate_branch_level(curve: Column, train_to: date) -> Column:
    """Return an aggregate expression that estimates a branch's share of the fitted curve."""
    level = F.sum("loans") / F.sum(curve)
    for window_days in RECENT_WINDOW_DAYS:
        in_window = F.col("business_date") > train_to - timedelta(days=window_days)
        actual = F.sum(F.when(in_window, F.col("loans")))
        expected = F.sum(F.when(in_window, curve))
        level = (
            level * (actual + PRIOR_LOAN_COUNT) / (level * expected + PRIOR_LOAN_COUNT)
        )
    return level
