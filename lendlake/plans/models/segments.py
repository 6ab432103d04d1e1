"""Member segmentation by borrowing behavior."""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.loans import get_loans, with_returns
from lendlake.policy import BUSINESS_DATE
from lendlake.schema import MEMBERS
from lendlake.sources.scratch import materialize_with_metrics
from lendlake.sources.tables import TableSource, open_tables

# A standard deviation below this is floating-point noise, so the feature is treated as constant.
_MIN_SPREAD = 1e-12


def segment_members(
    spark: SparkSession,
    source: TableSource,
    *,
    run_date: date = BUSINESS_DATE,
    segments: int = 5,
) -> DataFrame:
    """Cluster borrowers by loan frequency, recency and share of open loans.

    Runs k-means on log(`loans`), `days_since_loan` and `open_share`, each standardized to unit
    variance so that all three features have equal weight.
    """
    db = open_tables(spark, source)
    features = [F.log("loans"), F.col("days_since_loan"), F.col("open_share")]
    member_stats, metrics = materialize_with_metrics(
        with_returns(get_loans(db).filter(F.col("issued_date") <= run_date), db)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("loans"),
            F.datediff(F.lit(run_date), F.max("issued_date")).alias("days_since_loan"),
            (F.count_if(~F.col("returned")) / F.count("*")).alias("open_share"),
        )
        .join(db[MEMBERS].select("member_id"), "member_id"),
        members=F.count("*"),
        means=F.array(*map(F.avg, features)),
        spreads=F.array(*map(F.stddev_pop, features)),
    )
    if not metrics["members"]:
        return member_stats.withColumn("segment", F.lit(0))
    scaled_features = [
        (feature - mean) / stddev if stddev > _MIN_SPREAD else F.lit(0.0)
        for feature, mean, stddev in zip(features, metrics["means"], metrics["spreads"])
    ]
    training_df = member_stats.withColumn(
        "features", array_to_vector(F.array(*scaled_features))
    )
    model = KMeans(
        k=segments, predictionCol="segment", maxIter=100, tol=0.01, seed=1
    ).fit(training_df)
    return model.transform(training_df).drop("features")
