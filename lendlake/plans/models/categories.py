"""Predict the most likely category for each book."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import folded
from lendlake.operators.lookup import lookup_join
from lendlake.schema import BOOKS
from lendlake.sources.scratch import materialize, materialize_with_metrics
from lendlake.sources.tables import TableSource, open_tables

# Smoothing weight per feature: the pseudo-count of books that shrinks its counts toward the prior.
FEATURE_WEIGHTS = {"author": 1.0, "publisher": 8.0, "book_title": 4.0}


def suggest_book_categories(spark: SparkSession, source: TableSource) -> DataFrame:
    """Suggest a category for every book from its author, publisher and title.

    As in naive Bayes, each category's prior is multiplied by the lift from each feature. The model
    is count-based, so scoring is leave-one-out: a book's own label is subtracted from the counts,
    and its suggestion depends only on other books. Suggestions that differ from the stored
    category are worth reviewing, as either may be wrong.
    """
    books = open_tables(spark, source)[BOOKS]
    labelled = books.withColumn("own", F.nullif("category", F.lit("")))
    label_counts = (
        labelled.dropna(subset="own").groupBy("own").count().toDF("label", "size")
    )
    label_counts, metrics = materialize_with_metrics(label_counts, books=F.sum("size"))
    feature_counts, book_features = _build_feature_counts(labelled)

    candidates = _get_candidate_labels(
        book_features, feature_counts, label_counts, metrics["books"] or 1
    )
    candidate_features = lookup_join(
        candidates, label_counts, "label", "inner", spread_by="isbn"
    )
    candidate_features = candidate_features.filter(
        _leave_one_out_label_count("size") > 0
    ).select("*", F.inline_outer("clues"))
    lift = (
        _leave_one_out_label_count("count") / F.col("prior") + F.col("mixed_in")
    ) / (_leave_one_out_total(F.col("books")) + F.col("mixed_in"))
    neg_log_score = -(F.log("prior") + F.sum(F.log(F.greatest(lift, F.lit(1.0)))))
    predictions = (
        lookup_join(
            candidate_features,
            feature_counts.drop("mixed_in"),
            ["clue", "label"],
            spread_by="isbn",
            exploded=True,
        )
        .withColumn(
            "prior",
            _leave_one_out_label_count("size")
            / _leave_one_out_total(F.lit(metrics["books"])),
        )
        .groupBy("isbn", "label", "prior")
        .agg(F.round(neg_log_score, 9).alias("doubt"))
        .groupBy("isbn")
        .agg(F.min(F.struct("doubt", "label"))["label"].alias("suggested_category"))
    )
    return books.select("isbn", "category").join(predictions, "isbn", "left")


def _build_feature_counts(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return counts per feature (`clue`) and `label`, and each book's features, most `labels` first."""
    feature_structs = [
        F.struct(
            F.when(F.trim(name) != "", F.xxhash64(F.lit(name), folded(name))).alias(
                "clue"
            ),
            F.lit(smoothing).alias("mixed_in"),
        )
        for name, smoothing in FEATURE_WEIGHTS.items()
    ]
    features = materialize(
        labelled.select("isbn", "own", F.inline(F.array(*feature_structs)))
    )
    feature_counts = (
        features.dropna()
        .groupBy("clue", "mixed_in", F.col("own").alias("label"))
        .count()
    )
    feature_counts = materialize(feature_counts)
    feature_totals = feature_counts.groupBy("clue").agg(
        F.count("*").alias("labels"), F.sum("count").alias("books")
    )
    informative_feature = F.when(
        _leave_one_out_total(F.col("books")) > 0,
        F.struct("labels", "clue", "mixed_in", "books"),
    )
    book_features = (
        lookup_join(features, feature_totals, "clue", spread_by="isbn")
        .groupBy("isbn", "own")
        .agg(
            F.sort_array(F.collect_list(informative_feature), asc=False).alias("clues")
        )
    )
    return feature_counts, materialize(book_features)


def _get_candidate_labels(
    book_features: DataFrame,
    feature_counts: DataFrame,
    label_counts: DataFrame,
    num_labelled: int,
) -> DataFrame:
    """Return each book's candidate labels, pruning those that cannot score highest.

    A book's broadest feature, such as a large publisher, may co-occur with every label. Of the
    labels supported only by that feature, only its top-ranked one can win, or the runner-up if the
    top one is the book's own label. Likewise, a label with no supporting feature can win only if it
    is one of the two most frequent.
    """
    joined_counts = lookup_join(feature_counts, label_counts, "label", spread_by="clue")
    feature_labels = feature_counts.select(
        "clue", "label", F.lit(False).alias("widest")
    )
    # Unlabelled books are scored against all labelled books; labelled ones exclude themselves.
    for num_others in {num_labelled, max(num_labelled - 1, 1)}:
        smoothed_count = F.round(
            F.col("count") + F.col("mixed_in") * F.col("size") / num_others, 9
        )
        rank = F.row_number().over(
            Window.partitionBy("clue").orderBy(smoothed_count.desc(), "label")
        )
        top_labels = joined_counts.withColumn("place", rank).filter("place <= 2")
        feature_labels = feature_labels.union(
            top_labels.select("clue", "label", F.lit(True))
        )
    exploded_features = book_features.select(
        "*", F.posexplode("clues.clue").alias("place", "clue")
    )
    supported = exploded_features.withColumn("widest", F.col("place") == 0).join(
        feature_labels, ["clue", "widest"]
    )
    most_frequent_labels = [
        row.label for row in label_counts.orderBy(F.desc("size"), "label").take(2)
    ]
    fallbacks = book_features.withColumn(
        "label", F.explode(F.lit(most_frequent_labels).cast("array<string>"))
    )
    return materialize(supported.select(fallbacks.columns).union(fallbacks).distinct())


def _leave_one_out_total(labelled_count: Column) -> Column:
    """Exclude the book being scored from a count of labelled books."""
    return labelled_count - F.col("own").isNotNull().cast("int")


def _leave_one_out_label_count(count_column: str) -> Column:
    """Exclude the book being scored from a count of books with the candidate `label`."""
    return F.col(count_column) - F.equal_null("label", "own").cast("int")
