"""Personalized recommendations of books that a member has not borrowed yet."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.functions.text import folded
from lendlake.operators.loans import get_loans, filter_known_parents
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import assign_serial
from lendlake.operators.sizes import get_shuffle_partitions
from lendlake.operators.skew import SALT_COLUMN, gather
from lendlake.schema import BOOKS, MEMBERS
from lendlake.sources.scratch import materialize, materialize_with_metrics
from lendlake.sources.tables import TableSource, Tables, open_tables

# Weight added to an author per book borrowed, relative to a weight of 1 for global popularity.
AUTHOR_AFFINITY = 0.1
# Additive smoothing for reader counts, so that books with no loans can also be recommended.
READER_PSEUDOCOUNT = 0.5

# A shelf is a candidate pool. Every book is on the catalogue-wide shelf, plus its author's if any.
_CATALOGUE_SHELF = ""
_POSITIONS_PER_CHUNK = 10_000


def recommend_books(
    spark: SparkSession,
    source: TableSource,
    *,
    train_before: date = date(2024, 3, 1),
    top: int = 10,
) -> DataFrame:
    """Recommend the `top` books that each borrower had not borrowed before `train_before`.

    The model assumes a member picks either from the whole catalogue or from an author they have
    read, in both cases in proportion to a book's reader count. The best candidates therefore rank
    near the top of the catalogue or of one of those authors. Only these candidates are scored,
    which gives exactly the same result as scoring every book.
    """
    db = open_tables(spark, source)
    loans = filter_known_parents(
        get_loans(db).filter(F.col("issued_date") < train_before), db, MEMBERS
    )
    interactions = materialize(loans.select("member_id", "isbn").distinct())
    books = _compute_popularity(db, interactions)
    candidates = _score_candidates(books, interactions, top).unionByName(
        interactions, allowMissingColumns=True
    )
    rank_window = Window.partitionBy("member_id").orderBy(F.desc("score"), "isbn")
    return (
        gather(candidates, interactions.select("member_id"), spread_by="isbn")
        .groupBy("member_id", SALT_COLUMN, "isbn")
        .agg(
            F.max("score").alias("score"),
            F.bool_or(F.col("score").isNull()).alias("is_read"),
        )
        .filter(~F.col("is_read"))
        .select(
            "member_id",
            F.row_number().over(rank_window).alias("place"),
            "isbn",
            "score",
        )
        # Spark also applies this limit before the shuffle, which keeps skewed members cheap.
        .filter(F.col("place") <= top)
    )


def _compute_popularity(db: Tables, interactions: DataFrame) -> DataFrame:
    """Return each book's `popularity` (its share of the smoothed reader counts) and `shelves`."""
    smoothed_readers = (F.zeroifnull("count") + READER_PSEUDOCOUNT).alias("readers")
    shelves = F.array_distinct(
        F.array_compact(F.array(F.lit(_CATALOGUE_SHELF), folded("author")))
    )
    books_with_counts = db[BOOKS].join(
        interactions.groupBy("isbn").count(), "isbn", "left"
    )
    books, metrics = materialize_with_metrics(
        books_with_counts.select("isbn", shelves.alias("shelves"), smoothed_readers),
        readers=F.sum("readers"),
    )
    return books.withColumn("popularity", F.col("readers") / F.lit(metrics["readers"]))


def _score_candidates(books: DataFrame, interactions: DataFrame, top: int) -> DataFrame:
    """Score enough top-ranked books on each of a member's shelves to include `top` unread ones."""
    shelf = F.explode("shelves").alias("shelf")
    sort_keys = ["shelf", F.desc("popularity"), "isbn"]
    ranked = assign_serial(books.select("isbn", "popularity", shelf), sort_keys, "at")
    shelf_stats = ranked.groupBy("shelf").agg(
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.sum("popularity").alias("fame"),
    )
    member_shelves = lookup_join(
        interactions,
        books.select("isbn", "shelves"),
        "isbn",
        "inner",
        spread_by="member_id",
    )
    shelf_counts = materialize(
        member_shelves.select("member_id", shelf).groupBy("member_id", "shelf").count()
    )
    affinity = F.when(F.col("shelf") == _CATALOGUE_SHELF, 0).otherwise(AUTHOR_AFFINITY)
    ranges = materialize(
        lookup_join(shelf_counts, shelf_stats, "shelf", spread_by="member_id").select(
            "member_id",
            (1 + affinity * F.col("count") / F.col("fame")).alias("pull"),
            "first",
            F.least("last", F.col("first") + F.col("count") + top - 1).alias("last"),
        )
    )
    positions = ranked.select("at", "isbn", "popularity")
    candidates = lookup_join(
        _explode_positions(ranges),
        positions,
        "at",
        "inner",
        spread_by="member_id",
        exploded=True,
    )
    return candidates.select(
        "member_id", "isbn", (F.col("popularity") * F.col("pull")).alias("score")
    )


def _explode_positions(ranges: DataFrame) -> DataFrame:
    """Explode each `first` to `last` range into one row per position `at`.

    Long ranges are split into chunks and repartitioned first to spread the work across tasks.
    """
    chunk_starts = F.sequence("first", "last", F.lit(_POSITIONS_PER_CHUNK))
    chunk_end = F.least("last", F.col("first") + _POSITIONS_PER_CHUNK - 1)
    return (
        ranges.withColumn("first", F.explode(chunk_starts))
        .repartition(get_shuffle_partitions(ranges), "member_id", "first")
        .withColumn("at", F.explode(F.sequence("first", chunk_end)))
    )
