"""PageRank and community detection on graphs of members and books built from loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.communities import find_communities
from lendlake.operators.loans import (
    get_loans,
    attach,
    count_loans,
    get_dated_loans,
    filter_known_parents,
)
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import assign_serial, union_all, with_offset_values
from lendlake.operators.pagerank import pagerank
from lendlake.schema import BOOKS, MEMBERS
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables


def book_influence(
    spark: SparkSession,
    source: TableSource,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Score each book by its PageRank in the graph of book-to-book borrowing transitions.

    Each pair of consecutive loans of different books by the same member adds weight to the edge
    from the first book to the second. The scores are positive and sum to 1.
    """
    db = open_tables(spark, source)
    # Map ISBNs to compact integer ids, since PageRank shuffles them repeatedly.
    books = assign_serial(db[BOOKS].select("isbn"), ["isbn"], "node")
    sort_keys = ["member_id", "issued_date", "issued_id"]
    loans = attach(get_dated_loans(db).dropna(subset="member_id"), db, books, "inner")
    ordered_loans = assign_serial(loans.select(*sort_keys, "node"), sort_keys, "step")
    edges = (
        with_offset_values(
            ordered_loans, "step", 1, next_member="member_id", next_node="node"
        )
        .filter(
            (F.col("next_member") == F.col("member_id"))
            & (F.col("next_node") != F.col("node"))
        )
        .groupBy("node", "next_node")
        .count()
    )
    scores = pagerank(
        books.select("node"), edges.toDF("src", "dst", "weight"), damping, tolerance
    )
    return books.join(scores, "node").select("isbn", "score")


def reader_communities(
    spark: SparkSession, source: TableSource, *, min_gain: float = 0.005
) -> DataFrame:
    """Detect communities in the bipartite member-book graph, to plan stock and reading groups.

    Only loans with a known member and book count. Returns one row per member and per book in the
    graph, with its `node_type`, `node_id`, `loans`, `community_id` (1 has the most members) and the
    `community_members` and `community_books` counts. A smaller `min_gain` runs more iterations.
    """
    db = open_tables(spark, source)
    # Hash the ids to keep the repeated shuffles small. On a hash collision, both ids still appear
    # in the output, in the same community.
    valid_loans = filter_known_parents(get_loans(db), db, MEMBERS, BOOKS)
    edges = count_loans(valid_loans, F.xxhash64("member_id"), F.xxhash64("isbn"))
    member_labels, book_labels = find_communities(
        edges.toDF("left", "right", "weight"), min_gain
    )
    node_types = {
        "member": (MEMBERS, member_labels, "left"),
        "book": (BOOKS, book_labels, "right"),
    }
    nodes = materialize(
        union_all(
            db[spec]
            .join(labels, F.xxhash64(spec.key) == F.col(hash_column))
            .select(F.lit(node_type), spec.key, "degree", "label")
            .toDF("node_type", "node_id", "loans", "label")
            for node_type, (spec, labels, hash_column) in node_types.items()
        )
    )
    sizes = nodes.groupBy("label").agg(
        F.count_if(F.col("node_type") == "member").alias("community_members"),
        F.count_if(F.col("node_type") == "book").alias("community_books"),
    )
    communities = assign_serial(
        sizes, [F.desc("community_members"), "label"], "community_id"
    )
    return lookup_join(nodes, communities, "label", spread_by="node_id").select(
        "node_type",
        "node_id",
        "loans",
        "community_id",
        "community_members",
        "community_books",
    )
