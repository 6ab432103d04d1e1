"""Tests comparing iterative graph operators and jobs with brute-force results on small graphs."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest

from lendlake.operators import pairs
from lendlake.operators.chains import resolve_chains
from lendlake.operators.components import connected_components
from lendlake.operators.matching import greedy_matching
from lendlake.operators.pagerank import pagerank
from lendlake.operators.pairs import find_frequent_pairs
from lendlake.plans.networks import book_influence, reader_communities
from tests.support import (
    assert_same_rows,
    collect_rows,
    shuffle_files,
    query_duckdb_rows,
    query_duckdb_table,
)


def exact_pagerank(nodes: list, edges: list[tuple], damping: float = 0.85) -> dict:
    weights = np.zeros((len(nodes), len(nodes)))
    for source, destination, weight in edges:
        weights[nodes.index(source), nodes.index(destination)] += weight
    weights[weights.sum(axis=1) == 0] = 1
    transitions = weights / weights.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(
        zip(
            nodes,
            np.linalg.solve(np.eye(len(nodes)) - damping * transitions.T, teleport),
        )
    )


def test_connected_components_handles_long_path_star_and_self_loop(spark, large):
    path = list(pairwise(random.Random(1).sample(range(150), 150)))
    star = [(leaf, 250) for leaf in range(200, 250)] * 2
    edges_df = spark.createDataFrame([*path, *star, (300, 300)], "a int, b int")
    assert_same_rows(
        connected_components(edges_df),
        [(node, 0, 150) for node in range(150)]
        + [(node, 200, 51) for node in range(200, 251)],
    )


def test_connected_components_matches_naive_union_find(spark, large):
    rng = random.Random(6)
    edges = [
        tuple(f"n{node}" for node in rng.sample(range(400), 2)) for _ in range(260)
    ]
    components = {}
    for edge in edges:
        merged = set().union(*(components.get(node, {node}) for node in edge))
        components.update(dict.fromkeys(merged, merged))
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a string, b string")),
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )


def test_resolve_chains_finds_root_or_returns_null_for_cycles(spark, large):
    chain = [(0, None, "top"), *((node, node - 1, None) for node in range(1, 70))]
    cycle_with_tail = [
        (100, 101, None),
        (101, 102, None),
        (102, 100, None),
        (103, 100, None),
    ]
    links_df = spark.createDataFrame(
        chain + cycle_with_tail, "node int, next int, ending string"
    )
    assert_same_rows(
        resolve_chains(links_df),
        [(node, "top", 0, node) for node in range(70)]
        + [(node, None, None, None) for node in range(100, 104)],
    )


@pytest.mark.parametrize("walk_length", [40, 10_000])
def test_greedy_matching_equals_sequential_reference(spark, large, walk_length):
    rng = random.Random(2)
    chain = [(1000 + step // 2, 1000 + (step + 1) // 2) for step in range(90)]
    skewed = [
        (rng.choice([0, rng.randrange(30)]), rng.randrange(30)) for _ in range(120)
    ]
    interleaved = [
        (a + offset, b + offset) for a, b in chain[1:30] for offset in (100, 200)
    ]
    edges = [
        (priority, *edge) for priority, edge in enumerate(chain + skewed + interleaved)
    ]
    expected = []
    for edge in edges:
        if all(edge[1] != matched[1] and edge[2] != matched[2] for matched in expected):
            expected.append(edge)
    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "turn long, a long, b long"
    )
    assert_same_rows(greedy_matching(edges_df, "turn", "a", "b", walk_length), expected)


@pytest.mark.parametrize("small_basket", [1, 6, 100])
def test_frequent_pairs_match_brute_force_enumeration(spark, large, small_basket):
    rng = random.Random(3)
    sizes = [35, 30, 30, 12, 8, 8, *[rng.randrange(5) for _ in range(40)]]
    baskets = [{0, *rng.sample(range(60), size)} for size in sizes]
    item_counts = Counter(item for basket in baskets for item in basket)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    baskets_df = spark.createDataFrame(rows * 2, "no int, thing int")
    assert_same_rows(
        find_frequent_pairs(baskets_df, ["no"], "thing", small_basket),
        [
            (a, b, count, count * len(baskets) / (item_counts[a] * item_counts[b]))
            for (a, b), count in pair_counts.items()
            if count > 1
        ],
    )


def test_frequent_pairs_avoids_quadratic_blowup_on_large_basket(spark):
    large_basket_df = spark.range(200_000).selectExpr("0 AS no", "id AS thing")
    small_baskets_df = spark.range(200_000).selectExpr(
        "1 + id DIV 2 AS no", "id AS thing"
    )
    assert (
        find_frequent_pairs(
            large_basket_df.union(small_baskets_df), ["no"], "thing"
        ).count()
        == 100_000
    )


def test_frequent_pairs_avoids_pairwise_comparison_of_identical_baskets(
    spark, monkeypatch
):
    baskets_df = spark.range(119 * 120).selectExpr(
        "id DIV 120 AS no", "id % 120 AS thing"
    )
    large_basket_df = spark.range(5_000).selectExpr("-1 AS no", "id AS thing")
    original_fn = pairs._found_from_baskets
    compared_basket_sizes = []

    def spy(ranked_df):
        compared_basket_sizes.extend(
            collect_rows(ranked_df.where("NOT item_leads").select("size").distinct())
        )
        return original_fn(ranked_df)

    monkeypatch.setattr(pairs, "_found_from_baskets", spy)
    pairs_df = find_frequent_pairs(
        baskets_df.where("no > 0").union(large_basket_df), ["no"], "thing"
    )
    assert collect_rows(pairs_df.groupBy("together").count()) == [(119, 120 * 119 // 2)]
    assert compared_basket_sizes == [(5_000,)]


def test_pagerank_handles_split_hub_and_dangling_and_isolated_nodes(spark, large):
    rng = random.Random(4)
    endpoints = {(0, node) for node in range(1, 25)} | {
        (node, 0) for node in range(1, 15)
    }
    endpoints |= {(rng.randrange(20), rng.randrange(25)) for _ in range(40)}
    edges = [
        (source, destination, rng.randint(1, 4))
        for source, destination in sorted(endpoints)
    ]
    scores_df = pagerank(
        spark.range(28).toDF("node"),
        spark.createDataFrame(edges, "src long, dst long, weight long"),
        damping=0.85,
        tolerance=1e-7,
        edges_per_part=5,
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(list(range(28)), edges), rel=1e-6
    )


def test_pagerank_bounds_shuffle_size_when_rank_sink_slows_convergence(spark):
    rng = random.Random(7)
    edges = [
        (node, neighbour, 1)
        for node in range(2_000)
        for neighbour in rng.sample(range(2_000), 20)
    ]
    edges += [(0, 2_000, 1), (2_000, 2_001, 1), (2_001, 2_000, 1)]
    edges_df = spark.createDataFrame(edges, "src long, dst long, weight long")
    with shuffle_files(spark) as shuffle_sizes:
        scores_df = pagerank(
            spark.range(2_002).toDF("node"), edges_df, damping=0.85, tolerance=1e-6
        )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(range(2_002), edges), rel=1e-5
    )
    assert 0 < sum(shuffle_sizes.values()) / len(edges) < 120


def test_pagerank_handles_empty_and_disconnected_blocks(spark, large, monkeypatch):
    monkeypatch.setattr("lendlake.operators.pagerank.BLOCK_SIZE", 1)
    edges = [(0, 3, 0.25), (1, 3, 2.0), (1, 3, 2.0), (1, 2, 1.0), (2, 3, 1e30)]
    edges_df = spark.createDataFrame(edges, "src int, dst int, weight double")
    nodes_df = spark.createDataFrame([(node,) for node in range(5)], "node int")
    scores_df = pagerank(
        nodes_df, edges_df, damping=0.5, tolerance=1e-7, edges_per_part=2
    )
    assert dict(collect_rows(scores_df)) == pytest.approx(
        exact_pagerank(range(5), edges, 0.5), rel=1e-6
    )


def test_pagerank_is_uniform_without_edges(spark):
    edges_df = spark.createDataFrame([], "src long, dst long, weight long")
    scores_df = pagerank(
        spark.range(4).toDF("node"), edges_df, damping=0.85, tolerance=1e-9
    )
    assert_same_rows(scores_df, [(node, 0.25) for node in range(4)])


def test_book_influence_matches_pagerank_of_consecutive_loans(spark, awkward):
    isbns = [isbn for (isbn,) in query_duckdb_rows(awkward, "SELECT isbn FROM books")]
    ordered_loans = query_duckdb_rows(
        awkward,
        """SELECT issued_member_id, isbn FROM issued_status JOIN books ON isbn = issued_book_isbn
           WHERE issued_member_id IS NOT NULL AND issued_date IS NOT NULL
           ORDER BY issued_member_id, issued_date, issued_id""",
    )
    edges = [
        (a, b, 1)
        for (member_a, a), (member_b, b) in pairwise(ordered_loans)
        if member_a == member_b and a != b
    ]
    scores = dict(collect_rows(book_influence(spark, awkward)))
    assert scores == pytest.approx(exact_pagerank(isbns, edges), rel=1e-8)


def test_communities_recover_planted_clusters_despite_hub_book(spark, tables, large):
    rng = random.Random(5)
    members = [f"{cluster}{i}" for cluster in "ABC" for i in range(12)]
    books = [f"{cluster}-{i}" for cluster in "ABC" for i in range(8)]
    loans = [
        (member, f"{member[0]}-{i}")
        for member in members
        for i in rng.sample(range(8), 6)
    ]
    loans += [(member, "bestseller") for member in members] + [
        (None, "A-0"),
        ("A0", "unknown"),
    ]
    input_dir = tables(
        members=[(member,) for member in [*members, "idle"]],
        books=[(isbn,) for isbn in [*books, "bestseller", "never lent"]],
        issued_status=[
            (f"IS{i}", member, None, None, isbn)
            for i, (member, isbn) in enumerate(loans)
        ],
    )
    rows = reader_communities(spark, input_dir).collect()
    communities = defaultdict(set)
    for row in rows:
        communities[row.community_id].add(row.node_id)
    expected = [
        {node for node in members + books if node[0] == cluster} for cluster in "ABC"
    ]
    assert sorted(communities) == [1, 2, 3]
    assert (
        sorted((nodes - {"bestseller"} for nodes in communities.values()), key=min)
        == expected
    )
    assert sum(row.loans for row in rows) == 2 * (len(loans) - 2)
    for row in rows:
        assert (
            row.community_members
            == len(communities[row.community_id]) - row.community_books
            == 12
        )


def test_community_modularity_beats_category_baseline(spark, sample):
    loans = query_duckdb_table(
        sample,
        """SELECT member_id, isbn, category AS book_group,
                  mode(category) OVER (PARTITION BY member_id) AS member_group
           FROM issued_status
           JOIN members ON member_id = issued_member_id JOIN books ON isbn = issued_book_isbn""",
    ).to_pandas()

    def compute_modularity(member_labels, book_labels) -> float:
        expected_fractions = member_labels.value_counts(
            normalize=True
        ) * book_labels.value_counts(normalize=True)
        return (member_labels == book_labels).mean() - expected_fractions.sum()

    community_by_node = dict(
        collect_rows(
            reader_communities(spark, sample).select("node_id", "community_id")
        )
    )
    baseline = compute_modularity(loans.member_group, loans.book_group)
    assert (
        compute_modularity(
            loans.member_id.map(community_by_node), loans.isbn.map(community_by_node)
        )
        > baseline + 0.05
    )
