"""Tests that Order MinHash with alignment finds the same clusters as brute-force comparison."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from lendlake.llm import near_duplicates, order_minhash
from lendlake.llm.jobs import document_duplicates
from lendlake.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from lendlake.llm.order_minhash import OrderMinHash, is_within_edit_distance
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_random_words,
    read_rows,
)
from tests.support import assert_same_rows, collect_rows


def longest_common_length(left, right) -> int:
    dp_row = np.zeros(len(right) + 1, int)
    right = np.array(right)
    for item in left:
        dp_row[1:] = np.maximum.accumulate(
            np.maximum(dp_row[1:], dp_row[:-1] + (right == item))
        )
    return dp_row[-1]


def brute_force_classes(texts: list[str]) -> list[tuple[int, int]]:
    words = [text.lower().split() for text in texts]
    shingles = [
        [hash(tuple(w[i : i + 5])) for i in range(max(1, len(w) - 4))] for w in words
    ]
    counts = list(map(Counter, shingles))
    cluster_ids = np.arange(len(texts))
    for a, b in itertools.combinations(range(len(texts)), 2):
        min_overlap = (len(shingles[a]) + len(shingles[b])) * 4 / 9
        if (
            cluster_ids[a] != cluster_ids[b]
            and min(len(shingles[a]), len(shingles[b])) >= min_overlap
            and sum(
                counts[a][shingle] for shingle in counts[a].keys() & counts[b].keys()
            )
            >= min_overlap
            and longest_common_length(shingles[a], shingles[b]) >= min_overlap
        ):
            cluster_ids[np.isin(cluster_ids, cluster_ids[[a, b]])] = min(
                cluster_ids[[a, b]]
            )
    return list(enumerate(cluster_ids.tolist()))


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(2)] = generate_random_words(
            rng, rng.randrange(2)
        )
    return words


def test_banded_alignment_matches_full_dp_table(monkeypatch):
    monkeypatch.setattr(order_minhash, "_NARROWEST_BAND", 1)
    rng = np.random.default_rng(0)
    for _ in range(1_000):
        left, right = (rng.integers(5, size=rng.integers(1, 25)) for _ in range(2))
        distance = len(left) + len(right) - 2 * longest_common_length(left, right)
        assert is_within_edit_distance(
            left, right, distance
        ) and not is_within_edit_distance(left, right, distance - 1)


def test_sketches_are_sensitive_to_order_and_repeats():
    minhash = OrderMinHash(sketches=2_000)
    shingles = minhash.shingles(np.arange(404))

    def collision_rate(other: np.ndarray) -> float:
        return np.mean(minhash.sketch(shingles) == minhash.sketch(other))

    assert collision_rate(shingles.copy()) == 1 and collision_rate(shingles[::-1]) == 0
    assert collision_rate(shingles[:320]) == pytest.approx(0.8**4, abs=0.04)
    assert collision_rate(np.tile(shingles, 2)) == pytest.approx(0.5**4, abs=0.02)


def test_sample_clusters_match_brute_force(spark, sample):
    texts = [
        text for _, text in sorted(read_rows(sample, "documents", "doc_id", "text"))
    ]
    clusters_df = document_duplicates(spark, str(sample)).select("doc_id", "cluster_id")
    assert_same_rows(clusters_df, brute_force_classes(texts))


def test_buckets_spanning_many_blocks_match_brute_force(spark, large, monkeypatch):
    monkeypatch.setattr(near_duplicates, "WORDS_PER_BLOCK", 2_000)
    rng = random.Random(0)
    base = generate_random_words(rng, 150)
    prefix = generate_random_words(rng, 80)
    chain = [generate_random_words(rng, 150)]
    copies = [apply_random_edits(rng, base, rng.randrange(12)) for _ in range(120)]
    copies += [apply_random_edits(rng, copy, 3) for copy in copies[:40]]
    for _ in range(30):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    shared_prefix_docs = [prefix + generate_random_words(rng, 30) for _ in range(60)]
    texts = [
        " ".join(words)
        for words in copies + chain + shared_prefix_docs + [base[75:] + base[:75]]
    ]
    rng.shuffle(texts)
    clusters_df = cluster_near_duplicates(create_documents_df(spark, enumerate(texts)))
    assert_same_rows(
        clusters_df.select("doc_id", "cluster_id"), brute_force_classes(texts)
    )


def test_edge_case_rows_and_similarity_threshold(spark):
    long_text = EDGE_CASE_DOCUMENTS[-1][1]
    words = generate_random_words(random.Random(0), 104)
    rows = [
        *EDGE_CASE_DOCUMENTS,
        (20, "NO ID\nat all."),
        (21, long_text.replace("word500 ", "")),
        (
            22,
            long_text[: len(long_text) * 3 // 4]
            + long_text[len(long_text) * 3 // 4 :].replace("word", "other"),
        ),
        (30, " ".join(words)),
        (31, " ".join(words[:84])),
        (32, " ".join(words[21:])),
    ]
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spark, rows)),
        [
            *[(7, 7, 1, True), (-2, -2, 1, True), (22, 22, 1, True), (32, 32, 1, True)],
            *[(3, 3, 3, True), (4, 3, 3, False), (5, 3, 3, False)],
            *[(9, 9, 2, True), (9, 9, 2, True), (9, 9, 1, True)],
            *[
                (20, 20, 2, True),
                (None, 20, 2, False),
                (21, 21, 2, True),
                (2**62, 21, 2, False),
            ],
            *[(30, 30, 2, True), (31, 30, 2, False)],
        ],
    )


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df, {row for row in collect_rows(docs_df) if row[0] not in (4, 5)}
    )


def test_empty_corpus_returns_no_clusters(spark, empty_corpus):
    assert document_duplicates(spark, empty_corpus).collect() == []
