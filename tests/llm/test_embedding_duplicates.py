"""Tests that Hamming LSH finds nearly all brute-force duplicate pairs, with no false positives."""

import math

import numpy as np
import pytest

from lendlake.llm import embedding_duplicates as module
from lendlake.llm.embedding_duplicates import cluster_duplicate_embeddings
from lendlake.llm.jobs import embedding_duplicates
from lendlake.llm.quantisation import HammingCodes, learn_rotation
from tests.llm.texts import read_rows, to_arrow_table, with_clashing_columns
from tests.support import assert_same_rows, collect_rows


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(rng, vectors: np.ndarray, cosine: float) -> np.ndarray:
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * (vectors * orthogonal).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_classes(vectors, labels) -> list[tuple]:
    unit_vectors = l2_normalize(np.array(vectors, np.float32).astype(float))
    labels = np.array(labels)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    cluster_ids = np.arange(len(unit_vectors))
    while (
        cluster_ids
        != (next_ids := np.where(adjacency, cluster_ids, len(unit_vectors)).min(axis=1))
    ).any():
        cluster_ids = next_ids
    neighbour_counts = (adjacency.sum(axis=1) - 1).tolist()
    return [
        (i, neighbour_counts[i], cluster_id, i == cluster_id)
        for i, cluster_id in enumerate(cluster_ids.tolist())
    ]


def compute_duplicate_classes(spark, rows) -> list[tuple]:
    embeddings_df = with_clashing_columns(
        spark.createDataFrame(to_arrow_table("embeddings", rows))
    )
    return collect_rows(cluster_duplicate_embeddings(embeddings_df))


def test_sample_matches_brute_force_and_empty_corpus_returns_no_rows(
    spark, sample, empty_corpus
):
    _, *columns = zip(
        *sorted(read_rows(sample, "embeddings", "vec_id", "embedding", "label"))
    )
    assert_same_rows(
        embedding_duplicates(spark, str(sample)), brute_force_classes(*columns)
    )
    assert embedding_duplicates(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(("width", "shift"), [(64, 0), (200, 1)])
def test_high_recall_and_no_false_positives_near_threshold(spark, width, shift):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(shift, size=(1_000, width)))
    above = rotate_to_cosine(rng, base_vectors[:700], 0.931)
    below = rotate_to_cosine(rng, base_vectors[700:], 0.929)
    vectors = np.vstack([base_vectors, above, below])
    labels = [i % 2 for i in range(2_000)]
    actual = np.array(
        sorted(
            compute_duplicate_classes(
                spark, zip(range(2_000), vectors.tolist(), labels)
            )
        )
    )
    exact = np.array(brute_force_classes(vectors, labels))
    assert (actual[:, 1] <= exact[:, 1]).all()
    assert actual[:, 1].sum() >= 0.97 * exact[:, 1].sum() > 0


def test_dense_cluster_spanning_many_blocks_matches_brute_force(
    spark, large, monkeypatch
):
    monkeypatch.setattr(module, "VECTORS_PER_BLOCK", 25)
    rng = np.random.default_rng(2)
    chain = [l2_normalize(rng.normal(size=(1, 64)))]
    for _ in range(40):
        chain.append(rotate_to_cosine(rng, chain[-1], 0.96))
    cluster = rotate_to_cosine(rng, l2_normalize(np.ones((200, 64))), 0.995)
    vectors = np.vstack(
        [cluster, cluster[:30], cluster[:5] * 3, *chain, rng.normal(size=(300, 64))]
    )
    labels = [int(i % 10 == 0 and i < 200) for i in range(len(vectors))]
    actual = compute_duplicate_classes(
        spark, zip(range(len(vectors)), vectors.tolist(), labels)
    )
    assert_same_rows(actual, brute_force_classes(vectors, labels))


def test_invalid_or_mismatched_vectors_have_no_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [(10 + i, vector, 1) for i, vector in enumerate(invalid_vectors * 2)]
    rows += [(30, [1.0, 2.0], None), (31, [1.0, 2.0], None), (32, [1.0, 2.0], 2)]
    rows += [(33, [1.0, 2.0, 0.0], 1), (34, [-1.0, -2.0], 1)]
    duplicates = [
        (2, [1.0, 2.0]),
        (2, [1.0, 2.0]),
        (None, [1.0, 2.001]),
        (4, [1e38, 2e38]),
    ]
    assert_same_rows(
        compute_duplicate_classes(spark, [*rows, *((*row, 1) for row in duplicates)]),
        [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
        + [(vec_id, 3, 2, vec_id == 2) for vec_id, _ in duplicates],
    )


def test_rotation_reduces_quantisation_error_and_bits_are_balanced():
    rng = np.random.default_rng(3)
    mixing_matrix = np.linalg.qr(rng.normal(size=(8, 8))).Q
    points = (
        rng.choice([-1.0, 1.0], (2_000, 8)) + rng.normal(0, 0.1, (2_000, 8))
    ) @ mixing_matrix
    rotation = learn_rotation(points, rng)
    error_before, error_after = (
        ((np.sign(p) - p) ** 2).mean() for p in (points, points @ rotation)
    )
    assert (
        np.allclose(rotation @ rotation.T, np.eye(8))
        and error_after < 0.8 * error_before
    )

    shifted = l2_normalize(points + 0.5)
    keys = HammingCodes.fit(shifted, 12, threshold=0.93, recall=0.99).keys(shifted)
    assert (
        np.abs((keys[:, :, None] >> np.arange(12) & 1).mean(axis=0) - 0.5).max() < 0.06
    )
