"""Tests that the quality classifier uses only training labels and generalises to held-out data."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendlake.llm import quality
from lendlake.llm.jobs import document_quality
from lendlake.llm.quality import (
    Ftrl,
    extract_ngram_features,
    score_quality,
    train_quality_model,
)
from lendlake.llm.sampling import bounded_sample
from tests.llm.texts import (
    CLASHING_COLUMNS,
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_rows,
    to_arrow_table,
    write_corpus,
)
from tests.support import assert_same_rows, collect_rows


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_accuracy_with_several_shards(spark, sample, monkeypatch):
    monkeypatch.setattr(quality, "VALUES_PER_SHARD", 80_000)
    scored_by_id = {
        row.doc_id: row for row in document_quality(spark, str(sample)).collect()
    }
    assert len(scored_by_id) == len(read_rows(sample, "documents", "doc_id"))
    for row in scored_by_id.values():
        assert row.held_out == is_held_out(row.doc_id)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    labels = read_rows(sample, "labels", "doc_id", "quality")
    for expected_label in (0, 1):
        held_out_ids = [
            doc_id
            for doc_id, label in labels
            if label == expected_label and is_held_out(doc_id)
        ]
        assert (
            np.mean(
                [
                    scored_by_id[doc_id].predicted == expected_label
                    for doc_id in held_out_ids
                ]
            )
            >= 0.9
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs = [(i, "fine words here" if i % 3 else "BUY!! NOW!!") for i in range(60)]

    def compute_scores(held_out_label: int):
        labels = [
            (doc_id, held_out_label if is_held_out(doc_id) else int(doc_id % 3 > 0))
            for doc_id, _ in docs
        ]
        corpus_dir = tmp_path_factory.mktemp("corpus")
        return document_quality(
            spark, write_corpus(corpus_dir, documents=docs, labels=labels)
        )

    assert_same_rows(compute_scores(0), compute_scores(1))


def test_ftrl_update_matches_published_formula():
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=0.2, epochs=1)
    weights = ftrl.fit([(np.array([0, 1]), np.array([1.0, 0.1]), 1)], size=3)
    # Starting from zero weights, the gradients are -0.5 and -0.05.
    # The second is within the L1 threshold, so its weight stays zero.
    assert weights.tolist() == pytest.approx(
        [(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 0.2), 0, 0]
    )


def test_features_use_full_text_and_ignore_adjacent_rows():
    def extract_last_text_features(*texts: str) -> list[tuple]:
        offsets, *feature_arrays = extract_ngram_features(pa.array(texts))
        return list(zip(*feature_arrays))[offsets[-2] :]

    assert extract_last_text_features(
        "b", "a b", "", "b a b"
    ) == extract_last_text_features("b a b")
    assert extract_last_text_features("a b c") != extract_last_text_features("a c b")
    assert extract_last_text_features("word " * 50_000) != extract_last_text_features(
        "word " * 50_000 + "end"
    )
    assert len(extract_last_text_features("")) == 1


def test_scores_every_row_with_edge_case_documents_and_labels(spark):
    docs_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS)
    labels = [(7, 1), (7, 0), (3, 0), (9, 1), (9, 1), (None, 1), (4, None), (1234, 0)]
    model = train_quality_model(
        docs_df, spark.createDataFrame(to_arrow_table("labels", labels))
    )
    scored_df = score_quality(docs_df, model)
    assert scored_df.columns == ["doc_id", "text", *CLASHING_COLUMNS]
    scores = collect_rows(scored_df.select("text", "score"))
    assert len(scores) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[None] == dict(scores)[""] == dict(scores)[" \n "]


def test_scores_default_to_one_half_without_labels(spark, odd_corpus, empty_corpus):
    assert {row.score for row in document_quality(spark, odd_corpus).collect()} == {0.5}
    assert document_quality(spark, empty_corpus).collect() == []


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(5_000).withColumn(
        "kind", F.when(F.col("id") < 3, "rare").otherwise("usual")
    )
    sample_a, sample_b = (
        collect_rows(bounded_sample(df.repartition(n), 200, "id", "kind"))
        for n in (2, 5)
    )
    assert_same_rows(sample_a, sample_b)
    assert [
        sum(kind == stratum for _, kind in sample_a) for stratum in ("rare", "usual")
    ] == [3, 200]
    assert bounded_sample(df, 200, "id").count() == 200
