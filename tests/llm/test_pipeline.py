"""Tests that each pipeline stage drops the expected documents and leaves clean ones unchanged."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lendlake.llm.jobs import read_corpus_table
from lendlake.sources.scratch import materialize
from tests.llm.texts import EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support import losing_executors, collect_rows


@pytest.fixture(scope="module")
def stages(spark, sample):
    """Return the sample with synthetic bad documents added, followed by each stage's output."""
    docs_df, labels_df = (
        read_corpus_table(spark, str(sample), name) for name in ("documents", "labels")
    )
    high_quality_df = docs_df.join(
        labels_df.filter("quality = 1"), "doc_id", "left_semi"
    ).filter("n_chars > 3000")
    text_by_lang = dict(
        collect_rows(high_quality_df.groupBy("lang").agg(F.min("text")))
    )
    injected_texts = [
        "12345 !!! 678",
        " ".join(text[:1_000] for text in text_by_lang.values()),
        " ".join(f"{word}$$$" for word in text_by_lang["en"].split()),
        text_by_lang["de"],
        text_by_lang["fr"].replace(" de ", " la ", 3),
    ]
    rows = [
        (10**6 + i, text, None, "made up", len(text))
        for i, text in enumerate(injected_texts)
    ]
    results = [
        materialize(
            with_clashing_columns(
                docs_df.union(spark.createDataFrame(rows, docs_df.schema))
            )
        )
    ]
    with losing_executors(spark):
        for _, stage in corpus_pipeline.PIPELINE_STAGES:
            results.append(materialize(stage(spark, results[-1], str(sample))))
    return results


def collect_doc_ids(df) -> set[int]:
    return {doc_id for (doc_id,) in collect_rows(df.select("doc_id"))}


def test_injected_documents_are_dropped_at_expected_stage(stages):
    remaining_ids = [
        {doc_id - 10**6 for doc_id in collect_doc_ids(df) if doc_id >= 10**6}
        for df in stages[:4]
    ]
    assert remaining_ids == [{0, 1, 2, 3, 4}, {2, 3, 4}, {3, 4}, set()]


def test_high_quality_documents_pass_filters_unchanged(spark, sample, stages):
    high_quality_ids = collect_doc_ids(
        read_corpus_table(spark, str(sample), "labels").filter("quality = 1")
    )
    assert len(high_quality_ids & collect_doc_ids(stages[2])) >= 0.98 * len(
        high_quality_ids
    )
    for input_df, output_df in zip(stages, stages[1:4]):
        assert (
            output_df.dtypes == input_df.dtypes
            and output_df.exceptAll(input_df).isEmpty()
        )


def test_packs_exactly_the_retained_documents(stages, library_ids):
    packed_lengths_df = (
        stages[4].select(F.inline("pieces")).groupBy("doc_id").sum("length")
    )
    retained_rows = collect_rows(stages[3].select("doc_id", "text"))
    assert dict(collect_rows(packed_lengths_df)) == {
        doc_id: len(library_ids(text)) + 1 for doc_id, text in retained_rows
    }


def test_corpus_without_languages_or_labels_is_only_deduplicated(spark, odd_corpus):
    first_pieces_df = (
        corpus_pipeline.run(spark, odd_corpus)
        .select(F.inline("pieces"))
        .filter("start = 0")
    )
    expected = Counter(
        doc_id for doc_id, _ in set(EDGE_CASE_DOCUMENTS) if doc_id not in (4, 5)
    )
    assert Counter(piece.doc_id for piece in first_pieces_df.collect()) == expected


def test_empty_corpus_returns_no_sequences(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
