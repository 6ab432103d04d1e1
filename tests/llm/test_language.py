"""Tests for CRF language identification and language switch detection on held-out texts."""

import itertools
import random

import numpy as np
import pytest

from lendlake.llm.crf import forward_backward
from lendlake.llm.jobs import document_languages, read_corpus_table
from lendlake.llm.language import identify_language, train_language_model
from lendlake.llm.sampling import held_out
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    read_rows,
    write_corpus,
)
from tests.support import collect_rows


@pytest.fixture(scope="module")
def docs(spark, sample):
    return read_corpus_table(spark, str(sample), "documents")


@pytest.fixture(scope="module")
def model(docs):
    return train_language_model(docs.filter(~held_out()))


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 11])
    scores = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in itertools.pairwise(np.unique(offsets)):
        paths = np.array(list(itertools.product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        state_pairs = (paths[:, :-1], paths[:, 1:])
        weights = np.exp(
            scores[positions, paths].sum(axis=1) + transitions[state_pairs].sum(axis=1)
        )
        np.add.at(marginals, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(transition_counts, state_pairs, weights[:, None] / weights.sum())
    actual = forward_backward(scores, offsets, transitions)
    assert np.allclose(actual[0], marginals) and np.allclose(
        actual[1], transition_counts
    )


def test_held_out_accuracy(docs, model):
    predictions_df = identify_language(docs.filter(held_out()), model).select(
        "lang", "language.lang"
    )
    assert (
        np.mean([label == predicted for label, predicted in predictions_df.collect()])
        >= 0.97
    )
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_spans_track_language_switches_in_spliced_held_out_texts(spark, docs, model):
    rng = random.Random(0)
    sources = sorted(
        collect_rows(
            docs.filter(held_out()).filter("n_chars > 1000").select("lang", "text")
        )
    )
    spliced = [
        [(lang, t[500:700]) for lang, t in rng.sample(sources, 5)] for _ in range(40)
    ]
    texts = ["".join(part for _, part in parts) for parts in spliced]
    predictions_df = identify_language(
        create_documents_df(spark, enumerate(texts)), model
    )
    is_correct = []
    for doc_id, spans in predictions_df.select("doc_id", "language.spans").collect():
        assert [0, *(span.end for span in spans)] == [
            *(span.start for span in spans),
            1000,
        ]
        char_langs = [span.lang for span in spans for _ in range(span.start, span.end)]
        is_correct += [
            spliced[doc_id][position // 200][0] == lang
            for position, lang in enumerate(char_langs)
        ]
    assert np.mean(is_correct) >= 0.95


def test_every_edge_case_document_gets_a_prediction(spark, model):
    letterless_texts = [None, "", " \n ", "12 + 3 = 15", "́ 😀"]
    rows = [
        *EDGE_CASE_DOCUMENTS,
        *enumerate(letterless_texts),
        (1, "ñ" * 200_000),
        (1, "中"),
    ]
    predictions = (
        identify_language(create_documents_df(spark, rows), model)
        .select("text", "language.*")
        .collect()
    )
    assert len(predictions) == len(rows)
    for text, lang, score, spans in predictions:
        if text in letterless_texts:
            assert (lang, score, spans) == ("und", 0, [])
        else:
            assert (
                lang in model.languages
                and 0 < score <= 1
                and spans[-1].end == len(text)
            )


def test_batch_without_words_is_undetermined(spark, model):
    predictions_df = identify_language(
        create_documents_df(spark, [(1, None), (2, "42")]), model
    )
    assert collect_rows(predictions_df.select("language.lang")) == [("und",)] * 2


def test_language_only_in_held_out_split_is_not_learned(spark, tmp_path):
    held_out_flags = collect_rows(
        spark.range(20).toDF("doc_id").select("doc_id", held_out())
    )
    rows = [
        (doc_id, "some words", "hidden" if is_held_out else "seen")
        for doc_id, is_held_out in held_out_flags
    ]
    rows += [(1, "no language given", None), (1, "123", "digits")]
    predictions = document_languages(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert any(row.held_out for row in predictions)
    assert sorted(row.lang_pred for row in predictions) == ["seen"] * 21 + ["und"]


def test_all_documents_are_undetermined_without_language_labels(
    spark, odd_corpus, empty_corpus
):
    predictions_df = document_languages(spark, odd_corpus).select("lang_pred", "score")
    assert collect_rows(predictions_df) == [("und", 0)] * len(
        read_rows(odd_corpus, "documents", "doc_id")
    )
    assert document_languages(spark, empty_corpus).collect() == []
