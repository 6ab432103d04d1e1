"""Tests that fingerprints behave as additive hashes of paragraph multisets."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendlake.llm.fingerprints import (
    aggregate_fingerprints,
    delete_paragraphs,
    fingerprint,
    insert_paragraphs,
    estimate_similarity,
    with_fingerprints,
)
from lendlake.llm.jobs import read_corpus_table
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    create_documents_df,
    generate_random_words,
    with_clashing_columns,
)
from tests.support import get_executed_plan, collect_rows


def test_fingerprints_match_iff_paragraphs_match(spark, corpus):
    fingerprinted_df = with_fingerprints(
        with_clashing_columns(read_corpus_table(spark, corpus, "documents"))
    )
    assert not re.search("Python|Arrow|Exchange", get_executed_plan(fingerprinted_df))
    pairs = {
        (tuple(sorted(re.findall(r"[^\r\n]+", text or ""))), digest)
        for text, digest in collect_rows(fingerprinted_df.select("text", "fingerprint"))
    }
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})


def test_fingerprint_ignores_order_and_line_endings_but_counts_repeats(spark):
    texts = [
        "a\nb\nb",
        "b\r\n\r\na\nb\n",
        "a\nb",
        "a\n" + "b\n" * (2**16 + 1),
        None,
        "",
        "\n",
    ]
    fingerprinted_df = with_fingerprints(
        create_documents_df(spark, enumerate(texts))
    ).orderBy("doc_id")
    digests = [row.fingerprint for row in fingerprinted_df.collect()]
    assert [digests.index(digest) for digest in digests] == [0, 0, 2, 3, 4, 4, 4]
    assert digests[4] == "0" * 512


def test_incremental_insert_and_delete_match_full_recompute(spark):
    added_text = F.lit("An added paragraph.\nA row that comes twice.")
    combined_fingerprint = fingerprint(F.concat_ws("\n", added_text, "text"))
    checks_df = create_documents_df(spark, EDGE_CASE_DOCUMENTS).select(
        (
            insert_paragraphs(fingerprint("text"), added_text) == combined_fingerprint
        ).alias("inserted"),
        (
            delete_paragraphs(combined_fingerprint, added_text) == fingerprint("text")
        ).alias("deleted"),
    )
    assert collect_rows(checks_df) == [(True, True)] * len(EDGE_CASE_DOCUMENTS)


@pytest.mark.parametrize("rows", [EDGE_CASE_DOCUMENTS, []])
def test_aggregate_matches_fingerprint_of_concatenated_text(spark, rows):
    expected = fingerprint(F.lit("\n".join(text or "" for _, text in rows)))
    fingerprinted_df = with_fingerprints(create_documents_df(spark, rows))
    assert (
        fingerprinted_df.agg(
            (aggregate_fingerprints("fingerprint") == expected).alias("same")
        )
        .first()
        .same
    )


@pytest.mark.parametrize("paragraphs", [10, 400])
def test_similarity_approximates_jaccard_for_short_and_long_texts(spark, paragraphs):
    rng, pairs = random.Random(0), []
    for overlap in [0.0, 0.5, 0.9, 1.0] * 20:
        left = generate_random_words(rng, paragraphs)
        shared_count = int(overlap * paragraphs)
        right = left[:shared_count] + generate_random_words(
            rng, paragraphs - shared_count
        )
        pairs.append((overlap / (2 - overlap), "\n".join(left), "\n".join(right)))
    similarity = estimate_similarity(fingerprint("one"), fingerprint("other")).alias(
        "near"
    )
    pairs_df = spark.createDataFrame(pairs, "exact double, one string, other string")
    exact, estimated = np.array(collect_rows(pairs_df.select("exact", similarity))).T
    assert np.abs(exact - estimated).mean() < 0.05 and (estimated >= 0).all()
    assert ((estimated == 1) == (exact == 1)).all()
