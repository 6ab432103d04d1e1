"""Word-level language identification, which supports mixed-language texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendlake.llm.crf import WordCrf
from lendlake.llm.sampling import bounded_sample
from lendlake.llm.tasks import (
    to_list_array,
    apply_text_udf,
    offsets_to_parent_indices,
    sanitise_text,
)
from lendlake.llm.words import is_continuation_byte, letter_words, utf8_bytes
from lendlake.sources.scratch import materialize

UNDETERMINED = "und"

# Training words are limited to 40 letters and passages to 24 words; longer ones are split.
_WORD_PATTERN = r"\p{L}[\p{L}\p{M}]{0,39}+"
_PASSAGE_PATTERN = r"(?:\S++ ?){1,24}"
_PREDICTION_SCHEMA = "struct<lang string, score double, spans array<struct<lang string, start int, end int>>>"


def train_language_model(
    docs: DataFrame,
    *,
    documents_per_language: int = 1_000,
    passages_per_language: int = 4_000,
    lexicon_size: int = 500,
    steps: int = 150,
) -> WordCrf:
    """Train a model on `text` and `lang`, labelling every word with its document's language.

    Spark samples up to `documents_per_language` documents, builds lexicons by document frequency,
    and splits the documents into short passages. Up to `passages_per_language` passages are
    collected to the driver to fit the model. Rows with no language or no letters are ignored, and
    duplicate texts count once.
    """
    labelled = docs.select(F.col("lang").cast("string"), sanitise_text().alias("text"))
    sample = materialize(
        bounded_sample(labelled, documents_per_language, "text", per="lang").select(
            "lang",
            F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
    )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "text")
    lexicons = (
        sample.select("lang", F.explode(F.array_distinct("words")).alias("text"))
        .groupBy("lang", "text")
        .count()
        .withColumn("place", F.row_number().over(frequency_window))
        .filter(F.col("place") <= lexicon_size)
    )
    passage_array = F.regexp_extract_all(
        F.array_join("words", " "), F.lit(_PASSAGE_PATTERN), 0
    )
    passages = sample.select("lang", F.explode(passage_array).alias("text"))
    passages = bounded_sample(passages, passages_per_language, "text", per="lang")
    return WordCrf.fit(
        _collect_texts_by_language(passages),
        _collect_texts_by_language(lexicons),
        steps,
    )


def identify_language(
    docs: DataFrame, model: WordCrf, column: str = "language"
) -> DataFrame:
    """Add a struct column of `lang`, `score` and `spans`, predicted from the full `text` alone.

    `lang` is the language with the highest expected word count, and `score` is its share of the
    words. `spans` cover the text with runs of words that have the same most likely language, using
    zero-based code point offsets.

    Texts that are null or have no letters are UNDETERMINED with score 0 and no spans, as are all
    texts if the model has no languages. Ties go to the language that sorts first. All rows are
    preserved, there is no shuffle, and an existing column named `column` is replaced.
    """
    spark = docs.sparkSession
    if not model.languages:
        undetermined = F.struct(F.lit(UNDETERMINED), F.lit(0.0), F.array())
        return docs.withColumn(column, undetermined.cast(_PREDICTION_SCHEMA))
    broadcast_model = spark.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        spark,
        lambda texts: _predict_languages(broadcast_model.value, texts),
        _PREDICTION_SCHEMA,
    )
    return docs.withColumn(column, prediction)


def _collect_texts_by_language(df: DataFrame) -> dict[str, list[str]]:
    return dict(df.groupBy("lang").agg(F.sort_array(F.collect_list("text"))).collect())


def _predict_languages(model: WordCrf, texts: pa.Array) -> pa.StructArray:
    words = letter_words(texts)
    posteriors = model.posteriors(words)
    text_indices = offsets_to_parent_indices(words.offsets)
    languages = pa.array([*model.languages, UNDETERMINED])
    expected_counts = np.array(
        [np.bincount(text_indices, probs, len(texts)) for probs in posteriors.T]
    )
    totals = expected_counts.sum(axis=0)
    text_labels = np.where(
        totals > 0, expected_counts.argmax(axis=0), len(model.languages)
    )
    scores = expected_counts.max(axis=0) / np.where(totals > 0, totals, 1)

    word_labels = posteriors.argmax(axis=1)
    run_starts = np.flatnonzero(
        np.diff(text_indices * len(languages) + word_labels, prepend=-1)
    )
    spans = _build_spans(
        texts,
        text_indices[run_starts],
        words.starts[run_starts],
        languages.take(word_labels[run_starts]),
    )
    fields = {
        "lang": languages.take(text_labels),
        "score": pa.array(scores),
        "spans": spans,
    }
    return pa.StructArray.from_arrays(fields.values(), list(fields))


def _build_spans(
    texts: pa.Array, text_indices: np.ndarray, starts: np.ndarray, languages: pa.Array
) -> pa.Array:
    """Build spans from their starting byte offsets, extending the outer ones to the text's ends."""
    data, text_offsets = utf8_bytes(texts)
    is_first = np.diff(text_indices, prepend=-1) != 0
    is_last = np.diff(text_indices, append=-1) != 0
    starts = np.where(is_first, text_offsets[text_indices], starts)
    ends = np.where(is_last, text_offsets[text_indices + 1], np.roll(starts, -1))
    offsets = np.array([text_offsets[text_indices], starts, ends])
    offsets -= np.searchsorted(np.flatnonzero(is_continuation_byte(data)), offsets)
    relative_offsets = (offsets[1:] - offsets[0]).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [languages, *relative_offsets], ["lang", "start", "end"]
    )
    return to_list_array(
        np.searchsorted(text_indices, np.arange(len(texts) + 1)), spans
    )
