"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the corpus directory. The first three
stages only filter rows; they leave values and columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.llm.jobs import PACKING_END_ID, TOKENIZER_FILENAME, read_corpus_table
from lendlake.llm.language import identify_language, train_language_model
from lendlake.llm.near_duplicates import drop_near_duplicates
from lendlake.llm.packing import pack_documents
from lendlake.llm.quality import QUALITY_THRESHOLD, score_quality, train_quality_model
from lendlake.llm.sampling import held_out
from lendlake.llm.vocabulary import resolve_tokenizer_path
from lendlake.sources.scratch import materialize

# Minimum fraction of a document's words that must be in a single language.
MIN_LANGUAGE_SHARE = 0.6


def keep_one_language_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents written mostly in one of the languages found in the `lang` column.

    Texts that are null, contain no letters or mix languages evenly are dropped. If there are no
    labelled documents to train on, the input is returned unfiltered.
    """
    model = train_language_model(docs.filter(~held_out()))
    if not model.languages:
        return docs
    predictions = identify_language(_with_row_struct(docs), model)
    return predictions.filter(F.col("language.score") >= MIN_LANGUAGE_SHARE).select(
        "row.*"
    )


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on `labels`; keep all if none is labelled."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(~held_out())
    scored = score_quality(_with_row_struct(docs), train_quality_model(docs, labels))
    return scored.filter(F.col("score") >= QUALITY_THRESHOLD).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sequence of at most 2,048 token ids, with the document segments it holds."""
    return pack_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILENAME), end_id=PACKING_END_ID
    )


PIPELINE_STAGES = [
    ("language_id", keep_one_language_texts),
    ("quality", keep_good_texts),
    ("near_dedup", keep_one_of_each_group),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage to the shared scratch directory."""
    df = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in PIPELINE_STAGES:
        df = materialize(stage(spark, df, sf_dir))
    return df


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select `text` and nest all columns in `row`, to avoid collisions with columns added later."""
    return docs.select("text", F.struct("*").alias("row"))
