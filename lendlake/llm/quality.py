"""Quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The update rule follows McMahan et al. (2013). Each task trains on one shard of the examples, and
the resulting weights are averaged (Zinkevich et al., 2010).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.llm.sampling import bounded_sample
from lendlake.llm.tasks import (
    to_list_array,
    to_numpy_arrays,
    apply_text_udf,
    offsets_to_parent_indices,
)
from lendlake.llm.words import TokenizedTexts, extend_hash, mix_hashes, words_and_signs
from lendlake.sources.scratch import materialize, materialize_with_metrics

# Minimum score for a document to be classified as high quality.
QUALITY_THRESHOLD = 0.3
FEATURE_BITS = 20
WORD_ORDER, SHAPE_ORDER = 2, 3
# Target number of non-zero feature values per training task.
VALUES_PER_SHARD = 2_000_000

_BIAS_INDEX = 1 << FEATURE_BITS
_SHAPE_PREDICATES = (
    pc.utf8_is_alpha,
    pc.utf8_is_numeric,
    pc.utf8_is_lower,
    pc.utf8_is_upper,
)
_FEATURE_SCHEMA = "struct<features array<int>, values array<float>>"


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimiser.

    The per-feature learning rate is alpha / (beta + sqrt(sum of squared gradients)).
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.1
    epochs: int = 3

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the regularised weights. A weight is exactly zero unless `abs(z)` exceeds `l1`."""
        thresholded_z = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -thresholded_z / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)

    def fit(
        self, examples: list[tuple[np.ndarray, np.ndarray, float]], size: int
    ) -> np.ndarray:
        """Return the weights after `epochs` in-order passes over (features, values, label) tuples."""
        z, n = np.zeros(size), np.zeros(size)
        for features, values, label in examples * self.epochs:
            prev_n = n[features]
            weights = self.weights(z[features], prev_n)
            gradient = (_sigmoid(weights @ values) - label) * values
            n[features] = new_n = prev_n + gradient**2
            z[features] += (
                gradient - (np.sqrt(new_n) - np.sqrt(prev_n)) / self.alpha * weights
            )
        return self.weights(z, n)


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model with one weight per hashed feature, followed by the bias."""

    weights: np.ndarray

    def scores(self, texts: pa.Array) -> pa.Array:
        offsets, features, values = extract_ngram_features(texts)
        logits = np.bincount(
            offsets_to_parent_indices(offsets),
            self.weights[features] * values,
            len(texts),
        )
        return pa.array(_sigmoid(logits))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    ftrl: Ftrl = Ftrl(),
) -> QualityModel:
    """Train a model to predict `labels.quality` (0 or 1) from each document's full text.

    At most `max_examples` documents are used. Labels with a null id, a null value or no matching
    document are skipped. Multiple labels for a document are averaged, and documents with the same
    id are deduplicated by keeping the first text in sort order. With no training examples, the
    model scores every text 0.5.
    """
    mean_labels_df = (
        labels.groupBy("doc_id").agg(F.avg("quality").alias("label")).dropna()
    )
    matched_labels_df = materialize(
        mean_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = materialize(
        bounded_sample(matched_labels_df, max_examples, "doc_id")
    )
    examples_df, metrics = materialize_with_metrics(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select(
            F.xxhash64("doc_id", F.lit("turn")).alias("turn"),
            "label",
            apply_text_udf(
                docs.sparkSession, _build_feature_arrays, _FEATURE_SCHEMA
            ).alias("vector"),
        )
        .select("turn", "label", "vector.*"),
        values=F.sum(F.size("values")),
    )

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("turn")
        vectors = to_numpy_arrays(shard["features"]), to_numpy_arrays(shard["values"])
        weights = ftrl.fit(
            list(zip(*vectors, shard["label"].to_pylist())), _BIAS_INDEX + 1
        )
        (nonzero_indices,) = weights.nonzero()
        return pa.table(
            {"feature": nonzero_indices, "weight": weights[nonzero_indices]}
        )

    num_shards = math.ceil((metrics["values"] or 1) / VALUES_PER_SHARD)
    averaged_weights = (
        examples_df.groupBy(F.pmod("turn", F.lit(num_shards)))
        .applyInArrow(train_shard, "feature long, weight double")
        .groupBy("feature")
        .agg((F.sum("weight") / num_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(_BIAS_INDEX + 1, np.float32)
    weights[averaged_weights["feature"].to_numpy()] = averaged_weights[
        "weight"
    ].to_numpy()
    return QualityModel(weights)


def score_quality(
    docs: DataFrame, model: QualityModel, column: str = "score"
) -> DataFrame:
    """Add a column with the probability that each row's full `text` is high quality.

    Only `text` is read. Null or empty text is scored by the bias alone, and long text is scored by
    its relative n-gram frequencies like any other. All rows are preserved, no shuffle is needed,
    and an existing column with the same name is overwritten.
    """
    spark = docs.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score = apply_text_udf(
        spark, lambda texts: broadcast_model.value.scores(texts), "double"
    )
    return docs.withColumn(column, score)


def extract_ngram_features(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR form (offsets, features, values), one row per text.

    Each value is the square root of the n-gram's relative frequency. N-grams are built from both
    lower-cased words and word shapes. Shapes let the model detect all-caps text, lists and repeated
    words even when the words were not seen in training.
    """
    words = words_and_signs(texts)
    row_keys = offsets_to_parent_indices(words.offsets).astype(np.uint64) << (
        FEATURE_BITS + 1
    )
    key_arrays = [
        np.arange(len(texts), dtype=np.uint64) << (FEATURE_BITS + 1) | _BIAS_INDEX
    ]
    for unigram_hashes, order in (
        (words.hashes(), WORD_ORDER),
        (mix_hashes(_word_shapes(words)), SHAPE_ORDER),
    ):
        hashes = np.zeros(len(unigram_hashes) + 1, np.uint64)
        for shift in range(order):
            hashes = extend_hash(hashes[:-1], unigram_hashes[shift:])
            within_text = row_keys[shift:] == row_keys[: len(hashes)]
            key_arrays.append(
                (row_keys[shift:] | hashes >> (64 - FEATURE_BITS))[within_text]
            )
    keys, counts = np.unique(
        np.concatenate(key_arrays).view(np.int64), return_counts=True
    )
    rows, features = np.divmod(keys, 2 * _BIAS_INDEX)
    totals = np.where(features == _BIAS_INDEX, 1, np.diff(words.offsets)[rows])
    offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    return (
        offsets,
        features.astype(np.int32),
        np.sqrt(counts / totals, dtype=np.float32),
    )


def _word_shapes(words: TokenizedTexts) -> np.ndarray:
    """Encode each word's character class, case and repetition of the last two words as bit flags."""
    shapes = np.ones(len(words.distinct), np.uint64)
    for predicate in _SHAPE_PREDICATES:
        shapes = 2 * shapes + predicate(words.distinct).to_numpy(zero_copy_only=False)
    shapes = shapes[words.numbers]
    text_indices = offsets_to_parent_indices(words.offsets)
    for lag in (1, 2):
        shapes *= 2
        same_word = words.numbers[lag:] == words.numbers[:-lag]
        shapes[lag:] += same_word & (text_indices[lag:] == text_indices[:-lag])
    return shapes


def _build_feature_arrays(texts: pa.Array) -> pa.StructArray:
    offsets, *flat_arrays = extract_ngram_features(texts)
    list_arrays = [to_list_array(offsets, flat_array) for flat_array in flat_arrays]
    return pa.StructArray.from_arrays(list_arrays, ["features", "values"])


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
