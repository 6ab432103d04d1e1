"""Binary codes from iterative quantisation (Gong and Lazebnik, 2011), split into hash table keys.

Two vectors are a candidate pair if their codes share a key in at least one table and are within a
small Hamming distance, as in multi-index Hamming search (Norouzi, Punjani and Fleet, 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BITS_PER_ROTATION = 64
ITERATIONS = 20
_CALIBRATION_PAIRS = 4_000
# Centring widens angles between vectors near the centre, so keep it well inside the unit sphere.
_MAX_CENTRE_NORM = 0.5
_RADIUS_QUANTILE = 0.999


@dataclass(frozen=True)
class HammingCodes:
    """Binary encoder with one bit per column of `planes` and one hash key per `key_bits` bits.

    `radius` is the maximum Hamming distance between the codes of a candidate pair.
    """

    centre: np.ndarray
    planes: np.ndarray
    key_bits: int
    radius: int = 0

    @classmethod
    def fit(
        cls, sample: np.ndarray, key_bits: int, threshold: float, recall: float
    ) -> HammingCodes:
        """Fit enough hash tables on unit vectors to reach `recall` at cosine similarity `threshold`.

        Each rotation of the principal components uses a new random initialisation and adds more
        bits. Recall and radius are calibrated on pairs generated from the sample with exactly that
        cosine similarity.
        """
        rng = np.random.default_rng(0)
        mean = sample.mean(axis=0)
        centre = mean / max(1, np.linalg.norm(mean) / _MAX_CENTRE_NORM)
        centred = sample - centre
        components = np.linalg.eigh(centred.T @ centred).eigenvectors[
            :, -BITS_PER_ROTATION:
        ]
        calibration_pairs = _generate_pairs_at_cosine(sample, threshold, rng)
        planes = np.empty((len(centre), 0))
        cumulative_recall = np.zeros(1)
        while cumulative_recall[-1] < recall:
            rotation = learn_rotation(centred @ components, rng)
            planes = np.hstack([planes, components @ rotation])
            diff_bits = np.bitwise_xor(
                *map(cls(centre, planes, key_bits).keys, calibration_pairs)
            )
            cumulative_recall = np.append(
                0, np.logical_or.accumulate(diff_bits == 0, axis=1).mean(axis=0)
            )
        num_tables = int(np.argmax(cumulative_recall >= recall))
        radius = np.quantile(
            np.bitwise_count(diff_bits[:, :num_tables]).sum(axis=1), _RADIUS_QUANTILE
        )
        return cls(
            centre, planes[:, : num_tables * key_bits], key_bits, math.ceil(radius)
        )

    def keys(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the hash keys, with one row per unit vector and one column per table."""
        num_tables = self.planes.shape[1] // self.key_bits
        bits = (unit_vectors - self.centre) @ self.planes[
            :, : num_tables * self.key_bits
        ] > 0
        bit_weights = 1 << np.arange(self.key_bits, dtype=np.int32)
        return bits.reshape(len(unit_vectors), num_tables, self.key_bits) @ bit_weights


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation by alternating sign quantisation with orthogonal Procrustes updates."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(ITERATIONS):
        u, _, vh = np.linalg.svd(
            points.T @ np.sign(points @ rotation) + 1e-9 * rotation
        )
        rotation = u @ vh
    return rotation


def normalise_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """L2-normalise finite, non-zero vectors as doubles, zero-padded or truncated to one width."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix[:, :width]


def _generate_pairs_at_cosine(
    sample: np.ndarray, cosine: float, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Draw vectors from the sample and pair each with a rotated copy at the given cosine similarity.

    Each copy is rotated in a direction along which the sample varies.
    """
    anchors, targets, sources = sample[
        rng.integers(len(sample), size=(3, _CALIBRATION_PAIRS))
    ]
    tangents = targets - sources + 1e-3 * rng.standard_normal(anchors.shape)
    tangents -= anchors * (anchors * tangents).sum(axis=1, keepdims=True)
    tangents /= np.maximum(np.linalg.norm(tangents, axis=1, keepdims=True), 1e-12)
    return anchors, cosine * anchors + math.sqrt(1 - cosine**2) * tangents
