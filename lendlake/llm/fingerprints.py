"""Homomorphic multiset hashing of a text's paragraphs, using only native Spark expressions.

Each paragraph is hashed to a vector of NUM_LANES integers, and a text's fingerprint is their
lane-wise sum modulo 2^32 (Bellare and Micciancio, 1997). The fingerprint ignores paragraph order,
reflects repeat counts, and can be updated incrementally when paragraphs are inserted or deleted.

Lane values are signed and much smaller than the modulus, so the vectors of different paragraphs
are nearly orthogonal. The inner product of two fingerprints therefore estimates how many
paragraphs their texts share. The hash is wide enough to rule out accidental collisions, but is not
secure against deliberate ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.llm.expressions import let

NUM_LANES = 64
LANE_BITS = 32
_PARAGRAPH_BITS = 16
_LANE_DIGITS = LANE_BITS // 4


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a `fingerprint` column computed from `text`, replacing any existing one.

    There is no shuffle or aggregation, so null ids, duplicate rows and empty inputs are preserved.
    """
    return docs.withColumn("fingerprint", fingerprint("text"))


def fingerprint(text: Column | str) -> Column:
    """Return the fingerprint of a text as a hex string.

    A paragraph is any non-empty line. A null or empty text has no paragraphs, so its fingerprint
    is all zeros.
    """
    return _encode_fingerprint(_sum_paragraph_hashes(text))


def insert_paragraphs(fingerprint_col: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after inserting the paragraphs of `text` at any position."""
    return _encode_fingerprint(
        F.zip_with(
            _decode_lanes(fingerprint_col),
            _sum_paragraph_hashes(text),
            lambda current, added: current + added,
        )
    )


def delete_paragraphs(fingerprint_col: Column | str, text: Column | str) -> Column:
    """Return the fingerprint after deleting the paragraphs of `text`, which must be present."""
    return _encode_fingerprint(
        F.zip_with(
            _decode_lanes(fingerprint_col),
            _sum_paragraph_hashes(text),
            lambda current, removed: current - removed,
        )
    )


def aggregate_fingerprints(fingerprint_col: Column | str) -> Column:
    """Aggregate the fingerprints of a group, such as a shard or a source, into one.

    Each task shuffles one partial sum per group, so groups can be any size. Nulls are ignored.
    """
    lanes = (
        _decode_lane(fingerprint_col, F.lit(lane)).cast("decimal(28, 0)")
        for lane in range(NUM_LANES)
    )
    sums = (
        F.coalesce(F.sum(lane) % (1 << LANE_BITS), F.lit(0)).cast("long")
        for lane in lanes
    )
    return _encode_fingerprint(F.array(*sums))


def estimate_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two texts' paragraphs from their fingerprints.

    The result is 1 if and only if the fingerprints are equal, and null if either is null. The
    typical error is about 0.07.
    """

    def accumulate_lane(acc: Column, pair: Column) -> Column:
        x, y = pair[0], pair[1]
        return F.array(acc[0] + x * y, acc[1] + (x - y) * (x - y))

    def to_similarity(acc: Column) -> Column:
        dot_product = F.greatest(acc[0], F.lit(0.0))
        squared_distance = acc[1]
        return F.when(squared_distance == 0, 1.0).otherwise(
            dot_product / (dot_product + squared_distance)
        )

    pairs = F.zip_with(
        _decode_lanes(left), _decode_lanes(right), lambda x, y: F.array(x, y)
    )
    return F.aggregate(
        pairs.cast("array<array<double>>"),
        F.lit([0.0, 0.0]),
        accumulate_lane,
        to_similarity,
    )


def _sum_paragraph_hashes(text: Column | str) -> Column:
    paragraphs = F.regexp_extract_all(
        F.coalesce(text, F.lit("")), F.lit(r"[^\r\n]+"), 0
    )

    def sum_lane(digests: Column, lane: Column) -> Column:
        def add_hash(acc: Column, digest: Column) -> Column:
            return acc + F.shiftright(F.xxhash64(lane, digest), 64 - _PARAGRAPH_BITS)

        return F.aggregate(digests, F.lit(0).cast("long"), add_hash)

    return let(
        F.transform(paragraphs, lambda paragraph: F.unhex(F.sha2(paragraph, 256))),
        lambda digests: F.transform(
            _lane_indices(), lambda lane: sum_lane(digests, lane)
        ),
    )


def _encode_fingerprint(lane_sums: Column) -> Column:
    def to_hex(lane: Column) -> Column:
        return F.lpad(F.hex(F.pmod(lane, F.lit(1 << LANE_BITS))), _LANE_DIGITS, "0")

    return F.lower(F.array_join(F.transform(lane_sums, to_hex), ""))


def _decode_lanes(fingerprint_col: Column | str) -> Column:
    def decode(hex_digits: Column) -> Column:
        lanes = F.transform(
            _lane_indices(), lambda lane: _decode_lane(hex_digits, lane)
        )
        return F.when(hex_digits.isNotNull(), lanes)

    return let(fingerprint_col, decode)


def _decode_lane(fingerprint_col: Column | str, lane: Column) -> Column:
    """Decode one lane of a fingerprint as a signed (two's complement) integer."""
    hex_digits = F.substring(fingerprint_col, lane * _LANE_DIGITS + 1, _LANE_DIGITS)
    unsigned = F.conv(hex_digits, 16, 10).cast("long")
    return F.shiftright(F.shiftleft(unsigned, 64 - LANE_BITS), 64 - LANE_BITS)


def _lane_indices() -> Column:
    return F.sequence(F.lit(0), F.lit(NUM_LANES - 1))
