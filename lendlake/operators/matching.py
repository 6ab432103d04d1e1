"""Parallel greedy bipartite matching, with the same result as processing candidates in order."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.operators.components import connected_components
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import row_number_by_key, union_all
from lendlake.sources.scratch import IterationCheckpoint, materialize

# Candidates still pending after this many passes are assumed to form long dependency chains.
MAX_PARALLEL_PASSES = 6
# Maximum number of candidates scanned per conflict group in one pass.
MAX_SCAN_LENGTH = 500_000


def greedy_matching(
    candidates: DataFrame,
    order_col: str,
    left_col: str,
    right_col: str,
    max_scan_length: int = MAX_SCAN_LENGTH,
) -> DataFrame:
    """Select candidates in `order_col` order, skipping any whose left or right key is matched.

    A candidate that is the earliest for both its keys is always selected, which eliminates those
    that conflict with it. Passes of that rule resolve most candidates quickly (Blelloch, Fineman
    and Shun, 2012), but only two per pass in a chain where each depends on the previous one. So
    the candidates left after the first passes are split into independent conflict groups, and every
    second pass from then on sequentially scans the earliest `max_scan_length` pending candidates
    of each group. The result is exact either way.
    """
    checkpoint = IterationCheckpoint(claims=F.count("*"))
    pending = checkpoint.save(candidates)
    matches_by_pass = []
    while checkpoint.measured["claims"]:
        extra_passes = len(matches_by_pass) - MAX_PARALLEL_PASSES
        if extra_passes == 0:
            pending = checkpoint.save(
                _with_conflict_group(pending, order_col, left_col, right_col)
            )
        if extra_passes >= 0 and extra_passes % 2 == 0:
            matches = _match_within_conflict_groups(
                pending, order_col, left_col, right_col, max_scan_length
            )
        else:
            matches = _earliest_on_both_sides(pending, order_col, left_col, right_col)
        matches_by_pass.append(materialize(matches.select(candidates.columns)))
        remaining = pending
        for key_col in (left_col, right_col):
            matched_keys = matches_by_pass[-1].select(key_col)
            remaining = lookup_join(
                remaining,
                matched_keys,
                key_col,
                "left_anti",
                spread_by=order_col,
                keys_from=pending,
            )
        pending = checkpoint.save(remaining)
    return union_all(matches_by_pass) if matches_by_pass else pending


def _earliest_on_both_sides(
    candidates: DataFrame, order_col: str, left_col: str, right_col: str
) -> DataFrame:
    matches = candidates
    for key_col in (left_col, right_col):
        earliest = candidates.groupBy(key_col).agg(F.min(order_col).alias(order_col))
        matches = matches.join(earliest.select(order_col), order_col, "left_semi")
    return matches


def _with_conflict_group(
    candidates: DataFrame, order_col: str, left_col: str, right_col: str
) -> DataFrame:
    """Add `_contest`, the conflict group: a connected component of candidates that share keys."""
    # Left keys get even hashes and right keys odd ones. A hash collision only merges groups.
    endpoints = F.xxhash64(left_col).bitwiseAND(-2).alias("_end"), F.xxhash64(
        right_col
    ).bitwiseOR(1)
    components = connected_components(candidates.select(*endpoints).toDF("a", "b"))
    group_ids = components.select("node", "component").toDF("_end", "_contest")
    return lookup_join(
        candidates.select("*", endpoints[0]), group_ids, "_end", spread_by=order_col
    ).drop("_end")


def _match_within_conflict_groups(
    candidates: DataFrame,
    order_col: str,
    left_col: str,
    right_col: str,
    max_scan_length: int,
) -> DataFrame:
    """Match the earliest candidates of each conflict group; later ones cannot affect the result."""

    def match_sequentially(group: pd.DataFrame) -> pd.DataFrame:
        matched_left = set()
        matched_right = set()
        selected = []
        for position, left_key, right_key in sorted(
            zip(group[order_col], group[left_col], group[right_col])
        ):
            if left_key not in matched_left and right_key not in matched_right:
                matched_left.add(left_key)
                matched_right.add(right_key)
                selected.append(position)
        return pd.DataFrame({order_col: selected})

    matched_positions = (
        row_number_by_key(
            candidates.select("_contest", order_col, left_col, right_col),
            "_contest",
            [order_col],
            "_place",
        )
        .where(F.col("_place") <= max_scan_length)
        .groupBy("_contest")
        .applyInPandas(match_sequentially, candidates.select(order_col).schema)
    )
    return candidates.join(matched_positions, order_col, "left_semi")
