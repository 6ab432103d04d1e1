"""Helpers for boolean and conditional expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with three-valued OR. Evaluates to false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~F.equal_null(left, right)


def rollup_grain(*names: str) -> Column:
    """Label each `rollup` row with its grain, given names ordered from finest to grand total."""
    levels_rolled_up = F.bit_count(F.grouping_id())
    return F.get(F.array(*map(F.lit, names)), levels_rolled_up)
