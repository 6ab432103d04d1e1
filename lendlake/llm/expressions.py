"""Helpers for expressions built from Spark's higher-order functions."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once per row and pass it to `body`.

    Spark would otherwise re-evaluate it at every reference inside a lambda.
    """
    return F.aggregate(F.array(), value, lambda acc, _: acc, body)


def json_literal(values: list, data_type: str) -> Column:
    """Build a large literal of `data_type` from a single JSON string that Spark constant-folds."""
    return F.from_json(F.lit(json.dumps(values, separators=(",", ":"))), data_type)
