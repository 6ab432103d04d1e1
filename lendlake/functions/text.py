"""String length checks, normalization and message formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_PLACEHOLDER = "<NULL>"


def unpadded_length(text: Column | str) -> Column:
    """Count the code points in a string, excluding trailing spaces."""
    return F.length(F.rtrim(text))


def exceeds_length(text: Column | str, limit: int) -> Column:
    """Check whether text exceeds `limit`, ignoring trailing spaces. Null input returns null."""
    return unpadded_length(text) > limit


def trim_excess_padding(text: Column, limit: int) -> Column:
    """Trim trailing spaces beyond `limit`. Text that is too long even without them is unchanged."""
    return F.when(exceeds_length(text, limit), text).otherwise(
        F.substring(text, 1, limit)
    )


def folded(text: Column | str) -> Column:
    """Normalize text for comparison: lowercase it, trim it and collapse repeated spaces."""
    lowered = F.trim(F.lower(text))
    # Most values have no repeated spaces, so skip the much slower regex for them.
    has_repeated_spaces = F.contains(text, F.lit("  "))
    return F.when(
        has_repeated_spaces, F.regexp_replace(lowered, " {2,}", " ")
    ).otherwise(lowered)


def format_notice(template: str, *values: Column | str) -> Column:
    """Replace each `%` in a template with the next value verbatim, or `NULL_PLACEHOLDER` if null."""
    format_args = [F.coalesce(value, F.lit(NULL_PLACEHOLDER)) for value in values]
    return F.format_string(template.replace("%", "%s"), *format_args)
