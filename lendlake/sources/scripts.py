"""Parse SQL INSERT scripts as a data format. Scripts are never executed.

    INSERT INTO books (isbn, book_title, rental_price)
    VALUES
    ('i1', 'Ages', 7.00),
    ('i2', 'Tides', NULL);
    INSERT INTO branch VALUES ('B1', 'E1', '2 Quay', '+0123');

Each row belongs to the preceding open INSERT in its file. A semicolon or any non-row line ends that
statement. Line and block comments may appear between and after rows.

Parsing is line-based, so each row must be on its own line and the column list must be on the same
line as its INSERT. Any other layout is rejected rather than guessed at.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendlake.functions.records import SCRIPT_ROW
from lendlake.operators.ordering import with_running_aggregate
from lendlake.schema import IMPORT_EXPORT_TABLES, IMPORT_LINES, REASON, TableSpec
from lendlake.sources.deliveries import SCRIPT_FILE_KINDS, cast_fields
from lendlake.sources.scratch import materialize

# Captures the table name and optional column list. A multiline list would be mistaken for a missing
# one, so VALUES must be on the same line when there is no list.
_INSERT_HEADER_PATTERN = r"insert\s++into\s++(?:\w++\.)?(\w++)\s*+(?:\(([\w\s,]++)\)\s*+(?:values\b|\z)|values\b)"
_STRING_LITERAL_PATTERN = r"'[^']*+(?:'|\z)"
_BLOCK_COMMENT_PATTERN = r"/\*(?:(?!/\*|\*/).)*+\*/"
# A block comment may end with a row of dashes, so a line comment must not consume the closing `*/`.
_LINE_COMMENT_PATTERN = rf"--(?:{_BLOCK_COMMENT_PATTERN}|(?!\*/).)*+"


def tokenize_scripts(lines_df: DataFrame) -> DataFrame:
    """Split script lines into `tokens`, adding the `table_name` and `columns` of their INSERT.

    Blank lines, single-line comments and lines with only a statement header are dropped. Rejected
    lines get a null table name and the `reason` 'in_comment' (the line starts inside a block
    comment), 'not_a_row' or 'unknown_table'.
    """
    scripts_df = lines_df.filter(
        F.col("file_kind").isin([kind.name for kind in SCRIPT_FILE_KINDS])
    )
    text = F.col("text")
    table = F.col("statement.table")
    reason = (
        F.when(F.col("in_comment"), "in_comment")
        .when(~text.startswith("("), "not_a_row")
        .when(table.isin([spec.name for spec in IMPORT_EXPORT_TABLES]), None)
        .otherwise("unknown_table")
    )
    return (
        _with_insert_statement(materialize(_strip_block_comments(scripts_df)))
        .filter(F.col("in_comment") | ~text.rlike(r"\A;?\s*\z"))
        .select(
            *IMPORT_LINES.columns,
            F.when(reason.isNull(), table).alias("table_name"),
            "statement.columns",
            SCRIPT_ROW.tokens(text).alias("tokens"),
            reason.alias(REASON),
        )
    )


def parse_script_rows(tokenized_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse one table's `tokenize_scripts` rows like `parse_lines`. Omitted columns become null."""
    declared_columns = F.lit(spec.columns)
    insert_columns = F.coalesce("columns", declared_columns)
    reason = (
        F.when(
            F.array_intersect(insert_columns, declared_columns) != insert_columns,
            "bad_columns",
        )
        .when(F.array_size("tokens") == F.array_size(insert_columns), None)
        .otherwise("malformed")
    )
    raw_values = [
        SCRIPT_ROW.unquote(
            F.get("tokens", F.array_position(insert_columns, name).cast("int") - 1)
        )
        for name in spec.columns
    ]
    raw_df = tokenized_df.filter(F.col("table_name") == spec.name).select(
        *IMPORT_LINES.columns,
        *[value.alias(name) for value, name in zip(raw_values, spec.columns)],
        reason.alias(REASON),
    )
    return cast_fields(raw_df, spec.fields)


def _strip_block_comments(scripts_df: DataFrame) -> DataFrame:
    """Add `in_comment` (line starts in a possibly nested comment) and the comment-free `code`."""
    masked_line = F.regexp_replace(
        "line", rf"{_BLOCK_COMMENT_PATTERN}|'[^']*+'|{_LINE_COMMENT_PATTERN}", " "
    )
    depth_delta = F.regexp_count(masked_line, F.lit(r"/\*")) - F.regexp_count(
        masked_line, F.lit(r"\*/")
    )
    depth_df = with_running_aggregate(
        scripts_df, "file_name", "line_no", F.sum, own_row=False, depth=depth_delta
    )
    in_comment = F.zeroifnull("depth") != 0
    remainder = F.when(
        in_comment, F.regexp_extract("line", r"\A.*\*/(.*)", 1)
    ).otherwise(F.col("line"))
    code = F.regexp_replace(
        remainder,
        rf"({_STRING_LITERAL_PATTERN})|{_BLOCK_COMMENT_PATTERN}|--.*|/\*.*",
        "$1",
    )
    return depth_df.withColumns({"in_comment": in_comment, "code": code})


def _with_insert_statement(scripts_df: DataFrame) -> DataFrame:
    """Add each line's `text` after any INSERT header, and the `statement` the line belongs to."""
    header_pattern = rf"(?i)\A\s*+{_INSERT_HEADER_PATTERN}"
    column_list = F.nullif(
        F.lower(F.regexp_extract("code", header_pattern, 2)), F.lit("")
    )
    header = F.struct(
        F.lower(F.regexp_extract("code", header_pattern, 1)).alias("table"),
        F.split(F.regexp_replace(column_list, r"\s", ""), ",").alias("columns"),
    )
    text = F.regexp_replace(
        "code", rf"(?i)\A\s*+(?:{_INSERT_HEADER_PATTERN}|values\b)?\s*+", ""
    )
    parsed_df = scripts_df.withColumns(
        {"text": text, "own": F.when(F.col("code").rlike(header_pattern), header)}
    )
    ends_statement = F.regexp_replace("text", _STRING_LITERAL_PATTERN, "''").rlike(
        r"\A[^(]|;"
    )
    open_statement = F.when(~ends_statement, F.col("own")).alias("left_open")
    boundary = F.when(
        ends_statement | F.col("own").isNotNull(), F.struct("line_no", open_statement)
    )
    filled_df = with_running_aggregate(
        parsed_df, "file_name", "line_no", F.max, own_row=False, last=boundary
    )
    return filled_df.withColumn("statement", F.coalesce("own", "last.left_open"))
