"""Ingest delivered text files as `import_lines` rows and parse them into typed columns."""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlake.errors import Refusal
from lendlake.functions.logic import any_of
from lendlake.functions.records import CSV, SQL_TUPLE, RecordFormat, try_parse_value
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import assign_serial
from lendlake.policy import BUSINESS_DATE
from lendlake.schema import (
    IMPORT_EXPORT_TABLES,
    FINES,
    IMPORT_LINES,
    MEMBERS,
    REASON,
    RETURNS,
    TEXT,
    Field,
)
from lendlake.sources import files
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import Tables

# A folder of delivered text files, or None to use the source's existing `import_lines` table.
DeliveryPath = str | os.PathLike | None


class UnreadableDeliveryError(Refusal):
    """Raised when a delivery contains files that the job would have to skip or would misparse."""


@dataclass(frozen=True)
class FileKind:
    """The record layout of one kind of file. The last `optional` fields may be omitted.

    A kind with no fields represents SQL scripts, which declare their own columns.
    """

    name: str
    fields: Sequence[Field] = ()
    record_format: RecordFormat = CSV
    optional: int = 0

    def is_header(self, line: Column) -> Column:
        """Check that a line lists the field names in order, ignoring case, spacing and quotes."""
        if not self.fields:
            return F.lit(True)
        names = [field.name for field in self.fields]
        valid_headers = [
            " ".join(names[: len(names) - omitted])
            for omitted in range(self.optional + 1)
        ]
        pattern = "|".join(valid_headers)
        if self.record_format == SQL_TUPLE:
            pattern = rf"insert into \w+(?: (?:{pattern}))?(?: values)?"
        normalized_line = F.trim(F.regexp_replace(F.lower(line), r"\W+", " "))
        return normalized_line.rlike(rf"\A(?:{pattern})\z")


TABLE_FILE_KINDS = {
    spec: FileKind(spec.name, spec.fields) for spec in IMPORT_EXPORT_TABLES
}
RETURN_SLIPS = FileKind(
    "return_slips", RETURNS.pick("return_id", "issued_id", "return_date")
)
FINE_SLIPS = FileKind(
    "fine_slips",
    FINES.pick("issued_id", "fine_amount", "fine_date", "is_paid"),
    optional=2,
)
MEMBER_VALUES = FileKind("member_values", MEMBERS.fields, SQL_TUPLE)
# A script may contain rows for any table. Any file with a `.sql` extension can be a script.
INSERT_SCRIPT = FileKind("insert_script")
SCRIPT_FILE_KINDS = (INSERT_SCRIPT, FileKind(MEMBER_VALUES.name))

_MAX_FILES_IN_ERROR = 20


def with_delivery(db: Tables, delivery: DeliveryPath, *kinds: FileKind) -> Tables:
    """Return a snapshot with `import_lines` read from the delivery folder, if one is given."""
    if delivery is None:
        return db
    folder = os.fspath(delivery)
    version = (folder, files.get_path_signature(db.spark, folder))
    return db.replace({IMPORT_LINES: read_delivery(db.spark, folder, *kinds)}, version)


def read_delivery(spark: SparkSession, folder: str, *kinds: FileKind) -> DataFrame:
    """Read the lines of all text files under a folder, numbered in file path order.

    A file's kind is inferred from the case-insensitive prefix of its name or its folder's name, as
    in `Books_0007.csv` or `books.csv/part-0`. If a file matches none of the `kinds` or has the
    wrong header, the delivery is rejected with an error naming that file. As usual in Spark, names
    starting with `_` or `.` are treated as marker files and ignored.
    """
    kind_pattern = "|".join(kind.name for kind in kinds)
    path = F.col("_metadata.file_path")
    file_kind = F.regexp_extract(
        F.lower(path), rf".*/({kind_pattern})([-_.][^/]*)?(/[^/]+)?$", 1
    )
    if INSERT_SCRIPT in kinds:
        file_kind = F.when(path.ilike("%.sql"), INSERT_SCRIPT.name).otherwise(file_kind)
    lines_df = materialize(
        spark.read.text(folder, recursiveFileLookup=True).select(
            path.alias("file_name"),
            file_kind.alias("file_kind"),
            F.col("value").alias("line"),
            # Large files are split into blocks across tasks. Line order is preserved per block.
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("place"),
        )
    )
    _check_files_readable(lines_df, kinds)
    return (
        lookup_join(
            lines_df,
            _compute_block_offsets(lines_df),
            ["file_name", "block"],
            spread_by="place",
        )
        .withColumn("line_no", (F.col("place") + F.col("offset")).cast("int"))
        .withColumn("line_id", F.shiftleft("block_no", 31) + F.col("line_no"))
        .select(IMPORT_LINES.columns)
    )


def split_lines(
    lines_df: DataFrame, kind: FileKind, today: date = BUSINESS_DATE
) -> DataFrame:
    """Split the non-header lines of one file kind into one string column per field.

    Omitted optional fields get their column default. Lines that do not match the record format or
    have the wrong number of fields get the `reason` 'malformed'.
    """
    tokens = F.col("_tokens")
    token_count = F.array_size(tokens)
    max_fields = len(kind.fields)

    def extract_field(position: int, field: Field) -> Column:
        raw_value = kind.record_format.unquote(F.get(tokens, position))
        if position < max_fields - kind.optional:
            return raw_value
        default = F.lit(field.default_on(today)).cast("string")
        return F.when(token_count > position, raw_value).otherwise(default)

    return (
        lines_df.filter((F.col("file_kind") == kind.name) & (F.col("line_no") != 1))
        # Use a generator so each line is tokenized only once. With a plain column, the optimizer
        # would inline the expression into every downstream filter, once per reference.
        .withColumn(
            "_tokens", F.explode(F.array(kind.record_format.tokens(F.col("line"))))
        ).select(
            *IMPORT_LINES.columns,
            *[
                extract_field(i, field).alias(field.name)
                for i, field in enumerate(kind.fields)
            ],
            F.when(token_count.between(max_fields - kind.optional, max_fields), None)
            .otherwise("malformed")
            .alias(REASON),
        )
    )


def parse_lines(
    lines_df: DataFrame, kind: FileKind, today: date = BUSINESS_DATE
) -> DataFrame:
    """Split lines with `split_lines` and cast each field to its declared type."""
    return cast_fields(split_lines(lines_df, kind, today), kind.fields)


def cast_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast string fields to their declared types, flagging unparseable rows as 'bad_value'."""
    parsed_columns = {
        field.name: try_parse_value(F.col(field.name), field.type)
        for field in fields
        if field.type != TEXT
    }
    cast_failed = any_of(
        F.col(name).isNotNull() & value.isNull()
        for name, value in parsed_columns.items()
    )
    reason = F.coalesce(REASON, F.when(cast_failed, "bad_value"))
    return raw_df.withColumns({**parsed_columns, REASON: reason})


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their file, line number and rejection reason."""
    return validated_df.filter(F.col(REASON).isNotNull()).select(
        *IMPORT_LINES.columns, REASON
    )


def _check_files_readable(lines_df: DataFrame, kinds: Sequence[FileKind]) -> None:
    first_blocks = lines_df.filter("block = 0").groupBy("file_name", "file_kind")
    headers_df = first_blocks.agg(F.min_by("line", "place").alias("line"))
    file_kind = F.col("file_kind")
    is_valid = any_of(
        (file_kind == kind.name) & kind.is_header(F.col("line")) for kind in kinds
    )
    error = F.when(file_kind == "", "is of no such kind").otherwise(
        "has a wrong header"
    )
    errors_df = headers_df.filter(~is_valid).select(
        F.concat_ws(" ", "file_name", error).alias("fault")
    )
    if error_rows := errors_df.orderBy("fault").take(_MAX_FILES_IN_ERROR):
        accepted_kinds = ", ".join(kind.name for kind in kinds)
        details = "; ".join(row.fault for row in error_rows)
        raise UnreadableDeliveryError(
            f"This job takes files of {accepted_kinds}, but {details}."
        )


def _compute_block_offsets(lines_df: DataFrame) -> DataFrame:
    """Compute each block's `block_no` and the `offset` that converts `place` to a line number."""
    blocks_df = lines_df.groupBy("file_name", "block").agg(
        F.count("*").alias("lines"), F.max("place").alias("last_place")
    )
    last_line_no = F.sum("lines").over(Window.partitionBy("file_name").orderBy("block"))
    offsets_df = blocks_df.withColumn("offset", last_line_no - F.col("last_place"))
    return assign_serial(offsets_df, ["file_name", "block"], "block_no")
