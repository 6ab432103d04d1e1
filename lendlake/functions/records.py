"""Parse and serialize rows as text: CSV records and the tuples of an SQL insert script.

Spark's CSV reader tolerates unquoted text and unbalanced quotes. Input files must follow the format
strictly and every malformed line must be accounted for, so lines are matched by regex instead.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, DoubleType

from lendlake.functions.dates import format_date
from lendlake.functions.money import format_amount
from lendlake.schema import Field

NULL_TOKEN = "NULL"

# Required text format for each data type. Spark's casts alone are much more permissive.
_NUMBER_PATTERN = r"-?[0-9]+(?:\.[0-9]+)?"
_VALUE_PATTERNS = {
    DateType: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
    DoubleType: _NUMBER_PATTERN,
    DecimalType: _NUMBER_PATTERN,
    BooleanType: "true|false",
}


@dataclass(frozen=True)
class RecordFormat:
    """A delimited line format whose fields either match `bare` or are quoted, inner quotes doubled.

    `separator`, `opening`, `closing` and `bare` are regular expressions.
    """

    quote: str
    separator: str
    null_tokens: tuple[str, ...]
    opening: str = ""
    closing: str = ""
    bare: str = NULL_TOKEN

    def tokens(self, line: Column) -> Column:
        """Split a line into raw fields, quotes included. Returns null if the line is malformed."""
        q = self.quote
        # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
        token = f"(?:{self.bare}|{q}[^{q}]*+(?:{q}{q}[^{q}]*+)*+{q})"
        line_pattern = (
            rf"\A{self.opening}{token}(?:{self.separator}{token})*+{self.closing}\z"
        )
        return F.when(
            line.rlike(line_pattern), F.regexp_extract_all(line, F.lit(token), 0)
        )

    def unquote(self, token: Column) -> Column:
        """Unquote and unescape a token. Null tokens become null."""
        inner = token.substr(F.lit(2), F.length(token) - 2)
        text = F.replace(inner, F.lit(self.quote * 2), F.lit(self.quote))
        if self.bare != NULL_TOKEN:
            text = F.when(token.startswith(self.quote), text).otherwise(token)
        return F.when(~token.isin(*self.null_tokens), text)


CSV = RecordFormat(
    quote='"', separator=",", null_tokens=(NULL_TOKEN, f'"{NULL_TOKEN}"')
)
SQL_TUPLE = RecordFormat(
    quote="'",
    separator=", *+",
    null_tokens=(NULL_TOKEN,),
    opening=r"\(",
    closing=r"\)[,;] *+",
)
# Hand-written tuples: flexible whitespace, unquoted numbers and an optional terminator.
SCRIPT_ROW = RecordFormat(
    quote="'",
    separator=r"\s*+,\s*+",
    null_tokens=("NULL", "Null", "null"),
    opening=r"\(\s*+",
    closing=r"\s*+\)\s*+[,;]?\s*+",
    bare=f"NULL|Null|null|{_NUMBER_PATTERN}",
)


def _is_well_formed(text: Column, data_type: DataType) -> Column:
    return text.rlike(rf"\A(?:{_VALUE_PATTERNS[type(data_type)]})\z")


def try_parse_value(text: Column, data_type: DataType) -> Column:
    """Parse text as the given type, returning null if it is invalid or out of range."""
    return F.when(_is_well_formed(text, data_type), text.try_cast(data_type))


def is_out_of_range(text: Column, data_type: DecimalType) -> Column:
    """Check whether text is a well-formed number that overflows the decimal type after rounding."""
    return _is_well_formed(text, data_type) & text.try_cast(data_type).isNull()


def csv_header(fields: Sequence[Field]) -> str:
    return ",".join(f'"{field.name}"' for field in fields)


def to_csv_record(fields: Sequence[Field]) -> Column:
    """Serialize a row as a CSV record, quoting every value and writing nulls as unquoted NULL."""
    return F.concat_ws(",", *[_format_csv_field(field) for field in fields])


def _format_csv_field(field: Field) -> Column:
    value = F.col(field.name)
    if isinstance(field.type, DoubleType):
        text = format_amount(value)
    elif isinstance(field.type, DateType):
        text = format_date(value)
    else:
        text = F.replace(value.cast("string"), F.lit('"'), F.lit('""'))
    return F.coalesce(F.concat(F.lit('"'), text, F.lit('"')), F.lit(NULL_TOKEN))
