"""Table schemas: columns, types, length limits, defaults and foreign keys.

Parquet does not enforce these constraints, so they are declared here and applied by the operators.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from lendlake.errors import Refusal

DATE = DateType()
DOUBLE = DoubleType()
LONG = LongType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()
FINE_AMOUNT = DecimalType(6, 2)

# Sentinel column default that resolves to the business date of the job inserting the row.
TODAY = object()

# Column holding an input row's rejection reason; null as long as the row has failed no check.
REASON = "reason"


@dataclass(frozen=True)
class Field:
    """A column definition.

    `limit` is the maximum length in code points, and `default` applies when the column is omitted.
    An omitted `serial` key auto-increments from the table's current maximum.
    """

    name: str
    type: DataType = TEXT
    limit: int | None = None
    required: bool = False
    default: object = None
    serial: bool = False

    def default_on(self, run_date: date) -> object:
        return run_date if self.default is TODAY else self.default


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key. Acts as ON DELETE RESTRICT, or as ON DELETE CASCADE if `cascades` is set."""

    column: str
    parent: TableSpec
    cascades: bool = False


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The first column is the primary key."""

    name: str
    fields: tuple[Field, ...]
    links: tuple[ForeignKey, ...] = ()

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def limits(self) -> dict[str, int]:
        return {field.name: field.limit for field in self.fields if field.limit}

    @property
    def struct(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def pick(self, *columns: str) -> tuple[Field, ...]:
        """Return the fields for `columns`, in the given order."""
        return tuple(self.fields[self.columns.index(column)] for column in columns)


BRANCH = TableSpec(
    "branch",
    (
        Field("branch_id", limit=15),
        Field("manager_id", limit=15),
        Field("branch_address", limit=30),
        Field("contact_no", limit=30),
    ),
)

EMPLOYEES = TableSpec(
    "employees",
    (
        Field("emp_id", limit=15),
        Field("emp_name", limit=30),
        Field("position", limit=30),
        Field("salary", DOUBLE),
        Field("branch_id", limit=15),
    ),
    (ForeignKey("branch_id", BRANCH),),
)

BOOKS = TableSpec(
    "books",
    (
        Field("isbn", limit=30),
        Field("book_title", limit=60),
        Field("category", limit=30),
        Field("rental_price", DOUBLE),
        Field("status", limit=3),
        Field("author", limit=60),
        Field("publisher", limit=60),
    ),
)

MEMBERS = TableSpec(
    "members",
    (
        Field("member_id", limit=15),
        Field("member_name", limit=60),
        Field("member_address", limit=60),
        Field("reg_date", DATE),
    ),
)

LOANS = TableSpec(
    "issued_status",
    (
        Field("issued_id", limit=15),
        Field("issued_member_id", limit=15),
        Field("issued_book_name", limit=60),
        Field("issued_date", DATE),
        Field("issued_book_isbn", limit=30),
        Field("issued_emp_id", limit=15),
    ),
    (
        ForeignKey("issued_member_id", MEMBERS),
        ForeignKey("issued_book_isbn", BOOKS),
        ForeignKey("issued_emp_id", EMPLOYEES),
    ),
)

RETURNS = TableSpec(
    "return_status",
    (
        Field("return_id", limit=15),
        Field("issued_id", limit=15),
        Field("return_book_name", limit=60),
        Field("return_date", DATE),
        Field("return_book_isbn", limit=30),
    ),
    (ForeignKey("issued_id", LOANS), ForeignKey("return_book_isbn", BOOKS)),
)

FINES = TableSpec(
    "fines",
    (
        Field("fine_id", LONG, serial=True),
        Field("issued_id", limit=15, required=True),
        Field("fine_date", DATE, required=True, default=TODAY),
        Field("fine_amount", FINE_AMOUNT, required=True),
        Field("is_paid", BooleanType(), default=False),
    ),
    (ForeignKey("issued_id", LOANS, cascades=True),),
)

# Feed tables: incoming records that have not been applied to the stored tables yet.

ISSUE_REQUESTS = TableSpec(
    "issue_requests",
    (
        Field("request_seq", LONG),
        *LOANS.pick("issued_id"),
        *MEMBERS.pick("member_id"),
        *BOOKS.pick("isbn"),
        *EMPLOYEES.pick("emp_id"),
        Field("requested_at", TIMESTAMP),
    ),
    (ForeignKey("member_id", MEMBERS), ForeignKey("emp_id", EMPLOYEES)),
)

BOOK_INTAKE = TableSpec(
    "book_intake", (Field("intake_seq", LONG), Field("batch_id", LONG), *BOOKS.fields)
)

ADDRESS_CHANGES = TableSpec(
    "address_changes",
    (
        Field("change_seq", LONG),
        *MEMBERS.pick("member_id", "member_address"),
        Field("changed_at", TIMESTAMP),
    ),
)

DELETE_REQUESTS = TableSpec(
    "delete_requests",
    (Field("delete_seq", LONG), Field("table_name"), Field("row_key")),
)

IMPORT_LINES = TableSpec(
    "import_lines",
    (
        Field("line_id", LONG),
        Field("file_name"),
        Field("file_kind"),
        Field("line_no", IntegerType()),
        Field("line"),
    ),
)

# Tables imported and exported as CSV, and all stored tables. Parents are listed before children.
IMPORT_EXPORT_TABLES = (BRANCH, EMPLOYEES, BOOKS, MEMBERS, LOANS, RETURNS)
STORED_TABLES = (*IMPORT_EXPORT_TABLES, FINES)
FEED_TABLES = (
    ISSUE_REQUESTS,
    BOOK_INTAKE,
    ADDRESS_CHANGES,
    DELETE_REQUESTS,
    IMPORT_LINES,
)
# Archives for settled loans and their returns and fines. They exist only once rows are archived.
ARCHIVE_TABLES = {
    spec: TableSpec(f"archived_{spec.name}", spec.fields)
    for spec in (LOANS, RETURNS, FINES)
}
ALL_TABLES = (*STORED_TABLES, *FEED_TABLES, *ARCHIVE_TABLES.values())


def get_stored_table_spec(name: str) -> TableSpec:
    specs = {spec.name: spec for spec in STORED_TABLES}
    if name not in specs:
        raise Refusal(f"{name} is none of the stored tables: {', '.join(specs)}.")
    return specs[name]


def get_child_tables(parent: TableSpec) -> list[tuple[TableSpec, ForeignKey]]:
    """Return the stored tables that reference `parent`, each with its foreign key."""
    return [
        (spec, fk) for spec in STORED_TABLES for fk in spec.links if fk.parent == parent
    ]


def group_by_dependency_level(specs: tuple[TableSpec, ...]) -> list[list[TableSpec]]:
    """Group tables into topological levels, with parents in earlier levels than their children."""
    levels, remaining = [], list(specs)
    while remaining:
        ready = [
            spec
            for spec in remaining
            if all(fk.parent not in remaining for fk in spec.links)
        ]
        levels.append(ready)
        remaining = [spec for spec in remaining if spec not in ready]
    return levels
