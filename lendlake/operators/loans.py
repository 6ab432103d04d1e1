"""Read loans and join them to their book, member, branch, returns and fines.

Every function here returns at most one row per input row: returns and fines are aggregated per
loan before the join, which also prevents skew from a heavily repeated loan id.
Join returns and fines first: with the aggregates from `bucket_loan_tables`, that needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendlake.operators.lookup import flag_matches, lookup_join
from lendlake.operators.sizes import prepare_shuffle_join
from lendlake.schema import (
    BOOKS,
    BRANCH,
    EMPLOYEES,
    FINES,
    LOANS,
    MEMBERS,
    RETURNS,
    TableSpec,
)
from lendlake.sources.tables import Tables

# Maps each loan foreign key to its column name in the parent table.
LOAN_COLUMN_ALIASES = {
    "issued_member_id": "member_id",
    "issued_book_isbn": "isbn",
    "issued_emp_id": "emp_id",
}


def get_loans(db: Tables) -> DataFrame:
    """Return loans with issued_id, member_id, issued_book_name, issued_date, isbn and emp_id."""
    return db[LOANS].withColumnsRenamed(LOAN_COLUMN_ALIASES)


def get_dated_loans(db: Tables) -> DataFrame:
    return get_loans(db).filter(F.col("issued_date").isNotNull())


def count_loans(loans: DataFrame, *keys: Column | str) -> DataFrame:
    """Count `loans` per group. Pre-aggregating leaves a later join just one row per key."""
    return loans.groupBy(*keys).agg(F.count("*").alias("loans"))


def with_book(
    loans: DataFrame, db: Tables, *columns: str, how: str = "left"
) -> DataFrame:
    """Add columns of the loan's book; `how="inner"` drops loans with no matching book."""
    return attach(loans, db, db[BOOKS].select("isbn", *columns), how)


def with_member(
    loans: DataFrame, db: Tables, *columns: str, how: str = "left"
) -> DataFrame:
    """Add columns of the loan's member; `how="inner"` drops loans with no matching member."""
    return attach(loans, db, db[MEMBERS].select("member_id", *columns), how)


def with_branch(loans: DataFrame, db: Tables) -> DataFrame:
    """Add the `branch_id` of the employee who issued the loan, or null if there is none."""
    return attach(loans, db, db[EMPLOYEES].select("emp_id", "branch_id"))


def with_known_branch(loans: DataFrame, db: Tables) -> DataFrame:
    """Like `with_branch`, but keep only loans whose employee belongs to an existing branch."""
    employees = db[EMPLOYEES].join(db[BRANCH], "branch_id", "left_semi")
    return attach(loans, db, employees.select("emp_id", "branch_id"), "inner")


def attach(
    loans: DataFrame, db: Tables, lookup_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join a lookup table on its first column, which must be one of the loans' foreign keys."""
    join_key = lookup_df.columns[0]
    return lookup_join(
        loans, lookup_df, join_key, how, spread_by="issued_id", keys_from=get_loans(db)
    )


def filter_known_parents(
    loans: DataFrame, db: Tables, *parents: TableSpec
) -> DataFrame:
    """Keep loans that reference an existing row in all `parents`: members, books or employees."""
    skew_options = {"spread_by": "issued_id", "keys_from": get_loans(db)}
    for parent in parents:
        parent_keys = db[parent].select(parent.key)
        loans = flag_matches(loans, parent_keys, "known", usually=True, **skew_options)
        loans = loans.filter("known").drop("known")
    return loans


def filter_open_loans(loans: DataFrame, db: Tables) -> DataFrame:
    """Keep loans with no return. Any return closes its loan, regardless of its date or ISBN."""
    return _join_returns(
        loans, aggregate_returns_per_loan(db).select("issued_id"), "left_anti"
    )


def filter_unfined_loans(loans: DataFrame, db: Tables) -> DataFrame:
    return loans.join(fines_per_loan(db).select("issued_id"), "issued_id", "left_anti")


def with_returns(loans: DataFrame, db: Tables) -> DataFrame:
    """Add `returned`, the counts `returns` and `undated_returns`, and the first `return_date`."""
    defaults = {"returned": False, "returns": 0, "undated_returns": 0}
    return _join_returns(loans, aggregate_returns_per_loan(db), "left").fillna(defaults)


def with_fines(loans: DataFrame, db: Tables) -> DataFrame:
    """Add the totals `fined` and `unpaid`, each null if there are no amounts to sum."""
    return loans.join(fines_per_loan(db), "issued_id", "left")


def aggregate_returns_per_loan(db: Tables) -> DataFrame:
    return _per_loan(
        db,
        RETURNS,
        returned=F.lit(True),
        returns=F.count("*"),
        undated_returns=F.count_if(F.col("return_date").isNull()),
        return_date=F.min("return_date"),
    )


def fines_per_loan(db: Tables) -> DataFrame:
    unpaid = F.sum(F.when(~F.col("is_paid"), F.col("fine_amount")))
    return _per_loan(db, FINES, fined=F.sum("fine_amount"), unpaid=unpaid)


def with_known_period(loans: DataFrame, db: Tables) -> DataFrame:
    """Keep loans with a valid loan period and add return columns; `return_date` is null if open.

    Excludes undated loans, and loans whose returns are all undated or start before the issue date.
    """
    dated_loans = loans.filter(F.col("issued_date").isNotNull())
    has_valid_return_date = F.col("return_date") >= F.col("issued_date")
    return with_returns(dated_loans, db).filter(
        ~F.col("returned") | has_valid_return_date
    )


def _per_loan(db: Tables, spec: TableSpec, **aggregations: Column) -> DataFrame:
    """Aggregate a table by `issued_id`, reusing the catalog's bucketed aggregate if it exists."""
    if (precomputed := db.per_loan(spec)) is not None:
        return precomputed
    return (
        db[spec]
        .groupBy("issued_id")
        .agg(*(expr.alias(name) for name, expr in aggregations.items()))
    )


def _join_returns(loans: DataFrame, returns_per_loan: DataFrame, how: str) -> DataFrame:
    """Use a shuffle join: there are about as many returns as loans, so a broadcast never helps."""
    return loans.join(prepare_shuffle_join(returns_per_loan), "issued_id", how)
