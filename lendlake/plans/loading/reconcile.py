"""Reconcile a delivery against the stored tables before importing it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.logic import is_distinct_from
from lendlake.operators.lookup import lookup_join
from lendlake.operators.ordering import first_per_key
from lendlake.operators.screening import get_accepted_rows
from lendlake.operators.sizes import prune_by_keys
from lendlake.schema import IMPORT_LINES, LOANS, RETURNS
from lendlake.sources.deliveries import (
    TABLE_FILE_KINDS,
    DeliveryPath,
    parse_lines,
    with_delivery,
)
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, open_tables


def reconcile_returns_csv(
    spark: SparkSession, source: TableSource, *, delivery: DeliveryPath = None
) -> DataFrame:
    """Compare the returns in delivered CSV files with the stored returns.

    Lines are deduplicated by `return_id`, keeping the first that parses. `state` is 'new', 'same'
    or 'changed', with any differences listed in `changed_columns`. `loan_state` is 'unknown',
    'closed' if the loan has a stored return, or 'open'.
    """
    db = with_delivery(open_tables(spark, source), delivery, TABLE_FILE_KINDS[RETURNS])
    lines = get_accepted_rows(parse_lines(db[IMPORT_LINES], TABLE_FILE_KINDS[RETURNS]))
    keyed_df = lines.select("line_id", *RETURNS.columns).dropna(subset="return_id")
    incoming_df = materialize(first_per_key(keyed_df, ["return_id"], ["line_id"]))

    value_columns = RETURNS.columns[1:]
    returned_loans = prune_by_keys(
        db[RETURNS].select("issued_id"), incoming_df.select("issued_id")
    )
    joined_df = incoming_df
    for lookup_df in (
        db[RETURNS].select("return_id", F.struct(*value_columns).alias("stored")),
        db[LOANS].select("issued_id", F.lit(True).alias("known")),
        returned_loans.distinct().withColumn("closed", F.lit(True)),
    ):
        joined_df = lookup_join(
            joined_df,
            lookup_df,
            lookup_df.columns[0],
            spread_by="line_id",
            keys_from=incoming_df,
        )

    changes = F.concat_ws(
        ",",
        *[
            F.when(is_distinct_from(name, f"stored.{name}"), name)
            for name in value_columns
        ],
    )
    state = (
        F.when(F.col("stored").isNull(), "new")
        .when(changes == "", "same")
        .otherwise("changed")
    )
    loan_state = F.when(F.col("known").isNull(), "unknown").when(
        F.col("closed"), "closed"
    )
    return joined_df.select(
        "return_id",
        state.alias("state"),
        F.when(state == "changed", changes).alias("changed_columns"),
        loan_state.otherwise("open").alias("loan_state"),
    )
