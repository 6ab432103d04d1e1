"""Ad hoc statements: run one query, insert, update, delete or loan, using Spark SQL fragments.

Each change is atomic, is published under `target`, and returns the affected rows. Any dates it sets
default to today unless a `run_date` is given.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.changes import validate_insert, delete_where, update_rows
from lendlake.plans.circulation import availability_notices, issue_books
from lendlake.plans.loading.backups import restore
from lendlake.schema import ISSUE_REQUESTS, get_stored_table_spec
from lendlake.sources.catalog import Catalog
from lendlake.sources.runs import start_run
from lendlake.sources.saved import saved_name
from lendlake.sources.scratch import materialize
from lendlake.sources.tables import TableSource, Tables, load_values, open_tables


def query(spark: SparkSession, source: TableSource, *, sql: str) -> DataFrame:
    """Run a Spark SQL query against the stored tables, saved tables and feeds."""
    open_tables(spark, source).create_views()
    return spark.sql(sql)


def save_query(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str,
    name: str,
    sql: str,
    database: str | None = None,
    replace: bool = False,
) -> DataFrame:
    """Save a query result as a new table, or `replace` a previously saved table."""
    name = saved_name(name)
    db = open_tables(spark, source)
    with start_run(db, target, "save_query", name=name, sql=sql) as run:
        catalog = Catalog(run, database)
        save_table = catalog.replace_table if replace else catalog.create_table_as
        return save_table(name, query(spark, db, sql=sql))


def drop_tables(
    spark: SparkSession,
    *,
    target: str,
    names: Sequence[str],
    database: str | None = None,
) -> DataFrame:
    """Drop saved tables if they exist, so their names can be reused. Data files are not deleted."""
    names = list(map(saved_name, names))
    with start_run(Tables(spark), target, "drop_tables", names=names) as run:
        catalog = Catalog(run, database)
        results = [(name, catalog.drop_table(name)) for name in names]
    return spark.createDataFrame(results, "table_name string, existed boolean")


def insert(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str,
    table: str,
    sql: str,
    run_date: date | None = None,
) -> DataFrame:
    """Insert the result of a query, matching columns by name.

    Omitted columns get their default value, an auto-increment value or null.
    """
    db = open_tables(spark, source)
    spec = get_stored_table_spec(table)
    run_date = run_date or date.today()
    with start_run(
        db, target, "insert", table=table, sql=sql, run_date=run_date
    ) as run:
        new_df = validate_insert(
            db, spec, run.write("offered", query(spark, db, sql=sql)), run_date
        )
        run.write_all(db.appending(run, spec, new_df))
    return new_df


def update(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str,
    table: str,
    where: str,
    assign: Sequence[str],
) -> DataFrame:
    """Apply each `column = expression` assignment to the rows that match a condition.

    Returns the rows as they were before the update, so that a mistake can be reverted.
    """
    db = open_tables(spark, source)
    spec = get_stored_table_spec(table)
    db.create_views()
    assignments = (assignment.split("=", 1) for assignment in assign)
    updates = {column.strip(): F.expr(expression) for column, expression in assignments}
    update_rows(db, spec, F.expr(where), updates).publish(target)
    return db[spec].filter(where)


def delete(
    spark: SparkSession, source: TableSource, *, target: str, table: str, where: str
) -> DataFrame:
    """Delete matching rows, unless any is still referenced. Deleting loans cascades to fines."""
    db = open_tables(spark, source)
    spec = get_stored_table_spec(table)
    db.create_views()
    delete_where(db, spec, F.expr(where)).publish(target)
    return db[spec].filter(where)


def issue_book(
    spark: SparkSession,
    source: TableSource,
    *,
    target: str,
    issued_id: str,
    member_id: str,
    isbn: str,
    emp_id: str,
    run_date: date | None = None,
) -> DataFrame:
    """Issue one book if it is available, and return the outcome with its availability notice."""
    run_date = run_date or date.today()
    request_row = (1, issued_id, member_id, isbn, emp_id, run_date)
    # Materialize the request so Spark knows it is small and can join without shuffling any table.
    request_df = materialize(load_values(spark, ISSUE_REQUESTS, [request_row]))
    db = open_tables(spark, source).replace(
        {ISSUE_REQUESTS: request_df}, version=request_row
    )
    outcome_df = issue_books(spark, db, target=target, run_date=run_date)
    notice = F.when(F.col("outcome") != "rejected", F.col("notice")).alias("notice")
    with_notice_df = outcome_df.join(availability_notices(spark, db), "request_seq")
    return with_notice_df.select("issued_id", "isbn", "outcome", notice)


STATEMENTS = (
    query,
    save_query,
    drop_tables,
    insert,
    update,
    delete,
    issue_book,
    restore,
)
