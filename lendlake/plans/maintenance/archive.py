"""Move settled loans from the live tables to the archive tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.lookup import lookup_join
from lendlake.operators.sizes import prepare_shuffle_join
from lendlake.schema import ARCHIVE_TABLES, FINES, LOANS, RETURNS, TableSpec
from lendlake.sources.runs import Run, TargetPath, start_run
from lendlake.sources.tables import TableSource, Tables, open_tables


def archive_settled_loans(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    cutoff: date = date(2023, 6, 1),
) -> DataFrame:
    """Archive loans settled before `cutoff`, along with their returns and fines.

    A loan is settled if it has a return, all its fines are paid, and the loan, returns and fines
    are all dated before the cutoff. Loans with a null date or `is_paid` are not archived, nor are
    orphaned returns and fines. The three live tables and their `archived_` counterparts are
    published together. Returns each archived loan with its `returns_moved` and `fines_moved`.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "archive_settled_loans", cutoff=cutoff) as run:
        settled = run.write("settled_loans", _get_settled_loans(db, cutoff))
        tables = {}
        for spec, archive_spec in ARCHIVE_TABLES.items():
            to_archive, tables[spec.name] = (
                lookup_join(
                    db[spec],
                    settled.select("issued_id"),
                    "issued_id",
                    how,
                    spread_by=spec.key,
                )
                for how in ("left_semi", "left_anti")
            )
            tables |= _build_archive_writes(run, db, archive_spec, to_archive)
        run.write_all(tables)
    return settled


def _get_settled_loans(db: Tables, cutoff: date) -> DataFrame:
    """Find settled loans, aggregating returns and fines together so loans are joined only once."""
    returns = db[RETURNS].select(
        "issued_id", F.lit(True), F.col("return_date") < cutoff
    )
    is_fine_settled = F.col("is_paid") & (F.col("fine_date") < cutoff)
    settled_counts = (
        returns.union(db[FINES].select("issued_id", F.lit(False), is_fine_settled))
        .toDF("issued_id", "is_return", "is_over")
        .groupBy("issued_id")
        .agg(
            F.count_if("is_return").alias("returns_moved"),
            F.count_if(~F.col("is_return")).alias("fines_moved"),
            F.count_if("is_over").alias("over"),
        )
        .filter("returns_moved > 0 AND over = returns_moved + fines_moved")
    )
    old_loans = (
        db[LOANS]
        .filter(F.col("issued_date") < cutoff)
        .select("issued_id", "issued_date")
    )
    return old_loans.join(
        prepare_shuffle_join(settled_counts.drop("over")), "issued_id"
    )


def _build_archive_writes(
    run: Run, db: Tables, archive_spec: TableSpec, to_archive: DataFrame
) -> dict[str, DataFrame]:
    """Return the writes that append rows to an archive table, creating it if needed."""
    if archive_spec not in db:
        return {archive_spec.name: to_archive}
    # Restored rows may already be archived. Deduplicate on all columns, as keys can be reused.
    existing = db[archive_spec]
    new_rows = to_archive.join(
        existing,
        [to_archive[name].eqNullSafe(existing[name]) for name in existing.columns],
        "anti",
    )
    return db.appending(run, archive_spec, new_rows)
