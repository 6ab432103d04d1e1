"""Export the tables as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.concurrency import map_concurrently
from lendlake.functions.records import to_csv_record
from lendlake.operators.ordering import union_all
from lendlake.schema import IMPORT_EXPORT_TABLES
from lendlake.sources.csv_files import write_csv
from lendlake.sources.runs import TargetPath, start_run
from lendlake.sources.tables import TableSource, open_tables


def export_csv_files(
    spark: SparkSession, source: TableSource, *, target: TargetPath = None
) -> DataFrame:
    """Write each of the six tables to a `<table>.csv` folder, and return the CSV records.

    A previous export under the same target is replaced only after all six tables are written.
    """
    db = open_tables(spark, source)
    with start_run(db, target, "export_csv_files") as run:
        map_concurrently(
            spark, lambda spec: write_csv(run, spec, db[spec]), IMPORT_EXPORT_TABLES
        )
    return union_all(
        db[spec].select(
            F.lit(spec.name).alias("table_name"),
            F.col(spec.key).alias("row_key"),
            to_csv_record(spec.fields).alias("line"),
        )
        for spec in IMPORT_EXPORT_TABLES
    )
