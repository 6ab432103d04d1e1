"""Read and write CSV in the exchange format: header row, quoted values and unquoted NULL."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.functions.records import NULL_TOKEN, csv_header, to_csv_record
from lendlake.operators.ordering import row_index_in_partition
from lendlake.schema import TableSpec
from lendlake.sources.runs import Run


def read_csv(
    spark: SparkSession,
    path: str | os.PathLike,
    spec: TableSpec,
    multiline: bool = False,
) -> DataFrame:
    """Read trusted CSV files with the table's schema, failing on a bad header or malformed row.

    NULL is read as null, quoted or not. With `multiline`, values may contain line breaks, but files
    are no longer splittable. Load files that may contain bad records as a delivery instead.
    """
    return spark.read.csv(
        os.fspath(path),
        schema=spec.struct,
        header=True,
        enforceSchema=False,
        escape='"',
        nullValue=NULL_TOKEN,
        mode="FAILFAST",
        multiLine=multiline,
    )


def write_csv(run: Run, spec: TableSpec, df: DataFrame) -> str:
    """Write a table to the run's `<table>.csv` folder, with a header in every part file.

    Spark's CSV writer cannot quote every value while leaving NULL unquoted, so records are written
    as text. The first file contains only the header, so an empty table still produces a file.
    Returns the output folder.
    """
    if not run.has(spec.name, "csv"):
        placeholder_df = run.spark.range(1, numPartitions=1).select(
            F.lit(None).cast("string")
        )
        records_df = placeholder_df.union(df.select(to_csv_record(spec.fields))).toDF(
            "record"
        )
        is_first_row = row_index_in_partition(F.monotonically_increasing_id()) == 0
        text = F.concat_ws(
            "\n", F.when(is_first_row, csv_header(spec.fields)), "record"
        )
        run.writer(spec.name, records_df.select(text), "csv").save(
            format="text", maxRecordsPerFile=0
        )
    return run.path(spec.name, "csv")
