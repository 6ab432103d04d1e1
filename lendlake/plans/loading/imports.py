"""Import delivered CSV files and SQL insert scripts that contain full rows."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.concurrency import map_concurrently
from lendlake.operators.changes import append_rows
from lendlake.operators.ordering import union_all
from lendlake.operators.screening import RowValidator, get_accepted_rows, validate_rows
from lendlake.schema import (
    BOOKS,
    IMPORT_EXPORT_TABLES,
    IMPORT_LINES,
    MEMBERS,
    REASON,
    TableSpec,
    group_by_dependency_level,
)
from lendlake.sources.catalog import TableExistsError
from lendlake.sources.deliveries import (
    MEMBER_VALUES,
    SCRIPT_FILE_KINDS,
    TABLE_FILE_KINDS,
    DeliveryPath,
    parse_lines,
    get_rejected_lines,
    with_delivery,
)
from lendlake.sources.runs import QUARANTINE, Run, TargetPath, start_run
from lendlake.sources.scripts import parse_script_rows, tokenize_scripts
from lendlake.sources.tables import TableSource, Tables, open_tables


def import_csv_files(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    delivery: DeliveryPath = None,
) -> DataFrame:
    """Import delivered CSV files into the six tables, and return the outcome of every line.

    A line is either 'loaded' or rejected with the first applicable reason: 'malformed',
    'bad_value', 'too_long', 'null_key', 'duplicate_key' or 'orphan'. Parent tables load before
    child tables regardless of input order. Writes the six tables and `quarantine/<table>`.
    """
    db = with_delivery(open_tables(spark, source), delivery, *TABLE_FILE_KINDS.values())
    lines = {
        spec: parse_lines(db[IMPORT_LINES], kind)
        for spec, kind in TABLE_FILE_KINDS.items()
    }
    with start_run(db, target, "import_csv_files") as run:
        return union_all(_import_tables(run, db, lines))


def import_insert_scripts(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    delivery: DeliveryPath = None,
) -> DataFrame:
    """Import the literal rows of SQL insert scripts, and return the outcome of every line.

    A script may insert into any of the six tables, using any subset of columns in any order. Each
    row is validated independently, with the rules of `import_csv_files`. Additional outcomes are
    'not_a_row' and 'in_comment' for a line, and 'bad_columns' and 'unknown_table' for its enclosing
    statement; 'unknown_table' also covers lines outside any insert. Writes the tables named in the
    scripts, `quarantine/<table>`, and `quarantine/scripts` for lines without a table.
    """
    db = with_delivery(open_tables(spark, source), delivery, *SCRIPT_FILE_KINDS)
    with start_run(db, target, "import_insert_scripts") as run:
        tokenized_df = run.write("script_rows", tokenize_scripts(db[IMPORT_LINES]))
        rejected_df = run.write(
            f"{QUARANTINE}/scripts", get_rejected_lines(tokenized_df)
        )
        table_names = tokenized_df.agg(F.collect_set("table_name")).first()[0]
        lines = {
            spec: parse_script_rows(tokenized_df, spec)
            for spec in IMPORT_EXPORT_TABLES
            if spec.name in table_names
        }
        return union_all(
            [*_import_tables(run, db, lines), _get_import_outcomes(rejected_df, None)]
        )


def read_books_csv(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    delivery: DeliveryPath = None,
) -> DataFrame:
    """Parse delivered book CSV files into typed rows, without validating keys or lengths.

    Lines that fail to parse are quarantined.
    """
    db = with_delivery(open_tables(spark, source), delivery, TABLE_FILE_KINDS[BOOKS])
    parsed_df = parse_lines(db[IMPORT_LINES], TABLE_FILE_KINDS[BOOKS])
    with start_run(db, target, "read_books_csv") as run:
        run.write(QUARANTINE, get_rejected_lines(parsed_df))
    return get_accepted_rows(parsed_df).select("line_id", *BOOKS.columns)


def load_member_values(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    delivery: DeliveryPath = None,
) -> DataFrame:
    """Load the literal rows of SQL insert scripts into a new members table.

    The first valid line for each member is loaded and returned with its `line_id`; the rest are
    quarantined. Raises TableExistsError if the target already has members, because the new table
    would shadow them.
    """
    if (
        target
        and MEMBERS in (target_db := Tables(spark, target))
        and not target_db[MEMBERS].isEmpty()
    ):
        raise TableExistsError(
            f"{target} holds members already; import_insert_scripts adds to them."
        )
    db = with_delivery(open_tables(spark, source), delivery, MEMBER_VALUES)
    with start_run(db, target, "load_member_values") as run:
        parsed_df = _parse_table_lines(
            run, MEMBERS, parse_lines(db[IMPORT_LINES], MEMBER_VALUES)
        )
        validated_df = (
            validate_rows(parsed_df, MEMBERS, "line_id").refuse_repeated_keys().rows
        )
        accepted_df = get_accepted_rows(validated_df).select(
            "line_id", *MEMBERS.columns
        )
        run.write_all(
            {
                MEMBERS.name: accepted_df.drop("line_id"),
                QUARANTINE: get_rejected_lines(validated_df),
            }
        )
    return accepted_df


def _import_tables(
    run: Run, db: Tables, lines: Mapping[TableSpec, DataFrame]
) -> list[DataFrame]:
    """Append the valid lines to each table, and return one DataFrame of outcomes per table."""

    def validate_primary_keys(spec: TableSpec) -> RowValidator:
        validator = validate_rows(
            _parse_table_lines(run, spec, lines[spec]), spec, "line_id"
        )
        return validator.refuse_repeated_keys().refuse_stored_keys(db)

    # Only the foreign key checks have to wait until a table's parents have been validated.
    validators = map_concurrently(run.spark, validate_primary_keys, lines)
    updated_db, outputs, outcomes = db, {}, []
    for level in group_by_dependency_level(tuple(lines)):
        level_validators = [
            validator for validator in validators if validator.spec in level
        ]
        validated_dfs = map_concurrently(
            run.spark,
            partial(_validate_foreign_keys, run, updated_db),
            level_validators,
        )
        for spec, validated_df in zip(
            (validator.spec for validator in level_validators), validated_dfs
        ):
            updated_db = updated_db.replace(
                {spec: append_rows(db, spec, get_accepted_rows(validated_df))}
            )
            outputs.update(db.appending(run, spec, get_accepted_rows(validated_df)))
            outputs[f"{QUARANTINE}/{spec.name}"] = get_rejected_lines(validated_df)
            outcomes.append(_get_import_outcomes(validated_df, spec.name))
    run.write_all(outputs)
    return outcomes


def _parse_table_lines(run: Run, spec: TableSpec, lines: DataFrame) -> DataFrame:
    """Apply the row-level checks and materialize the result, so lines are parsed only once."""
    validator = (
        validate_rows(lines, spec, "line_id").refuse_long_text().refuse_null_keys()
    )
    return run.write(f"parsed/{spec.name}", validator.rows)


def _validate_foreign_keys(run: Run, parents: Tables, lines: RowValidator) -> DataFrame:
    """Check a table's foreign keys and materialize the result, so later reads are plain scans."""
    return run.write(f"judged/{lines.spec.name}", lines.refuse_orphans(parents).rows)


def _get_import_outcomes(validated_df: DataFrame, table_name: str | None) -> DataFrame:
    return validated_df.select(
        "line_id",
        F.lit(table_name).cast("string").alias("table_name"),
        F.coalesce(REASON, F.lit("loaded")).alias("outcome"),
    )
