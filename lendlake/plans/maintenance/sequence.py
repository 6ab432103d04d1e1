"""End-to-end pipeline of five jobs on one set of tables, from initial load to daily lending."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlake.operators.ordering import union_all
from lendlake.plans.circulation import assess_late_fines, issue_books
from lendlake.plans.loading import create_and_load_tables
from lendlake.plans.maintenance.upkeep import run_maintenance
from lendlake.plans.reports.books import LOAN_COUNTS_TABLE
from lendlake.plans.reports.bundle import ANALYSIS_REPORTS, run_analysis_reports
from lendlake.policy import BUSINESS_DATE, DEFAULT_LOAN_TERMS, LoanTerms
from lendlake.schema import BOOKS, FINES, LOANS, MEMBERS, STORED_TABLES, TableSpec
from lendlake.sources import files
from lendlake.sources.runs import (
    Run,
    TargetPath,
    iter_published_runs,
    resolve_target,
    start_run,
)
from lendlake.sources.tables import TableSource, Tables, open_tables


def run_all_scripts(
    spark: SparkSession,
    source: TableSource,
    *,
    target: TargetPath = None,
    run_date: date | None = BUSINESS_DATE,
    terms: LoanTerms = DEFAULT_LOAN_TERMS,
    paid: bool = True,
) -> DataFrame:
    """Run the load, maintenance, report, fine and lending jobs, each on the previous job's output.

    Each job publishes its own run to the target, with its quarantine and outcomes. If `run_date` is
    None (the CLI default), the date the pipeline first started is used. After an interruption, a
    restart keeps that date and resumes from the first unpublished job. Returns the `row_count` for
    each `job` and `table_name` as of that job's completion.
    """
    db = open_tables(spark, source)
    target = resolve_target(spark, target, "run_all_scripts")
    settings = {"run_date": run_date, "terms": terms, "paid": paid}
    # The target may also be the source, so the pipeline's own runs must not count as new input.
    input_db = db.without_runs_of(target)
    with start_run(
        input_db, f"{target}/_sequences", "run_all_scripts", **settings
    ) as sequence_run:
        effective_date, last_run_number = _get_sequence_start(
            sequence_run, target, run_date or date.today()
        )
        steps = [
            (create_and_load_tables, {}, STORED_TABLES),
            (run_maintenance, {}, (BOOKS, MEMBERS, LOANS, FINES, LOAN_COUNTS_TABLE)),
            (
                run_analysis_reports,
                {"run_date": effective_date, "terms": terms},
                ANALYSIS_REPORTS,
            ),
            (
                assess_late_fines,
                {"run_date": effective_date, "terms": terms, "paid": paid},
                (FINES,),
            ),
            (issue_books, {"run_date": effective_date}, (LOANS, BOOKS)),
        ]
        counts = []
        for job, options, outputs in steps:
            if not _find_published_run(spark, target, job.__name__, last_run_number):
                job(spark, db, target=target, **options)
            run = _find_published_run(spark, target, job.__name__, last_run_number)
            db = db.after(run)
            counts += _count_output_rows(job.__name__, run, db, outputs)
        return sequence_run.write("row_counts", union_all(counts))


def _get_sequence_start(
    sequence_run: Run, target: str, today: date
) -> tuple[date, int]:
    """Return the run date and the target's last run number, as recorded on the first attempt."""
    last_run_number = max(files.numbers(sequence_run.spark, target, "run-"), default=0)
    run_date, last_run_number = json.loads(
        sequence_run.note("_BEGUN", json.dumps([str(today), last_run_number]))
    )
    return date.fromisoformat(run_date), last_run_number


def _find_published_run(
    spark: SparkSession, target: str, job: str, after: int
) -> Run | None:
    later_runs = (
        run for run in iter_published_runs(spark, target) if run.number > after
    )
    return min(
        (run for run in later_runs if run.description().get("job") == job),
        key=lambda run: run.number,
        default=None,
    )


def _count_output_rows(
    job: str, run: Run, db: Tables, outputs: Sequence[TableSpec | str]
) -> list[DataFrame]:
    tables = {spec.name: db[spec] for spec in outputs if isinstance(spec, TableSpec)}
    tables |= {name: run.read(name) for name in outputs if isinstance(name, str)}
    return [
        df.select(F.lit(job), F.lit(name), F.count("*")).toDF(
            "job", "table_name", "row_count"
        )
        for name, df in tables.items()
    ]
