"""Tests for the CLI, from argument parsing to an end-to-end CSV import and report."""

from datetime import date
from decimal import Decimal

import pytest

from lendlake import LoanTerms, cli
from lendlake.schema import get_stored_table_spec
from lendlake.streaming.live_tables import StreamOptions
from tests.support import assert_same_rows

# Synthetic input files. Child tables are listed before the parent tables they reference.
DELIVERY_FILES = {
    "issued_status.csv": '"IS1","C1","Ages","2024-01-01","i1","E1"',
    "members.csv": '"C1","Ona Vel","1 Mill Row","2021-05-15"',
    "employees.csv": '"E1","Tiv Zan","Clerk","100.00","B1"',
    "branch.csv": '"B1","E1","2 Quay","+0123"',
    "books.csv": '"i1","Ages","History","7.00","no",NULL,NULL',
}


def parse_job_arguments(command: str) -> dict:
    options = cli.build_parser().parse_args([*command.split(), "--source", "anywhere"])
    return cli.get_job_kwargs(cli.COMMANDS[options.job], options)


def test_options_are_parsed_into_typed_parameters():
    args = "--run-dates 2024-01-01 2024-02-01 --daily-fine 0.25 --no-paid"
    assert parse_job_arguments(f"catch_up_fine_runs {args}") == {
        "target": None,
        "run_dates": [date(2024, 1, 1), date(2024, 2, 1)],
        "terms": LoanTerms(daily_fine=Decimal("0.25")),
        "paid": False,
    }
    assert parse_job_arguments("stream_branch_income --poll-seconds 5")[
        "pace"
    ] == StreamOptions(poll_seconds=5)


def test_run_date_defaults_to_today():
    assert parse_job_arguments("assess_late_fines")["run_date"] == date.today()
    assert parse_job_arguments("assess_late_fines --run-date 2024-02-03")[
        "run_date"
    ] == date(2024, 2, 3)
    assert parse_job_arguments("run_all_scripts")["run_date"] is None


@pytest.mark.parametrize(
    "command", [[], *([name] for name in cli.COMMANDS)], ids=" ".join
)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([*command, "--help"])
    assert "usage: lendlake" in capsys.readouterr().out


def test_source_option_is_required():
    with pytest.raises(SystemExit, match="2"):
        cli.main(["daily_close", "--target", "anywhere"])


def test_consecutive_jobs_share_one_lake_folder(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "get_session", lambda settings: spark.newSession())
    lake, delivery, output = (
        tmp_path / name for name in ("lake", "delivery", "output")
    )
    delivery.mkdir()
    for name, line in DELIVERY_FILES.items():
        header = ",".join(get_stored_table_spec(name.removesuffix(".csv")).columns)
        (delivery / name).write_text(f"{header}\n{line}\n")
    for command in (
        f"create_and_load_tables --empty --target {lake}",
        f"import_csv_files --source {lake} --target {lake} --delivery {delivery}",
        f"assess_late_fines --source {lake} --target {lake} --run-date 2024-03-11 --no-paid",
        f"member_statements --source {lake} --output {output}",
    ):
        cli.main(command.split())
    assert_same_rows(
        spark.read.parquet(str(output)), [("C1", 1, 1, 1, 7.0, 40, date(2024, 1, 1))]
    )
    cli.main(["query", "--source", str(lake), "--sql", "SELECT contact_no FROM branch"])
    assert "+0123" in capsys.readouterr().out
