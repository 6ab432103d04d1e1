"""Tests for ad hoc CLI commands, using a single directory as the database."""

import shlex
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from lendlake import Tables, cli, latest_run
from lendlake.schema import BOOKS, FINES, LOANS, MEMBERS
from tests.support import assert_same_rows


@pytest.fixture
def lake(tables):
    return tables(
        employees=[("E1",)],
        members=[("C1", "Ona", "1 Mill Row"), ("C2", "Tiv")],
        books=[("i1", "Ages", "History", 5.5, "yes")],
        issued_status=[("IS1", "C1"), ("IS2", "C1")],
        return_status=[("RS1", "IS1")],
        fines=[(7, "IS2", "2024-01-01", "31.00", True)],
    )


@pytest.fixture
def run(spark, lake, monkeypatch, capsys):
    """Return a function that runs a CLI command against the lake and returns its stdout."""
    monkeypatch.setattr(cli, "get_session", lambda settings: spark.newSession())

    def run_command(command: str) -> str:
        name, *options = shlex.split(command)
        source_args = [] if name == "drop_tables" else ["--source", str(lake)]
        target_args = [] if name == "query" else ["--target", str(lake)]
        cli.main([name, *options, *source_args, *target_args])
        return capsys.readouterr().out

    return run_command


def test_insert_fills_defaults_and_writes_only_new_rows(spark, lake, run):
    run(
        "insert --table fines --sql 'SELECT issued_id, 2.005 AS fine_amount FROM issued_status'"
    )
    assert_same_rows(
        Tables(spark, lake)[FINES].selectExpr(
            "fine_id", "string(fine_amount)", "is_paid"
        ),
        [(7, "31.00", True), (8, "2.01", False), (9, "2.01", False)],
    )
    assert not latest_run(spark, lake).has("fines")
    assert (
        Tables(spark, lake)[FINES].filter("fine_id = 9").first().fine_date
        == date.today()
    )


def test_update_assigns_expressions_and_prints_old_rows(spark, lake, run):
    assignments = '''"member_address = 'No. = 2'" "member_name = upper(member_name)"'''
    output = run(
        f"""update --table members --where "member_id = 'C1'" --assign {assignments}"""
    )
    assert "1 Mill Row" in output
    members_df = Tables(spark, lake)[MEMBERS].drop("reg_date")
    assert_same_rows(members_df, [("C1", "ONA", "No. = 2"), ("C2", "Tiv", None)])


def test_deleting_loan_cascades_to_fines(spark, lake, run):
    assert "IS2" in run('''delete --table issued_status --where "issued_id = 'IS2'"''')
    assert_same_rows(Tables(spark, lake)[LOANS].select("issued_id"), [("IS1",)])
    assert Tables(spark, lake)[FINES].isEmpty()


def test_where_clause_supports_subqueries_on_other_tables(spark, lake, run):
    has_loans = "member_id IN (SELECT issued_member_id FROM issued_status)"
    run(f"update --table members --where '{has_loans}' --assign member_address=NULL")
    run(f"delete --table members --where 'NOT {has_loans}'")
    assert_same_rows(Tables(spark, lake)[MEMBERS], [("C1", "Ona", None, None)])


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("delete --table issued_status --where true", "'IS1': still_in_use"),
        ("insert --table books --sql 'SELECT isbn FROM books'", "'i1': duplicate_key"),
        (
            "insert --table books --sql 'SELECT 2 AS isbn, 3 AS titel'",
            "no column titel",
        ),
        ("update --table books --where true --assign titel=3", "no column titel"),
        ("delete --table shelves --where true", "shelves is none of"),
    ],
)
def test_rejected_change_reports_reason_and_publishes_nothing(
    lake, run, command, message
):
    with pytest.raises(SystemExit, match=message):
        run(command)
    assert not [*lake.glob("run-*/_PUBLISHED")]


def test_save_query_overwrites_only_with_replace_flag(spark, lake, run):
    run("save_query --name shortlist --sql 'SELECT isbn FROM books'")
    overwrite_command = (
        "save_query --name shortlist --sql 'SELECT emp_id FROM employees'"
    )
    with pytest.raises(SystemExit, match="exists already"):
        run(overwrite_command)
    run(f"{overwrite_command} --replace")
    assert_same_rows(latest_run(spark, lake).read("shortlist"), [("E1",)])


def test_saved_table_is_queryable_until_dropped(run):
    query_command = (
        "query --sql 'SELECT member_name FROM Chosen JOIN members USING (member_id)'"
    )
    save_template = "save_query --name chosen --sql 'SELECT {}(member_id) AS member_id FROM members'"
    run(save_template.format("min"))
    run("expensive_books --min-price 1")
    assert "Ona" in run(query_command)
    assert "true" in run("drop_tables --names chosen")
    assert "false" in run("drop_tables --names chosen")
    with pytest.raises(AnalysisException, match="TABLE_OR_VIEW_NOT_FOUND"):
        run(query_command)
    assert "Ages" in run("query --sql 'SELECT * FROM expensive_books'")
    run(save_template.format("max"))
    assert "Tiv" in run(query_command)
    with pytest.raises(SystemExit, match="declared"):
        run("drop_tables --names books")


@pytest.mark.parametrize(
    ("name", "message"), [("books", "declared"), ("../books", "not a letter")]
)
def test_save_query_cannot_overwrite_declared_table(run, name, message):
    with pytest.raises(SystemExit, match=message):
        run(f"save_query --name {name} --sql 'SELECT 1 AS isbn' --replace")


def test_issue_book_lends_book_only_once(spark, lake, run):
    issue_command = "issue_book --isbn i1 --emp-id E1 --run-date 2024-07-01 --member-id C2 --issued-id"
    assert "rejected|NULL" in run(f"{issue_command} IS1")
    assert "Book: Ages -> Is available" in run(f"{issue_command} IS3")
    assert "Book: Ages, is not available" in run(f"{issue_command} IS4")
    db = Tables(spark, lake)
    new_loan = ("IS3", "C2", "Ages", date(2024, 7, 1), "i1", "E1")
    assert_same_rows(db[LOANS].filter("issued_member_id = 'C2'"), [new_loan])
    assert_same_rows(db[BOOKS].select("status"), [("no",)])
