"""Tests for importing SQL insert scripts. All scripts, including their errors, are synthetic."""

from datetime import date

from lendlake import Tables, latest_run
from lendlake.plans import loading
from lendlake.schema import (
    BOOKS,
    BRANCH,
    IMPORT_EXPORT_TABLES,
    IMPORT_LINES,
    LOANS,
    MEMBERS,
)
from tests.support import assert_same_rows, collect_rows, query_duckdb_rows, stopped_at

# Each case is a script line, followed by its expected table and outcome, if any.
SCRIPT_CASES = [
    ("('before', 'any', 'statement'),", None, "unknown_table"),
    ("INSERT INTO issued_status(issued_id, issued_book_isbn, issued_date) ",),
    ("VALUES",),
    ("('IS1', 'i1', '2024-03-10'),   ", "issued_status", "loaded"),
    ("('IS2', 'i4', NULL),", "issued_status", "orphan"),
    ("('IS3', 'i1', '2024-02-30');", "issued_status", "bad_value"),
    ("SELECT * FROM issued_status;", None, "not_a_row"),
    ("",),
    ("    -- insert into members values",),
    (
        "insert into public.Books ( rental_price , ISBN ) values (7.50, 'i1'),",
        "books",
        "loaded",
    ),
    ("  ( null , 'it''s (2), NULL' ) ,", "books", "loaded"),
    ("(-1, 'NULL'),", "books", "loaded"),
    ("(1, 'i1'),", "books", "duplicate_key"),
    ("(1, NULL),", "books", "null_key"),
    (f"(1, '{'i' * 31}'),", "books", "too_long"),
    ("(1, 'i4', 'extra'),", "books", "malformed"),
    ("(1, 'i4'), (1, 'i5'),", "books", "malformed"),
    ("(1, 'i4", "books", "malformed"),
    (";",),
    (
        "INSERT INTO members VALUES ('C1', 'Ona', '', '2021-05-15');",
        "members",
        "loaded",
    ),
    (
        "INSERT INTO members (member_id, shoe_size) VALUES ('C2', 9);",
        "members",
        "bad_columns",
    ),
    (
        "INSERT INTO members (member_id, member_id) VALUES ('C2', 9);",
        "members",
        "bad_columns",
    ),
    ("INSERT INTO members (", None, "not_a_row"),
    ("  member_name, member_id, member_address, reg_date) VALUES", None, "not_a_row"),
    ("('Tiv', 'C3', NULL, NULL);", None, "unknown_table"),
    ("INSERT INTO shelves VALUES (1);", None, "unknown_table"),
    ("INSERT INTO branch (branch_id) VALUES -- it's a note",),
    ("('B1; --'), -- a note; it ends nothing", "branch", "loaded"),
    ("/* it's ('B8'), */",),
    ("('B2 /*'), /* a longer note", "branch", "loaded"),
    ("('B9'),", None, "in_comment"),
    ("/* within it, another */ /* and a third", None, "in_comment"),
    ("*/", None, "in_comment"),
    ("INSERT INTO branch (branch_id) VALUES ('B9');", None, "in_comment"),
    ("-----*/", None, "in_comment"),
    ("('B3');", "branch", "loaded"),
    ("('B9');", None, "unknown_table"),
    ("INSERT INTO branch (branch_id) VALUES ('B4')", "branch", "loaded"),
    ("DELETE FROM employees WHERE emp_id IN", None, "not_a_row"),
    ("('E7');", None, "unknown_table"),
]


def literal(value: object) -> str:
    if value is None:
        return "NULL"
    return (
        repr(value)
        if isinstance(value, float)
        else "'" + str(value).replace("'", "''") + "'"
    )


def test_import_reports_expected_line_outcomes_after_restart(spark, tmp_path, large):
    delivery_dir = tmp_path / "delivery"
    lake_dir = tmp_path / "lake"
    delivery_dir.mkdir()
    (delivery_dir / "books_and_more.sql").write_text(
        "\n".join(line for line, *_ in SCRIPT_CASES)
    )
    (delivery_dir / "other.sql").write_text("(2, 'in a file of its own');")
    job_kwargs = {"target": lake_dir, "delivery": delivery_dir}
    with stopped_at("members"):
        loading.import_insert_scripts(spark, Tables.empty(spark), **job_kwargs)
    outcomes_df = loading.import_insert_scripts(
        spark, Tables.empty(spark), **job_kwargs
    )
    expected = [tuple(result) for _, *result in SCRIPT_CASES if result] + [
        (None, "unknown_table")
    ]
    assert collect_rows(outcomes_df.orderBy("line_id").drop("line_id")) == expected

    db = Tables(spark, lake_dir)
    expected_prices = [("i1", 7.5), ("it's (2), NULL", None), ("NULL", -1.0)]
    assert_same_rows(db[BOOKS].select("isbn", "rental_price"), expected_prices)
    assert_same_rows(db[LOANS], [("IS1", None, None, date(2024, 3, 10), "i1", None)])
    assert_same_rows(db[MEMBERS], [("C1", "Ona", "", date(2021, 5, 15))])
    assert {row[0] for row in collect_rows(db[BRANCH])} == {
        "B1; --",
        "B2 /*",
        "B3",
        "B4",
    }
    quarantined_df = latest_run(spark, lake_dir).read("quarantine/scripts")
    assert quarantined_df.count() == sum(table is None for table, _ in expected)


def test_tables_round_trip_through_single_script(spark, sample, tmp_path):
    delivery_dir, baseline_dir, lake_dir = (
        tmp_path / name for name in ("delivery", "sound", "lake")
    )
    loading.create_and_load_tables(spark, sample, target=baseline_dir)
    rows_by_spec = {
        spec: collect_rows(Tables(spark, baseline_dir)[spec])
        for spec in reversed(IMPORT_EXPORT_TABLES)
    }
    statements = [
        f"INSERT INTO {spec.name} VALUES\n"
        + ",\n".join(f"({', '.join(map(literal, row))})" for row in rows)
        for spec, rows in rows_by_spec.items()
    ]
    delivery_dir.mkdir()
    (delivery_dir / "seed.sql").write_text(";\n".join(statements), encoding="utf-8")
    loading.import_insert_scripts(
        spark, Tables.empty(spark), target=lake_dir, delivery=delivery_dir
    )
    for spec, rows in rows_by_spec.items():
        assert_same_rows(Tables(spark, lake_dir)[spec], rows)


def test_member_script_import_matches_initial_load(spark, sample, tmp_path):
    db = Tables.empty(spark).replace(
        {IMPORT_LINES: Tables(spark, sample)[IMPORT_LINES]}
    )
    outcomes_df = loading.import_insert_scripts(spark, db, target=tmp_path)
    line_ids_sql = "SELECT line_id FROM import_lines WHERE file_kind = 'member_values' AND line_no > 1"
    assert_same_rows(
        outcomes_df.select("line_id"),
        query_duckdb_rows(sample, f"{line_ids_sql} AND line <> ''"),
    )
    initial_load_rows = collect_rows(
        loading.load_member_values(spark, sample).drop("line_id")
    )
    assert_same_rows(Tables(spark, tmp_path)[MEMBERS], initial_load_rows)
