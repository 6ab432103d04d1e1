"""Tests for the on-disk output of the loading jobs. All invalid input lines are synthetic."""

from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lendlake import Refusal, Tables, latest_run
from lendlake.plans import audits, insights, loading, reports
from lendlake.schema import (
    BOOKS,
    IMPORT_EXPORT_TABLES,
    FINES,
    LOANS,
    MEMBERS,
    RETURNS,
    STORED_TABLES,
)
from lendlake.sources.csv_files import read_csv
from lendlake.sources.deliveries import RETURN_SLIPS, TABLE_FILE_KINDS, read_delivery
from lendlake.sources.tables import SchemaMismatchError, StaleTableError
from lendlake.statements import issue_book
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    make_import_lines,
    get_executed_plan,
    collect_rows,
    settings,
    query_duckdb_rows,
    stopped_at,
)

EDGE_CASE_BOOKS = [
    ("007", 'A "b", c', "back\\", 7.0, "", " padded ", None),
    ("#8", "📚 it's 100%", None, None, "yes", '"', ","),
]


def test_restarted_initial_load_has_valid_schemas_and_foreign_keys(
    spark, awkward, tmp_path
):
    with stopped_at("return_status"):
        loading.create_and_load_tables(
            spark, awkward, target=tmp_path, database="fresh"
        )
    counts_df = loading.create_and_load_tables(
        spark, awkward, target=tmp_path, database="fresh"
    )
    assert_matches_reference_sql(counts_df, loading.create_and_load_tables, awkward)
    assert audits.check_foreign_keys(
        spark, Tables(spark).with_catalog("fresh")
    ).isEmpty()
    for spec in STORED_TABLES:
        Tables(spark, tmp_path).verify_schema(spec)


def test_explore_tables_rejects_schema_mismatch(spark, empty, tmp_path):
    books_df = Tables(spark, empty)[BOOKS].withColumn("rental_price", F.lit("text"))
    books_df.write.parquet(str(tmp_path / "books.parquet"))
    with pytest.raises(SchemaMismatchError, match="books"):
        loading.explore_tables(spark, Tables(spark, tmp_path, empty))


def test_restarted_import_loads_or_quarantines_each_line_exactly_once(
    spark, awkward, tmp_path
):
    with stopped_at("quarantine/issued_status"):
        loading.import_csv_files(spark, awkward, target=tmp_path)
    outcomes = loading.import_csv_files(spark, awkward, target=tmp_path).toArrow()
    assert_matches_reference_sql(outcomes, loading.import_csv_files, awkward)
    before = Tables(spark, awkward)
    after = Tables(spark, tmp_path, awkward)
    for spec in IMPORT_EXPORT_TABLES:
        lines = [
            (line_id, outcome)
            for line_id, table, outcome in collect_rows(outcomes)
            if table == spec.name
        ]
        rejected = [line for line in lines if line[1] != "loaded"]
        quarantine_df = latest_run(spark, tmp_path).read(f"quarantine/{spec.name}")
        assert_same_rows(quarantine_df.select("line_id", "reason"), rejected)
        old_rows, new_rows = collect_rows(before[spec]), collect_rows(after[spec])
        assert (
            len(new_rows)
            == len({row[0] for row in new_rows})
            == len(old_rows) + len(lines) - len(rejected)
        )
        assert set(map(repr, old_rows)) <= set(map(repr, new_rows))
    assert_matches_reference_sql(
        audits.check_foreign_keys(spark, after), audits.check_foreign_keys, awkward
    )


def test_reading_import_outcomes_does_not_recompute_validation(spark, awkward):
    assert "Join" not in get_executed_plan(loading.import_csv_files(spark, awkward))


def test_unparseable_lines_are_quarantined_with_file_and_line_number(
    spark, tables, tmp_path
):
    lines = make_import_lines(
        "books", '"cut off', '"1",NULL,NULL,"free",NULL,NULL,NULL'
    )
    assert loading.read_books_csv(
        spark, tables(import_lines=lines), target=tmp_path
    ).isEmpty()
    assert_same_rows(
        latest_run(spark, tmp_path)
        .read("quarantine")
        .select("file_name", "line_no", "reason"),
        [("books.csv", 2, "malformed"), ("books.csv", 3, "bad_value")],
    )


@pytest.mark.parametrize(
    ("job", "spec", "kind"),
    [
        (loading.insert_return_slips, RETURNS, "return_slips"),
        (loading.insert_fine_slips, FINES, "fine_slips"),
        (loading.load_member_values, MEMBERS, "member_values"),
    ],
)
def test_each_line_is_inserted_or_quarantined(
    spark, awkward, tmp_path, job, spec, kind
):
    with stopped_at(spec.name):
        job(spark, awkward, target=tmp_path)
    inserted_rows = collect_rows(
        job(spark, awkward, target=tmp_path).select(spec.columns)
    )
    existing_rows = (
        [] if spec is MEMBERS else query_duckdb_rows(awkward, f"FROM {spec.name}")
    )
    lines = query_duckdb_rows(
        awkward, f"FROM import_lines WHERE file_kind = '{kind}' AND line_no > 1"
    )
    run = latest_run(spark, tmp_path)
    assert_same_rows(run.read(spec.name), existing_rows + inserted_rows)
    assert run.read("quarantine").count() == len(lines) - len(inserted_rows)


def test_insert_return_slips_is_idempotent(spark, awkward, tmp_path):
    loading.insert_return_slips(spark, awkward, target=tmp_path)
    assert loading.insert_return_slips(
        spark, Tables(spark, tmp_path, awkward)
    ).isEmpty()


def test_exported_files_have_headers_and_match_returned_records(
    spark, sample, tmp_path
):
    db = Tables(spark, sample)
    db = db.replace({BOOKS: db[BOOKS].repartition(5)})
    records_df = loading.export_csv_files(spark, db, target=tmp_path).filter(
        "table_name = 'books'"
    )
    folder = Path(latest_run(spark, tmp_path).path("books", "csv"))
    files = [
        path.read_text(encoding="utf-8").splitlines() for path in folder.glob("part-*")
    ]
    assert len(files) >= 5
    assert {lines[0] for lines in files} == {'"' + '","'.join(BOOKS.columns) + '"'}
    assert_same_rows(
        [(line,) for lines in files for line in lines[1:]], records_df.select("line")
    )


def test_export_replaces_previous_export_and_round_trips(spark, tables, tmp_path):
    export = tmp_path / "export"
    lake = tmp_path / "lake"
    for books in ([("outdated",)], EDGE_CASE_BOOKS):
        loading.export_csv_files(spark, tables(books=books), target=export)
    run = latest_run(spark, export)
    assert_same_rows(read_csv(spark, run.path("books", "csv"), BOOKS), EDGE_CASE_BOOKS)
    loading.import_csv_files(
        spark, Tables.empty(spark), target=lake, delivery=run.folder
    )
    assert_same_rows(Tables(spark, lake)[BOOKS], EDGE_CASE_BOOKS)
    assert Tables(spark, lake)[MEMBERS].isEmpty()


def test_read_csv_fails_fast_on_malformed_record(spark, tmp_path):
    path = tmp_path / "members.csv"
    path.write_text(",".join(MEMBERS.columns) + '\n"C1",NULL,NULL,"someday"\n')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        read_csv(spark, path, MEMBERS).collect()


def test_read_delivery_preserves_line_numbers_across_file_splits(spark, tmp_path):
    kinds = {
        "Books_2.csv": TABLE_FILE_KINDS[BOOKS],
        "members/a": TABLE_FILE_KINDS[MEMBERS],
        "return_slips.csv": RETURN_SLIPS,
    }
    (tmp_path / "members").mkdir()
    expected = []
    for name, kind in kinds.items():
        header = ", ".join(field.name.upper() for field in kind.fields)
        lines = [header, *(f"{name} {line_no}" for line_no in range(2, 301))]
        (tmp_path / name).write_text("\r\n".join(lines))
        expected += [
            (kind.name, line_no, line) for line_no, line in enumerate(lines, start=1)
        ]
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 1_000}):
        lines = read_delivery(spark, str(tmp_path), *kinds.values()).orderBy("line_id")
    assert collect_rows(lines.select("file_kind", "line_no", "line")) == expected


def test_import_rejects_delivery_and_lists_invalid_files(spark, tmp_path):
    headers = {
        "books.csv": ",".join(BOOKS.columns),
        "2024_branch.csv": "branch_id,manager_id,branch_address,contact_no",
        "members.csv": "member_id,member_address,member_name,reg_date",
        "members_2.csv": '"C1","A row where the header should be",NULL,NULL',
        "return_slips.csv": "return_id,issued_id,return_date",
    }
    delivery = tmp_path / "delivery"
    lake = tmp_path / "lake"
    delivery.mkdir()
    for name, header in headers.items():
        (delivery / name).write_text(header)
    with pytest.raises(Refusal) as exc_info:
        loading.import_csv_files(
            spark, Tables.empty(spark), target=lake, delivery=delivery
        )
    assert [error.rpartition("/")[2] for error in str(exc_info.value).split("; ")] == [
        "2024_branch.csv is of no such kind",
        "members.csv has a wrong header",
        "members_2.csv has a wrong header",
        "return_slips.csv is of no such kind.",
    ]
    assert not lake.exists()


def test_initial_member_load_rejects_target_with_existing_members(spark, tables):
    lines = make_import_lines("member_values", "('N1', NULL, NULL, NULL);")
    lake = tables(members=[("C1",)], import_lines=lines)
    with pytest.raises(Refusal, match="holds members already"):
        loading.load_member_values(spark, lake, target=lake)
    assert loading.load_member_values(spark, lake, target=tables()).count() == 1


def test_bucketed_tables_join_loans_and_returns_without_shuffle(
    spark, awkward, tmp_path, large
):
    job_kwargs = {"target": tmp_path, "database": "bucketed", "buckets": 4}
    with stopped_at("fines_per_loan"):
        loading.bucket_loan_tables(spark, awkward, **job_kwargs)
    sizes_df = loading.bucket_loan_tables(spark, awkward, **job_kwargs)
    table_suffixes = {
        "issued_status": "",
        "return_status": "_per_loan",
        "fines": "_per_loan",
    }
    assert_same_rows(
        sizes_df.filter("largest_bucket < row_count / 2").drop("largest_bucket"),
        [
            (
                name + suffix,
                len(
                    query_duckdb_rows(awkward, f"SELECT DISTINCT issued_id FROM {name}")
                ),
            )
            for name, suffix in table_suffixes.items()
        ],
    )
    db = Tables(spark, awkward).with_catalog("bucketed")
    for job in (
        reports.branch_performance,
        reports.overdue_loans,
        insights.member_statements,
    ):
        report_df = job(spark, db)
        assert "Exchange hashpartitioning(issued_id" not in get_executed_plan(report_df)
        assert_matches_reference_sql(report_df, job, awkward)


@pytest.mark.parametrize("beside_the_tables", [True, False])
def test_stale_bucketed_tables_are_rejected(spark, tables, tmp_path, beside_the_tables):
    books = [("a", None, None, None, "yes")]
    lake = tables(members=[("C1",)], books=books, issued_status=[("I1",)])
    database = f"buckets_{beside_the_tables}"
    job_kwargs = {
        "target": lake if beside_the_tables else tmp_path,
        "database": database,
        "buckets": 2,
    }
    loading.bucket_loan_tables(spark, lake, **job_kwargs)
    db = Tables(spark, lake).with_catalog(database)
    issue_book(
        spark, db, target=lake, issued_id="N1", member_id="C1", isbn="a", emp_id=None
    )
    assert_same_rows(Tables(spark, lake)[LOANS].select("issued_id"), [("I1",), ("N1",)])
    with pytest.raises(StaleTableError, match="issued_status has changed"):
        Tables(spark, lake).with_catalog(database)
    with pytest.raises(Refusal, match="no database"):
        Tables(spark, lake).with_catalog("mistyped")
