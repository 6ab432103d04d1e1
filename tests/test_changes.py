"""Tests for insert, update and delete statements and the constraints they enforce."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lendlake import Tables
from lendlake.operators.changes import (
    ConstraintViolation,
    delete_where,
    insert_rows,
    update_rows,
    update_where,
)
from lendlake.schema import BOOKS, FINES, LOANS, MEMBERS, RETURNS
from lendlake.sources.tables import load_values
from tests.support import assert_same_rows


@pytest.fixture
def db(spark, tables):
    folder = tables(
        members=[("C1", "Ona", "1 Mill Row"), ("C2", "Tiv", None)],
        books=[("i1", "Plain", "History", 5.5, "yes")],
        issued_status=[("IS1", "C1"), ("IS2", "C1", "fined"), ("IS3", None)],
        return_status=[("RS1", "IS1")],
        fines=[(7, "IS2", "2024-01-01", "31.00", True)],
    )
    return Tables(spark, folder)


def test_insert_adds_typed_rows_and_trims_excess_padding(spark, db):
    book_df = load_values(
        spark, BOOKS, [("i2", "New", None, "6.00", "no   ", None, None)]
    )
    assert_same_rows(
        insert_rows(db, BOOKS, book_df)[BOOKS].select("isbn", "rental_price", "status"),
        [("i1", 5.5, "yes"), ("i2", 6.0, "no ")],
    )
    assert db[BOOKS].count() == 1


def test_insert_sets_omitted_columns_to_null(spark, db):
    return_df = load_values(
        spark, RETURNS, [("IS2", "RS2")], ["issued_id", "return_id"]
    )
    inserted_df = insert_rows(db, RETURNS, return_df)[RETURNS].filter(
        "return_id = 'RS2'"
    )
    assert_same_rows(inserted_df, [("RS2", "IS2", None, None, None)])


def test_serial_keys_and_defaults_apply_only_to_omitted_columns(spark, db):
    today = date(2024, 3, 3)
    columns = ["issued_id", "fine_amount", "is_paid"]
    fine_df = load_values(spark, FINES, [("IS1", "1.005", None)], columns)
    db = insert_rows(
        insert_rows(db, FINES, fine_df, today), FINES, fine_df.drop("is_paid"), today
    )
    assert_same_rows(
        db[FINES].filter("issued_id = 'IS1'"),
        [
            (8, "IS1", today, Decimal("1.01"), None),
            (9, "IS1", today, Decimal("1.01"), False),
        ],
    )


@pytest.mark.parametrize(
    ("bad_row", "reason"),
    [
        (("IS1", "C1"), "duplicate_key"),
        (("IS8", "C2"), "duplicate_key"),
        ((None, "C1"), "null_key"),
        (("I" * 16, "C1"), "too_long"),
        (("IS9", "c1"), "orphan"),
    ],
)
def test_one_invalid_row_fails_entire_insert(spark, db, bad_row, reason):
    loans_df = load_values(
        spark, LOANS, [("IS8", None), bad_row], ["issued_id", "issued_member_id"]
    )
    with pytest.raises(ConstraintViolation, match=reason):
        insert_rows(db, LOANS, loans_df)


def test_insert_rejects_omitted_not_null_column(spark, db):
    with pytest.raises(ConstraintViolation, match="not_null"):
        insert_rows(db, FINES, load_values(spark, FINES, [("IS1",)], ["issued_id"]))


def test_update_reads_original_values_and_skips_null_conditions(db):
    assignments = {
        "member_name": F.col("member_address"),
        "member_address": F.col("member_name"),
    }
    assert_same_rows(
        update_where(db[MEMBERS], F.col("member_address") != "", assignments),
        [("C1", "1 Mill Row", "Ona", None), ("C2", "Tiv", None, None)],
    )


def test_update_rows_trims_excess_padding(db):
    updated_db = update_rows(
        db, MEMBERS, F.col("member_id") == "C2", {"member_address": "x".ljust(70)}
    )
    assert_same_rows(
        updated_db[MEMBERS].select("member_address"),
        [("1 Mill Row",), ("x".ljust(60),)],
    )


@pytest.mark.parametrize(
    ("values", "reason"),
    [
        ({"issued_member_id": "C9"}, "orphan"),
        ({"issued_book_name": "x" * 61}, "too_long"),
        ({"issued_id": "IS4"}, "key"),
    ],
)
def test_update_rows_enforces_constraints(db, values, reason):
    with pytest.raises(ConstraintViolation, match=reason):
        update_rows(db, LOANS, F.col("issued_id") == "IS3", values)


def test_loan_delete_cascades_to_fines_and_skips_null_conditions(db):
    updated_db = delete_where(db, LOANS, F.col("issued_book_name") == "fined")
    assert_same_rows(updated_db[LOANS].select("issued_id"), [("IS1",), ("IS3",)])
    assert updated_db[FINES].count() == 0


@pytest.mark.parametrize("spec", [LOANS, MEMBERS], ids=lambda spec: spec.name)
def test_referenced_row_fails_entire_delete(db, spec):
    with pytest.raises(ConstraintViolation, match="still_in_use"):
        delete_where(db, spec, F.lit(True))


def test_publish_persists_changes(spark, db, tmp_path):
    delete_where(db, LOANS, F.col("issued_id") != "IS1").publish(tmp_path)
    published_db = Tables(spark, tmp_path)
    assert_same_rows(published_db[LOANS].select("issued_id"), [("IS1",)])
    assert published_db[FINES].isEmpty()
    assert MEMBERS not in published_db
