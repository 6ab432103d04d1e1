"""Small test cases with hand-computed results, independent of the jobs' reference SQL."""

from datetime import date, datetime, timedelta

from lendlake.plans import audits, circulation, insights
from lendlake.policy import BUSINESS_DATE
from tests.support import assert_same_rows

STAFF_TABLES = {"branch": [("B1",)], "employees": [("E1", None, None, None, "B1")]}


def date_days_ago(days: int | None) -> date | None:
    return None if days is None else BUSINESS_DATE - timedelta(days=days)


def make_loan(
    loan_id: str, days_ago: int | None, member_id: str | None = "C1", isbn: str = "a"
) -> tuple:
    return loan_id, member_id, None, date_days_ago(days_ago), isbn, "E1"


def make_returns(*returns: tuple[str, int | None]) -> list[tuple]:
    return [
        (f"R{i}", loan_id, None, date_days_ago(days))
        for i, (loan_id, days) in enumerate(returns)
    ]


def test_audit_fines(spark, tables):
    # Each loan is 100 days old, so it became overdue 39 days ago, when it was 31 days past due.
    fine_cases = [
        ("right", 39, 31),
        ("right", 0, 70),
        ("early", 40, 30),
        ("back", 10, 60),
    ]
    fine_cases += [("altered", 0, 5), ("unknown", 0, 70)]
    source_dir = tables(
        issued_status=[
            make_loan(loan_id, 100) for loan_id in ("right", "early", "back", "altered")
        ],
        return_status=make_returns(("back", 11), ("altered", 0)),
        fines=[
            (i, loan_id, date_days_ago(days), amount)
            for i, (loan_id, days, amount) in enumerate(fine_cases)
        ],
    )
    assert_same_rows(
        audits.audit_fines(spark, source_dir).drop("issued_id"),
        enumerate(
            ["repeat", "not_overdue", "after_return", "other_amount", "no_loan"],
            start=1,
        ),
    )


def test_hold_queues(spark, tables):
    requests = [
        "C2 in",
        "C3 in",
        "C1 in",
        "C3 in",
        "C2 in",
        "C1 out",
        "C9 out",
        "C1 unknown",
    ]
    source_dir = tables(
        members=[("C1",), ("C2",), ("C3",)],
        books=[("in", None, None, None, "yes"), ("out", None, None, None, "no")],
        issue_requests=[
            (i, f"N{i}", *request.split(), None, datetime(2024, 5, 20))
            for i, request in enumerate(requests)
        ],
    )
    assert_same_rows(
        circulation.hold_queues(spark, source_dir),
        [("in", 1, "C3", 1), ("in", 2, "C1", 2), ("out", 1, "C1", 5)],
    )


def test_overdue_aging(spark, tables):
    loans = [make_loan(f"L{days}", days) for days in (None, 30, 31, 60, 61, 395, 396)]
    source_dir = tables(
        **STAFF_TABLES,
        books=[("a", None, None, 1.5)],
        issued_status=[
            *loans,
            make_loan("closed", 99),
            make_loan("bare", 99, None, "unknown"),
        ],
        return_status=make_returns(("closed", None)),
    )
    assert_same_rows(
        insights.overdue_aging(spark, source_dir),
        [
            ("B1", "undated", 1, 1, 1.5),
            ("B1", "not_due", 1, 1, 1.5),
            ("B1", "grace", 2, 1, 3.0),
            ("B1", "overdue", 3, 1, 3.0),
            ("B1", "over_a_year", 1, 1, 1.5),
        ],
    )


def test_unbilled_late_days(spark, tables):
    loan_ids = ("open", "billed", "late", "in grace", "future", "undated")
    source_dir = tables(
        issued_status=[make_loan(loan_id, 100) for loan_id in loan_ids],
        return_status=make_returns(
            ("late", 39),
            ("late", 1),
            ("in grace", 40),
            ("future", -5),
            ("undated", None),
        ),
        fines=[
            (1, "open", date_days_ago(9), 31),
            (2, "open", date_days_ago(8), "0.50"),
            (3, "billed", date_days_ago(0), 70),
        ],
    )
    assert_same_rows(
        insights.unbilled_late_days(spark, source_dir),
        [
            ("open", False, 70, 31.5, 38.5),
            ("late", True, 31, 0, 31),
            ("future", True, 70, 0, 70),
        ],
    )


def test_return_curve(spark, tables):
    source_dir = tables(
        books=[("a", None, "History")],
        issued_status=[
            *(make_loan(loan_id, 20) for loan_id in "ABCD"),
            make_loan("young", 5),
            make_loan("odd", 20),
        ],
        return_status=make_returns(
            ("A", 18), ("B", 10), ("C", 10), ("D", -1), ("odd", 21)
        ),
    )
    assert_same_rows(
        insights.return_curve(spark, source_dir),
        [("History", 2, 5, 1, 4 / 5), ("History", 10, 3, 2, 4 / 5 * 1 / 3)],
    )


def test_daily_open_loans(spark, tables):
    source_dir = tables(
        **STAFF_TABLES,
        issued_status=[
            make_loan("ancient", 9_000),
            make_loan("turning", 63),
            make_loan("brief", 2),
        ],
        return_status=make_returns(("brief", 2), ("ancient", 1)),
    )
    assert_same_rows(
        insights.daily_open_loans(spark, source_dir).filter(
            f"business_date >= '{date_days_ago(3)}'"
        ),
        [
            ("B1", date_days_ago(3), 0, 0, 2, 1),
            ("B1", date_days_ago(2), 1, 1, 2, 2),
            ("B1", date_days_ago(1), 0, 1, 1, 1),
        ],
    )
