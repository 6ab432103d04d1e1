"""Tests that multi-step jobs recover from losing all shuffle output and cached blocks."""

import pytest

from lendlake.jobs import JOBS, get_reference_sql
from tests.support import (
    assert_matches_reference_sql,
    simulate_executor_loss,
    losing_executors,
    collect_rows,
)


@pytest.mark.parametrize(
    "name",
    [
        "numbered_loan_register",
        "linked_member_accounts",
        "daily_close",
        "book_influence",
    ],
)
def test_result_is_complete_after_executor_loss(spark, awkward, name):
    with losing_executors(spark):
        result_df = JOBS[name](spark, awkward)
    simulate_executor_loss(spark)
    if get_reference_sql(JOBS[name]):
        assert_matches_reference_sql(result_df, JOBS[name], awkward)
    else:
        assert sum(score for _, score in collect_rows(result_df)) == pytest.approx(1)
