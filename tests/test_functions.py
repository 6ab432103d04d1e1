"""Edge-case tests for column expressions."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType

from lendlake.functions.dates import calendar_months_between, hour_start, time_bucket
from lendlake.functions.money import format_amount
from lendlake.functions.records import CSV, SQL_TUPLE, try_parse_value
from lendlake.functions.text import (
    trim_excess_padding,
    exceeds_length,
    folded,
    format_notice,
)
from lendlake.schema import DATE, DOUBLE, FINE_AMOUNT


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression maps each input string to its expected value."""

    def assert_expression_results(expression, cases: dict) -> None:
        input_df = spark.range(1).select(F.explode(F.lit(list(cases))).alias("text"))
        assert (
            dict(input_df.select("text", expression(F.col("text"))).collect()) == cases
        )

    return assert_expression_results


def test_csv_parsing_is_strict(check):
    check(
        lambda line: F.transform(CSV.tokens(line), lambda token: CSV.unquote(token)),
        {
            '"a,b","say ""hi""","c\\"': ["a,b", 'say "hi"', "c\\"],
            'NULL,"NULL",""," NULL"': [None, None, "", " NULL"],
            '"' + '""' * 50_000 + '"': ['"' * 50_000],
            **dict.fromkeys(
                ["", "a", '"a', '"a",', '"a", "b"', '"a"b"', "null", '"a"\n']
            ),
        },
    )


def test_sql_tuple_parsing_keeps_quoted_null_as_string(check):
    check(
        lambda line: F.transform(
            SQL_TUPLE.tokens(line), lambda token: SQL_TUPLE.unquote(token)
        ),
        {
            "('it''s',  NULL,'NULL', ''),": ["it's", None, "NULL", ""],
            "('a),(b');  ": ["a),(b"],
            **dict.fromkeys(["('a')", "( 'a'),", "('a' ,'b'),", "(1),", "(),"]),
        },
    )


def test_date_parsing_requires_valid_iso_dates(check):
    valid = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date.min}
    invalid = ["2023-02-29", "0000-01-01", "2024-2-09", "2024", "2024-01-01 ", "", None]
    check(lambda text: try_parse_value(text, DATE), {**valid, **dict.fromkeys(invalid)})


def test_number_parsing_requires_plain_decimal_notation(check):
    invalid = ["1e3", "+1", ".5", "5.", " 5", "NaN", "1d", ""]
    check(
        lambda text: try_parse_value(text, DOUBLE),
        {"-007.50": -7.5, **dict.fromkeys(invalid)},
    )


def test_amount_parsing_rounds_half_away_from_zero_and_rejects_overflow(check):
    check(
        lambda text: try_parse_value(text, FINE_AMOUNT),
        {"-0.005": Decimal("-0.01"), "9999.994": Decimal("9999.99"), "9999.995": None},
    )


def test_boolean_parsing_accepts_only_lowercase_true_and_false(check):
    cases = {"true": True, "false": False, "TRUE": None, "t": None, "1": None}
    check(lambda text: try_parse_value(text, BooleanType()), cases)


def test_length_limits_count_code_points_and_ignore_only_trailing_spaces(check):
    cases = {"abc  ": False, "📚📚📚": False, "abé": True, "abc\t": True, None: None}
    check(lambda text: exceeds_length(text, 3), cases)
    check(
        lambda text: trim_excess_padding(text, 3),
        {"a    ": "a  ", "a ": "a ", "abcd ": "abcd "},
    )


def test_folded_normalizes_case_and_spaces_but_preserves_accents(check):
    check(
        folded, {"  ÉLAN   Vital ": "élan vital", "a\tb": "a\tb", "   ": "", None: None}
    )


def test_format_notice_substitutes_values_verbatim(check):
    cases = {"100% %s": "[100% %s]", None: "[<NULL>]"}
    check(lambda text: format_notice("[%]", text), cases)


def test_format_amount_uses_two_decimals_and_no_exponent(check):
    check(
        lambda text: format_amount(text.cast("double")),
        {"0.125": "0.13", "-2.675": "-2.68", "-0.001": "0.00", "1e7": "10000000.00"}
        | {"1e40": f"1{'0' * 40}.00", "NaN": None, "-Infinity": None},
    )


def test_calendar_months_between_counts_month_boundaries(check):
    cases = {"2023-12-01": 0, "2024-01-01": 1, "2023-11-30": -1}
    check(
        lambda day: calendar_months_between(
            day.cast("date"), F.lit(date(2023, 12, 31))
        ),
        cases,
    )


def test_local_timestamps_ignore_daylight_saving_time(check):
    def count_buckets_since_midnight(text):
        midnight = F.lit("2024-03-10").cast("timestamp_ntz")
        timestamp = text.cast("timestamp_ntz")
        return time_bucket(timestamp, timedelta(hours=1)) - time_bucket(
            midnight, timedelta(hours=1)
        )

    check(count_buckets_since_midnight, {"2024-03-10 02:30": 2, "2024-03-10 04:00": 4})
    dst_gap_cases = {"2024-03-10 02:59:59.999999": datetime(2024, 3, 10, 2)}
    check(lambda text: hour_start(text.cast("timestamp_ntz")), dst_gap_cases)
