"""Tests for column parsing and conversion. All inputs, including malformed ones, are synthetic."""

import hashlib
import itertools
import re
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgermart.functions import dates, measures, numbers, text
from ledgermart.functions.keys import NULL_KEY_PART, surrogate_key
from ledgermart.sources.tables import create_small_table
from tests.support import new_session

NUMBER_PATTERN = re.compile(r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", re.ASCII)
INTEGER_PATTERN = re.compile(r"\s*[+-]?\d+\s*", re.ASCII)

_PADDING = ["", " ", "\t", "\n", "\x01", "\x1c", "\x7f", " "]
_NUMERIC_BODIES = [
    *[
        "0",
        "7",
        "007",
        "12.0",
        "12.",
        ".5",
        "1.005",
        "6.5",
        "7.5",
        "0.004",
        "1 2",
        "1,5",
        "1_0",
    ],
    *[
        "1e2",
        "1E+2",
        "125e-2",
        "1e",
        "1e400",
        "1e-400",
        "0e999999",
        "1e-999999",
        "1e99999999999",
    ],
    *[
        "12d",
        "12f",
        "12L",
        "0x1p3",
        "NaN",
        "Infinity",
        "inf",
        "?",
        ".",
        "",
        "１２",
        "1２3",
        "-1",
    ],
    *[
        "2147483647",
        "2147483648",
        "9999999999.994",
        "9999999999.995",
        "0" * 45 + "1",
        "1" * 45,
    ],
    *[
        "9223372036854775807",
        "9223372036854775808",
        "9223372036854774784",
        "0." + "3" * 45,
    ],
]
NUMERIC_STRING_CASES = [
    prefix + sign + body + suffix
    for prefix, sign, body, suffix in itertools.product(
        _PADDING, ["", "+", "-"], _NUMERIC_BODIES, _PADDING
    )
]


def evaluate_column_function(spark, function, values, data_type="string"):
    df = create_small_table(spark, zip(values), f"value {data_type}")
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def parse_integer(value, bits):
    is_valid = INTEGER_PATTERN.fullmatch(value) and -(2 ** (bits - 1)) <= int(
        value
    ) < 2 ** (bits - 1)
    return int(value) if is_valid else None


def money(value):
    if not NUMBER_PATTERN.fullmatch(value) or abs(float(value)) > 1e11:
        return None
    rounded = Decimal(value if float(value) else 0).quantize(
        Decimal("0.01"), ROUND_HALF_UP
    )
    return rounded if abs(rounded) < 10**10 else None


def account_number(value):
    is_valid = (
        NUMBER_PATTERN.fullmatch(value)
        and float(value) != 0
        and -(2**63) <= float(value) < 2**63
    )
    return str(round(float(value))) if is_valid else None


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("reader", "model"),
    [
        (numbers.read_integer, lambda value: parse_integer(value, 32)),
        (numbers.read_id, lambda value: parse_integer(value, 64)),
        (numbers.read_money, money),
        (numbers.normalize_numeric_id, account_number),
    ],
)
def test_numeric_parsers_match_python_reference(spark, reader, model, ansi):
    session = new_session(spark, {"spark.sql.ansi.enabled": ansi})
    *results, null_result = evaluate_column_function(
        session, reader, [*NUMERIC_STRING_CASES, None]
    )
    assert [
        (v, actual)
        for v, actual in zip(NUMERIC_STRING_CASES, results)
        if actual != model(v)
    ] == []
    assert null_result is None


def test_yymmdd_parses_valid_dates_and_returns_null_otherwise(spark):
    date_col = dates.yymmdd_to_date(F.format_string("%06d", "id"))
    actual = (
        spark.range(-200, 1_001_300)
        .select("id", date_col.alias("day"))
        .dropna()
        .collect()
    )
    days = map(
        date.fromordinal,
        range(date(1900, 1, 1).toordinal(), date(2000, 1, 1).toordinal()),
    )
    assert dict(actual) == {int(day.strftime("%y%m%d")): day for day in days}


def test_yymmdd_follows_integer_parsing_rules(spark):
    values = [
        " 930101\t",
        "+0930101",
        "101",
        "930101.0",
        "\x01930101",
        "93-01-01",
        "",
        None,
    ]
    jan_1_1993 = date(1993, 1, 1)
    expected = [jan_1_1993, jan_1_1993, date(1900, 1, 1), None, None, None, None, None]
    assert evaluate_column_function(spark, dates.yymmdd_to_date, values) == expected
    leap_day = evaluate_column_function(
        spark, lambda value: dates.yymmdd_to_date(value, 2000), ["000229"]
    )
    assert leap_day == [date(2000, 2, 29)]


def test_trimming_removes_space_separators_only(spark):
    values = [" a B ", " 　ž ", "\tx\n", "  ", "", None]
    assert evaluate_column_function(spark, text.trim_text, values) == [
        "a B",
        "ž",
        "\tx\n",
        "",
        "",
        None,
    ]
    assert evaluate_column_function(spark, text.blank_to_null, values) == [
        "a B",
        "ž",
        "\tx\n",
        None,
        None,
        None,
    ]
    assert evaluate_column_function(spark, text.clean_code, values) == [
        "a B",
        "ž",
        "\tx\n",
        "N/A",
        "N/A",
        "N/A",
    ]


def test_sql_literal_round_trips_special_characters(spark):
    value = 'it\'s \\ "quoted"\n${path}'
    assert spark.range(1).selectExpr(text.sql_literal(value)).first()[0] == value


def test_surrogate_key_hashes_typed_columns_in_order(spark):
    df = create_small_table(
        spark, [(7, "ž"), (None, "a"), (7, None)], "number bigint, code string"
    )
    hash_inputs = ["7-ž", f"{NULL_KEY_PART}-a", f"7-{NULL_KEY_PART}"]
    keys = [row[0] for row in df.select(surrogate_key("number", "code")).collect()]
    assert keys == [hashlib.md5(value.encode()).hexdigest() for value in hash_inputs]


def test_calendar_fields(spark):
    def build_calendar_struct(day):
        functions = (
            dates.date_key,
            dates.month_start,
            dates.month_name,
            dates.weekday_name,
        )
        return F.struct(
            *[function(day) for function in functions], dates.is_weekend(day)
        )

    days = [date(1993, 1, 1), date(1993, 1, 3), date(1996, 2, 29)]
    assert list(
        map(tuple, evaluate_column_function(spark, build_calendar_struct, days, "date"))
    ) == [
        (19930101, date(1993, 1, 1), "January", "Friday", False),
        (19930103, date(1993, 1, 1), "January", "Sunday", True),
        (19960229, date(1996, 2, 1), "February", "Thursday", False),
    ]


def test_utc_day_ignores_session_time_zone(spark):
    session = new_session(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"})
    timestamps = [
        datetime(1998, 1, 1, 23, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    expected = [date(1998, 1, 1), date(1969, 12, 31)]
    assert (
        evaluate_column_function(session, dates.utc_day, timestamps, "timestamp")
        == expected
    )


def test_signed_amount_requires_known_direction(spark):
    amount = Decimal("10.50")
    signed_amounts = evaluate_column_function(
        spark,
        lambda direction: measures.signed_amount(direction, F.lit(amount)),
        ["CREDIT", "DEBIT", "UNKNOWN", None],
    )
    assert signed_amounts == [amount, -amount, None, None]


def test_rates_round_exact_ties_away_from_zero(spark):
    cases = [[3, 7], [23, 20_000], [-23, 20_000], [5, 0], [None, 7]]
    rates = evaluate_column_function(
        spark, lambda v: measures.rate_per_thousand(v[0], v[1]), cases, "array<int>"
    )
    assert rates == [428.6, 1.2, -1.2, None, None]
