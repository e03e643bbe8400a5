"""Test column expressions against hand-computed cases and Python reference implementations."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tallyway.functions import packed, text, times, web
from tests.support import create_df


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over column ``x`` for each input value, in order."""

    def evaluate_expression(expression, values, data_type="string"):
        df = create_df(spark, f"place int, x {data_type}", enumerate(values))
        return [
            row[1] for row in df.select("place", expression).orderBy("place").collect()
        ]

    return evaluate_expression


def assert_evaluates_to(evaluate, expression, cases):
    assert dict(zip(cases, evaluate(expression, list(cases)))) == cases


def test_split_words_drops_only_trailing_empty_tokens(evaluate):
    cases = {
        "a  b ": ["a", "", "b"],
        " a\t": ["", "a\t"],
        "": [""],
        "  ": None,
        None: None,
    }
    assert_evaluates_to(evaluate, text.split_words("x"), cases)


def test_parse_number_requires_full_match(evaluate):
    cases = {"-07": -7, "7\n": None, " 7": None, "7.0": None, "": None}
    assert_evaluates_to(evaluate, text.parse_number("x", "-?[0-9]+", "int"), cases)


def test_trim_whitespace_strips_both_ends(evaluate):
    cases = {
        "\0 a b": "a b",
        "é\t": "é",
        "é": "é",
        "\xa0a": "\xa0a",
        " ": "",
        "": "",
        None: None,
    }
    assert_evaluates_to(evaluate, text.trim_whitespace("x"), cases)


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${spark.app.name}", "a\nb%_", None]
)
def test_sql_literal_round_trips(spark, value):
    assert spark.sql(f"SELECT {text.sql_literal(value)}").first()[0] == value


def test_timestamp_parsing_is_strict_and_uses_utc(evaluate):
    cases = {
        "1970-01-02 00:00:01": 86_401,
        "2024-03-10 02:30:00": 1_710_037_800,
        "1969-12-31 23:59:59": -1,
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 00:00",
        "0000-01-01 00:00:00",
        "",
    ]
    assert_evaluates_to(
        evaluate, times.parse_seconds("x"), cases | dict.fromkeys(invalid)
    )


def test_millis_to_date_floors_pre_epoch_values(evaluate):
    assert evaluate(times.millis_to_date("x"), [-1, 0], "bigint") == [
        date(1969, 12, 31),
        date(1970, 1, 1),
    ]


def test_week_number_matches_reference_implementation(evaluate):
    days = [date(2000, 1, 1) + timedelta(days=offset) for offset in range(28 * 366)]
    expected, week = [], 0
    for day in days:
        week = 1 if (day.month, day.day) == (1, 1) else week + (day.isoweekday() == 7)
        saturday = day + timedelta(days=6 - day.isoweekday() % 7)
        expected.append(53 if saturday.year > day.year else week)
    assert evaluate(times.week_number("x"), days, "date") == expected


def test_period_start_rejects_unknown_grain(spark):
    with pytest.raises(ValueError, match="grain"):
        times.period_start("x", "hour")


def test_ip_conversion_round_trips_and_returns_null_for_invalid_input(evaluate):
    cases = {
        "0.0.0.0": "0.0.0.0",
        "255.255.255.255": "255.255.255.255",
        "010.0.003.7": "10.0.3.7",
    }
    assert_evaluates_to(evaluate, web.long_to_ip(web.ip_to_long("x")), cases)
    assert_evaluates_to(
        evaluate,
        web.ip_to_long("x"),
        dict.fromkeys(["1.2.3.256", "1.2.3", "1.2.3.4.5", "::1", "1.2.3.0004", None]),
    )


def test_parse_query_parameters(evaluate):
    query = "a=1&a=2&a=&b&c=x%3Dy&d=%ZZ&e=p+q&%41=%2541&f=+"
    decoded = {"a": "2", "c": "x=y", "e": "p q", "%41": "%41"}
    assert_evaluates_to(
        evaluate, web.parse_query_parameters("x"), {query: decoded, "": {}, None: None}
    )
    assert_evaluates_to(
        evaluate, web.parse_query_parameters("x", ["a", "d"]), {query: {"a": "2"}}
    )


def test_packed_values_are_replaced_literally_and_once(evaluate):
    cases = {
        "a.b=|a.b=1|a.b=2": "a.b=|a.b=$1\\|a.b=2",
        "axb=1|xa.b=1|a.b=1=2": "axb=1|xa.b=1|a.b=1=2",
        "": "",
    }
    assert_evaluates_to(
        evaluate, packed.replace_packed_value("x", "a.b", "$1\\"), cases
    )
    assert evaluate(packed.get_packed_value(F.col("x"), "a.b"), list(cases)) == [
        "1",
        None,
        None,
    ]
