from datetime import date, datetime
from decimal import Decimal

import pytest

from leadloom import schemas
from leadloom.functions import json, money, parsing, stages, text, times
from leadloom.functions.sql import literal
from tests.helpers import make_df, collect_rows

# Case name -> (SQL expression over string column x, {input: expected output}).
CASES = {
    "integers": (
        parsing.parse_api_value("x", schemas.LONG),
        {
            "7": 7,
            "-007": -7,
            "": None,
            " 7": None,
            "7\n": None,
            "+7": None,
            "7.0": None,
            "٧": None,
            str(2**63): None,
        },
    ),
    "decimals round half up": (
        parsing.parse_api_value("x", schemas.SPEND),
        {
            "1": Decimal(1),
            "0.0000005": Decimal("0.000001"),
            "-0.0000005": Decimal("-0.000001"),
            "1e3": None,
            "1" * 14: None,
        },
    ),
    "dates": (
        parsing.parse_api_value("x", schemas.DATE),
        {
            "2024-02-29": date(2024, 2, 29),
            "2023-02-29": None,
            "2023-2-1": None,
            "2023": None,
            "0000-01-01": None,
        },
    ),
    "times": (
        parsing.parse_api_value("x", schemas.TIME),
        {
            "2023-03-12T02:30:00": datetime(2023, 3, 12, 2, 30),
            "2023-03-12 02:30:00": None,
            "2023-03-12T24:00:00": None,
        },
    ),
    "day-first times": (
        parsing.parse_day_first_timestamp("x"),
        {
            "2.1.2024 3:4:5": datetime(2024, 1, 2, 3, 4, 5),
            "31.02.2024 03:04:05": None,
            "02.01.2024 03:04:60": None,
        },
    ),
    "archived counts": (
        parsing.parse_archive_value("x", schemas.LONG),
        {"12.0": 12, "-3": -3, "12.5": None, "12.00": None},
    ),
    "archived spend": (
        parsing.parse_archive_value("x", schemas.SPEND),
        {
            "5e-05": Decimal("0.00005"),
            "1.5E+2": Decimal(150),
            "1e-400": Decimal(0),
            "1e400": None,
            "nan": None,
        },
    ),
    "amounts": (
        money.amount("x"),
        {
            "-2.5": Decimal("-2.50"),
            "9" * 16: Decimal("9" * 16),
            "9" * 17: None,
            "1.234": None,
            "12 500,00": None,
        },
    ),
    "micros": (
        money.micros_to_currency("bigint(x)"),
        {
            "1234567": Decimal("1.234567"),
            str(2**63 - 1): Decimal("9223372036854.775807"),
        },
    ),
    "won stages": (
        stages.is_won("x"),
        {"WON": True, "C2:WON": True, "UNWON": False, "WON:X": False, None: False},
    ),
    "tidy text": (text.tidy("x"), {" Ёж ": "ёж", "\tA": "\ta", "  ": None}),
    "comma lists": (
        text.split_comma_list("x"),
        {" a, b c,": ["a", "bc", ""], None: [""]},
    ),
    "weeks": (
        times.week_start("x"),
        {"2023-01-01": date(2022, 12, 26), "2023-01-02": date(2023, 1, 2)},
    ),
    "seconds across a clock change": (
        times.seconds_between(
            literal(datetime(2023, 3, 12)), "CAST(x AS TIMESTAMP_NTZ)"
        ),
        {"2023-03-13 00:00:00": 86400, "2023-03-11 23:59:59": -1},
    ),
    "valid JSON": (
        json.is_valid("x"),
        {
            "{}": True,
            "null": True,
            " 5 ": True,
            "": False,
            None: False,
            "1,2": False,
            "{}x": False,
            "NaN": False,
        },
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression_returns_expected_values(spark, case):
    expression, expected = CASES[case]
    input_df = make_df(spark, "place INT, x STRING", list(enumerate(expected)))
    assert collect_rows(input_df, "place", expression) == list(
        enumerate(expected.values())
    )


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash", "two\nlines", "${x}", -5, None, date(2023, 1, 2)]
)
def test_sql_literals_round_trip(spark, value):
    assert spark.range(1).selectExpr(literal(value)).first()[0] == value
