from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from starmart.functions import parsing
from starmart.functions.cricket import BALL_ORDER
from starmart.functions.measures import rate, rounded_rate
from starmart.functions.text import (
    trim_or_default,
    fold_case,
    known,
    normalize_alphanumeric,
)
from tests.rows import create_df

UNPARSEABLE_CASES = dict.fromkeys(
    [
        None,
        "",
        " ",
        "NA",
        "x",
        "-",
        "1e2",
        "4\t",
        "\n4",
        "4\n",
        "٤",
        "1 2",
        "NaN",
        "+-1",
    ]
)
PARSED_INTEGER = parsing.integer_or_null("text")

PARSER_CASES = {
    "integer": (
        PARSED_INTEGER,
        {
            **UNPARSEABLE_CASES,
            "7": 7,
            "20": 20,
            " +07 ": 7,
            "1.0": None,
            "-2147483648": -(2**31),
            "2147483648": None,
        },
    ),
    "id": (
        parsing.id_or_null("text"),
        {
            **UNPARSEABLE_CASES,
            "0": 0,
            "05000000001": 5000000001,
            "12 ": 12,
            str(2**63 - 1): 2**63 - 1,
            str(2**63): None,
        },
    ),
    "decimal": (
        parsing.decimal_or_null("text", "decimal(4, 1)"),
        {
            **UNPARSEABLE_CASES,
            " 9.25 ": Decimal("9.3"),
            "-.05": Decimal("-0.1"),
            "5.": 5,
            "999.95": None,
            ".": None,
        },
    ),
    "date": (
        parsing.date_or_null("text"),
        {
            **UNPARSEABLE_CASES,
            " 2020-02-29 ": date(2020, 2, 29),
            "2021-02-29": None,
            "2020": None,
            "0000-01-01": None,
        },
    ),
    "other date format": (
        parsing.date_or_null("text", "dd/MM/yyyy"),
        {"13/05/2023 ": date(2023, 5, 13), "31/02/2023": None, "2023-05-13": None},
    ),
    "number": (
        parsing.is_number("text"),
        {
            "7.5": True,
            " -1E+3 ": True,
            ".5": True,
            "inf": False,
            "1d": False,
            "": False,
            "1e": False,
            None: None,
        },
    ),
    "missing is zero": (
        parsing.missing_to_zero("text", PARSED_INTEGER, True),
        {"NA": 0, None: 0, "12": 12, " NA": None},
    ),
    "only NA is zero": (
        parsing.missing_to_zero("text", PARSED_INTEGER, False),
        {"NA": 0, None: None, "7.5": None},
    ),
    "flag": (
        parsing.normalize_flag("text"),
        {"1": 1, "TRUE": 1, " yes": 1, "Y": 0, "2": 0, "01": 0, None: 0},
    ),
    "season": (
        parsing.season_from_label("text"),
        {
            "2020/21": 2020,
            "2019": 2019,
            " 2019/20": 201,
            "07/08": None,
            "2019-20": None,
            None: None,
        },
    ),
    "known": (known("text"), {None: False, "NA": False, "na": True, "": True}),
    "label": (
        trim_or_default("text", "Unknown City"),
        {None: "Unknown City", "NA": "NA", " a\t ": "a\t"},
    ),
    "case": (fold_case("text"), {"ÉI": "éi", "ΟΔΟΣ": "οδος"}),
    "bare text": (normalize_alphanumeric("text"), {"O'Neil-2\t": "oneil2", "É.": "é"}),
}


@pytest.mark.parametrize("name", PARSER_CASES)
def test_column_expression_returns_expected_values(spark, name):
    expression, expected = PARSER_CASES[name]
    input_df = create_df(spark, "text string", [(text,) for text in expected])
    assert dict(input_df.selectExpr("text", expression).collect()) == expected


def test_rounded_rate_matches_exact_half_up_rounding(spark):
    cases = [
        (runs, balls) for runs in range(-60, 200) for balls in (7, 16, 400, 1200)
    ] + [(2**50 + 1, 2**20)]
    rates_df = create_df(spark, "runs bigint, balls bigint", cases).selectExpr(
        "*", rounded_rate("runs", "balls", per=6)
    )
    for runs, balls, economy in rates_df.collect():
        assert economy == float(
            (Decimal(6 * runs) / balls).quantize(Decimal("0.01"), ROUND_HALF_UP)
        )


def test_rate_is_null_for_zero_denominator(spark):
    assert spark.sql(f"SELECT {rate('5', '0')}").first()[0] is None


def test_ball_order_sorts_by_over_then_ball(spark):
    boundary_values = [-(2**31), -1, 0, 1, 2**31 - 1]
    positions = [
        (over_no, ball) for over_no in boundary_values for ball in boundary_values
    ]
    keyed_rows = (
        create_df(spark, "over_no int, ball int", positions)
        .selectExpr(BALL_ORDER, "over_no", "ball")
        .collect()
    )
    assert [row[1:] for row in sorted(keyed_rows)] == positions
    assert len({row[0] for row in keyed_rows}) == len(positions)
