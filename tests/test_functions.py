from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.types import DoubleType, IntegerType, LongType

from cartlake.functions import dates, money, names, parsing
from tests.helpers import day, create_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def session(spark, request):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", request.param)
    return session


def evaluate_expression(session, data_type, inputs, expression):
    df = create_df(session, f"x {data_type}", *[(value,) for value in inputs])
    return dict(df.select("x", expression(col("x"))).collect())


def test_parse_date_accepts_only_valid_iso_dates(session):
    bad = [
        "Na",
        "",
        "2022-1-5",
        "2022-02-30",
        "0000-01-01",
        " 2022-01-05",
        "2022-01-05\n",
        "2022-01-05 10:00:00",
        None,
    ]
    expected = {
        "2024-02-29": day("2024-02-29"),
        "0001-01-01": day("0001-01-01"),
    } | dict.fromkeys(bad)
    assert (
        evaluate_expression(session, "string", expected, parsing.parse_date) == expected
    )


@pytest.mark.parametrize(
    ("data_type", "good", "bad"),
    [
        (
            IntegerType(),
            {"-3": -3, "+4": 4, "007": 7},
            ["2.5", "2.0", "two", "3000000000", "1e3", ""],
        ),
        (LongType(), {"3000000000": 3_000_000_000}, ["9" * 21, "1,000"]),
        (
            DoubleType(),
            {"12.50": 12.5, ".5": 0.5, "1.0E7": 1e7},
            ["$1.50", "12,50", "NaN", "Infinity", "1e999", "12d"],
        ),
    ],
)
def test_malformed_or_out_of_range_numbers_parse_to_null(session, data_type, good, bad):
    expected = good | dict.fromkeys(bad)
    assert (
        evaluate_expression(
            session,
            "string",
            expected,
            lambda text: parsing.parse_text(text, data_type),
        )
        == expected
    )


def test_fields_split_outside_quotes_only(session):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        ',"x, y","6"" wide",': ["", "x, y", '6" wide', ""],
        '6" wide,b': ['6" wide', "b"],
        '"' + "long, " * 20_000 + '",1': ["long, " * 20_000, "1"],
    }
    assert (
        evaluate_expression(session, "string", expected, parsing.split_fields)
        == expected
    )


def test_drop_date_is_parsed_from_file_name_not_directory(session):
    expected = {
        "2020-01-01/orders_dirty_2024-02-03_n00.csv": day("2024-02-03"),
        "2020-01-01/orders.csv": None,
    }
    assert (
        evaluate_expression(session, "string", expected, parsing.date_in_file_name)
        == expected
    )


def test_names_split_on_first_space_without_trimming(session):
    def split_and_compose(name):
        first, last = names.split_name(name)
        return array(first, last, names.compose_full_name(first, last))

    expected = {
        "Ann Mary Lee": ["Ann", "Mary Lee", "Ann Mary Lee"],
        "Ann": ["Ann", None, "Ann"],
        " Bob Lee": ["", "Bob Lee", " Bob Lee"],
        "Bob  ": ["Bob", " ", "Bob"],
        "Bob Lee": ["Bob Lee", None, "Bob Lee"],
        None: [None, None, None],
    }
    assert (
        evaluate_expression(session, "string", expected, split_and_compose) == expected
    )


def test_line_totals_round_half_away_from_zero(session):
    cases = [
        (3, 2.5, 7.5),
        (3, 0.1, 0.3),
        (1, 1.005, 1.01),
        (-1, 1.005, -1.01),
        (1, 400000.01, 400000.01),
    ]
    df = create_df(
        session,
        "q int, p double, want double",
        *cases,
        (None, 1.0, None),
        (-2, 0.0, 0.0),
    )
    totals = df.select(money.line_total(col("q"), col("p")), "want").collect()
    assert [repr(actual) for actual, _ in totals] == [
        repr(expected) for _, expected in totals
    ]


def test_only_null_or_zero_totals_are_repaired(session):
    expected = {None: 7.5, 0.0: 7.5, 9.99: 9.99, -1.0: -1.0}
    assert (
        evaluate_expression(
            session,
            "double",
            expected,
            lambda x: money.repair_line_total(x, lit(3), lit(2.5)),
        )
        == expected
    )


def test_sums_of_cents_are_exact(session):
    total = money.sum_money(money.to_cents(lit(0.07)))
    assert session.range(1_000_003).agg(total).first()[0] == Decimal("70000.21")
    assert session.range(0).agg(total).first()[0] == 0


def test_prorating_is_exact_beyond_64_bits(session):
    rng = random.Random(1)
    cases = [(1, 1, 2), (-1, 1, 2), (5, 0, 7), (10**17 + 1, 10**17, 2 * 10**17)]
    cases += [(boundary, boundary, boundary) for boundary in (2**31 - 1, 2**31, 2**32)]
    cases += [
        (
            rng.randint(-(10**17), 10**17),
            rng.randint(0, 10**17),
            10**17 + rng.randint(0, 99),
        )
        for _ in range(50)
    ]
    df = create_df(session, "a long, p long, w long", *cases)
    for amount, part, total, share in df.select(
        "*", money.prorate(col("a"), col("p"), col("w"))
    ).collect():
        assert share == (-1 if amount < 0 else 1) * math.floor(
            Fraction(abs(amount) * part, total) + Fraction(1, 2)
        )


def test_calendar_attributes(session):
    expected = {
        day("2022-02-17"): (20220217, "2022-02-17", "Thursday", "February", 2022),
        None: (None,) * 5,
    }
    assert (
        evaluate_expression(
            session, "date", expected, lambda x: struct(*dates.calendar_attributes(x))
        )
        == expected
    )


def test_month_index_round_trips_to_month_start(session):
    expected = {
        day("1899-12-31"): day("1899-12-01"),
        day("2024-02-29"): day("2024-02-01"),
    }
    assert (
        evaluate_expression(
            session,
            "date",
            expected,
            lambda x: dates.month_from_index(dates.month_index(x)),
        )
        == expected
    )
