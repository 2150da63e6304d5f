"""Test column expressions on hand-picked and random inputs."""

import random
import re
import time
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from commonpot import schemas
from commonpot.functions import display, money, text
from tests.plain_feeds import parse_value


def apply_column_function(spark, function, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
    return dict(df.select("value", function(F.col("value"))).collect())


def generate_random_texts(tokens, count, longest=6):
    rng = random.Random(3)
    return {
        "".join(rng.choices(tokens, k=rng.randint(0, longest))) for _ in range(count)
    }


def test_long_runs_of_spaces_and_parentheses_take_linear_time(spark):
    spaced = "a" + " " * 80_000 + "b"
    unclosed = "( " * 80_000
    expected = {
        spaced: spaced,
        f"{spaced} (x)": spaced,
        f"{unclosed}\n(x)": unclosed.rstrip(),
    }
    apply_column_function(spark, text.drop_parentheticals, ["warm (up)"])
    start = time.perf_counter()
    assert apply_column_function(spark, text.drop_parentheticals, expected) == expected
    assert time.perf_counter() - start < 3


def test_strip_removes_only_unicode_whitespace(spark):
    characters = [
        chr(code_point)
        for code_point in range(1, 0x3100)
        if not 0x1C <= code_point <= 0x1F
    ]
    padded = [f"{character}a{character}b{character}" for character in characters]
    assert apply_column_function(spark, text.strip, padded) == {
        value: value.strip() for value in padded
    }


def test_parentheticals_are_removed_left_to_right_within_a_line(spark):
    names = generate_random_texts(
        ["(", ")", "A", " ", "\n", "\r", "\xa0"], 3000, longest=8
    )
    expected = {name: re.sub(r"\s*\([^)\n]*\)", "", name) for name in names}
    assert apply_column_function(spark, text.drop_parentheticals, names) == expected


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.drop_parentheticals,
            {"A (x) B": "A B", "A (x (y))": "A)", "A (x": "A (x"},
        ),
        (text.before_parenthesis, {"A (x) B": "A ", "(x) A": "", "A": "A", None: None}),
        (text.comparison_form, {"\tÉLAN \xa0 Aid\n": "élan aid", " ": "", None: None}),
        (
            text.is_regional,
            {"A (RhPF)": True, "A (rhpf)": False, "ESAHF A": True, None: False},
        ),
        (
            text.regional_scheme,
            {"A ( RhPF (x))": " RhPF (x", "A (RhPF": "", "A (Reserve)": ""},
        ),
        (text.words, {"Café, 2 Фонд!": ["café", "фонд"], None: []}),
        (
            lambda name: text.slice_label("CBPF", name),
            {"a/b\\[c]:*?": "CBPF_abc", "?" + "𝔘" * 40: "CBPF_" + "𝔘" * 26},
        ),
        (lambda name: text.slice_label("CBPF", name, clean=False), {"a/b": "CBPF_a/b"}),
    ],
)
def test_name_functions(spark, function, cases):
    assert apply_column_function(spark, function, cases) == cases


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (display.dollars, {"1234.50": "$1,234", "-1235.50": "-$1,236", "-0.50": "$0"}),
        (display.dollars, {"123456789012345678901.49": "$123,456,789,012,345,678,901"}),
        (display.millions, {"2500000": "$2M", "2500000.01": "$3M", "3500000": "$4M"}),
        (
            display.millions,
            {"-500000": "$0M", "-500000.01": "$-1M", "1200000000": "$1200M"},
        ),
        (
            lambda amount: display.millions(amount, group_digits=True),
            {"1200000000": "$1,200M"},
        ),
    ],
)
def test_amount_formatting_rounds_half_to_even(spark, function, cases):
    expected = {Decimal(amount): formatted for amount, formatted in cases.items()}
    assert (
        apply_column_function(spark, function, expected, schemas.MONEY_TOTAL_TYPE)
        == expected
    )


def test_percentages_are_exact(spark):
    cents = [0, 1, -1, 3, 5, 17, 200, -200, 1000, 10**24, 5 * 10**21, 5 * 10**21 + 1]
    pairs = [
        (Decimal(a).scaleb(-2), Decimal(b).scaleb(-2)) for a in cents for b in cents
    ]
    df = spark.createDataFrame(pairs, "part decimal(38,2), whole decimal(38,2)")
    for part, whole, formatted in df.select(
        "*", display.format_percentage("part", "whole")
    ).collect():
        assert formatted == (
            f"{round(100 * Fraction(part) / Fraction(whole))}%" if whole else None
        )


def test_null_amounts_count_as_zero_and_division_by_zero_is_null(spark):
    df = spark.createDataFrame([(100, 60, None)], "pledged int, paid int, lost int")
    expressions = money.outstanding("pledged", "paid", "lost"), money.ratio(
        "paid", F.lit(0)
    )
    assert tuple(df.select(*expressions).first()) == (40, None)
    assert tuple(df.agg(money.total("lost"), money.sum_counts("lost")).first()) == (
        0,
        0,
    )
