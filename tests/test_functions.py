import random

import pytest
from pyspark.sql import functions as F

from podiumcast.functions.csv_text import csv_fields, split_csv_records
from podiumcast.functions.names import normalize_name
from podiumcast.functions.numbers import (
    format_percent,
    int_or_zero,
    parse_double,
    parse_id,
)
from podiumcast.functions.seasons import is_season_label, season_label
from tests.brute_force import split_csv


@pytest.fixture
def check(spark):
    def check_cases(expression, cases: dict, data_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"x {data_type}"
        )
        assert dict(map(tuple, input_df.select("x", expression).collect())) == cases

    return check_cases


def test_parse_double_accepts_only_finite_decimals(check):
    invalid = [
        "",
        "inf",
        "NaN",
        "1e999",
        "12f",
        "1d",
        "0x1p3",
        "4,5",
        "45%",
        "-",
        ".",
        "1 2",
        None,
    ]
    valid = {"1.5": 1.5, " -2 ": -2.0, "+.5": 0.5, "3.": 3.0, "1E-2": 0.01}
    check(parse_double("x"), valid | dict.fromkeys(invalid))


def test_parse_id_accepts_only_integers_and_preserves_precision(check):
    invalid = [
        "12.5",
        "TOTAL",
        str(2**63),
        "1e-999999999",
        "1e999999999",
        f"1.{'0' * 30}1",
        "15e-1",
        None,
    ]
    valid = {
        "12": 12,
        "12.0": 12,
        " -3 ": -3,
        "1.2e3": 1200,
        ".0": 0,
        f"{2**63 - 1}.0": 2**63 - 1,
    }
    check(parse_id("x"), valid | dict.fromkeys(invalid))


def test_int_or_zero_truncates_or_defaults_to_zero(check):
    zero_cases = ["", "x", "12*", "inf", str(2**63), ".9", None]
    nonzero_cases = {
        "986.0": 986,
        "7.9": 7,
        "-7.9": -7,
        "1,207": 1207,
        "-19e-1": -1,
        f"{2**53 + 1}.9": 2**53 + 1,
    }
    check(int_or_zero("x"), nonzero_cases | dict.fromkeys(zero_cases, 0))


def test_format_percent_rounds_half_to_even(check):
    cases = {
        0.4567: "45.7%",
        0.0625: "6.2%",
        0.1875: "18.8%",
        1.0: "100.0%",
        0.0: "0.0%",
        None: None,
    }
    check(format_percent(F.col("x")), cases, "double")


def test_season_labels(check):
    check(
        season_label(F.col("x")),
        {1999: "1998-99", 2000: "1999-00", 2001: "2000-01"},
        "int",
    )
    malformed = ["2000-02", "2000-01\n", " 2000-01", "2000/01", "２000-01", ""]
    check(
        is_season_label("x"),
        {"1999-00": True, "2000-01": True} | dict.fromkeys(malformed, False),
    )


def test_normalize_name_ignores_case_accents_and_whitespace(check):
    spellings = ["Zoë Ng", "ZOE  NG*", "Zoe\N{COMBINING DIAERESIS}\N{NO-BREAK SPACE}Ng"]
    edge_cases = {"Łuk 2": "łuk2", "Йоан": "иоан", " .*": None, None: None}
    check(normalize_name(F.col("x")), dict.fromkeys(spellings, "zoeng") | edge_cases)


def _split_csv(text):
    return F.transform(split_csv_records(text), csv_fields)


def test_csv_splitting_matches_stdlib_on_random_text(check):
    tokens = ["a", "ö", " ", ",", ",", '"', '"', "\n", "\r\n", "\\", "$1"]
    rng = random.Random(1)
    texts = ["".join(rng.choices(tokens, k=rng.randrange(25))) for _ in range(3000)]
    check(_split_csv(F.col("x")), {text: split_csv(text) for text in texts})


def test_csv_splitting_handles_very_long_fields_and_records(check):
    long_field = 'a""\n' * 100_000
    many_fields = '"a",' * 50_000
    cases = {
        f'1,"{long_field}"': [["1", 'a"\n' * 100_000]],
        many_fields: [["a"] * 50_000 + [""]],
        "\N{BYTE ORDER MARK}a\rb,c": [["a\rb", "c"]],
    }
    check(_split_csv(F.col("x")), cases)
