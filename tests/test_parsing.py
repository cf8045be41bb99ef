"""Test that parsers return the same values with ANSI mode on or off. Edge cases are synthetic."""

import re
from datetime import date
from itertools import product

import pytest
from pyspark.sql.functions import col

from jetstrata.functions.parsing import (
    parse_clock,
    parse_date,
    parse_flag,
    parse_integer,
)
from jetstrata.session import create_local_dataframe, temporary_settings

CLOCK_CASES = {
    **{
        "1058.0": "10:58",
        "601.0": "06:01",
        "5.0": "00:05",
        "0.0": "00:00",
        "0601": "06:01",
    },
    **{
        "1045.5": "10:45",
        "12345.0": "12:34",
        "10.05": "01:05",
        ".0": "00:00",
        "230": "02:30",
    },
    **dict.fromkeys(
        ["2400.0", "1260", "0060.0", "945.5", "abc", "-5.0", " 7.0", "", None]
    ),
}
INTEGER_CASES = {
    **{"5": 5, "5.": 5, "5.9": 5, "-5.9": -5, "-5.00": -5, "+7": 7, " 7 ": 7, "007": 7},
    **{"2147483647.9": 2**31 - 1, "-2147483648": -(2**31)},
    **dict.fromkeys(
        ["1e3", "5d", "NaN", "3000000000", "-2147483649", "--5", "7.0x", "", None]
    ),
}
DATE_CASES = {
    **dict.fromkeys(
        ["2009-01-01", "2009-1-1", "2009-1", "2009", " 2009-1-1T9"], date(2009, 1, 1)
    ),
    **{"2012-02-29": date(2012, 2, 29), "9999-12-31": date.max, "0001-01-01": date.min},
    **dict.fromkeys(
        ["2014-02-30", "3/9/2014", "20140", "+2014", "2014-3 x", "bad", "", None]
    ),
}
FLAG_CASES = {
    "1": True,
    "1.0": True,
    "1.9": True,
    "0.0": False,
    "2": False,
    "yes": False,
    None: False,
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def parsed(spark, request):
    def apply_parser(parse, texts):
        df = create_local_dataframe(spark, [(text,) for text in texts], "text string")
        return dict(df.repartition(2).select("text", parse(col("text"))).collect())

    with temporary_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield apply_parser


def generate_all_strings(alphabet, max_length):
    return [
        "".join(text)
        for length in range(max_length + 1)
        for text in product(alphabet, repeat=length)
    ]


def plain_integer(text):
    match = re.fullmatch(r"([+-]?[0-9]+)(\.[0-9]*)?", text.strip(" "))
    return int(match[1]) if match else None


def plain_clock(text):
    digits = text.replace(".0", "").rjust(4, "0")[:4]
    is_valid = (
        text and digits.isdigit() and int(digits[:2]) < 24 and int(digits[2:]) < 60
    )
    return f"{digits[:2]}:{digits[2:]}" if is_valid else None


def plain_date(text):
    match = re.fullmatch(
        r"(\d{4})(?:-(\d\d?)(?:-(\d\d?)(?:[ T].*)?)?)?", text.strip(" ")
    )
    try:
        return match and date(*(int(part or 1) for part in match.groups()))
    except ValueError:
        return None


@pytest.mark.parametrize(
    ("parse", "expected"),
    [
        (parse_clock, CLOCK_CASES),
        (parse_integer, INTEGER_CASES),
        (parse_date, DATE_CASES),
        (parse_flag, FLAG_CASES),
    ],
)
def test_parses_known_formats(parsed, parse, expected):
    assert parsed(parse, expected) == expected


@pytest.mark.parametrize(
    ("parse", "plainly", "texts"),
    [
        (parse_integer, plain_integer, generate_all_strings("09.+- \te", 5)),
        (parse_clock, plain_clock, generate_all_strings("0246. ", 5)),
        (
            parse_date,
            plain_date,
            [f"2012{suffix}" for suffix in generate_all_strings("03- T\t", 6)],
        ),
    ],
)
def test_optimised_parsers_match_reference_on_all_short_strings(
    parsed, parse, plainly, texts
):
    assert parsed(parse, texts) == {text: plainly(text) for text in texts}
