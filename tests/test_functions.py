from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from nightbook.functions import parsing, periods, times
from nightbook.functions.constants import array_literal, bisect_right
from nightbook.functions.text import fold, identifying_code
from nightbook.schemas import AMOUNT, MONEY
from tests.builders import make_df


def assert_parses(spark, function, cases, dtype="string"):
    input_df = make_df(spark, f"text {dtype}", [(text,) for text in cases])
    assert dict(input_df.select("text", function(F.col("text"))).collect()) == cases


def test_parses_integers(spark):
    valid = {"7": 7, " 007 ": 7, "+7": 7, "-0": 0, "-9223372036854775808": -(2**63)}
    invalid = [
        "",
        " ",
        "7.0",
        "3e4",
        "1,000",
        "7\n",
        "\t7",
        "٧",
        "- 7",
        "9223372036854775808",
        None,
    ]
    assert_parses(spark, parsing.to_integer, valid | dict.fromkeys(invalid))


def test_parses_dates(spark):
    valid = ["2024-02-29", " 2024-02-29 ", "20240229", " 02/29/2024"]
    out_of_range = ["2023-02-29", "20241301", "29/02/2024", "0000-01-01"]
    malformed = [
        "",
        "2024-02",
        "2024-2-9",
        "2024-02-29 tbc",
        "2024-02-29T00:00",
        "2/29/2024",
        None,
    ]
    cases = dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(
        out_of_range + malformed
    )
    assert_parses(spark, parsing.to_date, cases)


def test_parses_booleans(spark):
    valid = {
        "true": True,
        " FALSE ": False,
        "0": False,
        "00": False,
        "2": True,
        "-1": True,
    }
    assert_parses(
        spark, parsing.to_boolean, valid | dict.fromkeys(["", "yes", "t", "1.0", None])
    )


def test_parses_decimals(spark):
    valid = {
        " 1.5 ": "1.5",
        "1e-3": "0.001",
        "+.5": "0.5",
        "5.": "5",
        "-0.00005": "-0.0001",
        "1e-999": "0",
    }
    invalid = ["", ".", "NaN", "inf", "Infinity", "1f", "0x10", "1,250.75", "1e", None]
    cases = {text: Decimal(number) for text, number in valid.items()} | dict.fromkeys(
        invalid
    )
    assert_parses(spark, lambda text: parsing.to_decimal(text, MONEY), cases)


@settings(max_examples=8, deadline=None, derandomize=True)
@given(
    st.lists(
        st.floats(-9e17, 9e17) | st.integers(2**53, 9 * 10**17),
        min_size=60,
        max_size=100,
    )
)
def test_decimal_matches_shortest_repr_of_nearest_double(spark, numbers):
    context = Context(prec=60, rounding=ROUND_HALF_UP)
    texts = [str(number) for number in numbers] + [
        "2.82879384806159E17",
        "0.1000000000000000055511",
    ]
    cases = {
        text: context.quantize(Decimal(repr(float(text))), Decimal("1e-20"))
        for text in texts
    }
    assert_parses(spark, lambda text: parsing.to_decimal(text, AMOUNT), cases)


@pytest.mark.parametrize(
    ("text", "dtype"), [("1e18", AMOUNT), ("-1e999", AMOUNT), ("1e15", MONEY)]
)
def test_decimal_overflow_raises_by_default(spark, text, dtype):
    assert_parses(
        spark,
        lambda text: parsing.to_decimal(text, dtype, fail_on_overflow=False),
        {text: None},
    )
    with pytest.raises(PySparkException, match="too large"):
        assert_parses(spark, lambda text: parsing.to_decimal(text, dtype), {text: None})


def test_fold_normalizes_only_case_and_trailing_spaces(spark):
    assert_parses(
        spark, fold, {"ab  ": "AB", " ab": " AB", "ab\t": "AB\t", "é": "É", None: None}
    )


def test_identifying_code_is_null_for_blank_or_single_dash(spark):
    assert_parses(
        spark,
        identifying_code,
        {"x1 ": "X1", "--": "--", " - ": None, "  ": None, None: None},
    )


def test_time_functions_are_unaffected_by_dst_gap(spark):
    gap_time = datetime(2024, 3, 10, 2, 30, 15, 7)
    micros = (gap_time - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert_parses(
        spark, times.hour_start, {gap_time: datetime(2024, 3, 10, 2)}, "timestamp_ntz"
    )
    assert_parses(spark, times.epoch_micros, {gap_time: micros}, "timestamp_ntz")


def test_seconds_of_day_requires_strict_time_format(spark):
    invalid = dict.fromkeys(
        ["24:00:00", "9:30:00", "09:30", "09:30:60", "09:30:00 ", None]
    )
    assert_parses(
        spark, times.seconds_of_day, {"00:00:00": 0, "23:59:59": 86_399} | invalid
    )


def test_periods_count_boundaries_crossed(spark):
    origin = date(2024, 2, 29)
    cases = {
        date(2024, 3, 1): [0, 1, 0, 0],
        date(2024, 4, 1): [5, 2, 1, 0],
        date(2023, 12, 31): [-8, -2, -1, -1],
    }
    period_funcs = (
        periods.weeks_since,
        periods.months_since,
        periods.quarters_since,
        periods.years_since,
    )
    assert_parses(
        spark,
        lambda day: F.array(*(func(day, origin) for func in period_funcs)),
        cases,
        "date",
    )


def test_weeks_since_rejects_invalid_end_of_week(spark):
    with pytest.raises(ValueError, match="end_of_week"):
        periods.weeks_since(F.col("day"), end_of_week=0)


@pytest.mark.parametrize("length", [0, 1, 7, 8])
def test_bisect_right_returns_insertion_index(spark, length):
    bounds = list(range(0, 2 * length, 2))
    cases = {value: sum(bound <= value for bound in bounds) for value in range(-1, 17)}
    assert_parses(
        spark,
        lambda value: bisect_right(array_literal(bounds, "array<int>"), length, value),
        cases,
        "int",
    )
