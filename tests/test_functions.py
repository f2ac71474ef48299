"""Test column expressions against hand-calculated values."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from macroledger.functions.dates import (
    calendar_parts,
    utc_day,
    utc_hour,
    weekdays_between,
    whole_months_between,
)
from macroledger.functions.numbers import (
    exact_sum,
    is_finite,
    percent_change,
    round_half_even,
)
from macroledger.functions.parsing import parse_dates, parse_json_document, parse_values
from tests.support import at, configured, day, make_date_range


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def evaluate(spark, request):
    def evaluate(column_fn, dtype, inputs):
        df = spark.createDataFrame(
            [(value,) for value in inputs], f"x {dtype}"
        ).coalesce(1)
        return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()

    with configured(spark, {"spark.sql.ansi.enabled": request.param}):
        yield evaluate


def test_parse_dates_accepts_only_valid_day_month_year_dates(evaluate):
    valid = {
        "05-01-2024": day("2024-01-05"),
        "5-1-2024": day("2024-01-05"),
        "29-2-1200": day("1200-02-29"),
    }
    invalid = [
        "31-02-2024",
        "2024-01-05",
        "05-01-24",
        "05-01-20245",
        " 5-1-2024",
        "5-1-2024\n",
        "1-1-0000",
        "",
        None,
    ]
    assert evaluate(parse_dates, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_values_accepts_decimal_comma_and_rejects_unsupported_formats(evaluate):
    valid = {
        "12,5": 12.5,
        "12.5": 12.5,
        "1,234": 1.234,
        ",5": 0.5,
        "5,": 5.0,
        " -2,5E2 ": -250.0,
        "+1": 1.0,
    }
    invalid = [
        "1.234,56",
        "NaN",
        "Infinity",
        "ND",
        "1d",
        "2f",
        "0x1p3",
        "1e999",
        "1 000",
        "\t1",
        ",",
        "1e",
        "",
        None,
    ]
    assert evaluate(parse_values, "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_parse_json_document_requires_one_complete_value(evaluate):
    # Synthetic inputs, deliberately malformed.
    invalid = [
        "[1] [2]",
        "[1],[2]",
        "[1]]}",
        '[1]],"seal":0}',
        '[1],"x"',
        "[1",
        "['1']",
        '["a"]',
        "",
        None,
    ]
    parsed = evaluate(
        lambda text: parse_json_document(text, "array<int>"),
        "string",
        [" [1, 2]\n", *invalid],
    )
    assert parsed == [[1, 2], *[None] * len(invalid)]


def test_round_half_even_matches_numpy(evaluate):
    values = [0.125, 0.545, 1.015, -0.125, -0.001, *(np.arange(2000) / 1000).tolist()]
    rounded = evaluate(lambda value: round_half_even(value, 2), "double", values)
    assert rounded[:4] == [0.12, 0.55, 1.01, -0.12]
    assert math.copysign(1, rounded[4]) == 1
    assert rounded == np.round(values, 2).tolist()


def test_is_finite_rejects_nan_and_infinity(evaluate):
    assert evaluate(is_finite, "double", [-1e308, math.nan, math.inf, -math.inf]) == [
        True,
        False,
        False,
        False,
    ]


def test_percent_change_from_zero_is_null(evaluate):
    assert evaluate(
        lambda base: percent_change(F.lit(3.0), base), "double", [2.0, 0.0, None]
    ) == [50.0, None, None]


@pytest.mark.parametrize(
    ("values", "total"),
    [([0.1] * 10, 1.0), ([1e15, 0.1, -1e15], 0.1), ([1e300, 1.0], 1e300)],
)
def test_exact_sum_preserves_precision_and_handles_large_values(
    evaluate, values, total
):
    assert evaluate(exact_sum, "double", values) == [total]


def test_day_and_hour_truncation_uses_utc(evaluate):
    timestamps = [
        at("2024-03-01 23:59:59.999999"),
        at("2024-03-02 00:00"),
        at("1969-12-31 23:30"),
    ]
    assert evaluate(utc_day, "timestamp", timestamps) == [
        ts.date() for ts in timestamps
    ]
    assert evaluate(utc_hour, "timestamp", timestamps) == [
        ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    ]


def test_calendar_parts_returns_full_month_name(evaluate):
    assert evaluate(
        lambda date_col: calendar_parts(["mes_nombre"], date_col)[0],
        "date",
        [day("2024-09-30")],
    ) == ["September"]


def test_counts_weekdays_and_whole_months_between_dates(evaluate):
    pairs = [
        (start, start + timedelta(span))
        for start in make_date_range("1969-12-25", 14)
        for span in range(1, 20)
    ]
    dtype = "struct<a: date, b: date>"
    expected = [np.busday_count(start + timedelta(1), end) for start, end in pairs]
    assert (
        evaluate(lambda pair: weekdays_between(pair.a, pair.b), dtype, pairs)
        == expected
    )
    pairs = [
        (day("2023-12-01"), day(end))
        for end in ("2023-12-31", "2024-01-31", "2024-02-01")
    ]
    assert evaluate(
        lambda pair: whole_months_between(pair.a, pair.b), dtype, pairs
    ) == [0, 0, 1]
