"""Unit tests for column expressions. The malformed inputs are synthetic."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from epiledger.functions.measures import (
    array_median,
    clip_lower,
    clip_upper,
    coverage_pct,
    rate_per_100k,
    round_half_even,
)
from epiledger.functions.text import (
    feed_date_text,
    is_negative_number,
    readable_date,
    readable_number,
    whole_number_text,
)
from tests.tables import make_df

VALID_NUMBERS = {
    "12": 12,
    " -1 ": -1,
    "+7": 7,
    "12.0": 12,
    "1.234e3": 1234,
    "5E-1": 0.5,
    "-0": 0,
}
INVALID_NUMBERS = [
    None,
    "",
    " ",
    "1,234",
    "NaN",
    "inf",
    "1e999",
    "<5",
    "1d",
    "0x1p3",
    "\t4",
    "١٢",
    "-",
]
VALID_DATES = [
    "2021-09-14",
    " 2021-09-14 ",
    "2021-09-14T23:30:00.000",
    "2021-09-14 teatime",
]
INVALID_DATES = [
    None,
    "",
    "2021",
    "2021-9-14",
    "09/14/2021",
    "2022-02-30",
    "2021-09-145",
    "0000-01-01",
]


def apply(spark, column_fn, data_type, values):
    df = make_df(spark, f"value {data_type}", [(value,) for value in values])
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


def test_parses_valid_numbers_and_returns_null_for_invalid(spark):
    assert apply(spark, readable_number, "string", VALID_NUMBERS) == list(
        VALID_NUMBERS.values()
    )
    assert set(apply(spark, readable_number, "string", INVALID_NUMBERS)) == {None}


def test_negative_zero_is_normalized(spark):
    assert str(apply(spark, readable_number, "string", ["-0"])) == "[0.0]"


def test_only_numbers_below_zero_are_negative(spark):
    actual = apply(
        spark, is_negative_number, "string", [" -1", "-0", "5e-1", "--", "3", None]
    )
    assert list(map(bool, actual)) == [True, False, False, False, False, False]


def test_parses_valid_dates_and_returns_null_for_invalid(spark):
    assert set(apply(spark, readable_date, "string", VALID_DATES)) == {
        date(2021, 9, 14)
    }
    assert set(apply(spark, readable_date, "string", INVALID_DATES)) == {None}


def test_values_are_serialized_in_feed_format(spark):
    assert apply(spark, feed_date_text, "date", [date(2021, 1, 2)]) == [
        "2021-01-02T00:00:00.000"
    ]
    formatted = apply(spark, whole_number_text, "double", [0.9, 12345678.9, 1e22, None])
    assert formatted == ["0", "12345678", "1" + "0" * 22, None]


@pytest.mark.parametrize("digits", [0, 1, 2])
def test_rounding_matches_numpy(spark, digits):
    values = [4.25, 2.5, 7.5, 1.015, 0.545, *(np.arange(-400, 400) / 200).tolist()]
    rounded = apply(
        spark, lambda value: round_half_even(value, digits), "double", values
    )
    assert rounded == np.round(values, digits).tolist()


def test_clipping_preserves_nulls(spark):
    clipped = apply(
        spark,
        lambda v: clip_upper(clip_lower(v, 0), 100),
        "double",
        [-5, 7, 103.67, None],
    )
    assert clipped == [0, 7, 100, None]


def test_rates_require_non_null_value_and_positive_population(spark):
    rows = [(100, 578_759), (600_000, 578_759), (5, None), (5, 0), (5, -3), (None, 10)]
    rates_df = make_df(spark, "value double, population bigint", rows).select(
        rate_per_100k("value"), coverage_pct("value")
    )
    assert rates_df.collect() == [(17.28, 0.02), (103670.09, 100), *[(None, None)] * 4]


def test_median_of_odd_and_even_length_arrays(spark):
    medians_df = spark.range(1).select(
        array_median(lit([9.0, 1.0, 4.0]), 3),
        array_median(lit([9.0, 1.0, 4.0, 2.0]), 4),
    )
    assert medians_df.first() == (4, 3)
