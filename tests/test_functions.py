"""Tests for column expressions using hand-picked inputs."""

import math

from pyspark.sql import functions as F

from staplewatch.functions.hashing import fingerprint
from staplewatch.functions.numbers import finite_or_null, pct_change, positive_or_null
from staplewatch.functions.units import price_per_kilogram
from tests.odd_rows import INVALID_UNITS


def evaluate_expression(spark, expression, dtype: str, inputs) -> list:
    """Evaluate the expression on a column ``x`` of input values and return the results."""
    df = spark.createDataFrame([(value,) for value in inputs], f"x {dtype}")
    return [row[0] for row in df.select(expression).collect()]


def test_price_per_kilogram_converts_kg_units(spark):
    expected = {
        "KG": 120,
        "40 KG": 3,
        "2.5 KG": 48,
        " 40 KG": 3,
        "40  KG": 3,
        "1e1 KG": 12,
    }
    expected |= {
        "-4 KG": -30,
        "+4. KG": 30,
        ".5 KG": 240,
        "4 KG KG": 30,
        "1 KG2 KG": 10,
    }
    assert evaluate_expression(
        spark, price_per_kilogram(F.lit(120.0), "x"), "string", expected
    ) == [*expected.values()]


def test_price_per_kilogram_is_null_for_unsupported_units(spark):
    units = [
        *INVALID_UNITS,
        None,
        "Bunch",
        "2 x 40 KG",
        "9" * 400 + " KG",
        "4f KG",
        "٤ KG",
        "1e KG",
    ]
    assert evaluate_expression(
        spark, price_per_kilogram(F.lit(120.0), "x"), "string", units
    ) == [None] * len(units)


def test_price_per_kilogram_converts_only_finite_prices(spark):
    prices = [8.0, 0.0, -8.0, math.nan, math.inf, -math.inf, None]
    prices_per_kg = evaluate_expression(
        spark, price_per_kilogram("x", F.lit("4 KG")), "double", prices
    )
    assert prices_per_kg == [2, 0, -2, None, None, None, None]


def test_finite_or_null_and_positive_or_null_preserve_valid_values(spark):
    values = [1.7e308, 5e-324, 0.0, -0.1]
    assert evaluate_expression(spark, finite_or_null("x"), "double", values) == values
    assert evaluate_expression(spark, positive_or_null("x"), "double", values) == [
        1.7e308,
        5e-324,
        None,
        None,
    ]


def test_pct_change_is_null_for_zero_or_null_base(spark):
    changes = evaluate_expression(
        spark, pct_change(F.lit(30.0), "x"), "double", [20.0, -20.0, 0.0, None]
    )
    assert changes == [50, -250, None, None]


def test_fingerprint_distinguishes_null_positions(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "a"), ("a", None)], "x string, y string"
    )
    assert df.select(fingerprint(["x", "y"])).distinct().count() == 2
