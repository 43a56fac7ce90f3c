"""Temperature parsing, unit conversion and validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The range of air temperatures, in Celsius, that a working sensor can report.
MIN_PLAUSIBLE_CELSIUS = -90.0
MAX_PLAUSIBLE_CELSIUS = 60.0

# ASCII digits with an optional sign, decimal point and exponent. A bare cast would also accept
# NaN, Infinity, hexadecimal numbers and suffixes like 1.5f.
_NUMBER_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"


def parse_finite_number_sql(text_expr: str) -> str:
    """Build SQL that parses a string as a finite double, returning null for invalid input."""
    number_expr = f"try_cast({text_expr} AS DOUBLE)"
    return f"IF({text_expr} RLIKE r'{_NUMBER_PATTERN}' AND abs({number_expr}) < double('inf'), {number_expr}, NULL)"


def celsius_to_fahrenheit_sql(celsius: str) -> str:
    return f"round({celsius} * 1.8D + 32, 2)"


def fahrenheit_to_celsius_sql(fahrenheit: str) -> str:
    return f"round(({fahrenheit} - 32) / 1.8D, 2)"


def units_agree_sql(celsius: str, fahrenheit: str, tolerance: float) -> str:
    """Build a SQL predicate checking that two values differ by at most ``tolerance`` degrees Fahrenheit."""
    lower_bound, upper_bound = (
        f"{celsius} * 1.8D + {32.0 + delta}D" for delta in (-tolerance, tolerance)
    )
    return f"({fahrenheit} >= {lower_bound} AND {fahrenheit} <= {upper_bound})"


def is_finite(column: str) -> Column:
    """Return a predicate that is false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(column) < float("inf")


def is_plausible(column: str) -> Column:
    return F.col(column).between(MIN_PLAUSIBLE_CELSIUS, MAX_PLAUSIBLE_CELSIUS)
