"""Functions for parsing numbers and monetary amounts from strings."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnish.functions.text import fold

INTEGER_PATTERN = r"^[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"^[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Multipliers for the suffixes of monetary amounts.
MAGNITUDES = {"k": 1e3, "m": 1e6, "b": 1e9}


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return F.when(F.abs(number) < math.inf, number)


def parse_number(text: Column) -> Column:
    """Parse a finite ASCII decimal as a double, or return null. A plain cast would also accept "25f"."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite(text.try_cast("double")))


def parse_integer(text: Column) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer, or return null."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_money(text: Column) -> Column:
    """Parse amounts such as "$1,234.50", "(5)" and "1.5K".

    Symbols and separators are ignored, and enclosing parentheses indicate a negative amount. Locales
    and exponents are not supported: the decimal separator is always ".".
    """
    normalized = fold(text)
    amount = F.btrim(normalized, F.lit("()"))
    suffix = F.right(amount, F.lit(1))
    multiplier = F.coalesce(
        *[F.when(suffix == letter, factor) for letter, factor in MAGNITUDES.items()],
        F.lit(1.0)
    )
    sign = F.when(normalized.like("(%)"), -1.0).otherwise(1.0)
    return finite(
        F.regexp_replace(amount, r"[^0-9.\-]", "").try_cast("double")
        * multiplier
        * sign
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true for each row, treating null as false."""
    terms = [F.when(condition, 1).otherwise(0) for condition in conditions] or [
        F.lit(0)
    ]
    # Pairwise summation keeps the expression tree shallow on tables with thousands of columns.
    while len(terms) > 1:
        terms = [*terms[2:], terms[0] + terms[1]]
    return terms[0]
