"""Test that the fast-path numeric check for CSV rows is consistent with type inference."""

import pytest
from pyspark.sql import functions as F

from burnish.functions.csv_text import are_plain_numbers_sql, inferred_type

PLAIN_NUMBERS = [
    None,
    "7",
    " -7 ",
    "+7",
    "1.",
    ".5",
    "1e3",
    "-2.5E-3",
    "9223372036854775808",
]
EDGE_CASE_NUMBERS = [
    " ",
    "+",
    ".",
    "e",
    "1e",
    "1 2",
    "1-",
    "1e999",
    "25f",
    "25d",
    "0x1p3",
    "\t7",
    "7\n",
    "7\x00",
    "inf",
    "NaN",
    "٣",
]


@pytest.mark.parametrize(
    "kind, fitting",
    [("bigint", {"empty", "bigint"}), ("double", {"empty", "bigint", "double"})],
)
def test_plain_number_check_matches_type_inference(table, kind, fitting):
    is_plain_expr = F.expr(
        are_plain_numbers_sql({"'1'": "1", "text": f"try_cast(text AS {kind})"})
    ).alias("is_plain")
    result = (
        table("text string", *PLAIN_NUMBERS, *EDGE_CASE_NUMBERS)
        .groupBy("text", is_plain_expr)
        .agg(inferred_type(F.col("text")))
    )
    for text, is_plain, inferred in result.collect():
        assert is_plain == (inferred in fitting), text
