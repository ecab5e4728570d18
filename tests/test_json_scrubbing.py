"""Tests that the Spark and Python JSON scrubbers give the same results. All documents and PII are synthetic."""

import json

from pyspark.sql import functions as F

from burnish.functions import json_python
from burnish.operators.nested import remove_nested_pii
from burnish.settings import PII_NAMES

SIMPLE_JSON_DOCS = [
    "{ }",
    '{"a": [], "b": { }, "": ""}',
    '{"a" : "x: [y], {z}", "b"\n:\t[1 , -2.5E+3, true, [false, {"c": null}]] }',
    '{"città": "Zürich\u00a0😀", "n": 0.10}',
]
EDGE_CASE_JSON_DOCS = [
    None,
    "",
    "[1]",
    '{"a": 1} trailing',
    '{"a": NaN}',
    '{"a": 1, "a": [2, 3]}',
    '{"a": [null, 1]}',
    '{"note": "no ssn here"}',
    '{" Credit Card ": {"last": 4}, "list": [{"SSN": 1, "kept": 2}]}',
    '{"\\u0073sn": 1, "quote": "a \\" b"}',
]


def test_spark_and_python_paths_return_same_documents_and_counts(table):
    df = table("original string", *SIMPLE_JSON_DOCS, *EDGE_CASE_JSON_DOCS).withColumn(
        "extras", F.col("original")
    )
    python_result = json_python.without_keys(F.col("original"), PII_NAMES)
    for row in (
        remove_nested_pii(df, "extras").withColumn("expected", python_result).collect()
    ):
        expected_json, removed_count, value_count = row.expected or (None, None, None)
        assert (row.removed_count, row.value_count) == (
            removed_count,
            value_count,
        ), row.original
        assert json.loads(row.extras or "null") == json.loads(expected_json or "null")
        # The Python path writes compact JSON, so preserved whitespace shows the document was not reserialized.
        assert row.original not in SIMPLE_JSON_DOCS or row.extras == row.original
