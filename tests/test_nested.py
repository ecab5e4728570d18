"""Tests for flattening nested values and removing nested PII. All PII is synthetic."""

import pytest
from pyspark.sql import functions as F

from burnish.functions import json_python
from burnish.functions.json_text import group_leaves_by_schema
from burnish.operators import nested
from tests.helpers import assert_rows, values


def test_flatten_infers_leaf_types_from_all_rows_and_preserves_rows(table):
    documents = [
        '{"a": {"B c": 1}, "n": 1, "mixed": 1, "tags": ["x"], "list": [1], "big": 1, "ok": true, "a-b": null}',
        '{"n": 1.5, "mixed": "x", "tags": [], "big": 12345678901234567890}',
        "[1]",
        "{bad",
        None,
    ]
    flat_df = nested.flatten_nested(table("p string", *documents))
    assert dict(flat_df.dtypes) == {
        "p": "string",
        "p_a-b": "string",
        "p_a_b_c": "bigint",
        "p_big": "double",
        "p_list": "string",
        "p_mixed": "string",
        "p_n": "double",
        "p_ok": "boolean",
        "p_tags": "array<string>",
    }
    assert values(flat_df, "p") == documents
    assert_rows(
        flat_df.select("p_a_b_c", "p_mixed", "p_list"),
        [(1, "1", "[1]"), (None, "x", None), *[(None,) * 3] * 3],
    )


def test_flatten_does_not_overwrite_existing_columns(table):
    flat_df = nested.flatten_json(
        table("p string, p_a string", ('{"a": "inner", "it\'s `q`": 1}', "outer")), "p"
    )
    assert flat_df.drop("p").first().asDict() == {
        "p_a": "outer",
        "p_a_2": "inner",
        "p_it's_`q`": 1,
    }


def test_json_column_detection_checks_all_rows(table):
    df = table("late string, plain string", *[("x", "a {b}")] * 50, ("\u00a0{", None))
    assert nested.detect_json_columns(df) == ["late"]


def test_flattens_structs_and_maps(table):
    df = table(
        "s struct<`Geo Point`: struct<lat: double>>, m map<string,int>",
        ({"Geo Point": {"lat": 1.5}}, {"k": 2}),
    )
    assert nested.flatten_nested(df).drop("s", "m").first().asDict() == {
        "s_geo_point_lat": 1.5,
        "m_k": 2,
    }


def test_leaf_count_is_unlimited(spark):
    assert (
        len(
            nested.discover_leaves(
                spark.range(10_050).selectExpr("to_json(map(id, 1)) AS p"), "p"
            )
        )
        == 10_050
    )


@pytest.mark.parametrize("depth", [5, 1100, 30_000])
def test_nesting_depth_is_unlimited(table, depth):
    df = table(
        "id int, p string",
        (1, '{"visits": 3, "a":' + '{"a":' * depth + '{"ssn": 0}' + "}" * (depth + 1)),
    )
    assert sorted(values(nested.build_leaf_catalog(df, "p", "id"), "leaf_name")) == [
        f"p{'_a' * (depth + 1)}_ssn",
        "p_visits",
    ]
    assert nested.remove_nested_pii(df, "p").first()[2:] == (1, 1)


def test_typical_documents_flatten_natively_and_match_python_parser(table, monkeypatch):
    documents = [
        '{"b": {"Z.z": null, "y": {"x": {"w": -2.5}}}, " A ": "\\u00e9\\ud83d\\ude00\\n", "e": {}, "t": true}',
        '{"l": [], "n": [[{"k": 1}], "x"], "o": ["x"], "why?": {"": 123456789012}, "T": {"u": 1}, "t": "${x}"}',
    ]
    # A duplicate key forces a fallback to the Python parser.
    duplicate_key_docs = [text[:-1] + ', "z": {}, "z": {}}' for text in documents]
    expected = (
        nested.flatten_json(table("p string", *duplicate_key_docs), "p")
        .drop("p")
        .collect()
    )
    monkeypatch.setattr(
        json_python, "leaf_texts", lambda *_: F.lit(None).cast("array<string>")
    )
    assert (
        nested.flatten_json(table("p string", *documents), "p").drop("p").collect()
        == expected
    )


def test_documents_with_same_schema_form_one_group(spark):
    df = spark.range(1000).selectExpr("to_json(map('a\"b', id)) AS p")
    assert values(group_leaves_by_schema(df, F.col("p"))) == [1000]
    assert sorted(values(nested.flatten_json(df, "p"))) == list(range(1000))


def test_detects_pii_in_parent_keys_and_array_elements(table):
    df = table(
        "p string", '{"SSN": {"last": 1}, "cards": [{"Credit Card": 1}], "city": "ssn"}'
    )
    leaves = nested.discover_leaves(df, "p", personal_keys=["ssn", "credit_card"])
    assert {leaf.name: leaf.personal for leaf in leaves} == {
        "ssn_last": True,
        "cards": True,
        "city": False,
    }
    struct_df = table(
        "s struct<ssn: int, cards: array<struct<credit_card: int>>, city: string>", None
    )
    assert nested.find_pii_struct_columns(struct_df, "s") == ["s_ssn", "s_cards"]


def test_pii_removal_preserves_numeric_literals(table):
    df = table(
        "p string", '{"n": [0.10000000000000000001, 1E400], "password": "x", "pin": 1}'
    )
    assert_rows(
        nested.remove_nested_pii(df, "p", ["pin"]),
        [('{"n":[0.10000000000000000001,1E400]}', 2, 2)],
    )


def test_malformed_documents_do_not_fail_the_task(table):
    df = table("p string", '{"half": "\\ud800"}', '{"a":' * 200_000)
    assert values(nested.flatten_json(df, "p")) == ["�", None]
