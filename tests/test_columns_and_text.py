"""Test column renaming, column removal and text normalization."""

import hashlib
import json
import math
import sys
import unicodedata
from datetime import date

import pytest
from pyspark.sql import functions as F

from burnish.functions.hashing import fingerprint
from burnish.functions.headers import (
    clean_header,
    clean_name,
    unique_header,
    unique_names,
)
from burnish.operators import columns, text
from burnish.operators.labels import build_label_table, standardize_labels
from burnish.operators.lineage import add_row_hash
from tests.helpers import assert_rows, values


def _make_df_with_columns(spark, *names):
    return spark.range(1).select(
        *[F.lit(i).alias(name) for i, name in enumerate(names)]
    )


@pytest.mark.parametrize(
    "raw, expected",
    [
        ("First Name", "first_name"),
        ("customer id", "customer_id"),
        ("sign-up-date", "sign_up_date"),
        ("email", "email"),
        (" Total - Spend ($)\u00a0", "total_spend_"),
        ("Größe", "größe"),
        ("a.b`c", "abc"),
        ("# Orders", "orders"),
        ("_row_hash", "_row_hash"),
        ("?", "unnamed"),
    ],
)
def test_column_names_are_normalized(spark, raw, expected):
    assert columns.normalize_column_names(
        _make_df_with_columns(spark, raw)
    ).columns == [expected]


def test_duplicate_column_names_get_non_colliding_suffixes(spark):
    assert columns.deduplicate_column_names(
        _make_df_with_columns(spark, "a", "a", "a")
    ).columns == ["a", "a_2", "a_3"]
    assert columns.deduplicate_column_names(
        _make_df_with_columns(spark, "a", "a", "a_2")
    ).columns == ["a", "a_3", "a_2"]


def test_aliases_do_not_chain(spark):
    assert columns.apply_column_aliases(
        _make_df_with_columns(spark, "a", "b"), {"a": "b", "b": "c", "x": "y"}
    ).columns == ["b", "c"]


def test_standardized_names_are_unique_even_after_aliasing(spark):
    raw = _make_df_with_columns(spark, "Email", "Mail", "# Referrals", "Phone", "phone")
    aliases = {"mail": "email", "_referrals": "referral_count", "phone_2": "fax"}
    assert (
        columns.standardize_column_names(raw, aliases).columns
        == "email email_2 referral_count phone fax".split()
    )


def test_header_expressions_match_column_name_normalization(table):
    header = ["A", "a", " a_2", "a", "A-2", "", "%", "x\u2003-\ty", "Ünï ②"]
    cleaned = table("header array<string>", header).select(
        clean_header(F.col("header")).alias("header")
    )
    assert values(cleaned.select(unique_header(F.col("header")))) == [
        unique_names([clean_name(n) for n in header])
    ]


def test_drops_empty_and_sparse_columns_but_keeps_those_at_threshold(table):
    df = table(
        "full int, quarter int, half double, mostly int, nothing double",
        (1, None, None, None, None),
        (2, 1, math.nan, None, math.inf),
        (3, 1, 1.0, None, None),
        (4, 1, 1.0, 1, None),
    )
    assert columns.drop_empty_columns(df).columns == [
        "full",
        "quarter",
        "half",
        "mostly",
    ]
    assert columns.drop_sparse_columns(df).columns == ["full", "quarter", "half"]
    assert columns.drop_sparse_columns(df, threshold=0).columns == ["full"]
    assert (
        columns.drop_sparse_columns(columns.drop_empty_columns(df.limit(0))).columns
        == df.columns
    )


def test_removes_pii_columns_by_exact_name(spark):
    df = _make_df_with_columns(spark, "id", "SSN", "password", "passport")
    assert columns.remove_pii_columns(df, ["passport", "absent"]).columns == [
        "id",
        "SSN",
    ]


def test_trim_skips_numeric_and_metadata_columns(table):
    df = table(
        "`full.name` string, age bigint, _note string",
        ("\t\u00a0 A  b\x1f\u3000", 30, " x "),
        (None, 1, None),
    )
    assert text.trim_text(df).schema == df.schema
    assert_rows(text.trim_text(df), [("A  b", 30, " x "), (None, 1, None)])


def test_email_and_country_are_normalized_only_if_present(table):
    df = table("email string, country string", ("  User@EXAMPLE.com ", " us\t"))
    assert_rows(
        text.normalize_country(text.normalize_email(df)), [("user@example.com", "US")]
    )
    assert text.normalize_country(
        text.normalize_email(table("name string", "Ann"))
    ).columns == ["name"]


def test_nfkc_matches_python_on_every_assigned_character(table):
    assigned = [
        c
        for c in map(chr, range(sys.maxunicode))
        if unicodedata.category(c) not in ("Cn", "Cs", "Co")
    ]
    chunks = [
        "".join(assigned[start : start + 500]) for start in range(0, len(assigned), 500)
    ]
    normalized = values(text.normalize_unicode(table("v string", *chunks, "", None)))
    assert normalized == [
        *(unicodedata.normalize("NFKC", chunk) for chunk in chunks),
        "",
        None,
    ]


def test_replaces_control_characters_except_tab_and_line_feed(table):
    assert values(
        text.replace_control_characters(table("v string", "a\x00\r\x7fb\t\n"))
    ) == ["a   b\t\n"]


def test_null_tokens_match_entire_value(table):
    df = table("v string", " N/A ", "", "NA", " none yet", "?")
    assert values(text.null_tokens(df)) == [None, None, "NA", " none yet", "?"]
    assert values(text.null_tokens(df, tokens=[" ? "])) == [
        " N/A ",
        "",
        "NA",
        " none yet",
        None,
    ]
    assert values(text.null_tokens(df, tokens=[])) == values(df)


def test_null_tokens_support_special_characters(table):
    tokens = ["\\n", "it's", "${env:home}", "\\", "%\x00"]
    assert values(text.null_tokens(table("v string", *tokens, "n"), tokens=tokens)) == [
        None
    ] * 5 + ["n"]


def test_label_mappings_do_not_chain_and_unmapped_labels_are_unchanged(spark, table):
    labels = build_label_table(
        spark,
        {
            "country": {"usa": "x", " USA": "US", "us": "chained", "peru": None},
            "other": {},
        },
    )
    mapped = standardize_labels(
        table("country string", " Usa ", " Peru ", None), labels
    )
    assert_rows(mapped, [("US",), (" Peru ",), (None,)])


def test_normalizes_phone_numbers(table):
    # Synthetic phone numbers.
    cases = {
        "(202) 555-0100": "+12025550100",
        "1-202-555-0100": "+12025550100",
        "555-0100": "5550100",
        " +12": "+12",
        "none": None,
        None: None,
    }
    normalized = text.normalize_phones(table("phone string", *cases))
    assert (
        values(normalized)
        == values(text.normalize_phones(normalized))
        == list(cases.values())
    )
    assert values(
        text.normalize_phones(table("phone bigint", 2025550100), country_code="+44")
    ) == ["+442025550100"]


def test_parses_currency(table):
    cases = {
        "$1,234.50": 1234.5,
        "($5)": -5,
        "1.5K": 1500,
        "(2m)": -2e6,
        "-": None,
        "1.2.3": None,
        "free": None,
    }
    parsing_quirks = {
        "1.234,56": 1.23456,
        "1e3": 13,
        "100 rub": 1e11,
        "$(5)": 5,
        "(-5)": 5,
    }
    cases |= parsing_quirks
    assert values(text.parse_currency(table("revenue string", *cases))) == list(
        cases.values()
    )
    assert values(text.parse_currency(table("revenue double", 1e21))) == [1e21]


def test_row_hash_matches_sha256_of_sorted_json(table):
    row = {"z": 'a"\\/\x00\x7f\b\f\n\r\té😀', "b": None, "é": 3, "a.b": True, "n": 1.5}
    df = table(
        "z string, b string, `é` bigint, `a.b` boolean, n double", tuple(row.values())
    )
    expected = hashlib.sha256(json.dumps(row, sort_keys=True).encode()).hexdigest()
    assert values(add_row_hash(df)) == [expected]


@pytest.mark.parametrize(
    "digest", [add_row_hash, lambda df: df.select(fingerprint(df.schema))]
)
def test_digests_distinguish_same_value_in_different_columns(table, digest):
    rows = [
        ("x", None, None, None),
        (None, "x", None, None),
        ("x", "", None, None),
        ("", "x", None, None),
    ]
    rows += [
        ("", "", {"k": 1}, None),
        ("", "", {"k": 2}, None),
        ("", "", {"k": 2}, date(2024, 1, 1)),
    ]
    df = table("a string, b string, m map<string,int>, d date", *rows, *rows)
    assert len(set(values(digest(df)))) == len(rows)
