"""Tests for validation errors and warnings on a raw table. All customer data is synthetic."""

import pytest

from burnish.operators.validation import validate
from burnish.settings import Settings

SCHEMA = "customer_id string, email string, signup_date string, country string, age bigint, revenue double"
CUSTOMERS = [
    ("K1", "ida@example.org", "2022-04-09", "NO", 61, 40.0),
    ("K2", "é+tag@example.org", "2023-11-30", "KE", 29, 310.0),
    ("K3", None, "2024-02-29", "NA", 38, 95.5),
]


def test_valid_table_passes_without_findings(table):
    report = validate(table(SCHEMA, *CUSTOMERS))
    assert report.passed and report.summary() == "passed with 0 errors, 0 warnings"


def test_empty_table_reports_single_error(spark, table):
    for df in (table(SCHEMA), table("other int"), spark.range(3).drop("id")):
        assert (
            validate(df).errors == ["the table is empty"] and not validate(df).warnings
        )


@pytest.mark.parametrize("absent", [["email"], ["country", "email"]])
def test_missing_required_columns_fail_but_other_checks_still_run(table, absent):
    report = validate(table(SCHEMA, *CUSTOMERS, CUSTOMERS[0]).drop(*absent))
    assert not report.passed
    assert (
        report.errors == [f"required columns are absent: {', '.join(absent)}"]
        and len(report.warnings) == 1
    )


def test_required_column_names_are_case_sensitive(table):
    assert not validate(table(SCHEMA.replace("country", "Country"), *CUSTOMERS)).passed


def test_duplicates_warn_without_failing(table):
    report = validate(table(SCHEMA, *CUSTOMERS, CUSTOMERS[2]))
    assert report.passed and report.warnings == [
        "1 rows (25.0%) duplicate an earlier row"
    ]


def test_sparse_column_warning_includes_column_name(table):
    report = validate(
        table(SCHEMA + ", fax string", *[(*row, None) for row in CUSTOMERS])
    )
    assert report.passed and report.warnings == ["3 rows (100.0%) are missing fax"]


def test_invalid_email_warning_includes_count_and_first_three_examples(table):
    emails = ["no-at", "a@example.co.uk", " a@example.com", "a@example.com\n"]
    rows = [
        (f"K{i}", email, "2023-01-01", "US", 30, 1.0, -i)
        for i, email in enumerate(emails)
    ]
    (warning,) = validate(
        table(SCHEMA + ", n int", *rows), Settings(row_ids=["n"])
    ).findings
    assert warning.row_count == 4 and str(emails[:0:-1]) in warning.message


def test_outlier_warning_includes_count_and_mean(table):
    rows = [
        (f"K{i}", None, "2023-01-01", "US", 30, 999_999.0 if i == 0 else 100.0)
        for i in range(23)
    ]
    outliers = [
        finding
        for finding in validate(table(SCHEMA, *rows)).findings
        if finding.check_name == "outliers"
    ]
    assert [(finding.field_name, finding.row_count) for finding in outliers] == [
        ("revenue", 1)
    ]
    assert "mean 43573.87" in outliers[0].message


def test_outlier_counts_include_duplicate_rows_for_every_column_of_wide_table(spark):
    df = spark.range(200).selectExpr(
        "id", *[f"if(id <= {i % 3}, 1000000, id % 7) AS n{i}" for i in range(70)]
    )
    counts = {
        (finding.check_name, finding.field_name): finding.row_count
        for finding in validate(df.union(df)).findings
    }
    assert counts["duplicate_rows", ""] == 200
    assert [counts["outliers", f"n{i}"] for i in range(70)] == [
        2 * (i % 3 + 1) for i in range(70)
    ]
