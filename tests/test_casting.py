"""Test type casting, date parsing, time zone normalization and derived features."""

import math
from datetime import UTC, date, datetime, timedelta

import pytest

from burnish.operators.casting import cast_types, normalize_time_zones
from burnish.operators.date_guessing import guess_dates
from burnish.operators.enrichment import add_age_bucket, add_tenure, flag_high_value
from burnish.settings import Settings
from tests.helpers import assert_rows, values


def test_casts_whole_numbers_to_integers_without_precision_loss(table):
    result = cast_types(
        table("age string", " 3", "3.0", "3e1", "x", "25f", "9007199254740993")
    )
    assert result.dtypes == [("age", "bigint")]
    assert values(result) == [3, 3, 30, None, None, 9007199254740993]
    assert values(cast_types(table("age double", 3.0, math.nan))) == [3, None]


def test_fractional_value_widens_integer_column_with_warning(table, caplog):
    result = cast_types(table("age string", "3", "3.5"))
    assert result.dtypes == [("age", "double")] and values(result) == [3.0, 3.5]
    assert "age is declared as integer" in caplog.text


@pytest.mark.parametrize("declared", ["int", "long", "Int64", "smallint"])
def test_integer_types_do_not_truncate_fractions(table, declared):
    df = table("a double, b string", (17.5, "34.0"))
    assert_rows(cast_types(df, {"a": declared, "b": declared}), [(17.5, 34)])


def test_settings_accept_pandas_dtypes_and_strftime_formats():
    types = {
        "age": "Int64",
        "revenue": "float64",
        "signup_date": "datetime64[ns]",
        "is_active": "bool",
    }
    formats = ["%Y-%m-%d", "%d/%m/%Y", "%m-%d-%Y", "%Y%m%d"]
    assert (
        Settings(
            column_types={"customer_id": "str", "email": "string", **types},
            date_formats=formats,
        )
        == Settings()
    )
    assert Settings(date_formats=["%d %b %yT%H:%M"]).date_formats == ["d MMM yy'T'H:mm"]


def test_casts_booleans(table):
    result = cast_types(
        table("is_active string", "Yes", " T", "1", "n", "0", "1.0", "on", None)
    )
    assert values(result) == [True, True, True, False, False, None, None, None]
    assert values(cast_types(table("is_active int", 1, 0, 2))) == [True, False, None]


def test_any_spark_type_can_be_declared(table):
    result = cast_types(
        table("a string, b int", ("1.25", 7), ("x", 300)),
        {"a": "float", "b": "tinyint", "c": "int"},
    )
    assert_rows(result, [(1.25, 7), (None, None)])


def test_all_date_formats_parse_to_same_date(table):
    strings = table(
        "signup_date string",
        "2023-1-5",
        "05/01/2023",
        "01-05-2023",
        "20230105",
        "2023-01-05T05:30:00+05:30",
    )
    typed_values = [
        ("bigint", 20230105),
        ("date", date(2023, 1, 5)),
        ("timestamp", datetime(2023, 1, 5, tzinfo=UTC)),
    ]
    for df in (
        strings,
        *(
            table(f"signup_date {data_type}", value)
            for data_type, value in typed_values
        ),
    ):
        assert set(values(cast_types(df))) == {datetime(2023, 1, 5)}


def test_ambiguous_dates_prefer_format_matching_entire_column(table):
    def parse_months(*texts):
        result = cast_types(
            table("signup_date string", *texts), date_formats=["d/M/yyyy", "M/d/yyyy"]
        )
        return [ts and ts.month for ts in values(result)]

    assert parse_months("1/2/2023", "12/25/2023", None) == [1, 12, None]
    assert parse_months("1/2/2023", "25/12/2023") == [2, 12]
    assert parse_months("1/2/2023", "25/12/2023", "12/25/2023") == [2, 12, 12]


def test_date_formats_support_literals_and_times(table):
    result = cast_types(
        table("signup_date string", "10 Mar 2024 at 02:30"),
        date_formats=["d MMM yyyy 'at' HH:mm"],
    )
    assert values(result) == [datetime(2024, 3, 10, 2, 30)]


def test_time_zone_conversion_handles_daylight_saving(table):
    df = table("at string", "2024-11-03T05:30:00Z", "2024-11-03 06:30:00")
    assert (
        values(normalize_time_zones(df, ["at"], "America/New_York"))
        == [datetime(2024, 11, 3, 1, 30)] * 2
    )
    assert normalize_time_zones(df, ["at", "absent"]).dtypes == [
        ("at", "timestamp_ntz")
    ]


def test_parses_free_form_dates(table):
    cases = {
        "2022-03-03": (datetime(2022, 3, 3), "configured"),
        "March 3rd, 2022": (datetime(2022, 3, 3), "month_name"),
        "Tuesday, 7 Feb 2023 10:15": (datetime(2023, 2, 7, 10, 15), "month_name"),
        "5-Jan-23": (datetime(2023, 1, 5), "month_name"),
        "Jan 5, 2023 12:30 AM": (datetime(2023, 1, 5, 0, 30), "month_name"),
        "5 January 2023 at 9pm": (datetime(2023, 1, 5, 21), "month_name"),
        "2024-07-01 23:30:00 -0800": (datetime(2024, 7, 2, 7, 30), "year_first"),
        "2024-07-01T04:00+05:30": (datetime(2024, 6, 30, 22, 30), "year_first"),
        "2024/07/01 18:45:01.25": (
            datetime(2024, 7, 1, 18, 45, 1, 250000),
            "year_first",
        ),
        "2024/07/01 25:00": (None, "unreadable"),
        "09-SEPT-2021": (datetime(2021, 9, 9), "month_name"),
        "2022.11.09": (datetime(2022, 11, 9), "year_first"),
        "20231301": (datetime(2023, 1, 13), "year_day_month"),
        "12/25/2023": (datetime(2023, 12, 25), "month_first"),
        "25-12-99": (datetime(1999, 12, 25), "day_first"),
        "44927": (datetime(2023, 1, 1), "spreadsheet_day"),
        "1700000000": (datetime(2023, 11, 14, 22, 13, 20), "unix_seconds"),
        "1700000000500": (
            datetime(2023, 11, 14, 22, 13, 20, 500000),
            "unix_milliseconds",
        ),
        "30 February 2023": (None, "unreadable"),
        "maybe 3 2022": (None, "unreadable"),
        "March 2022": (None, "unreadable"),
        "0000-00-00": (None, "unreadable"),
        " n/a": (None, "missing"),
    }
    df = table(
        "id int, source string, day string",
        *[(i, "a", text) for i, text in enumerate(cases)],
    )
    assert [
        row[2:] for row in sorted(guess_dates(df, "day", ["source"], "id").collect())
    ] == list(cases.values())


def test_infers_day_month_order_per_source(table):
    rows = [
        (1, "us", "03.04.2022"),
        (2, "us", "12-25-2022"),
        (3, "eu", "03.04.2022"),
        (4, "eu", "25/12/2022"),
    ]
    parsed = guess_dates(
        table("id int, source string, day string", *rows), "day", ["source"], "id"
    )
    assert [row.day.month for row in sorted(parsed.collect())] == [3, 12, 4, 12]


@pytest.mark.parametrize(
    "as_of", [datetime(2024, 3, 11), datetime(2024, 3, 10, 12, 0, 0, 5)]
)
def test_tenure_counts_whole_days_rounded_down(table, as_of):
    deltas = [
        timedelta(hours=hours, microseconds=micros)
        for hours in (-24, -2, 0, 2, 24, 9600)
        for micros in (-1, 0, 1)
    ]
    df = table("signup_date timestamp_ntz", *[as_of - delta for delta in deltas], None)
    assert values(add_tenure(df, as_of)) == [*(delta.days for delta in deltas), None]


def test_age_buckets_are_left_closed(table):
    ages = table("age double", 0.0, 17.9, 18.0, 34.9, 65.0, 120.0, -1.0, math.nan, None)
    assert values(add_age_bucket(ages)) == [
        "<18",
        "<18",
        "18-24",
        "25-34",
        "65+",
        None,
        None,
        None,
        None,
    ]


def test_high_value_uses_interpolated_percentile(table):
    assert values(
        flag_high_value(table("revenue double", 75.0, 100.0, 250.0, None))
    ) == [False, False, True, False]
    assert values(flag_high_value(table("spend int", 1, 5, 5, 5), "spend", 0.5)) == [
        False,
        True,
        True,
        True,
    ]
    assert values(flag_high_value(table("revenue double", None, math.nan))) == [
        False,
        False,
    ]


def test_skips_features_when_source_columns_are_missing(table):
    assert flag_high_value(add_age_bucket(add_tenure(table("id int", 1)))).columns == [
        "id"
    ]
