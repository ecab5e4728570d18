"""Heuristic fallback parsing for dates that match no configured format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.dates import DATE_FORMATS, parse_time
from burnish.functions.text import fold, null_if_token
from burnish.operators.groups import add_group_aggregates
from burnish.schema import column

_MONTHS = "jan,feb,mar,apr,may,jun,jul,aug,sep,oct,nov,dec"
_MONTH_NAME_PATTERN = (
    r"(?<![a-z])(?:jan(?:uary)?|feb(?:ruary)?|mar(?:ch)?|apr(?:il)?|may|june?|july?|aug(?:ust)?"
    r"|sep(?:t|tember)?|oct(?:ober)?|nov(?:ember)?|dec(?:ember)?)(?![a-z])"
)
_YEAR_PATTERN = r"(?:19|20)\d\d"
_DATE_END_PATTERN = r"(?:\z|[ t,])"
_YEAR_FIRST_PATTERN = (
    rf"^({_YEAR_PATTERN})(?:[-./ ](\d\d?)[-./ ](\d\d?)|(\d\d)(\d\d)){_DATE_END_PATTERN}"
)
_YEAR_LAST_PATTERN = (
    rf"^(\d\d?)[-./ ](\d\d?)[-./ ]({_YEAR_PATTERN}|\d\d){_DATE_END_PATTERN}"
)
# Capture groups: hours, minutes, seconds and am/pm, then the sign, hours and minutes of the UTC offset.
_TIME_PATTERN = (
    r"(?<![\d:+-])(\d\d?)(?::(\d\d)(?::(\d\d(?:\.\d+)?))?|(?= ?[ap]\.?m\b)) ?(?:([ap])\.?m\b\.?)?"
    r" ?(?:z\b|utc|gmt)? ?(?:([+-])(\d\d?):?(\d\d)?(?!\d))?"
)

# Two-digit years at or above this value map to the 1900s, as in POSIX.
_CENTURY_PIVOT = 69


def _make_midnight_timestamp(year: Column, month: Column, day: Column) -> Column:
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))


def _extract_int_groups(text: Column, pattern: str, groups: str) -> Column:
    """Extract the regex capture `groups` as an array of integers, or null if the text does not match."""
    parts = F.split(
        F.regexp_replace(F.regexp_substr(text, F.lit(pattern)), pattern, groups), " "
    )
    return parts.try_cast("array<int>")


def _expand_two_digit_year(year: Column) -> Column:
    return year + F.when(year < _CENTURY_PIVOT, 2000).when(year < 100, 1900).otherwise(
        0
    )


def _parse_month_name_date(text: Column) -> Column:
    """Parse a date with a month name. Without a four-digit year, assume day then year, as in 5-Jan-23."""
    month = F.find_in_set(
        F.left(F.regexp_substr(text, F.lit(_MONTH_NAME_PATTERN)), F.lit(3)),
        F.lit(_MONTHS),
    )
    years, short_numbers = (
        F.regexp_extract_all(text, F.lit(rf"(?<!\d){pattern}(?!\d)"), 0)
        for pattern in (_YEAR_PATTERN, r"\d\d?")
    )
    year = F.coalesce(
        F.get(years, 0),
        F.when(F.length(F.get(short_numbers, 1)) == 2, F.get(short_numbers, 1)),
    )
    return _make_midnight_timestamp(
        _expand_two_digit_year(year.try_cast("int")),
        month,
        F.get(short_numbers, 0).try_cast("int"),
    )


def _parse_time_of_day_micros(text: Column) -> Column:
    """Parse the time of day as microseconds since midnight UTC: 0 if absent, null if invalid."""
    am_pm, sign = (F.regexp_extract(text, _TIME_PATTERN, group) for group in (4, 5))
    hour, minute, second, offset_hours, offset_minutes = (
        F.zeroifnull(
            F.regexp_extract(text, _TIME_PATTERN, group).try_cast("decimal(8,6)")
        )
        for group in (1, 2, 3, 6, 7)
    )
    hour = (
        F.when((am_pm == "a") & (hour == 12), 0)
        .when((am_pm == "p") & (hour < 12), hour + 12)
        .otherwise(hour)
    )
    offset = F.when(sign == "-", -1).otherwise(1) * (offset_hours * 60 + offset_minutes)
    is_valid = (
        (hour < 24)
        & (minute < 60)
        & (second < 60)
        & (offset_hours <= 18)
        & (offset_minutes < 60)
    )
    return F.when(
        is_valid, ((hour * 60 + minute - offset) * 60 + second) * 10**6
    ).cast("bigint")


def _parse_epoch_offset(epoch: str, unit: str, text: Column, pattern: str) -> Column:
    elapsed = F.when(text.rlike(rf"^{pattern}\z"), text.try_cast("bigint"))
    return F.timestamp_add(unit, elapsed, F.lit(epoch).cast("timestamp_ntz"))


def _make_parse_result(timestamp: Column, method: str) -> Column:
    return F.when(
        timestamp.isNotNull(),
        F.struct(timestamp.alias("time"), F.lit(method).alias("method")),
    )


def _first_valid_parse(
    text: Column, year_last: Column, prefers_month_first: Column
) -> Column:
    """Return (time, method) from the first parser that yields a valid date. `text` must have no time of day."""
    first_part = year_last[0]
    second_part = year_last[1]
    year = _expand_two_digit_year(year_last[2])
    month_first = _make_midnight_timestamp(year, first_part, second_part)
    year_first = _extract_int_groups(text, _YEAR_FIRST_PATTERN, "$1 $2$4 $3$5")
    return F.coalesce(
        _make_parse_result(_parse_month_name_date(text), "month_name"),
        _make_parse_result(
            _make_midnight_timestamp(year_first[0], year_first[1], year_first[2]),
            "year_first",
        ),
        _make_parse_result(
            _make_midnight_timestamp(year_first[0], year_first[2], year_first[1]),
            "year_day_month",
        ),
        _make_parse_result(F.when(prefers_month_first, month_first), "month_first"),
        _make_parse_result(
            _make_midnight_timestamp(year, second_part, first_part), "day_first"
        ),
        _make_parse_result(month_first, "month_first"),
        _make_parse_result(
            _parse_epoch_offset("1899-12-30", "DAY", text, r"[2-5]\d{4}"),
            "spreadsheet_day",
        ),
        _make_parse_result(
            _parse_epoch_offset("1970-01-01", "SECOND", text, r"1\d{9}"), "unix_seconds"
        ),
        _make_parse_result(
            _parse_epoch_offset("1970-01-01", "MILLISECOND", text, r"1\d{12}"),
            "unix_milliseconds",
        ),
    )


def guess_dates(
    df: DataFrame,
    name: str,
    source_keys: Sequence[str],
    row_id: str,
    formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Parse a string column as UTC timestamps and record the parsing method in <name>_method.

    If no format matches, heuristics cover English month names, other separators, swapped day and month,
    spreadsheet serial dates and Unix timestamps. The time of day and any numeric UTC offset are applied.
    Ambiguous day/month order is resolved by a majority vote of the unambiguous dates in the same
    `source_keys` group. Invalid dates and times become null.
    """
    text = F.col("_text")
    year_last = F.col("_year_last")
    parsed_df = df.withColumns(
        {
            "_time": parse_time(column(name), formats),
            "_text": fold(null_if_token(column(name))),
        }
    )
    parts_df = parsed_df.withColumn(
        "_year_last", _extract_int_groups(text, _YEAR_LAST_PATTERN, "$1 $2 $3")
    )
    month_first_vote = (year_last[1] > 12).cast("int") - (year_last[0] > 12).cast("int")
    votes_df = add_group_aggregates(
        parts_df, source_keys, row_id, _votes=(F.sum, month_first_vote)
    )

    def add_time_of_day(parsed_date: Column) -> Column:
        timestamp = F.timestamp_add(
            "MICROSECOND", _parse_time_of_day_micros(text), parsed_date["time"]
        )
        return F.when(timestamp.isNotNull(), parsed_date.withField("time", timestamp))

    # Wrapping the rarely needed fallbacks in a lambda keeps them out of the generated per-row code.
    date_text = F.array(F.trim(F.regexp_replace(text, _TIME_PATTERN, " ")))
    parsed_dates = F.transform(
        date_text, lambda x: _first_valid_parse(x, year_last, F.col("_votes") > 0)
    )
    fallback = F.transform(parsed_dates, add_time_of_day)[0]
    resolved_df = votes_df.withColumn(
        "_reading",
        F.coalesce(_make_parse_result(F.col("_time"), "configured"), fallback),
    )
    method = F.coalesce(
        "_reading.method", F.nvl2(text, F.lit("unreadable"), F.lit("missing"))
    )
    result_df = resolved_df.withColumns(
        {name: F.col("_reading.time"), f"{name}_method": method}
    )
    return result_df.select(*map(column, df.columns), column(f"{name}_method"))
