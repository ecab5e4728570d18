"""Date and timestamp parsing and arithmetic.

Timestamps are TIMESTAMP_NTZ values in UTC. Results do not depend on the session time zone.
"""

import re
from collections.abc import Sequence
from datetime import UTC, datetime, time, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, TimestampNTZType, TimestampType

from burnish.functions.text import trim

# Accepted date formats as Spark patterns, in order of preference.
DATE_FORMATS = ("yyyy-M-d", "d/M/yyyy", "M-d-yyyy", "yyyyMMdd")

# Maps strftime codes to Spark datetime patterns.
_STRFTIME_FIELDS = dict(
    zip("YymbBdHIMSfpz", "yyyy yy M MMM MMMM d H h mm ss SSSSSS a XX".split())
)

_YEAR = "(?!0000)[0-9]{4}"
_ISO_DATE_TIME = "^" + _YEAR + r"-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_PATTERN_FIELD = re.compile(r"'[^']*'|([A-Za-z])\1*|.")
_NUMERIC_FIELD = re.compile(r"yy|[MdHhms]{1,2}")
_PLAIN_FORMAT = re.compile(r"(?=.*y)(?=.*M)(?=.*d)(?:(?:yyyy|MM?|dd?)[-/. ]?){3}")


def spark_date_format(date_format: str) -> str:
    """Convert a strftime format such as %d/%m/%Y to a Spark pattern. Spark patterns are returned unchanged."""

    def translate(match: re.Match) -> str:
        if not match[0].startswith("%"):
            return f"'{match[0]}'"
        codes = match[0].split("%")[1:]
        if unsupported := set(codes) - set(_STRFTIME_FIELDS):
            raise ValueError(
                f"date_formats: %{unsupported.pop()} in {date_format} is not supported"
            )
        # Adjacent numeric fields have no separator, so they must be fixed-width.
        return "".join(
            _STRFTIME_FIELDS[code] * (2 if len(codes) > 1 and code in "mdHI" else 1)
            for code in codes
        )

    return (
        re.sub(r"(?:%.)+|[A-Za-z]+", translate, date_format)
        if "%" in date_format
        else date_format
    )


def _format_to_regex(date_format: str) -> str:
    """Build a regex that matches every string in the given date format.

    Spark's parser throws an exception on a mismatch, which is far more expensive than this pre-check.
    """

    def token_to_regex(match: re.Match) -> str:
        token = match.group()
        if token == "yyyy":
            return _YEAR
        if _NUMERIC_FIELD.fullmatch(token):
            return f"[0-9]{{{len(token)},2}}"
        return ".+" if match.group(1) else re.escape(token.strip("'"))

    return _PATTERN_FIELD.sub(token_to_regex, date_format)


def formats_overlap(formats: Sequence[str]) -> bool:
    """Return whether a string could match more than one format, as with d/M/yyyy and M/d/yyyy."""
    layouts = {
        re.sub(r"yyyy|(yy|[Md]+)", lambda m: "n" if m.group(1) else "Y", fmt)
        for fmt in formats
    }
    return len(layouts) < len(formats)


def naive_utc(dt: datetime) -> datetime:
    """Convert `dt` to a naive UTC datetime. Naive inputs are assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Return `dt` as a TIMESTAMP_NTZ literal in UTC."""
    return F.expr(f"TIMESTAMP_NTZ '{naive_utc(dt).isoformat()}'")


def to_utc_timestamp_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to TIMESTAMP_NTZ in UTC."""
    return F.timestamp_add(
        "MICROSECOND", F.unix_micros(timestamp), time_literal(datetime(1970, 1, 1))
    )


def to_local_time(utc_time: Column, time_zone: str) -> Column:
    """Convert a UTC timestamp to local time in `time_zone`, accounting for daylight saving time."""
    return F.convert_timezone(F.lit("UTC"), F.lit(time_zone), utc_time)


def parse_timestamp_with_format(trimmed: Column, date_format: str) -> Column:
    """Parse trimmed text with `date_format`, returning null for a format mismatch or an invalid date."""
    timestamp = F.try_to_timestamp(
        F.concat(trimmed, F.lit(" Z")), F.lit(date_format + " X")
    )
    return F.when(trimmed.rlike(rf"^{_format_to_regex(date_format)}\z"), timestamp)


def _parse_iso_timestamp(trimmed: Column) -> Column:
    with_offset = F.when(
        trimmed.rlike(_ISO_DATE_TIME + r"(?:Z|[+-]\d\d:\d\d)\z"), trimmed
    )
    normalized = with_offset.when(
        trimmed.rlike(_ISO_DATE_TIME + r"\z"), F.concat(trimmed, F.lit("Z"))
    )
    return normalized.try_cast("timestamp_ltz")


def _parse_numeric_date(trimmed: Column, formats: Sequence[str]) -> Column:
    """Parse a date in any of several non-overlapping numeric formats, using one regex to rewrite it in ISO order."""
    patterns, groups = [], []
    for date_format in formats:
        fields = [match.group() for match in _PATTERN_FIELD.finditer(date_format)]
        patterns.append(
            "".join(
                (
                    f"({_format_to_regex(field)})"
                    if field.isalpha()
                    else _format_to_regex(field)
                )
                for field in fields
            )
        )
        groups += [field[0] for field in fields if field.isalpha()]
    # At most one format matches, so the capture groups of the others are empty.
    replacement = "-".join(
        "".join(f"${n}" for n, letter in enumerate(groups, 1) if letter == part)
        for part in "yMd"
    )
    return F.regexp_replace(
        trimmed, rf"(?s)^(?:{'|'.join(patterns)}|.*)\z", replacement
    ).try_cast("timestamp_ntz")


def parse_time(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse text with the first matching format, falling back to ISO 8601. Return null if parsing fails."""
    trimmed = trim(text)
    if all(map(_PLAIN_FORMAT.fullmatch, formats)) and not formats_overlap(formats):
        return F.coalesce(
            _parse_numeric_date(trimmed, formats),
            to_utc_timestamp_ntz(_parse_iso_timestamp(trimmed)),
        )
    attempts = [
        parse_timestamp_with_format(trimmed, date_format) for date_format in formats
    ]
    return to_utc_timestamp_ntz(F.coalesce(*attempts, _parse_iso_timestamp(trimmed)))


def to_utc_time(
    value: Column, data_type: DataType, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Convert a column of any type to TIMESTAMP_NTZ in UTC."""
    if isinstance(data_type, TimestampType):
        return to_utc_timestamp_ntz(value)
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return value.cast("timestamp_ntz")
    return parse_time(value.cast("string"), formats)


def days_until(utc_time: Column, as_of: datetime) -> Column:
    """Count 24-hour days from `utc_time` to `as_of`, rounded down. The result is negative if `utc_time` is later."""
    as_of = naive_utc(as_of)
    # Shift both timestamps so that as_of falls at the end of its day; datediff then equals whole elapsed days.
    shift_micros = (datetime.combine(as_of, time.max) - as_of) // timedelta(
        microseconds=1
    )
    shifted = F.timestamp_add("MICROSECOND", F.lit(shift_micros), utc_time)
    return F.datediff(time_literal(as_of).cast("date"), shifted.cast("date")).cast(
        "bigint"
    )


def period_start(value: Column, period: str) -> Column:
    """Truncate `value` to the start date of its day, week (starting Monday), month, quarter or year."""
    if period not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(
            f"unknown period {period!r}; use day, week, month, quarter or year"
        )
    day = value.cast("date")
    return day if period == "day" else F.trunc(day, period)


def calendar_months(start: Column, end: Column) -> Column:
    """Count calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def date_key(value: Column) -> Column:
    """Return the date as an integer key in yyyyMMdd format."""
    day = value.cast("date")
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)
