"""Email validation and phone number normalization."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from burnish.functions.text import trim

# A well-formed address: Unicode word characters, and exactly one dot in the domain.
EMAIL_PATTERN = r"^[\p{L}\p{N}_.+-]+@[\p{L}\p{N}_-]+\.[a-zA-Z]{2,}\z"

NATIONAL_NUMBER_DIGITS = 10


def is_malformed_email(email: Column) -> Column:
    """Return whether the email is non-null and does not fully match EMAIL_PATTERN. The result is never null."""
    return email.isNotNull() & ~email.rlike(EMAIL_PATTERN)


def extract_digits(text: Column) -> Column:
    """Remove all characters except Unicode decimal digits."""
    return F.regexp_replace(text, r"\P{Nd}+", "")


def international_phone(phone: Column, country_code: str = "+1") -> Column:
    """Normalize a phone number to an E.164-like format, or return null if it has no digits.

    National numbers are prefixed with `country_code`. Shorter numbers without a leading + get no prefix.
    """
    digits = extract_digits(phone)
    digit_count = F.length(digits)
    prefix = (
        F.when(digit_count == 0, None)
        .when((digit_count > NATIONAL_NUMBER_DIGITS) | trim(phone).startswith("+"), "+")
        .when(digit_count == NATIONAL_NUMBER_DIGITS, country_code)
        .otherwise("")
    )
    return F.concat(prefix, digits)


def phone_key(phone: Column, country_code: str = "+1") -> Column:
    """Return the normalized number's digits as a match key, or null if it is too short to identify a customer."""
    has_min_length = F.length(extract_digits(phone)) >= NATIONAL_NUMBER_DIGITS
    return F.when(
        has_min_length, extract_digits(international_phone(phone, country_code))
    )
