"""Trimming, case folding, Unicode normalization and null token handling."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace and the separators U+001C-001F. Spark's built-in trim strips only U+0020.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# The same characters, for use in a regex character class.
SPACE_CLASS = r"\t\n\x0B\f\r\x1C\x1D\x1E\x1F\x85\p{Z}"

# Non-printing characters: the C0 controls except tab and line feed, and DEL. Java matches individually
# listed characters with one table lookup, which is somewhat faster than matching ranges.
CONTROL_CHARACTERS = (
    "["
    + "".join(rf"\x{code:02X}" for code in (*range(0x09), *range(0x0B, 0x20), 0x7F))
    + "]"
)

# Fast path for unpadded printable ASCII. Most values match, and the check is far cheaper than trimming or normalizing.
_PLAIN_TEXT = r"^(?! )[ -~]*+(?<! )\z"

# Strings that represent a missing value. "NA" is excluded because it is a country code.
NULL_TOKENS = ("", "null", "none", "nan", "n/a")

# Accepted boolean strings.
TRUE_WORDS = ("true", "yes", "1", "y", "t")
FALSE_WORDS = ("false", "no", "0", "n", "f")

UNKNOWN = "unknown"


def sql_string(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def string_array(values: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call, regardless of its length."""
    return F.expr(f"CAST(array({', '.join(map(sql_string, values))}) AS array<string>)")


def trim(text: Column) -> Column:
    """Strip Unicode whitespace from both ends."""
    return F.btrim(text, F.lit(WHITESPACE))


def fold(text: Column) -> Column:
    """Trim and lowercase the text."""
    return F.lower(trim(text))


def match_key(text: Column) -> Column:
    """Trim, lowercase and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(F.lower(text), f"[{SPACE_CLASS}]+", " "))


def label_or_unknown(text: Column) -> Column:
    """Trim and lowercase a label for grouping, mapping null and empty strings to "unknown"."""
    trimmed = F.when(text.rlike(_PLAIN_TEXT), text).otherwise(trim(text))
    return F.coalesce(F.nullif(F.lower(trimmed), F.lit("")), F.lit(UNKNOWN))


def nfkc(text: Column) -> Column:
    """Apply Unicode NFKC normalization.

    Spark has no built-in for this, but ships ICU for its collations. Calling ICU keeps the
    text inside the JVM, and ASCII values, which are already normalized, skip the call. Spark treats
    the call as non-deterministic, so project it before joining or aggregating on the result.
    """
    composed = F.java_method(
        F.lit("com.ibm.icu.text.Normalizer"), F.lit("compose"), text, F.lit(True)
    )
    return F.when(F.octet_length(text) > F.length(text), composed).otherwise(text)


def blank_controls(text: Column) -> Column:
    """Replace each control character with one space."""
    return F.regexp_replace(text, CONTROL_CHARACTERS, " ")


def count_control_chars(text: Column) -> Column:
    """Count the control characters that `blank_controls` replaces."""
    return F.regexp_count(text, F.lit(CONTROL_CHARACTERS))


def null_if_token(
    text: Column, tokens: Iterable[str] = NULL_TOKENS, is_trimmed: bool = False
) -> Column:
    """Replace values equal to one of `tokens` with null, ignoring case and surrounding whitespace."""
    normalized_tokens = [token.strip().lower() for token in tokens]
    # Lowercasing never shortens text, so a prefix one character longer than the longest token rules out longer values.
    prefix = F.substring(
        text if is_trimmed else trim(text),
        1,
        max(map(len, normalized_tokens), default=0) + 1,
    )
    return F.when(
        ~F.array_contains(string_array(normalized_tokens), F.lower(prefix)), text
    )


def repair(text: Column) -> Column:
    """Normalize raw text for comparison: apply NFKC, replace control characters with spaces, and trim."""
    return F.when(text.rlike(_PLAIN_TEXT), text).otherwise(
        trim(blank_controls(nfkc(text)))
    )


def parse_boolean(text: Column) -> Column:
    """Parse a boolean string case-insensitively, returning null for unrecognized values."""
    normalized = fold(text)
    return F.when(normalized.isin(*TRUE_WORDS), True).when(
        normalized.isin(*FALSE_WORDS), False
    )
