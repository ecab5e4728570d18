"""Configuration for the cleaning jobs, with defaults for a customer table."""

import json
import re
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime
from pathlib import Path

from burnish.functions.dates import DATE_FORMATS, spark_date_format
from burnish.functions.headers import clean_name
from burnish.functions.text import NULL_TOKENS

# The customer schema: required input columns and declared column types.
REQUIRED_COLUMNS = ("customer_id", "email", "signup_date", "country")
COLUMN_TYPES = {
    "customer_id": "string",
    "email": "string",
    "age": "bigint",
    "revenue": "double",
    "signup_date": "timestamp",
    "is_active": "boolean",
}

# Column names and JSON keys that hold PII.
PII_NAMES = ("ssn", "social_security", "password", "credit_card", "ip_address")

MISSING_THRESHOLD = 0.5
OUTLIER_STDDEV_THRESHOLD = 3.0
HIGH_VALUE_PERCENTILE = 0.9

MEDALLION_LAYERS = ("bronze", "silver", "gold")

INTEGER_TYPES = ("tinyint", "smallint", "bigint")
# Maps type alias patterns, including pandas dtypes, to the canonical names used by the operators.
_TYPE_ALIASES = {
    r"integer|long|u?int(8|16|32|64)?": "bigint",
    r"byte": "tinyint",
    r"short": "smallint",
    r"float64": "double",
    r"float32|real": "float",
    r"bool": "boolean",
    r"str|object|category": "string",
    r"datetime.*": "timestamp",
}
_SPARK_TYPE_PATTERN = (
    r"tinyint|smallint|bigint|float|double|decimal(\(.+\))?|string|boolean|binary|date|timestamp(_ntz|_ltz)?"
    r"|variant|(array|map|struct)<.+>"
)


def normalize_type_name(dtype: str) -> str:
    """Return the canonical type name, e.g. bigint for `Int64`. Raise ValueError for an unknown type."""
    name = dtype.strip().lower()
    name = next(
        (
            canonical
            for pattern, canonical in _TYPE_ALIASES.items()
            if re.fullmatch(pattern, name)
        ),
        name,
    )
    if not re.fullmatch(_SPARK_TYPE_PATTERN, name):
        raise ValueError(f"column_types: {dtype!r} is not a known type")
    return name


def level_name(layer: str) -> str:
    """Trim and lowercase a layer name. Raise ValueError if it is not in `MEDALLION_LAYERS`."""
    if layer.strip().lower() not in MEDALLION_LAYERS:
        raise ValueError(
            f"unknown level {layer!r}; use one of {', '.join(MEDALLION_LAYERS)}"
        )
    return layer.strip().lower()


def _parse_yaml(text: str) -> dict:
    try:
        import yaml
    except ImportError as error:
        raise RuntimeError(
            "YAML settings need PyYAML; TOML and JSON settings do not"
        ) from error
    return yaml.safe_load(text) or {}


@dataclass(frozen=True)
class Settings:
    """The expected schema and cleaning rules for a job.

    `row_ids` lists the columns that together identify and order rows. They determine which
    duplicate is "first" and are never compared, cleaned or counted as data. `as_of` is the run
    time in UTC; None means now. See settings.example.toml for all other fields.
    """

    row_ids: Sequence[str] = ()
    as_of: datetime | None = None

    processed_dir: str = "data/processed"
    layers_dir: str = "data"
    default_level: str = "gold"
    encoding: str = "UTF-8"
    csv_line_breaks: bool | None = None

    required_columns: Sequence[str] = REQUIRED_COLUMNS
    column_types: Mapping[str, str] = field(default_factory=COLUMN_TYPES.copy)
    date_formats: Sequence[str] = DATE_FORMATS
    duplicate_keys: Sequence[str] | None = None
    extra_pii_columns: Sequence[str] = ()
    unfilled_columns: Sequence[str] = ()
    missing_threshold: float = MISSING_THRESHOLD
    outlier_deviations: float = OUTLIER_STDDEV_THRESHOLD
    value_column: str = "revenue"
    high_value_percentile: float = HIGH_VALUE_PERCENTILE

    source_system: str = "burnish"
    column_aliases: Mapping[str, str] = field(default_factory=dict)
    null_tokens: Sequence[str] = NULL_TOKENS
    json_columns: Sequence[str] | None = None
    currency_columns: Sequence[str] = ("revenue",)
    phone_columns: Sequence[str] = ("phone",)
    phone_country_code: str = "+1"
    label_maps: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    business_keys: Sequence[Sequence[str]] = ()
    numeric_ranges: Mapping[str, Mapping[str, float | None]] = field(
        default_factory=dict
    )
    timezone: str = "UTC"
    quality_columns: Sequence[str] = ("age", "revenue", "tier")

    def __post_init__(self):
        for name in ("missing_threshold", "outlier_deviations"):
            if not getattr(self, name) > 0:
                raise ValueError(f"{name} must be above zero")
        if self.duplicate_keys is not None and not self.duplicate_keys:
            raise ValueError(
                "duplicate_keys must name a column, or every row would be a duplicate of the first"
            )
        if not 0 <= self.high_value_percentile <= 1:
            raise ValueError("high_value_percentile must lie between 0 and 1")
        normalized = {
            "default_level": level_name(self.default_level),
            "column_types": {
                name: normalize_type_name(dtype)
                for name, dtype in self.column_types.items()
            },
            "date_formats": [
                spark_date_format(date_format) for date_format in self.date_formats
            ],
        }
        for name, value in normalized.items():
            object.__setattr__(self, name, value)

    @classmethod
    def from_file(cls, path: str) -> "Settings":
        """Load settings from a TOML, YAML or JSON file keyed by field name. Unknown keys raise TypeError."""
        parsers = {".json": json.loads, ".yaml": _parse_yaml, ".yml": _parse_yaml}
        parse = parsers.get(Path(path).suffix.lower(), tomllib.loads)
        config = parse(Path(path).read_text(encoding="utf-8"))
        if config.get("as_of"):
            config["as_of"] = datetime.fromisoformat(str(config["as_of"]))
        return cls(**config)

    def with_run_time(self) -> "Settings":
        """Return settings with `as_of` defaulted to now, so every step of a run uses the same timestamp."""
        return self if self.as_of else replace(self, as_of=datetime.now(UTC))

    @property
    def declared_columns(self) -> list[str]:
        """The columns that are required or have a declared type."""
        return list(dict.fromkeys([*self.required_columns, *self.column_types]))

    def columns_declared_as(self, *types: str) -> list[str]:
        """Return the columns whose declared type is one of `types`."""
        return [name for name, dtype in self.column_types.items() if dtype in types]

    def is_verbatim(self, header: str) -> bool:
        """Return whether a source column must skip type inference and stay a string, e.g. to preserve the ID 007."""
        name = self.column_aliases.get(clean_name(header), clean_name(header))
        if name in self.column_types:
            return self.column_types[name] in ("string", "timestamp")
        return name in (*self.phone_columns, *self.unfilled_columns)

    @property
    def identifiers(self) -> list[str]:
        """Columns excluded from imputation, which could assign one customer's identifier to another."""
        return [
            *self.row_ids,
            *self.columns_declared_as("string"),
            *self.unfilled_columns,
        ]
