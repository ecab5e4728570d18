"""Naive Python reference implementations of jobs that SQL cannot express. They share no code with the library."""

import csv
import io
import json
import math
import re
import statistics
import unicodedata
from collections import Counter
from datetime import UTC, datetime

import numpy as np

CUSTOMER_COLUMNS = [
    "customer_id",
    "email",
    "signup_date",
    "country",
    "age",
    "revenue",
    "is_active",
]
REQUIRED_COLUMNS = CUSTOMER_COLUMNS[:4]
CONTACT_COLUMNS = """cust_id full_name email mobile signup_date country age revenue is_active tier extras
                     credit_card notes""".split()
CONTACT_ALIASES = {"cust_id": "customer_id", "mobile": "phone"}
CSV_NULLS = {"", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None"}


def standardize_text(text):
    if text is None:
        return None
    text = re.sub(
        "[\x00-\x08\x0b-\x1f\x7f]", " ", unicodedata.normalize("NFKC", text)
    ).strip()
    return None if text.lower() in ("", "null", "none", "nan", "n/a") else text


def number(text):
    if text is None or not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII
    ):
        return None
    return float(text) if math.isfinite(float(text)) else None


def boolean(text):
    tokens = dict.fromkeys(["true", "yes", "1", "y", "t"], True) | dict.fromkeys(
        ["false", "no", "0", "n", "f"], False
    )
    return tokens.get(text and text.lower())


def moment(text):
    date_patterns = {
        r"(\d{4})-(\d\d?)-(\d\d?)": (1, 2, 3),
        r"(\d\d?)/(\d\d?)/(\d{4})": (3, 2, 1),
        r"(\d\d?)-(\d\d?)-(\d{4})": (3, 1, 2),
        r"(\d{4})(\d\d)(\d\d)": (1, 2, 3),
    }
    try:
        for pattern, ymd_groups in date_patterns.items():
            if match := re.fullmatch(pattern, text or "", re.ASCII):
                return datetime(*map(int, match.group(*ymd_groups)))
        if re.fullmatch(
            r"\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
            text or "",
        ):
            parsed = datetime.fromisoformat(text)
            return (
                parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed
            )
    except ValueError:
        pass
    return None


def money(text):
    text = (text or "").lower()
    amount = number(
        "".join(character for character in text if character in "0123456789.-")
    )
    scale = 1000 ** ("kmb".find(text.strip("()")[-1:] or "?") + 1)
    return amount and amount * scale * (-1 if text[0] + text[-1] == "()" else 1)


def phone(text):
    digits = "".join(filter(str.isdecimal, text or ""))
    prefix = (
        "+"
        if len(digits) > 10 or (text or "").strip().startswith("+")
        else "+1" * (len(digits) == 10)
    )
    return prefix + digits if digits else None


def parse_strict_json(text, root):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, root) else None


def flatten_json(text):
    """Return (column name, value) for each leaf of an `extras` document, sorted by key path."""
    stack = [((), parse_strict_json(text and text.strip(), dict) or {})]
    leaves = []
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [((*path, key), child) for key, child in value.items()]
        else:
            leaves.append((path, value))
    return [
        ("extras_" + re.sub("[. ]", "_", "_".join(path).strip().lower()), value)
        for path, value in sorted(leaves)
    ]


def parse_csv_file(file):
    """Return the header followed by the records, or None if the file is not valid CSV."""
    if not file["file_name"].lower().endswith(".csv") or file["file_text"] is None:
        return None
    text = file["file_text"].removeprefix("\ufeff")
    if '"' in re.sub(r'(?<![^,\n])"(?:[^"]|"")*"(?=,|\r?\n|\Z)', "", text):
        return None
    # The csv module treats a bare carriage return as a record terminator, so substitute a placeholder while parsing.
    reader = csv.reader(
        io.StringIO(re.sub("\r(?!\n)", "\ue000", text), newline=""), strict=True
    )
    rows = [[field.replace("\ue000", "\r") for field in row] for row in reader if row]
    return rows if rows and max(map(len, rows)) == len(rows[0]) else None


def parse_json_objects(file):
    if not file["file_name"].lower().endswith(".json"):
        return None
    records = parse_strict_json((file["file_text"] or "").removeprefix("\ufeff"), list)
    return (
        records
        if records is not None and all(isinstance(record, dict) for record in records)
        else None
    )


def normalize_header(header, aliases):
    """Return a header's normalized, deduplicated and aliased column names."""
    normalized = [
        re.sub(r"\W", "", "_".join(re.split(r"[\s-]+", name.strip().lower())))
        for name in header
    ]
    unique = []
    for index, name in enumerate(normalized):
        n = normalized[: index + 1].count(name)
        while n > 1 and f"{name}_{n}" in normalized + unique:
            n += 1
        unique.append(name if n == 1 else f"{name}_{n}")
    return normalized, unique, [aliases.get(name, name) for name in unique]


def get_field(record, index):
    return (
        record[index]
        if index < len(record) and record[index] not in CSV_NULLS
        else None
    )


def read_csv_rows(file, columns=CUSTOMER_COLUMNS, aliases=None):
    header, *records = parse_csv_file(file) or [[]]
    names = normalize_header(header, aliases or {})[-1]
    return [
        {"file_no": file["file_no"], "row_no": row_no}
        | {
            name: get_field(record, names.index(name)) if name in names else None
            for name in columns
        }
        for row_no, record in enumerate(records, 1)
    ]


def read_json_rows(file):
    def cast_value(name, value):
        text = value if isinstance(value, str) else json.dumps(value)
        if name in ("age", "revenue"):
            return number(text)
        return text if isinstance(value, (str, int)) else None

    return [
        {"file_no": file["file_no"], "row_no": row_no}
        | {name: cast_value(name, record.get(name)) for name in CUSTOMER_COLUMNS}
        for row_no, record in enumerate(parse_json_objects(file) or [], 1)
    ]


def validate_file(file):
    """Return (status, missing columns, record count) for an input file."""
    if not file["file_name"].lower().endswith((".csv", ".json")):
        return "unsupported", None, None
    if rows := parse_csv_file(file):
        header, records = rows[0], rows[1:]
    elif (records := parse_json_objects(file)) is not None:
        header = [key for record in records for key in record]
    else:
        return "unreadable", None, None
    missing_columns = ",".join(sorted(set(REQUIRED_COLUMNS) - set(header)))
    if records and missing_columns:
        return "missing_columns", missing_columns, len(records)
    return "passed" if records else "empty", None, len(records)


def non_null_values(rows, name):
    return [row[name] for row in rows if row.get(name) is not None]


def transform_column(rows, name, function):
    for row in rows:
        if row.get(name) is not None:
            row[name] = function(row[name])


def drop_sparse_columns(rows, columns):
    """Null out columns that are more than 50% null and return the remaining column names."""
    dense_columns = [
        name for name in columns if 2 * len(non_null_values(rows, name)) >= len(rows)
    ]
    for name in set(columns) - set(dense_columns):
        transform_column(rows, name, lambda _: None)
    return dense_columns


def repair(rows, numeric_columns, string_columns):
    fill_values = {}
    for name in numeric_columns:
        if len(values := non_null_values(rows, name)) > 1:
            mean, max_deviation = statistics.mean(values), 3 * statistics.stdev(values)
            transform_column(
                rows,
                name,
                lambda value: min(
                    max(value, mean - max_deviation), mean + max_deviation
                ),
            )
        fill_values[name] = (
            statistics.median(non_null_values(rows, name)) if values else None
        )
    for name in string_columns:
        fill_values[name] = min(
            statistics.multimode(non_null_values(rows, name)), default=None
        )
    for row in rows:
        row.update(
            {
                name: fill_value
                for name, fill_value in fill_values.items()
                if row.get(name) is None
            }
        )


def enrich(rows):
    bin_edges = [0, 18, 25, 35, 50, 65, 120]
    labels = [None, "<18", "18-24", "25-34", "35-49", "50-64", "65+", None]
    threshold = np.quantile(non_null_values(rows, "revenue") or [0], 0.9)
    transform_column(rows, "country", lambda country: country.strip().upper())
    for row in rows:
        row["tenure_days"] = (
            row["signup_date"] and (datetime(2025, 1, 1) - row["signup_date"]).days
        )
        row["age_bucket"] = (
            None
            if row["age"] is None
            else labels[sum(row["age"] >= edge for edge in bin_edges)]
        )
        row["is_high_value"] = row["revenue"] is not None and bool(
            row["revenue"] >= threshold
        )


def cleaned(rows):
    """Run the default cleaning job on raw input rows."""
    dense_columns = drop_sparse_columns(rows, CUSTOMER_COLUMNS)
    first_by_key = {}
    for row in rows:
        first_by_key.setdefault(tuple(row[name] for name in dense_columns), row)
    rows = [
        {k: v.strip() if isinstance(v, str) else v for k, v in row.items()}
        for row in first_by_key.values()
    ]
    transform_column(rows, "email", str.lower)
    transform_column(rows, "signup_date", moment)
    transform_column(rows, "is_active", boolean)
    for name in ("age", "revenue"):
        transform_column(rows, name, lambda value: number(str(value)))
    repair(rows, ["age", "revenue"], ["country"])
    enrich(rows)
    if "revenue" not in dense_columns:
        transform_column(rows, "is_high_value", lambda _: None)
    return rows


def build_bronze_contacts(contacts):
    row_counts, rows = Counter(), []
    for contact in contacts:
        row_counts[contact["source_file"]] += 1
        row = {
            name: contact[name]
            for name in ("contact_no", "source_file", "source_system")
        }
        row |= {
            "row_no": row_counts[contact["source_file"]],
            "ingested_at": datetime(2025, 1, 1),
        }
        rows.append(
            row
            | {
                CONTACT_ALIASES.get(name, name): standardize_text(contact[name])
                for name in CONTACT_COLUMNS
            }
        )
    return rows


def build_silver_contacts(contacts, label_maps, range_rules):
    """Return every contact with its outcome in `fate`. Rows marked "kept" make up the silver table."""
    all_rows = build_bronze_contacts(contacts)
    columns = {CONTACT_ALIASES.get(name, name) for name in CONTACT_COLUMNS}
    for row in all_rows:
        extra_fields = dict(reversed(flatten_json(row["extras"])))
        row.update(extra_fields)
        columns.update(extra_fields)
    transform_column(all_rows, "revenue", money)
    transform_column(all_rows, "phone", phone)
    labels = {
        (e["field_name"], e["source_label"].strip().lower()): e["canonical_label"]
        for e in label_maps
    }
    for name in ("country", "tier"):
        transform_column(
            all_rows, name, lambda label: labels.get((name, label.lower())) or label
        )
    columns = REQUIRED_COLUMNS + drop_sparse_columns(
        all_rows, columns - set(REQUIRED_COLUMNS)
    )

    def deduplicate(rows, drop_reason, key):
        best_by_key = {}
        for row in sorted(
            rows,
            key=lambda row: (
                sum(row.get(c) is None for c in columns),
                row["contact_no"],
            ),
        ):
            if key(row) and best_by_key.setdefault(key(row), row) is not row:
                row.update(
                    fate=drop_reason, replaced_by=best_by_key[key(row)]["contact_no"]
                )
        return [row for row in rows if "fate" not in row]

    rows = deduplicate(
        all_rows,
        "exact_duplicate",
        lambda row: repr([row.get(name) for name in columns]),
    )
    transform_column(rows, "email", str.lower)
    rows = deduplicate(
        rows, "email_duplicate", lambda row: tuple((row["email"] or "").split())
    )
    rows = deduplicate(
        rows,
        "id_duplicate",
        lambda row: tuple((row["customer_id"] or "").lower().split()),
    )
    for name, parse in (
        ("age", number),
        ("signup_date", moment),
        ("is_active", boolean),
    ):
        transform_column(rows, name, parse)
    for rule in range_rules:
        low, high = (
            math.nan if rule[bound] is None else rule[bound]
            for bound in ("min_value", "max_value")
        )
        transform_column(
            rows,
            rule["field_name"],
            lambda value: None if value < low or value > high else value,
        )
    for row in rows:
        row.update(
            {
                f"{name}_was_missing": row[name] is None
                for name in ("age", "revenue", "tier")
            }
        )
        row["quarantine_reason"] = (
            "; ".join(
                f"missing {name}" for name in REQUIRED_COLUMNS if row[name] is None
            )
            or None
        )
        row["fate"] = "quarantined" if row["quarantine_reason"] else "kept"
    repair(
        [row for row in rows if row["fate"] == "kept"],
        ["age", "revenue"],
        ["tier", "extras_address_city"],
    )
    return all_rows


def components(groups):
    """Map each member to its connected component, treating members of the same group as connected."""
    component_by_member = {}
    for group in groups:
        merged = set(group).union(
            *(component_by_member.get(member, ()) for member in group)
        )
        component_by_member.update(dict.fromkeys(merged, merged))
    return component_by_member


def is_one_edit_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    mismatch_index = next(
        (i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    return (
        a[mismatch_index + (len(a) >= len(b)) :]
        == b[mismatch_index + (len(b) >= len(a)) :]
    )
