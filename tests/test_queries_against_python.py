"""Compare queries that have no SQL equivalent with brute-force Python on sample, edge-case, sparse and empty tables."""

import hashlib
import json
import math
import re
import statistics
import unicodedata
from collections import Counter, defaultdict
from contextlib import suppress
from datetime import UTC, datetime
from decimal import Decimal
from itertools import combinations, pairwise

from burnish.queries import (
    analytics_sql,
    deliveries,
    duplicates,
    layers,
    nested,
    repair,
    standardizing,
    streams,
)
from tests import brute_force as plain
from tests.helpers import assert_rows, parametrize_queries, read_rows, run_sql


def _load_aliases(data_dir):
    return {
        row["source_name"]: row["canonical_name"]
        for row in read_rows(data_dir, "header_aliases")
    }


def _load_readable_csv_files(data_dir):
    return [
        (file, lines)
        for file in read_rows(data_dir, "landing_files")
        if (lines := plain.parse_csv_file(file))
    ]


def _load_valid_files(data_dir):
    return [
        file
        for file in read_rows(data_dir, "landing_files")
        if plain.validate_file(file)[0] == "passed"
    ]


def _build_expected_silver(data_dir):
    return plain.build_silver_contacts(
        *(
            read_rows(data_dir, name)
            for name in ("crm_contacts", "label_maps", "range_rules")
        )
    )


def _hash_row(row, columns):
    return hashlib.sha256(
        json.dumps({name: row[name] for name in columns}, sort_keys=True).encode()
    ).hexdigest()


@parametrize_queries(deliveries.landing_file_gate)
def test_landing_file_gate(result, data_dir):
    expected = [
        (file["file_no"], file["file_name"], *plain.validate_file(file))
        for file in read_rows(data_dir, "landing_files")
    ]
    assert_rows(result, expected)


@parametrize_queries(deliveries.read_csv_files)
def test_read_csv_files(result, data_dir):
    expected = [
        row
        for file in read_rows(data_dir, "landing_files")
        for row in plain.read_csv_rows(file)
    ]
    assert_rows(result, expected)


@parametrize_queries(deliveries.read_json_files)
def test_read_json_files(result, data_dir):
    expected = [
        row
        for file in read_rows(data_dir, "landing_files")
        for row in plain.read_json_rows(file)
    ]
    assert_rows(result, expected)


@parametrize_queries(deliveries.infer_csv_types)
def test_infer_csv_types(result, data_dir):
    type_checks = {
        "empty": lambda value: False,
        "boolean": lambda value: value.lower() in ("true", "false"),
        "bigint": lambda value: re.fullmatch("[+-]?[0-9]+", value)
        and -(2**63) <= int(value) < 2**63,
        "double": lambda value: plain.number(value) is not None,
        "string": lambda value: True,
    }
    expected = []
    for file, (header, *records) in _load_readable_csv_files(data_dir):
        for index, name in enumerate(header):
            non_empty_values = [
                value.strip(" ")
                for record in records
                if (value := plain.get_field(record, index))
            ]
            inferred_type = next(
                dtype
                for dtype, check in type_checks.items()
                if all(map(check, non_empty_values))
            )
            expected.append(
                (file["file_no"], index + 1, name, inferred_type, len(non_empty_values))
            )
    assert_rows(result, expected)


@parametrize_queries(deliveries.normalize_headers)
def test_normalize_headers(result, data_dir):
    aliases = _load_aliases(data_dir)
    expected = [
        (file["file_no"], column_no, *names)
        for file, (header, *_) in _load_readable_csv_files(data_dir)
        for column_no, names in enumerate(
            zip(header, *plain.normalize_header(header, aliases)), 1
        )
    ]
    assert_rows(result, expected)


@parametrize_queries(deliveries.header_drift)
def test_header_drift(result, data_dir):
    aliases, expected = _load_aliases(data_dir), []
    file_headers = sorted(
        (
            file["source_system"],
            file["delivered_at"],
            file["file_no"],
            set(plain.normalize_header(lines[0], aliases)[-1]),
        )
        for file, lines in _load_readable_csv_files(data_dir)
    )
    for (prev_source, _, prev_file_no, prev_columns), (
        source,
        _,
        file_no,
        columns,
    ) in pairwise(file_headers):
        changed = prev_columns ^ columns if source == prev_source else ()
        expected += [
            (
                file_no,
                name,
                source,
                prev_file_no,
                "added" if name in columns else "removed",
            )
            for name in changed
        ]
    assert_rows(result, expected)


@parametrize_queries(deliveries.bronze_from_files)
def test_bronze_from_files(result, data_dir):
    columns = [*plain.CUSTOMER_COLUMNS, "tier", "phone"]
    aliases = _load_aliases(data_dir)
    expected = [
        file
        | row
        | {"source_file": file["file_name"]}
        | {name: plain.standardize_text(row[name]) for name in columns}
        for file in read_rows(data_dir, "landing_files")
        for row in plain.read_csv_rows(file, columns, aliases)
    ]
    assert_rows(result, expected)


@parametrize_queries(deliveries.csv_file_job)
def test_csv_file_job(result, data_dir):
    expected = plain.cleaned(
        [
            row
            for file in _load_valid_files(data_dir)
            for row in plain.read_csv_rows(file)
        ]
    )
    assert_rows(result, [{k: v for k, v in r.items() if v != ""} for r in expected])


@parametrize_queries(deliveries.json_file_job)
def test_json_file_job(result, data_dir):
    expected = plain.cleaned(
        [
            row
            for file in _load_valid_files(data_dir)
            for row in plain.read_json_rows(file)
        ]
    )
    assert_rows(result, expected)


@parametrize_queries(deliveries.per_file_cleaning_job)
def test_per_file_cleaning_job(result, data_dir):
    expected = [
        row
        for file in _load_valid_files(data_dir)
        for row in plain.cleaned(plain.read_csv_rows(file))
    ]
    assert_rows(result, expected)


@parametrize_queries(layers.bronze_full_table)
def test_bronze_full_table(result, data_dir):
    columns = [plain.CONTACT_ALIASES.get(name, name) for name in plain.CONTACT_COLUMNS]
    expected = plain.build_bronze_contacts(read_rows(data_dir, "crm_contacts"))
    assert_rows(result, [r | {"row_hash": _hash_row(r, columns)} for r in expected])


@parametrize_queries(streams.stream_bronze_ingest)
def test_stream_bronze_ingest(result, data_dir):
    bronze_df = result.where("ingested_at IS NOT NULL").drop("ingested_at")
    assert_rows(
        bronze_df, plain.build_bronze_contacts(read_rows(data_dir, "crm_contacts"))
    )


@parametrize_queries(layers.silver_full_table)
def test_silver_full_table(result, data_dir):
    assert_rows(
        result,
        [row for row in _build_expected_silver(data_dir) if row["fate"] == "kept"],
    )


@parametrize_queries(layers.row_reconciliation)
def test_row_reconciliation(result, data_dir):
    assert_rows(result, _build_expected_silver(data_dir))


@parametrize_queries(layers.gold_full_table)
def test_gold_full_table(result, data_dir):
    rows = [row for row in _build_expected_silver(data_dir) if row["fate"] == "kept"]
    total_spend = defaultdict(Decimal)
    for purchase in {
        record["purchase_id"]: record for record in read_rows(data_dir, "purchases")
    }.values():
        total_spend[purchase["customer_id"]] += purchase["amount"] or 0
    segments = {
        row["customer_id"]: row
        for row in run_sql(data_dir, analytics_sql.SEGMENTS).to_pylist()
    }
    plain.enrich(rows)
    for row in rows:
        row.update(
            segments.get(row["customer_id"], {}),
            lifetime_value=total_spend[row["customer_id"]],
        )
        row["customer_key"] = hashlib.sha256(
            row["customer_id"].lower().encode()
        ).hexdigest()
        row["quality_score"] = (
            sum(not row[f"{name}_was_missing"] for name in ("age", "revenue", "tier"))
            / 3
        )
        row["cohort_month"] = row["signup_date"].date().replace(day=1)
    cohort_sizes = Counter(row["cohort_month"] for row in rows)
    assert_rows(
        result, [r | {"cohort_size": cohort_sizes[r["cohort_month"]]} for r in rows]
    )


@parametrize_queries(standardizing.row_hashes)
def test_row_hashes(result, data_dir):
    expected = [
        (row["contact_no"], _hash_row(row, plain.CONTACT_COLUMNS))
        for row in read_rows(data_dir, "crm_contacts")
    ]
    assert_rows(result, expected)


@parametrize_queries(standardizing.normalize_unicode_text)
def test_normalize_unicode_text(result, data_dir):
    expected = []
    for row in read_rows(data_dir, "crm_contacts"):
        normalized = {
            name: row[name] and unicodedata.normalize("NFKC", row[name])
            for name in plain.CONTACT_COLUMNS
        }
        expected.append(
            row
            | normalized
            | {
                "changed_count": sum(
                    normalized[name] != row[name] for name in normalized
                )
            }
        )
    assert_rows(result, expected)


@parametrize_queries(
    standardizing.infer_free_form_dates, standardizing.read_partner_dates
)
def test_inferred_dates_match_a_strptime_candidate(result, data_dir, query):
    date_formats = [
        "%Y-%m-%d",
        "%Y/%m/%d",
        "%d/%m/%Y",
        "%m/%d/%Y",
        "%d.%m.%Y",
        "%m.%d.%Y",
        "%d-%b-%y",
        "%B %d, %Y",
        "%d %b %Y",
    ]
    time_formats = [" %H:%M", " %H:%M:%S", " %I:%M %p", " %H:%M:%S %z", "T%H:%M:%S%z"]

    def parse_candidates(text):
        for fmt in (
            date_fmt + time_fmt
            for date_fmt in date_formats
            for time_fmt in (time_formats if ":" in text else [""])
        ):
            with suppress(ValueError):
                parsed = datetime.strptime(text, fmt)
                yield (
                    parsed.astimezone(UTC).replace(tzinfo=None)
                    if parsed.tzinfo
                    else parsed
                )

    rows = result.collect()
    source_table = (
        "partner_contacts"
        if query is standardizing.read_partner_dates
        else "crm_contacts"
    )
    assert sorted(row.contact_no for row in rows) == [
        row["contact_no"] for row in read_rows(data_dir, source_table)
    ]
    # Strings with the same digit pattern are parsed the same way and strptime is slow, so check one per pattern.
    for row in {
        re.sub("[0-9]", "0", row.signup_text): row
        for row in sorted(rows)
        if row.signup_text
    }.values():
        candidates = (
            set(parse_candidates(row.signup_text.strip()))
            if row.signup_text.isascii()
            else set()
        )
        assert not candidates or row.signup_date in candidates, row


@parametrize_queries(nested.detect_json_columns)
def test_detect_json_columns(result, data_dir):
    contacts = read_rows(data_dir, "crm_contacts")
    expected = []
    for name in plain.CONTACT_COLUMNS:
        texts = [text.strip() for text in plain.non_null_values(contacts, name)]
        candidate_count = sum(text.startswith("{") for text in texts)
        object_count = sum(
            plain.parse_strict_json(text, dict) is not None for text in texts
        )
        expected.append(
            (name, len(texts), candidate_count, object_count, candidate_count > 0)
        )
    assert_rows(result, expected)


@parametrize_queries(nested.json_leaf_catalog)
def test_json_leaf_catalog(result, data_dir):
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "array",
        type(None): "null",
    }
    contacts = read_rows(data_dir, "crm_contacts")
    contact_ids_by_leaf = defaultdict(set)
    for row in contacts:
        for name, value in plain.flatten_json(row["extras"]):
            contact_ids_by_leaf[name, json_types[type(value)]].add(row["contact_no"])
    expected = [
        (*leaf, len(ids), len(ids) / len(contacts), min(ids))
        for leaf, ids in contact_ids_by_leaf.items()
    ]
    assert_rows(result, expected)


@parametrize_queries(nested.flatten_json_column)
def test_flatten_json_column(result, data_dir):
    def cast_or_null(name, value):
        if name in ("extras_address_geo_lat", "extras_visits"):
            return (
                float(value)
                if type(value) in (int, float) and math.isfinite(value)
                else None
            )
        if name == "extras_tags":
            return (
                value
                if type(value) is list and all(type(tag) is str for tag in value)
                else None
            )
        return (
            value if type(value) is (bool if name == "extras_opt_in" else str) else None
        )

    expected = [
        row
        | {
            name: cast_or_null(name, value)
            for name, value in reversed(plain.flatten_json(row["extras"]))
        }
        for row in read_rows(data_dir, "crm_contacts")
    ]
    assert_rows(result, expected)


@parametrize_queries(nested.remove_nested_pii)
def test_remove_nested_pii(result, data_dir):
    def remove_pii(value, counter):
        if isinstance(value, list):
            return [remove_pii(item, counter) for item in value]
        if not isinstance(value, dict):
            counter["values"] += 1
            return value
        pii_pattern = "ssn|social[_ ]security|password|credit[_ ]card|ip[_ ]address"
        non_pii_keys = [
            key for key in value if not re.fullmatch(pii_pattern, key.strip().lower())
        ]
        counter["removed"] += len(value) - len(non_pii_keys)
        return {key: remove_pii(value[key], counter) for key in non_pii_keys}

    actual, expected = sorted(result.collect()), []
    for row in read_rows(data_dir, "crm_contacts"):
        document, counter = (
            plain.parse_strict_json((row["extras"] or "").strip(), dict),
            Counter(),
        )
        fields = (
            [None] * 3
            if document is None
            else [remove_pii(document, counter), counter["removed"], counter["values"]]
        )
        expected.append((row["contact_no"], *fields))
    assert [
        (contact_no, text and json.loads(text), *counts)
        for contact_no, text, *counts in actual
    ] == expected


@parametrize_queries(repair.iterative_outlier_bounds)
def test_iterative_outlier_bounds(result, data_dir):
    profiles = read_rows(data_dir, "shop_profiles")
    expected = []
    for name in ("age", "login_count", "session_minutes", "credit_balance"):
        history = [list(filter(math.isfinite, plain.non_null_values(profiles, name)))]
        bounds = (None, None)
        while len(samples := history[-1]) > 1:
            mean, margin = statistics.fmean(samples), 3 * statistics.stdev(samples)
            bounds = (mean - margin, mean + margin)
            inliers = [value for value in samples if abs(value - mean) <= margin]
            if inliers == samples:
                break
            history.append(inliers)
        expected.append(
            (
                name,
                len(history) - 1,
                len(samples),
                len(history[0]) - len(samples),
                *bounds,
            )
        )
    assert_rows(result, expected)


@parametrize_queries(duplicates.identity_clusters)
def test_identity_clusters(result, data_dir):
    ids_by_match_key = defaultdict(list)
    for row in read_rows(data_dir, "crm_contacts"):
        ids_by_match_key[row["contact_no"]].append(row["contact_no"])
        if "@" in (row["email"] or ""):
            ids_by_match_key[row["email"].strip().lower()].append(row["contact_no"])
        if sum(map(str.isdecimal, row["mobile"] or "")) >= 10:
            ids_by_match_key[plain.phone(row["mobile"])].append(row["contact_no"])
    expected = [
        (contact_no, min(cluster), len(cluster))
        for contact_no, cluster in plain.components(ids_by_match_key.values()).items()
    ]
    assert_rows(result, expected)


@parametrize_queries(duplicates.similar_name_pairs)
def test_similar_name_pairs(result, data_dir):
    names = (
        plain.standardize_text(row["full_name"])
        for row in read_rows(data_dir, "crm_contacts")
    )
    counts = Counter(" ".join(name.lower().split()) for name in names if name)
    expected = [
        (a, b, counts[a], counts[b])
        for a, b in combinations(sorted(counts), 2)
        if plain.is_one_edit_apart(a, b)
    ]
    assert_rows(result, expected)
