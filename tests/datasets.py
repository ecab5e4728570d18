"""Test variants of the customer tables. All values, including personal data and corrupted text, are synthetic."""

import math
import random
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from burnish.sources.tables import SCHEMAS

TEXT = [
    None,
    "",
    " ",
    "\x1f\u3000",
    "NA",
    " N/A",
    "none yet",
    'a "b", c\\',
    "x\r\ny\rz\n",
    "ﬁ①\u200b",
    "😀\x7f",
    "#",
]
DATES = [
    "2023-1-5",
    " 5/1/2023\u00a0",
    "1-5-2023",
    "20230105",
    "2023-02-29",
    "2024-02-29",
    "0000-01-01",
    "1582-10-10",
    "2024-03-10 02:30:00",
    "2024-11-03T05:30:00Z",
    "2024-11-03T06:30:00.1234567Z",
    "2024-12-31T23:59:59-00:30",
    "2024-07-01T12:00:00.000001",
    "2024-07-01T12:00:00",
    "2024-07-01T24:00:00",
    "2024-07-01T10:00",
    "2031-06-01",
    "12023-01-05",
    "2023-01-05x",
    "２０２３-01-05",
    "2023",
    "13/25/2023",
]
NUMBERS = [None, math.nan, math.inf, -math.inf, -0.0, 0.0, 1e-300, -7.5, 120.0, 1e9]
INTEGERS = [None, 0, -1, 17, 18, 119, 120, 2**40]
EXTRAS = [
    '{"visits": 1, "visits": 2.50}',
    '{"visits": 1} x',
    '{"visits": NaN}',
    '{"visits": 1e999}',
    "{}",
    '{"a": {}}',
    '{"address.city": "dot", "address": {"city": "nested"}, "Address City": "space"}',
    '{"Opt In": "true"}',
    '{"visits": "3", "Visits": true}',
    '{"tags": ["a", 1]}',
    '{"tags": ["\\u00e9\\"", ""]}',
    '{"visits": 1,}',
    '{" SSN ": {"ssn": 1}, "l": [[{"Credit Card": 1, "k": null}], 12345678901234567890123]}',
    '\u2003{"é": 1}\x1c',
    '{"k": {"ssn": "000"}, "k": 1}',
    '[{"visits": 1}]',
]
HEADER = "customer_id,email,signup_date,country"
CSV_FILES = [
    "",
    "\ufeff",
    "\n\r\n",
    HEADER,
    f"\n\n{HEADER}\r\n\r\nC1,a@b.co,2023-1-5\r\n",
    f'{HEADER}\nC1,"a"x,1,2',
    f'{HEADER}\nC1,a"b,1,2',
    f'{HEADER}\nC1,"open',
    f"{HEADER}\n1,2,3,4,",
    f'{HEADER}\n""\n \n"NA","a\n\n""b""",,x\ry',
    "a,A,a_2, a ,a_3,,?,# Referrals,fax,phone,Phone\n1,2,3,4,5,6,7,8,9,10,11",
    "mail,e mail,Email\nx,y,z",
    "i,big,d,b,s,e\n +1,9223372036854775808,1e999,TRUE, ,\n-0,1,.5, false,1,NULL",
    f"{HEADER},age,revenue\nC1,A@B.CO,5/1/2023,us,17.5,free\nC1,A@B.CO,5/1/2023,us,17.5,free\nC2, ,x,,,$5",
    f"{HEADER},revenue\n"
    + "".join(f"C{i},,20230105,{'ba'[i % 2]},{i or 10**6}\n" for i in range(20))
    + "C",
]
RECORD = '"customer_id": 7, "email": true, "signup_date": 20230105, "country"'
JSON_FILES = [
    "",
    "[]",
    "[{}]",
    "\ufeff[{}, {}]",
    "{}",
    "[1]",
    "[{}, null]",
    "[{}] x",
    '[{"age": NaN}]',
    "[{'a': 1}]",
    f'[{{{RECORD}: 1.5, "age": " 3", "revenue": "1e2", "is_active": 1}}, {{{RECORD}: ["x"], "age": 1e999}}]',
    f'[{{{RECORD}: "a", "country": "b\\u00e9", "age": true, "revenue": 2.50, "is_active": {{}}}}]',
]

EDGE_CASE_VALUES = {
    "customer_records": {
        **dict.fromkeys(["customer_id", "country", "tier", "notes"], TEXT),
        "email": [*TEXT, "É@X.COM", "a@b.co\n", "a@b.co.uk", "a@b@c", "@"],
        "signup_date": DATES,
        "is_active": [" YES", "1.0", "F", "on"],
        "age": INTEGERS,
        "revenue": NUMBERS,
    },
    "crm_contacts": {
        **dict.fromkeys(["cust_id", "email", "country", "tier", "notes"], TEXT),
        "full_name": [
            *TEXT,
            "a",
            "b",
            "ab",
            "aab",
            "aaab",
            "ba",
            "😀",
            "a😀",
            "Ann \t LEE",
            "ann lee",
            "ann lea",
        ],
        "mobile": [
            "+",
            "\u00a0+1234567890",
            "1234567890",
            "11234567890",
            "١٢٣٤٥٦٧٨٩٠",
            "x+1234567890",
            "²",
        ],
        "signup_date": DATES,
        "age": [
            "1e999",
            "25f",
            "0x10",
            "+.5",
            "1.",
            "Infinity",
            "120",
            "-0",
            "1_0",
            "18",
        ],
        "revenue": [
            "((5))",
            "(5",
            "5k)",
            "1.234,56",
            "-.",
            "--5",
            "5-",
            "5 k",
            "()",
            "9" * 400,
            "1e3",
            "100 rub",
        ],
        "extras": EXTRAS,
    },
    "purchases": {
        **dict.fromkeys(["customer_id", "channel", "category"], TEXT),
        "purchased_at": [
            None,
            *[datetime(year, 1, 1) for year in (999, 2024, 2025)],
            datetime(1969, 12, 31, 23, 59),
        ],
        "amount": [
            None,
            Decimal(0),
            Decimal("9999999999.99"),
            Decimal("-9999999999.99"),
        ],
    },
    "customer_updates": {
        **dict.fromkeys(["customer_id", "email", "country", "tier"], TEXT),
        "changed_at": [None, None, *[datetime(2024, 3, 10, 2, 30)] * 20],
        "revenue": NUMBERS,
    },
    "shop_profiles": {
        "city": TEXT,
        "age": NUMBERS,
        "session_minutes": NUMBERS,
        "login_count": INTEGERS,
    },
    "range_rules": {"min_value": [math.nan], "max_value": [math.nan, math.inf]},
    "label_maps": {"canonical_label": [None, None, " x "]},
}

# In the `awkward` variant, a third of the rows share one value in each of these columns.
SKEWED_COLUMNS = {
    "customer_records": ["customer_id"],
    "crm_contacts": ["source_file", "email"],
    "purchases": ["customer_id"],
    "customer_updates": ["customer_id"],
}

SPARSE_COLUMNS = {
    "customer_records": ["signup_date", "country", "revenue", "ip_address"],
    "crm_contacts": ["age", "revenue", "tier", "extras", "country"],
    "shop_profiles": ["age", "city", "churned", "session_minutes"],
    "purchases": ["amount", "purchased_at"],
    "customer_updates": ["changed_at", "tier"],
    "landing_files": ["file_text"],
}


def read(data_dir):
    return {name: pq.read_table(Path(data_dir) / f"{name}.parquet") for name in SCHEMAS}


def write(tables, data_dir):
    for name, table in tables.items():
        pq.write_table(table, Path(data_dir) / f"{name}.parquet")
    return str(data_dir)


def _transform_tables(tables, mutate_rows):
    """Apply `mutate_rows(name, rows, rng)` to each table, keep rows that share a key identical, and randomize row order."""
    result = {}
    for name, table in tables.items():
        rng, rows, key_col = (
            random.Random(name),
            table.to_pylist(),
            table.column_names[0],
        )
        mutate_rows(name, rows, rng)
        rows_by_key = {row[key_col]: row for row in rows}
        result[name] = pa.Table.from_pylist(
            [rows_by_key[row[key_col]] for row in rng.sample(rows, len(rows))],
            table.schema,
        )
    return result


def awkward(tables):
    """Return the tables with skewed keys, duplicate rows, edge-case values and malformed files."""

    def inject_edge_cases(name, rows, rng):
        for column in SKEWED_COLUMNS.get(name, ()):
            hot_key = next(row[column] for row in rows if row[column])
            for row in rng.sample(rows, len(rows) // 3):
                row[column] = hot_key
        for column, values in EDGE_CASE_VALUES.get(name, {}).items():
            for row, value in zip(rng.sample(rows, len(values)), values):
                row[column] = value
        if name in ("customer_records", "crm_contacts", "shop_profiles"):
            key_col = next(iter(rows[0]))
            rows += [
                {**row, key_col: 2**62 + i}
                for i, row in enumerate(rng.sample(rows, 30) + rows[:1] * 30)
            ]
        if name == "landing_files":
            files = [(".CSV", text) for text in CSV_FILES] + [
                (".json", text) for text in JSON_FILES
            ]
            for i, (suffix, text) in enumerate(files):
                delivered_at = datetime(2024, 1, 1) - timedelta(days=i // 3)
                rows.append(
                    dict(
                        zip(
                            rows[0],
                            (2**40 + i, "webshop", f"odd{suffix}", delivered_at, text),
                        )
                    )
                )

    return _transform_tables(tables, inject_edge_cases)


def sparse(tables):
    """Return the tables with mostly null values in columns that the jobs normally retain."""

    def inject_nulls(name, rows, rng):
        for column in SPARSE_COLUMNS.get(name, ()):
            for row in rng.sample(rows, len(rows) * 3 // 5):
                row[column] = None

    return _transform_tables(tables, inject_nulls)


def empty(tables):
    """Return empty tables with the same schemas."""
    return {name: table.slice(0, 0) for name, table in tables.items()}
