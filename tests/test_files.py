"""Tests for file I/O, delivery folders, keyed tables and shared storage. Malformed files are intentional."""

import csv
import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from burnish.settings import REQUIRED_COLUMNS, Settings
from burnish.sources import deliveries
from burnish.sources.files import read_table, write_table
from burnish.sources.keyed_table import KeyedTable
from burnish.sources.tables import load
from burnish.storage import Scratch, read_metadata, get_shared_dir
from tests.helpers import assert_rows, configured, values


def _write_file(folder, name, content, encoding="utf-8"):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode(encoding))
    return str(path)


def test_csv_types_are_inferred_after_replacing_null_tokens(spark, tmp_path):
    path = _write_file(
        tmp_path,
        "t.CSV",
        '\ufeffn,x,ok,note\r\n1,NA,true,"a ""b""\nc"\r\nN/A,2.5,FALSE, pad \r\n3\r\n',
    )
    df = read_table(spark, path)
    assert df.dtypes == [
        ("n", "bigint"),
        ("x", "double"),
        ("ok", "boolean"),
        ("note", "string"),
    ]
    assert_rows(
        df,
        [
            (1, None, True, 'a "b"\nc'),
            (None, 2.5, False, " pad "),
            (3, None, None, None),
        ],
    )


@pytest.mark.parametrize(
    "written, declared",
    [("latin-1", "ISO-8859-1"), ("utf-16", "UTF-16"), ("utf-8-sig", "UTF-8")],
)
def test_csv_preserves_duplicate_headers_and_respects_encoding(
    spark, tmp_path, written, declared
):
    path = _write_file(tmp_path, "t.csv", "Größe,größe,Größe\né,b,c\n", written)
    df = read_table(spark, path, Settings(encoding=declared))
    assert df.columns == ["Größe", "größe", "Größe"] and tuple(df.first()) == (
        "é",
        "b",
        "c",
    )


@pytest.mark.parametrize(
    "last", ["8, 2.5 ,true", "1.5,1e3,1", "\t7,0x1p3,", "9223372036854775808,25f,x"]
)
def test_staged_csv_schema_inference_includes_last_row(spark, tmp_path, last):
    path = _write_file(
        tmp_path, "t.csv", "whole,fraction,late\n" + "7,0.5,\n" * 600 + last
    )
    with Scratch(spark) as scratch:
        staged_df = read_table(spark, path, scratch=scratch)
        direct_df = read_table(spark, path)
        assert staged_df.dtypes == direct_df.dtypes
        assert_rows(staged_df, direct_df.collect())


def test_csv_with_more_fields_than_header_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="more fields than the header"):
        read_table(spark, _write_file(tmp_path, "long.csv", "a,b\n1,2\n1,2,3\n"))


def test_csv_files_are_unioned_by_name_with_blank_and_duplicate_headers(
    spark, tmp_path
):
    _write_file(tmp_path, "parts/1.csv", ",email,country,email\n0,a@x.co,US,first\n")
    _write_file(
        tmp_path, "parts/2 [new].csv", '\n,country,email,"two\nlines"\n1,DE,b@x.co,5\n'
    )
    df = read_table(spark, str(tmp_path / "parts"))
    assert df.columns == ["", "email", "country", "email", "two\nlines"]
    assert_rows(df, [(0, "a@x.co", "US", "first", None), (1, "b@x.co", "DE", None, 5)])


def test_numeric_looking_ids_and_phones_are_read_as_strings(spark, tmp_path):
    csv_path = _write_file(
        tmp_path, "t.csv", "Customer ID,phone,visits\n007,0123,007\n7,,7\n"
    )
    json_path = _write_file(
        tmp_path, "t.json", '[{"customer_id": 7, "phone": 123, "visits": 7}]'
    )
    assert_rows(read_table(spark, csv_path), [("007", "0123", 7), ("7", None, 7)])
    assert_rows(read_table(spark, json_path), [("7", "123", 7)])


def test_json_folder_can_mix_arrays_and_json_lines(spark, tmp_path):
    _write_file(
        tmp_path, "t.json/1.json", '[{"n": 1, "x": null},\n {"n": 2, "x": null}]'
    )
    _write_file(tmp_path, "t.json/2.json", '{"scores":{"0":1}}\n{"n": 2.5, "x": 3}\n')
    expected = {
        (1.0, None, None),
        (2.0, None, None),
        (None, (1,), None),
        (2.5, None, 3),
    }
    assert set(read_table(spark, str(tmp_path / "t.json")).collect()) == expected


@pytest.mark.parametrize("rest", ['\n[{"a": 2}]', '], {"a": 2}'])
def test_json_array_with_trailing_content_is_rejected(spark, tmp_path, rest):
    with pytest.raises(ValueError, match="other than one JSON array"):
        read_table(spark, _write_file(tmp_path, "t.json", '[{"a": 1}]' + rest))


@pytest.mark.parametrize(
    "text",
    ['\ufeff\n [{"a": 1},\n {"a": 2, "b": "x"}]', '{"a": 1}\n{"a": 2, "b": "x"}\n'],
)
def test_reads_json_arrays_and_json_lines(spark, tmp_path, text):
    assert_rows(
        read_table(spark, _write_file(tmp_path, "t.json", text)), [(1, None), (2, "x")]
    )


def test_column_oriented_json_is_rejected_with_hint(spark, tmp_path):
    with pytest.raises(ValueError, match="array of records"):
        read_table(spark, _write_file(tmp_path, "t.json", '{"a":{"0":1,"1":2}}'))


def test_unsupported_extensions_and_missing_inputs_raise(spark, tmp_path):
    with pytest.raises(ValueError, match=r"cannot read \.xlsx"):
        read_table(spark, _write_file(tmp_path, "t.xlsx", "x"))
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path / "absent.csv"))


@pytest.mark.parametrize("split_bytes", [700, 10**8])
def test_row_numbers_follow_file_order_for_any_split_size(spark, tmp_path, split_bytes):
    for name in "ab":
        _write_file(
            tmp_path,
            f"t.csv/{name}.csv",
            "n\n" + "".join(f"{n}\n" for n in range(1, 1001)),
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = read_table(spark, str(tmp_path / "t.csv"), positions=True).collect()
        assert (
            read_table(spark, str(tmp_path / "t.csv")).rdd.getNumPartitions()
            >= 7000 // split_bytes
        )
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(set(rows)) == 2000 and all(row.n == row["_row_number"] for row in rows)


def test_writes_standard_csv_and_overwrites_previous_output(table, tmp_path):
    texts = [
        "a\r\nb",
        "a\rb",
        " pad ",
        '"',
        'x\\"y\\',
        "#",
        "\x00",
        "NA",
        "é,😀",
        "long " * 5000,
    ]
    timestamp = datetime(2024, 3, 10, 2, 30, 0, 7)
    path = str(tmp_path / "out.csv")
    write_table(table("old int", 1), path)
    written = write_table(
        table(
            "v string, t timestamp_ntz, l array<int>",
            *[(v, timestamp, [1]) for v in texts],
        ),
        path,
    )
    assert written.rows == len(texts)
    assert_rows(written.table, [(text, timestamp, "[1]") for text in texts])
    actual = []
    for part_file in Path(path).glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            actual += [row["v"] for row in csv.DictReader(csv_file, strict=True)]
    assert sorted(actual) == sorted(texts)


@pytest.mark.parametrize(
    "name", ["out.csv", "out.parquet", "out.csv/notes.txt", "out.parquet/.git/config"]
)
def test_write_does_not_overwrite_unrelated_files(table, tmp_path, name):
    existing_file = Path(_write_file(tmp_path, name, "keep me"))
    with pytest.raises(FileExistsError):
        write_table(table("n int", 1), str(tmp_path / name.split("/")[0]))
    assert existing_file.read_text() == "keep me"


@pytest.mark.parametrize("name", ["out.csv", "out.parquet"])
def test_failed_write_preserves_previous_output(spark, table, tmp_path, name):
    write_table(table("n int", 1), str(tmp_path / name))
    with pytest.raises(Exception, match="stopped"):
        write_table(
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), 2) AS n"),
            str(tmp_path / name),
        )
    assert values(read_table(spark, str(tmp_path / name))) == [1]
    assert [path.name for path in tmp_path.glob("[!.]*")] == [name]


@pytest.mark.parametrize(
    "name, written",
    [("a.json", "a.parquet"), ("a", "a.parquet"), ("a.b.Parquet", "a.b.Parquet")],
)
def test_non_csv_output_defaults_to_parquet(spark, table, tmp_path, name, written):
    write_table(table("n int", 1), str(tmp_path / name))
    assert values(read_table(spark, str(tmp_path / written))) == [1]


def test_delivery_folder_is_validated_per_file(spark, tmp_path):
    header = "customer_id,email,signup_date,country\n"
    _write_file(tmp_path, "shop/good one.csv", header + "1,2,3,4\n")
    _write_file(tmp_path, "shop/header.csv", header)
    _write_file(tmp_path, "shop/latin.csv", header + "é\n", "latin-1")
    _write_file(tmp_path, "shop/zero bytes.csv", "")
    _write_file(tmp_path, "app/keys.json", '[{"email": 1}]')
    _write_file(tmp_path, "app/notes.txt", "x")
    _write_file(tmp_path, "app/huge+1.csv", header + "1,2,3,4\n" * 200)
    for hidden_file in ("_b.csv", "app/_old/c.csv", "app/_SUCCESS"):
        _write_file(tmp_path, hidden_file, header)
    with configured(spark, {"spark.sql.sources.binaryFile.maxLength": 1000}):
        statuses = (
            deliveries.validate_files(deliveries.from_folder(spark, tmp_path))
            .select("file_name", "status")
            .collect()
        )
    assert len(statuses) == 9 and dict(statuses) == {
        **dict.fromkeys(["huge+1.csv", "_b.csv", "c.csv"], "unreadable"),
        "good one.csv": "passed",
        "header.csv": "empty",
        "latin.csv": "unreadable",
        "zero bytes.csv": "unreadable",
        "keys.json": "missing_columns",
        "notes.txt": "unsupported",
    }


def test_long_fields_and_many_records_do_not_cause_stack_overflow(spark, tmp_path):
    _write_file(
        tmp_path,
        "big.csv",
        'email,country\n"' + 'x""\r\n' * 100_000 + '",US\n' + 'a,"b"\r\n' * 50_000,
    )
    df = deliveries.csv_rows(
        deliveries.parse_csv(deliveries.from_folder(spark, tmp_path))
    )
    assert tuple(df.agg(F.count("*"), F.max(F.length("email"))).first()) == (
        50_001,
        400_000,
    )


def test_chunking_records_does_not_change_results(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(deliveries, "RECORDS_PER_CHUNK", 4)
    files_df = deliveries.from_landing_table(load(spark, sample_dir, "landing_files"))
    parsed_df = deliveries.parse_csv(files_df)
    chunked_df = deliveries.split_into_chunks(deliveries.parse_csv(files_df))
    assert max(values(chunked_df.select(F.size("records")).dropna())) == 4
    for transform in (deliveries.csv_rows, deliveries.infer_column_types):
        assert_rows(transform(chunked_df), transform(parsed_df).collect())


@pytest.mark.parametrize("file_format", ["csv", "json"])
def test_large_file_does_not_cause_partition_skew(
    spark, tmp_path, monkeypatch, file_format
):
    monkeypatch.setattr(deliveries, "RECORDS_PER_CHUNK", 10)
    _write_file(tmp_path, "big.csv", ",".join(REQUIRED_COLUMNS) + "\n1,2,3,4" * 2000)
    _write_file(
        tmp_path, "big.json", json.dumps([dict.fromkeys(REQUIRED_COLUMNS, 1)] * 2000)
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        df = deliveries.parse_validated_records(
            deliveries.from_folder(spark, tmp_path), file_format
        )
        partition_sizes = values(df.groupBy(F.spark_partition_id()).count())
    assert sum(partition_sizes) == 2000 and max(partition_sizes) < 600


def test_keyed_table_upserts_and_compacts(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["k"], compact_after=3)
    expected = {}
    assert not target.exists()
    for version in range(6):
        changes = {version: version, version // 2: version}
        assert target.upsert(table("k int, v int", *changes.items())) == len(changes)
        expected |= changes
        assert_rows(target.read(), expected.items())
    assert len(target.superseded()) == 4
    assert not any(
        folder in file
        for folder in target.superseded()
        for file in target.read().inputFiles()
    )


def test_failed_upsert_leaves_table_unchanged(spark, table, tmp_path):
    target = KeyedTable(spark, str(tmp_path), ["k"])
    target.upsert(table("k bigint, v int", (1, 1)))
    with pytest.raises(Exception, match="stopped"):
        target.upsert(
            spark.range(8).selectExpr(
                "id AS k", "if(id = 7, raise_error('stopped'), 2) AS v"
            )
        )
    assert_rows(target.read(), [(1, 1)])
    target.upsert(table("k bigint, v int", (2, 3)))
    assert_rows(target.read(), [(1, 1), (2, 3)])


def test_scratch_tables_are_staged_in_shared_dir_and_cleaned_up(spark, table):
    with Scratch(spark) as scratch:
        path = Path(scratch.stage(table("n int", 1)).path)
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_without_shared_dir_raises():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_truncated_metadata_is_treated_as_missing(spark, tmp_path):
    assert read_metadata(spark, _write_file(tmp_path, "marker", '{"rows": 1')) is None
