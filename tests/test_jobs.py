"""End-to-end tests for file-based jobs and their CLI. All customer records and PII are synthetic."""

import json
from dataclasses import replace
from datetime import datetime
from decimal import Decimal
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from burnish.cli import main
from burnish.operators.enrichment import flag_high_value
from burnish.operators.labels import build_label_table
from burnish.operators.text import trim_text
from burnish.plans import quarantine_replay
from burnish.plans.cleaning import CleaningJob
from burnish.plans.full_layers import build_full_preset
from burnish.plans.layers import CORE_PRESET, build_layers, describe_layers
from burnish.plans.per_file import CleanedFiles
from burnish.plans.publishing import write_purchase_star, write_with_quarantine
from burnish.plans.run import StepError, pandas_step
from burnish.queries import jobs
from burnish.settings import Settings
from burnish.sources.deliveries import from_folder
from burnish.sources.files import read_table
from burnish.sources.keyed_table import KeyedTable
from burnish.sources.tables import SCHEMAS, load, get_table_path
from burnish.storage import save
from tests.helpers import assert_rows, values

SETTINGS = Settings(as_of=datetime(2025, 1, 1))
EXPORT_CSV = """Customer ID,Email,Signup-Date,Country,Age,Revenue,SSN,Fax
K1, Ida@Example.org ,2024-12-01,no,61,40,000-00-0001,
K1, Ida@Example.org ,2024-12-01,no,61,40,000-00-0001,
K1,Ida@Example.org,2024-12-01,no,61,40,000-00-0001,
K2,,31/12/2024,,N/A,300,000-00-0002,
"""
HEADER = "customer_id,email,signup_date,country,revenue,ssn\n"


@pytest.fixture
def export(tmp_path):
    (tmp_path / "export.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "export.csv")


@pytest.fixture
def inbox(tmp_path):
    folder = tmp_path / "inbox"
    folder.mkdir()
    (folder / "a.csv").write_text(
        HEADER
        + "K1,a@example.org,20240101,us,10,000\nK2,b@example.org,20240101,,,000\n"
    )
    (folder / "b.csv").write_text(
        HEADER
        + "K1,a@example.org,20240101,us,10,000\nK3,c@example.org,20240101,de,70,000\n"
    )
    (folder / "broken.csv").write_text(HEADER + '"K4')
    (folder / "c.json").write_text(
        '[{"customer_id": 5, "email": "E@X.ORG", "signup_date": "x", "country": "fr"}]'
    )
    return folder


@pytest.fixture
def cli(spark, tmp_path, capsys):
    """Provide a CLI runner that uses default directories under tmp_path and returns the exit code and summary."""

    def run_cli(*args, settings=""):
        defaults = f'processed_dir = "{tmp_path}/processed"\nlayers_dir = "{tmp_path}/layers"\nas_of = 2025-01-01\n'
        (tmp_path / "settings.toml").write_text(defaults + settings)
        exit_code = main(
            [*map(str, args), "--settings", str(tmp_path / "settings.toml")]
        )
        return exit_code, json.loads(capsys.readouterr().out)

    return run_cli


def _get_file_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def test_cli_runs_default_job(spark, cli, export, tmp_path):
    for _ in range(2):
        exit_code, summary = cli(
            "clean", "--input", export, "--audit", tmp_path / "audit"
        )
    assert (exit_code, summary["rows"], summary["columns"]) == (
        0,
        {"in": 4, "out": 3},
        {"in": 8, "out": 9},
    )
    assert len(summary["steps"]) == 14 and len(summary["warnings"]) == 3
    k1_row = (
        "K1",
        "ida@example.org",
        "2024-12-01 00:00:00.000000",
        "NO",
        61,
        40.0,
        31,
        "50-64",
        False,
    )
    k2_row = (
        "K2",
        None,
        "2024-12-31 00:00:00.000000",
        "NO",
        61,
        300.0,
        1,
        "50-64",
        True,
    )
    assert_rows(
        read_table(spark, str(tmp_path / "processed/clean_export.csv")),
        [k1_row, k1_row, k2_row],
    )
    audit_df = spark.read.parquet(str(tmp_path / "audit")).where(
        "validation_passed AND elapsed_seconds > 0"
    )
    assert values(audit_df.groupBy("run_id").count()) == [15, 15]


def test_invalid_or_missing_input_fails_without_writing_output(cli, export, tmp_path):
    exit_code, summary = cli(
        "clean", "--input", export, settings='required_columns = ["phone"]'
    )
    assert (exit_code, summary["validation_passed"], summary["steps"]) == (1, False, [])
    assert cli("clean", "--input", tmp_path / "absent.csv")[0] == 1
    assert not (tmp_path / "processed").exists()
    assert (
        cli(
            "clean",
            "--input",
            export,
            "--skip-validation",
            settings='required_columns = ["phone"]',
        )[0]
        == 0
    )


@pytest.mark.parametrize(
    "name, text", [("a.csv", ""), ("b.csv", HEADER), ("c.json", "[]")]
)
def test_file_without_records_is_rejected_as_empty(cli, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert cli("clean", "--input", tmp_path / name)[1]["errors"] == [
        "the table is empty"
    ]


def test_job_handles_duplicate_headers_and_nested_json(spark, cli, tmp_path):
    (tmp_path / "a.csv").write_text(
        "Phone,phone,a.b,,value,count\n1,x,,2,p,1\n,y,3,2,,2\n"
    )
    (tmp_path / "b.json").write_text(
        '[{"Geo": {"lat": 1}, "tags": ["x"], "email": 5, "country": 1, "age": "old"}]'
    )
    for name in ("a.csv", "b.json"):
        assert cli("clean", "--input", tmp_path / name, "--skip-validation")[0] == 0
    output_df = read_table(spark, str(tmp_path / "processed/clean_a.csv"))
    assert (
        output_df.columns == ["phone", "phone_2", "ab", "unnamed", "value", "count"]
        and output_df.dropna().count() == 2
    )
    assert_rows(
        read_table(spark, str(tmp_path / "processed/clean_b.parquet")),
        [((1,), None, "1", "5", ["x"], None)],
    )


def test_job_refuses_to_overwrite_input(cli, export):
    assert cli("clean", "--input", export, "--output", export)[0] == 1
    assert Path(export).read_text() == EXPORT_CSV


@pytest.mark.parametrize(
    "settings",
    [
        "missing_threshold = 0",
        "outlier_deviations = -1",
        "duplicate_keys = []",
        "typo = 1",
        "column_types = {a = 'x'}",
    ],
)
def test_invalid_settings_are_rejected(cli, export, settings):
    exit_code, summary = cli("validate", "--input", export, settings=settings)
    assert exit_code == 1 and settings.split()[0] in summary["errors"][0]


def test_validate_and_profile_commands(cli, inbox):
    assert cli("validate", "--input", inbox / "a.csv")[0] == 0
    assert cli("profile", "--input", inbox / "b.csv")[1]["columns"][4]["p50"] == 40


def test_deduplication_by_key_keeps_first_row_in_file_order(spark, tmp_path):
    rows = "".join(f"K1,{n}@example.org,20240101,us,{n},0\n" for n in (5, 1, 9, 3))
    (tmp_path / "in.csv").write_text(HEADER + rows)
    job = CleaningJob(replace(SETTINGS, duplicate_keys=["customer_id"]))
    output_df = job.clean_path(
        spark, str(tmp_path / "in.csv"), str(tmp_path / "out")
    ).output.table
    assert values(output_df, "revenue") == [5] and not any(
        name.startswith("_") for name in output_df.columns
    )


def test_custom_steps_override_only_the_corresponding_defaults(table):
    df = table("country string, revenue double", (" us ", None), (" us ", 2.0))
    cleaned_df, report = CleaningJob(
        SETTINGS, [trim_text], skip_validation=True
    ).clean_table(df)
    assert_rows(cleaned_df, [("US", None, False), ("US", 2.0, True)])
    assert [step.name for step in report.steps][:2] == [
        "trim_text",
        "normalize_country",
    ] and report.output_rows == 2
    unchanged_df, report = CleaningJob(
        SETTINGS, [], [], skip_validation=True
    ).clean_table(df)
    assert unchanged_df.collect() == df.collect() and not report.steps
    assert CleaningJob(SETTINGS, [], []).clean_table(df)[0] is None


def test_pandas_function_can_be_used_as_step(table):
    def in_cents(pdf):
        return pdf.assign(revenue=pdf["revenue"] * 100)

    job = CleaningJob(SETTINGS, [pandas_step(in_cents)], [], skip_validation=True)
    cleaned_df, report = job.clean_table(table("revenue double", 1.5, None))
    assert values(cleaned_df) == [150, None] and report.steps[0].name == "in_cents"


def fails_when_applied(df):
    return df.select("no_such_column")


def fails_when_executed(df):
    return df.withColumn("revenue", F.col("revenue") / (F.col("revenue") - 2))


@pytest.mark.parametrize("step", [fails_when_applied, fails_when_executed])
def test_failing_step_aborts_run_and_is_named_in_error(spark, step):
    job = CleaningJob(
        SETTINGS,
        [trim_text, step, trim_text],
        [partial(flag_high_value)],
        skip_validation=True,
    )
    with pytest.raises(StepError, match=f"^{step.__name__}: "):
        job.clean_table(spark.range(4).toDF("revenue"))


def test_layer_build_stops_at_requested_level(cli, export, tmp_path):
    exit_code, summary = cli("layers", "--input", export, "--level", "platinum")
    assert (
        exit_code == 1
        and "bronze, silver, gold" in summary["errors"][0]
        and not (tmp_path / "layers").exists()
    )
    _, summary = cli("layers", "--input", export, "--level", " Silver ")
    assert {name: layer["rows"] for name, layer in summary.items()} == {
        "bronze": 4,
        "silver": 2,
    }
    assert sorted(path.name for path in (tmp_path / "layers").iterdir()) == [
        "bronze",
        "silver",
    ]


def test_build_resumes_from_failed_gold_layer(spark, export, tmp_path):
    def failing_gold(run):
        run.table = run.table.withColumn(
            "fault", F.raise_error("disk full").cast("int")
        )

    build = partial(build_layers, spark, export, None, settings=SETTINGS)
    with pytest.raises(Exception, match="disk full"):
        build(str(tmp_path / "a"), preset=replace(CORE_PRESET, gold=failing_gold))
    mtimes_before = _get_file_mtimes(tmp_path / "a/bronze") | _get_file_mtimes(
        tmp_path / "a/silver"
    )
    resumed_layers = build(str(tmp_path / "a"), resume=True)
    assert mtimes_before == _get_file_mtimes(tmp_path / "a/bronze") | _get_file_mtimes(
        tmp_path / "a/silver"
    )
    assert values(describe_layers(resumed_layers), "reused") == [True, True, False]
    assert_rows(
        resumed_layers["gold"].table, build(str(tmp_path / "b"))["gold"].table.collect()
    )


def test_stale_layers_are_not_reused(spark, export, tmp_path):
    build = partial(
        build_layers,
        spark,
        export,
        root=str(tmp_path / "layers"),
        settings=SETTINGS,
        resume=True,
    )
    build("silver")
    Path(export).write_text(EXPORT_CSV + "K3,c@example.org,20240101,se,20,1,,\n")
    assert not build("bronze")["bronze"].reused
    assert [(layer.reused, layer.rows) for layer in build("silver").values()] == [
        (True, 5),
        (False, 3),
    ]


def test_changed_side_inputs_rebuild_affected_layers_and_keep_colliding_columns(
    spark, table, tmp_path
):
    (tmp_path / "in.csv").write_text(
        "customer_id,country,lifetime_value,segment\nK1,norway,7,retail\n"
    )

    def build(amount, label):
        purchases_df = table(
            SCHEMAS["purchases"],
            (1, "K1", datetime(2024, 1, 1), None, Decimal(amount), None, None),
        )
        preset = build_full_preset(
            build_label_table(spark, {"country": {"norway": label}}), purchases_df
        )
        layers = build_layers(
            spark,
            str(tmp_path / "in.csv"),
            None,
            str(tmp_path / "out"),
            SETTINGS,
            preset,
            True,
        )
        gold = (
            layers["gold"]
            .table.select("country", "lifetime_value", "lifetime_value_2", "segment_2")
            .first()
        )
        return [name for name, layer in layers.items() if layer.reused], *gold

    build(5, "NO")
    assert build(900, "NO") == (["bronze", "silver"], "NO", 900, 7, "retail")
    assert build(900, "NOR") == (["bronze"], "NOR", 900, 7, "retail")


def test_level_defaults_to_settings_unless_overridden(cli, export):
    assert list(
        cli("layers", "--input", export, settings='default_level = "Bronze"')[1]
    ) == ["bronze"]
    assert (
        len(
            cli(
                "layers",
                "--input",
                export,
                "--level",
                "bronze",
                settings='default_level = "silver"',
            )[1]
        )
        == 1
    )
    assert cli("layers", "--input", export, settings='default_level = "tin"')[0] == 1


def test_custom_steps_job_audits_steps_and_leaves_no_pii(spark, sample_dir):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(shared_dir.iterdir())
    jobs.custom_steps_job(spark, sample_dir)
    (output_dir,) = set(shared_dir.iterdir()) - paths_before
    assert values(
        spark.read.parquet(str(output_dir / "audit")).sort("step_no"), "step_name"
    )[1:] == [
        *[
            "trim_text",
            "normalize_email",
            "add_email_domain",
            "drop_duplicate_rows",
            "impute_missing",
        ],
        *["normalize_country", "flag_high_value"],
    ]
    assert not any(
        "ssn" in pq.read_schema(file).names for file in output_dir.rglob("*.parquet")
    )


def test_interrupted_quarantine_replay_can_be_retried(
    spark, table, tmp_path, monkeypatch
):
    rows = [
        (1, "K1", "a@example.org", "NO"),
        (2, " K2", None, "SE"),
        (3, "K2", None, None),
    ]
    write_with_quarantine(
        table("n int, customer_id string, email string, country string", *rows),
        str(tmp_path),
    )
    schema = "update_id bigint, customer_id string, changed_at timestamp_ntz, email string, country string"
    updates_df = table(
        schema,
        (8, "K2", datetime(2024, 1, 1), " b@example.org", ""),
        (9, "K2", None, "old", None),
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            quarantine_replay,
            "save",
            lambda *args, **kwargs: save(*args, **kwargs) if kwargs else 1 / 0,
        )
        quarantine_replay.replay_updates(str(tmp_path), updates_df, "n")
    for _ in range(2):
        valid_df, quarantine_df = quarantine_replay.replay_updates(
            str(tmp_path), updates_df, "n"
        )
        assert_rows(
            valid_df,
            [(*rows[0], None, None), (2, " K2", "b@example.org", "SE", 8, None)],
        )
        assert_rows(
            quarantine_df,
            [(3, "K2", "b@example.org", None, 8, None, "missing country")],
        )


def test_builds_full_preset_layers_from_file(spark, cli, sample_dir, tmp_path):
    extras = '"{""SSN"": ""000"", ""cards"": [{""credit_card"": 0}], ""home"": {""city"": ""Oslo""}}"'
    (tmp_path / "contacts.csv").write_text(
        "Cust ID,email,signup_date,country,revenue,password,extras\n"
        f"C000000000,a@example.org,2024-06-01T12:00:00Z,Norway,$1.5K,x,{extras}\n"
        f"K2,A@example.org,2024-06-02,Norway,,x,{extras}\n"
        f"K3,c@example.org,someday,Norway,5,x,{extras}\n"
    )
    settings = """business_keys = [["email"]]
                  timezone = "Europe/Oslo"
                  column_aliases = {cust_id = "customer_id"}
                  label_maps = {country = {norway = "NO"}}"""
    options = [
        "--input",
        tmp_path / "contacts.csv",
        "--full",
        "--purchases",
        get_table_path(sample_dir, "purchases"),
    ]
    assert cli("layers", *options, settings=settings)[0] == 0
    tables = {
        path.name: spark.read.parquet(str(path))
        for path in (tmp_path / "layers").iterdir()
    }
    assert {
        "gold_period_aggregates",
        "gold_dim_customer",
        "gold_dim_country",
        "gold_dim_date",
    } < set(tables)
    (gold,) = tables["gold"].collect()
    assert (gold.country, gold.revenue, gold.extras_home_city, gold.segment) == (
        "NO",
        1500,
        "Oslo",
        "champion",
    )
    assert (
        gold.signup_date_local.hour == 14
        and gold.customer_key == tables["gold_dim_customer"].first().customer_key
    )
    assert gold["_source_file"].endswith("contacts.csv") and gold["_row_number"] == 1
    assert gold["_row_hash"] in values(tables["bronze"], "_row_hash")
    assert values(tables["silver_quarantine"], "_quarantine_reason") == [
        "missing signup_date"
    ]
    for name in ("silver", "silver_quarantine", "gold"):
        assert not {"password", "extras", "extras_ssn", "extras_cards"} & set(
            tables[name].columns
        )


def test_folder_is_cleaned_as_single_dataset(spark, cli, inbox, tmp_path):
    exit_code, summary = cli("clean-folder", "--input", inbox)
    cleaned_df = spark.read.csv(str(tmp_path / "processed/clean_inbox"), header=True)
    assert (exit_code, summary["rows"]) == (
        0,
        {"in": 4, "out": 3},
    ) and "ssn" not in cleaned_df.columns
    assert_rows(
        cleaned_df.select("customer_id", "revenue"),
        [("K1", "10.0"), ("K2", "40.0"), ("K3", "70.0")],
    )
    assert values(
        spark.read.parquet(str(tmp_path / "processed/clean_inbox_rejected")),
        "file_name",
    ) == ["broken.csv"]
    _, summary = cli(
        "clean-folder",
        "--input",
        inbox,
        "--format",
        "json",
        "--output",
        tmp_path / "out.json",
    )
    assert values(read_table(spark, str(tmp_path / "out.parquet")), "email") == [
        "e@x.org"
    ]


def test_landing_keeps_unknown_columns(spark, cli, inbox, tmp_path):
    assert cli("land", "--input", inbox, "--output", tmp_path / "bronze") == (
        0,
        {"rows": 4, "unreadable_files": 1},
    )
    bronze_df = spark.read.parquet(str(tmp_path / "bronze"))
    assert (
        values(bronze_df, "other_columns") == [{"ssn": "000"}] * 4
        and len(set(values(bronze_df, "_row_hash"))) == 3
    )


def test_files_are_cleaned_once_and_can_be_reprocessed_individually(
    spark, cli, inbox, tmp_path
):
    command = ("clean-each", "--input", inbox, "--output", tmp_path / "out")
    assert cli(*command) == (0, {"files": 3})
    (inbox / "a.csv").write_text(HEADER + "K9,a@example.org,20240101,us,99,000\n")
    assert cli(*command) == (0, {"files": 0})
    cleaned_files = CleanedFiles(spark, str(tmp_path / "out"))
    assert sorted(values(cleaned_files.rows(), "revenue")) == [10, 10, 10, 70]

    changed_df = from_folder(spark, inbox).where("file_name = 'a.csv'")
    assert cleaned_files.process(changed_df, SETTINGS, redo=True) == 1
    assert sorted(values(cleaned_files.rows(), "revenue")) == [10, 70, 99]
    assert values(cleaned_files.rows(changed_df.first().file_id), "customer_id") == [
        "K9"
    ]
    status_df = cleaned_files.run_records().select("file_name", "status", "output_rows")
    assert_rows(
        status_df,
        [
            ("a.csv", "passed", 1),
            ("b.csv", "passed", 2),
            ("broken.csv", "unreadable", 0),
        ],
    )


def test_date_format_is_inferred_per_file_regardless_of_size(spark, tmp_path):
    (input_dir := tmp_path / "dated").mkdir()
    for name, unambiguous_day, copies in (
        ("small", "1/25", 1),
        ("large", "1/25", 4000),
        ("other", "25/1", 1),
    ):
        rows = [
            f"{name},{n},{day}/2023,us,1,0\n"
            for n in range(copies)
            for day in ("1/2", unambiguous_day, "3/4")
        ]
        (input_dir / f"{name}.csv").write_text(HEADER + "".join(rows))
    cleaned_files = CleanedFiles(spark, str(tmp_path / "out"))
    cleaned_files.process(
        from_folder(spark, input_dir),
        replace(SETTINGS, date_formats=["d/M/yyyy", "M/d/yyyy"]),
    )
    dates_df = (
        cleaned_files.rows()
        .selectExpr("customer_id", "month(signup_date)", "day(signup_date)")
        .distinct()
    )
    month_first = [
        (name, *day) for name in ("small", "large") for day in ((1, 2), (1, 25), (3, 4))
    ]
    assert_rows(
        dates_df, [*month_first, ("other", 2, 1), ("other", 1, 25), ("other", 4, 3)]
    )


def test_retry_after_interrupted_run_does_not_duplicate_rows(
    spark, inbox, tmp_path, monkeypatch
):
    cleaned_files = CleanedFiles(spark, str(tmp_path / "out"))
    files_df = from_folder(spark, inbox)
    cleaned_files.process(files_df.where("file_name = 'a.csv'"), SETTINGS)
    with monkeypatch.context() as patch:
        patch.setattr(KeyedTable, "upsert", lambda *_: 0)
        cleaned_files.process(files_df, SETTINGS)
    assert cleaned_files.rows().count() == 2
    cleaned_files.process(files_df, SETTINGS)
    assert cleaned_files.rows().count() == 4


def test_appends_to_quarantine_and_overwrites_valid_table(table, tmp_path):
    for _ in range(2):
        valid_df, quarantine_df = write_with_quarantine(
            table("email string", "a@example.org", None), str(tmp_path)
        )
    assert (valid_df.count(), quarantine_df.count()) == (1, 2)


def test_dimension_keys_match_fact_table_foreign_keys(spark, sample_dir, tmp_path):
    star_schema = write_purchase_star(
        load(spark, sample_dir, "purchases"), str(tmp_path)
    )
    for name in ("customer", "channel", "category", "date"):
        foreign_keys = set(
            values(star_schema["fact_purchase"].table.select(f"{name}_key"))
        ) - {None}
        assert sorted(
            values(star_schema[f"dim_{name}"].table, f"{name}_key")
        ) == sorted(foreign_keys)
