"""The command line. Every command prints a JSON summary and exits with 0 on success, 1 on failure."""

import argparse
import json
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from burnish.operators.profiling import profile
from burnish.operators.validation import validate
from burnish.plans.cleaning import CleaningJob
from burnish.plans.delivery_jobs import clean_folder, ingest_folder
from burnish.plans.full_layers import build_full_preset
from burnish.plans.layers import CORE_PRESET, build_layers
from burnish.plans.per_file import CleanedFiles
from burnish.session import get_session
from burnish.settings import MEDALLION_LAYERS, Settings
from burnish.sources.deliveries import from_folder
from burnish.sources.files import read_table

logger = logging.getLogger(__name__)


def _clean(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> dict:
    """Validate, clean and enrich one CSV, JSON or Parquet table."""
    job = CleaningJob(
        settings, skip_validation=args.skip_validation, audit_path=args.audit
    )
    return job.clean_path(spark, args.input, args.output).summary()


def _layers(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> dict:
    """Build bronze, silver and gold tables up to a level."""
    labels, purchases = (
        path and read_table(spark, path, settings)
        for path in (args.labels, args.purchases)
    )
    preset = build_full_preset(labels, purchases) if args.full else CORE_PRESET
    layers = build_layers(
        spark, args.input, args.level, args.output, settings, preset, args.resume
    )
    return {
        name: {"path": layer.path, "rows": layer.rows, "reused": layer.reused}
        for name, layer in layers.items()
    }


def _clean_folder(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> dict:
    """Clean a folder of deliveries as one input, setting aside the files that fail their checks."""
    job = CleaningJob(settings, audit_path=args.audit)
    return clean_folder(spark, args.input, args.format, args.output, job).summary()


def _clean_each(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> dict:
    """Clean each CSV delivery in a folder with its own statistics, skipping finished files."""
    return {
        "files": CleanedFiles(spark, args.output).process(
            from_folder(spark, args.input), settings, args.redo
        )
    }


def _land(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> dict:
    """Land a folder of CSV deliveries with differing headers in one bronze table."""
    result = ingest_folder(spark, args.input, args.output, settings)
    return {"rows": result.bronze.rows, "unreadable_files": result.unreadable.rows}


def _validate(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> dict:
    """List a table's errors and warnings without changing it."""
    result = validate(read_table(spark, args.input, settings), settings)
    return {
        "verdict": result.summary(),
        "errors": result.errors,
        "warnings": result.warnings,
    }


def _profile(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> dict:
    """Describe each column of a table."""
    return {
        "columns": [
            row.asDict()
            for row in profile(read_table(spark, args.input, settings)).collect()
        ]
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="burnish", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, handler) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        subparser.add_argument(
            "--input", required=True, help="a file, folder or glob pattern"
        )
        subparser.add_argument("--settings", help="a TOML, YAML or JSON settings file")
        return subparser

    clean_parser = add_command("clean", _clean)
    folder_parser = add_command("clean-folder", _clean_folder)
    clean_parser.add_argument(
        "--skip-validation",
        action="store_true",
        help="clean even if required columns are absent",
    )
    folder_parser.add_argument(
        "--format",
        choices=("csv", "json"),
        default="csv",
        help="the deliveries to take",
    )
    for subparser in (clean_parser, folder_parser):
        subparser.add_argument(
            "--output", help="default: clean_<input name> in the processed folder"
        )
        subparser.add_argument(
            "--audit", help="a table to which the run's steps are appended"
        )

    layers_parser = add_command("layers", _layers)
    layers_parser.add_argument(
        "--output", help="the folder that holds the levels; default: the layers folder"
    )
    layers_parser.add_argument(
        "--level",
        help=f"one of {', '.join(MEDALLION_LAYERS)}; default: that of the settings",
    )
    layers_parser.add_argument(
        "--resume",
        action="store_true",
        help="reuse the levels that are already complete",
    )
    layers_parser.add_argument(
        "--full",
        action="store_true",
        help="use the full recipes instead of the core ones",
    )
    layers_parser.add_argument("--labels", help="a label table for full silver")
    layers_parser.add_argument("--purchases", help="a purchase ledger for full gold")

    clean_each_parser = add_command("clean-each", _clean_each)
    land_parser = add_command("land", _land)
    clean_each_parser.add_argument(
        "--redo", action="store_true", help="clean finished files again"
    )
    for subparser in (clean_each_parser, land_parser):
        subparser.add_argument("--output", required=True, help="the folder to write")

    add_command("validate", _validate)
    add_command("profile", _profile)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("burnish").setLevel(logging.INFO)
    try:
        settings = Settings.from_file(args.settings) if args.settings else Settings()
        summary = args.handler(
            SparkSession.getActiveSession() or get_session(), settings, args
        )
    except Exception as error:
        logger.exception("%s failed", args.command)
        summary = {"errors": [str(error)]}
    print(json.dumps(summary, indent=2))
    return 1 if summary.get("errors") else 0
