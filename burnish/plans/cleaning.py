"""The default job: validate, clean, enrich and write a raw table.

Regardless of column count, the default steps shuffle the rows once, for deduplication. A single scan
before the shuffle detects validation errors and sparse columns. Afterwards, the numeric columns of the
staged result are scanned for two or three histograms, and the remaining steps form a single projection.
"""

import logging
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from burnish.operators.columns import standardize_column_names
from burnish.operators.statistics import MissingCounts, count_missing
from burnish.operators.text import normalize_email, trim_text
from burnish.operators.validation import TableValidator, ValidationResult
from burnish.plans import recipes
from burnish.plans.run import Run, RunReport, Step
from burnish.schema import ROW_NUMBER, SOURCE_FILE, data_columns, get_string_columns
from burnish.session import run_concurrently
from burnish.settings import Settings
from burnish.sources.files import resolve_output_path, read_table, write_table
from burnish.storage import (
    Scratch,
    WriteResult,
    join_path,
    require_input_not_overwritten,
)

logger = logging.getLogger(__name__)


def default_output_path(input_path: str, settings: Settings) -> str:
    """Return <processed_dir>/clean_<input name>."""
    return join_path(settings.processed_dir, f"clean_{PurePosixPath(input_path).name}")


@dataclass(frozen=True)
class CleaningJob:
    """A configurable cleaning job.

    `cleaning_steps` and `enrichment_steps` override the default steps with custom DataFrame
    transformations; an empty list skips that phase. The output of any custom step listed in `costly_steps`
    is staged in the run's scratch space so that later statistics don't recompute it. If `audit_path`
    is set, every run that writes a table is appended to the audit table at that path.
    """

    settings: Settings = Settings()
    cleaning_steps: Sequence[Step] | None = None
    enrichment_steps: Sequence[Step] | None = None
    skip_validation: bool = False
    audit_path: str | None = None
    costly_steps: Collection[Step] = ()

    def clean_table(
        self, df: DataFrame, scratch: Scratch | None = None
    ) -> tuple[DataFrame | None, RunReport]:
        """Return the cleaned DataFrame (None if validation fails) and the run report.

        Raises StepError if a step fails. The result is backed by an intermediate table, which shares
        the lifetime of `scratch` if one is provided.
        """
        run = Run(df, self.settings, scratch or Scratch(df.sparkSession))
        with run.naming_late_failures():
            if is_accepted := self._process(run):
                run.finish(run.table.count())
        _finalize_run(run.report)
        return (run.table if is_accepted else None), run.report

    def clean_path(
        self, spark: SparkSession, input_path: str, output_path: str | None = None
    ) -> RunReport:
        """Clean the table at `input_path` and overwrite `output_path` with the result.

        A missing input, failed validation or failed step is reported rather than raised.
        """
        output_path = resolve_output_path(
            output_path or default_output_path(input_path, self.settings)
        )
        # Source row order matters only if a step may need a tiebreaker between non-identical rows.
        may_need_tiebreaker = (
            self.cleaning_steps is not None or self.settings.duplicate_keys is not None
        )
        needs_order = may_need_tiebreaker and not self.settings.row_ids

        def write_output(df: DataFrame) -> WriteResult:
            order_columns = [SOURCE_FILE, ROW_NUMBER] if needs_order else []
            return write_table(
                df.drop(*order_columns), output_path, self.settings.encoding
            )

        with self.reporting(spark) as (report, scratch):
            require_input_not_overwritten(spark, input_path, output_path)
            raw_df = read_table(spark, input_path, self.settings, needs_order, scratch)
            self.complete(Run(raw_df, self.settings, scratch, report), write_output)
        return report

    @contextmanager
    def reporting(self, spark: SparkSession) -> Iterator[tuple[RunReport, Scratch]]:
        """Yield a report and scratch space for a scheduled run, then log and audit it on success or failure."""
        report = RunReport()
        try:
            with Scratch(spark) as scratch:
                yield report, scratch
        except Exception as error:
            logger.exception("run %s failed", report.run_id)
            report.errors.append(str(error))
        _finalize_run(report)
        if self.audit_path:
            report.audit_rows(spark).coalesce(1).write.mode("append").parquet(
                self.audit_path
            )

    def complete(
        self, run: Run, write_output: Callable[[DataFrame], WriteResult]
    ) -> None:
        """Validate the run's table and, unless it is rejected, apply all steps and write the result."""
        with run.naming_late_failures():
            if self._process(run):
                run.report.output = write_output(run.table)
                run.finish(run.report.output.rows)

    def _process(self, run: Run) -> bool:
        """Validate, then apply the steps. Returns whether the table was accepted."""
        # Validate against the column names the first step will produce, so the header "Email" matches email.
        standardized_df = standardize_column_names(run.table)
        if self.skip_validation:
            missing_counts = count_missing(
                standardized_df, data_columns(standardized_df, self.settings.row_ids)
            )
            run.start(missing_counts.rows, len(missing_counts.nulls))
            self._apply_steps(run, missing_counts)
            return True

        validator = TableValidator(standardized_df, self.settings)
        run.start(validator.missing.rows, len(validator.missing.nulls))
        if errors := validator.errors():
            run.report.verdict = ValidationResult(errors)
            run.report.errors += run.report.verdict.errors
            return False
        warnings, _ = run_concurrently(
            standardized_df.sparkSession,
            validator.warnings,
            lambda: self._apply_steps(run, validator.missing),
        )
        run.report.verdict = ValidationResult(warnings)
        return True

    def _apply_steps(self, run: Run, missing_counts: MissingCounts) -> None:
        threshold = (
            _apply_default_cleaning(run, missing_counts)
            if self.cleaning_steps is None
            else None
        )
        for step in [*(self.cleaning_steps or ()), *(self.enrichment_steps or ())]:
            run.apply_custom(step)
            if step in self.costly_steps:
                run.stage()
        if self.enrichment_steps is None:
            recipes.enrich(run, threshold)


def _finalize_run(report: RunReport) -> None:
    report.stop_clock()
    logger.log(
        logging.ERROR if report.errors else logging.INFO,
        "run ended: %s",
        report.summary(),
    )


def _apply_default_cleaning(run: Run, missing_counts: MissingCounts) -> float | None:
    """Apply the ten default cleaning steps.

    Deduplication runs before trimming, so rows that differ only in surrounding whitespace count as distinct.
    """
    run.apply(standardize_column_names)
    recipes.drop_unusable_columns(run, missing_counts)
    recipes.deduplicate(run)
    run.apply(trim_text, get_string_columns(run.table, run.settings.row_ids))
    run.apply(normalize_email)
    recipes.remove_pii_and_cast(run)
    return recipes.clip_and_impute(run, missing_counts)
