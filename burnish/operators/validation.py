"""Validation of raw tables before cleaning. Errors block a run; warnings are informational."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from burnish.functions.contacts import is_malformed_email
from burnish.operators.duplicates import count_surplus_rows
from burnish.operators.outliers import build_outlier_flags
from burnish.operators.statistics import MissingCounts, Moments
from burnish.schema import (
    column,
    data_columns,
    get_numeric_columns,
    resolve_row_id_columns,
    create_small_dataframe,
)
from burnish.session import run_concurrently
from burnish.settings import Settings

ERROR, WARNING = "error", "warning"
MAX_EMAIL_EXAMPLES = 3


@dataclass(frozen=True)
class Finding:
    """A validation error or warning. Warnings include the number of affected rows."""

    check_name: str
    field_name: str
    severity: str
    message: str
    row_count: int | None = None
    row_share: float | None = None


@dataclass(frozen=True)
class ValidationResult:
    """All findings for one table."""

    findings: Sequence[Finding] = ()

    @property
    def errors(self) -> list[str]:
        """Messages of the error-level findings."""
        return [
            finding.message for finding in self.findings if finding.severity == ERROR
        ]

    @property
    def warnings(self) -> list[str]:
        """Messages of the warning-level findings."""
        return [
            finding.message for finding in self.findings if finding.severity == WARNING
        ]

    @property
    def passed(self) -> bool:
        """True if there are no errors. Warnings do not fail validation."""
        return not self.errors

    def summary(self) -> str:
        """Return a one-line summary with the outcome and the error and warning counts."""
        return f"{'passed' if self.passed else 'failed'} with {len(self.errors)} errors, {len(self.warnings)} warnings"

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per finding."""
        return create_small_dataframe(
            spark,
            map(astuple, self.findings),
            "check_name string, field_name string, severity string, message string, row_count bigint, row_share double",
        )


class TableValidator:
    """Runs data quality checks on a table. A single scan in the constructor covers all error checks.

    Warning checks need additional scans and are separate, so a job can run them concurrently with cleaning.
    """

    def __init__(self, df: DataFrame, settings: Settings = Settings()):
        self._df, self._settings = df, settings
        self._columns = data_columns(df, settings.row_ids)
        self._email = (F.col("email") if "email" in df.columns else F.lit(None)).cast(
            "string"
        )
        numeric_columns = get_numeric_columns(df, settings.row_ids)
        counts, moments, self._malformed_emails = df.agg(
            MissingCounts.aggregate(df, self._columns),
            Moments.aggregate(df, numeric_columns),
            F.count_if(is_malformed_email(self._email)),
        ).first()
        self.missing = MissingCounts.from_counts(self._columns, counts)
        self._moments = Moments.from_rows(numeric_columns, moments)
        self._is_empty = not (self.missing.rows and self._columns)

    def errors(self) -> list[Finding]:
        """Return an error if the table is empty or, otherwise, if required columns are missing."""
        if self._is_empty:
            return [Finding("empty", "", ERROR, "the table is empty")]
        missing_columns = sorted(
            name
            for name in self._settings.required_columns
            if name not in self._df.columns
        )
        message = f"required columns are absent: {', '.join(missing_columns)}"
        return (
            [Finding("required_columns", ",".join(missing_columns), ERROR, message)]
            if missing_columns
            else []
        )

    def warnings(self) -> list[Finding]:
        """Return warnings for duplicate rows, sparse columns, malformed emails and outliers."""
        if self._is_empty:
            return []
        outlier_flags = build_outlier_flags(
            self._moments, self._settings.outlier_deviations
        )
        compute_counts = partial(
            count_surplus_rows, self._df, self._columns, *outlier_flags.values()
        )
        (duplicate_count, *outlier_counts), email_findings = run_concurrently(
            self._df.sparkSession, compute_counts, self._email_format
        )
        return [
            *self._duplicate_rows(duplicate_count),
            *self._sparse_columns(),
            *email_findings,
            *map(self._outliers, outlier_flags, outlier_counts),
        ]

    def _warning(
        self, check_name: str, field_name: str, row_count: int, description: str
    ) -> Finding:
        row_share = row_count / self.missing.rows
        return Finding(
            check_name,
            field_name,
            WARNING,
            f"{row_count} rows ({row_share:.1%}) {description}",
            row_count,
            row_share,
        )

    def _duplicate_rows(self, duplicate_count: int) -> list[Finding]:
        return (
            [
                self._warning(
                    "duplicate_rows", "", duplicate_count, "duplicate an earlier row"
                )
            ]
            if duplicate_count
            else []
        )

    def _sparse_columns(self) -> list[Finding]:
        sparse_columns = self.missing.above(self._settings.missing_threshold)
        return [
            self._warning(
                "missing_rate", name, self.missing.nulls[name], f"are missing {name}"
            )
            for name in sparse_columns
        ]

    def _email_format(self) -> list[Finding]:
        if not self._malformed_emails:
            return []
        malformed_df = self._df.where(is_malformed_email(self._email))
        if order_columns := resolve_row_id_columns(self._df, self._settings.row_ids):
            malformed_df = malformed_df.orderBy(*map(column, order_columns))
        examples = [
            row[0] for row in malformed_df.select(self._email).take(MAX_EMAIL_EXAMPLES)
        ]
        description = f"have an invalid email, such as {examples}"
        return [
            self._warning("email_format", "email", self._malformed_emails, description)
        ]

    def _outliers(self, name: str, row_count: int) -> Finding:
        moments = self._moments[name]
        description = f"have an outlier in {name} (mean {moments.mean:.2f}, deviation {moments.std:.2f})"
        return self._warning("outliers", name, row_count, description)


def validate(df: DataFrame, settings: Settings = Settings()) -> ValidationResult:
    """Run all checks on the unmodified DataFrame. Column names must match exactly."""
    validator = TableValidator(df, settings)
    return ValidationResult(validator.errors() + validator.warnings())


def build_malformed_email_report(
    df: DataFrame, group_key: str, row_id: str
) -> DataFrame:
    """Return the checked and malformed email counts per `group_key`, with the first three malformed values."""
    is_malformed = is_malformed_email(F.col("email"))
    counts_df = df.groupBy(group_key).agg(
        F.count("email").alias("checked_count"),
        F.count_if(is_malformed).alias("invalid_count"),
    )
    # Spark applies the rank limit within each task before the shuffle, which limits skew from hot keys.
    ranked_df = df.where(is_malformed).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(group_key).orderBy(row_id))
    )
    examples_df = (
        ranked_df.where(F.col("_rank") <= MAX_EMAIL_EXAMPLES)
        .groupBy(F.col(group_key).alias("_key"))
        .agg(
            *[
                F.expr(f"max(if(_rank = {n}, email, NULL)) AS example_{n}")
                for n in range(1, MAX_EMAIL_EXAMPLES + 1)
            ]
        )
    )
    return counts_df.join(
        examples_df, F.col(group_key).eqNullSafe(F.col("_key")), "left"
    ).drop("_key")
