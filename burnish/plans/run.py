"""Pipeline run state, step tracking and run reports."""

import time
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import astuple, dataclass, field
from datetime import UTC, datetime
from functools import wraps

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from burnish.functions.dates import naive_utc
from burnish.operators.validation import ValidationResult
from burnish.schema import data_columns, create_small_dataframe
from burnish.settings import Settings
from burnish.storage import Scratch, WriteResult

Step = Callable[[DataFrame], DataFrame]


def pandas_step(function: Callable, schema: str | None = None) -> Step:
    """Wrap a row-wise pandas function as a step. The output schema defaults to the input schema."""

    @wraps(function)
    def step(df: DataFrame) -> DataFrame:
        return df.mapInPandas(
            lambda batches: map(function, batches), schema or df.schema
        )

    return step


class StepError(RuntimeError):
    """Raised when a step fails. The message starts with the step's name."""

    def __init__(self, step_name: str, cause: Exception):
        super().__init__(f"{step_name}: {cause}")
        self.step_name = step_name


@dataclass
class StepRecord:
    """The table's shape after a step. The row count is None if no later action reported it.

    `seconds` is the time since the previous step. Spark executes lazy steps together, so their time
    is attributed to the next step that needs statistics.
    """

    name: str
    column_count: int
    row_count: int | None
    seconds: float = 0.0


@dataclass
class RunReport:
    """Status and metrics of one run, for use by a scheduler. Column counts exclude row ids and metadata."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=lambda: datetime.now(UTC))
    elapsed_seconds: float = 0.0
    input_rows: int = 0
    input_columns: int = 0
    output_rows: int = 0
    output_columns: int = 0
    steps: list[StepRecord] = field(default_factory=list)
    verdict: ValidationResult = ValidationResult()
    errors: list[str] = field(default_factory=list)
    output: WriteResult | None = None

    @property
    def exit_code(self) -> int:
        """0 for a run without errors, else 1."""
        return 1 if self.errors else 0

    def stop_clock(self) -> None:
        """Record the time elapsed since the run started."""
        self.elapsed_seconds = time.time() - self.started_at.timestamp()

    def summary(self) -> dict:
        """Return the report as a JSON-serializable dict."""
        return {
            "run_id": self.run_id,
            "output": self.output and self.output.path,
            "rows": {"in": self.input_rows, "out": self.output_rows},
            "columns": {"in": self.input_columns, "out": self.output_columns},
            "steps": [step.name for step in self.steps],
            "validation_passed": self.verdict.passed,
            "warnings": self.verdict.warnings,
            "errors": self.errors,
            "elapsed_seconds": round(self.elapsed_seconds, 3),
        }

    def audit_rows(self, spark: SparkSession) -> DataFrame:
        """Return one audit row for the input (step 0) and one per step, each including the run's outcome."""
        step_records = [
            StepRecord("input", self.input_columns, self.input_rows),
            *self.steps,
        ]
        run_fields = (
            self.run_id,
            naive_utc(self.started_at),
            self.elapsed_seconds,
            self.verdict.passed,
            self.verdict.warnings,
            self.errors,
        )
        return create_small_dataframe(
            spark,
            [
                (step_no, *astuple(step), *run_fields)
                for step_no, step in enumerate(step_records)
            ],
            """step_no int, step_name string, column_count int, row_count bigint, step_seconds double, run_id string,
               started_at timestamp_ntz, elapsed_seconds double, validation_passed boolean,
               warnings array<string>, errors array<string>""",
        )


def _get_step_name(step: Callable) -> str:
    """Return the callable's name, unwrapping functools.partial if needed."""
    return getattr(step, "__name__", None) or (
        _get_step_name(step.func) if hasattr(step, "func") else type(step).__name__
    )


def _fails_on_evaluation(df: DataFrame) -> bool:
    try:
        df.write.format("noop").mode("overwrite").save()
    except (PySparkException, Py4JJavaError):
        return True
    return False


class Run:
    """A job's current table and the steps applied so far.

    Steps stay lazy. Row counts come from writes the job already performs, never from an
    extra count action after a step.
    """

    def __init__(
        self,
        table: DataFrame,
        settings: Settings,
        scratch: Scratch,
        report: RunReport | None = None,
    ):
        self.table = table
        self.settings = settings.with_run_time()
        self.scratch = scratch
        self.report = report or RunReport()
        self._clock = time.monotonic()
        self._rows: int | None = None
        self._awaiting_count: list[StepRecord] = []
        self._custom_results: list[tuple[str, DataFrame]] = []

    def data_columns(self) -> list[str]:
        """Return the table's column names, excluding row ids and metadata."""
        return data_columns(self.table, self.settings.row_ids)

    def apply(
        self, step: Callable[..., DataFrame], *args, keeps_rows: bool = True, **kwargs
    ) -> None:
        """Replace the table with `step(table, *args, **kwargs)` and record the step."""
        try:
            self.table = self.table.transform(step, *args, **kwargs)
        except Exception as error:
            raise StepError(_get_step_name(step), error) from error
        if not keeps_rows:
            self._rows, self._awaiting_count = None, []
        start_time, self._clock = self._clock, time.monotonic()
        record = StepRecord(
            _get_step_name(step),
            len(self.data_columns()),
            self._rows,
            self._clock - start_time,
        )
        self.report.steps.append(record)
        self._awaiting_count.append(record)

    def apply_custom(self, step: Step) -> None:
        """Apply a user-defined step, which may add, remove or modify rows."""
        self.apply(step, keeps_rows=False)
        self._custom_results.append((_get_step_name(step), self.table))

    def start(self, rows: int, columns: int) -> None:
        """Record the shape of the input."""
        self.report.input_rows, self.report.input_columns = rows, columns
        self._counted(rows)

    def finish(self, rows: int) -> None:
        """Record the shape of the output."""
        self.report.output_rows, self.report.output_columns = rows, len(
            self.data_columns()
        )
        self._counted(rows)

    def _counted(self, rows: int) -> None:
        """Record the current row count and backfill it as far as the last step that could have changed it."""
        self._rows = rows
        for record in self._awaiting_count:
            record.row_count = rows

    def stage(self) -> None:
        """Materialize the table so that later passes do not repeat its shuffles."""
        write_result = self.scratch.stage(self.table)
        self.table = write_result.table
        self._counted(write_result.rows)

    @contextmanager
    def naming_late_failures(self) -> Iterator[None]:
        """Attribute a failure to the user-defined step that caused it, since lazy evaluation defers errors."""
        try:
            yield
        except Exception as error:
            failed_index = bisect_left(
                self._custom_results,
                True,
                key=lambda result: _fails_on_evaluation(result[1]),
            )
            if failed_index == len(self._custom_results):
                raise
            raise StepError(self._custom_results[failed_index][0], error) from error
