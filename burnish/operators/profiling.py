"""Profile a DataFrame, producing one row of statistics per column."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.operators.distribution import Distribution
from burnish.operators.outliers import count_outliers
from burnish.operators.statistics import count_missing, compute_moments, select_values
from burnish.schema import (
    data_columns,
    get_numeric_columns,
    create_small_dataframe,
    finite_or_null,
)
from burnish.session import run_concurrently
from burnish.settings import OUTLIER_STDDEV_THRESHOLD

QUARTILES = (0.25, 0.5, 0.75)

# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
SKETCH_PRECISION = 14


def profile(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return each column's type and counts, plus mean, stddev, min, max and exact quartiles for numeric columns."""
    columns = data_columns(df) if columns is None else columns
    numeric_columns = [name for name in get_numeric_columns(df) if name in columns]

    def compute_numeric_stats() -> dict[str, tuple]:
        distribution = Distribution(df, numeric_columns)
        stats = {}
        for name, quartiles in distribution.quantiles(QUARTILES).items():
            moments = distribution.moments(name)
            stats[name] = (
                moments.mean,
                moments.std,
                moments.low,
                *quartiles,
                moments.high,
            )
        return stats

    missing, stats = run_concurrently(
        df.sparkSession, lambda: count_missing(df, columns), compute_numeric_stats
    )
    dtypes = dict(df.dtypes)
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                name,
                dtypes[name],
                missing.rows,
                missing.rows - missing.nulls[name],
                *stats.get(name, [None] * 7),
            )
            for name in columns
        ],
        """field_name string, data_type string, row_count bigint, filled_count bigint, mean_value double,
           std_value double, min_value double, p25 double, p50 double, p75 double, max_value double""",
    )


def approximate_profile(
    df: DataFrame, columns: Sequence[str], accuracy: int = 1000
) -> DataFrame:
    """Compute counts and sketch-based distinct counts and quartiles for numeric columns in a single pass.

    The relative rank error of each quartile is at most 1 / `accuracy`.
    """
    stats_exprs = [
        # Adding zero normalizes -0.0 to 0.0 so that they count as one distinct value.
        f"""struct(
              count(`{i}`) AS filled_count,
              hll_sketch_estimate(
                hll_sketch_agg(nvl2(`{i}`, xxhash64(`{i}` + 0), NULL), {SKETCH_PRECISION})) AS distinct_count,
              percentile_approx(double(`{i}`), array{QUARTILES}, {accuracy}) AS quartiles)"""
        for i in range(len(columns))
    ]
    stats_df = select_values(df, columns).selectExpr(
        f"array({', '.join(stats_exprs)}) AS figures"
    )
    return stats_df.select(F.posexplode("figures")).select(
        F.get(F.lit(list(columns)), "pos").alias("field_name"),
        "col.filled_count",
        "col.distinct_count",
        *[
            F.get("col.quartiles", i).alias(f"p{quartile * 100:.0f}")
            for i, quartile in enumerate(QUARTILES)
        ],
    )


def approximate_quantile(
    df: DataFrame, name: str, quantile: float, accuracy: int = 10_000
) -> float | None:
    """Estimate a column's quantile in a single pass, with a relative rank error of at most 1 / `accuracy`."""
    return df.agg(
        F.percentile_approx(finite_or_null(df, name).cast("double"), quantile, accuracy)
    ).first()[0]


def profile_outliers(
    df: DataFrame, columns: Sequence[str], deviations: float = OUTLIER_STDDEV_THRESHOLD
) -> DataFrame:
    """Return the value count, outlier count, mean and standard deviation of each column that has outliers."""
    moments = compute_moments(df, columns)
    return create_small_dataframe(
        df.sparkSession,
        [
            (
                name,
                moments[name].count,
                outlier_count,
                moments[name].mean,
                moments[name].std,
            )
            for name, outlier_count in count_outliers(df, moments, deviations).items()
        ],
        "field_name string, value_count bigint, outlier_count bigint, mean_value double, std_value double",
    )
