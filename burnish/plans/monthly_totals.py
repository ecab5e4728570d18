"""An incrementally refreshed monthly aggregate table of the purchase ledger."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.analytics.ledger import deduplicate_purchases, total_amount
from burnish.functions.dates import period_start
from burnish.schema import conform_to_schema
from burnish.storage import join_path, matching, save

_TOTALS_SCHEMA = """month_start date, purchase_count bigint, customer_count bigint, total_amount decimal(22,2),
             added_count bigint, restated boolean"""


class MonthlyTotals:
    """Totals in <root>/totals, partitioned by month, backed by the deduplicated purchases in <root>/facts.

    Distinct customer counts are not additive across loads, so each month affected by a load is
    recomputed from its facts. Other months are neither read nor rewritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._facts = join_path(root, "facts")
        self._totals = join_path(root, "totals")

    def load(self, purchases: DataFrame, load_no: int) -> None:
        """Load a batch of purchases and refresh the totals. Load 1 is the initial build; all loads are idempotent."""
        dated_df = purchases.dropna(subset=["purchased_at"])
        dated_df = dated_df.withColumn(
            "month_start", period_start(F.col("purchased_at"), "month")
        )
        new_df = deduplicate_purchases(dated_df, "month_start", "customer_id", "amount")
        if matching(self._spark, self._facts):
            # A redelivered purchase has the same month as the original, so only this batch's months can hold duplicates.
            existing_df = self._facts_of(
                new_df, dated_df.agg(F.collect_set("month_start")).first()[0]
            )
            new_df = new_df.join(
                existing_df.where(F.col("load_no") != load_no),
                "purchase_id",
                "left_anti",
            )
        # Cluster by month so that later loads can use Parquet statistics to skip unaffected months.
        clustered_df = new_df.hint("rebalance", "month_start").sortWithinPartitions(
            "month_start"
        )
        write_result = save(
            clustered_df,
            join_path(self._facts, f"load_no={load_no}"),
            {"months": F.collect_set("month_start")},
        )

        by_month = self._facts_of(new_df, write_result.metrics["months"]).groupBy(
            "month_start"
        )
        by_month.agg(
            F.count("*").alias("purchase_count"),
            F.count_distinct("customer_id").alias("customer_count"),
            total_amount().cast("decimal(22,2)").alias("total_amount"),
            F.count_if(F.col("load_no") > 1).alias("added_count"),
            (F.min("load_no") < F.max("load_no")).alias("restated"),
        ).write.option("partitionOverwriteMode", "dynamic").parquet(
            self._totals, "overwrite", "month_start"
        )

    def _facts_of(self, template_df: DataFrame, months: list) -> DataFrame:
        # Use SQL date literals because PySpark cannot pass date objects from before the year 1000.
        month_filter = F.col("month_start").isin(
            [F.expr(f"DATE '{month.isoformat()}'") for month in months]
        )
        return (
            self._spark.read.schema(template_df.schema)
            .parquet(self._facts)
            .where(month_filter)
        )

    def read(self) -> DataFrame:
        """Return monthly purchase and customer counts, total amount, purchases added since load 1 and a restated flag."""
        return conform_to_schema(
            self._spark.read.schema(_TOTALS_SCHEMA).parquet(self._totals),
            _TOTALS_SCHEMA,
        )
