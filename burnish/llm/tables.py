"""Schemas and a loader for the corpus tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from burnish.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table. The explicit schema avoids a Spark job for schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))
