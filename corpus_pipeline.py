"""Convert raw documents to token IDs: filter, deduplicate, decontaminate, redact PII and tokenize.

Each stage takes `(spark, docs, sf_dir)`. All but the last return the same columns as their input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.llm.decontamination import drop_contaminated
from burnish.llm.frames import temp_column_name
from burnish.llm.pieces import encode_pieces
from burnish.llm.pii import sanitize
from burnish.llm.repetition import drop_repetitive
from burnish.llm.simhash import drop_near_duplicates
from burnish.llm.tables import load
from burnish.schema import transform_columns
from burnish.storage import new_temp_path, save


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are repetitive or have fewer than ten words, including null and empty texts.

    Duplicate rows are kept or dropped together. Other columns are unchanged, and empty input yields empty output.
    """
    return drop_repetitive(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each SimHash cluster (three-word shingles, Hamming distance <= 2).

    Null IDs sort last. Duplicate rows collapse to one row, and all null and empty texts form a single cluster.
    Other columns are unchanged, and empty input yields empty output.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item from `sf_dir`, even with different numbers, names or units.

    Null and empty texts are kept. Duplicate rows are kept or dropped together. Other columns are unchanged,
    and empty input yields empty output.
    """
    return drop_contaminated(docs, load(spark, sf_dir, "benchmark"))


def remove_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact identifiers and the terms that reveal them, and recompute `n_chars` for modified texts.

    All rows are kept, including duplicates, and null text stays null. Other columns are unchanged.
    """
    spans_col = temp_column_name()
    sanitized_df = sanitize(docs, spans_col=spans_col)
    is_redacted = F.size(spans_col) > 0
    return transform_columns(
        sanitized_df,
        ["n_chars"],
        lambda n_chars: F.when(is_redacted, F.length("text")).otherwise(n_chars),
    ).drop(spans_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace `piece_ids` and `n_pieces`. All rows are kept; null or empty text produces no tokens."""
    return encode_pieces(docs).withColumn("n_pieces", F.size("piece_ids"))


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("pii", remove_personal_data),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result in shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), new_temp_path(spark, name)).table
    return docs
