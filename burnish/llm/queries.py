"""Queries that apply each corpus operator to a full table in a data directory. Each takes `(spark, data_dir)`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burnish.llm.decontamination import flag_contaminated
from burnish.llm.licenses import scan_licenses
from burnish.llm.pieces import decode_pieces, encode_pieces
from burnish.llm.pii import IDENTIFIER_KINDS, sanitize
from burnish.llm.repetition import evaluate_repetition
from burnish.llm.sharding import assign_shards, write_shards
from burnish.llm.simhash import near_duplicate_groups
from burnish.llm.tables import load
from burnish.llm.token_files import read_tokens, write_tokens
from burnish.llm.toxicity import fit_toxicity_model, score_toxicity
from burnish.llm.url_examples import generate_seed_urls
from burnish.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from burnish.storage import new_temp_path, materialize

SHARDS = 8
END_OF_DOCUMENT = 2
FOLDS = 5
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)


def _filter_pii_spans(*kinds: str) -> Column:
    return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def sanitized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PII from each document and report the counts and positions of the redacted spans."""
    return sanitize(load(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(_filter_pii_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in IDENTIFIER_KINDS
        ],
        F.sha2(_format_spans(_filter_pii_spans(*IDENTIFIER_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("pii_spans")).alias("spans"),
        "text",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, either verbatim or with different parameters."""
    flagged = flag_contaminated(
        load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark")
    )
    return flagged.select(
        "doc_id", "contaminated", "item_ids", "item_share", "reparameterised"
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to eight size-balanced shards and read back each document's shard and slot."""
    sharded = assign_shards(load(spark, data_dir, "documents"), SHARDS)
    return write_shards(sharded, new_temp_path(spark, "shards")).select(
        "doc_id",
        "size",
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids and check whether its text round-trips."""
    decoded = decode_pieces(
        encode_pieces(load(spark, data_dir, "documents")), text_col="decoded"
    )
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded.select(
        "doc_id",
        "piece_ids",
        F.size("piece_ids").alias("n_pieces"),
        round_trips.alias("restored"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL rules, falling back to a classifier trained on the seed URLs."""
    classified = classify_urls(
        load(spark, data_dir, "pages"),
        fit_url_model(generate_seed_urls(spark)),
        URL_RULES,
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def repetition_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word and repetition metrics and whether it passes the quality filter."""
    return evaluate_repetition(load(spark, data_dir, "documents")).select(
        *[
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
            "base_failed",
            "kept",
        ],
        *["longest_repeat", "covered_fraction"],
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's start offset, token count and checksum."""
    path = new_temp_path(spark, "tokens")
    write_tokens(
        load(spark, data_dir, "documents"), path, END_OF_DOCUMENT, by_word=True
    )
    return read_tokens(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity. The labels of one of the five folds are held out from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % FOLDS == 0
    docs = load(spark, data_dir, "documents")
    labels = load(spark, data_dir, "labels").where(~held_out)
    n_toxic, n_labeled = labels.agg(
        F.count_if(F.col("toxic") == 1), F.count("toxic")
    ).first()
    # Materialize the ids so Spark knows their size and, if they are small, broadcasts them instead of shuffling text.
    toxic_docs = docs.join(
        materialize(labels.where("toxic = 1").select("doc_id")), "doc_id", "left_semi"
    )
    model = fit_toxicity_model(toxic_docs, docs, prior=(n_toxic + 1) / (n_labeled + 3))
    score = F.col("toxicity")
    return score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        score.alias("score"),
        (score >= 0.5).cast("int").alias("predicted"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def declared_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their match positions."""
    return scan_licenses(load(spark, data_dir, "documents")).select(
        "doc_id", "licenses", "license_matches"
    )
