"""Allow or block pages by URL, applying explicit rules first and falling back to a trained classifier.

The classifier is a logistic regression on hashed character n-grams of the host and the path. N-grams
let it recognise words inside unseen names, which a domain blocklist cannot.
"""

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.llm.batches import RaggedArray, offsets_of, to_string_list
from burnish.llm.descent import Weights, minimize_with_adam
from burnish.llm.frames import make_arrow_udf, safe_text_column
from burnish.schema import column

ALLOW, BLOCK = "allow", "block"
MAX_EXAMPLES = 100_000

_NGRAM_SIZES = (3, 4, 5)
_FEATURE_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_L2_PENALTY = 1e-3
_TRAINING_STEPS = 150
_LEARNING_RATE = 0.05


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"


def extract_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the host, with A-Z lower-cased, and the path from a URL.

    The host runs from the first `://` to the next `/`, `?` or `#`. The path is the remainder up to `?` or `#`.
    """
    host, path = (
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return F.translate(host, ascii_uppercase, ascii_lowercase), path


def _extract_ngram_features(addresses: pa.Array) -> RaggedArray:
    """Return the distinct hashed character n-grams of each address."""
    padded = [f"^{address.lower()}$" for address in to_string_list(addresses)]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    characters = RaggedArray(
        code_points, offsets_of(np.fromiter(map(len, padded), np.int64))
    )
    remaining_chars = characters.offsets[1:][characters.owners()] - np.arange(
        len(code_points)
    )
    hash_state = np.zeros_like(code_points)
    hashes = []
    for size in range(1, max(_NGRAM_SIZES) + 1):
        hash_state = (hash_state ^ np.roll(code_points, 1 - size)) * _HASH_MULTIPLIER
        if size in _NGRAM_SIZES:
            hashes.append((hash_state >> (64 - _FEATURE_BITS)).astype(np.int32))
    ngrams = RaggedArray(
        np.column_stack(hashes).ravel(), characters.offsets * len(_NGRAM_SIZES)
    )
    return ngrams.where(
        np.greater_equal.outer(remaining_chars, _NGRAM_SIZES).ravel()
    ).distinct()


def fit_url_model(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    url_col: str = "url",
    label_col: str = "blocked",
) -> Weights:
    """Train on URLs with boolean labels, using a deterministic sample of `max_examples` if there are more.

    Rows with a null label are dropped, null URLs are treated as empty, and rows are not deduplicated.
    With no training examples, the model scores every URL 0.5 and therefore allows it.
    """
    address = F.concat(*extract_host_and_path(safe_text_column(url_col)))
    examples = labelled.select(
        address.alias("address"), column(label_col).cast("int").alias("label")
    ).dropna()
    sample = (
        examples.orderBy(F.xxhash64("address"), "label").limit(max_examples).toArrow()
    )
    initial_weights = Weights(np.zeros(2**_FEATURE_BITS), 0.0)
    labels = sample["label"].to_numpy()
    if not len(labels):
        return initial_weights
    features = _extract_ngram_features(sample["address"].combine_chunks())
    return minimize_with_adam(
        features,
        initial_weights,
        lambda scores: (scores - labels) / len(labels),
        _L2_PENALTY,
        _TRAINING_STEPS,
        _LEARNING_RATE,
    )


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return the longest matching rule as a (name, verdict) struct."""

    def matches(rule: UrlRule) -> Column:
        return (
            (host == rule.host.lower()) | host.endswith(f".{rule.host.lower()}")
        ) & path.startswith(rule.path)

    def to_struct(rule: UrlRule) -> Column:
        return F.struct(
            F.lit(rule.host + rule.path).alias("name"),
            F.lit(rule.verdict).alias("verdict"),
        )

    sorted_rules = sorted(
        rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK, rule),
    )
    no_match = F.when(
        F.lit(False), F.lit(None).cast("struct<name: string, verdict: string>")
    )
    return reduce(
        lambda acc, rule: acc.when(matches(rule), to_struct(rule)),
        sorted_rules,
        no_match,
    )


def classify_urls(
    pages: DataFrame,
    model: Weights,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add or replace `host`, `path`, `rule`, `block_score` and `verdict`, without a shuffle.

    The longest matching rule determines the verdict, and block rules take precedence on ties. If no rule
    matches, `rule` is null and the URL is blocked if its score is above 0.5. A null URL, or one without
    `://`, has an empty host and path. URLs are never truncated. Rows are classified independently, so
    duplicates get the same verdict and empty input returns no rows.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict must be {ALLOW} or {BLOCK}")
    score_udf = make_arrow_udf(
        pages.sparkSession,
        lambda batch: pa.array(model.scores(_extract_ngram_features(batch))),
        "double",
    )
    host, path = extract_host_and_path(safe_text_column(url_col))
    scored = pages.withColumns(
        {"host": host, "path": path, "block_score": score_udf(F.concat(host, path))}
    )
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    model_verdict = F.when(F.col("block_score") > 0.5, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {"rule": rule["name"], "verdict": F.coalesce(rule["verdict"], model_verdict)}
    )
