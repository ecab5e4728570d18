"""A toxicity classifier trained only on confirmed toxic examples (positives) and unlabelled text.

Moderation yields positive examples but few negatives. Unlabelled text is a mix of both classes with
a known toxic fraction, the class prior. The loss on the negative class can therefore be estimated as

    loss on the unlabelled text - prior * loss on the positives

A flexible model can push this estimate below zero by overfitting the positives. Non-negative
positive-unlabelled learning (Kiryo et al., 2017) takes a gradient ascent step on it whenever that happens.

The features are words and their stems. In an inflected language, each form of an insult may be too rare
to learn, or absent from the positives, while their shared stem is common. A long text contains many
stems by chance, so each term has a second weight for the texts in which it is frequent.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.llm.batches import (
    RaggedArray,
    EncodedWords,
    offsets_of,
    split_words,
    to_string_list,
)
from burnish.llm.descent import Weights, minimize_with_adam
from burnish.llm.frames import make_arrow_udf, prepare_workers, safe_text_column
from burnish.storage import Scratch

MAX_EXAMPLES = 50_000
ROWS_PER_CLASSIFIER = 50_000

_WORD_SEPARATOR_PATTERN = r"[^\pL\pM\pN]+"
# A stem is a word prefix. Stem terms end in this marker, which never occurs in a word.
_STEM_MARK = "*"
_STEM_LENGTHS = range(3, 9)
# A term is frequent in a text if it matches more than this fraction of the words.
_FREQUENT_TERM_THRESHOLD = 1 / 128
# Minimum log-likelihood ratio for a term to be significantly overrepresented in the positives.
_MIN_EVIDENCE = 6.0
_L2 = 1e-6
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """Terms, such as `idiot` or the stem `idiot*`, and their learned toxicity weights."""

    terms: Sequence[str]
    weights: Weights


def _tokenize(texts: pa.Array) -> EncodedWords:
    """Split texts into lower-case alphanumeric words."""
    raw_words = split_words(texts)
    normalized = split_words(
        pc.replace_substring_regex(
            pc.utf8_lower(raw_words.vocabulary), _WORD_SEPARATOR_PATTERN, " "
        )
    )
    return EncodedWords(raw_words.codes.expand(normalized.codes), normalized.vocabulary)


def _match_terms(terms: Sequence[str], words: pa.Array) -> RaggedArray:
    """Return the indices in `terms` of each word and its stems."""
    forms = [
        words,
        *(
            pc.utf8_replace_slice(words, length, sys.maxsize, _STEM_MARK)
            for length in _STEM_LENGTHS
        ),
    ]
    vocabulary = pa.array(terms, pa.string())
    term_ids = [
        pc.index_in(form, vocabulary).fill_null(-1).to_numpy() for form in forms
    ]
    ids_by_word = RaggedArray(
        np.column_stack(term_ids).ravel(), np.arange(len(words) + 1) * len(forms)
    )
    return ids_by_word.where(ids_by_word.values >= 0).distinct()


def _extract_features(terms: Sequence[str], texts: pa.Array) -> RaggedArray:
    """Return feature indices per text: 2i if it contains term i, plus 2i + 1 if the term is frequent in it."""
    words = _tokenize(texts)
    occurrences = words.codes.expand(_match_terms(terms, words.vocabulary))
    keys, counts = np.unique(
        occurrences.owners() * len(terms) + occurrences.values, return_counts=True
    )
    row_indices, term_ids = np.divmod(keys, len(terms))
    is_frequent = counts > _FREQUENT_TERM_THRESHOLD * words.codes.lengths()[row_indices]
    feature_pairs = np.add.outer(2 * term_ids, [0, 1]).astype(np.int32)
    candidates = RaggedArray(
        feature_pairs.ravel(),
        2 * offsets_of(np.bincount(row_indices, minlength=len(texts))),
    )
    return candidates.where(np.column_stack([counts > 0, is_frequent]).ravel())


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = _tokenize(batch["text"])
        counts = np.bincount(
            words.codes.distinct().values, minlength=len(words.vocabulary)
        )
        yield pa.record_batch({"term": words.vocabulary, "texts": counts})


def _g_test_term(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def _stem_counts(word_counts: DataFrame) -> DataFrame:
    """Sum word counts by stem. Aggregating the vocabulary avoids another pass over the texts."""
    stems = F.array_distinct(
        F.array(*[F.substring("term", 1, length) for length in _STEM_LENGTHS])
    )
    by_stem = word_counts.withColumn("stem", F.explode(stems)).groupBy(
        F.concat("stem", F.lit(_STEM_MARK))
    )
    return by_stem.sum("hits", "others").toDF(*word_counts.columns)


def _select_discriminative_terms(
    positives: DataFrame, unlabelled: DataFrame, scratch: Scratch
) -> list[str]:
    """Return all terms significantly more common in `positives` than in `unlabelled`, by a G-test over all rows."""
    positive_counts, unlabelled_counts = (
        df.mapInArrow(_count_terms, "term string, texts bigint")
        for df in (positives, unlabelled)
    )
    combined = (
        positive_counts.toDF("term", "hits")
        .unionByName(unlabelled_counts.toDF("term", "others"), True)
        .fillna(0)
    )
    sums = {"hits": F.sum("hits"), "others": F.sum("others")}
    counts = scratch.stage(
        combined.groupBy("term").agg(
            *[total.alias(name) for name, total in sums.items()]
        ),
        sums,
    )
    if not (counts.metrics["hits"] and counts.metrics["others"]):
        return []
    positive_rate = counts.metrics["hits"] / (
        counts.metrics["hits"] + counts.metrics["others"]
    )
    positive_freq = F.col("hits")
    unlabelled_freq = F.col("others")
    total_freq = F.col("hits") + F.col("others")
    llr = _g_test_term(positive_freq, positive_rate * total_freq) + _g_test_term(
        unlabelled_freq, (1 - positive_rate) * total_freq
    )
    significant = counts.table.union(_stem_counts(counts.table)).where(
        (positive_freq > positive_rate * total_freq) & (llr >= _MIN_EVIDENCE)
    )
    scored_terms = significant.select("term", llr.alias("evidence")).toArrow()
    return to_string_list(
        scored_terms.sort_by([("evidence", "descending"), ("term", "ascending")])[
            "term"
        ]
    )


def risk_slopes(prior: float, num_positives: int, scores: np.ndarray) -> np.ndarray:
    """Return the gradient of the non-negative risk under sigmoid loss. The first `num_positives` rows are positives."""
    is_positive = np.arange(len(scores)) < num_positives
    # A row's loss is its score under a negative label, and one minus its score under a positive label.
    negative_weights = np.where(
        is_positive, -prior / num_positives, 1 / (len(scores) - num_positives)
    )
    if negative_weights @ scores < 0:
        return -negative_weights * scores * (1 - scores)
    return (
        (negative_weights - is_positive * prior / num_positives) * scores * (1 - scores)
    )


def _train_classifier(
    positives: pa.Array, initial_weights: Weights, prior: float, unlabelled: pa.Table
) -> pa.Table:
    """Train one classifier and return one row per weight, with the bias last."""
    positive_rows = RaggedArray.from_arrow(positives)
    unlabelled_rows = RaggedArray.from_arrow(unlabelled["features"].combine_chunks())
    features = RaggedArray(
        np.append(positive_rows.values, unlabelled_rows.values),
        offsets_of(np.append(positive_rows.lengths(), unlabelled_rows.lengths())),
    )
    fitted = minimize_with_adam(
        features,
        initial_weights,
        partial(risk_slopes, prior, len(positive_rows)),
        _L2,
        _TRAINING_STEPS,
        _LEARNING_RATE,
        lowest=0.0,
    )
    weights = np.append(fitted.features, fitted.bias)
    return pa.table({"position": np.arange(len(weights)), "weight": weights})


def fit_toxicity_model(
    confirmed: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    max_examples: int = MAX_EXAMPLES,
    rows_per_classifier: int = ROWS_PER_CLASSIFIER,
    text_col: str = "text",
) -> ToxicityModel:
    """Train on `confirmed` toxic texts and `unlabelled` texts, of which the fraction `prior` is toxic.

    Terms are selected from counts over all texts, and each significant term gets its own weights. All
    unlabelled rows are then hash-partitioned into shards of about `rows_per_classifier` rows. One classifier is
    trained per shard, in parallel, and their weights are averaged. Each also receives all the positives, or a
    deterministic sample of `max_examples` if there are more.

    Only the text column is read. Null texts are treated as empty, and examples are deduplicated. If either
    input is empty or no term is significant, the model predicts the prior for every text.
    """
    if not 0 < prior < 1:
        raise ValueError("prior must lie strictly between 0 and 1")
    spark = unlabelled.sparkSession
    prepare_workers(spark)
    texts = unlabelled.select(safe_text_column(text_col).alias("text"))
    with Scratch(spark) as scratch:
        positives = scratch.stage(
            confirmed.select(safe_text_column(text_col).alias("text")).distinct()
        ).table
        terms = _select_discriminative_terms(positives, texts, scratch)
        initial_weights = Weights(
            np.zeros(2 * len(terms)), math.log(prior / (1 - prior))
        )
        if not terms:
            return ToxicityModel(terms, initial_weights)

        features_udf = make_arrow_udf(
            spark,
            lambda batch: _extract_features(terms, batch).to_arrow(),
            "array<int>",
        )
        training_cols = F.xxhash64("text").alias("lot"), features_udf("text").alias(
            "features"
        )
        sample = (
            positives.select(*training_cols)
            .orderBy("lot")
            .limit(max_examples)
            .toArrow()["features"]
            .combine_chunks()
        )
        staged = scratch.stage(texts.select(*training_cols))
        shard_id = F.pmod("lot", F.lit(math.ceil(staged.rows / rows_per_classifier)))
        # Deduplicate before sharding so that a repeated text cannot dominate a classifier.
        shards = staged.table.distinct().groupBy(shard_id)
        fitted = shards.applyInArrow(
            lambda shard: _train_classifier(
                sample, initial_weights, prior, shard.sort_by("lot")
            ),
            "position bigint, weight double",
        )
        averaged = (
            fitted.groupBy("position")
            .agg(F.avg("weight").alias("weight"))
            .toArrow()
            .sort_by("position")
        )
    *feature_weights, bias = averaged["weight"].to_pylist()
    return ToxicityModel(terms, Weights(np.array(feature_weights), bias))


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add or replace `toxicity`, a score from 0 to 1 where 0.5 or more means the text is likely toxic.

    The score depends only on the full text, so identical texts score the same. A null or empty text gets the
    model's lowest score. No shuffle is required, and empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.weights.scores(_extract_features(model.terms, texts)))

    return docs.withColumn(
        "toxicity",
        make_arrow_udf(docs.sparkSession, score_batch, "double")(
            safe_text_column(text_col)
        ),
    )
