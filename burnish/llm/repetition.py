"""Quality rules that filter out repetitive documents using a word-level suffix array.

Suffixes that share a prefix are adjacent in the suffix array and form an interval of its
longest-common-prefix (LCP) array. The deepest interval containing a suffix gives the longest repeat that
starts there, so every maximal repeat is found regardless of its length or line breaks.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.llm.batches import (
    RaggedArray,
    EncodedWords,
    offsets_of,
    make_struct_array,
    split_words,
)
from burnish.llm.frames import make_arrow_udf, safe_text_column, with_struct_fields

SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5

_METRICS_SCHEMA = """
    n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,
    longest_repeat bigint, covered_fraction double, repeat_spans array<struct<start: bigint, end: bigint>>"""


@dataclass(frozen=True)
class RepetitionRules:
    """Thresholds a document must meet to pass the repetition filter."""

    min_words: int = 10
    max_repeat_word_percent: int = 20
    # Minimum length for a maximal repeat to count towards coverage.
    min_repeat_words: int = 5
    max_covered_fraction: float = 0.2
    max_repeat_words: int = 200


def _suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array and each suffix's LCP length with its predecessor. The last symbol must be unique.

    Uses prefix doubling: each pass sorts only the suffixes that are still tied, comparing twice as many symbols.
    """
    size = len(symbols)
    order = np.arange(size)
    tied = np.arange(size)
    keys = symbols
    rank, passes = np.zeros(size, np.int32), []
    while len(tied):
        width = 2 ** len(passes)
        sort_indices = np.argsort(keys)
        suffixes = order[tied] = order[tied[sort_indices]]
        is_group_start = np.diff(keys[sort_indices], prepend=-1) > 0
        rank = rank.copy()
        rank[suffixes] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        passes.append((width, rank, tied[~is_group_start].astype(np.int32)))
        still_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        tied = tied[still_tied]
        suffixes = suffixes[still_tied]
        keys = rank[suffixes].astype(np.int64) * size + rank[suffixes + width]

    lcp = np.zeros(size, np.int64)
    for width, rank, indices in reversed(passes):
        matched_len = lcp[indices]
        lcp[indices] += width * (
            rank[order[indices] + matched_len] == rank[order[indices - 1] + matched_len]
        )
    return order, lcp


def _repeat_lengths(words: RaggedArray) -> np.ndarray:
    """Return the length of the longest sequence starting at each word that occurs at least twice in its document."""
    # Give each document its own alphabet and sentinel, so one suffix array covers the whole batch.
    terminated = RaggedArray(
        np.insert(words.values + 1, words.offsets[1:], 0),
        offsets_of(words.lengths() + 1),
    )
    order, lcp = _suffix_array(
        terminated.owners() * (int(terminated.values.max(initial=0)) + 1)
        + terminated.values
    )
    max_lcp = np.empty_like(lcp)
    max_lcp[order] = np.maximum(lcp, np.roll(lcp, -1))
    return max_lcp[terminated.values > 0]


def _repeat_coverage_mask(repeat_lengths: np.ndarray, min_words: int) -> np.ndarray:
    """Return a mask of the words covered by any repeat of at least `min_words` words."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            np.where(repeat_lengths >= min_words, positions + repeat_lengths, 0)
        )
        > positions
    )


def _covered_spans(words: RaggedArray, covered: np.ndarray) -> pa.ListArray:
    """Return the contiguous spans of covered words in each document."""
    positions = np.flatnonzero(covered)
    doc_indices = np.searchsorted(words.offsets, positions, "right") - 1
    is_span_start = np.diff(positions + doc_indices, prepend=-2) > 1
    local_positions = positions - words.offsets[doc_indices]
    spans = make_struct_array(
        start=local_positions[is_span_start],
        end=local_positions[np.roll(is_span_start, -1)] + 1,
    )
    offsets = offsets_of(np.bincount(doc_indices[is_span_start], minlength=len(words)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = EncodedWords.from_lists(pc.split_pattern(texts, "\n"))
    non_blank_lines = lines.where(
        pc.not_equal(pc.ascii_trim_whitespace(lines.vocabulary), "")
    ).codes
    return non_blank_lines.lengths() - non_blank_lines.distinct().lengths()


def _compute_metrics(min_repeat_words: int, texts: pa.Array) -> pa.StructArray:
    words = split_words(texts)
    codes = words.codes
    word_lengths = words.spread(pc.utf8_length(words.vocabulary))
    repeat_lengths = _repeat_lengths(codes)
    covered = _repeat_coverage_mask(repeat_lengths, min_repeat_words)
    word_chars = codes.sums(word_lengths)
    longest_repeat = np.zeros(len(codes), np.int64)
    np.maximum.at(longest_repeat, codes.owners(), repeat_lengths)
    return make_struct_array(
        n_words=codes.lengths(),
        word_chars=word_chars,
        n_symbols=codes.sums(
            words.spread(pc.count_substring_regex(words.vocabulary, SYMBOLS))
        ),
        n_dup_lines=_count_duplicate_lines(texts),
        n_repeat_words=codes.sums(_repeat_coverage_mask(repeat_lengths, WINDOW_WORDS)),
        longest_repeat=longest_repeat,
        covered_fraction=codes.sums(word_lengths * covered) / np.maximum(word_chars, 1),
        repeat_spans=_covered_spans(codes, covered),
    )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Compute repetition metrics for each document and flag whether to keep it. Requires no shuffle.

    Words are split on ASCII whitespace and are case-sensitive. Adds these columns:

    - `n_words`, `word_chars` (code points in words) and `n_symbols` (characters matching `SYMBOLS`)
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: number of words in 5-grams that occur at least twice
    - `longest_repeat`: length in words of the longest repeated sequence; occurrences may overlap
    - `repeat_spans`: the union of the maximal repeats, as zero-based word positions, end exclusive
    - `covered_fraction`: the fraction of `word_chars` in those spans
    - `base_failed`: too few words, or too many of them in repeated 5-grams
    - `kept`: not `base_failed`, and within the thresholds for covered fraction and longest repeat

    Null, empty and blank texts score 0 on every metric and are not kept. Thresholds are inclusive.
    Rows are evaluated independently, so duplicates get identical results and other columns have no effect.
    Existing columns with an output name are overwritten. Worst-case memory is O(n log n) for a text of n words.
    """
    metrics_udf = make_arrow_udf(
        docs.sparkSession,
        partial(_compute_metrics, rules.min_repeat_words),
        _METRICS_SCHEMA,
    )
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_word_percent * n_words
    )
    coverage_too_high = F.col("covered_fraction") > rules.max_covered_fraction
    repeat_too_long = F.col("longest_repeat") > rules.max_repeat_words
    with_metrics = with_struct_fields(docs, metrics_udf(safe_text_column(text_col)))
    return with_metrics.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~(base_failed | coverage_too_high | repeat_too_long),
        }
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col: str = "text"
) -> DataFrame:
    """Return the rows that pass `evaluate_repetition`, with their original columns unchanged."""
    nested_docs = docs.select(
        F.struct("*").alias("row"), safe_text_column(text_col).alias("text")
    )
    return evaluate_repetition(nested_docs, rules).where("kept").select("row.*")
