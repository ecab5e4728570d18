"""Detect benchmark contamination in a corpus, including items whose numbers, names or units were changed.

"Tom walks 5 km, then Tom rests" and "Ana walks 12 miles, then Ana rests" have the same template:
`<name> walks <number> <unit> then <name> rests`. Sliding windows over these templates are joined by hash. A
match counts only if its substitutions are consistent, so "Ana walks 12 miles, then Bo rests" is rejected.
Verbatim window matches always count. The implementation uses only built-in DataFrame functions.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.numbers import count_true
from burnish.llm.frames import (
    bloom_filter,
    row_key,
    temp_column_name,
    safe_text_column,
    join_results,
)
from burnish.schema import column
from burnish.storage import Scratch, WriteResult, materialize

# A token's slot type in a template, stored in the two lowest bits of the token's hash.
WORD, NUMBER, NAME, UNIT = range(4)
_SLOT_MASK = 3

# Spelled-out English numbers.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen
    seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand
    million billion dozen""".split()
# Units of length, mass, volume, time, speed, money and proportion.
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres inch inches foot feet ft
    yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml l liter liters litre litres cup cups gallon gallons second seconds minute minutes hour hours day days
    week weeks month months year years mph kph $ € £ ¥ dollar dollars cent cents euro euros % percent °
    degree degrees""".split()
# Words that often start a sentence and are not treated as names when capitalised.
SENTENCE_OPENERS = """
    the an this that these those he she it we they you his her their there if when while then what which who
    why how where in on at of for to by with from after before and but or so each every is are was were do
    does did can find calculate compute solve suppose let given write""".split()

MAX_BROADCAST_BYTES = 64 * 2**20

# Per-token memory overhead of a benchmark window in bytes, excluding the token's text.
_TOKEN_OVERHEAD = 32
# Caps the Bloom filter at 2 ** 21 64-bit blocks, regardless of benchmark size.
_CELL_BITS = 21
_MIN_WORDS = 2
_TOKEN_PATTERN = r"[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+|[$€£¥%°]"
_CAPITALISED_PATTERN = r"^\p{Lu}\p{M}*\p{Ll}"


@dataclass(frozen=True)
class OverlapThresholds:
    """Minimum overlap with a benchmark item for a document to count as contaminated."""

    window_tokens: int = 8
    # Items shorter than a window are matched whole. Items below this length are ignored as common phrases.
    min_item_tokens: int = 4
    # Meeting either threshold is sufficient.
    min_tokens: int = 13
    min_share: float = 0.7
    # Number of an item's literal words that must match before slot substitutions are allowed. Capped at half
    # the token count for very short items.
    min_words: int = 3


def tokenize(text: Column) -> Column:
    """Split text into words, numbers and unit symbols, dropping punctuation and whitespace."""
    return F.regexp_extract_all(text, F.lit(_TOKEN_PATTERN), 0)


def _quantity_slot(token: Column) -> Column:
    lower = F.lower(token)
    is_number = (token >= "0") & (token < ":") | lower.isin(NUMBER_WORDS)
    return F.when(is_number, NUMBER).when(lower.isin(UNIT_WORDS), UNIT).otherwise(WORD)


def slot_of(token: Column) -> Column:
    """Return a token's placeholder type, or `WORD`. Names start with an uppercase then a lowercase letter."""
    # Most tokens start with a-z, and a range check is much cheaper than a regex match.
    is_capitalised = ((token < "a") | (token >= "{")) & token.rlike(
        _CAPITALISED_PATTERN
    )
    is_name = is_capitalised & ~F.lower(token).isin(
        SENTENCE_OPENERS + NUMBER_WORDS + UNIT_WORDS
    )
    return F.when(is_name, NAME).otherwise(_quantity_slot(token))


def _window_hashes(codes: Sequence[Column]) -> dict[str, Column]:
    """Return a window's `shape_hash`, with slots hashed as placeholders, and its join key `template_hash`.

    The two are equal unless the window is mostly slots. Such a template would match any numeric table, so
    its join key hashes the token values instead.
    """
    slots = [code.bitwiseAND(_SLOT_MASK) for code in codes]
    values = [code.bitwiseOR(_SLOT_MASK) for code in codes]
    shape_hash = F.xxhash64(
        *[
            F.when(slot == WORD, value).otherwise(slot)
            for slot, value in zip(slots, values)
        ]
    )
    has_enough_words = count_true(slot == WORD for slot in slots) >= _MIN_WORDS
    return {
        "shape_hash": shape_hash,
        "template_hash": F.when(has_enough_words, shape_hash).otherwise(
            F.xxhash64(*values)
        ),
    }


def _is_mostly_slots() -> Column:
    """Return whether a window consists almost entirely of slots."""
    return F.col("shape_hash") != F.col("template_hash")


def _explode_windows(
    texts: DataFrame, slot: Callable[[Column], Column], widths: Column, max_width: int
) -> DataFrame:
    """Add `tokens` and explode to one row per window for each of `widths`, with its `start`, `words` and hashes."""

    def encode_token(token: Column) -> Column:
        return F.xxhash64(F.lower(token)).bitwiseAND(~_SLOT_MASK) + slot(token)

    encoded = texts.withColumn("tokens", tokenize(F.col("text"))).withColumn(
        "codes", F.transform("tokens", encode_token)
    )
    with_width = encoded.withColumn("width", F.explode(widths))
    last_start = F.size("codes") - F.col("width")
    windows = with_width.withColumn(
        "start", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    code_cols = {
        f"code_{i}": F.when(F.col("width") > i, F.get("codes", F.col("start") + i))
        for i in range(max_width)
    }
    words = F.slice("tokens", F.col("start") + 1, F.col("width"))
    return windows.withColumns(code_cols).withColumns(
        {**_window_hashes([F.col(name) for name in code_cols]), "words": words}
    )


def _build_item_windows(items: DataFrame, overlap: OverlapThresholds) -> DataFrame:
    """Build each item's windows twice: with name slots, and with literal names to match copies that lost their case."""
    token_count = F.size("tokens")
    widths = F.when(
        token_count >= overlap.min_item_tokens,
        F.array(F.least(token_count, F.lit(overlap.window_tokens))),
    )
    with_name_slots, with_literal_names = (
        _explode_windows(items, slot_fn, widths, overlap.window_tokens).select(
            "template_hash",
            "shape_hash",
            "item",
            token_count.alias("item_tokens"),
            F.col("start").alias("item_start"),
            F.col("words").alias("item_words"),
            F.transform("words", slot_fn).alias("template"),
        )
        for slot_fn in (slot_of, _quantity_slot)
    )
    return with_name_slots.union(with_literal_names).distinct()


def _distinct_count(pairs: Column, *fields: str) -> Column:
    return F.size(
        F.array_distinct(
            F.transform(
                pairs, lambda slot: F.concat_ws(" ", *[slot[name] for name in fields])
            )
        )
    )


def _is_consistent_substitution(pairs: Column) -> Column:
    """Return whether the aligned (slot, original, value) tokens are a consistent substitution of the item's slots.

    Each original must always map to the same value, and distinct names must remain distinct.
    """
    slot_pairs = F.filter(pairs, lambda pair: pair["slot"] != WORD)
    name_pairs = F.filter(pairs, lambda pair: pair["slot"] == NAME)
    maps_to_one_value = _distinct_count(
        slot_pairs, "original", "value"
    ) == _distinct_count(slot_pairs, "original")
    names_are_distinct = _distinct_count(name_pairs, "value") == _distinct_count(
        name_pairs, "original"
    )
    return maps_to_one_value & names_are_distinct


def _aligned_pair(slot: Column, i: Column) -> Column:
    def get_normalised_token(words_col: str) -> Column:
        word = F.lower(F.get(words_col, i))
        return F.when(slot == UNIT, F.regexp_replace(word, "s$", "")).otherwise(word)

    position = (F.col("item_start") + i).alias("at")
    return F.struct(
        position,
        slot.alias("slot"),
        get_normalised_token("item_words").alias("original"),
        get_normalised_token("words").alias("value"),
    )


def _apply_bloom_filter(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Prefilter windows with a blocked Bloom filter of the index, keeping all matches and a few false positives."""
    return windows.join(*bloom_filter(index, "template_hash", _CELL_BITS), "left_semi")


def _join_benchmark_index(windows: DataFrame, index: WriteResult) -> DataFrame:
    """Join corpus windows to benchmark windows on `template_hash`."""
    windows = windows.select("key", "start", "template_hash", "words")
    if (index.metrics["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        return windows.join(F.broadcast(index.table), "template_hash")
    # The exploded windows are many times the size of the corpus, so shuffle only likely matches.
    return _apply_bloom_filter(windows, index.table).join(
        index.table.hint("merge"), "template_hash"
    )


def _find_window_matches(
    texts: DataFrame, items: DataFrame, overlap: OverlapThresholds, scratch: Scratch
) -> DataFrame:
    """Return pairs of corpus and benchmark windows that share a template, with their relative offset as `shift`.

    Matches from the index join are anchors: each aligns an item with a position in a text. The item's
    slot-heavy windows are then compared with the text at that alignment, ignoring their slot values.
    """
    window_width = F.size("item_words")
    window_bytes = (
        F.octet_length(F.array_join("item_words", "")).cast("bigint")
        + _TOKEN_OVERHEAD * window_width
    )
    metrics = {
        "widths": F.collect_set(window_width),
        "bytes": F.sum(window_bytes),
        "dense": F.count_if(_is_mostly_slots()),
    }
    index = scratch.stage(_build_item_windows(items, overlap), metrics)
    widths = F.lit(index.metrics["widths"]).cast("array<int>")
    output_cols = (
        "key",
        "item",
        "item_tokens",
        "item_start",
        "item_words",
        "template",
        "words",
        "shift",
    )
    matches = _join_benchmark_index(
        _explode_windows(texts, slot_of, widths, overlap.window_tokens), index
    )
    with_shift = matches.withColumn("shift", F.col("start") - F.col("item_start"))
    anchors = with_shift.select(*output_cols, F.lit(True).alias("is_anchor"))
    if not index.metrics["dense"]:
        return anchors

    anchors = scratch.stage(anchors).table
    alignments = scratch.stage(anchors.select("key", "item", "shift").distinct()).table
    aligned_windows = alignments.join(index.table.where(_is_mostly_slots()), "item")
    expected_windows = scratch.stage(
        aligned_windows.withColumn("start", F.col("item_start") + F.col("shift"))
    ).table
    candidate_texts = texts.join(
        scratch.stage(expected_windows.select("key").distinct()).table,
        "key",
        "left_semi",
    )
    slot_heavy_windows = _explode_windows(
        candidate_texts, slot_of, widths, overlap.window_tokens
    ).where(_is_mostly_slots())
    slot_heavy_matches = slot_heavy_windows.join(
        expected_windows, ["key", "start", "shape_hash"]
    )
    return anchors.union(slot_heavy_matches.select(*output_cols, F.lit(False)))


def _find_contaminated_pairs(hits: DataFrame, overlap: OverlapThresholds) -> DataFrame:
    """Return (key, item, matched_tokens, share, reparameterised) for document-item pairs that meet the thresholds."""
    windows = hits.withColumn("pairs", F.transform("template", _aligned_pair))
    flagged_windows = windows.withColumn(
        "is_verbatim", F.forall("pairs", lambda pair: pair["original"] == pair["value"])
    )
    aligned_tokens = flagged_windows.withColumn("pair", F.explode("pairs"))
    pair = F.col("pair")
    # An alignment is one item at one offset in one document, so the item's token count bounds the collected sets.
    alignments = aligned_tokens.groupBy("key", "item", "item_tokens", "shift").agg(
        F.collect_set(pair).alias("whole"),
        F.collect_set(F.when(F.col("is_anchor"), pair)).alias("anchored"),
        F.collect_set(F.when(F.col("is_verbatim"), pair)).alias("verbatim"),
    )
    # If substitutions conflict, fall back to the subset of the alignment that is a valid match on its own.
    consistent_subsets = [
        F.when(_is_consistent_substitution(F.col(name)), F.col(name))
        for name in ("whole", "anchored")
    ]
    template_match = F.struct(
        F.coalesce(*consistent_subsets, "verbatim").alias("pairs"),
        F.lit(False).alias("is_verbatim"),
    )
    verbatim_match = F.struct(
        F.col("verbatim").alias("pairs"), F.lit(True).alias("is_verbatim")
    )
    matches = alignments.select(
        "key", "item", "item_tokens", F.inline(F.array(template_match, verbatim_match))
    )

    def count_tokens_where(condition: Column) -> Column:
        return F.size(F.collect_set(F.when(condition, F.col("at"))))

    has_enough_words = count_tokens_where(F.col("slot") == WORD) >= F.least(
        F.lit(overlap.min_words), F.col("item_tokens") / 2
    )
    matched_tokens = F.when(has_enough_words, F.size(F.collect_set("at"))).otherwise(
        count_tokens_where(F.col("is_verbatim"))
    )
    grouped_tokens = matches.select("*", F.inline("pairs")).groupBy(
        "key", "item", "item_tokens"
    )
    totals = grouped_tokens.agg(
        matched_tokens.alias("matched_tokens"),
        (has_enough_words & F.bool_or(F.col("original") != F.col("value"))).alias(
            "reparameterised"
        ),
    ).withColumn("share", F.col("matched_tokens") / F.col("item_tokens"))
    return totals.where(
        (F.col("matched_tokens") >= overlap.min_tokens)
        | (F.col("share") >= overlap.min_share)
    )


def _find_contaminated_docs(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """Return a materialized DataFrame with one row per contaminated document."""
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), safe_text_column(text_col).alias("text")
    )
    items = benchmark.select(
        row_key("item_id", "text").alias("item"), safe_text_column("text").alias("text")
    )
    with Scratch(docs.sparkSession) as scratch:
        contaminated_pairs = _find_contaminated_pairs(
            _find_window_matches(texts, items, overlap, scratch), overlap
        )
        return materialize(
            contaminated_pairs.groupBy("key").agg(
                F.sort_array(F.collect_set("item.id")).alias("item_ids"),
                F.max("share").alias("item_share"),
                F.bool_or("reparameterised").alias("reparameterised"),
            )
        )


def flag_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Compare each full text with the (item_id, text) rows of `benchmark`, and add or replace these columns:

    - `contaminated`: whether the document meets the overlap thresholds for any item
    - `item_ids`: the ids of all matched items in ascending order, including items with duplicate text
    - `item_share`: the largest fraction of any one item's tokens that matched; 0 for a clean document
    - `reparameterised`: whether any matched number, name or unit differs from the item's

    Matching ignores case, punctuation and whitespace. A null or empty text is clean, and a null or empty item
    matches nothing. An item with a null id counts but is not listed. Document ids may be null or duplicated;
    each row is evaluated on its own text. An empty benchmark leaves all rows clean, and empty input produces
    empty output. Benchmark windows totalling up to `MAX_BROADCAST_BYTES` are broadcast. Above that, a
    fixed-size Bloom filter is broadcast to prefilter corpus windows for a shuffle join, with the same result.
    """
    contaminated_docs = _find_contaminated_docs(
        docs, benchmark, overlap, id_col, text_col
    )
    return join_results(docs, row_key(id_col, text_col), contaminated_docs).withColumns(
        {
            "contaminated": F.isnotnull("item_ids"),
            "item_ids": F.coalesce("item_ids", F.array()),
            "item_share": F.coalesce("item_share", F.lit(0.0)),
            "reparameterised": F.coalesce("reparameterised", F.lit(False)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapThresholds = OverlapThresholds(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows that `flag_contaminated` would flag, leaving all columns unchanged."""
    key_col = temp_column_name()
    contaminated_keys = _find_contaminated_docs(
        docs, benchmark, overlap, id_col, text_col
    ).select(column("key").alias(key_col))
    return (
        docs.withColumn(key_col, row_key(id_col, text_col))
        .join(contaminated_keys, key_col, "left_anti")
        .drop(key_col)
    )
