"""Detect licence notices using MinHash LSH to find candidates and exact shingle containment to verify them.

A notice is much shorter than its document, so their overall similarity is near zero. Each text is therefore
split into overlapping windows and each notice into chunks of about the same size. A notice is a candidate
for a window if they share a band of their MinHash signatures. The implementation uses only built-in
DataFrame functions, and only verified matches are shuffled.
"""

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.llm.frames import row_key, safe_text_column, join_results
from burnish.llm.license_notices import NOTICES
from burnish.schema import create_small_dataframe
from burnish.storage import materialize

MIN_CONTAINMENT = 0.8
MIN_COLLISION_PROBABILITY = 0.999
MAX_BROADCAST_BANDS = 1_000_000

# Shingles are word bigrams, because the shortest notices have only three words. These sizes are in shingles.
_WINDOW_SIZE = 4
_STRIDE = 2
# Any run of this many shingles is fully contained in at least one window.
_CHUNK_SIZE = _WINDOW_SIZE - _STRIDE + 1
_ROWS_PER_BAND = 2
_WORD_PATTERN = r"[\p{L}\p{N}]++(?:\.[0-9]++)*+"
_MATCHES_SCHEMA = (
    "array<struct<start: int, end: int, license: string, containment: double>>"
)


def min_jaccard_similarity(num_shingles: int, min_containment: float) -> float:
    """Return a lower bound on the best window-chunk Jaccard similarity for a text that meets `min_containment`.

    Missing shingles split the remaining ones into runs, and the longest run is at least the mean run length.
    """
    min_matched = math.ceil(num_shingles * min_containment - 1e-9)
    chunk_size = min(num_shingles, _CHUNK_SIZE)
    run_length = min(
        math.ceil(min_matched / (num_shingles - min_matched + 1)), chunk_size
    )
    return run_length / (_WINDOW_SIZE + chunk_size - run_length)


def required_band_count(similarity: float, probability: float) -> int:
    """Return the minimum number of LSH bands for sets of this similarity to collide with at least this probability."""
    return math.ceil(
        math.log(1 - probability) / math.log(1 - similarity**_ROWS_PER_BAND)
    )


def _with_shingles(texts: DataFrame) -> DataFrame:
    """Replace `text` with `shingles`, the hashes of its word bigrams."""
    tokenized = texts.withColumn(
        "words", F.regexp_extract_all(F.lower("text"), F.lit(_WORD_PATTERN), 0)
    )
    num_shingles = F.greatest(F.size("words") - 1, F.lit(0))
    shingles = F.zip_with(
        F.slice("words", 1, num_shingles),
        F.slice("words", 2, num_shingles),
        lambda a, b: F.xxhash64(a, b),
    )
    return tokenized.withColumn("shingles", shingles).drop("text", "words")


def _explode_lsh_bands(
    shingled: DataFrame, width: int, stride: int, num_bands: int
) -> DataFrame:
    """Explode `shingles` to one row per window and band, with the window's `start` and the band's `signature`."""
    num_shingles = F.size("shingles")
    starts = F.when(
        num_shingles > 0,
        F.sequence(
            F.lit(0),
            F.greatest(num_shingles - width + stride - 1, F.lit(0)),
            F.lit(stride),
        ),
    )
    # Pad a window that runs past the end by repeating the last shingle, which leaves its shingle set unchanged.
    shingle_cols = {
        f"member_{i}": F.get("shingles", F.least(F.col("start") + i, num_shingles - 1))
        for i in range(width)
    }
    windows = shingled.withColumn("start", F.explode(starts)).withColumns(shingle_cols)
    salted = windows.withColumn(
        "salt",
        F.explode(F.array(*[F.xxhash64(F.lit(band)) for band in range(num_bands)])),
    )
    salts = [
        F.col("salt").bitwiseXOR(F.xxhash64(F.lit(-1 - row)))
        for row in range(_ROWS_PER_BAND)
    ]
    minhashes = [
        F.least(*[F.xxhash64(salt.bitwiseXOR(F.col(name))) for name in shingle_cols])
        for salt in salts
    ]
    return salted.withColumn("signature", reduce(Column.bitwiseXOR, minhashes))


def _verify_candidates(
    windows: DataFrame, notices: DataFrame, num_bands: int, min_containment: float
) -> DataFrame:
    """Return (key, notice, match) for each LSH collision whose surrounding passage meets `min_containment`."""
    chunk_bands = _explode_lsh_bands(notices, _CHUNK_SIZE, 1, num_bands).selectExpr(
        "signature", "notice", "start AS piece_start"
    )
    notice_shingles = notices.selectExpr(
        "notice",
        "license",
        "size(shingles) AS length",
        "array_distinct(shingles) AS wanted",
    )
    candidates = windows.join(F.broadcast(chunk_bands), "signature").join(
        F.broadcast(notice_shingles), "notice"
    )

    # Pad the notice's expected span on each side by a window plus half the notice length, to allow for insertions.
    expected_start = F.col("start") - F.col("piece_start")
    padding = (F.col("length") / 2).cast("int") + _WINDOW_SIZE
    passage_start = F.greatest(expected_start - padding, F.lit(0))
    passage = F.slice(
        "shingles",
        passage_start + 1,
        expected_start + F.col("length") + padding - passage_start,
    )
    containment = F.size(F.array_intersect("wanted", passage)) / F.size("wanted")
    scored = candidates.withColumns(
        {"containment": containment, "first": passage_start, "passage": passage}
    )
    verified = scored.where(F.col("containment") >= min_containment)

    shared_shingles = F.array_intersect("passage", "wanted")
    first_pos, last_pos = (
        F.col("first")
        + F.array_position("passage", F.element_at(shared_shingles, i))
        - 1
        for i in (1, -1)
    )
    strength = F.struct("containment", F.size("wanted").alias("shingles")).alias(
        "strength"
    )
    # Negate the start position so that max() picks the strongest match and breaks ties by earliest position.
    return verified.select(
        "key",
        "notice",
        F.struct(
            strength,
            (-first_pos).alias("before"),
            (last_pos + 2).alias("end"),
            "license",
        ).alias("match"),
    )


def _suppress_overlapping_matches(matches: Column) -> Column:
    """Drop matches that overlap a stronger one, and sort the rest by position.

    Versions of a licence differ in only a few shingles, so several can match the same passage.
    """

    def is_suppressed(match: Column) -> Column:
        def is_stronger_overlap(other: Column) -> Column:
            overlaps = (-other["before"] < match["end"]) & (
                -match["before"] < other["end"]
            )
            return overlaps & (other["strength"] > match["strength"])

        return F.exists(matches, is_stronger_overlap)

    def to_output_struct(match: Column) -> Column:
        return F.struct(
            -match["before"],
            match["end"],
            match["license"],
            match["strength"]["containment"],
        )

    return F.sort_array(
        F.transform(
            F.filter(matches, lambda match: ~is_suppressed(match)), to_output_struct
        )
    ).cast(_MATCHES_SCHEMA)


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Search each full text for the (licence, notice) pairs, and add or replace `licenses` and `license_matches`.

    A match is a passage with at least `min_containment` of a notice's shingles, ignoring case, punctuation and
    whitespace. It holds the licence, containment and word span (end exclusive). The band count is chosen so
    that the worst-case match is still retrieved with `MIN_COLLISION_PROBABILITY`. Each notice is reported once,
    at its best match, with ties broken by earliest position. Overlapping matches are resolved by higher
    containment, then longer notice; ties keep both. `licenses` is the sorted list of distinct licences.

    A null or empty text produces two empty arrays, and a notice of fewer than two words matches nothing. Ids may
    be null or duplicated; each row is evaluated on its own text. Empty input produces empty output. Notices are
    broadcast in batches of about `MAX_BROADCAST_BANDS` signatures, and each batch costs one scan of the texts.
    """
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    notice_rows = [
        (notice_id, name, text or "")
        for notice_id, (name, text) in enumerate(dict.fromkeys(notices))
    ]
    shingled_notices = _with_shingles(
        create_small_dataframe(
            docs.sparkSession, notice_rows, "notice int, license string, text string"
        )
    )
    lengths = [
        length
        for (length,) in shingled_notices.select(F.size("shingles")).collect()
        if length
    ]
    min_similarity = min(
        min_jaccard_similarity(length, min_containment)
        for length in lengths or [_CHUNK_SIZE]
    )
    num_bands = required_band_count(min_similarity, MIN_COLLISION_PROBABILITY)

    key = row_key(id_col, text_col)
    shingled_docs = _with_shingles(
        docs.select(key.alias("key"), safe_text_column(text_col).alias("text"))
    )
    windows = _explode_lsh_bands(shingled_docs, _WINDOW_SIZE, _STRIDE, num_bands)
    num_batches = sum(lengths) * num_bands // MAX_BROADCAST_BANDS + 1
    batches = [
        shingled_notices.where(F.col("notice") % num_batches == batch_id)
        for batch_id in range(num_batches)
    ]
    verified = reduce(
        DataFrame.union,
        [
            _verify_candidates(windows, batch, num_bands, min_containment)
            for batch in batches
        ],
    )
    best_matches = verified.groupBy("key", "notice").agg(F.max("match").alias("match"))
    matches_by_doc = best_matches.groupBy("key").agg(
        F.collect_list("match").alias("matches")
    )
    results = materialize(
        matches_by_doc.select(
            "key",
            _suppress_overlapping_matches(F.col("matches")).alias("license_matches"),
        )
    )

    matches = F.coalesce("license_matches", F.array())
    license_names = F.sort_array(F.array_distinct(matches["license"]))
    return join_results(docs, key, results).withColumns(
        {"licenses": license_names, "license_matches": matches}
    )
