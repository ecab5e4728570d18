"""Fuzzy matching of names at edit distance 1.

Each name is expanded into its single-character deletion variants. Two names differ by a
substitution if deleting the same position gives the same variant, and by a deletion if a variant
equals the other name. Both cases are equi-joins that yield the matching pairs directly, which
avoids pairwise comparison within blocks of similar names.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burnish.functions.text import match_key
from burnish.operators.text import standardize_text
from burnish.schema import column
from burnish.storage import materialize

# Deletions are applied within segments of this length, to avoid copying a long string once per character.
_PIECE_LENGTH = 64


def _split_name_segment(length: int) -> tuple[Column, Column]:
    """Return the name segment beginning at `start` and a hash of the surrounding prefix and suffix."""
    name, start = F.col("name"), F.col("start")
    context_hash = F.xxhash64(
        F.substring(name, 1, start - 1), F.substr(name, start + length)
    )
    return F.substring(name, start, length).alias("piece"), context_hash.alias("around")


def _join_candidate_pairs(
    left_df: DataFrame, right_df: DataFrame, keys: list[str]
) -> DataFrame:
    # Force a sort-merge join: Spark estimates size from the rows before the explode and could wrongly broadcast.
    joined_df = left_df.withColumnRenamed("id", "a").join(
        right_df.withColumnRenamed("id", "b").hint("merge"), keys
    )
    return joined_df.select("a", "b")


def find_one_edit_pairs(df: DataFrame, name: str) -> DataFrame:
    """Return all pairs of distinct normalised names that differ by one insertion, deletion or substitution."""
    normalized_df = standardize_text(df.select(column(name).alias("name"))).dropna()
    counts_df = normalized_df.groupBy(match_key(F.col("name")).alias("name")).count()
    names_df = materialize(counts_df.withColumn("id", F.monotonically_increasing_id()))

    segments_df = names_df.withColumn(
        "start",
        F.explode(F.sequence(F.lit(1), F.length("name") + 1, F.lit(_PIECE_LENGTH))),
    )
    originals_df = segments_df.select(
        "id", F.xxhash64(*_split_name_segment(_PIECE_LENGTH - 1)).alias("remainder")
    )
    variants_df = (
        segments_df.select("id", *_split_name_segment(_PIECE_LENGTH))
        .where("piece != ''")
        .withColumn("position", F.explode(F.sequence(F.lit(1), F.length("piece"))))
        .select(
            "id",
            "position",
            F.xxhash64(F.overlay("piece", F.lit(""), "position", 1), "around").alias(
                "remainder"
            ),
        )
    )
    substitution_keys_df = variants_df.select(
        "id", F.xxhash64("remainder", "position").alias("gap")
    )
    substitutions_df = _join_candidate_pairs(
        substitution_keys_df, substitution_keys_df, ["gap"]
    ).where("a < b")
    # Deduplicate, since deleting any character in a run of repeats gives the same variant.
    deletions_df = _join_candidate_pairs(
        variants_df, originals_df, ["remainder"]
    ).distinct()

    pairs_df = substitutions_df.union(deletions_df)
    for side in "ab":
        pairs_df = pairs_df.join(
            names_df.select(
                F.col("id").alias(side),
                F.struct("name", "count").alias(f"{side}_entry"),
            ),
            side,
        )
    # The join keys are hashes, so check the edit distance to rule out collisions.
    ordered_df = pairs_df.where(
        "levenshtein(a_entry.name, b_entry.name, 1) = 1"
    ).select(
        F.least("a_entry", "b_entry").alias("a"),
        F.greatest("a_entry", "b_entry").alias("b"),
    )
    return ordered_df.selectExpr(
        "a.name AS name_a",
        "b.name AS name_b",
        "a.count AS count_a",
        "b.count AS count_b",
    )
