"""Unsupervised probabilistic record linkage for contacts, without generating candidate pairs.

Fits a Fellegi-Sunter model by expectation maximisation (EM). Its only input is the number of
contact pairs with each agreement pattern. A group of n equal values contains n(n-1)/2 pairs,
so these counts can be derived from group sizes, covering all pairs with no blocking.
Patterns with a high enough match probability then become the keys for identity resolution.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnish.functions.contacts import phone_key
from burnish.functions.text import match_key
from burnish.matching.identities import email_key, resolve_identities
from burnish.operators.nested import flatten_json
from burnish.operators.text import standardize_text
from burnish.session import compilable_plans
from burnish.storage import Scratch, stage

# The model assumes independent comparisons, so correlated fields are grouped into one comparison.
_EMAILS = ("email", "common_email")
_PHONES = ("phone", "common_phone")
COMPARISONS = (
    ("given_name",),
    ("family_name",),
    _EMAILS,
    _PHONES,
    ("city", "post_code"),
)
FIELDS = tuple(chain(*COMPARISONS))

# An email or phone is common if it is shared by more than this many distinct family names.
COMMON_VALUE_FAMILY_THRESHOLD = 16
_MOST_ITERATIONS = 100_000
# Each contact yields up to 63 keys; a task can aggregate this many contacts without spilling.
_CONTACTS_PER_TASK = 25_000

AgreementPattern = frozenset[str]


@dataclass(frozen=True)
class Comparison:
    """Outcome probabilities for matches (m) and non-matches (u). Bit i of an outcome is set if field i agrees."""

    fields: Sequence[str]
    if_match: Sequence[float]
    by_chance: Sequence[float]

    def weight(self, pattern: AgreementPattern) -> float:
        """Return the match weight, log(m / u), for an agreement pattern."""
        outcome = _encode_outcome(self.fields, pattern)
        return math.log(self.if_match[outcome] / self.by_chance[outcome])


@dataclass(frozen=True)
class MatchModel:
    """Fellegi-Sunter parameters: the prior match probability and each comparison's m and u probabilities."""

    match_share: float
    comparisons: Sequence[Comparison]

    def probability(self, pattern: AgreementPattern) -> float:
        """Return the match probability for two contacts that agree on exactly these fields."""
        odds = self.match_share / (1 - self.match_share)
        odds *= math.exp(
            sum(comparison.weight(pattern) for comparison in self.comparisons)
        )
        return odds / (1 + odds)

    def rules(self, min_probability: float) -> list[list[str]]:
        """Return the minimal sets of agreeing fields whose match probability is at least `min_probability`."""
        fields = [name for comparison in self.comparisons for name in comparison.fields]
        accepted = [
            pattern
            for pattern in _enumerate_patterns(fields)
            if self.probability(pattern) >= min_probability
        ]
        return [
            sorted(pattern)
            for pattern in accepted
            if not any(other < pattern for other in accepted)
        ]


def _encode_outcome(fields: Sequence[str], pattern: AgreementPattern) -> int:
    return sum(1 << bit for bit, name in enumerate(fields) if name in pattern)


def _enumerate_patterns(fields: Sequence[str]) -> list[AgreementPattern]:
    """List all possible non-empty agreement patterns. A value cannot be both rare and common."""
    subsets = (
        frozenset(subset)
        for size in range(1, len(fields) + 1)
        for subset in combinations(fields, size)
    )
    return [
        subset
        for subset in subsets
        if not (subset.issuperset(_EMAILS) or subset.issuperset(_PHONES))
    ]


def _build_agreement_keys(
    contacts_df: DataFrame, rows: int, fields: Sequence[str]
) -> DataFrame:
    """Emit a 64-bit `key` per row for each pattern whose fields are non-null. Bit i of `mask` represents field i."""
    non_null_mask = " + ".join(
        f"nvl2({name}, {1 << bit}, 0)" for bit, name in enumerate(fields)
    )
    hash_exprs = [
        f"xxhash64('{name}', {name}) AS hash_{bit}" for bit, name in enumerate(fields)
    ]
    hashed_df = contacts_df.selectExpr(
        f"{non_null_mask} AS filled", *hash_exprs
    ).repartition(1 + rows // _CONTACTS_PER_TASK)
    # Use one expression for all patterns. One per pattern would generate a method too large for the JVM to compile.
    masks = ", ".join(
        str(_encode_outcome(fields, pattern)) for pattern in _enumerate_patterns(fields)
    )
    key_expr = " ^ ".join(
        f"(hash_{bit} * getbit(mask, {bit}))" for bit in range(len(fields))
    )
    patterns_df = hashed_df.selectExpr("*", f"explode(array({masks})) AS mask").where(
        "(mask & filled) = mask"
    )
    return patterns_df.selectExpr("mask", f"{key_expr} AS key")


def count_agreements(
    contacts_df: DataFrame, rows: int, fields: Sequence[str] = FIELDS
) -> dict[AgreementPattern, int]:
    """Count the record pairs with each exact agreement pattern. Nulls never agree."""
    patterns = {
        _encode_outcome(fields, pattern): pattern
        for pattern in _enumerate_patterns(fields)
    }
    groups_df = (
        _build_agreement_keys(contacts_df, rows, fields)
        .groupBy("mask", "key")
        .count()
        .where("count > 1")
    )
    mask_totals = (
        groups_df.groupBy("mask")
        .agg(F.expr("sum(cast(count AS decimal(18)) * (count - 1))"))
        .collect()
    )
    inclusive_counts = {
        patterns[mask]: int(ordered_pairs) // 2 for mask, ordered_pairs in mask_totals
    } | {frozenset(): math.comb(rows, 2)}
    # Subtract pairs that also agree on other fields, processing the largest patterns first.
    exact_counts = {}
    for pattern in sorted(inclusive_counts, key=len, reverse=True):
        exact_counts[pattern] = max(
            0,
            inclusive_counts[pattern]
            - sum(n for superset, n in exact_counts.items() if pattern < superset),
        )
    return exact_counts


def _estimate_outcome_probabilities(
    fields: Sequence[str], pair_counts: Mapping[AgreementPattern, float]
) -> list[float]:
    # Additive smoothing: a pseudocount of 0.5 per outcome avoids zero probabilities.
    counts = [0.5] * 2 ** len(fields)
    for pattern, count in pair_counts.items():
        counts[_encode_outcome(fields, pattern)] += count
    return [count / sum(counts) for count in counts]


def fit_match_model(
    pair_counts: Mapping[AgreementPattern, int],
    comparisons: Sequence[Sequence[str]] = COMPARISONS,
) -> MatchModel:
    """Fit the model by EM, initially treating pairs as matches if at least half the comparisons have an agreeing field."""
    num_agreements = {
        pattern: sum(not pattern.isdisjoint(fields) for fields in comparisons)
        for pattern in pair_counts
    }
    matches = {
        pattern: pair_counts[pattern]
        * (2 * num_agreements[pattern] >= len(comparisons))
        for pattern in pair_counts
    }
    for _ in range(_MOST_ITERATIONS):
        non_matches = {
            pattern: pair_counts[pattern] - matches[pattern] for pattern in pair_counts
        }
        model = MatchModel(
            (sum(matches.values()) + 0.5) / (sum(pair_counts.values()) + 1),
            [
                Comparison(
                    fields,
                    _estimate_outcome_probabilities(fields, matches),
                    _estimate_outcome_probabilities(fields, non_matches),
                )
                for fields in comparisons
            ],
        )
        matches, prev_matches = {
            pattern: pair_counts[pattern] * model.probability(pattern)
            for pattern in pair_counts
        }, matches
        if all(
            math.isclose(
                matches[pattern], prev_matches[pattern], rel_tol=1e-6, abs_tol=1e-3
            )
            for pattern in pair_counts
        ):
            return model
    raise RuntimeError(
        f"the match weights did not settle in {_MOST_ITERATIONS} iterations"
    )


def extract_comparison_fields(contacts_df: DataFrame, row_id: str) -> DataFrame:
    """Extract the normalised name parts, email, phone and address of each contact."""
    address_types = {"address_city": "string", "address_post_code": "text"}
    flattened_df = flatten_json(
        contacts_df, "extras", address_types, only_declared=True
    ).selectExpr(
        row_id,
        "full_name",
        "email",
        "phone",
        "extras_address_city AS city",
        "extras_address_post_code AS post_code",
    )
    name = match_key(F.col("full_name"))
    without_extension = F.regexp_replace("phone", r"(?i)(?:ext\.?|x) *[0-9]+\z", "")
    return standardize_text(flattened_df).select(
        row_id,
        # Compare name parts separately, so that one can still agree if the other has a typo.
        F.regexp_substr(name, F.lit("^[^ ]+(?= )")).alias("given_name"),
        F.substring_index(name, " ", -1).alias("family_name"),
        email_key(F.col("email")).alias("email"),
        phone_key(F.regexp_replace(without_extension, "^00(?=[1-9])", "+")).alias(
            "phone"
        ),
        match_key(F.col("city")).alias("city"),
        match_key(F.col("post_code")).alias("post_code"),
    )


def _split_common_values(
    contacts_df: DataFrame, family_threshold: int, scratch: Scratch
) -> DataFrame:
    """Move emails and phones shared by many family names, such as a no-reply address, to separate columns.

    Agreement on a common value is weaker evidence than on a rare one, so the model learns a separate weight for it.
    """
    result_df = contacts_df
    for rare_col, common_col in (_EMAILS, _PHONES):
        counts_df = (
            contacts_df.dropna(subset=[rare_col])
            .groupBy(rare_col)
            .agg(F.count_distinct("family_name").alias("families"))
        )
        common_values = scratch.stage(
            counts_df.where(F.col("families") > family_threshold).select(
                F.col(rare_col).alias(common_col)
            )
        )
        result_df = result_df.join(
            common_values.table, F.col(rare_col) == F.col(common_col), "left"
        )
        result_df = result_df.withColumn(
            rare_col, F.when(F.isnull(common_col), F.col(rare_col))
        )
    return result_df


def _fill_names_from_email(contacts_df: DataFrame) -> DataFrame:
    """Fill missing names from an email address of the form given.family@."""
    email_name = F.regexp_substr("email", F.lit(r"^\p{L}++[._]\p{L}++(?=[0-9]*+@)"))
    name_parts = enumerate(("given_name", "family_name"))
    return contacts_df.withColumns(
        {
            name: F.coalesce(name, F.split(email_name, "[._]")[i])
            for i, name in name_parts
        }
    )


def match_contacts(
    contacts_df: DataFrame,
    row_id: str = "contact_no",
    min_probability: float = 0.9,
    family_threshold: int = COMMON_VALUE_FAMILY_THRESHOLD,
) -> tuple[DataFrame, MatchModel]:
    """Fit a match model to the contacts and resolve identities using its match rules."""
    with compilable_plans(contacts_df.sparkSession), Scratch(
        contacts_df.sparkSession
    ) as scratch:
        fields_df = scratch.stage(extract_comparison_fields(contacts_df, row_id)).table
        staged = stage(
            _fill_names_from_email(
                _split_common_values(fields_df, family_threshold, scratch)
            )
        )
    model = fit_match_model(count_agreements(staged.table, staged.rows))
    # Standardised text has no control characters, so char(31) is a safe delimiter for composite keys.
    keys = [
        F.expr(" || char(31) || ".join(rule)) for rule in model.rules(min_probability)
    ]
    return (
        resolve_identities(staged.table, row_id, keys or [F.lit(None).cast("string")]),
        model,
    )
