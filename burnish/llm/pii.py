"""Redact personally identifiable information (PII) and the terms that could disclose it.

Identifiers are detected with regular expressions and treated as protected entities. Masking an entity is not
enough if a remaining word, such as a surname or street name, can re-identify it. Following C-sanitisation
(Sánchez and Batet, 2016), each term's disclosure risk is estimated from corpus statistics:

    disclosure = PMI(entity; term) / IC(entity) = log(p(entity | term) / p(entity)) / log(1 / p(entity))

The score is 1 for a term that only occurs with the entity and 0 for a term that is independent of it.
Co-occurrence is counted per document, regardless of the distance between the term and the entity.
Terms above the disclosure threshold are replaced in every document, even those that do not mention the entity.
"""

import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from burnish.llm.batches import (
    RaggedArray,
    make_struct_array,
    to_string_list,
    extract_term_sets,
)
from burnish.llm.frames import (
    make_arrow_udf,
    bloom_filter,
    row_key,
    temp_column_name,
    safe_text_column,
    join_results,
)
from burnish.schema import column
from burnish.storage import Scratch, materialize

# The tail of an email or IP address is optional in the regex and enforced by its validator below. This accepts
# the same matches, but scans a long run of letters or digits once instead of once per character.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(?:@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+(?:(?:\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_AT_SIGN = re.compile("@")
_TERM = re.compile(r"[^\W_]+")

REDACTION_PLACEHOLDER = "[REDACTED]"
_MAX_GENERALIZED_NUMBER_LENGTH = 20
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, replacement: string>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "replacement": pa.string(),
    }
)
_HASHES_TYPE = pa.list_(pa.int64())


def _is_ip(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return len(octets) == 4 and all(
        len(octet) <= 3 and int(octet) <= 255 for octet in octets
    )


def _is_card(match: str) -> bool:
    digits = [int(digit) for digit in reversed(_DIGIT.findall(match))]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 13 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Identifier kind -> (cheap prefilter the text must match, search pattern, match validator).
_IDENTIFIERS = {
    "email": (_AT_SIGN, _EMAIL, lambda match: "@" in match),
    "ip": (_DIGIT, _IP, _is_ip),
    "card": (_DIGIT, _CARD, _is_card),
    "phone": (_DIGIT, _PHONE, lambda match: 9 <= len(_DIGIT.findall(match)) <= 15),
}
IDENTIFIER_KINDS = tuple(_IDENTIFIERS)


class Span(NamedTuple):
    """A text range in code points (end exclusive) and its replacement."""

    kind: str
    start: int
    end: int
    replacement: str


@dataclass(frozen=True)
class RedactionPolicy:
    """Settings for protected entities, the disclosure threshold and term generalization."""

    max_disclosure: float = 0.9
    # Minimum number of distinct texts in which a term and an entity must co-occur. One is not enough evidence.
    min_texts: int = 2
    # Case-insensitive names or phrases to protect in addition to the built-in identifiers.
    protected: Sequence[str] = ()
    # Maps each lowercase term to its next broader term, such as {"lyon": "france", "france": "europe"}.
    broader: Mapping[str, str] = field(default_factory=dict)

    @cached_property
    def _protected_pattern(self) -> re.Pattern:
        names = sorted(filter(None, self.protected), key=len, reverse=True)
        return re.compile(
            rf"(?<!\w)(?:{'|'.join(map(re.escape, names))})(?!\w)", re.IGNORECASE
        )

    def mentions(self, text: str) -> list[Span]:
        """Return the spans of protected entities, ordered by kind and position. Different kinds may overlap."""
        matched_prefilters = {
            prefilter for prefilter in (_AT_SIGN, _DIGIT) if prefilter.search(text)
        }
        spans = [
            Span(kind, *match.span(), f"[{kind.upper()}]")
            for kind, (prefilter, pattern, is_valid) in _IDENTIFIERS.items()
            if prefilter in matched_prefilters
            for match in pattern.finditer(text)
            if is_valid(match[0])
        ]
        if any(self.protected):
            spans += [
                Span("name", *match.span(), "[NAME]")
                for match in self._protected_pattern.finditer(text)
            ]
        return spans

    def ladder(self, term: str) -> list[str]:
        """Return the lowercased term and its generalizations, narrowest first. Numbers are masked from the right."""
        hierarchy = [term.lower()]
        while (parent := self.broader.get(hierarchy[-1])) and parent not in hierarchy:
            hierarchy.append(parent)
        if (
            term.isdigit()
            and len(hierarchy) == 1
            and len(term) <= _MAX_GENERALIZED_NUMBER_LENGTH
        ):
            hierarchy += [
                term[:prefix_len].ljust(len(term), "*")
                for prefix_len in range(len(term) - 1, 0, -1)
            ]
        return hierarchy

    def terms(self, text: str) -> list[str]:
        """Return a text's terms and their generalizations, so that a mention of Lyon also counts for France."""
        return [form for term in _TERM.findall(text) for form in self.ladder(term)]


def _hash_value(value: str) -> int:
    """Hash an entity or term for counting, so that intermediate tables contain no plaintext PII."""
    return xxh3_64_intdigest(value.encode()) - 2**63


def _hash_entity(text: str, mention: Span) -> int:
    value = text[mention.start : mention.end].lower()
    return _hash_value(
        mention.kind
        + (
            "".join(_DIGIT.findall(value))
            if mention.kind in ("card", "phone")
            else value
        )
    )


def _count_terms(
    policy: RedactionPolicy, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each term's document frequency per batch. The null term holds the batch's total document count."""
    for batch in batches:
        terms = extract_term_sets(batch["text"], policy.terms)
        counts = np.bincount(terms.codes.values, minlength=len(terms.vocabulary))
        hashes = pa.array(
            [*map(_hash_value, to_string_list(terms.vocabulary)), None], pa.int64()
        )
        yield pa.record_batch(
            {"term": hashes, "with_term": np.append(counts, len(batch))}
        )


def _hash_terms(policy: RedactionPolicy, texts: pa.Array) -> pa.ListArray:
    """Return the distinct term hashes of each text."""
    terms = extract_term_sets(texts, policy.terms)
    hashes = pa.array(map(_hash_value, to_string_list(terms.vocabulary)), pa.int64())
    return RaggedArray(terms.spread(hashes), terms.codes.offsets).to_arrow()


def _extract_terms_and_entities(
    policy: RedactionPolicy, texts: pa.Array
) -> pa.StructArray:
    """Return the distinct term and entity hashes of each text. Both are empty if it mentions no entity."""
    terms, entities = [], []
    for text in to_string_list(texts):
        mentions = policy.mentions(text)
        words = set(_TERM.findall(text)) if mentions else ()
        terms.append(
            list({_hash_value(form) for word in words for form in policy.ladder(word)})
        )
        entities.append(list({_hash_entity(text, mention) for mention in mentions}))
    return make_struct_array(
        terms=pa.array(terms, _HASHES_TYPE), entities=pa.array(entities, _HASHES_TYPE)
    )


def _find_frequent_entities(
    texts: DataFrame, policy: RedactionPolicy, scratch: Scratch
) -> DataFrame:
    """Return (digest, entity, with_entity) for entities mentioned in at least `min_texts` distinct texts.

    Entities that occur in exactly the same texts give every term the same score, so only one representative
    is kept. This avoids a row explosion when a long address list is joined with its own terms.
    """
    mentions = texts.select("digest", "copies", F.explode("entities").alias("entity"))
    entity_counts = mentions.groupBy("entity").agg(
        F.sum("copies").alias("with_entity"),
        F.count("*").alias("texts"),
        F.bit_xor("digest").alias("texts_digest"),
    )
    entity_groups = entity_counts.where(F.col("texts") >= policy.min_texts).groupBy(
        "with_entity", "texts", "texts_digest"
    )
    entities = scratch.stage(
        entity_groups.agg(F.min("entity").alias("entity")).select(
            "entity", "with_entity"
        )
    ).table
    return scratch.stage(mentions.join(entities, "entity").drop("copies")).table


def _find_disclosing_terms(
    texts: DataFrame,
    term_counts: DataFrame,
    documents: int,
    policy: RedactionPolicy,
    scratch: Scratch,
) -> DataFrame:
    """Return terms above the disclosure threshold for any entity, given distinct (digest, copies, terms, entities)."""

    def exceeds_threshold(cooccurrence_col: str) -> Column:
        information_content = F.log(F.lit(documents) / F.col("with_entity"))
        pmi = information_content + F.log(F.col(cooccurrence_col) / F.col("with_term"))
        return pmi > policy.max_disclosure * information_content

    # Prune with an upper bound: at best, a term occurs in all of an entity's documents. If that bound is within the
    # threshold for a text's most frequent entity, it is for all of the text's entities, so the term can skip the join.
    could_exceed = exceeds_threshold("with_entity")
    mentions = _find_frequent_entities(texts, policy, scratch)
    max_entity_counts = mentions.groupBy("digest").agg(
        F.max("with_entity").alias("with_entity")
    )
    text_terms = texts.join(max_entity_counts, "digest").select(
        "digest", "copies", "with_entity", F.explode("terms").alias("term")
    )
    terms_with_counts = text_terms.join(
        term_counts.where(F.col("with_term") >= policy.min_texts), "term"
    )
    candidates = scratch.stage(
        terms_with_counts.where(could_exceed).drop("with_entity")
    ).table

    pairs = candidates.join(mentions, "digest").where(could_exceed)
    pair_counts = pairs.groupBy("entity", "with_entity", "term", "with_term").agg(
        F.sum("copies").alias("with_both"), F.count("*").alias("texts")
    )
    return (
        pair_counts.where(
            (F.col("texts") >= policy.min_texts) & exceeds_threshold("with_both")
        )
        .select("term")
        .distinct()
    )


def _disclosing_terms_by_document(
    texts: DataFrame, policy: RedactionPolicy
) -> DataFrame:
    """Return (key, term hashes) for each document with disclosing terms, whether or not it mentions an entity."""
    spark = texts.sparkSession
    schema = "terms array<bigint>, entities array<bigint>"
    extracted = texts.select(
        "key",
        make_arrow_udf(spark, partial(_extract_terms_and_entities, policy), schema)(
            "text"
        ).alias("found"),
    )
    batch_counts = texts.select("text").mapInArrow(
        partial(_count_terms, policy), "term bigint, with_term bigint"
    )
    # Stage the join inputs so Spark knows their size and can split partitions skewed by a hot term or entity.
    with Scratch(spark) as scratch:
        entity_docs = scratch.stage(
            extracted.select("key", "found.*").where(F.size("entities") > 0)
        ).table
        metrics = {"documents": F.max(F.when(F.isnull("term"), F.col("with_term")))}
        term_counts = scratch.stage(
            batch_counts.groupBy("term").agg(F.sum("with_term").alias("with_term")),
            metrics,
        )
        distinct_texts = scratch.stage(
            entity_docs.groupBy(F.col("key.digest").alias("digest")).agg(
                F.count("*").alias("copies"),
                F.first("terms").alias("terms"),
                F.first("entities").alias("entities"),
            )
        ).table

        disclosing_terms = scratch.stage(
            _find_disclosing_terms(
                distinct_texts,
                term_counts.table,
                term_counts.metrics["documents"] or 1,
                policy,
                scratch,
            )
        )
        if not disclosing_terms.rows:
            return materialize(
                entity_docs.where(F.lit(False)).select(
                    "key", F.col("terms").alias("revealing")
                )
            )
        term_hashes = make_arrow_udf(
            spark, partial(_hash_terms, policy), "array<bigint>"
        )("text")
        doc_terms = texts.select("key", term_hashes.alias("terms")).select(
            "key", F.explode("terms").alias("term")
        )
        # The exploded terms are larger than the corpus, so apply a Bloom filter before the exact join.
        candidates = doc_terms.join(
            *bloom_filter(disclosing_terms.table, "term"), "left_semi"
        )
        matched_terms = candidates.join(disclosing_terms.table, "term", "left_semi")
        return materialize(
            matched_terms.groupBy("key").agg(F.collect_set("term").alias("revealing"))
        )


def _term_spans(
    policy: RedactionPolicy,
    text: str,
    mentions: list[Span],
    disclosing_hashes: Collection[int],
) -> Iterator[Span]:
    masked = np.zeros(len(text), bool)
    for mention in mentions:
        masked[mention.start : mention.end] = True
    for term in _TERM.finditer(text):
        if (
            _hash_value(term[0].lower()) in disclosing_hashes
            and not masked[term.start() : term.end()].all()
        ):
            safe_forms = (
                form
                for form in policy.ladder(term[0])
                if _hash_value(form) not in disclosing_hashes
            )
            yield Span("term", *term.span(), next(safe_forms, REDACTION_PLACEHOLDER))


def _replace_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.end > cursor:
            parts += [text[cursor : span.start], span.replacement]
            cursor = span.end
    return "".join([*parts, text[cursor:]])


def _redact_batch(
    policy: RedactionPolicy, texts: pa.Array, disclosing_terms: pa.Array
) -> pa.StructArray:
    redacted_texts, all_spans = [], []
    for text, term_hashes in zip(to_string_list(texts), disclosing_terms.to_pylist()):
        mentions = policy.mentions(text)
        spans = [
            *mentions,
            *(
                _term_spans(policy, text, mentions, set(term_hashes))
                if term_hashes
                else ()
            ),
        ]
        redacted_texts.append(_replace_spans(text, spans))
        all_spans.append(spans)
    return make_struct_array(
        text=pa.array(redacted_texts, pa.string()),
        spans=pa.array(all_spans, pa.list_(_SPAN_TYPE)),
    )


def _mention_flags(policy: RedactionPolicy, texts: pa.Array) -> pa.BooleanArray:
    return pa.array(
        [bool(policy.mentions(text)) for text in to_string_list(texts)], pa.bool_()
    )


def sanitize(
    docs: DataFrame,
    policy: RedactionPolicy = RedactionPolicy(),
    id_col: str = "doc_id",
    text_col: str = "text",
    spans_col: str = "pii_spans",
) -> DataFrame:
    """Redact PII from each text and add `spans_col` with the replaced spans of the original.

    Emails, IPv4 addresses, card numbers that pass the Luhn check, international phone numbers and the
    policy's protected names are replaced with tags such as [EMAIL]. In every document, with or without an
    entity, terms above the disclosure threshold are replaced with their nearest generalization within it, or
    with `REDACTION_PLACEHOLDER` if there is none. Probabilities are fractions of all documents. Spans are
    ordered by kind and then by start; where they overlap, their union is replaced.

    Documents with no entity or disclosing term are returned unchanged and are rarely shuffled, so a null
    text stays null and has no spans. Ids may be null or duplicated; duplicate rows are all kept and redacted
    identically, but count as one text towards `min_texts`. An existing `spans_col` column is overwritten.
    Empty input produces empty output.
    """
    spark = docs.sparkSession
    key = row_key(id_col, text_col)
    text = safe_text_column(text_col)
    digest_col = temp_column_name()
    flag_col = temp_column_name()
    terms_col = temp_column_name()
    result_col = temp_column_name()
    disclosing_terms = _disclosing_terms_by_document(
        docs.select(key.alias("key"), text.alias("text")), policy
    ).toDF("key", terms_col)

    bloom, bloom_condition = bloom_filter(
        disclosing_terms.select(F.col("key.digest").alias(digest_col)), digest_col
    )
    with_bloom = docs.withColumn(digest_col, key["digest"]).join(
        bloom, bloom_condition, "left"
    )
    has_mention = make_arrow_udf(spark, partial(_mention_flags, policy), "boolean")(
        text
    )
    flagged = with_bloom.withColumn(
        flag_col, has_mention | F.isnotnull(bloom.columns[0])
    ).drop(digest_col, *bloom.columns)
    clean_docs = flagged.where(~F.col(flag_col)).withColumn(
        spans_col, F.array().cast(_SPANS_SCHEMA)
    )
    redact_udf = make_arrow_udf(
        spark, partial(_redact_batch, policy), f"text string, spans {_SPANS_SCHEMA}"
    )
    # A shuffle join keeps flagging and redaction in separate stages, so each task needs only one Python worker.
    joined = join_results(
        flagged.where(F.col(flag_col)), key, disclosing_terms.hint("merge")
    )
    with_result = joined.withColumn(result_col, redact_udf(text, terms_col))
    spans = column(result_col)["spans"]
    # Bloom filter false positives have nothing to redact, so keep their original text.
    new_text = F.when(F.size(spans) > 0, column(result_col)["text"]).otherwise(
        column(text_col)
    )
    redacted_docs = with_result.withColumns({text_col: new_text, spans_col: spans})
    return clean_docs.union(redacted_docs.drop(terms_col, result_col)).drop(flag_col)
