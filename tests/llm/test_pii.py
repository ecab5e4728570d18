"""Tests for PII detection against reference regexes, and for quasi-identifiers in corpora with known co-occurrences.

All addresses, numbers and names are synthetic.
"""

import hashlib
import math
import random
import re

from pyspark.sql import functions as F

from burnish.llm import pii, queries
from burnish.llm.pii import RedactionPolicy, sanitize
from tests.helpers import assert_rows
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    load_sample_texts,
)

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def is_valid(kind, matched_text):
    digits = re.sub("[^0-9]", "", matched_text)
    if kind == "card":
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(reversed(digits))
        )
        return 13 <= len(digits) <= 19 and sum(map(int, luhn_digits)) % 10 == 0
    if kind == "ip":
        return max(map(int, matched_text.split("."))) <= 255
    return kind == "email" or 9 <= len(digits) <= 15


def identifiers(text):
    matches = [
        (kind, match)
        for kind, pattern in PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


def test_mentions_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        "a",
        "_",
        "@",
        "x.y",
        ".",
        "1.",
        "0255",
        "256",
        "4111 1111",
        "-",
        " ",
        "+1",
        "(",
        "😀",
        "00000",
        "٣",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=14))
        assert [span[:3] for span in RedactionPolicy().mentions(text)] == identifiers(
            text
        ), text
        seen_kinds |= {kind for kind, *_ in identifiers(text)}
    assert seen_kinds == set(PATTERNS)


def test_long_character_runs_are_scanned_in_linear_time():
    text = (
        "a" * 500_000 + " " + "1" * 500_000 + " 1.1.1." + "0" * 9000 + " me@example.com"
    )
    assert [span.kind for span in RedactionPolicy().mentions(text)] == ["email", "ip"]


def test_quasi_identifiers_are_generalized_or_redacted(table):
    texts = [
        "Quillon of Lyon 69007 bakes bread, mail q@example.com",
        "ask Q@EXAMPLE.COM as quillon sells bread in lyon 69007 "
        + generate_text(1, 30, 20)
        + " says Quillon",
        "solitary word near 10.0.0.1",
        "copied note near 10.0.0.2",
        "copied note near 10.0.0.2",
        "Vera Tane the harpist",
        "a harpist called vera tane",
        *(
            f"bread from paris 6900{n % 5} {generate_text(n, 20, 20)}"
            for n in range(60)
        ),
    ]
    policy = RedactionPolicy(
        protected=["Vera Tane"],
        broader={"lyon": "rhone", "rhone": "france", "paris": "france"},
    )
    rows_by_id = collect_by_id(sanitize(table(DOCS_SCHEMA, *enumerate(texts)), policy))
    assert [rows_by_id[n].text for n in range(len(texts))] == [
        "[REDACTED] of france 6900* bakes bread, mail [EMAIL]",
        "ask [EMAIL] as [REDACTED] sells bread in france 6900* "
        + generate_text(1, 30, 20)
        + " says [REDACTED]",
        "solitary word near [IP]",
        "copied note near [IP]",
        "copied note near [IP]",
        "[NAME] the [REDACTED]",
        "a [REDACTED] called [NAME]",
        *texts[7:],
    ]
    assert [span[:3] for span in rows_by_id[0].pii_spans[:2]] == [
        ("email", 40, 53),
        ("term", 0, 7),
    ]


def test_cooccurrence_is_counted_across_entire_document(table):
    bodies = [generate_text(n, 200, 20) for n in range(3)]
    texts = [
        *(f"Quillon {body} q@example.com" for body in bodies),
        *(generate_text(n, 40, 20) for n in range(60)),
    ]
    rows_by_id = collect_by_id(sanitize(table(DOCS_SCHEMA, *enumerate(texts))))
    assert [rows_by_id[n].text for n in range(3)] == [
        f"[REDACTED] {body} [EMAIL]" for body in bodies
    ]


def test_quasi_identifier_is_replaced_in_documents_without_its_entity(table):
    bodies = [generate_text(n, 40, 20) for n in range(69)]
    texts = [
        *(f"Quillon Lyon {body} q@example.com" for body in bodies[:9]),
        *bodies[9:],
        "QUILLON left Lyon",
        None,
    ]
    docs = table(DOCS_SCHEMA, *enumerate([*texts, *["paris"] * 20]))
    rows_by_id = collect_by_id(
        sanitize(docs, RedactionPolicy(broader={"lyon": "france", "paris": "france"}))
    )
    assert rows_by_id[69].text == "[REDACTED] left france"
    assert [span[:3] for span in rows_by_id[69].pii_spans] == [
        ("term", 0, 7),
        ("term", 13, 17),
    ]
    assert [rows_by_id[n].text for n in range(9)] == [
        f"[REDACTED] france {body} [EMAIL]" for body in bodies[:9]
    ]
    assert [rows_by_id[n].text for n in range(9, 69)] == bodies[9:] and rows_by_id[
        70
    ].text is None


def test_bloom_filter_false_positives_are_unchanged(spark, table, monkeypatch):
    monkeypatch.setattr(
        pii,
        "bloom_filter",
        lambda *_: (F.broadcast(spark.range(1).toDF("cell")), F.lit(True)),
    )
    cases = {
        text: text
        for text in [*EDGE_CASE_TEXTS, *(generate_text(n, 40, 20) for n in range(30))]
    }
    cases |= {
        f"Quillon {word} q@example.com": f"[REDACTED] {word} [EMAIL]"
        for word in ("bakes", "sells")
    }
    docs = table(DOCS_SCHEMA, *[(None, text) for text in cases] * 2)
    assert_rows(
        sanitize(docs).drop("pii_spans"), [(None, text) for text in cases.values()] * 2
    )


def test_replaced_terms_match_brute_force_pair_scoring(table):
    rng, texts = random.Random(1), []
    for n in range(300):
        owners = [owner for owner in range(30) if rng.random() < 0.35 / (1 + owner)]
        correlated_terms = [
            generate_text(f"{owner} {i}", 1, 10**6)
            for owner in owners
            for i in range(4)
            if rng.random() < 1 - i / 5
        ]
        addresses = [
            f"10.0.{network}.{owner}"
            for owner in owners
            for network in range(1 + owner % 2)
        ]
        texts += [
            " ".join(
                [*correlated_terms, generate_text(n, 25, 400), ", ".join(addresses)]
            )
        ] * rng.choice([1, 1, 1, 4])

    doc_ids_by_term, doc_ids_by_entity = {}, {}
    for n, text in enumerate(texts):
        for term in re.findall("[a-z]+", text):
            doc_ids_by_term.setdefault(term, set()).add(n)
        for _, start, end in identifiers(text):
            doc_ids_by_entity.setdefault(text[start:end], set()).add(n)

    def is_quasi_identifier(term_doc_ids, entity_doc_ids):
        shared_doc_ids = term_doc_ids & entity_doc_ids
        information_content = math.log(len(texts) / len(entity_doc_ids))
        return (
            len({texts[n] for n in shared_doc_ids}) >= 2
            and 1
            + math.log(len(shared_doc_ids) / len(term_doc_ids)) / information_content
            > 0.9
        )

    expected = {
        term
        for term, term_doc_ids in doc_ids_by_term.items()
        if any(
            is_quasi_identifier(term_doc_ids, entity_doc_ids)
            for entity_doc_ids in doc_ids_by_entity.values()
        )
    }
    rows = sanitize(table(DOCS_SCHEMA, *enumerate(texts))).collect()
    actual = {
        texts[row.doc_id][span.start : span.end]
        for row in rows
        for span in row.pii_spans
        if span.kind == "term"
    }
    assert expected and actual == expected


def test_single_document_entity_is_scored_only_when_min_texts_is_one(table):
    body = generate_text(0, 50, 20)
    docs = table(
        DOCS_SCHEMA,
        (0, f"Quillon {body} q@example.com"),
        *[(n, generate_text(n, 40, 20)) for n in range(1, 30)],
    )
    assert collect_by_id(sanitize(docs))[0].text == f"Quillon {body} [EMAIL]"
    assert (
        collect_by_id(sanitize(docs, RedactionPolicy(min_texts=1)))[0].text
        == f"[REDACTED] {body} [EMAIL]"
    )


def test_long_email_list_is_scored_without_truncation(table):
    email_list = " ".join(f"owner{n} box{n}@example.com" for n in range(20_000))
    texts = [
        f"old {email_list}",
        f"new {email_list}",
        *(generate_text(n, 20) for n in range(20)),
    ]
    assert (
        collect_by_id(sanitize(table(DOCS_SCHEMA, *enumerate(texts))))[0].text
        == "old" + " [REDACTED] [EMAIL]" * 20_000
    )


def test_preserves_edge_case_rows_and_fully_masks_overlapping_identifiers(table):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 +4222222222222 and 1.2.3.4@example.com": "😀 [PHONE] and [EMAIL]",
        generate_text(0, 100_000)
        + " 4111-1111-1111-1111": generate_text(0, 100_000)
        + " [CARD]",
    }
    docs = table(
        f"{DOCS_SCHEMA}, pii_spans int, key string",
        *[(None, text, 1, "mine") for text in cases] * 2,
    )
    assert_rows(
        sanitize(docs).drop("pii_spans"),
        [(None, text, "mine") for text in cases.values()] * 2,
    )


def test_empty_table_returns_no_rows(table):
    assert sanitize(table(DOCS_SCHEMA)).select("pii_spans").collect() == []


def test_query_detects_and_redacts_identifiers_in_sample(spark, sample_dir):
    rows_by_id = collect_by_id(queries.sanitized_documents(spark, sample_dir))
    texts = load_sample_texts(sample_dir)
    assert rows_by_id.keys() == texts.keys()
    for doc_id, text in texts.items():
        row, spans = rows_by_id[doc_id], identifiers(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(
            serialized_spans.encode()
        ).hexdigest() and row.spans.startswith(serialized_spans)
        assert not identifiers(row.text) if spans else row.text == text
