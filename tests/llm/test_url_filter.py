"""Test URL parsing and rules on handwritten cases, and the classifier on unseen URLs. All URLs are synthetic."""

import pytest
from pyspark.sql import functions as F

from burnish.llm import queries
from burnish.llm.url_examples import generate_seed_urls
from burnish.llm.url_filter import ALLOW, BLOCK, UrlRule, fit_url_model, classify_urls
from tests.helpers import assert_rows, get_physical_plan, values
from tests.llm.corpus import collect_by_id, load_sample_texts


@pytest.fixture(scope="module")
def model(spark):
    return fit_url_model(generate_seed_urls(spark))


def test_applies_longest_matching_rule_and_falls_back_to_model(table, model):
    long_path = "/" + "a" * 200_000 + "/casino-poker-jackpot"
    cases = [
        (
            "http://A.Example.NET/en/X?q#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        (
            "http://casino.example.net/en/",
            "casino.example.net",
            "/en/",
            "example.net/en/",
            ALLOW,
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("x://net/\n?y://z", "net", "/\n", "net/", BLOCK),
        ("http://library.example.net?/en/", "library.example.net", "", None, ALLOW),
        (
            "http://École.example.com:80/de/",
            "École.example.com:80",
            "/de/",
            None,
            ALLOW,
        ),
        ("http://royal-casino.example/", "royal-casino.example", "/", None, BLOCK),
        (f"http://a.example{long_path}", "a.example", long_path, None, BLOCK),
        ("example.net/en/", "", "", None, ALLOW),
        ("", "", "", None, ALLOW),
        *[(None, "", "", None, ALLOW)] * 2,
    ]
    pages = table("url string, host int", *[(url, 1) for url, *_ in cases])
    classified = classify_urls(pages, model, queries.URL_RULES)
    assert_rows(classified.select("url", "host", "path", "rule", "verdict"), cases)
    assert "Exchange" not in get_physical_plan(classified)
    assert classify_urls(pages.limit(0), model).collect() == []


def test_block_rule_takes_precedence_on_tie(table, model):
    rules = [UrlRule(ALLOW, "a.example"), UrlRule(BLOCK, "example", "/x/")]
    assert values(
        classify_urls(table("url string", "http://a.example/x/"), model, rules), "rule"
    ) == ["example/x/"]


def test_model_is_accurate_on_held_out_urls(spark):
    urls = generate_seed_urls(spark)
    is_held_out = F.crc32("url") % 4 == 0
    classified = classify_urls(
        urls.where(is_held_out), fit_url_model(urls.where(~is_held_out))
    ).collect()
    assert sum(
        row.blocked == (row.verdict == BLOCK) for row in classified
    ) > 0.95 * len(classified)


def test_allows_all_urls_without_labelled_examples(table):
    untrained_model = fit_url_model(
        table("url string, blocked boolean", ("http://casino.example", None))
    )
    assert values(
        classify_urls(table("url string", "http://casino.example"), untrained_model),
        "verdict",
    ) == [ALLOW]


def test_query_classifies_every_sample_page(spark, sample_dir):
    verdicts = collect_by_id(queries.url_verdicts(spark, sample_dir))
    urls = load_sample_texts(sample_dir, "pages")
    assert verdicts.keys() == urls.keys()
    for page_id, row in verdicts.items():
        assert (
            urls[page_id].partition("://")[2].split("?")[0].split("#")[0]
            == row.host + row.path
        )
        # In the sample data, the sites to block are exactly those with a hyphen in the hostname.
        assert row.rule or (row.verdict == BLOCK) == ("-" in row.host)
