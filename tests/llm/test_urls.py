"""Tests for URL rules and the term blocklist. All URLs are synthetic."""

import random
import re

from tests.llm.support import with_conflicting_columns
from tests.support import assert_matches_sql, bag, create_df
from varve.llm.queries import SITE_RULES, url_verdicts
from varve.llm.urls import UrlRule, TermBlocklist, classify_urls
from varve.plans import get_reference_sql


def pages(spark, urls):
    return create_df(spark, "url string", *[(url,) for url in urls])


def test_longest_matching_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.COM/en/casino?x#y",
            "www.example.com",
            "/en/casino",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://a.www.example.com/en/",
            "a.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "https://awww.example.com/en/",
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("https://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
        ("https://example.com?to=/en/", "example.com", "", None, "allow"),
        ("https://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
        ("x://net/es/1#://com/", "net", "/es/1", "net/es/", "block"),
        ("://İÄ.planet/fr/\n", "İÄ.planet", "/fr/\n", None, "allow"),
        ("example.net/fr/", "", "", None, "allow"),
        ("casino.example.com/", "", "", None, "block"),
        ("", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
    ]
    classified_df = classify_urls(
        with_conflicting_columns(
            pages(spark, [row[0] for row in expected]), "host", "rule", "terms"
        ),
        SITE_RULES,
    )
    assert bag(classified_df, "url", "host", "path", "rule", "verdict") == bag(expected)


def test_blocks_urls_with_one_strict_or_multiple_soft_terms(spark):
    blocked = [
        "casino24.test/",
        "a.test/%70orn",
        "free-bets.test/",
        "a.test/" + "x/" * 200_000 + "VIAGRA",
    ]
    allowed = [
        "essex.test/socialist",
        "poker.test/poker/poker",
        "a.test/free/track",
        "casinoroyale.test/",
    ]
    classified_df = classify_urls(
        pages(spark, [f"http://{url}" for url in blocked + allowed])
    )
    assert {
        row.url[7:] for row in classified_df.collect() if row.verdict == "block"
    } == set(blocked)


def test_term_hits_match_regex_reference(spark):
    blocklist = TermBlocklist(["aa", "a-a"], {"a": 0.5, "ab": 1.0, "b": 0.25})
    rng = random.Random(0)
    urls = ["".join(rng.choices("aab-/1", k=12)) for _ in range(500)]

    def compute_expected_hits(url):
        match_counts = {
            term: len(re.findall(f"(?<![ab])(?={term}(?![ab]))", url))
            for term in ["aa", "a-a", "a", "ab", "b"]
        }
        weights = [
            weight for term, weight in blocklist.soft.items() if match_counts[term]
        ]
        return url, match_counts["aa"] + match_counts["a-a"], len(weights), sum(weights)

    classified_df = classify_urls(pages(spark, urls), vocabulary=blocklist)
    assert bag(classified_df, "url", "strict_hits", "soft_terms", "soft_weight") == bag(
        map(compute_expected_hits, urls)
    )


def test_tied_rules_empty_blocklist_and_empty_input(spark):
    rules = [UrlRule("allow", "test", "/"), UrlRule("block", "test", "/")]
    assert (
        classify_urls(pages(spark, ["http://a.test/"]), rules, TermBlocklist([], {}))
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(pages(spark, []), rules).isEmpty()


def test_verdicts_match_reference_sql_on_sample_data(spark, data_root):
    verdicts_df = url_verdicts(spark, str(data_root / "sf0.01"))
    assert_matches_sql(
        verdicts_df.dtypes,
        verdicts_df.collect(),
        get_reference_sql(url_verdicts),
        data_root / "sf0.01",
    )
