"""Tests for the URL trie against brute-force rule matching. All URLs are synthetic."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from ledgermart.llm.queries import URL_RULES
from ledgermart.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from ledgermart.session import BROADCAST_BYTES
from ledgermart.sources.tables import create_small_table
from tests.llm import corpora
from tests.llm.corpora import to_multiset
from tests.support import new_session


def pages(spark, urls):
    return create_small_table(spark, [(url,) for url in urls], "url string")


def test_trie_matches_brute_force_reference(spark):
    rng = random.Random(3)
    hosts = [
        ".".join(p)
        for n in (1, 2, 3)
        for p in itertools.product(["a", "ba", "c"], repeat=n)
    ]
    paths = [
        "",
        *(
            "/" + "".join(p)
            for n in range(4)
            for p in itertools.product("x/y", repeat=n)
        ),
    ]
    rules = [
        Rule(*map(rng.choice, ([ALLOW, BLOCK], hosts[:20], paths))) for _ in range(120)
    ]

    def precedence(rule):
        return len(rule.host + rule.path), len(rule.host), rule.verdict == BLOCK

    def match_rule(host, path):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
        best_match = max(
            (r for r in host_rules if path.startswith(r.path)),
            key=precedence,
            default=None,
        )
        return (
            (best_match.host + best_match.path, best_match.verdict)
            if best_match
            else (None, BLOCK)
        )

    expected = [
        (f"x://{h}{p}", h, p, *match_rule(h, p))
        for h, p in itertools.product(hosts, paths)
    ]
    result_df = apply_url_rules(
        pages(spark, [row[0] for row in expected]), rules, default=BLOCK
    )
    assert to_multiset(result_df) == to_multiset(expected)
    assert "Exchange" not in corpora.get_physical_plan(result_df)


def test_edge_case_urls_return_expected_host_path_and_verdict(spark):
    long_path = "/en" * 100_000
    expected = [
        (None, "", "", None, ALLOW),
        (None, "", "", None, ALLOW),
        ("example.net/", "", "", None, ALLOW),
        ("http://example.net", "example.net", "", None, ALLOW),
        (
            "http://A.Example.NET/en/X?q=/de/#f",
            "a.example.net",
            "/en/X",
            "example.net/en/",
            ALLOW,
        ),
        ("http://example.net/en", "example.net", "/en", "net/", BLOCK),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        ("http://myexample.net/en/", "myexample.net", "/en/", "net/", BLOCK),
        ("http://É.org#/fr/", "É.org", "", None, ALLOW),
        ("a://net/\n://org/fr/", "net", "/\n://org/fr/", "net/", BLOCK),
        ("http://x.net:80/", "x.net:80", "/", None, ALLOW),
        (f"://net{long_path}", "net", long_path, "net/", BLOCK),
    ]
    result_df = apply_url_rules(
        pages(spark, [row[0] for row in expected]), URL_RULES, bare_host=False
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_userinfo_port_or_trailing_dot_does_not_bypass_block_rule(spark):
    urls = [
        "http://x.net:80/",
        "http://me@x.net/",
        "http://x.net./",
        "http://a:b@X.net.:/",
    ]
    result_df = apply_url_rules(pages(spark, urls), URL_RULES)
    assert to_multiset(result_df.select("host", "verdict")) == {("x.net", BLOCK): 4}


def test_preserves_other_columns_and_handles_empty_input(spark):
    urls_df = corpora.with_conflicting_columns(
        pages(spark, ["http://net/"])
    ).withColumn("host", F.lit(1))
    result_df = apply_url_rules(urls_df, URL_RULES)
    assert result_df.select("host", "verdict").collect() == [("net", BLOCK)]
    corpora.assert_conflicting_columns_preserved(result_df)
    assert apply_url_rules(pages(spark, []), URL_RULES).collect() == []


@pytest.mark.parametrize(
    "rule", [Rule("maybe", "net"), Rule(BLOCK, ""), Rule(BLOCK, "net", "en")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(ValueError):
        apply_url_rules(pages(spark, []), [rule])


def test_rejects_rules_exceeding_broadcast_limit(spark):
    with pytest.raises(ValueError, match=BROADCAST_BYTES):
        apply_url_rules(
            pages(new_session(spark, {BROADCAST_BYTES: "10"}), []), URL_RULES
        )
