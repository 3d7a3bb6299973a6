"""Tests for trie- and join-based URL filtering against a full scan of the rules. URLs are synthetic."""

from __future__ import annotations

import re
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_table,
    create_df,
    get_physical_plan,
    to_sorted_tuples,
)
from tests.llm.samples import run_reference_sql
from thermotide.llm import queries, url_filter
from thermotide.llm.url_filter import with_verdicts

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"

# Each case is (URL, expected host, expected path, expected matching rule).
CASES = [
    ("https://A.Example.NET/en/x?y#z", "a.example.net", "/en/x", "example.net/en/"),
    ("http://example.net/en", "example.net", "/en", "net/"),
    ("http://example.net/EN/", "example.net", "/EN/", "net/"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/"),
    ("http://example.net?/en/", "example.net", "", None),
    ("http://example.net:80/", "example.net:80", "/", None),
    ("x://net/", "net", "/", "net/"),
    (
        "http://É.org/fr/\n" + "a/" * 50_000,
        "É.org",
        "/fr/\n" + "a/" * 50_000,
        "org/fr/",
    ),
    ("/go?to=http://example.com/de/://", "example.com", "/de/://", "example.com/de/"),
    ("example.net/en/", "", "", None),
    ("", "", "", None),
    (None, "", "", None),
]


@pytest.fixture(params=["trie", "join"])
def method(request, monkeypatch):
    if request.param == "join":
        monkeypatch.setattr(url_filter, "TRIE_BYTES", 1)


def test_known_urls_get_expected_verdicts(spark, method):
    verdicts = {host + path: verdict for host, path, verdict in queries.URL_RULES}
    pages = create_df(spark, [(None, case[0]) for case in CASES * 2], PAGES_SCHEMA)
    pages = pages.withColumns(
        {name: F.lit("mine") for name in ("host", "rule", "match")}
    )
    result = with_verdicts(pages, create_df(spark, queries.URL_RULES, RULES_SCHEMA))
    assert result.columns == [
        "page_id",
        "url",
        "match",
        "host",
        "path",
        "rule",
        "verdict",
    ]
    expected = [(*case, verdicts.get(case[3], "allow")) for case in CASES * 2]
    assert to_sorted_tuples(result.drop("page_id", "match")) == to_sorted_tuples(
        expected
    )


def test_longest_matching_rule_takes_precedence(spark, method):
    rng = Random(1)

    def generate_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, re.sub(
            "^[^/]*", "", "".join(rng.choices("/xy", k=rng.randint(0, 7)))
        )

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(120)
    ]
    url_parts = [generate_host_and_path() for _ in range(600)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            (len(domain + prefix), len(domain), domain + prefix, verdict)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        expected.append(
            (host, path, *max(matching_rules, default=(0, 0, None, "block"))[2:])
        )
    pages = create_df(
        spark, [(0, f"http://{host}{path}") for host, path in url_parts], PAGES_SCHEMA
    )
    rules_df = create_df(
        spark, [*rules, *rules[:9], (None, "/", "block")], RULES_SCHEMA
    )
    result = with_verdicts(pages, rules_df, default="block").drop("page_id", "url")
    assert to_sorted_tuples(result) == to_sorted_tuples(expected)


def test_sample_page_verdicts_match_reference_sql_without_shuffle(spark, medium_dir):
    result = queries.url_verdicts(spark, medium_dir)
    pages = queries.read_table(spark, medium_dir, "pages").toArrow()
    assert_same_table(result.toArrow(), run_reference_sql("url_verdicts", pages=pages))
    assert "Exchange" not in get_physical_plan(
        result
    ) and "html" not in get_physical_plan(result)


def test_empty_rules_allow_all_and_empty_input_returns_no_rows(spark):
    pages = create_df(spark, [(1, "http://a/")], PAGES_SCHEMA)
    rules = create_df(spark, [], RULES_SCHEMA)
    assert with_verdicts(pages, rules).first()[2:] == ("a", "/", None, "allow")
    assert with_verdicts(pages.limit(0), rules).count() == 0


@pytest.mark.parametrize("verdict", ["deny", None])
def test_rejects_unknown_verdict(spark, verdict):
    with pytest.raises(ValueError, match="verdict"):
        with_verdicts(
            create_df(spark, [], PAGES_SCHEMA),
            create_df(spark, [("a", "/", verdict)], RULES_SCHEMA),
        )
