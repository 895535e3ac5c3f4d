"""Test URL filtering against brute-force rule matching."""

import random

import pytest

from karmalens.llm import url_filter
from karmalens.llm.queries import URL_RULES
from karmalens.llm.url_filter import Rule, apply_url_rules
from karmalens.session import create_local_df
from tests.support import assert_rows, get_physical_plan


def run_url_filter(spark, urls, rules, **options):
    pages = create_local_df(spark, enumerate(urls), "page_id bigint, url string")
    return apply_url_rules(pages, rules, **options)


def test_example_urls_get_expected_verdicts(spark):
    cases = {
        "https://A.Example.ORG/en/19?x=/": (
            "a.example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/en/29#top": ("example.org", "/en/29", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/es": ("example.org", "/es", "org/", "allow"),
        "http://example.org?/es/": ("example.org", "", None, "allow"),
        "http://É.com/de/x://y": ("É.com", "/de/x://y", "com/de/", "block"),
        "http://x.com/DE/": ("x.com", "/DE/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = run_url_filter(spark, cases, URL_RULES)
    assert_rows(
        verdicts, [(page_id, *row) for page_id, row in enumerate(cases.values())]
    )
    assert "Exchange" not in get_physical_plan(verdicts)
    assert run_url_filter(spark, [], URL_RULES).count() == 0


@pytest.mark.parametrize("trie_nodes", [url_filter.MAX_TRIE_NODES, 120])
def test_trie_lookup_matches_brute_force(spark, trie_nodes):
    rng = random.Random(3)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        Rule(rng.choice(["allow", "block"]), *generate_host_and_path())
        for _ in range(80)
    ]
    url_parts = [generate_host_and_path() for _ in range(1000)]
    expected = []
    for page_id, (host, path) in enumerate(url_parts):
        matching_rules = [
            (
                len(rule.host + rule.path),
                rule.verdict,
                len(rule.host),
                rule.host + rule.path,
            )
            for rule in rules
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        ]
        _, verdict, _, rule = max(matching_rules, default=(0, "block", 0, None))
        expected.append((page_id, host, path, rule, verdict))
    urls = [f"http://{host}{path}" for host, path in url_parts]
    assert_rows(
        run_url_filter(spark, urls, rules, default="block", trie_nodes=trie_nodes),
        expected,
    )


def test_large_rule_list_is_broadcast_in_bounded_batches(spark, monkeypatch):
    original_build_trie = url_filter._build_trie
    batch_sizes = []

    def build_trie_spy(rules):
        batch_sizes.append(len(rules))
        return original_build_trie(rules)

    monkeypatch.setattr(url_filter, "_build_trie", build_trie_spy)
    rules = [Rule("block", f"site{n}.com") for n in range(900)] + [
        Rule("block", "site0.com")
    ] * 900
    verdicts = run_url_filter(spark, ["http://site899.com"], rules, trie_nodes=1500)
    assert_rows(verdicts.select("verdict"), [("block",)])
    assert sum(batch_sizes) == 900
    assert max(batch_sizes) < 350


def test_rules_table_may_be_empty_or_contain_nulls(spark):
    ddl = "verdict string, host string, path string"
    rules = create_local_df(spark, [("block", "A.org", None), ("block", None, "")], ddl)
    urls = ["http://a.org", None]
    assert_rows(
        run_url_filter(spark, urls, rules).select("page_id", "rule"),
        [(0, "a.org"), (1, None)],
    )
    assert_rows(
        run_url_filter(spark, urls, rules.limit(0)).select("verdict"), [("allow",)] * 2
    )
    with pytest.raises(ValueError, match="verdict"):
        run_url_filter(spark, urls, [Rule("deny", "a.org")])
