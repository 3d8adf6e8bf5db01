import random
import re

import pytest

from tests.support import LARGE_DATA_CONF, collect_by_key, executed_plan, sql_settings
from wardrisk.llm import url_filter
from wardrisk.llm.url_filter import (
    CATCH_ALL_TOKEN,
    UrlRule,
    find_candidate_rules,
    index_rules,
    apply_url_rules,
    create_rules_df,
)
from wardrisk.sources.tables import create_small_table


@pytest.fixture(params=[10**6, -1], ids=["looked up", "joined"])
def either_way(request, monkeypatch):
    monkeypatch.setattr(url_filter, "INLINE_CHARS", request.param)


def run_url_filter(spark, urls, rules, *columns, **options) -> list:
    pages = create_small_table(spark, enumerate(urls), "page_id long, url string")
    results = collect_by_key(
        apply_url_rules(pages, create_rules_df(spark, rules), **options),
        "page_id",
        *columns,
    )
    return [results[page_id] for page_id in range(len(urls))]


def brute_force_rule_match(url: str, rules: list[UrlRule]) -> str | None:
    host, path_and_query = re.match(r"\w+://([^/?#]*)([^#]*)", url).groups()
    domains = [
        host.lower().split(".", depth)[-1] for depth in range(host.count(".") + 1)
    ]

    def matches(rule: UrlRule) -> bool:
        host_regex, path_regex = (
            re.escape(part).replace(r"\*", ".*")
            for part in re.match("([^/?]*)(.*)", rule.pattern).groups()
        )
        return any(
            re.fullmatch(host_regex.lower(), domain) for domain in domains
        ) and bool(re.match(path_regex, path_and_query))

    ranked = [
        (rule.priority, len(rule.pattern), rule.verdict, rule.pattern)
        for rule in rules
        if matches(rule)
    ]
    return max(ranked)[-1] if ranked else None


def test_indexed_matching_agrees_with_brute_force(spark, either_way):
    rng = random.Random(0)

    def join_random_parts(parts: list[str], separators: str, max_parts: int) -> str:
        return "".join(
            rng.choice(separators) + rng.choice(parts)
            for _ in range(rng.randint(1, max_parts))
        )

    parts = ["ad", "ads", "Ads", "bad", "a+b", "x1", "é"]
    urls = [
        f"http://{join_random_parts(parts, '..-', 3)[1:]}{join_random_parts(parts, '///?#', 4)}"
        for _ in range(600)
    ]
    patterns = [
        join_random_parts([*parts, "*", "a*"], ".", 2)[1:]
        + join_random_parts([*parts, "*", "*d"], "///?", 3)
        for _ in range(150)
    ]
    patterns += ["x1.ad", "*1-*"]
    rules = [
        UrlRule(rng.choice(["allow", "block"]), pattern, rng.randint(0, 1))
        for pattern in patterns
    ]
    expected = [brute_force_rule_match(url, rules) for url in urls]
    assert 100 < expected.count(None) < 500
    with sql_settings(spark, LARGE_DATA_CONF):
        assert run_url_filter(spark, urls, rules, "rule") == expected


def test_url_parsing_and_rule_precedence(spark, either_way):
    rules = [
        UrlRule("allow", "org/"),
        UrlRule("block", "example.org/en/1"),
        UrlRule("allow", "com/a"),
    ]
    rules += [UrlRule("block", "com/a")] * 2 + [
        UrlRule("block", None),
        UrlRule("block", ""),
    ]
    cases = {
        "HTTPS://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://myexample.org/en/1": ("myexample.org", "/en/1", "org/", "allow"),
        "http://example.org/EN/1": ("example.org", "/EN/1", "org/", "allow"),
        "http://org/": ("org", "/", "org/", "allow"),
        "http://É.com/a": ("É.com", "/a", "com/a", "block"),
        "http://example.org": ("example.org", "", None, "block"),
        "http://example.org:80/": ("example.org:80", "/", None, "block"),
        "http://a.net?to=http://example.org/": ("a.net", "", None, "block"),
        "http://a.net/x.org/": ("a.net", "/x.org/", None, "block"),
        "http://a\nb.org/"
        + "x/" * 100_000: ("a\nb.org", "/" + "x/" * 100_000, "org/", "allow"),
        "example.org/en/1": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    assert run_url_filter(
        spark, list(cases), rules, "host", "path", "rule", "verdict", default="block"
    ) == list(cases.values())


def test_rule_is_indexed_by_rarest_token_or_prefix(spark):
    addresses = [
        "example.org/en/10",
        "example.org/en/11",
        "example.org/12",
        "a.org/rat",
        "b.org/",
        *["c.net/ram"] * 5,
    ]
    expected = {
        "example.org/en/1": "en",
        "example.org/": "example",
        "example.org/rare": "rare*",
        "example.org/0123456789ABCDEFGH": "0123456789abcdef*",
        "*.org/ra*/": "org",
        "*casino*": CATCH_ALL_TOKEN,
    }
    rules = create_rules_df(spark, [UrlRule("block", pattern) for pattern in expected])
    index = index_rules(
        rules, create_small_table(spark, zip(addresses), "address string")
    )
    assert (
        collect_by_key(index.select("rule.pattern", "token"), "pattern", "token")
        == expected
    )


def test_hot_host_does_not_cross_join_rules_and_pages(spark):
    patterns = [f"hot.org/page{number}" for number in range(1000, 4000)]
    rules = [UrlRule("block", pattern) for pattern in patterns[::2]]
    addresses = create_small_table(spark, zip(patterns), "address string")
    assert find_candidate_rules(
        addresses, index_rules(create_rules_df(spark, rules), addresses)
    ).count() == len(rules)
    assert (
        run_url_filter(
            spark, [f"http://{pattern}x" for pattern in patterns], rules, "verdict"
        )
        == ["block", "allow"] * 1500
    )


def test_small_index_avoids_shuffle(spark):
    pages = spark.range(100).selectExpr(
        "concat('http://a.org/', id) AS url", "'<p>' AS html"
    )
    blocked = apply_url_rules(
        pages, create_rules_df(spark, [UrlRule("block", "a.org/1")])
    ).where("verdict = 'block'")
    assert blocked.count() == 11 and "Exchange" not in executed_plan(blocked)


def test_null_or_malformed_url_matches_no_rule(spark, either_way):
    assert run_url_filter(
        spark, [None, "plain", "a://b"], [UrlRule("block", "*")], "rule"
    ) == [None, None, "*"]


def test_handles_duplicate_rows_column_collisions_and_empty_tables(spark, either_way):
    rules = create_rules_df(spark, [UrlRule("block", "org/", None)])
    pages = create_small_table(
        spark,
        [("a://org/", 1, 2, 3)] * 2,
        "url string, address int, verdict int, _key int",
    )
    assert (
        apply_url_rules(pages, rules).select("address", "verdict", "_key").collect()
        == [(1, "block", 3)] * 2
    )
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert run_url_filter(spark, ["a://org/"], [], "verdict") == ["allow"]


def test_rejects_unknown_verdict(spark):
    with pytest.raises(ValueError, match="allow or block"):
        run_url_filter(spark, ["a://org/"], [UrlRule("deny", "org/")], "verdict")
