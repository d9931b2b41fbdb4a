import random

import pytest

from flightops.llm.url_filter import apply_url_rules
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    table,
    add_conflicting_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def collect_verdicts(spark, urls, rules, **options):
    pages_df = add_conflicting_columns(
        table(spark, "url string, rule int", [(url, 1) for url in urls])
    )
    return apply_url_rules(
        pages_df, table(spark, RULES_SCHEMA, rules), **options
    ).collect()


def reference_longest_match(host, path, rules):
    matching_rules = [
        rule
        for rule in rules
        if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
    ]
    longest_rule = max(
        matching_rules,
        key=lambda rule: (len(rule[0] + rule[1]), len(rule[0]), rule[2]),
        default=None,
    )
    return (
        (longest_rule[0] + longest_rule[1], longest_rule[2])
        if longest_rule
        else (None, "allow")
    )


def test_nested_rules_match_brute_force(spark):
    rng = random.Random(1)

    def make_url_parts(max_segments):
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/", "/a", "/a!", "/b", "/é"], k=rng.randint(0, max_segments))
        )

    rules = [(*make_url_parts(3), rng.choice(["allow", "block"])) for _ in range(150)]
    url_parts = [make_url_parts(4) for _ in range(2_000)] + [("a.b", "/a")] * 1_000
    rows = collect_verdicts(
        spark, [f"https://{host}{path}?q=/a" for host, path in url_parts], rules
    )
    expected = [
        (*parts, *reference_longest_match(*parts, rules)) for parts in url_parts
    ]
    assert_same_rows(
        [(row.host, row.path, row.rule, row.verdict) for row in rows], expected
    )
    assert len({row.rule for row in rows}) > 40


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Shop.Test", "/", "allow"),
        ("shop.test", "/cart", "allow"),
        ("shop.test", "/cart", "block"),
    ]
    rules += [
        ("free.test", None, "allow"),
        (None, "", "allow"),
        ("", "", "allow"),
        ("test", "/", None),
    ]
    cases = {
        "HTTP://WWW.SHOP.TEST/Cart": ("www.shop.test", "/Cart", "shop.test/", "allow"),
        "http://shop.test/cart/1#x?y": (
            "shop.test",
            "/cart/1",
            "shop.test/cart",
            "block",
        ),
        "http://shop.test?next=http://a/": ("shop.test", "", None, "block"),
        "http://myshop.test/": ("myshop.test", "/", None, "block"),
        "http://shop.test:80/": ("shop.test:80", "/", None, "block"),
        "a\n://É.free.test": ("É.free.test", "", "free.test", "allow"),
        f"http://{'a.' * 20_000}free.test/": (
            "a." * 20_000 + "free.test",
            "/",
            "free.test",
            "allow",
        ),
        "shop.test/cart": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    rows = collect_verdicts(spark, [*cases, None], rules, default="block")
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert len(rows) == len(cases) + 1
    assert_conflicting_columns_preserved(rows)


def test_handles_empty_input(spark):
    assert collect_verdicts(spark, [], [("test", "/", "block")]) == []
    assert [
        (row.rule, row.verdict)
        for row in collect_verdicts(spark, ["http://a.test/"], [])
    ] == [(None, "allow")]


def test_rejects_invalid_default_verdict(spark):
    with pytest.raises(ValueError, match="default"):
        collect_verdicts(spark, [], [], default="maybe")
