"""Tests for the range join of URLs and rules against a brute-force reference. All URLs are synthetic."""

import random
import re

from pyspark.sql import functions as F

from coursemart.llm.jobs import URL_RULES
from coursemart.llm.url_filter import RULES_SCHEMA, apply_url_rules
from coursemart.session import create_small_df
from tests.llm.corpus import sort_rows
from tests.support import collect_sorted_tuples


def run_url_filter(spark, rows, rules, **options):
    pages_df = create_small_df(spark, rows, "page_id long, url string").repartition(3)
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "path", "key", "rule", "verdict", "tie")}
    )
    return collect_sorted_tuples(
        apply_url_rules(
            pages_df, create_small_df(spark, rules, RULES_SCHEMA), **options
        )
    )


def test_parses_hosts_and_paths_and_matches_rules_at_boundaries(spark):
    cases = [
        (
            "HTTPS://Blog.Example.ORG/es/x?q=/en/#f",
            "blog.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/1",
            "example.org",
            "/en/1",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?x=/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("http://É.com/de/\n://b.org/", "É.com", "/de/\n://b.org/", "com/de/", "block"),
        ("http://a.comm/de/", "a.comm", "/de/", None, "allow"),
        (
            f"x://{'a.' * 30_000}com/de/",
            f"{'a.' * 30_000}com",
            "/de/",
            "com/de/",
            "block",
        ),
        *((url, "", "", None, "allow") for url in ("example.org/es/", "", "://", None)),
    ]
    actual = run_url_filter(
        spark, [(page_id, case[0]) for page_id, case in enumerate(cases)], URL_RULES
    )
    assert actual == [(page_id, *case[1:]) for page_id, case in enumerate(cases)]


def test_nested_rules_match_brute_force_reference(spark, in_many_parts):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab", "a-"], k=rng.randint(1, 3)))
        return host, "".join(rng.choices(["/", "/é", "/a"], k=rng.randint(0, 3)))

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(120)
    ]
    rows = [
        (n, "s://" + "".join(generate_host_and_path() if n % 3 else ("b.a", "/a/a")))
        for n in range(600)
    ]
    rows += [rows[1], rows[1], (None, "s://a/"), (None, "s://a/"), (1, "s://b/é")]

    def compute_expected_row(page_id, url):
        host, path = re.match("s://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), action, domain + prefix)
            for action, domain, prefix in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule_name = max(matching_rules, default=("review", None))
        return page_id, host, path, rule_name, verdict

    invalid_rules = [(None, "a", "/"), ("block", None, "/"), ("block", "a/", "")]
    assert run_url_filter(
        spark, rows, rules + invalid_rules, default="review"
    ) == sort_rows(compute_expected_row(*row) for row in rows)


def test_handles_empty_pages_or_empty_rules(spark):
    assert run_url_filter(spark, [], URL_RULES) == []
    assert run_url_filter(spark, [(1, "s://a/b")], []) == [
        (1, "a", "/b", None, "allow")
    ]
