"""Tests for URL filtering. All hosts and URLs are synthetic."""

import random

import duckdb
import pytest
from pyspark.sql import functions as F

from scoremill.llm import queries
from scoremill.llm.bloom_cascade import MAX_BYTES, CascadeTooLargeError, build_cascade
from scoremill.llm.url_filter import classify_urls
from tests.comparison import assert_tables_equal
from tests.llm.corpora import rows_of
from tests.metering import get_executed_plan

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "host string, path string, verdict string"

EXPECTED_VERDICTS = {
    "https://example.org/es/1?a=/b#c": (
        "example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    "http://A.B.Example.ORG/en/19": (
        "a.b.example.org",
        "/en/19",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org/es": ("example.org", "/es", "org/", "allow"),
    "http://example.org": ("example.org", "", None, "allow"),
    "http://example.org?to=/es/": ("example.org", "", None, "allow"),
    "http://example.org:80/es/": ("example.org:80", "/es/", None, "allow"),
    "http://com/de/": ("com", "/de/", "com/de/", "block"),
    "http://É.com/fr/x://y.com/de/\n": (
        "É.com",
        "/fr/x://y.com/de/\n",
        "com/fr/",
        "allow",
    ),
    ":///de/": ("", "/de/", None, "allow"),
    "example.com/de/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    f"x://{'a.' * 9000}com/de/{'b' * 90_000}": (
        f"{'a.' * 9000}com",
        f"/de/{'b' * 90_000}",
        "com/de/",
        "block",
    ),
}


def collect_url_verdicts(spark, urls, rules, **options) -> list[tuple]:
    pages_df = rows_of(spark, list(enumerate(urls)), PAGES_SCHEMA)
    pages_df = pages_df.withColumns(
        {name: F.lit(1) for name in ("host", "rule", "verdict", "key")}
    )
    result_df = classify_urls(
        pages_df, rows_of(spark, list(rules), RULES_SCHEMA), **options
    )
    rows = sorted(
        result_df.select("page_id", "host", "path", "rule", "verdict").collect()
    )
    return [tuple(row)[1:] for row in rows]


def test_cascade_membership_is_exact_within_key_universe(spark):
    universe_df = spark.range(200_000).select(
        "id", F.col("id").cast("string").alias("key")
    )
    is_member = F.col("id") % 10 == 0
    cascade = build_cascade(universe_df.filter(is_member), universe_df, 200_000)
    assert len(cascade.levels) >= 3
    assert sum(8 * len(level.words) for level in cascade.levels) < 2 * 20_000
    assert universe_df.filter(cascade.contains(F.col("key")) != is_member).isEmpty()
    with pytest.raises(CascadeTooLargeError):
        build_cascade(universe_df, universe_df, 200_000, max_bytes=1000)


@pytest.mark.parametrize("max_filter_bytes", [MAX_BYTES, 0])
def test_parses_host_and_path_and_matches_longest_rule(spark, max_filter_bytes):
    actual = collect_url_verdicts(
        spark, EXPECTED_VERDICTS, queries.URL_RULES, max_filter_bytes=max_filter_bytes
    )
    assert actual == list(EXPECTED_VERDICTS.values())


def test_handles_edge_case_rules_ties_and_default_verdict(spark):
    rules = [
        ("A.test", None, "allow"),
        ("b.test", "/", "allow"),
        ("b.test", "/", "block"),
        ("c.test", "/", "allow"),
        ("test", "/xy", "block"),
        (None, "/", "allow"),
        ("d.test", "/", None),
    ]
    urls = [
        f"x://{host_path}"
        for host_path in ("a.test", "b.test/", "c.test/xy", "d.test/", "d.test/")
    ]
    assert [
        row[2:] for row in collect_url_verdicts(spark, urls, rules, default="block")
    ] == [
        ("a.test", "allow"),
        ("b.test/", "block"),
        ("c.test/", "allow"),
        (None, "block"),
        (None, "block"),
    ]
    assert collect_url_verdicts(spark, urls[:1], []) == [("a.test", "", None, "allow")]
    assert collect_url_verdicts(spark, [], rules) == []


def test_large_rule_set_matches_brute_force_search(spark):
    rng = random.Random(4)

    def generate_host_path(max_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices("abcdefgh", k=rng.randint(2, max_length)))
        return host, "/" + "".join(rng.choices("xyz", k=rng.randint(1, max_length)))

    rules = {generate_host_path(4): rng.choice(["allow", "block"]) for _ in range(2000)}
    host_paths = [generate_host_path(5) for _ in range(1500)]
    expected = []
    for host, path in host_paths:
        matches = [
            (h, p)
            for h, p in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        best_match = max(
            matches, key=lambda rule: (len("".join(rule)), len(rule[0])), default=None
        )
        expected.append(
            (
                host,
                path,
                best_match and "".join(best_match),
                rules.get(best_match, "allow"),
            )
        )
    urls = [f"https://{host}{path}" for host, path in host_paths]
    assert (
        collect_url_verdicts(
            spark, urls, [(*rule, verdict) for rule, verdict in rules.items()]
        )
        == expected
    )


def test_plan_does_not_grow_with_distinct_host_depths_and_path_lengths(spark):
    rule_parts = [
        ("a." * depth, "x" * length) for depth in range(6) for length in range(150)
    ]
    rules = [
        (f"{host_prefix}test", f"/{path}", "block") for host_prefix, path in rule_parts
    ]
    pages_df = rows_of(
        spark, [(1, "x://b.a.a.test/xxxy"), (2, "x://a.example/x")], PAGES_SCHEMA
    )
    result_df = classify_urls(pages_df, rows_of(spark, rules, RULES_SCHEMA)).select(
        "page_id", "rule"
    )
    assert get_executed_plan(result_df).count("substring_index(") == 1
    assert sorted(result_df.collect()) == [(1, "a.a.test/xxx"), (2, None)]


def test_sample_verdicts_match_reference_sql(spark, sample_capture):
    with duckdb.connect() as connection:
        connection.register(
            "pages", queries.read_table(spark, sample_capture, "pages").toArrow()
        )
        expected = connection.sql(queries.URL_VERDICTS_SQL).to_arrow_table()
    assert_tables_equal(queries.url_verdicts(spark, sample_capture).toArrow(), expected)
