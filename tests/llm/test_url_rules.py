"""Tests for URL rule matching. All URLs and rules are synthetic."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.llm.corpus import run_reference_sql, with_conflicting_columns
from tests.support import collect_sorted_rows
from tillmart.llm.queries import url_verdicts
from tillmart.llm.url_rules import with_url_verdict

PAGES = "page_id bigint, url string"
RULES = "host string, path string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://net",
    "http://NET/",
    "http://Example.NET/EN/",
    "https://a.b.example.net/en/x?y#z",
    "http://myexample.net/en/",
    "http://example.net.example.com/de/",
    "http://example.net:80/en/",
    "http://example.net./en/",
    "http://.example.net/en",
    "http://example.net?to=http://example.com/de/",
    "http://ÄB.org/fr/\n😀#/x",
    "a?b://org/fr/" + "x" * 100_000,
    ":///fr/",
]


def test_sample_and_edge_case_url_verdicts_match_reference_sql(
    spark, larger_dir, tmp_path
):
    urls = [
        *pq.read_table(f"{larger_dir}/pages.parquet")["url"].to_pylist(),
        *EDGE_CASE_URLS,
    ]
    pages = pa.table({"page_id": range(len(urls)), "url": urls})
    pq.write_table(pages, tmp_path / "pages.parquet")
    verdicts_df = url_verdicts(spark, str(tmp_path))
    assert (verdicts_df.columns, collect_sorted_rows(verdicts_df)) == run_reference_sql(
        "url_verdicts", pages=pages
    )


def test_deeply_nested_rules_match_brute_force_across_partitions(spark, many_tasks):
    rng = random.Random(0)

    def generate_host_and_path(max_parts: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b"], k=rng.randint(1, max_parts)))
        return host, "/" + "".join(rng.choices("x/é", k=rng.randint(0, max_parts)))

    rules = {
        generate_host_and_path(3): rng.choice(["allow", "block"]) for _ in range(150)
    }
    url_parts = [generate_host_and_path(5) for _ in range(400)] + [("a.a", "/x")] * 200

    def match_brute_force(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        longest_match = max(
            matching_rules,
            key=lambda rule: (len("".join(rule)), len(rule[0])),
            default=None,
        )
        return (
            ("".join(longest_match), rules[longest_match])
            if longest_match
            else (None, "review")
        )

    pages_df = spark.createDataFrame(
        [
            (page_id, "http://" + "".join(parts))
            for page_id, parts in enumerate(url_parts)
        ],
        PAGES,
    )
    verdicts_df = with_url_verdict(
        pages_df,
        spark.createDataFrame([(*rule, rules[rule]) for rule in rules], RULES),
        "review",
    )
    expected = [
        (page_id, *match_brute_force(*parts)) for page_id, parts in enumerate(url_parts)
    ]
    assert collect_sorted_rows(verdicts_df, "page_id", "rule", "verdict") == expected


def test_handles_ties_nulls_duplicates_and_conflicting_columns(spark):
    rules = [
        ("a.org", "/", "allow"),
        ("org", "/xy", "block"),
        ("B.org", None, "allow"),
        ("b.org", "", "block"),
        ("b.org", "", "block"),
        (None, "", "block"),
        ("c.org", "/", None),
    ]
    urls = [
        (1, "http://a.org/xy"),
        (1, "http://a.org/xy"),
        (2, "http://b.org"),
        (3, "http://c.org/"),
        (None, None),
    ]
    pages_df = with_conflicting_columns(spark.createDataFrame(urls, PAGES))
    verdicts_df = with_url_verdict(pages_df, spark.createDataFrame(rules, RULES))
    assert verdicts_df.columns == [*pages_df.columns, "path", "rule", "verdict"]
    assert collect_sorted_rows(
        verdicts_df, "page_id", "host", "rule", "verdict", "_winner"
    ) == [
        (1, "a.org", "a.org/", "allow", "mine"),
        (1, "a.org", "a.org/", "allow", "mine"),
        (2, "b.org", "b.org", "block", "mine"),
        (3, "c.org", None, "allow", "mine"),
        (None, "", None, "allow", "mine"),
    ]


def test_handles_empty_rules_or_pages(spark):
    pages_df = spark.createDataFrame([(1, "http://a/b")], PAGES)
    rules_df = spark.createDataFrame([("a", "", "block")], RULES)
    assert collect_sorted_rows(
        with_url_verdict(pages_df, rules_df.limit(0)), "rule", "verdict"
    ) == [(None, "allow")]
    assert with_url_verdict(pages_df.limit(0), rules_df).collect() == []
