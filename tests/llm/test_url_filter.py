import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql import functions as F

from macroledger.llm import expected, jobs
from macroledger.llm.bloom import MAX_BLOCKS, BloomFilter
from macroledger.llm.url_filter import classify_urls, build_rule_table
from tests.llm.support import (
    assert_other_columns_kept,
    to_multiset,
    documents,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string"
RULES_SCHEMA = "verdict string, host string, path string"

# Synthetic test data.
URL_CASES = [
    ("http://Example.COM/en/A?b#c", "example.com", "/en/A", "example.com/en/", "block"),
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
    ("http://myexample.com/en/", "myexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com?to=http://x.net/es/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("://net/fr/\nx", "net", "/fr/\nx", "net/fr/", "block"),
    ("http://É.net/es", "É.net", "/es", None, "allow"),
    (
        f"http://{'a.' * 50_000}net/es/",
        f"{'a.' * 50_000}net",
        "/es/",
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def test_classifies_typical_and_edge_case_urls(spark):
    pages_df = with_clashing_columns(
        documents(spark, [(None, case[0]) for case in URL_CASES] * 2, PAGES_SCHEMA)
    )
    rows = classify_urls(pages_df, build_rule_table(spark, jobs.URL_RULES)).collect()
    assert to_multiset(rows, "url", "host", "path", "rule", "verdict") == Counter(
        URL_CASES * 2
    )
    assert_other_columns_kept(rows, "host", "rule")


@pytest.mark.parametrize(
    "max_blocks", [MAX_BLOCKS, 1], ids=["roomy filter", "full filter"]
)
def test_many_rules_and_skewed_hosts_match_brute_force(spark, max_blocks):
    rng = random.Random(0)

    def random_host_path(num_labels, path_length):
        return ".".join(rng.choices("abcdef", k=num_labels)), "/" + "".join(
            rng.choices("xy/", k=path_length)
        )

    rules = {
        random_host_path(rng.randint(2, 3), rng.randint(0, 3)): rng.choice(
            ["allow", "block"]
        )
        for _ in range(150)
    }
    host_paths = [random_host_path(rng.randint(1, 4), 5) for _ in range(1000)] + [
        next(iter(rules))
    ] * 700

    def classify_brute_force(host, path):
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

    pages_df = documents(
        spark,
        [
            (page_id, f"http://{host}{path}")
            for page_id, (host, path) in enumerate(host_paths)
        ],
        PAGES_SCHEMA,
    )
    rules_df = documents(
        spark, [(decision, *rule) for rule, decision in rules.items()], RULES_SCHEMA
    )
    rows = classify_urls(
        pages_df, rules_df, unlisted="review", max_blocks=max_blocks
    ).collect()
    assert [(row.rule, row.verdict) for row in sorted(rows)] == [
        classify_brute_force(*host_path) for host_path in host_paths
    ]


def test_handles_conflicting_and_incomplete_rules(spark):
    rules = [("allow", "A.org", None), ("block", "a.org", ""), ("block", None, "/")]
    rules += [("block", "", ""), (None, "b.org", "/")]
    pages_df = documents(
        spark, [(1, "http://a.org"), (2, "http://b.org/"), (3, None)], PAGES_SCHEMA
    )
    rows = sorted(
        classify_urls(pages_df, documents(spark, rules, RULES_SCHEMA)).collect()
    )
    assert [(row.rule, row.verdict) for row in rows] == [
        ("a.org", "block"),
        (None, "allow"),
        (None, "allow"),
    ]


def test_handles_empty_inputs(spark):
    assert (
        classify_urls(
            documents(spark, [], PAGES_SCHEMA), build_rule_table(spark, jobs.URL_RULES)
        ).collect()
        == []
    )
    assert (
        classify_urls(
            documents(spark, [(1, "http://a.org/")], PAGES_SCHEMA),
            build_rule_table(spark, []),
        )
        .first()
        .verdict
        == "allow"
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BloomFilter.of(spark.range(5_000), "id", 5_000)
    assert spark.range(5_000).where(bloom.might_contain(F.col("id"))).count() == 5_000
    assert (
        spark.range(5_000, 105_000).where(bloom.might_contain(F.col("id"))).count()
        < 1_000
    )


def test_job_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_dir}/pages.parquet").create_view("pages")
        expected_rows = connection.execute(expected.URL_VERDICTS_SQL).fetchall()
    assert Counter(jobs.url_verdicts(spark, medium_dir).collect()) == Counter(
        expected_rows
    )
