"""Test URL classification against a brute-force reference that checks every rule for every URL."""

import random
import re

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, collect_rows, run_sql, write_tables
from tidewheel.llm import queries, sql
from tidewheel.llm.prefix_join import join_prefixes
from tidewheel.llm.url_filter import classify_urls
from tidewheel.session import create_literal_table

RULE_SCHEMA = "host string, path string, verdict string"
# Synthetic URLs, each with its expected host, path, rule and verdict.
CASES = [
    (None, "", "", None, "allow"),
    ("example.net/en/", "", "", None, "allow"),
    ("https://example.net", "example.net", "", None, "allow"),
    ("https://net/?a=/en/", "net", "/", "net/", "block"),
    (
        "HTTP://WWW.Example.NET/en/x#y",
        "www.example.net",
        "/en/x",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://badexample.net/en/", "badexample.net", "/en/", "net/", "block"),
    ("http://example.net:80/", "example.net:80", "/", None, "allow"),
    ("http://example.com.É/de/", "example.com.É", "/de/", None, "allow"),
    (
        "a://b.example.com/de/\n://org/fr/",
        "b.example.com",
        "/de/\n://org/fr/",
        "example.com/de/",
        "block",
    ),
    ("://.org/fr/" + "x" * 100_000, ".org", "/fr/" + "x" * 100_000, "org/fr/", "allow"),
]


def test_edge_case_urls_match_expected_verdicts(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        pages=[
            {"page_id": page_id, "url": case[0]} for page_id, case in enumerate(CASES)
        ],
    )
    columns = ["page_id", "host", "path", "rule", "verdict"]
    expected = [
        dict(zip(columns, (page_id, *case[1:]))) for page_id, case in enumerate(CASES)
    ]
    assert_same_rows(queries.url_verdicts(spark, folder), expected)
    assert_same_rows(run_sql(sql.URL_VERDICTS, folder), expected)


def test_sample_page_verdicts_match_sql(spark, sample_dir):
    assert_same_rows(
        queries.url_verdicts(spark, sample_dir), run_sql(sql.URL_VERDICTS, sample_dir)
    )


def test_nested_tied_and_edge_case_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "a-", "é"], k=rng.randint(1, max_labels))
        )

    def generate_path(max_chars):
        return "".join(["/", *rng.choices("/ab.", k=max_chars)])[
            : rng.randint(0, max_chars)
        ]

    rules = [
        (generate_host(2), generate_path(5), rng.choice(["allow", "block"]))
        for _ in range(90)
    ]
    urls = [f"http://{generate_host(3)}{generate_path(7)}" for _ in range(600)] + [
        "http://a.b/ab"
    ] * 300

    def classify_brute_force(url):
        url_host, url_path = re.fullmatch("http://([^/]*)(.*)", url).groups()
        matching_rules = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{url_host}".endswith(f".{domain}") and url_path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("block", None))
        return {"url": url, "rule": rule, "verdict": verdict, "key": "mine"}

    rule_rows = [
        (domain.replace("a", "A"), prefix or None, verdict)
        for domain, prefix, verdict in rules
    ]
    rule_rows += [(None, "/", "allow"), ("", "", "allow"), ("a", "/aaaaaa", None)]
    pages = with_conflicting_columns(
        create_literal_table(spark, [(url,) for url in urls], "url string")
    )
    classified = classify_urls(
        pages, create_literal_table(spark, rule_rows, RULE_SCHEMA), default="block"
    )
    assert_same_rows(
        classified.select("url", "rule", "verdict", "key"),
        list(map(classify_brute_force, urls)),
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises((PySparkException, Py4JJavaError), match="Unknown verdict"):
        classify_urls(
            spark.sql("SELECT '' AS url"),
            create_literal_table(spark, [("net", "/", "maybe")], RULE_SCHEMA),
        )


def test_skewed_join_key_is_split_across_partitions(spark):
    rules = create_literal_table(
        spark, [("",), ("h",), ("hot",), ("hotter",)], "prefix string"
    )
    matched = join_prefixes(spark.range(4000), F.lit("hot"), rules, F.col("prefix"))
    partition_counts = collect_rows(
        matched.groupBy(
            F.spark_partition_id(), F.col("matches.prefix").alias("prefixes")
        ).count()
    )
    assert all(row["prefixes"] == ["", "h", "hot"] for row in partition_counts)
    assert (
        max(row["count"] for row in partition_counts)
        < sum(row["count"] for row in partition_counts)
        == 4000
    )
