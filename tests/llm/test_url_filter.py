import random
import re

import pytest
from pyspark.sql import functions as F

from tendertrace.llm import url_filter
from tendertrace.llm.queries import URL_RULES
from tendertrace.llm.url_filter import ALLOW, BLOCK, judge_urls, create_rules_df
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import sorted_rows, table, with_clashing_columns

PAGES_SCHEMA = "page_id long, url string"


def brute_force_url_filter(page_id: int, url: str, rules: list[tuple]) -> tuple:
    host, path = re.search("://([^/?#]*)([^?#]*)", url).groups()
    matching_rules = [
        (len(domain + prefix), domain.count("."), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return (
        page_id,
        host,
        path,
        *(max(matching_rules)[2:] if matching_rules else (None, ALLOW)),
    )


def test_nested_rule_verdicts_match_brute_force(spark):
    # Build synthetic hosts and paths from a small set of segments so that rules nest deeply.
    rng = random.Random(1)

    def make_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "ab", "a-b", "b"], k=rng.randint(1, 4)))
        return host, "".join(
            ["/", *rng.choices(["x", "xy", "/", "é", "😀", "￮"], k=4)][
                : rng.randint(0, 5)
            ]
        )

    rules = [(rng.choice([ALLOW, BLOCK]), *make_host_and_path()) for _ in range(400)]
    urls = ["http://{}{}?q=/x".format(*make_host_and_path()) for _ in range(2000)] + [
        "http://b.a/xy/x"
    ] * 1000
    actual_df = judge_urls(
        table(spark, enumerate(urls), PAGES_SCHEMA), create_rules_df(spark, rules)
    )
    assert collect_sorted_rows(actual_df) == sorted_rows(
        brute_force_url_filter(page_id, url, rules) for page_id, url in enumerate(urls)
    )


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x" * 100_000
    cases = [
        (None, None, "", "", None, ALLOW),
        (1, "", "", "", None, ALLOW),
        (2, "example.net/a", "", "", None, ALLOW),
        (
            3,
            "HTTP://WWW.Example.NET/en/A?b#c",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            ALLOW,
        ),
        (4, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (4, "http://example.net/EN/", "example.net", "/EN/", "net/", BLOCK),
        (5, "http://notexample.net/en/", "notexample.net", "/en/", "net/", BLOCK),
        (
            6,
            "http://example.net?to=http://example.com/de/",
            "example.net",
            "",
            None,
            ALLOW,
        ),
        (7, "http://É.internet/", "É.internet", "/", None, ALLOW),
        (8, "://org/fr/\n", "org", "/fr/\n", "org/fr/", ALLOW),
        (
            9,
            f"http://example.net{long_path}",
            "example.net",
            long_path,
            "example.net/en/",
            ALLOW,
        ),
    ]
    pages = with_clashing_columns(table(spark, cases, PAGES_SCHEMA))
    actual_df = judge_urls(
        pages, with_clashing_columns(create_rules_df(spark, URL_RULES))
    )
    assert collect_sorted_rows(actual_df) == sorted_rows(
        (page_id, *expected) for page_id, _, *expected in cases
    )


def test_block_takes_precedence_when_rules_tie(spark):
    rules = create_rules_df(
        spark,
        [
            (ALLOW, "Example.org", None),
            (BLOCK, "example.org", ""),
            (ALLOW, "example.org", ""),
        ],
    )
    assert judge_urls(
        table(spark, [(1, "http://example.org")], PAGES_SCHEMA), rules
    ).first()[3:] == ("example.org", BLOCK)


def test_hot_key_is_split_across_range_partitions(spark):
    entries = spark.range(9000).selectExpr(
        "IF(id % 3 = 0, 'org#/', concat('com#/', id)) AS key", "id AS row"
    )
    partitioned_df = url_filter._range_partition_and_sort(
        entries, url_filter._compute_range_boundaries(entries, 9000)
    )
    assert partitioned_df.groupBy("range").count().agg(F.max("count")).first()[0] < 2250


def test_handles_empty_pages_or_rules(spark):
    assert (
        judge_urls(
            table(spark, [], PAGES_SCHEMA), create_rules_df(spark, URL_RULES)
        ).collect()
        == []
    )
    unmatched_df = judge_urls(
        table(spark, [(1, "http://example.org/")], PAGES_SCHEMA),
        create_rules_df(spark, []),
        default=BLOCK,
    )
    assert collect_sorted_rows(unmatched_df) == [(1, "example.org", "/", None, BLOCK)]


@pytest.mark.parametrize(
    "rule", [("deny", "org", "/"), (BLOCK, None, "/"), (BLOCK, "org/fr", "")]
)
def test_rejects_malformed_rule(spark, rule):
    with pytest.raises(Exception, match="not a rule"):
        judge_urls(table(spark, [], PAGES_SCHEMA), create_rules_df(spark, [rule]))
