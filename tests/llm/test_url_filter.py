"""All URLs in these tests are fake."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from starkeep.llm.bloom import BlockedBloomFilter
from starkeep.llm.url_filter import UrlRule, canonical_url, classify_urls
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, with_conflicting_columns

RULES = [
    UrlRule("allow", "test"),
    UrlRule("block", "shop.test", "/en/"),
    UrlRule("allow", "www.shop.test", "/en/"),
    UrlRule("allow", "tie.example"),
    UrlRule("block", "tie.example"),
]


def make_urls_df(spark, urls):
    return create_literal_df(spark, [(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, *range_args):
    return spark.range(*range_args).selectExpr("id", "'http://a.example/' || id AS url")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    bloom = BlockedBloomFilter.of(
        make_numbered_urls_df(spark, 20_000), "url", 16, max_bytes=1 << 20
    )
    candidates_df = bloom.probe(
        make_numbered_urls_df(spark, 120_000), "url", "possible"
    ).filter("possible")
    counts = dict(candidates_df.groupBy(col("id") < 20_000).count().collect())
    assert counts[True] == 20_000 and 0 < counts[False] < 0.003 * 100_000


@pytest.mark.parametrize("max_filter_bytes", [1 << 20, 64], ids=["roomy", "saturated"])
def test_false_positives_never_block_a_page(spark, as_if_large, max_filter_bytes):
    pages_df = make_numbered_urls_df(spark, 6000)
    blocklist_df = make_numbered_urls_df(spark, 0, 9000, 3)
    classified_df = classify_urls(
        pages_df, blocklist_df, max_filter_bytes=max_filter_bytes
    )
    expected = [(n, "allow" if n % 3 else "block") for n in range(6000)]
    assert_rows(classified_df.select("id", "verdict"), expected)
    assert "ShuffledHashJoin" in get_physical_plan(
        classified_df
    ) and "Python" not in get_physical_plan(classified_df)


def test_normalizes_urls_to_canonical_form(spark):
    expected = {
        "HTTPS://me@WWW.A.example.:443/Path/?utm_source=x&b=2&a=1#top": "a.example/Path?a=1&b=2",
        "http://a.example:8080?ref=x&&reference=y": "a.example:8080?reference=y",
        "http://a.example/#?a=1": "a.example",
        "a.example/path": None,
        "file:///path": None,
        None: None,
    }
    result_df = make_urls_df(spark, expected).withColumn(
        "canonical", canonical_url(col("url"))
    )
    assert_rows(result_df, expected.items())


def test_longest_matching_rule_overrides_other_rules_and_blocklist(spark):
    expected = [
        (
            "http://M.Shop.TEST/en/a?q#f",
            "m.shop.test",
            "/en/a",
            "shop.test/en/",
            False,
            "block",
        ),
        (
            "http://www.shop.test/en/",
            "www.shop.test",
            "/en/",
            "www.shop.test/en/",
            True,
            "allow",
        ),
        ("http://workshop.test/en/", "workshop.test", "/en/", "test/", False, "allow"),
        ("http://shop.test/EN/", "shop.test", "/EN/", "test/", False, "allow"),
        ("http://shop.test?to=x://y/en/", "shop.test", "", None, False, "allow"),
        ("http://tie.example/", "tie.example", "/", "tie.example/", False, "block"),
        ("http://É.example/a\nb", "É.example", "/a\nb", None, True, "block"),
    ]
    blocklist_df = make_urls_df(
        spark, ["https://shop.test/en", "ftp://É.example/a\nb/"] * 2
    )
    assert_rows(
        classify_urls(
            make_urls_df(spark, [row[0] for row in expected]), blocklist_df, RULES
        ),
        expected,
    )


def test_classifies_edge_case_rows(spark):
    path = "/x" * 500_000
    expected = [
        (url, "", "", False, "allow")
        for url in (None, None, "", "shop.test/en/", "://")
    ]
    expected += [(f"x://a{path}", "a", path, True, "block")] * 2
    pages_df = with_conflicting_columns(
        make_urls_df(spark, [row[0] for row in expected]), "host", "verdict"
    )
    classified_df = classify_urls(pages_df, pages_df, RULES)
    assert classified_df.columns == [
        "url",
        *CONFLICTING_COLUMNS,
        "host",
        "path",
        "rule",
        "listed",
        "verdict",
    ]
    assert_rows(
        classified_df.select("url", "host", "path", "listed", "verdict"), expected
    )
    assert classify_urls(pages_df, make_urls_df(spark, [])).filter(
        "verdict = 'allow'"
    ).count() == len(expected)
    assert classify_urls(make_urls_df(spark, []), pages_df, RULES).collect() == []
