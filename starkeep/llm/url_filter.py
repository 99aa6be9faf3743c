"""Allow or block pages using a few site-level rules and an arbitrarily large URL blocklist.

Uses only Spark SQL expressions. A Bloom filter of the blocklist rules out nearly all URLs without
a shuffle. Only candidate matches are shuffled into an exact join that removes false positives.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    struct,
    translate,
    when,
)

from starkeep.llm.bloom import BlockedBloomFilter
from starkeep.llm.carrying import wrap_rows, unwrap_rows
from starkeep.sources.scratch import materialize

# Captures the host, path and query as groups 1 to 3.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"

# Tracking parameters, which identify the traffic source rather than the page.
_TRACKING_PARAM_PATTERN = r"^(utm_[^=]*|fbclid|gclid|msclkid|ref)(=|$)"


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a path prefix on a lowercase host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def classify_urls(
    pages_df: DataFrame,
    blocklist_df: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: int = 16,
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Add `host`, `path`, `rule`, `listed` and `verdict` to each page. Both inputs need a `url`.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, a
    page is blocked if and only if its canonical URL equals that of a blocklist entry.

    A URL that is null or lacks `://` has an empty host and path. URLs without a host never match
    the blocklist. Duplicate blocklist entries have no effect, duplicate pages are preserved, and
    existing output columns are overwritten.
    """
    url = col("url")
    keys_df = blocklist_df.select(canonical_url(url).alias("key")).dropna().distinct()
    keys_df = materialize(keys_df, "listed-urls")
    bloom = BlockedBloomFilter.of(keys_df, "key", bits_per_url, max_filter_bytes)

    parsed_df = wrap_rows(
        pages_df,
        host=_extract_host(url),
        path=_extract_url_part(url, 2),
        key=canonical_url(url),
    )
    probed_df = bloom.probe(parsed_df, "key", "possible")
    # The blocklist is materialized, so AQE can split partitions skewed by a hot URL in this join.
    lookup_df = keys_df.withColumn("listed", lit(True)).hint("shuffle_hash")
    candidates_df = (
        probed_df.filter("possible")
        .join(lookup_df, "key", "left")
        .fillna({"listed": False})
    )
    unmatched_df = probed_df.filter("NOT possible").withColumn("listed", lit(False))

    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    classified_df = (
        unmatched_df.unionByName(candidates_df)
        .withColumn("fit", _longest_matching_rule(rules))
        .withColumns(
            {
                "rule": col("fit.rule"),
                "verdict": coalesce("fit.verdict", blocklist_verdict),
            }
        )
    )
    return unwrap_rows(classified_df, "host", "path", "rule", "listed", "verdict")


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, `www.`, default port, trailing dot or slash, tracking parameters
    and fragment. Lowercases the host and sorts the query parameters.
    """
    host = regexp_replace(_extract_host(url), r"^(.*@)?(www\.)?|\.?(:80|:443)?$", "")
    path = rtrim(_extract_url_part(url, 2), lit("/"))
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda p: (p != "") & ~p.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(
        _extract_url_part(url, 1) != "", concat_ws("?", concat(host, path), query)
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_host(url: Column) -> Column:
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return a (`rule`, `verdict`) struct for the longest match on `host` and `path`, or null."""
    dotted_host = concat(lit("."), col("host"))
    ranked_rules = sorted(
        rules, key=lambda r: (len(r.host + r.path), r.verdict, r.host), reverse=True
    )

    def match_rule(rule: UrlRule) -> Column:
        is_match = dotted_host.endswith(f".{rule.host}") & col("path").startswith(
            rule.path
        )
        name = lit(rule.host + rule.path)
        verdict = lit(rule.verdict)
        return when(is_match, struct(name.alias("rule"), verdict.alias("verdict")))

    no_match = lit(None).cast("struct<rule: string, verdict: string>")
    return coalesce(*map(match_rule, ranked_rules), no_match)
