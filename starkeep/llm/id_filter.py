"""Filter documents by a table of ids while shuffling as little text as possible.

A regular join shuffles the whole corpus once the ids exceed Spark's broadcast threshold. A
size-capped Bloom filter resolves nearly all rows map-side, for up to about 100 million ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starkeep.llm.bloom import BlockedBloomFilter
from starkeep.llm.carrying import wrap_rows, unwrap_rows
from starkeep.operators.joins import join_on
from starkeep.sources.scratch import materialize

_BITS_PER_ID = 16
_MAX_FILTER_BYTES = 64 << 20

# Below this many bits per id, the false positive rate reaches a third and the scan isn't worthwhile.
_MIN_BITS_PER_ID = 4


def prefilter_by_ids(texts: DataFrame, included_ids: DataFrame) -> DataFrame:
    """Keep rows whose `doc_id` (long) is in `included_ids`, plus false positives. No text is shuffled."""
    return (
        _build_bloom_filter(included_ids)
        .probe(texts, "doc_id", "possible")
        .filter("possible")
        .drop("possible")
    )


def exclude_ids(docs: DataFrame, excluded_ids: DataFrame) -> DataFrame:
    """Return the original rows whose `doc_id` is not in `excluded_ids`, using null-safe equality.

    Bloom filter false positives are identified from the ids alone, and only their texts are
    shuffled. Falls back to an equivalent anti join if there are too many ids for the filter.
    """
    doc_id = col("doc_id").cast("long")
    ids = materialize(excluded_ids.select(doc_id).distinct(), "unwanted-ids")
    wrapped = wrap_rows(docs, doc_id=doc_id)
    if ids.count() * _MIN_BITS_PER_ID > 8 * _MAX_FILTER_BYTES:
        return unwrap_rows(_by_id(wrapped, ids, "anti"))
    probed = _build_bloom_filter(ids).probe(wrapped, "doc_id", "possible")
    false_positive_ids = materialize(
        _by_id(probed.filter("possible").select("doc_id"), ids, "anti"), "spared"
    )
    false_positive_rows = _by_id(
        prefilter_by_ids(wrapped, false_positive_ids), false_positive_ids, "semi"
    )
    return unwrap_rows(probed.filter("NOT possible")).union(
        unwrap_rows(false_positive_rows)
    )


def _build_bloom_filter(ids: DataFrame) -> BlockedBloomFilter:
    return BlockedBloomFilter.of(ids, "doc_id", _BITS_PER_ID, _MAX_FILTER_BYTES)


def _by_id(rows: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    return join_on(rows, ids, ["doc_id"], how, null_safe=True)
