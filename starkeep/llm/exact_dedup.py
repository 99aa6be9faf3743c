"""Deduplicate texts, shuffling only the duplicate candidates found by a fingerprint exchange.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to one
space. Null is treated as empty. Candidates are compared byte by byte, so a hash collision never
causes a row to be dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    regexp_replace,
    sha2,
    struct,
    when,
)

from starkeep.llm.carrying import ROW_COLUMN, unwrap_rows
from starkeep.llm.fingerprint_exchange import mark_duplicate_candidates
from starkeep.llm.tasks import select_id_and_text
from starkeep.sources.scratch import materialize

# Matches any run of whitespace other than a single space.
_IRREGULAR_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def find_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each input row.

    `text_sha256` is the digest of the normalised text. `keep_id` is the smallest id in the
    duplicate group, or null if all its ids are null. Identical rows are each counted and get the
    same result. `false_positive_rate` is the fraction of unique texts that are shuffled
    unnecessarily; halving it adds one bit per fingerprint.
    """
    texts = select_id_and_text(docs).withColumn(
        "text", _normalise_whitespace(col("text"))
    )
    flagged = unwrap_rows(
        mark_duplicate_candidates(texts, col("text"), false_positive_rate), "suspect"
    )
    digests = flagged.select(
        "doc_id",
        sha2("text", 256).alias("text_sha256"),
        when(col("suspect"), col("text")).alias("text"),
    )
    digests = materialize(digests, "text-digests")
    unique = digests.filter("text IS NULL").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    candidates = digests.filter("text IS NOT NULL")
    dedup_keys = ["text_sha256", "text"]
    groups = candidates.groupBy(dedup_keys).agg(
        F.min("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    # Materialise the groups so that adaptive query execution can split skewed join partitions.
    verified = candidates.join(materialize(groups, "equal-texts"), dedup_keys)
    return unique.unionByName(verified).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, false_positive_rate: float = 0.001
) -> DataFrame:
    """Deduplicate by normalised text, keeping the original row with the smallest id (nulls last).

    Identical rows are reduced to one. Each task shuffles at most one row per duplicate group, and
    rows known to be unique are not shuffled.
    """
    flagged = mark_duplicate_candidates(
        docs, _normalise_whitespace(col("text")), false_positive_rate
    )
    doc_id = col(f"{ROW_COLUMN}.doc_id")
    text = col(f"{ROW_COLUMN}.text")
    canonical_row = min_by(ROW_COLUMN, struct(doc_id.isNull(), doc_id, text))
    deduplicated = (
        flagged.filter("suspect")
        .groupBy(_normalise_whitespace(text))
        .agg(canonical_row.alias(ROW_COLUMN))
    )
    return unwrap_rows(flagged.filter("NOT suspect")).union(unwrap_rows(deduplicated))


def _normalise_whitespace(text: Column) -> Column:
    return regexp_replace(coalesce(text, lit("")), _IRREGULAR_WHITESPACE_PATTERN, " ")
