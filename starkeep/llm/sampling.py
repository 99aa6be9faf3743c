"""Deterministic, size-bounded sampling of training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

from starkeep.llm.tasks import select_id_and_text

_HASH_RANGE = 1 << 40


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the lowest key hashes.

    A prefilter reduces the input to about twice that many rows, so the input to the final top-k
    task does not grow with the table size.
    """
    key_hash = pmod(xxhash64(key), lit(_HASH_RANGE))
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _HASH_RANGE))
        .orderBy(key_hash, key)
        .limit(max_rows)
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample `text` and boolean `label` for up to `max_rows` documents in `labels` (`doc_id`, `label`).

    Labels with a null id or value are ignored. Ids are deduplicated by taking the maximum label,
    and duplicate (`text`, `label`) pairs are dropped. Only the sampled ids are broadcast.
    """
    valid_labels = labels.select("doc_id", col("label").cast("boolean")).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    sampled_labels = bounded_sample(doc_labels, "doc_id", max_rows)
    texts = (
        select_id_and_text(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .drop("doc_id")
    )
    return texts.distinct().repartition(
        docs.sparkSession.sparkContext.defaultParallelism, "text"
    )
