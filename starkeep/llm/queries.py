"""Queries that run the corpus operators with production settings, given a session and directory.

The directory is only read and contains `documents`, `labels`, `benchmark` and `pages` as Parquet.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from starkeep.llm.decontamination import find_contamination
from starkeep.llm.exact_dedup import find_exact_duplicates
from starkeep.llm.html_text import extract_main_text
from starkeep.llm.markov import generate_seed_samples, train_randomness
from starkeep.llm.near_dedup import SimilarityConfig, find_near_duplicates
from starkeep.llm.packing import pack_documents
from starkeep.llm.quality import score_quality, train_quality
from starkeep.llm.secret_scan import KNOWN_PATTERNS, scan_secrets
from starkeep.llm.sharding import HashRing, assign_shards
from starkeep.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity

# Predicates that select the held-out evaluation set for each classifier.
_HELD_OUT_FOR_TOXICITY = "crc32(CAST(doc_id AS STRING)) % 5 = 0"
_HELD_OUT_FOR_QUALITY = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from `sf_dir`."""
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """Return the path to the byte-level tokenizer under $TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def toxicity_model(spark: SparkSession, sf_dir: str) -> ToxicityModel:
    """Train the toxicity classifier on the labels in `sf_dir`, excluding the held-out 20%."""
    labels = _read_training_labels(spark, sf_dir, "toxic", _HELD_OUT_FOR_TOXICITY)
    return train_toxicity(read_table(spark, sf_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and whether it was held out from training."""
    scored_df = score_toxicity(
        read_table(spark, sf_dir, "documents"), toxicity_model(spark, sf_dir)
    )
    return _scores(scored_df, _HELD_OUT_FOR_TOXICITY)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score and whether it was held out from training."""
    docs = read_table(spark, sf_dir, "documents")
    model = train_quality(
        docs, _read_training_labels(spark, sf_dir, "quality", _HELD_OUT_FOR_QUALITY)
    )
    return _scores(score_quality(docs, model), _HELD_OUT_FOR_QUALITY)


def balanced_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an eight-shard manifest with each document's assignment, size and checksum.

    `law` records the balance guarantee: shard row counts differ by at most one. Assignments thus
    depend on the other documents, so `grown_shard` can't be derived from the id alone and is null.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    manifest = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
    )
    sharded_df = assign_shards(manifest, "doc_id", HashRing(shards=8))
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's secrets as `kind:start:end`, with counts and a digest for known patterns."""
    docs = read_table(spark, sf_dir, "documents")
    known_kinds = [pattern.kind for pattern in KNOWN_PATTERNS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return scan_secrets(docs, train_randomness(generate_seed_samples(docs))).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in known_kinds
        ),
        sha2(format_spans(filter_spans(*known_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component, using three-word shingles and an 85% Jaccard threshold."""
    similarity = SimilarityConfig(shingle_words=3, percent=85)
    return find_near_duplicates(read_table(spark, sf_dir, "documents"), similarity)


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


EQUAL_TEXTS_SQL = r"""
SELECT doc_id, min(doc_id) OVER equal AS keep_id, count(*) OVER equal AS group_size,
       doc_id = min(doc_id) OVER equal AS kept, sha256(normalised) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normalised
      FROM documents)
WINDOW equal AS (PARTITION BY normalised)
"""


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(read_table(spark, sf_dir, "documents"), tokenizer_file())
    return pieces.withColumn("ids_crc32", crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the main text of each page and its character count."""
    pages = extract_main_text(read_table(spark, sf_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return documents contaminated by a benchmark item, with the item and match position."""
    return find_contamination(
        *(read_table(spark, sf_dir, name) for name in ("documents", "benchmark"))
    )


def _read_training_labels(
    spark: SparkSession, sf_dir: str, label_col: str, held_out_sql: str
) -> DataFrame:
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT ({held_out_sql})")
    return labels.select("doc_id", col(label_col).alias("label"))


def _scores(scored_df: DataFrame, held_out_sql: str) -> DataFrame:
    return scored_df.selectExpr(
        "doc_id", f"{held_out_sql} AS held_out", "score", "predicted"
    )
