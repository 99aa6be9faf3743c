"""Pack topically related documents into training sequences.

The corpus is partitioned into fixed-size shards by a MinHash of each document's terms, so
documents with more terms in common are more likely to share a shard. Each shard builds a BM25
index that uses corpus-wide statistics. Each window starts with a seed document and is filled with
the unused documents that rank highest against it. The last one is split at the window boundary
and seeds the next window, so only a shard's final sequence needs padding.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    collect_list,
    concat,
    lit,
    struct,
    xxhash64,
)

from starkeep.llm import ragged
from starkeep.llm.bm25 import (
    NUM_TERM_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    TermCounts,
    get_term_buckets,
)
from starkeep.llm.tasks import select_id_and_text, map_slices
from starkeep.llm.tokenizing import get_encoder
from starkeep.llm.words import split_terms

_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long,
             sequence_id long, offset long, ids binary"""

# Per-bucket counts: document frequency (`holders`), then totals for documents with that topic.
_COUNT_FIELDS = ("holders", "documents", "terms", "bytes")

# Per-row overhead added to the text size, which also bounds the number of rows per shard.
_ROW_BYTES = 256


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence layout and related-document retrieval.

    window: tokens per sequence.
    end_id: end-of-document token id, appended to every document.
    shard_bytes: bytes of text per index; a task needs about twenty times this much memory.
    query_terms: number of top-weighted terms from the seed document to use as the query.
    """

    window: int = 1024
    end_id: int = 0
    shard_bytes: int = 8 << 20
    query_terms: int = 32

    def __post_init__(self) -> None:
        if min(self.window, self.shard_bytes, self.query_terms) < 1:
            raise ValueError("window, shard_bytes and query_terms must be at least 1")
        if not 0 <= self.end_id < 1 << 32:
            raise ValueError("end_id must fit an unsigned 32-bit number")


def pack_documents(
    docs: DataFrame, tokenizer_file: str, config: PackingConfig = PackingConfig()
) -> DataFrame:
    """Pack documents into sequences, one row per piece. Every token is in exactly one piece.

    Returns `doc_id`, the piece's `start` and `length` within the document's `doc_tokens`, its
    `sequence_id` and `offset` in that sequence, and its token `ids` as little-endian uint32.
    Sequence ids have gaps between shards. `tokenizer_file` is a local `tokenizers` JSON file.

    Null or empty text yields only the end token. All rows are packed, including duplicates and
    null ids, and ties go to the smaller id. Other columns are ignored. Texts are shuffled once.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    texts = select_id_and_text(docs)
    corpus_stats, topic_bytes = _compute_corpus_statistics(texts)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        shard_texts = shard["text"].combine_chunks()
        token_ids, bounds = get_encoder(tokenizer_json).encode(shard_texts)
        token_ids = np.insert(token_ids, bounds[1:], config.end_id)
        token_counts = np.diff(bounds) + 1
        # Release the tokenizer's working memory, which Arrow would retain and the index can't reuse.
        pa.default_memory_pool().release_unused()
        order = _fill_windows(
            InvertedIndex(TermCounts.of(shard_texts), corpus_stats),
            token_counts,
            config,
        )
        return _split_into_sequences(
            shard, token_ids, token_counts, order, config.window
        )

    sharded = _with_shards(texts, topic_bytes, config.shard_bytes)
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one training row per `sequence_id`, with token `ids` and piece start `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids")))
    return pieces.groupBy("sequence_id").agg(
        aggregate(
            sorted_pieces["ids"], lit(b""), lambda acc, ids: concat(acc, ids)
        ).alias("ids"),
        sorted_pieces["offset"].alias("offsets"),
    )


def _assign_topics(term_hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return each text's topic, defined as the bucket of its minimum term hash."""
    return get_term_buckets(ragged.segment_reduce(np.minimum, term_hashes, bounds))


def _compute_corpus_statistics(texts: DataFrame) -> tuple[CorpusStatistics, np.ndarray]:
    """Compute corpus-wide BM25 statistics and the size of each topic in bytes."""

    def count_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {name: np.zeros(NUM_TERM_BUCKETS, np.int64) for name in _COUNT_FIELDS}
        for batch in batches:
            counts = TermCounts.of(batch["text"])
            topics = _assign_topics(counts.terms, counts.bounds)
            np.add.at(sums["holders"], get_term_buckets(counts.terms), 1)
            np.add.at(sums["documents"], topics, 1)
            np.add.at(sums["terms"], topics, counts.lengths)
            np.add.at(
                sums["bytes"],
                topics,
                pc.binary_length(batch["text"]).to_numpy() + _ROW_BYTES,
            )
        nonempty = np.flatnonzero(sums["holders"] | sums["documents"])
        yield pa.record_batch(
            {
                "bucket": nonempty,
                **{name: sums[name][nonempty] for name in _COUNT_FIELDS},
            }
        )

    schema = ", ".join(f"{name} long" for name in ("bucket", *_COUNT_FIELDS))
    partial_sums = map_slices(texts, count_buckets, schema)
    bucket_sums = (
        partial_sums.groupBy("bucket")
        .agg(*(F.sum(name).alias(name) for name in _COUNT_FIELDS))
        .toArrow()
    )
    doc_freqs, doc_counts, term_counts, topic_bytes = totals = np.zeros(
        (len(_COUNT_FIELDS), NUM_TERM_BUCKETS), np.int64
    )
    totals[:, bucket_sums["bucket"].to_numpy()] = [
        bucket_sums[name].to_numpy() for name in _COUNT_FIELDS
    ]
    mean_length = term_counts.sum() / max(doc_counts.sum(), 1)
    return CorpusStatistics(int(doc_counts.sum()), mean_length, doc_freqs), topic_bytes


def _with_shards(
    texts: DataFrame, topic_bytes: np.ndarray, shard_bytes: int
) -> DataFrame:
    """Add `shard` by mapping topics to contiguous byte ranges and splitting the total evenly.

    The row hash sets a document's position within its topic's range, so a skewed topic, such as
    duplicates making up a third of the corpus, is spread over as many shards as it needs.
    """
    starts = ragged.bounds_from_lengths(topic_bytes)
    bytes_per_shard = starts[-1] // (starts[-1] // shard_bytes + 1) + 1

    def add_shard_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms = split_terms(batch["text"])
            topics = _assign_topics(terms.hashes, terms.bounds)
            positions = starts[topics] + batch["hash"].to_numpy() % (
                starts[topics + 1] - starts[topics]
            )
            yield batch.drop_columns("hash").append_column(
                "shard", pa.array(positions // bytes_per_shard)
            )

    hashed = texts.withColumn("hash", xxhash64("doc_id", "text"))
    return map_slices(hashed, add_shard_ids, "doc_id long, text string, shard long")


def _fill_windows(
    index: InvertedIndex, token_counts: np.ndarray, config: PackingConfig
) -> list[int]:
    """Return the shard's document order, filling each window greedily by BM25 score."""
    order, window_tokens = [0], token_counts[0]
    is_packed = np.arange(len(token_counts)) == 0
    while len(order) < len(token_counts):
        window_tokens %= config.window
        scores = np.where(is_packed, -1, index.scores(order[-1], config.query_terms))
        while window_tokens < config.window and len(order) < len(token_counts):
            best_idx = int(scores.argmax())
            scores[best_idx], is_packed[best_idx] = -1, True
            order.append(best_idx)
            window_tokens += token_counts[best_idx]
    return order


def _split_into_sequences(
    shard: pa.Table,
    token_ids: np.ndarray,
    token_counts: np.ndarray,
    order: list[int],
    window: int,
) -> pa.Table:
    """Concatenate the documents in `order` and split them at window boundaries."""
    doc_starts = np.empty_like(token_counts)
    doc_starts[order] = ragged.bounds_from_lengths(token_counts[order])[:-1]
    doc_ends = doc_starts + token_counts
    piece_counts = (doc_ends - 1) // window - doc_starts // window + 1
    doc_idx = ragged.segment_ids(ragged.bounds_from_lengths(piece_counts))
    sequence_idx = ragged.concat_ranges(doc_starts // window, piece_counts)
    piece_starts = np.maximum(doc_starts[doc_idx], sequence_idx * window)
    piece_lengths = (
        np.minimum(doc_ends[doc_idx], (sequence_idx + 1) * window) - piece_starts
    )
    byte_bounds = (4 * ragged.bounds_from_lengths(piece_lengths)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_bounds),
        pa.py_buffer(token_ids.astype("<u4", copy=False)),
    ]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(doc_idx),
            "start": piece_starts - doc_starts[doc_idx],
            "length": piece_lengths,
            "doc_tokens": token_counts[doc_idx],
            "sequence_id": (shard["shard"][0].as_py() << 32) + sequence_idx,
            "offset": piece_starts % window,
            "ids": pa.Array.from_buffers(pa.binary(), len(doc_idx), buffers),
        }
    )
