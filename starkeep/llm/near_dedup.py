"""Cluster near-duplicate documents transitively by the Jaccard similarity of their word shingles.

1. Sketch every text and deduplicate documents with identical shingle sets.
2. Assign sets whose sketches match in a band to the same LSH bucket, with the smallest id as leader.
   Buckets with the same leader form one group, so a text is shuffled once per group, not per band.
3. Split groups into blocks of bounded size. Each task compares the full sets of one block and its
   leader, and emits only the edges needed to connect the matches.
4. In multi-block groups, compare members outside the largest component with all other members,
   two blocks per task.
5. If many such members remain, as with templated pages, first split the group by prefix filtering
   on the rarest shingles, which preserves all similar pairs, then run steps 3 and 4 on the subgroups.

Every pair that shares a bucket is therefore compared exactly, already connected or provably
dissimilar. Work scales linearly with the size of a large cluster of near duplicates or templated
pages, and candidate pairs are never materialized.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    lit,
    max_by,
    struct,
)

from starkeep.llm import ragged
from starkeep.llm.id_filter import prefilter_by_ids, exclude_ids
from starkeep.llm.prefix_filter import group_by_rare_elements
from starkeep.llm.set_links import merge_similar_sets
from starkeep.llm.sketching import band_keys, similarity_sketches
from starkeep.llm.tasks import select_id_and_text, map_slices
from starkeep.llm.words import split_words
from starkeep.operators.components import connected_components
from starkeep.sources.scratch import materialize

# A document occupies one block slot, plus one for each multiple of this many shingles.
_SHINGLES_PER_SLOT = 2048
_LINKS_PER_BATCH = 10_000

# Each unresolved block costs one or two copies of its group's texts; regrouping costs about seven.
_MAX_UNRESOLVED_BLOCKS = 4


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH candidate generation settings.

    Text is split on ASCII whitespace, and A to Z are lowercased. A text with fewer than
    `shingle_words` words produces a single shingle containing all of them.

    percent: minimum Jaccard similarity, as a percentage.
    band_rows: sketch values per band. Higher values give fewer false positives but more bands.
    miss_probability: maximum probability that a pair exactly at the threshold shares no band.
    block_places: approximate number of short documents per block. Does not affect the
        components derived from the buckets.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_probability: float = 1e-6
    block_places: int = 256

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and percent must be from 1 to 100"
            )
        if min(self.band_rows, self.block_places) < 1:
            raise ValueError("band_rows and block_places must be at least 1")
        if not 0 < self.miss_probability < 1:
            raise ValueError("miss_probability must be above 0 and below 1")

    @property
    def bands(self) -> int:
        """Minimum number of bands needed to satisfy `miss_probability`."""
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_probability, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingles as sorted 64-bit hashes, with segment bounds."""
        shingles, _, bounds = ragged.distinct(
            *split_words(texts).shingles(self.shingle_words)
        )
        return shingles, bounds


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` (its smallest member id) and `kept` per row.

    Rows with a null id, null text or no words are never matched. Rows that share an id are
    treated as one document that has the matches of all its texts. Other input columns are
    ignored.
    """
    texts = select_id_and_text(docs)
    sketches = materialize(_sketch_texts(texts, similarity), "sketches")
    distinct_sets = materialize(_deduplicate_shingle_sets(sketches), "equal-sets")
    members = materialize(_group_by_lsh_bucket(distinct_sets), "candidate-groups")
    candidates = materialize(
        prefilter_by_ids(texts, members).distinct(), "candidate-texts"
    )
    labels = _link_candidates(members, candidates, similarity)

    digest_labels = _with_component_labels(distinct_sets, labels).select(
        "digest", "label"
    )
    return sketches.join(digest_labels, "digest", "left").selectExpr(
        "doc_id",
        "n_shingles",
        "coalesce(label, doc_id) AS component_id",
        "coalesce(label, doc_id) <=> doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the input rows of each component's smallest id; see `find_near_duplicates` for edge cases."""
    return exclude_ids(docs, find_near_duplicates(docs, similarity).filter("NOT kept"))


def _sketch_texts(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `buckets` and the set's `digest` (null for unmatchable rows)."""
    bands = similarity.bands
    band_rows = similarity.band_rows

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bounds = similarity.sets(batch["text"])
            keys = band_keys(
                similarity_sketches(shingles, bounds, bands * band_rows), band_rows
            )
            columns = {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(bounds),
                "digest": [
                    hashlib.sha256(shingles[start:end]).digest()
                    for start, end in pairwise(bounds)
                ],
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(bounds)) * bands, keys.ravel()
                ),
            }
            yield pa.record_batch(columns)

    schema = "doc_id long, n_shingles long, digest binary, buckets array<long>"
    digest_or_null = expr("if(n_shingles > 0 AND doc_id IS NOT NULL, digest, NULL)")
    return map_slices(texts, sketch_batches, schema).withColumn(
        "digest", digest_or_null
    )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row per distinct shingle set, with its smallest id and slot count (`places`)."""
    return (
        sketches.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            _slot_count(first("n_shingles")).alias("places"),
            first("buckets").alias("buckets"),
        )
    )


def _group_by_lsh_bucket(distinct_sets: DataFrame) -> DataFrame:
    """Return one row per shingle set and bucket `leader`, excluding singleton buckets."""
    entries = distinct_sets.select(
        "doc_id", "places", explode("buckets").alias("bucket")
    )
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")
    )
    # Materialize the leaders so adaptive query execution can split skewed buckets in this join.
    leaders = materialize(
        id_ranges.filter("leader < last").drop("last"), "bucket-leaders"
    )
    return (
        entries.join(leaders, "bucket").select("leader", "doc_id", "places").distinct()
    )


def _link_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    prior_labels: DataFrame | None = None,
) -> DataFrame:
    """Return each `doc_id` matched within a group, with its component `label`.

    Subgroups of oversized groups are processed recursively with `prior_labels` and not split again.
    """
    group_sizes = members.groupBy("leader").agg(
        _blocks(F.sum("places"), similarity).alias("blocks")
    )
    large_groups = materialize(group_sizes.filter("blocks > 1"), "large-groups")
    tiles = _with_component_labels(
        _build_single_block_tiles(members, large_groups), prior_labels
    )
    labels = _merge_component_labels(prior_labels, _verify(tiles, texts, similarity))
    if large_groups.isEmpty():
        return labels

    labelled = _with_component_labels(
        members.join(large_groups, "leader", "semi"), labels
    )
    labelled = materialize(labelled, "large-group-members")
    layouts = materialize(_plan_block_layouts(labelled, similarity), "block-layouts")
    needs_split = (col("loose") > _MAX_UNRESOLVED_BLOCKS) & lit(prior_labels is None)
    if not (pairwise_layouts := layouts.filter(~needs_split)).isEmpty():
        with_layout = labelled.join(pairwise_layouts, "leader")
        edges = _verify(
            _build_block_pair_tiles(with_layout),
            prefilter_by_ids(texts, with_layout),
            similarity,
        )
        labels = _merge_component_labels(labels, edges)
    if not (oversized_layouts := layouts.filter(needs_split)).isEmpty():
        group_texts = prefilter_by_ids(
            texts, labelled.join(oversized_layouts, "leader")
        )
        labels = _link_candidates(
            _group_by_rare_shingles(group_texts, similarity),
            group_texts,
            similarity,
            labels,
        )
    return labels


def _group_by_rare_shingles(
    texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Group candidates by rare shingles, returning the same columns as `_group_by_lsh_bucket`."""

    def extract_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles, bounds = similarity.sets(batch["text"])
            elements = pa.ListArray.from_arrays(bounds, shingles.view(np.int64))
            yield pa.record_batch({"doc_id": batch["doc_id"], "elements": elements})

    sets = map_slices(texts, extract_shingles, "doc_id long, elements array<long>")
    members = group_by_rare_elements(sets, similarity.percent)
    num_slots = _slot_count(col("size")).alias("places")
    return materialize(members.select("leader", "doc_id", num_slots), "split-groups")


def _slot_count(num_shingles: Column) -> Column:
    return 1 + floor(num_shingles / _SHINGLES_PER_SLOT)


def _blocks(num_slots: Column, similarity: SimilarityConfig) -> Column:
    return ceil(num_slots / similarity.block_places)


def _build_single_block_tiles(members: DataFrame, large_groups: DataFrame) -> DataFrame:
    """Build one tile per block, replicating the leader so it can connect its group's tiles."""
    return (
        members.join(large_groups, "leader", "left")
        .fillna({"blocks": 1})
        .selectExpr(
            "leader",
            "doc_id",
            """explode(if(doc_id = leader, sequence(0, blocks - 1),
                          array(pmod(xxhash64(leader, doc_id), blocks)))) AS block""",
        )
        .selectExpr("array(leader, block) AS tile", "doc_id")
    )


def _plan_block_layouts(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the `largest` component and block counts for each multi-component group.

    `settled` counts that component's blocks; `loose` counts the unresolved blocks outside it.
    """
    components = members.groupBy("leader", "label").agg(F.sum("places").alias("places"))
    layouts = components.groupBy("leader").agg(
        max_by("label", struct("places", "label")).alias("largest"),
        _blocks(F.sum("places") - F.max("places"), similarity).alias("loose"),
        _blocks(F.max("places"), similarity).alias("settled"),
    )
    return layouts.filter("loose > 0")


def _build_block_pair_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each unresolved member with the rest of its group, using its layout columns.

    Unresolved (`loose`) blocks are numbered first. Pairs of `settled` blocks need no comparison.
    """
    block_sql = """if(label = largest, loose + pmod(xxhash64(doc_id), settled),
                  pmod(xxhash64(doc_id), loose))"""
    other_blocks_sql = "sequence(0, if(block < loose, loose + settled, loose) - 1)"
    return (
        members.withColumn("block", expr(block_sql))
        .withColumn("other", explode(expr(other_blocks_sql)))
        .withColumn(
            "tile", expr("array(leader, least(block, other), greatest(block, other))")
        )
        .select("tile", "doc_id", "label")
    )


def _verify(
    tiles: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return edges (`a`, `b`) between labels that connect the similar documents in each tile."""

    def iter_members(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            shingles, bounds = similarity.sets(batch["text"])
            sets = np.split(shingles, bounds[1:-1])
            yield from zip(
                batch["tile"].to_pylist(), batch["label"].to_pylist(), sets, strict=True
            )

    def iter_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, int]]:
        for _, tile in groupby(iter_members(batches), key=itemgetter(0)):
            _, labels, sets = zip(*tile, strict=True)
            merged = merge_similar_sets(sets, np.array(labels), similarity.percent)
            yield from {
                (a, b) for a, b in zip(labels, merged.tolist(), strict=True) if a != b
            }

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in batched(iter_edges(batches), _LINKS_PER_BATCH):
            yield pa.record_batch(list(np.array(edges).T), names=["a", "b"])

    tile_texts = (
        tiles.join(texts, "doc_id").repartition("tile").sortWithinPartitions("tile")
    )
    return map_slices(tile_texts, verify_batches, "a long, b long")


def _merge_component_labels(labels: DataFrame | None, edges: DataFrame) -> DataFrame:
    """Return updated labels after merging the components connected by `edges`."""
    if labels is None:
        return _label_components(edges)
    edges = materialize(edges, "further-links")
    return labels if edges.isEmpty() else _label_components(edges.union(labels))


def _label_components(edges: DataFrame) -> DataFrame:
    """Return each `doc_id` in `edges` with the smallest id in its component as `label`."""
    # Tiles emit star graphs centred on the minimum label. One step resolves them; a second merges them.
    nodes = connected_components(edges, ordered_steps=2)
    min_ids = materialize(
        nodes.groupBy("component").agg(F.min("node").alias("label")), "least-ids"
    )
    labels = nodes.join(min_ids, "component").select(
        col("node").alias("doc_id"), "label"
    )
    return materialize(labels, "labels")


def _with_component_labels(df: DataFrame, labels: DataFrame | None) -> DataFrame:
    if labels is None:
        return df.withColumn("label", col("doc_id"))
    return df.join(labels, "doc_id", "left").withColumn(
        "label", coalesce("label", "doc_id")
    )
