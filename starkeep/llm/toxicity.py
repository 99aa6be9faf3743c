"""A toxicity classifier trained to avoid bias against identity terms.

Abuse often names its target, so a naive classifier flags "I am a gay man". Each labelled sentence
with an identity term is paired with copies that substitute another, and training penalises any
difference between their logits (counterfactual logit pairing; Garg et al., AIES 2019).

The model is a sparse logistic regression over the presence and recurrence of words and prefixes.
Weights are non-negative, so padding abuse with benign text cannot hide it.
A text's score is the maximum over its passages, so weak signals don't accumulate in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, log

from starkeep.llm import ragged
from starkeep.llm.carrying import wrap_rows, unwrap_rows
from starkeep.llm.identity_terms import IDENTITY_TERMS, IdentitySwapper
from starkeep.llm.logistic import fit_paired_logistic, sigmoid
from starkeep.llm.sampling import sample_labelled_texts
from starkeep.llm.tasks import map_slices, with_scores
from starkeep.llm.words import PREFIX_BYTE_MASKS, GOLDEN_GAMMA, Words, split_terms
from starkeep.sources.scratch import materialize

# Prefix lengths in bytes. Prefixes act as stems that generalise to word forms unseen in training.
_STEM_BYTES = (5, 6, 7)

# (repeats, window in words): a word or stem that recurs this often produces an extra feature.
_RECURRENCE_THRESHOLDS = ((1, 100), (2, 400))

# Passage length in words. Consecutive passages overlap by half.
_PASSAGE_WORDS = 1000

# Number of high hash bits used to prefilter features, which eliminates nearly all candidates.
_PREFILTER_BITS = 18

# A small L2 penalty spreads weight across correlated features. Features below the evidence
# threshold are penalised heavily, so that rare words don't overfit to label noise.
_RIDGE_PENALTY = 0.02
_WEAK_EVIDENCE = 4.0

_MIN_TOXIC_TEXTS = 2
_PAIRS_PER_BATCH = 64


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for training the classifier.

    max_rows: maximum number of labelled documents to sample.
    max_features: maximum number of features; those most associated with toxicity are selected.
    sparsity: L1 penalty per unit of weight, in units of one document's log loss.
    pairing: penalty on the squared logit difference between a sentence and its counterfactual.
    identity_terms: groups of interchangeable single-word identity terms.
    """

    max_rows: int = 30_000
    max_features: int = 4096
    sparsity: float = 0.1
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: active feature hashes in ascending order, their weights and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        terms = split_terms(texts)
        max_scores = np.zeros(len(texts))
        for shift in (0, _PASSAGE_WORDS // 2):
            passages, text_bounds = terms.passages(_PASSAGE_WORDS, shift)
            feature_idx, bounds = _find_feature_indices(self.features, passages)
            passage_scores = ragged.segment_reduce(
                np.add, self.weights[feature_idx], bounds
            )
            max_scores = np.maximum(
                max_scores,
                ragged.segment_reduce(np.maximum, passage_scores, text_bounds),
            )
        return sigmoid(self.bias + max_scores)


def train_toxicity(
    docs_df: DataFrame,
    labels_df: DataFrame,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the documents labelled in `labels_df` (`doc_id`, `label`: 1 if toxic, else 0).

    Feature counting, feature extraction and identity swaps run on the executors. Weights are then
    fitted on each sampled text's feature indices; no text is collected to the driver.
    If there are no toxic examples, the resulting model flags nothing.
    """
    sample_df = materialize(
        sample_labelled_texts(docs_df, labels_df, config.max_rows), "toxicity-sample"
    )
    features, evidence = _select_features(sample_df, config.max_features)
    examples = _build_training_examples(sample_df, features).toArrow()
    pairs = _build_counterfactual_pairs(
        sample_df, features, IdentitySwapper(config.identity_terms)
    ).toArrow()
    ridge = _RIDGE_PENALTY + (_WEAK_EVIDENCE / evidence) ** 2
    weights, bias = fit_paired_logistic(
        examples, pairs, ridge, config.sparsity, config.pairing
    )
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `predicted` (1 if score >= 0.5) to each row, without a shuffle.

    Scores depend only on the full, untruncated text. Null and empty texts get the model's lowest
    score. Duplicate rows are preserved, and existing output columns are overwritten.
    """
    return with_scores(docs_df, model.score)


def drop_toxic(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return the rows that score below 0.5, with their original columns unchanged."""
    return unwrap_rows(
        score_toxicity(wrap_rows(docs_df, text=col("text")), model).filter(
            "predicted = 0"
        )
    )


def _extract_features(
    terms: Words, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return distinct features per text, with text indices. `prefilter` selects by top bits."""
    stem_positions = [np.flatnonzero(terms.lengths >= size) for size in _STEM_BYTES]
    stems = [
        (terms.heads[indices] & PREFIX_BYTE_MASKS[size]) * GOLDEN_GAMMA
        for size, indices in zip(_STEM_BYTES, stem_positions, strict=True)
    ]
    hashes = np.concatenate([terms.hashes, *stems])
    positions = np.concatenate([np.arange(len(terms.hashes)), *stem_positions])
    if prefilter is not None:
        candidates = np.flatnonzero(prefilter[_top_bits(hashes)])
        hashes = hashes[candidates]
        positions = positions[candidates]
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    positions = positions[order]
    text_idx = ragged.segment_ids(terms.bounds)[positions]

    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_idx[1:] != text_idx[:-1])
    run_ids = np.cumsum(is_first) - 1
    run_starts = np.flatnonzero(is_first)
    feature_chunks = [hashes[run_starts]]
    text_idx_chunks = [text_idx[run_starts]]
    for repeats, window in _RECURRENCE_THRESHOLDS:
        in_window = (run_ids[repeats:] == run_ids[:-repeats]) & (
            positions[repeats:] - positions[:-repeats] <= window
        )
        recurring = run_starts[np.unique(run_ids[repeats:][in_window])]
        feature_chunks.append(hashes[recurring] ^ np.uint64(repeats))
        text_idx_chunks.append(text_idx[recurring])
    return np.concatenate(feature_chunks), np.concatenate(text_idx_chunks)


def _top_bits(features: np.ndarray) -> np.ndarray:
    return (features >> (64 - _PREFILTER_BITS)).view(np.int64)


def _find_feature_indices(
    features: np.ndarray, terms: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the `features` present in each text, and per-text bounds."""
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_top_bits(features)] = True
    hashes, text_idx = _extract_features(terms, prefilter)
    feature_idx = np.minimum(np.searchsorted(features, hashes), len(features) - 1)
    is_match = features[feature_idx] == hashes
    feature_idx = feature_idx[is_match]
    text_idx = text_idx[is_match]
    bounds = ragged.bounds_from_lengths(
        np.bincount(text_idx, minlength=len(terms.counts))
    )
    return feature_idx[np.lexsort((feature_idx, text_idx))], bounds


def _select_features(
    sample_df: DataFrame, max_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the features most indicative of toxicity, sorted by hash, and their evidence."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, text_idx = _extract_features(split_terms(batch["text"]))
            toxic_hashes = hashes[
                batch["label"].to_numpy(zero_copy_only=False)[text_idx]
            ]
            unique_hashes, text_counts = np.unique(hashes, return_counts=True)
            toxic_counts = np.bincount(
                np.searchsorted(unique_hashes, toxic_hashes),
                minlength=len(unique_hashes),
            )
            yield pa.record_batch(
                {
                    "feature": unique_hashes.view(np.int64),
                    "texts": text_counts,
                    "toxic": toxic_counts,
                }
            )

    base_rate = sample_df.agg(avg(col("label").cast("int"))).first()[0] or 1.0
    toxic_count = col("toxic")
    toxic_rate = col("toxic") / col("texts")
    top_features = (
        map_slices(sample_df, count_features, "feature long, texts long, toxic long")
        .groupBy("feature")
        .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
        .filter((toxic_count >= _MIN_TOXIC_TEXTS) & (toxic_rate >= (1 + base_rate) / 2))
        .withColumn("evidence", toxic_count * log(toxic_rate / base_rate))
        .orderBy(desc("evidence"), "feature")
        .limit(max_features)
        .toArrow()
    )
    features = top_features["feature"].to_numpy().view(np.uint64)
    order = np.argsort(features)
    return features[order], top_features["evidence"].to_numpy()[order]


def _build_training_examples(sample_df: DataFrame, features: np.ndarray) -> DataFrame:
    """Return distinct pairs of `label` and feature indices (`held`), counted in `copies`."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature_idx, bounds = _find_feature_indices(
                features, split_terms(batch["text"])
            )
            feature_lists = pa.ListArray.from_arrays(
                bounds, feature_idx.astype(np.int32)
            )
            yield pa.record_batch({"label": batch["label"], "held": feature_lists})

    return _count_and_sort_rows(
        map_slices(sample_df, vectorize, "label boolean, held array<int>")
    )


def _build_counterfactual_pairs(
    sample_df: DataFrame, features: np.ndarray, swapper: IdentitySwapper
) -> DataFrame:
    """Return the feature indices `lost` and `gained` by identity swaps, counted in `copies`."""

    def compute_feature_diffs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {"lost": pa.list_(pa.int32()), "gained": pa.list_(pa.int32())}
        )
        texts = (text for batch in batches for text in batch["text"].to_pylist())
        for pairs in batched(
            chain.from_iterable(map(swapper.pairs, texts)), _PAIRS_PER_BATCH
        ):
            feature_idx, bounds = _find_feature_indices(
                features, split_terms(pa.array(chain.from_iterable(pairs)))
            )
            feature_sets = [
                set(feature_idx[start:end].tolist()) for start, end in pairwise(bounds)
            ]
            diffs = [
                {"lost": sorted(before - after), "gained": sorted(after - before)}
                for before, after in batched(feature_sets, 2)
            ]
            yield pa.RecordBatch.from_pylist(diffs, schema)

    return _count_and_sort_rows(
        map_slices(
            sample_df, compute_feature_diffs, "lost array<int>, gained array<int>"
        )
    )


def _count_and_sort_rows(df: DataFrame) -> DataFrame:
    """Count each distinct row and sort the result, so training is independent of partitioning."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies")).orderBy(*df.columns)
