"""Classify text quality with gradient-boosted trees over document-level features.

The features are vocabulary-independent, so one model covers all languages that separate words
with spaces.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starkeep.llm import ragged
from starkeep.llm.boosting import BoostingConfig, BoostedTrees, fit_boosted_trees
from starkeep.llm.sampling import sample_labelled_texts
from starkeep.llm.tasks import map_slices, with_scores
from starkeep.llm.words import split_lines, split_words, encode_utf8

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode(),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\r\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "symbol": b"#$%&*+<=>@\\^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 30_000,
    config: BoostingConfig = BoostingConfig(),
) -> BoostedTrees:
    """Train on at most `max_rows` documents found in `labels` (`doc_id`, `label`; 1 means good).

    Features are computed on the executors, so the texts are never collected to the driver.
    With no labelled documents, the model scores every text 0.5.
    """

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {**text_statistics(batch["text"]), "label": batch["label"]}
            )

    feature_names = list(text_statistics(pa.array([""])))
    schema = ", ".join([*(f"{name} double" for name in feature_names), "label boolean"])
    sample = map_slices(
        sample_labelled_texts(docs, labels, max_rows), extract_features, schema
    ).toArrow()
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    features = np.column_stack([sample[name].to_numpy() for name in feature_names])
    return fit_boosted_trees(features, sample["label"].to_numpy(), config)


def score_quality(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add `score` (0 to 1, higher is better) and `predicted` (1 if `score` >= 0.5) to each row.

    Scores depend only on the full text; null is treated as empty. No shuffle is required.
    Duplicate rows are preserved, and existing columns with the output names are replaced.
    """

    def score_batch(texts: pa.Array) -> np.ndarray:
        return model.predict(np.column_stack(list(text_statistics(texts).values())))

    return with_scores(docs, score_batch)


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return length, character, word and repetition features by name. All are 0 for empty text."""
    return {
        **_byte_statistics(texts),
        **_word_statistics(texts),
        **_line_statistics(texts),
    }


def _byte_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = encode_utf8(texts)
    bin_indices = 256 * ragged.segment_ids(bounds) + np.frombuffer(data, np.uint8)
    counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    freqs = _safe_ratio(counts, np.diff(bounds)[:, None])
    return {
        "log_bytes": np.log1p(np.diff(bounds)),
        "byte_entropy": -(freqs * np.log2(np.where(counts, freqs, 1))).sum(axis=1),
        **{
            f"{name}_share": freqs[:, list(values)].sum(axis=1)
            for name, values in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    _, word_freqs, vocab_bounds = ragged.distinct(words.hashes, words.bounds)
    trigrams, trigram_bounds = words.shingles(3)
    repeats_previous = np.append(False, np.diff(words.hashes, append=np.uint64(0)) == 0)
    repeats_previous[words.bounds] = False

    def mean_per_word(values: np.ndarray) -> np.ndarray:
        return _safe_ratio(ragged.segment_sums(values, words.bounds), words.counts)

    return {
        "log_words": np.log1p(words.counts),
        "mean_word_bytes": mean_per_word(words.lengths),
        "short_word_share": mean_per_word(words.lengths <= 3),
        "long_word_share": mean_per_word(words.lengths >= 15),
        "stutter_share": mean_per_word(repeats_previous),
        "distinct_word_share": _safe_ratio(np.diff(vocab_bounds), words.counts),
        "top_word_share": _safe_ratio(
            ragged.segment_reduce(np.maximum, word_freqs, vocab_bounds), words.counts
        ),
        "repeated_triple_share": _duplicate_ratio(trigrams, trigram_bounds),
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines = split_lines(texts)
    return {
        "mean_line_bytes": _safe_ratio(
            ragged.segment_sums(lines.lengths, lines.bounds), lines.counts
        ),
        "short_line_share": _safe_ratio(
            ragged.segment_sums(lines.lengths < 30, lines.bounds), lines.counts
        ),
        "repeated_line_share": _duplicate_ratio(lines.hashes, lines.bounds),
    }


def _duplicate_ratio(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    _, _, distinct_bounds = ragged.distinct(hashes, bounds)
    return _safe_ratio(np.diff(bounds - distinct_bounds), np.diff(bounds))


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
