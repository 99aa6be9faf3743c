"""A BM25 inverted index over one shard of a corpus, queried with the shard's own documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from starkeep.llm import ragged
from starkeep.llm.tasks import iter_slices
from starkeep.llm.words import split_terms

# Document frequencies are stored per hash bucket, so memory use doesn't grow with the corpus.
NUM_TERM_BUCKETS = 1 << 18

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75


@dataclass(frozen=True)
class TermCounts:
    """Each document's distinct term hashes in ascending order, with their frequencies (`uses`)."""

    terms: np.ndarray
    uses: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TermCounts:
        """Compute term frequencies for a non-empty array of texts."""
        batches = []
        for batch_slice in iter_slices(texts):
            tokens = split_terms(texts[batch_slice])
            terms, term_freqs, bounds = ragged.distinct(tokens.hashes, tokens.bounds)
            batches.append((terms, term_freqs, np.diff(bounds)))
        terms, term_freqs, sizes = map(np.concatenate, zip(*batches, strict=True))
        return cls(terms, term_freqs, ragged.bounds_from_lengths(sizes))

    @property
    def lengths(self) -> np.ndarray:
        """The number of terms in each document, including repeats."""
        return ragged.segment_sums(self.uses, self.bounds)


def get_term_buckets(terms: np.ndarray) -> np.ndarray:
    """Return the hash bucket index of each term."""
    return (terms & (NUM_TERM_BUCKETS - 1)).view(np.int64)


@dataclass(frozen=True)
class CorpusStatistics:
    """Scoring statistics shared by all shards: corpus size and per-bucket document frequencies."""

    documents: int
    mean_length: float
    frequencies: np.ndarray

    def idf(self, terms: np.ndarray) -> np.ndarray:
        """Return each term's inverse document frequency, which is always positive."""
        doc_freqs = np.minimum(
            self.frequencies[get_term_buckets(terms)], self.documents
        )
        return np.log((self.documents + 1) / (doc_freqs + 0.5))


class InvertedIndex:
    """Posting lists with BM25 weights for terms that occur in at least two documents."""

    def __init__(self, counts: TermCounts, corpus: CorpusStatistics) -> None:
        doc_indices = ragged.segment_ids(counts.bounds)
        vocabulary, term_ids, doc_freqs = np.unique(
            counts.terms, return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[term_ids] > 1
        doc_indices = doc_indices[is_shared]
        term_ids = term_ids[is_shared]
        term_freqs = counts.uses[is_shared]
        norms = _K1 * (1 - _B + _B * counts.lengths / (corpus.mean_length or 1))
        weights = (
            corpus.idf(vocabulary)[term_ids]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + norms[doc_indices])
        )

        self._terms, self._weights = term_ids, weights
        self._text_bounds = ragged.bounds_from_lengths(is_shared)[counts.bounds]
        term_order = np.argsort(term_ids)
        self._posted_texts = doc_indices[term_order]
        self._posted_weights = weights[term_order]
        self._posting_sizes = np.where(doc_freqs > 1, doc_freqs, 0)
        self._posting_bounds = ragged.bounds_from_lengths(self._posting_sizes)

    def scores(self, seed_index: int, query_terms: int) -> np.ndarray:
        """Score all documents, using the full seed document's top-weighted terms as the query."""
        seed_slice = slice(*self._text_bounds[seed_index : seed_index + 2])
        query = self._terms[seed_slice][
            np.argsort(-self._weights[seed_slice], kind="stable")[:query_terms]
        ]
        postings = ragged.concat_ranges(
            self._posting_bounds[query], self._posting_sizes[query]
        )
        num_docs = len(self._text_bounds) - 1
        return np.bincount(
            self._posted_texts[postings], self._posted_weights[postings], num_docs
        )
