from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm import ragged
from starkeep.llm.tasks import iter_slices
from starkeep.llm.words import split_terms, split_words
from tests.llm import by_hand

text_fragments = st.sampled_from(
    ["a", "A", "é", "É", "\0", "abcdefgh", " ", "\t", "\n", "\x1c", "\xa0"]
)
batches = st.lists(
    st.none() | st.lists(text_fragments, max_size=20).map("".join), max_size=6
)


@settings(max_examples=200)
@given(texts=batches)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    expected = [(text or "").encode().lower().split() for text in texts]
    actual = split_words(pa.array(texts, pa.string()))
    assert actual.counts.tolist() == [len(words) for words in expected]
    all_words = sum(expected, [])
    hashes = actual.hashes.tolist()
    assert len(set(all_words)) == len(set(hashes)) == len(set(zip(all_words, hashes)))


@settings(max_examples=200)
@given(texts=batches, size=st.integers(1, 5))
def test_shingle_set_overlap_matches_reference(texts, size):
    shingles = split_words(pa.array(texts, pa.string())).shingles(size)
    hashes, _, bounds = ragged.distinct(*shingles)
    expected = [by_hand.shingles(text, size) for text in texts]
    assert np.diff(bounds).tolist() == [len(shingle_set) for shingle_set in expected]
    assert len(set(hashes.tolist())) == len(set().union(*expected))


def test_terms_ignore_case_and_punctuation_in_any_script():
    terms = split_terms(pa.array(["“Élan”—VITAL,\xa0Дом (42)", "élan vital дом 42"]))
    assert terms.counts.tolist() == [4, 4]
    assert terms.hashes[:4].tolist() == terms.hashes[4:].tolist()


def test_slices_cover_batch_and_have_bounded_size():
    texts = pa.array([None, "x" * 3_000_000, *["y" * 1000] * 2000])
    chunks = [texts[batch_slice] for batch_slice in iter_slices(texts)]
    assert pa.concat_arrays(chunks) == texts and max(map(len, chunks)) < 500
    assert list(iter_slices(pa.array([], pa.string()))) == []
