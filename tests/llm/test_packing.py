from __future__ import annotations

import math
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starkeep.llm.bm25 import (
    NUM_TERM_BUCKETS,
    CorpusStatistics,
    InvertedIndex,
    TermCounts,
    get_term_buckets,
)
from starkeep.llm.packing import PackingConfig, assemble_sequences, pack_documents
from starkeep.llm.queries import tokenizer_file
from starkeep.llm.tokenizing import Encoder
from tests.comparing import assert_rows, collect_sorted
from tests.llm.by_hand import assert_packed
from tests.llm.corpus import documents, generate_prose, with_conflicting_columns

edge_case_fragments = st.sampled_from(
    [
        *" .,\n\t\r'\0\x1c\x85\xa0\u2003\u3000é²Ж中🙂7!",
        "  ",
        "'ll",
        "word",
        "<|endoftext|>",
    ]
)
batches = st.lists(
    st.none() | st.text() | st.lists(edge_case_fragments, max_size=25).map("".join),
    max_size=5,
)


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(tokenizer_file()).with_name(request.param).read_text()
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


def assert_same_ids(encoders, texts):
    encoder, tokenizer = encoders
    ids, bounds = encoder.encode(pa.array(texts, pa.string()))
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(bounds, bounds[1:])
    ] == expected


@settings(max_examples=300)
@given(texts=batches)
def test_token_ids_match_reference_tokenizer(encoders, texts):
    assert_same_ids(encoders, texts)


def test_token_ids_match_reference_for_full_vocabulary_and_unicode_range(encoders):
    tokens = encoders[1].decode_batch(
        [[token_id] for token_id in range(encoders[1].get_vocab_size())]
    )
    assert_same_ids(
        encoders, [*tokens, *(f"a{c}b 1{c} {c}{c}." for c in map(chr, range(0x500)))]
    )


def test_scores_match_bm25_formula():
    texts = ["a b b c", "b b b b d d", "a c e", "f", "", "c"]
    counts = TermCounts.of(pa.array(texts))
    term_freqs = [Counter(text.split()) for text in texts]
    corpus_stats = CorpusStatistics(
        6, 2.5, np.bincount(get_term_buckets(counts.terms), minlength=NUM_TERM_BUCKETS)
    )

    def bm25_weight(term, freqs):
        doc_freq = sum(term in other for other in term_freqs)
        idf = math.log(1 + (6 - doc_freq + 0.5) / (doc_freq + 0.5))
        return (
            idf
            * freqs[term]
            * 2.2
            / (freqs[term] + 1.2 * (0.25 + 0.75 * freqs.total() / 2.5))
        )

    expected = [
        sum(bm25_weight(term, freqs) for term in term_freqs[0]) for freqs in term_freqs
    ]
    assert InvertedIndex(counts, corpus_stats).scores(
        0, query_terms=9
    ) == pytest.approx(expected)


def test_packing_groups_documents_by_topic(spark):
    rng = np.random.default_rng(1)
    texts = {
        n: " ".join(f"the t{n % 10}w{word}" for word in rng.integers(40, size=12))
        for n in range(600)
    }
    packed_df = pack_documents(
        documents(spark, texts.items()), tokenizer_file(), PackingConfig(256)
    )
    topics_by_sequence = defaultdict(set)
    for piece in packed_df.collect():
        topics_by_sequence[piece.sequence_id].add(piece.doc_id % 10)
    assert sum(len(topics) == 1 for topics in topics_by_sequence.values()) > 0.9 * len(
        topics_by_sequence
    )


def test_edge_case_and_skewed_texts_round_trip_through_balanced_shards(spark):
    texts = {n: generate_prose(n if n % 3 else "hot", 60) for n in range(1500)}
    texts |= {
        -1: None,
        -2: "",
        None: "no id",
        -3: "<|endoftext|>",
        -4: generate_prose("long", 3000),
    }
    docs_df = with_conflicting_columns(documents(spark, texts.items()), "shard", "ids")
    config = PackingConfig(window=128, shard_bytes=100_000)
    packed_df = pack_documents(docs_df, tokenizer_file(), config)
    pieces = packed_df.collect()
    assert_packed(pieces, texts, config.window)

    shard_sizes = Counter(
        piece.sequence_id >> 32 for piece in pieces if piece.start == 0
    )
    assert len(shard_sizes) > 8 and max(shard_sizes.values()) < 1.5 * len(texts) / len(
        shard_sizes
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    assert sum(len(row.ids) < 4 * config.window for row in sequences.values()) <= len(
        shard_sizes
    )
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        assert sequence.ids[4 * piece.offset :].startswith(piece.ids)
        assert piece.offset in sequence.offsets
    assert_rows(
        pack_documents(docs_df.repartition(3), tokenizer_file(), config),
        collect_sorted(packed_df),
    )


def test_text_larger_than_shard_is_not_truncated(spark):
    texts = {1: generate_prose("long", 100_000)}
    config = PackingConfig(shard_bytes=1000)
    pieces = pack_documents(
        documents(spark, texts.items()), tokenizer_file(), config
    ).collect()
    assert_packed(pieces, texts, config.window)


@pytest.mark.parametrize("copies", [0, 3])
def test_packing_preserves_duplicate_rows(spark, copies):
    packed_df = pack_documents(documents(spark, [(1, None)] * copies), tokenizer_file())
    assert_rows(
        packed_df.select("doc_id", "length", "offset"),
        [(1, 1, n) for n in range(copies)],
    )


@pytest.mark.parametrize(
    "setting",
    [
        {"window": 0},
        {"shard_bytes": 0},
        {"query_terms": 0},
        {"end_id": -1},
        {"end_id": 2**32},
    ],
)
def test_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        PackingConfig(**setting)
