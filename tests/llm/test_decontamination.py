from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from starkeep.llm.decontamination import (
    MatchingConfig,
    drop_contaminated,
    find_contamination,
)
from starkeep.llm.simhash import HammingIndex, window_simhashes
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)


def make_benchmark_df(spark, items):
    return create_literal_df(spark, items, "item_id long, text string")


def reference_similarity(item: str, text: str, start: int, num_words: int) -> float:
    def compute_shingle_weights(words):
        shingles = Counter(zip(words, words[1:], words[2:]))
        return {
            s: n * sum(min(len(word), 8) for word in s) for s, n in shingles.items()
        }

    item_weights = compute_shingle_weights(re.findall(r"\w+", item.lower()))
    window_weights = compute_shingle_weights(
        re.findall(r"\w+", text.lower())[start : start + num_words]
    )
    pairs = [
        (item_weights.get(s, 0), window_weights.get(s, 0))
        for s in item_weights.keys() | window_weights.keys()
    ]
    return sum(map(min, pairs)) / sum(map(max, pairs))


def test_prefix_sum_simhashes_match_per_window_computation():
    rng = np.random.default_rng(1)
    hashes = rng.integers(2**64, size=30_000, dtype=np.uint64)
    weights = rng.integers(1, 9, len(hashes)).astype(np.uint8)
    starts = rng.integers(23_000, size=60)
    ends = starts + rng.choice([1, 12, 6144], len(starts))
    for start, end, actual in zip(
        starts, ends, window_simhashes(hashes, weights, starts, ends)
    ):
        signs = [
            2 * (hashes[start:end] >> bit & 1).astype(int) - 1 for bit in range(64)
        ]
        assert actual == sum(
            1 << bit for bit in range(64) if signs[bit] @ weights[start:end] > 0
        )


@pytest.mark.parametrize("radius", [0, 4, 8])
def test_hamming_index_matches_brute_force_radius_search(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(2**64, size=200, dtype=np.uint64)
    noise = np.packbits(rng.random((20_000, 64)) < (radius + 0.5) / 64).view(np.uint64)
    probes = rng.choice(fingerprints, len(noise)) ^ noise
    actual = {
        pair
        for batch in HammingIndex(fingerprints, radius).search(probes)
        for pair in zip(*batch)
    }
    assert actual == set(
        zip(*np.nonzero(np.bitwise_count(probes[:, None] ^ fingerprints) <= radius))
    )


@pytest.mark.parametrize(
    "matching", [MatchingConfig(), MatchingConfig(radius=0, block_bytes=30_000)]
)
def test_finds_exact_matches_at_any_length_and_offset(spark, matching):
    items = {
        size: generate_prose(f"item {size}", size)
        for size in [*range(6, 80), 300, 8000]
    }
    cases = [(size, offset) for size in items for offset in range(12)]
    texts = [
        f"{generate_prose(n, offset)} {items[size].upper().replace(' ', ' ,\n')} {generate_prose(-n, n % 3 * 20)}"
        for n, (size, offset) in enumerate(cases)
    ]
    docs_df = documents(
        spark,
        enumerate([*texts, *(generate_prose(f"clean {n}", 300) for n in range(100))]),
    )
    matches_df = find_contamination(
        docs_df, make_benchmark_df(spark, items.items()), matching
    )
    assert_rows(
        matches_df,
        [(n, size, offset, size, 1.0) for n, (size, offset) in enumerate(cases)],
    )
    assert "Exchange" not in get_physical_plan(matches_df)


def test_finds_most_near_matches_and_reports_exact_similarity(spark):
    items = [generate_prose(f"item {n}", 20 + n % 40) for n in range(300)]
    texts = [
        f"{generate_prose(n, 50)} {replace_words(item, n, 1)} {generate_prose(-n)}"
        for n, item in enumerate(items)
    ]
    matches_df = find_contamination(
        documents(spark, enumerate(texts)), make_benchmark_df(spark, enumerate(items))
    )
    matches = matches_df.collect()
    assert len(matches) >= 0.9 * len(items)
    for doc_id, item_id, start, num_words, similarity in matches:
        assert doc_id == item_id
        assert (
            similarity
            == reference_similarity(items[item_id], texts[doc_id], start, num_words)
            < 1
        )


def test_reordered_words_match_only_with_unigram_shingles(spark):
    item = generate_prose("item", 8)
    docs_df = documents(spark, [(1, " ".join(reversed(item.split())))])
    benchmark_df = make_benchmark_df(spark, [(1, item)])
    assert find_contamination(docs_df, benchmark_df).isEmpty()
    assert (
        find_contamination(
            docs_df, benchmark_df, MatchingConfig(shingle_words=1)
        ).count()
        == 1
    )


def test_handles_edge_case_rows_and_empty_inputs(spark):
    item = generate_prose("item", 30)
    long_text = generate_prose("long", 200_000)
    benchmark_df = make_benchmark_df(
        spark, [(1, item), (1, item), (2, None), (3, "too short"), (None, item)]
    )
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "too short"),
        (3, "too short"),
        (4, long_text),
    ]
    docs_df = documents(
        spark,
        [*clean_rows, (5, f"{long_text} {item} {item}"), (None, item), (None, item)],
    )
    expected_matches = [(5, 200_000), (None, 0), (None, 0)]
    matches_df = find_contamination(docs_df, benchmark_df).select(
        "item_id", "doc_id", "first_word"
    )
    assert_rows(
        matches_df,
        [(item_id, *match) for item_id in (1, None) for match in expected_matches],
    )
    clean_df = drop_contaminated(
        with_conflicting_columns(docs_df, "item_id"), benchmark_df
    )
    assert_rows(
        clean_df, [(*row, *CONFLICTING_COLUMNS, "item_id") for row in clean_rows]
    )
    assert (
        drop_contaminated(docs_df, make_benchmark_df(spark, [])).count()
        == docs_df.count()
    )
    assert drop_contaminated(documents(spark, []), benchmark_df).collect() == []


@pytest.mark.parametrize(
    "setting", [{"radius": -1}, {"threshold": 0}, {"threshold": 80}, {"block_bytes": 0}]
)
def test_matching_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        MatchingConfig(**setting)
