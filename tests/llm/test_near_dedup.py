from __future__ import annotations

import random

import numpy as np
import pytest

from starkeep.llm import near_dedup, ragged
from starkeep.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from starkeep.llm.sketching import band_keys, similarity_sketches
from tests.comparing import assert_rows
from tests.llm import by_hand
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_words,
    generate_prose,
    with_conflicting_columns,
)


def make_sketch_pairs(
    union_size: int, intersection_size: int, size: int, pairs: int = 400
):
    """Return similarity sketches for random sets and for a subset of each."""
    elements = (
        np.random.default_rng(union_size)
        .integers(2**63, size=(pairs, union_size))
        .astype(np.uint64)
    )
    return [
        similarity_sketches(
            elements[:, :n].ravel(), ragged.bounds_from_lengths(np.full(pairs, n)), size
        )
        for n in (union_size, intersection_size)
    ]


@pytest.mark.parametrize("union", [5, 50, 2000])
def test_sketches_estimate_similarity_at_least_as_well_as_minhash(union):
    full_sketches, subset_sketches = make_sketch_pairs(union, union * 4 // 5, size=120)
    estimates = (full_sketches == subset_sketches).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.8, abs=0.01)
    assert estimates.var() < 1.15 * 0.8 * 0.2 / 120


def test_single_element_fills_every_sketch_coordinate():
    sketches = similarity_sketches(
        np.arange(300, dtype=np.uint64), np.arange(301), size=24
    )
    assert len(np.unique(sketches)) == sketches.size


@pytest.mark.parametrize("union", [5, 500])
def test_pairs_at_threshold_share_an_lsh_band(union):
    similarity = SimilarityConfig()
    sketch_pairs = make_sketch_pairs(
        union, union * 4 // 5, similarity.bands * 6, pairs=2000
    )
    full_keys, subset_keys = (
        band_keys(sketches, similarity.band_rows) for sketches in sketch_pairs
    )
    assert (full_keys == subset_keys).any(axis=1).all()


def make_near_duplicate_corpus() -> dict[int, str | None]:
    """Build a corpus with clusters of texts above and below the similarity threshold.

    Also includes a chain of successive edits, texts that share a passage, and edge cases.
    """
    texts = [
        None,
        "",
        " \n",
        "one",
        "ONE",
        "one two",
        "one\ttwo ",
        "É",
        "é",
        "a a a a",
        "a a a",
    ]
    for cluster in range(4):
        base = generate_prose(cluster, 100)
        texts += [replace_words(base, (cluster, n), n % 4) for n in range(20)]
        texts += [replace_words(texts[-1 - n], n, 1) for n in range(20)]
    for step in range(25):
        texts.append(replace_words(texts[-1], f"chain {step}", 1))
    texts += [
        f"{generate_prose('passage', 60)} {generate_prose(f'own {n}', 4 + n)}"
        for n in range(30)
    ]
    numbers = [str(number) for number in range(102)]
    texts += [" ".join(numbers[:count]) for count in (102, 87, 74)]
    return dict(zip(random.Random(1).sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        SimilarityConfig(3, 85),
        SimilarityConfig(3, 85, band_rows=2, block_places=3),
    ],
    ids=["default", "three words", "tiny blocks"],
)
def test_matches_brute_force_comparison(spark, as_if_large, similarity):
    texts = make_near_duplicate_corpus()
    shingle_size = similarity.shingle_words
    expected = [
        (
            doc_id,
            len(by_hand.shingles(texts[doc_id], shingle_size)),
            component_id,
            doc_id == component_id,
        )
        for doc_id, component_id in by_hand.connected_components(
            texts, shingle_size, similarity.percent
        ).items()
    ]
    assert_rows(
        find_near_duplicates(documents(spark, texts.items()), similarity), expected
    )


@pytest.fixture
def sizes(monkeypatch) -> list[int]:
    """Record the number of texts in each verified tile."""
    tile_sizes = []
    original_verify = near_dedup._verify

    def verify_spy(tiles_df, *args):
        tile_sizes.extend(
            size for _, size in tiles_df.groupBy("tile").count().collect()
        )
        return original_verify(tiles_df, *args)

    monkeypatch.setattr(near_dedup, "_verify", verify_spy)
    return tile_sizes


def test_large_cluster_is_verified_in_small_tiles_with_linear_work(spark, sizes):
    base = generate_prose("family", 200)
    docs_df = documents(
        spark, [(n, replace_words(base, n, n % 2)) for n in range(4000)]
    )
    result_df = find_near_duplicates(docs_df, SimilarityConfig(block_places=32))
    assert_rows(result_df.groupBy("component_id").count(), [(0, 4000)])
    # Each of the 2,000 distinct texts is in only a few groups. Comparing all block pairs
    # would replicate each text 63 times.
    assert max(sizes) < 2 * 32 and sum(sizes) < 5 * 2000


def test_pages_sharing_a_template_are_distinguished_with_linear_work(spark, sizes):
    template = generate_prose("template", 104)
    page_ids = range(3000)
    # Any two pages share 100 of 130 shingles, just below the threshold.
    # Every tenth page has a near duplicate.
    texts = {n: f"{template} page{n} {generate_prose(n, 14)}" for n in page_ids}
    duplicates = {n + 10_000: f"{texts[n]} again" for n in page_ids[::10]}
    result_df = find_near_duplicates(
        documents(spark, (texts | duplicates).items()),
        SimilarityConfig(block_places=16),
    )
    assert_rows(
        result_df.select("doc_id", "component_id"),
        [(n, n % 10_000) for n in texts | duplicates],
    )
    # Comparing all block pairs would replicate each text 200 times for the largest group alone.
    assert sum(sizes) < 10 * len(texts | duplicates)


def test_deduplication_handles_edge_case_rows(spark):
    long_text = generate_prose("long", 100_000)
    retained_rows = [
        (1, long_text),
        (3, None),
        (4, None),
        (5, "twice"),
        (5, "twice"),
        (None, "twice"),
    ]
    dropped_rows = [(2, replace_words(long_text, 1, 500)), (6, "Twice")]
    retained_rows.append(
        (7, long_text[: len(long_text) // 2] + generate_prose("other end", 50_000))
    )
    docs_df = with_conflicting_columns(
        documents(spark, retained_rows + dropped_rows), "kept"
    )
    assert_rows(
        drop_near_duplicates(docs_df),
        [(*row, *CONFLICTING_COLUMNS, "kept") for row in retained_rows],
    )
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "setting",
    [
        {"band_rows": 0},
        {"block_places": 0},
        {"miss_probability": 0},
        {"miss_probability": 1},
    ],
)
def test_config_rejects_invalid_settings(setting):
    with pytest.raises(ValueError):
        SimilarityConfig(**setting)
