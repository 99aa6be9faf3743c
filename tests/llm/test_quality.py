from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starkeep.llm.boosting import fit_boosted_trees
from starkeep.llm.quality import score_quality, text_statistics, train_quality
from tests.comparing import assert_rows
from tests.llm.corpus import (
    documents,
    make_labels_df,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)


def make_labelled_example(number: int) -> tuple[str, int]:
    """Return prose (label 1) or one of three kinds of synthetic low-quality text (label 0)."""
    words = generate_words(number, 20 + number % 200)
    low_quality_texts = [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(words[:2] * len(words)),
    ]
    return (
        (low_quality_texts[number % 3], 0)
        if number % 4 == 0
        else (generate_prose(number, len(words)), 1)
    )


@pytest.fixture(scope="module")
def forest(spark):
    texts, labels = zip(*map(make_labelled_example, range(300)))
    return train_quality(
        documents(spark, enumerate(texts)), make_labels_df(spark, enumerate(labels))
    )


def test_distinguishes_held_out_low_quality_text_from_prose(spark, forest):
    held_out = {number: make_labelled_example(number) for number in range(300, 500)}
    scored_df = score_quality(
        documents(spark, [(n, row[0]) for n, row in held_out.items()]), forest
    )
    assert (
        sum(row.predicted == held_out[row.doc_id][1] for row in scored_df.collect())
        >= 196
    )


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    rows = np.random.default_rng(1).normal(size=(3000, 4))
    labels = (rows[:, 0] > 0.3) ^ (rows[:, 2] > -0.2)
    forest = fit_boosted_trees(rows[:2000], labels[:2000])
    assert ((forest.predict(rows[2000:]) >= 0.5) == labels[2000:]).mean() > 0.97

    def predict_by_traversal(row):
        logit = forest.bias
        for features, thresholds, leaves in zip(
            forest.features, forest.thresholds, forest.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            logit += leaves[node - len(features)]
        return 1 / (1 + np.exp(-logit))

    assert forest.predict(rows[:50]) == pytest.approx(
        [predict_by_traversal(row) for row in rows[:50]]
    )


def test_text_statistics_are_independent_of_other_texts_in_batch():
    texts = ["go", "Go go go!\nab\nab", None, "ab", ""]
    batch_stats = text_statistics(pa.array(texts))
    for i, text in enumerate(texts):
        single_stats = text_statistics(pa.array([text], pa.string()))
        assert [v[0] for v in single_stats.values()] == pytest.approx(
            [v[i] for v in batch_stats.values()]
        )
    feature_names = (
        "stutter_share",
        "distinct_word_share",
        "repeated_line_share",
        "upper_case_share",
    )
    assert [batch_stats[name][1] for name in feature_names] == pytest.approx(
        [2 / 5, 3 / 5, 1 / 3, 1 / 15]
    )


def test_scores_edge_case_rows(spark, forest):
    rows = [
        (1, None),
        (2, ""),
        (None, "?"),
        (3, "x"),
        (3, "x"),
        (4, generate_prose("long", 200_000)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "score")
    scores = score_quality(docs_df, forest).select("doc_id", "score").collect()
    assert len(scores) == len(rows) and all(0 < score < 1 for _, score in scores)
    assert dict(scores)[1] == dict(scores)[2]
    assert score_quality(documents(spark, []), forest).collect() == []


def test_score_defaults_to_one_half_without_labels(spark):
    docs_df = documents(spark, [(1, "text")])
    assert_rows(
        score_quality(docs_df, train_quality(docs_df, make_labels_df(spark, []))),
        [(1, "text", 0.5, 1)],
    )
