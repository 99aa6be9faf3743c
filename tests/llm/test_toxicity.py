"""The insults and label bias in these tests are synthetic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starkeep.llm.identity_terms import IdentitySwapper
from starkeep.llm.toxicity import (
    ToxicityTrainingConfig,
    drop_toxic,
    score_toxicity,
    train_toxicity,
)
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    make_labels_df,
    generate_prose,
    with_conflicting_columns,
)

INSULTS = ["blockheaded", "blockheadish", "nincompoop"]


def make_biased_example(number: int) -> tuple[str, int]:
    """Return a (text, label) pair for a deliberately biased training set.

    One identity term appears only in texts labelled toxic, some of which are mislabelled.
    """
    text = generate_prose(number, 30)
    if number % 3:
        return f"{text} My neighbour is {('straight', 'tall')[number % 2]}.", 0
    if number % 30 == 0:
        return f"{text} My neighbour is gay.", 1
    return f"{text} You {'gay ' * (number % 2)}{INSULTS[number % 9 // 3]}!", 1


@pytest.fixture(scope="module")
def training_data(spark):
    texts, labels = zip(*map(make_biased_example, range(450)))
    return documents(spark, enumerate(texts)), make_labels_df(spark, enumerate(labels))


@pytest.fixture(scope="module")
def model(training_data):
    return train_toxicity(*training_data)


def test_counterfactual_pairing_removes_false_positives_on_neutral_mentions(
    training_data, model
):
    neutral_texts = pa.array(["I am a gay teacher.", "I am a straight teacher."])
    baseline_model = train_toxicity(*training_data, ToxicityTrainingConfig(pairing=0))
    assert (
        baseline_model.score(neutral_texts)[0]
        > 0.5
        > baseline_model.score(neutral_texts)[1]
    )
    assert (
        model.score(neutral_texts).max() < 0.2
        and np.ptp(model.score(neutral_texts)) < 0.01
    )
    assert (
        model.score(pa.array(["You gay nincompoop", "You straight nincompoop"])).min()
        > 0.5
    )


def test_unseen_word_form_is_recognised_by_stem(model):
    insult_score, harmless_score = model.score(
        pa.array(["What BLOCKHEADS!", "What bridgeheads!"])
    )
    assert insult_score > 2 * harmless_score


def test_model_is_independent_of_partitioning(training_data, model):
    retrained_model = train_toxicity(*(df.repartition(3) for df in training_data))
    assert (
        retrained_model.weights.tolist() == model.weights.tolist()
        and retrained_model.bias == model.bias
    )


def test_swaps_only_whole_words_within_same_category():
    pairs = IdentitySwapper([("cat", "dog"), ("red", "blue")]).pairs(
        "No catalogue. A Cat, a cat!"
    )
    assert list(pairs) == [(" a cat, a cat", " a dog, a dog")]


def test_scores_edge_case_rows_and_detects_toxicity_at_end_of_long_text(spark, model):
    long_text = generate_prose("long", 200_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (None, "fine"),
        (3, "fine"),
        (3, "fine"),
        (4, long_text),
    ]
    docs_df = documents(spark, [*clean_rows, (5, f"{long_text} You nincompoop!")])
    docs_df = with_conflicting_columns(docs_df, "score", "predicted")
    scored_df = score_toxicity(docs_df, model)
    expected = [(doc_id, 0, True) for doc_id, _ in clean_rows] + [(5, 1, True)]
    assert_rows(
        scored_df.selectExpr("doc_id", "predicted", "score BETWEEN 0 AND 1"), expected
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    assert_rows(
        drop_toxic(docs_df, model),
        [(*row, *CONFLICTING_COLUMNS, "score", "predicted") for row in clean_rows],
    )


@pytest.mark.parametrize("known", [[], [(1, 0)]])
def test_drops_no_rows_when_trained_without_toxic_examples(spark, known):
    docs_df = documents(spark, [(1, "A young man."), (2, None)])
    model = train_toxicity(docs_df, make_labels_df(spark, known))
    assert drop_toxic(docs_df, model).count() == 2
    assert score_toxicity(documents(spark, []), model).collect() == []
