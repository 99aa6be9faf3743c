"""All credentials in these tests are fake."""

from __future__ import annotations

import math
import random
import string

import pytest
from pyspark.sql.functions import lit

from starkeep.llm.markov import generate_seed_samples, train_randomness
from starkeep.llm.secret_scan import scan_secrets
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.by_hand import find_known_secrets
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_prose,
    with_conflicting_columns,
    generate_words,
)


@pytest.fixture(scope="module")
def model(spark):
    corpus_df = documents(spark, [(n, generate_prose(n, 300)) for n in range(100)])
    return train_randomness(generate_seed_samples(corpus_df))


def spans_by_text(spark, model, texts):
    scanned_df = scan_secrets(documents(spark, enumerate(texts)).repartition(4), model)
    return {
        row.text: [tuple(span) for span in row.secrets] for row in scanned_df.collect()
    }


def test_known_patterns_match_python_regex_reference(spark, model):
    fragments = [
        *(
            "password",
            "PassWD",
            "ſecret",
            "to\u212aen",
            "token",
            "API_KEY",
            "apikey",
            "AKIA",
        ),
        *("=", "=", ": ", " = ", '"', "'", " ", "\n", "🙂", "é", ".", "abc", "abcdef"),
        *("0123456789ab", "0123456789a", "ABCDEFGH", "2345678"),
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
    texts += ["token=token: abcdefg", f"token={'a' * 24}", "a" * 23, f"AKIA{'X' * 16}"]
    actual = spans_by_text(spark, model, texts)
    for text in texts:
        assert [
            span for span in actual[text] if span[0] != "random"
        ] == find_known_secrets(text)
    assert {span[0] for spans in actual.values() for span in spans} >= {
        "assign",
        "access",
        "hex",
    }


def test_assignment_span_includes_name_but_min_length_applies_to_value(spark, model):
    expected = {
        "🙂 Password: 'hunter2'": [("assign", 2, 20)],
        "password = abcde": [],
        f"token={'a' * 24}": [("assign", 0, 30), ("hex", 6, 30)],
    }
    actual = spans_by_text(spark, model, expected)
    for text, spans in expected.items():
        assert [span for span in actual[text] if span[0] != "random"] == spans


def test_distinguishes_held_out_keys_from_identifiers(spark, model):
    rng = random.Random(2)
    alphabet = string.ascii_letters + string.digits
    keys = ["".join(rng.choices(alphabet, k=rng.randint(16, 60))) for _ in range(300)]
    word_lists = [generate_words(f"name {n}", 8) for n in range(100)]
    identifiers = [
        name
        for words in word_lists
        for name in (
            "_".join(words),
            "".join(map(str.title, words)),
            "/".join(words) + "/2024",
        )
    ]
    actual = spans_by_text(
        spark, model, [f"é {token}," for token in keys + identifiers]
    )
    assert (
        sum(actual[f"é {key},"] == [("random", 2, 2 + len(key))] for key in keys) >= 297
    )
    assert sum(bool(actual[f"é {name},"]) for name in identifiers) <= 3


def test_log_likelihood_ratio_compares_smoothed_markov_chains(spark):
    samples = [("abab", True), ("aab", False), (None, True), ("ab", None), ("", False)]
    model = train_randomness(
        create_literal_df(spark, samples, "token string, random boolean")
    )
    ratio = spark.range(1).select(model.log_likelihood_ratio(lit("aba é"))).first()[0]
    random_likelihood = 2.5 / 42 * 1.5 / 41
    ordinary_likelihood = 1.5 / 42 * 0.5 / 40
    assert ratio == pytest.approx(
        math.log(random_likelihood / ordinary_likelihood), abs=0.01
    )


def test_detects_all_secrets_in_long_text(spark, model):
    text = "🙂 secret: hunter2 and " * 50_000
    assert spans_by_text(spark, model, [text])[text] == find_known_secrets(text)


def test_scans_edge_case_rows_without_python_udf_or_shuffle(spark, model):
    rows = [(1, None), (1, None), (None, "")]
    docs_df = with_conflicting_columns(documents(spark, rows), "secrets").coalesce(1)
    scanned_df = scan_secrets(docs_df, model)
    assert_rows(scanned_df, [(*row, *CONFLICTING_COLUMNS, []) for row in rows])
    assert not any(
        node in get_physical_plan(scanned_df)
        for node in ("Python", "Arrow", "Exchange")
    )


def test_model_trained_on_empty_corpus_adds_no_detections(spark):
    model = train_randomness(generate_seed_samples(documents(spark, [])))
    assert scan_secrets(documents(spark, []), model).collect() == []
    assert list(spans_by_text(spark, model, ["0f" * 12]).values()) == [[("hex", 0, 24)]]
