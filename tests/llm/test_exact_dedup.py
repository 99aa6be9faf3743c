from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starkeep.llm import golomb
from starkeep.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from starkeep.llm.fingerprint_exchange import mark_duplicate_candidates, encode_messages
from tests.comparing import assert_rows
from tests.llm.by_hand import normalise_text
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_prose,
    with_conflicting_columns,
)

LONG_TEXT = generate_prose("long", 100_000)
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t",
    "a b",
    "a \r\n\v\fb",
    " a b",
    "ab",
    "A b",
    "a\xa0b",
    "a\x1cb",
    "🙂",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    LONG_TEXT,
    LONG_TEXT,
    LONG_TEXT + "!",
    *(generate_prose(n % 40 if n % 3 else 0, 9) for n in range(90)),
]
ROWS = [
    *enumerate(TEXTS[::-1], start=-5),
    (7, TEXTS[-13]),
    (None, "a b"),
    (None, "no id"),
]


def find_matching_ids(text):
    return [
        doc_id
        for doc_id, other_text in ROWS
        if normalise_text(other_text) == normalise_text(text)
    ]


def min_id(ids):
    return min((doc_id for doc_id in ids if doc_id is not None), default=None)


@settings(max_examples=200)
@given(numbers=st.lists(st.integers(0, 2**60) | st.integers(0, 5)).map(sorted))
def test_golomb_encoding_round_trips(numbers):
    assert golomb.decode(golomb.encode(np.array(numbers, np.int64))).tolist() == numbers


def test_messages_use_under_twelve_bits_per_distinct_fingerprint():
    fingerprints = np.append(
        np.random.default_rng(1).integers(10**7, size=10_000), [7] * 5_000
    )
    batch = pa.record_batch(
        {"sender": np.zeros(len(fingerprints), np.int32), "print": fingerprints}
    )
    (messages,) = encode_messages([batch], span=2_500_000)
    payloads = [
        payload.as_py()
        for name in ("prints", "repeated", "extra")
        for payload in messages[name]
    ]
    assert len(messages) == 4 and 8 * sum(map(len, payloads)) < 12 * 10_000


def test_candidates_include_all_duplicates_and_few_false_positives(spark):
    docs_df = spark.range(20_000, numPartitions=7).selectExpr(
        "string(id % 19000) AS text"
    )
    marked_df = mark_duplicate_candidates(
        docs_df, docs_df["text"], false_suspicion=0.01
    )
    candidates = [int(row.row.text) for row in marked_df.filter("suspect").collect()]
    assert sum(value < 1000 for value in candidates) == 2000
    assert 0 < sum(value >= 1000 for value in candidates) < 0.02 * 18_000


@pytest.mark.parametrize("false_suspicion", [0.001, 50], ids=["usual", "all collide"])
def test_matches_brute_force_text_comparison(spark, as_if_large, false_suspicion):
    expected = []
    ids_by_text = {text: find_matching_ids(text) for _, text in ROWS}
    for doc_id, text in ROWS:
        ids = ids_by_text[text]
        digest = hashlib.sha256(normalise_text(text).encode()).hexdigest()
        expected.append((doc_id, min_id(ids), len(ids), doc_id == min_id(ids), digest))
    docs_df = with_conflicting_columns(documents(spark, ROWS), "kept")
    assert_rows(find_exact_duplicates(docs_df, false_suspicion), expected)


@pytest.mark.parametrize("partitions", [1, 40], ids=["one partition", "some empty"])
def test_keeps_one_unchanged_row_per_duplicate_group(spark, partitions):
    docs_df = with_conflicting_columns(documents(spark, ROWS)).repartition(
        partitions, "doc_id"
    )
    expected = {
        (*row, *CONFLICTING_COLUMNS)
        for row in ROWS
        if row[0] == min_id(find_matching_ids(row[1]))
    }
    assert_rows(drop_exact_duplicates(docs_df), expected)


def test_empty_input_returns_no_rows_and_preserves_schema(spark):
    docs_df = documents(spark, [])
    assert (
        find_exact_duplicates(docs_df).collect()
        == drop_exact_duplicates(docs_df).collect()
        == []
    )
    assert drop_exact_duplicates(docs_df).dtypes == docs_df.dtypes
