"""Check the built-in queries on the sample corpus against SQL, plain Python or held-out labels."""

from __future__ import annotations

import hashlib
import html
import re
import zlib
from collections import Counter

import pytest

from starkeep.llm import queries
from starkeep.llm.packing import pack_documents
from tests.comparing import assert_matches_sql, assert_rows, read_rows
from tests.llm import by_hand


@pytest.fixture(scope="module")
def texts(larger_extract):
    return {
        row["doc_id"]: row["text"] for row in read_rows(larger_extract, "documents")
    }


@pytest.mark.parametrize(
    "query, label, folds, fold",
    [
        (queries.toxicity_scores, "toxic", 5, 0),
        (queries.quality_scores, "quality", 3, 1),
    ],
)
def test_classifiers_are_accurate_on_held_out_labels(
    spark, larger_extract, query, label, folds, fold
):
    scores = {row.doc_id: row for row in query(spark, larger_extract).collect()}
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % folds == fold)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        row
        for row in read_rows(larger_extract, "labels")
        if scores[row["doc_id"]].held_out
    ]
    assert sum(
        scores[row["doc_id"]].predicted == row[label] for row in held_out
    ) >= 0.94 * len(held_out)


def test_manifest_describes_balanced_shards(spark, larger_extract, texts):
    manifest_df = queries.balanced_shards(spark, larger_extract)
    expected = [
        (n, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for n, text in texts.items()
    ]
    assert_rows(manifest_df.select("doc_id", "size", "text_crc32"), expected)
    shard_sizes = Counter(row.shard for row in manifest_df.collect())
    assert (
        sorted(shard_sizes) == list(range(8))
        and max(shard_sizes.values()) - min(shard_sizes.values()) <= 1
    )


def test_detects_secrets_without_flagging_prose(spark, larger_extract, texts):
    for row in queries.secret_spans(spark, larger_extract).collect():
        expected = by_hand.find_known_secrets(texts[row.doc_id])
        kind_counts = Counter(s[0] for s in expected)
        serialized = ",".join("%s:%d:%d" % s for s in expected)
        assert row[1:4] == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == hashlib.sha256(serialized.encode()).hexdigest()
        random_ends = {int(end) for end in re.findall(r"random:\d+:(\d+)", row.spans)}
        assert {end for kind, _, end in expected if kind != "assign"} <= random_ends
        assert random_ends <= {end for _, _, end in expected}


def test_near_duplicates_match_brute_force_comparison(spark, larger_extract, texts):
    result_df = queries.near_duplicate_groups(spark, larger_extract).select(
        "doc_id", "component_id"
    )
    assert_rows(result_df, by_hand.connected_components(texts, 3, 85).items())


def test_exact_duplicates_match_sql(spark, larger_extract):
    result_df = queries.exact_duplicate_groups(spark, larger_extract)
    assert_matches_sql(result_df, larger_extract, queries.EQUAL_TEXTS_SQL)


def test_all_documents_are_packed_with_less_than_a_window_of_padding(
    spark, larger_extract, texts
):
    docs_df = queries.read_table(spark, larger_extract, "documents")
    pieces = pack_documents(docs_df, queries.tokenizer_file()).collect()
    by_hand.assert_packed(pieces, texts, 1024)
    assert (
        1024 * len({p.sequence_id for p in pieces}) - sum(p.length for p in pieces)
        < 1024
    )
    expected = [
        {**piece.asDict(), "ids_crc32": zlib.crc32(piece.ids)} for piece in pieces
    ]
    assert_rows(queries.packed_pieces(spark, larger_extract), expected)


def test_extracts_article_text_from_each_page(spark, larger_extract):
    expected = []
    for page in read_rows(larger_extract, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = [
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        ]
        text = "\n\n".join(filter(None, blocks))
        expected.append({**page, "text": text, "n_chars": len(text)})
    assert_rows(queries.page_texts(spark, larger_extract), expected)


def test_documents_containing_benchmark_items_are_flagged_as_leaks(
    spark, larger_extract, texts
):
    items = read_rows(larger_extract, "benchmark")
    expected = [
        (n, item["item_id"])
        for n in texts
        for item in items
        if item["text"] in texts[n]
    ]
    assert expected
    leaks_df = queries.benchmark_leaks(spark, larger_extract)
    assert_rows(leaks_df.select("doc_id", "item_id"), expected)
