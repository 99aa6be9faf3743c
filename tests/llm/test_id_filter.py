from __future__ import annotations

import pytest

from starkeep.llm import id_filter
from starkeep.llm.id_filter import prefilter_by_ids, exclude_ids
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import CONFLICTING_COLUMNS, documents, with_conflicting_columns


@pytest.mark.parametrize(
    "max_bytes", [1 << 20, 64, 1], ids=["roomy", "overfull", "no filter"]
)
def test_exclude_ids_is_exact_for_any_filter_size(spark, monkeypatch, max_bytes):
    monkeypatch.setattr(id_filter, "_MAX_FILTER_BYTES", max_bytes)
    rows = [(doc_id, "text") for doc_id in [*range(500), 0, 1, None, None]]
    docs_df = with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id int, text string"), "possible"
    )
    for excluded_ids in ([*range(0, 500, 4), 0, None], range(1, 500, 4)):
        filtered_df = exclude_ids(
            docs_df, documents(spark, [(doc_id, None) for doc_id in excluded_ids])
        )
        assert_rows(
            filtered_df,
            [
                (*row, *CONFLICTING_COLUMNS, "possible")
                for row in rows
                if row[0] not in excluded_ids
            ],
        )


def test_exclude_ids_joins_few_full_document_rows(spark, monkeypatch):
    join_row_counts = []
    original_by_id = id_filter._by_id

    def spy_by_id(df, *args):
        if df.columns != ["doc_id"]:
            join_row_counts.append(df.count())
        return original_by_id(df, *args)

    monkeypatch.setattr(id_filter, "_by_id", spy_by_id)
    docs_df = spark.range(30_000).selectExpr("id AS doc_id", "'text' AS text")
    assert exclude_ids(docs_df, docs_df.filter("doc_id % 3 = 0")).count() == 20_000
    assert sum(join_row_counts) < 150


def test_prefilter_keeps_all_matches_and_few_false_positives(spark, as_if_large):
    docs_df = spark.range(30_000).selectExpr("id AS doc_id", "'text' AS text")
    prefiltered_df = prefilter_by_ids(docs_df, docs_df.filter("doc_id < 10000"))
    assert (
        prefiltered_df.filter("doc_id < 10000").count()
        == 10_000
        > prefiltered_df.count() - 100
    )
    assert "hashpartitioning" not in get_physical_plan(prefiltered_df)
