from __future__ import annotations

from starkeep.llm.sampling import bounded_sample, sample_labelled_texts
from tests.comparing import assert_rows, collect_sorted
from tests.llm.corpus import documents, make_labels_df


def test_sample_has_requested_size_and_is_independent_of_partitioning(spark):
    single_partition_df, multi_partition_df = (
        bounded_sample(spark.range(5000, numPartitions=n), "id", 50) for n in (1, 7)
    )
    assert len(collect_sorted(single_partition_df)) == 50 and collect_sorted(
        single_partition_df
    ) == collect_sorted(multi_partition_df)


def test_sample_excludes_incomplete_labels_and_duplicates(spark):
    docs_df = documents(
        spark, [(1, "a"), (1, "a"), (2, "a"), (3, None), (4, "b"), (None, "c")]
    )
    labels_df = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 1), (3, 0), (4, None), (None, 1), (9, 1)]
    )
    assert_rows(
        sample_labelled_texts(docs_df, labels_df, max_rows=10),
        [("a", True), ("", False)],
    )
