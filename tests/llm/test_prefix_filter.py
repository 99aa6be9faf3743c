from __future__ import annotations

import random
from collections import defaultdict
from itertools import combinations

import pytest

from starkeep.llm.prefix_filter import group_by_rare_elements
from starkeep.sources.literal import create_literal_df
from tests.comparing import assert_rows


def group_sets(spark, sets, percent):
    rows = [(doc_id, sorted(elements)) for doc_id, elements in sets]
    sets_df = create_literal_df(spark, rows, "doc_id long, elements array<long>")
    return group_by_rare_elements(sets_df, percent)


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_every_similar_pair_shares_a_group(spark, percent):
    rng = random.Random(percent)
    # Sample small sets from overlapping ranges so that many pairs lie right at the threshold.
    ranges = [range(start, start + 10) for start in range(0, 500, 5) for _ in range(5)]
    sets = [
        (n % 450, set(rng.sample(values, rng.randint(7, 10))))
        for n, values in enumerate(ranges)
    ]
    sets += [*sets[:20], (900, set()), (901, set()), (902, {1}), (903, {1})]
    groups_by_doc = defaultdict(set)
    for group_id, doc_id, _ in group_sets(spark, sets, percent).collect():
        groups_by_doc[doc_id].add(group_id)
    similar_pairs = [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(sets, 2)
        if a != b and set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]
    assert len(similar_pairs) > 20 and all(
        groups_by_doc[a] & groups_by_doc[b] for a, b in similar_pairs
    )


def test_sets_sharing_a_template_are_grouped_only_if_similar(spark):
    sets = [
        (num_unique, {*range(80), *range(100 * num_unique, 101 * num_unique)})
        for num_unique in range(8, 20)
    ]
    assert_rows(
        group_sets(spark, sets, 80),
        [(8, num_unique, 80 + num_unique) for num_unique in range(8, 13)],
    )
    assert group_sets(spark, [], 80).isEmpty()
