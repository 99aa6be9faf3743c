from __future__ import annotations

from datetime import date

import pytest

from starkeep.errors import ConcurrentModification, StarkeepError
from starkeep.model import FACT_TRIPS
from starkeep.plans.branches import create_branch
from starkeep.plans.maintenance import backfill_month, partition_fact
from starkeep.plans.merge_back import compare_branch, merge_back, trace_origins
from starkeep.plans.refresh import refresh_table
from tests.building import seed_trips, make_trip, make_trips_df
from tests.comparing import assert_rows

# Each case lists the passenger counts of one key's rows: (base, branch, curated, merged).
CASES = [
    ([1], [1], [1], [1]),
    ([1], [None], [1], [None]),
    ([1], [1], [2], [2]),
    ([1], [2], [2], [2]),
    ([1, 1], [1], [1, 1], [1]),
    ([1], [], [1], []),
    ([], [2, 2], [], [2, 2]),
    ([1], [2], [3], [3]),
    ([1], [], [3], [3]),
    ([1], [2], [], []),
]


def make_merge_side(side_index, case_indices=range(len(CASES)), **overrides):
    return [
        make_trip(
            case_index, vendor_id=None, passenger_count=passenger_count, **overrides
        )
        for case_index in case_indices
        for passenger_count in CASES[case_index][side_index]
    ]


def test_merge_preserves_changes_from_both_sides_and_reports_conflicts(
    spark, warehouse, any_size
):
    seed_trips(warehouse, make_merge_side(0))
    branch = create_branch(warehouse, "rides", "fix", [FACT_TRIPS.name])
    for side_index, namespace in ((1, branch), (2, warehouse.curated)):
        namespace.save(
            FACT_TRIPS.name,
            make_trips_df(spark, make_merge_side(side_index)),
            FACT_TRIPS.kind,
        )
    before = branch.state()
    expected_conflicts = make_merge_side(1, [7, 8, 9], side="branch") + make_merge_side(
        2, [7, 8, 9], side="curated"
    )
    for _ in range(2):
        merged, conflicts = merge_back(warehouse, "rides", "fix")
        assert_rows(merged.read(), make_merge_side(3))
        assert_rows(conflicts.read(), expected_conflicts)
    assert branch.state() == before


def test_partitions_unchanged_on_branch_are_not_rewritten(warehouse):
    seed_trips(warehouse, [make_trip(month=1), make_trip()], [make_trip(1)])
    january_folder, _ = partition_fact(warehouse).version.folders
    create_branch(warehouse, "rides", "fix", [FACT_TRIPS.name])
    backfill_month(warehouse, date(2024, 3, 1), "rides", "fix")
    merged, _ = merge_back(warehouse, "rides", "fix")
    assert january_folder in merged.version.folders
    assert_rows(merged.read(), [make_trip(month=1), make_trip(1)])


def test_rejects_branch_without_merge_base(warehouse):
    with pytest.raises(StarkeepError, match="didn't start from"):
        merge_back(warehouse, "rides", "unknown")


def test_traces_origins_in_unchanged_updated_backfilled_and_new_partitions(
    warehouse, any_size
):
    unchanged = [make_trip(month=1), make_trip(month=2), make_trip(pickup_date=None)]
    incoming = [
        make_trip(1, month=2, passenger_count=2),
        make_trip(month=5),
        make_trip(1, pickup_date=None),
    ]
    stored = [*unchanged, make_trip(1, month=2), make_trip(), make_trip()]
    seed_trips(warehouse, stored, [*incoming, make_trip(), make_trip(1)])
    partition_fact(warehouse)
    create_branch(warehouse, "rides", "fix", [FACT_TRIPS.name])
    backfill_month(warehouse, date(2024, 3, 1), "rides", "fix")
    refresh_table(warehouse, FACT_TRIPS)
    comparison = compare_branch(warehouse, "rides", "fix")
    assert comparison.partitions == {"2024-03-01"}
    merged, _ = merge_back(warehouse, "rides", "fix", compared=comparison)
    rows_by_origin = {
        "base": unchanged,
        "curated": incoming,
        "branch": [make_trip()],
        "both": [make_trip(1)],
    }
    expected = [
        {**row, "origin": origin}
        for origin, rows in rows_by_origin.items()
        for row in rows
    ]
    assert_rows(trace_origins(merged, comparison), expected)


def test_stale_comparison_raises_and_preserves_curated_changes(spark, warehouse):
    seed_trips(warehouse, [make_trip()])
    branch = create_branch(warehouse, "rides", "fix", [FACT_TRIPS.name])
    branch.save(FACT_TRIPS.name, make_trips_df(spark, [make_trip(1)]), FACT_TRIPS.kind)
    comparison = compare_branch(warehouse, "rides", "fix")
    warehouse.curated.save(
        FACT_TRIPS.name, make_trips_df(spark, [make_trip(2)]), FACT_TRIPS.kind
    )
    with pytest.raises(ConcurrentModification):
        merge_back(warehouse, "rides", "fix", compared=comparison)
    assert_rows(warehouse.curated.table(FACT_TRIPS.name).read(), [make_trip(2)])
