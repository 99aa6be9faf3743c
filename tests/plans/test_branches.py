from __future__ import annotations

import math
from collections import Counter

import pytest

from starkeep.errors import ConcurrentModification, StarkeepError
from starkeep.model import DIM_ZONE, FACT_TRIPS, STAR, TRIP_KEY
from starkeep.plans.branches import create_branch, promote_branch, sample_trips
from starkeep.quality.suites import ROW_COUNT
from starkeep.queries.branches import branch_sample
from tests.building import (
    seed_star_schema,
    write_suites,
    seed_trips,
    write_dimension_feed,
    suite,
    make_trip,
    make_trips_df,
)
from tests.comparing import assert_rows, read_rows, collect_sorted


def folders(namespace):
    return {
        name: table.version.folders for name, table in namespace.tables(STAR).items()
    }


def test_branch_shares_curated_files_and_cannot_be_created_twice(warehouse):
    seed_trips(warehouse, [make_trip()])
    branch = create_branch(warehouse, "rides", "main", [FACT_TRIPS.name])
    assert (
        branch.table(FACT_TRIPS.name).version
        == warehouse.curated.table(FACT_TRIPS.name).version
    )
    with pytest.raises(StarkeepError, match="exists already"):
        create_branch(warehouse, "rides", "main", [FACT_TRIPS.name])


def test_promotion_is_atomic_and_requires_all_merges_and_checks_to_succeed(warehouse):
    seed_star_schema(warehouse)
    lenient_suites = dict.fromkeys(STAR, suite())
    strict_suites = {
        **lenient_suites,
        FACT_TRIPS.name: suite((ROW_COUNT, {"max_value": 1})),
    }
    for name, suites in (
        ("strict", strict_suites),
        ("refused", lenient_suites),
        ("sound", lenient_suites),
    ):
        create_branch(warehouse, "rides", name)
        write_suites(warehouse, name, **suites)
    before = warehouse.curated.state()

    assert not promote_branch(warehouse, "rides", "strict").promoted
    write_dimension_feed(warehouse, DIM_ZONE, [(1, "one"), (1, "other")])
    assert not promote_branch(warehouse, "rides", "refused").promoted
    assert warehouse.curated.state() == before

    write_dimension_feed(warehouse, DIM_ZONE, [(1, "one")])
    assert promote_branch(warehouse, "rides", "sound").promoted
    assert warehouse.curated.state().number == before.number + 1
    assert folders(warehouse.curated) == folders(warehouse.branch("rides", "sound"))


def test_promotion_requires_overwrite_when_curated_zone_changed(spark, warehouse):
    seed_star_schema(warehouse)
    branch = create_branch(warehouse, "rides", "main")
    write_suites(warehouse, "main", **dict.fromkeys(STAR, suite()))
    curated = warehouse.curated
    curated.commit(
        curated.table(FACT_TRIPS.name).append(make_trips_df(spark, [make_trip(9)]))
    )
    before = curated.state()
    with pytest.raises(ConcurrentModification, match="curated fact_trips changed"):
        promote_branch(warehouse, "rides", "main")
    assert curated.state() == before

    assert promote_branch(warehouse, "rides", "main", overwrite=True).promoted
    assert promote_branch(warehouse, "rides", "main").promoted
    assert folders(curated) == folders(branch)


def test_sample_includes_all_rows_for_approximate_fraction_of_keys(
    spark, larger_extract
):
    def get_trip_key(row):
        return tuple(row[name] for name in TRIP_KEY)

    def count_by_month(keys):
        return Counter(key[1] and (key[1].year, key[1].month) for key in keys)

    table_names = [*FACT_TRIPS.feeds, FACT_TRIPS.name]
    rows = [
        {**row, "table_name": n}
        for n in table_names
        for row in read_rows(larger_extract, n)
    ]
    sample_df = branch_sample(spark, larger_extract)
    sampled_keys = {get_trip_key(row) for row in sample_df.collect()}
    all_keys = {get_trip_key(row) for row in rows}

    assert_rows(sample_df, [row for row in rows if get_trip_key(row) in sampled_keys])
    key_counts = [
        (count_by_month(sampled_keys)[month], total)
        for month, total in count_by_month(all_keys).items()
    ]
    for sampled_count, total in [*key_counts, (len(sampled_keys), len(all_keys))]:
        assert abs(sampled_count - 0.05 * total) <= 2 + 1.2 * math.sqrt(total)


def test_sampling_is_deterministic_by_key_and_seed(spark):
    rows = [make_trip(i) for i in range(200)]

    def collect_sample(rows, share=0.5, seed=1):
        return set(
            collect_sorted(sample_trips(make_trips_df(spark, rows), share, seed))
        )

    assert (
        collect_sample(rows[::2]) | collect_sample(rows[::-2])
        == collect_sample(rows)
        != collect_sample(rows, seed=2)
    )
    assert (len(collect_sample(rows, share=0)), len(collect_sample(rows, share=1))) == (
        0,
        200,
    )
