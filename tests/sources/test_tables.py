from __future__ import annotations

import pytest

from starkeep.errors import ConcurrentModification, SchemaMismatch
from starkeep.model import partition_by_pickup
from starkeep.sources.tables import NULL_PARTITION
from tests.building import make_trip, make_trips_df
from tests.comparing import assert_rows

JANUARY = make_trip(month=1)
FEBRUARY = make_trip(month=2)
UNDATED = make_trip(pickup_date=None)


@pytest.fixture
def monthly(spark, warehouse):
    trips_df = make_trips_df(spark, [JANUARY, FEBRUARY, UNDATED])
    return warehouse.curated.table_or_empty(
        "trips", trips_df.schema, partition_by_pickup("month")
    ).replace(trips_df)


def test_reading_one_partition_lists_only_its_files(monthly):
    assert monthly.version.partitions == {"2024-01-01", "2024-02-01", NULL_PARTITION}
    undated_df = monthly.read(partitions={NULL_PARTITION})
    assert len(undated_df.inputFiles()) == 1
    assert_rows(undated_df, [UNDATED])


def test_replacing_one_partition_preserves_other_partition_folders(spark, monthly):
    replaced = monthly.replace(
        make_trips_df(spark, [make_trip(1, month=2)]), {"2024-02-01"}
    )
    assert len(set(replaced.version.folders) & set(monthly.version.folders)) == 2
    assert_rows(replaced.read(), [JANUARY, make_trip(1, month=2), UNDATED])


def test_appends_avoid_rewrites_and_compaction_rewrites_only_fragmented_partitions(
    spark, monthly
):
    new_rows = [make_trip(i, month=1) for i in range(1, 7)]
    for row in new_rows:
        folders_before = monthly.version.folders
        monthly = monthly.append(make_trips_df(spark, [row]))
        assert monthly.version.folders[:-1] == folders_before
    compacted = monthly.compacted(max_folders=3)
    assert len(compacted.version.folders) == 3
    assert len(set(compacted.version.folders) & set(monthly.version.folders)) == 2
    assert_rows(compacted.read(), [JANUARY, FEBRUARY, UNDATED, *new_rows])


def test_rewrite_rebases_onto_append_but_conflicts_with_another_rewrite(
    spark, warehouse, monthly
):
    (table,) = warehouse.curated.commit(monthly)
    rewritten = table.compacted(max_folders=0)
    (table,) = warehouse.curated.commit(
        table.append(make_trips_df(spark, [make_trip(1)]))
    )
    (table,) = warehouse.curated.commit(rewritten.rebased(table))
    assert_rows(table.read(), [JANUARY, FEBRUARY, UNDATED, make_trip(1)])
    with pytest.raises(ConcurrentModification):
        rewritten.rebased(table)


def test_append_rejects_schema_mismatch(spark, monthly):
    with pytest.raises(SchemaMismatch, match="lacks column remark"):
        monthly.append(make_trips_df(spark, [JANUARY]).drop("remark"))
