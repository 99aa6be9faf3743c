from __future__ import annotations

import os
from pathlib import Path

import pytest

from starkeep.model import partition_by_pickup
from starkeep.sources.catalog import Catalog, schema_name
from starkeep.sources.warehouse import Warehouse
from tests.building import make_trip, make_trips_df
from tests.comparing import assert_rows


def test_branches_with_similar_names_get_different_schemas():
    assert schema_name("rides", "main") == "data_quality_rides_main"
    names = [("r", branch) for branch in ("dev-a", "dev_a", "dev0a", "Dev-a", "dev.a")]
    names += [("r_dev", "a"), ("R", "dev0a")]
    assert len({schema_name(*name).lower() for name in names}) == len(names)


@pytest.mark.parametrize("partitioning", [None, partition_by_pickup("month")])
def test_snapshot_changes_only_when_republished(spark, warehouse, partitioning):
    branch = warehouse.branch("rides", "main")
    catalog = Catalog(warehouse, "rides", "main")
    initial_rows = [make_trip(month=1), make_trip(month=2), make_trip(pickup_date=None)]
    table = branch.table_or_empty(
        "trips", make_trips_df(spark, []).schema, partitioning
    )
    name = catalog.publish(table)
    assert_rows(spark.table(name), [])

    (table,) = branch.commit(table.replace(make_trips_df(spark, initial_rows)))
    catalog.publish(table)
    (table,) = branch.commit(table.append(make_trips_df(spark, [make_trip(1)])))
    assert_rows(spark.sql(f"SELECT * FROM {name}"), initial_rows)

    files_before = set(Path(warehouse.root).rglob("*.parquet"))
    assert catalog.publish(table) == catalog.publish(table) == name
    assert_rows(spark.sql(f"SELECT * FROM {name}"), [*initial_rows, make_trip(1)])
    assert set(Path(warehouse.root).rglob("*.parquet")) == files_before


def test_publish_resolves_relative_warehouse_path(spark, tmp_path):
    warehouse = Warehouse(spark, os.path.relpath(tmp_path / "team's warehouse"))
    table = warehouse.branch("rides", "main").save(
        "trips", make_trips_df(spark, [make_trip()])
    )
    assert_rows(
        spark.table(Catalog(warehouse, "rides", "main").publish(table)), [make_trip()]
    )


def test_external_append_to_plain_table_does_not_change_snapshots(spark, warehouse):
    branch = warehouse.branch("rides", "main")
    catalog = Catalog(warehouse, "rides", "main")
    make_trips_df(spark, [make_trip()]).write.parquet(branch.path("fact_trips"))
    plain_table = branch.table("fact_trips")
    extended_table = plain_table.append(make_trips_df(spark, [make_trip(1)]))
    catalog.publish(plain_table)
    catalog.publish(extended_table, "extended")
    make_trips_df(spark, [make_trip(2)]).write.mode("append").parquet(plain_table.path)
    for df in (catalog.read("fact_trips"), plain_table.read()):
        assert_rows(df, [make_trip()])
    for df in (catalog.read("extended"), extended_table.read()):
        assert_rows(df, [make_trip(), make_trip(1)])
