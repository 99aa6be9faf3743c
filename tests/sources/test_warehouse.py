from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest

from starkeep.errors import (
    InvalidName,
    SchemaMismatch,
    TableNotFound,
    UnsupportedFormat,
)
from starkeep.sources.literal import create_literal_df
from starkeep.sources.warehouse import Warehouse
from tests.comparing import assert_rows

ROWS = [(1, "a"), (1, "a"), (None, None)]


@pytest.fixture
def rows(spark):
    return create_literal_df(spark, ROWS, "id int, label string")


@pytest.mark.parametrize("repo", ["None", "none", "NONE", "", None])
def test_target_defaults_to_curated_zone_without_repo(warehouse, repo):
    assert warehouse.target(repo, "main").root == warehouse.curated.root


@pytest.mark.parametrize("branch", ["None", "", None, "..", "../main", "a*"])
def test_target_rejects_missing_or_unsafe_branch_name(warehouse, branch):
    with pytest.raises(InvalidName):
        warehouse.target("rides", branch)


def test_error_message_names_missing_table_or_column(warehouse, rows):
    with pytest.raises(TableNotFound, match="dim_driver"):
        warehouse.curated.table("dim_driver")
    with pytest.raises(SchemaMismatch, match="no column Label"):
        warehouse.curated.save("notes", rows).read("Label")


@pytest.mark.parametrize("plain_format", ["parquet", "orc"])
def test_externally_written_files_load_as_table(spark, tmp_path, rows, plain_format):
    zone = Warehouse(spark, str(tmp_path), plain_format).curated
    rows.write.format(plain_format).save(zone.path("dim_label"))
    zone.commit(zone.table("dim_label").append(rows))
    assert_rows(zone.table("dim_label").read(), ROWS * 2)


def test_delta_table_cannot_be_overwritten_or_read_as_plain_files(warehouse, rows):
    zone = warehouse.curated
    rows.write.parquet(zone.path("dim_label"))
    table = zone.table("dim_label")
    with pytest.raises(UnsupportedFormat, match="delta"):
        table.at(replace(table.version, format="delta")).replace(rows)
    Path(table.path, "_delta_log").mkdir()
    with pytest.raises(UnsupportedFormat, match="delta"):
        zone.table("dim_label")
