"""Builders for edge-case and empty variants of a sample extract."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from starkeep.model import TRIP_COLUMNS
from starkeep.quality.suites import suite_file_name
from tests.building import make_trip

_EDGE_CASE_SUITES = {
    "dim_zone": """{"meta": {"n": 1, "n": 2}, "expectations": [
        {"meta": [{"n": 1, "n": 1}], "expectation_type": "expect_table_row_count_to_be_between",
         "kwargs": {"min_value": 1, "max_value": 2.5, "note": 1, "note": 2}},
        {"expectation_type": "expect_column_values_to_be_unique", "kwargs": {"column": "borough"}},
        {"kwargs": [1, {}], "expectation_type": "expect_column_to_exist"}, {}]}""",
    "dim_mode": '{"expectations": [{}, 5]}',
    "dim_rate_code": '[{"expectations": []}]',
    "fact_trips": '{"expectations": []} {}',
}

_EDGE_CASE_RESULTS = [
    f"""[{{"meta": {{"n": 1, "n": 2}}, "success": {success},
          "expectation_config": {{"expectation_type": "expect_table_row_count_to_be_between"}},
          "result": {{"observed_value": {count}, "unexpected_count": {count}}}}}]"""
    for success, count in [
        ("false", 9),
        ('"false"', "true"),
        ("0", '"7"'),
        ("false", 3),
    ]
]


def make_edge_case_extract(source_dir: str, output_dir: Path) -> str:
    """Copy an extract, adding edge-case rows to the star schema tables, suites and check log.

    A single hot key accounts for a third of each trip table, to simulate data skew.
    """

    def add_edge_cases(table_name: str, table: pa.Table) -> pa.Table:
        if not table_name.endswith("_trips"):
            rows = pa.Table.from_pylist(
                _make_edge_case_rows(table_name, table), table.schema
            )
            return pa.concat_tables([table, rows])
        rows = [
            *_make_hot_key_rows(table.num_rows // 2),
            *_make_extreme_rows(variant=len(table_name)),
        ]
        return pa.concat_tables(
            [table, table[:20], pa.Table.from_pylist(rows, table.schema)]
        )

    return _copy_extract(source_dir, output_dir, add_edge_cases)


def make_empty_extract(source_dir: str, output_dir: Path) -> str:
    """Copy an extract, emptying every table except the expectation suites."""
    return _copy_extract(
        source_dir,
        output_dir,
        lambda name, table: table if name == "check_suites" else table[:0],
    )


def _make_edge_case_rows(name: str, table: pa.Table) -> list[dict]:
    first_row, (key, *label_columns) = (
        table.slice(0, 1).to_pylist()[0],
        table.column_names,
    )
    if name == "check_suites":
        return [
            {"branch": "odd", "file_name": suite_file_name(table_name), "body": body}
            for table_name, body in _EDGE_CASE_SUITES.items()
        ]
    if name == "check_log":
        return [
            {
                **first_row,
                "checked_at": datetime(2024, 3, 10, 2, minute),
                "expectation_result": result,
            }
            for minute, result in enumerate(_EDGE_CASE_RESULTS)
        ] * 2
    if name == "dim_codes":
        return [
            first_row,
            {"dim_name": first_row["dim_name"]},
            {**first_row, "dim_name": "DIM_MODE"},
        ]
    if name == "dim_zone" or name.endswith("_feed"):
        new_key = pa.scalar(-(2**31)).cast(table.schema.field(key).type).as_py()
        new_row = {
            key: new_key,
            **dict.fromkeys(label_columns, f"{name}'s \U0001f695\n"),
        }
        return [new_row, {}, {}, {**first_row, key: None}]
    return []


def _make_hot_key_rows(count: int) -> list[dict]:
    return [
        make_trip(passenger_count=n % 5 or None, trip_distance=n % 40 / 2)
        for n in range(count)
    ]


def _make_extreme_rows(variant: int) -> list[dict]:
    """Build trips with extreme values. Variants share the same keys but differ in some measures."""
    dst_gap_time = datetime(2024, 3, 10, 2, 30)
    return [
        dict.fromkeys(TRIP_COLUMNS),
        dict.fromkeys(TRIP_COLUMNS),
        make_trip(1, trip_distance=float("nan")),
        make_trip(1, trip_distance=float("inf")),
        make_trip(2, trip_distance=float("-inf"), passenger_count=variant),
        make_trip(3, total_amount=Decimal("99999999.99"), trip_time_mn=2**31 - 1),
        make_trip(4, total_amount=Decimal("-99999999.99"), trip_time_mn=-(2**31)),
        make_trip(5, pickup_date=dst_gap_time, loaded_at=dst_gap_time),
        make_trip(
            6, pickup_date=datetime(1601, 1, 1), dropoff_date=datetime(9999, 12, 31)
        ),
        make_trip(7, remark="\uffff"),
        make_trip(7, remark="\U0001f695"),
        make_trip(
            8,
            vendor_id=-(2**63),
            pickup_location_id=-(2**31),
            dropoff_location_id=2**31 - 1,
        ),
        make_trip(9, trip_mode_id="", loaded_at=None, total_amount=Decimal(variant)),
    ]


def _copy_extract(
    source_dir: str, output_dir: Path, transform: Callable[[str, pa.Table], pa.Table]
) -> str:
    for file in Path(source_dir).glob("*.parquet"):
        pq.write_table(
            transform(file.stem, pq.read_table(file)), output_dir / file.name
        )
    return str(output_dir)
