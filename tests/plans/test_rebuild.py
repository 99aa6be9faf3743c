from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal

import pytest

from starkeep.model import FACT_TRIPS
from starkeep.plans.rebuild import replay_loads
from tests import by_hand
from tests.building import SimulatedFailure, write_trip_feeds, make_trip
from tests.comparing import assert_rows

MONTHS = [None, 1, 2, 4, 5]


def simulate_failure(step, table_name):
    raise SimulatedFailure


def test_resumed_replay_matches_sequential_monthly_merges(warehouse):
    rng = random.Random(4)
    batches_by_month = {
        month: [
            make_trip(
                rng.randrange(6),
                vendor_id=rng.choice([1, 1, None]),
                loaded_at=month and datetime(2024, month, rng.randint(1, 28)),
                total_amount=rng.choice([None, Decimal(10), Decimal(11)]),
            )
            for _ in range(10)
        ]
        for month in MONTHS
    }
    expected_rows, expected_log = [], []
    for month, batch in batches_by_month.items():
        expected_rows, actions = zip(
            *by_hand.merge(expected_rows, batch, FACT_TRIPS.rule)
        )
        counts = actions.count("insert"), actions.count("update"), len(expected_rows)
        total_amount = sum(row["total_amount"] or 0 for row in expected_rows)
        expected_log.append((month and date(2024, month, 1), *counts, total_amount))

    incoming = [row for batch in batches_by_month.values() for row in batch]
    write_trip_feeds(warehouse, incoming[::2], incoming[1::2])
    with pytest.raises(SimulatedFailure):
        replay_loads(warehouse, months_per_commit=2, progress=simulate_failure)
    for _ in range(2):
        rebuilt, replay_log = replay_loads(warehouse)
        assert_rows(rebuilt.read(), expected_rows)
        assert_rows(replay_log.read(), expected_log)


def test_new_rebuild_starts_empty_and_includes_later_loads(warehouse):
    for incoming in (
        [make_trip(1), make_trip(2)],
        [make_trip(1), make_trip(3, loaded_at=datetime(2024, 3, 20))],
        [],
    ):
        write_trip_feeds(warehouse, incoming)
        rebuilt, replay_log = replay_loads(warehouse)
        assert_rows(rebuilt.read(), incoming)
        assert_rows(replay_log.read("inserted"), [(2,)] if incoming else [])
