from __future__ import annotations

from starkeep.streaming.playback import replay_feeds
from starkeep.streaming.runner import StreamJob
from tests.building import make_trip, make_trips_df
from tests.comparing import collect_sorted


class RecordLoadMonths(StreamJob):
    table_name = "nothing"
    columns = ("month(loaded_at)",)

    def __init__(self):
        self.batches = []

    def apply(self, batch_df, target):
        self.batches.append([month for (month,) in collect_sorted(batch_df)])
        return []


def test_replay_delivers_each_row_exactly_once_in_load_order(spark, warehouse):
    feeds = {
        "yellow_trips": make_trips_df(
            spark, [make_trip(month=month) for month in (6, 1, 3, 2)]
        ),
        "green_trips": make_trips_df(
            spark, [make_trip(month=5), make_trip(month=4), make_trip(loaded_at=None)]
        ),
    }
    job = RecordLoadMonths()
    replay_feeds(warehouse, feeds, job, deliveries=3)
    assert job.batches == [[None, 1, 2], [3, 4], [5, 6]]
