"""Date and time arithmetic on `timestamp_ntz` values.

`date_trunc` and `unix_micros` convert through the session time zone, which shifts timestamps in
a DST gap. These expressions avoid that conversion, so results are the same in every session.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hour, lit, make_dt_interval, trunc, unix_date

from starkeep.functions.columns import as_column

MICROS_PER_SECOND = 1_000_000


def timestamp_ntz_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from an ISO 8601 string."""
    return lit(text).cast("timestamp_ntz")


def day_of(time: Column | str) -> Column:
    """Return the date part of a timestamp."""
    return as_column(time).cast("date")


def epoch_days(time: Column | str) -> Column:
    """Return the timestamp's date as days since the Unix epoch."""
    return unix_date(day_of(time))


def truncate_to_month(time: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(day_of(time), "month")


def truncate_to_hour(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    return day_of(time).cast("timestamp_ntz") + make_dt_interval(lit(0), hour(time))


def epoch_micros(time: Column | str) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    seconds = (as_column(time) - timestamp_ntz_literal("1970-01-01")).cast(
        "decimal(19,6)"
    )
    return (seconds * MICROS_PER_SECOND).cast("bigint")
