"""Derived columns that several analyses share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from railsight.functions import delay_minutes, time_seconds

ON_TIME = "On Time"
DELAYED = "Delayed"
CANCELLED = "Cancelled"


def delay_of(tickets: DataFrame) -> Column:
    """Minutes late of a ticket's journey, from its two arrival time texts."""
    return delay_minutes(time_seconds(tickets["actual_arrival_time"]), time_seconds(tickets["arrival_time"]))


def delay_col(wrap_midnight: bool = False) -> Column:
    """Minutes late as an unbound column expression; see ``delay_minutes`` for arrivals past midnight."""
    return delay_minutes(time_seconds("actual_arrival_time"), time_seconds("arrival_time"), wrap_midnight)


def is_status(label: str) -> Column:
    """Exact status match; labels differing in case or spaces do not count."""
    return F.col("journey_status") == F.lit(label)


def count_status(label: str) -> Column:
    return F.count_if(F.coalesce(is_status(label), F.lit(False)))


def delayed_only(tickets: DataFrame) -> DataFrame:
    """Tickets whose journey status is exactly ``Delayed``; the filter reaches the scan."""
    return tickets.filter(is_status(DELAYED))
