"""Structured Streaming jobs over the ticket and journey-update tables."""

from railsight.streaming.jobs import (
    ingest_ticket_stream,
    run_daily_station_delay,
    run_latest_journey_status,
    run_monthly_revenue,
)

__all__ = [
    "ingest_ticket_stream",
    "run_daily_station_delay",
    "run_latest_journey_status",
    "run_monthly_revenue",
]
