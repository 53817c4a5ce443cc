"""Readers for the raw tables, always with an explicit schema."""

from railsight.sources.tables import (
    TICKET_COLUMNS,
    TICKET_SCHEMA,
    UPDATE_SCHEMA,
    UPLOAD_FIELDS,
    UPLOAD_SCHEMA,
    read_journey_updates,
    read_stations,
    read_ticket_uploads,
    read_tickets,
    stream_path,
)

__all__ = [
    "TICKET_COLUMNS",
    "TICKET_SCHEMA",
    "UPDATE_SCHEMA",
    "UPLOAD_FIELDS",
    "UPLOAD_SCHEMA",
    "read_journey_updates",
    "read_stations",
    "read_ticket_uploads",
    "read_tickets",
    "stream_path",
]
