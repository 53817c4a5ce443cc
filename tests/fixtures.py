"""Small hand-made ticket tables for golden and property tests.

All rows are made up for the tests. The ten edge rows cover every
purchase-time band boundary, a tie at a top-k cut, null times, dates and
prices, a missing month, zero revenue, a half-penny mean and an arrival
after midnight.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from railsight.sources import TICKET_SCHEMA

_EDGE_CSV = """\
2023-12-30,04:59:59,Online,Credit Card,First Class,Advance,10.00,A,B,2024-01-01,10:00:00,10:30:00,Delayed,Weather
2023-12-31,05:00:00,Online,Credit Card,First Class,Advance,10.01,A,B,2024-01-02,10:00:00,10:00:00,On Time,
2024-01-03,11:59:59,Station,Debit Card,Standard,Anytime,20.00,B,A,2024-01-03,13:00:50,13:01:10,Delayed,Signal Failure
2024-01-04,12:00:00,Station,Credit Card,Standard,Anytime,30.00,C,A,2024-01-04,23:50:00,00:10:00,Delayed,Staff Shortage
2024-01-05,16:59:59,Online,Debit Card,Standard,Advance,40.00,D,A,2024-01-06,09:00:00,09:30:00,Delayed,Weather
2024-01-05,17:00:00,Online,Credit Card,Standard,Advance,50.00,D,A,2024-01-07,09:00:00,,Cancelled,Weather
2024-01-31,21:59:59,Station,Debit Card,Standard,Advance,5.00,E,A,2024-02-02,08:00:00,08:45:00,Delayed,
2024-03-01,22:00:00,Station,Credit Card,Standard,Advance,0.00,F,A,2024-03-04,08:00:00,08:10:00,Delayed,Technical Issue
2024-04-01,00:00:00,Online,Credit Card,Standard,Anytime,15.00,A,B,2024-04-01,12:01:30,12:00:00,On Time,
2024-04-02,,Online,Debit Card,Standard,Anytime,,G,A,2024-04-02,12:00:00,,Delayed,Weather
"""


def _date(s):
    return dt.date.fromisoformat(s) if s else None


def edge_rows():
    rows = []
    for i, line in enumerate(_EDGE_CSV.strip().splitlines()):
        f = [x if x != "" else None for x in line.split(",")]
        rows.append((
            f"TX{i:016X}", _date(f[0]), f[1], f[2], f[3], f[4], f[5],
            Decimal(f[6]) if f[6] else None, f[7], f[8], _date(f[9]), f[10], f[11], f[12], f[13],
            dt.datetime(2024, 5, 1, 12, 0, 0),
        ))
    return rows


def edge_tickets(spark):
    return spark.createDataFrame(edge_rows(), TICKET_SCHEMA)


def empty_tickets(spark):
    return spark.createDataFrame([], TICKET_SCHEMA)
