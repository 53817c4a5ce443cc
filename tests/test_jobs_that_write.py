"""Merge, partitioned write and batch report: outputs, reruns and round trips."""

from __future__ import annotations

import datetime as dt
import inspect
import os

from pyspark.sql import functions as F

from railsight import jobs
from railsight.plans import report, storage, updates
from railsight.session import work_dir
from railsight.sources import TICKET_SCHEMA, UPDATE_SCHEMA, read_tickets
from tests.fixtures import edge_tickets


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_merge_takes_latest_update_and_keeps_repeats(spark):
    t0 = dt.datetime(2024, 1, 1)
    tickets = edge_tickets(spark)
    tickets = tickets.unionByName(tickets.limit(1))
    first = tickets.first()["transaction_id"]
    # Made-up corrections: two with the same time (higher id wins), one late-arriving older one, an orphan.
    ups = spark.createDataFrame([
        (1, first, t0, "On Time", "10:00:00", None),
        (3, first, t0 + dt.timedelta(hours=1), "Cancelled", None, "Weather"),
        (2, first, t0 + dt.timedelta(hours=1), "Delayed", "11:00:00", "Signal Failure"),
        (3, first, t0 + dt.timedelta(hours=1), "Cancelled", None, "Weather"),
        (9, "TX_NOBODY", t0, "Delayed", "11:00:00", None),
    ], UPDATE_SCHEMA)
    merged = updates.merge_journey_updates(tickets, ups)
    assert merged.count() == tickets.count()
    hit = merged.filter(F.col("transaction_id") == first).collect()
    assert len(hit) == 2 and all((r["journey_status"], r["actual_arrival_time"], r["reason_for_delay"])
                                 == ("Cancelled", None, "Weather") for r in hit)
    untouched = merged.filter(F.col("transaction_id") != first)
    assert _sorted(untouched) == _sorted(tickets.filter(F.col("transaction_id") != first))
    assert [tuple(r) for r in updates.orphan_updates(tickets, ups).collect()] == [(9, "TX_NOBODY", t0)]


def test_merge_rerun_gives_same_table(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    out = work_dir(spark, "test_merge")
    t, u = jobs.tickets(spark, d), jobs.journey_updates(spark, d)
    updates.write_merged_tickets(t, u, f"{out}/t", f"{out}/o")
    first = _sorted(read_tickets(spark, f"{out}/t"))
    updates.write_merged_tickets(t, u, f"{out}/t", f"{out}/o")
    assert _sorted(read_tickets(spark, f"{out}/t")) == first
    assert len(first) == t.count()


def test_partitioned_write_replaces_only_present_months(spark):
    path = f"{work_dir(spark, 'test_partitioned')}/tickets"
    t = edge_tickets(spark)
    storage.write_partitioned_by_month(t, path)
    storage.write_partitioned_by_month(t, path)
    back = storage.read_partitioned_tickets(spark, path)
    assert back.count() == t.count()
    jan_only = t.filter(F.col("date_of_purchase") == dt.date(2024, 1, 3))
    storage.write_partitioned_by_month(jan_only, path)
    back = storage.read_partitioned_tickets(spark, path)
    counts = {r[0]: r[1] for r in back.groupBy("month_of_purchase").count().collect()}
    assert counts == {"2023-12": 2, "2024-01": 1, "2024-03": 1, "2024-04": 2}
    assert _sorted(back.filter(F.col("month_of_purchase") != "2024-01").drop("month_of_purchase")) == \
        _sorted(t.filter(F.col("date_of_purchase") >= dt.date(2024, 3, 1))
                .unionByName(t.filter(F.col("date_of_purchase") < dt.date(2024, 1, 1))))
    files = [p for p in os.listdir(path.replace("file:", "")) if p.startswith("month_of_purchase=")]
    assert sorted(files) == ["month_of_purchase=2023-12", "month_of_purchase=2024-01",
                             "month_of_purchase=2024-03", "month_of_purchase=2024-04"]


def ticket_analyses() -> set[str]:
    """Every job of the library that reads tickets alone and neither writes a table nor just selects rows."""
    source = {name: inspect.getsource(fn) for name, fn in vars(jobs).items() if inspect.isfunction(fn)}
    modules = ("profile.", "pricing.", "punctuality.", "demand.", "quality.", "disruption.", "fares.", "fare_model.", "models.", "network.")
    return {name for name, text in source.items() if fn_of_jobs(name) and any(f"return {m}{name}(" in text for m in modules)}


def fn_of_jobs(name: str) -> bool:
    return getattr(jobs, name).__module__ == jobs.__name__


def test_report_writes_every_analysis(spark):
    out = work_dir(spark, "test_report")
    summary = report.write_analysis_report(spark, edge_tickets(spark), out)
    got = {r["analysis"]: r["row_count"] for r in summary.collect()}
    assert set(got) == ticket_analyses()
    assert got["row_count"] == 1 and got["price_by_time_of_day"] == 4
    # A rerun replaces every output with the same rows.
    first = {name: sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()), key=repr)
             for name in ("monthly_revenue_change", "route_delay_trend", "late_load_report")}
    again = report.write_analysis_report(spark, edge_tickets(spark), out)
    assert {r["analysis"]: r["row_count"] for r in again.collect()} == got
    assert all(sorted(map(tuple, spark.read.parquet(f"{out}/{name}").collect()), key=repr) == rows
               for name, rows in first.items())


def test_ticket_scan_round_trip(spark):
    t = edge_tickets(spark)
    scanned = jobs.scan.ticket_scan(t)
    assert scanned.count() == t.count()
    row = scanned.filter(F.col("departure_station") == "C").first()
    assert (row["arrival_sec"], row["actual_arrival_sec"]) == (85800, 600)
    assert [f.name for f in scanned.schema.fields][:2] == [f.name for f in TICKET_SCHEMA.fields][:2]
