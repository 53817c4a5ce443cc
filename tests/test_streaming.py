"""Streaming jobs: final state equals the batch answer, and restarts neither lose nor repeat input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from railsight import jobs
from railsight.plans.updates import latest_updates
from railsight.session import local_path, work_dir
from railsight.sources import read_tickets
from railsight.streaming import (
    ingest_ticket_stream,
    run_daily_station_delay,
    run_latest_journey_status,
    run_monthly_revenue,
)
from railsight.streaming import alerts
from railsight.streaming.alerts import run_station_alerts
from railsight.streaming.jobs import (
    read_result,
    daily_station_counts,
    merge_status_batch,
    monthly_revenue_totals,
    read_status_table,
)


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split_source(spark, df, folder, parts, order_col):
    """Write ``df`` as ``parts`` files in ``order_col`` order, returning a writer for each part."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col))).cache()

    def add(i):
        ranked.filter(F.col("_part") == i + 1).drop("_part").coalesce(1).write.mode("append").parquet(folder)
    return add


def test_ingest_dedups_across_restarts(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    tickets = jobs.tickets(spark, d)
    out = work_dir(spark, "test_ingest")
    source, table, ckpt = f"{out}/source", f"{out}/table", f"{out}/ckpt"
    add = _split_source(spark, tickets, source, 3, "loaded_at")
    for i in range(3):
        add(i)
        ingest_ticket_stream(spark, source, table, ckpt, max_files=1)
    ingest_ticket_stream(spark, source, table, ckpt)
    got = read_tickets(spark, table)
    assert got.count() == tickets.select("transaction_id").distinct().count()
    assert _sorted(got) == _sorted(tickets.dropDuplicates(["transaction_id"]))


def test_latest_status_out_of_order_batches(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    ups = jobs.journey_updates(spark, d)
    out = work_dir(spark, "test_status")
    source, table, ckpt = f"{out}/source", f"{out}/table", f"{out}/ckpt"
    # Batches ordered by update id, not by time, so later updates often come first.
    add = _split_source(spark, ups, source, 3, "update_id")
    for i in range(3):
        add(i)
        run_latest_journey_status(spark, source, table, ckpt, compact_every=2)
    run_latest_journey_status(spark, source, table, ckpt, compact_every=2)
    # Batches 0 and 1 were folded into a base; batch 2 is still a delta.
    assert sorted(os.listdir(local_path(f"{table}/base"))) == ["v000000000001"]
    assert _sorted(read_status_table(spark, table)) == _sorted(latest_updates(ups))


def test_status_batch_replay_and_uncommitted_folders(spark, data_root):
    ups = jobs.journey_updates(spark, os.path.join(data_root, "sf0.01"))
    first, second = ups.filter("update_id % 2 = 0"), ups.filter("update_id % 2 = 1")
    table = f"{work_dir(spark, 'test_status_replay')}/table"
    merge_status_batch(spark, first, table, 0, compact_every=2)
    merge_status_batch(spark, second, table, 1, compact_every=2)
    # A restart replays batch 1: same delta, same base, same result.
    merge_status_batch(spark, second, table, 1, compact_every=2)
    expected = _sorted(latest_updates(ups))
    assert _sorted(read_status_table(spark, table)) == expected
    # A compaction that stopped before committing leaves a folder without _SUCCESS.
    first.limit(5).write.parquet(f"{table}/base/v000000000009")
    os.remove(os.path.join(local_path(f"{table}/base/v000000000009"), "_SUCCESS"))
    assert _sorted(read_status_table(spark, table)) == expected


def test_running_aggregates_resume(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    tickets = jobs.tickets(spark, d)
    out = work_dir(spark, "test_running")
    source = f"{out}/source"
    add = _split_source(spark, tickets, source, 2, "loaded_at")
    for i in range(2):
        add(i)
        run_monthly_revenue(spark, source, f"{out}/monthly", f"{out}/ck1")
        run_daily_station_delay(spark, source, f"{out}/daily", f"{out}/ck2")
    assert _sorted(read_result(spark, f"{out}/monthly")) == _sorted(monthly_revenue_totals(tickets))
    assert _sorted(read_result(spark, f"{out}/daily")) == _sorted(daily_station_counts(tickets))


def _alerts_by_hand(tickets, updates):
    station = {t.transaction_id: t.departure_station for t in tickets}
    board = {}
    for u in {u.update_id: u for u in updates}.values():
        if u.transaction_id in station and u.journey_status in ("Delayed", "Cancelled"):
            place = u.updated_at.replace(minute=0, second=0, microsecond=0), station[u.transaction_id]
            board.setdefault(place, ([], []))[u.journey_status == "Cancelled"].append(u.transaction_id)
    return sorted(((*place, len(a), len(b), len({*a, *b})) for place, (a, b) in board.items()), key=repr)


def test_station_alerts_count_late_and_repeated_updates_once(spark, data_root, monkeypatch):
    d = os.path.join(data_root, "sf0.001")
    tickets, ups = jobs.tickets(spark, d), jobs.journey_updates(spark, d)
    out = work_dir(spark, "test_alerts")
    # Batches in the order of update ids, not of time; the last part is sent twice.
    add = _split_source(spark, ups, f"{out}/source", 4, "update_id")
    run = lambda: run_station_alerts(spark, f"{out}/source", tickets, f"{out}/board", f"{out}/checkpoint", max_files=1)
    for i in range(3):
        add(i)
        run()
    before = _sorted(read_result(spark, f"{out}/board"))
    add(3)
    add(3)
    with monkeypatch.context() as patch:  # a stop after the batch's reports are kept, before its board is written
        patch.setattr(alerts.RunningVersions, "write", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="division by zero"):
            run()
    assert _sorted(read_result(spark, f"{out}/board")) == before
    run()
    assert _sorted(read_result(spark, f"{out}/board")) == _alerts_by_hand(tickets.collect(), ups.collect())
