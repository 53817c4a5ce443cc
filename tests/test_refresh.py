"""The nightly refresh against one ticket after another, and what readers see when it stops midway; rows are made up."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from railsight import jobs
from railsight.plans import refresh
from railsight.plans.uploads import ticket_upload_load
from railsight.session import work_dir
from railsight.sources.versions import RunningVersions, listed_versions, read_version, write_version


def by_hand(tickets, uploaded, updates) -> dict:
    """Counts per month, from lists of rows."""
    latest = {}
    for u in updates:
        if u.transaction_id not in latest or (u.updated_at, u.update_id) > (latest[u.transaction_id].updated_at, latest[u.transaction_id].update_id):
            latest[u.transaction_id] = u
    held = {t.transaction_id for t in tickets}
    months = defaultdict(lambda: [0, None, 0, 0, 0, 0])
    for row, new in [*((t, 0) for t in tickets), *((t, 1) for t in uploaded if t.transaction_id not in held)]:
        own = months[row.date_of_purchase and f"{row.date_of_purchase:%Y-%m}"]
        update = latest.get(row.transaction_id)
        status = (update or row).journey_status
        own[0] += 1
        own[1] = own[1] if row.price is None else (own[1] or 0) + row.price
        own[2] += status == "Delayed"
        own[3] += status == "Cancelled"
        own[4] += new
        own[5] += update is not None
    return {month: tuple(own) for month, own in months.items()}


def test_summary_matches_a_count_by_hand(spark, data_root):
    folder = f"{data_root}/sf0.001"
    uploads, updates = jobs.ticket_uploads(spark, folder), jobs.journey_updates(spark, folder)
    found = {r[0]: tuple(r)[1:] for r in jobs.ticket_table_refresh(spark, folder).collect()}
    assert found == by_hand(jobs.tickets(spark, folder).collect(), ticket_upload_load(uploads).collect(), updates.collect())


def test_a_refresh_that_stops_changes_nothing_and_can_be_repeated(spark, data_root, monkeypatch):
    folder = f"{data_root}/sf0.001"
    inputs = jobs.tickets(spark, folder), jobs.ticket_uploads(spark, folder), jobs.journey_updates(spark, folder)
    root = work_dir(spark, "test_refresh")
    tables = ("tickets", "rejects", "orphans")
    refresh.refresh_ticket_table(spark, inputs[0].limit(50), inputs[1], inputs[2], root)
    contents = lambda: [sorted(map(repr, read_version(spark, root, t).collect())) for t in tables]
    before = contents()
    for failing in range(3):
        with monkeypatch.context() as patch:
            def stop(*_, **__):
                raise RuntimeError("stopped")
            patch.setattr(refresh, ("orphan_updates", "ticket_upload_rejects", "merge_journey_updates")[failing], stop)
            with pytest.raises(RuntimeError):
                refresh.refresh_ticket_table(spark, *inputs, root)
    broken = inputs[2].selectExpr("raise_error('stopped') AS x")
    with pytest.raises(Exception, match="stopped"):
        write_version(spark, root, {"tickets": inputs[0], "rejects": broken})
    assert contents() == before
    refresh.refresh_ticket_table(spark, *inputs, root)
    whole = contents()
    refresh.refresh_ticket_table(spark, *inputs, root)
    assert contents() == whole != before
    assert [n for n, _ in listed_versions(spark, root)] == [0, 1, 2]
    known = {r.transaction_id for r in read_version(spark, root, "tickets").select("transaction_id").collect()}
    orphans = {r.update_id for r in read_version(spark, root, "orphans").collect()}
    assert orphans == {u.update_id for u in inputs[2].collect() if u.transaction_id not in known}


def test_running_versions_leave_the_last_ones_and_those_of_other_runs(spark):
    root = work_dir(spark, "test_versions")
    assert read_version(spark, root, "t") is None
    number = lambda n: {"t": spark.createDataFrame([(n, dt.date(2024, 1, 1))], "n int, d date")}
    write_version(spark, root, number(0))
    running = RunningVersions(spark, root, kept=2)
    for n in range(1, 6):
        running.write(number(n))
        assert read_version(spark, root, "t").first().n == n
    assert [n for n, _ in listed_versions(spark, root)] == [0, 4, 5]
