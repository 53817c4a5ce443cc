"""Upload validation, the quarantine, the file summary and the incremental append."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from railsight.plans import uploads
from railsight.session import work_dir
from railsight.sources import TICKET_SCHEMA, UPLOAD_SCHEMA, read_tickets

GOOD = ["TX01", "2024-01-05", "08:00:00", "Online", "Credit Card", "Standard", "Advance", "12.50",
        "A", "B", "2024-01-06", "09:00:00", "09:10:00", "Delayed", "Weather"]


def line(file_name, line_no, **changes):
    fields = list(GOOD)
    names = [f.name for f in UPLOAD_SCHEMA.fields][2:]
    for k, v in changes.items():
        fields[names.index(k)] = v
    return (file_name, line_no, *fields)


def frame(spark, lines):
    return spark.createDataFrame(lines, UPLOAD_SCHEMA)


# Made-up export lines, each breaking one rule.
BAD = [
    ("transaction_id", {"transaction_id": "  "}),
    ("date_of_purchase", {"date_of_purchase": "2024-02-30"}),
    ("date_of_purchase", {"date_of_purchase": "31/01/2024"}),
    ("time_of_purchase", {"time_of_purchase": "9:05:00"}),
    ("time_of_purchase", {"time_of_purchase": "24:00:00"}),
    ("purchase_type", {"purchase_type": ""}),
    ("price", {"price": "£12.50"}),
    ("price", {"price": "-3.00"}),
    ("price", {"price": "1,200.00"}),
    ("price", {"price": "12.505"}),
    ("departure_station", {"departure_station": None}),
    ("date_of_journey", {"date_of_journey": "20240115"}),
    ("arrival_time", {"arrival_time": "noon"}),
    ("actual_arrival_time", {"actual_arrival_time": "9:5"}),
    ("journey_status", {"journey_status": "delayed"}),
    ("date_of_purchase", {"date_of_purchase": "n/a", "price": "x"}),
]


def test_rejects_name_first_failing_field(spark):
    lines = [line("f1", i, **chg) for i, (_, chg) in enumerate(BAD)] + [line("f1", 99)]
    got = {r["line_no"]: r["reason"] for r in uploads.ticket_upload_rejects(frame(spark, lines)).collect()}
    assert got == {i: reason for i, (reason, _) in enumerate(BAD)}


def test_load_types_trims_and_keeps_smallest_line(spark):
    lines = [
        line("b_file", 1, transaction_id=" TX01 ", price="7"),
        line("a_file", 5, price="8.5", actual_arrival_time="", reason_for_delay=" "),
        line("a_file", 5, price="8.5", actual_arrival_time="", reason_for_delay=" "),
        line("a_file", 2, journey_status="bogus"),
        line("a_file", 9, transaction_id="TX02", departure_station=" C "),
    ]
    out = {r["transaction_id"]: r for r in uploads.ticket_upload_load(frame(spark, lines)).collect()}
    assert set(out) == {"TX01", "TX02"}
    assert (out["TX01"]["file_name"], out["TX01"]["line_no"]) == ("a_file", 5)
    assert out["TX01"]["price"] == Decimal("8.50") and out["TX01"]["actual_arrival_time"] is None
    assert out["TX01"]["reason_for_delay"] is None
    assert out["TX02"]["departure_station"] == "C"
    summary = {r["file_name"]: tuple(r)[1:] for r in uploads.upload_file_summary(frame(spark, lines)).collect()}
    assert summary == {"a_file": (4, 3, 1, 1), "b_file": (1, 1, 0, 1)}


def test_load_writes_same_tables_on_rerun(spark):
    lines = [line("f", i, transaction_id=f"TX{i}") for i in range(5)] + [line("f", 9, price="bad")]
    out = work_dir(spark, "test_load")
    for _ in range(2):
        uploads.load_ticket_uploads(frame(spark, lines), f"{out}/t", f"{out}/r")
    assert spark.read.parquet(f"{out}/t").count() == 5
    assert [tuple(r) for r in spark.read.parquet(f"{out}/r").collect()] == [("f", 9, "TX01", "price")]


def test_append_adds_only_unseen_ids_and_rerun_adds_nothing(spark):
    table = f"{work_dir(spark, 'test_append')}/tickets"
    base = spark.createDataFrame(
        [("TX1", None, None, None, None, None, None, None, None, None, None, None, None, None, None, None)],
        TICKET_SCHEMA)
    base.write.parquet(table)
    lines = [line("f", 1, transaction_id="TX1"), line("f", 2, transaction_id="TX2"),
             line("f", 3, transaction_id="TX3"), line("f", 4, transaction_id="TX3")]
    assert uploads.append_new_tickets(spark, table, frame(spark, lines)) == 2
    assert uploads.append_new_tickets(spark, table, frame(spark, lines)) == 0
    ids = sorted(r[0] for r in read_tickets(spark, table).select("transaction_id").collect())
    assert ids == ["TX1", "TX2", "TX3"]


def test_append_beside_a_base_table_goes_on_after_a_stop(spark):
    added = f"{work_dir(spark, 'test_append_stop')}/added"
    base = spark.createDataFrame([("TX1", *[None] * 15)], TICKET_SCHEMA)
    up = frame(spark, [line("f", k, transaction_id=f"TX{k}") for k in range(1, 7)])
    whole = f"{work_dir(spark, 'test_append_whole')}/added"
    assert uploads.append_new_tickets(spark, whole, up, base) == 5
    # A write that stopped part-way has left some of the rows.
    read_tickets(spark, whole).where("transaction_id <= 'TX3'").write.parquet(added)
    assert uploads.append_new_tickets(spark, added, up, base) == 3
    assert uploads.append_new_tickets(spark, added, up, base) == 0
    assert sorted(r[0] for r in read_tickets(spark, added).select("transaction_id").collect()) == [
        f"TX{k}" for k in range(2, 7)]


@pytest.mark.parametrize("field", ["date_of_purchase", "time_of_purchase", "price", "date_of_journey", "arrival_time",
                                   "actual_arrival_time"])
def test_a_line_end_after_a_value_is_rejected(spark, field):
    value = dict(zip([f.name for f in UPLOAD_SCHEMA.fields][2:], GOOD))[field]
    up = frame(spark, [line("f", 1, **{field: value + "\n"}), line("f", 2)])
    assert [(r.line_no, r.reason) for r in uploads.ticket_upload_rejects(up).collect()] == [(1, field)]


def test_append_on_dataset(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    from railsight import jobs
    table = f"{work_dir(spark, 'test_append_dataset')}/tickets"
    tickets = jobs.tickets(spark, d)
    tickets.write.parquet(table)
    up = jobs.ticket_uploads(spark, d)
    loaded = uploads.ticket_upload_load(up)
    fresh = loaded.join(tickets.select("transaction_id"), "transaction_id", "left_anti").count()
    assert uploads.append_new_tickets(spark, table, up) == fresh
    assert uploads.append_new_tickets(spark, table, up) == 0
    after = read_tickets(spark, table)
    assert after.count() == tickets.count() + fresh
    assert after.filter(F.col("loaded_at").isNull()).count() == 0
