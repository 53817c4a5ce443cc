"""Trains, refunds, restated delay rates, repaired export lines and fare drivers on made-up rows worked by hand."""

from __future__ import annotations

import datetime as dt
import math
import random
import re
from decimal import Decimal

import numpy as np
import pytest

from railsight.plans import fare_model, repair, restated, trains
from railsight.plans.updates import journey_status_history
from railsight.sources import TICKET_COLUMNS, TICKET_SCHEMA, UPLOAD_FIELDS, UPLOAD_SCHEMA, read_tickets
from railsight.sources.tables import STATION_SCHEMA, UPDATE_SCHEMA
from tests.fixtures import empty_tickets

BASE = {"date_of_purchase": dt.date(2024, 1, 5), "time_of_purchase": "09:00:00", "purchase_type": "Online", "payment_method": "Card",
        "ticket_class": "Standard", "ticket_type": "Advance", "price": Decimal("10.01"), "departure_station": "A",
        "arrival_destination": "B", "date_of_journey": dt.date(2024, 1, 6), "arrival_time": "10:00:00",
        "actual_arrival_time": "10:00:00", "journey_status": "On Time", "reason_for_delay": None,
        "loaded_at": dt.datetime(2024, 1, 10)}


def tickets_of(spark, *changes):
    rows = [{**BASE, "transaction_id": f"T{i}", **c} for i, c in enumerate(changes)]
    return spark.createDataFrame([tuple(r[c] for c in TICKET_COLUMNS) for r in rows], TICKET_SCHEMA)


def updates_of(spark, *rows):
    return spark.createDataFrame([(*r, None) for r in rows], UPDATE_SCHEMA)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_train_takes_the_status_and_median_delay_of_most_tickets(spark):
    stations = spark.createDataFrame([("Alpha", "North")], STATION_SCHEMA)
    late = lambda at, **more: {"journey_status": "Delayed", "actual_arrival_time": at, **more}
    found = trains.train_runs(tickets_of(
        spark, late("10:10:00"), late("10:20:00", arrival_time=" 10:00:00"), late("10:30:00"), late("10:40:00"), late(None), {}, {"journey_status": None},
        {"departure_station": " alpha", "arrival_time": "9:05:00", "journey_status": "On Time", "actual_arrival_time": "09:06:00"},
        {"departure_station": "Alpha", "arrival_time": "09:05:00", "journey_status": "cancelled", "actual_arrival_time": None},
        {"departure_station": "C", "journey_status": None}, {"arrival_time": "soon"}, {"date_of_journey": None}, {"departure_station": None}), stations)
    assert rows_of(found) == [
        ("A", "B", dt.datetime(2024, 1, 6, 10), 7, "Delayed", 1, 20),
        ("Alpha", "B", dt.datetime(2024, 1, 6, 9, 5), 2, "Cancelled", 1, None),
        ("C", "B", dt.datetime(2024, 1, 6, 10), 1, None, 0, None)]
    assert trains.train_runs(empty_tickets(spark), stations).count() == 0


def test_trains_are_found_from_the_columns_that_tell_them(spark, tmp_path):
    stations = spark.createDataFrame([("Alpha", "North")], STATION_SCHEMA)
    tickets = tickets_of(spark, {}, {"journey_status": None, "actual_arrival_time": None}, {"departure_station": "ALPHA "}, {"arrival_time": None})
    tickets.union(tickets).write.parquet(str(tmp_path / "tickets"))
    found = trains.train_runs(read_tickets(spark, str(tmp_path / "tickets")), stations)
    at = dt.datetime(2024, 1, 6, 10)
    assert rows_of(found) == [("A", "B", at, 2, "On Time", 0, 0), ("Alpha", "B", at, 1, "On Time", 0, 0)]
    plan = plan_of(found)
    assert "journey_status" in plan and not [c for c in ("payment_method", "reason_for_delay", "loaded_at", "price") if c in plan]


def test_outcomes_are_counted_then_dealt_by_train_once(spark):
    stations = spark.createDataFrame([("Alpha", "North")], STATION_SCHEMA)
    plan = plan_of(trains.train_runs(tickets_of(spark, {}), stations))
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*scheduled_arrival", plan)) == 2, plan


def test_refunds_are_posted_when_a_correction_changes_them(spark):
    day = lambda d: dt.datetime(2024, 2, d)
    tickets = tickets_of(spark, {"journey_status": "Delayed", "actual_arrival_time": "10:30:00"}, {"journey_status": "Cancelled", "price": None},
                         {"arrival_time": "23:50:00"}, {"journey_status": "Cancelled", "price": Decimal("-4")})
    ledger = restated.delay_refund_ledger(tickets.union(tickets), updates_of(
        spark, (1, "T0", day(1), "Delayed", "11:00:00"), (2, "T0", day(2), "Cancelled", None), (3, "T0", day(3), "Delayed", "10:29:59"),
        (4, "T2", day(1), "Delayed", "00:20:00"), (5, "none", day(1), "Cancelled", None)))
    full, half = Decimal("10.01"), Decimal("5.01")
    assert rows_of(ledger) == [
        ("T0", 1, None, half, half), ("T0", 2, day(1), full - half, full), ("T0", 4, day(3), -full, Decimal(0)), ("T2", 2, day(1), half, half)]


def test_refunds_come_from_one_reading_of_the_tickets(spark):
    tickets = tickets_of(spark, {"journey_status": "Cancelled"}, {"transaction_id": None, "journey_status": "Cancelled"}, {"price": None})
    ledger = restated.delay_refund_ledger(tickets.union(tickets), updates_of(
        spark, (1, None, dt.datetime(2024, 2, 1), "Delayed", "12:00:00"), (2, "T2", dt.datetime(2024, 2, 1), "Cancelled", None)))
    assert rows_of(ledger) == [("T0", 1, None, Decimal("10.01"), Decimal("10.01"))]
    assert "Join" not in plan_of(ledger)


def test_copies_make_no_versions_and_need_no_shuffle_of_their_own(spark):
    tickets = tickets_of(spark, {}, {"transaction_id": "T0", "journey_status": "Delayed"}, {"journey_status": None, "actual_arrival_time": None})
    at = dt.datetime(2024, 2, 1)
    history = journey_status_history(tickets.union(tickets), updates_of(spark, (1, "T0", at, "Cancelled", None), (2, "T2", at, None, None)), kept=["price"])
    price = BASE["price"]
    assert rows_of(history.select("transaction_id", "version", "valid_from", "journey_status", "price")) == [
        ("T0", 1, None, "Delayed", price), ("T0", 2, None, "On Time", price), ("T0", 3, at, "Cancelled", price), ("T2", 1, None, None, price)]
    assert plan_of(history).count("Exchange hashpartitioning(") == 2


def test_delay_rates_are_repeated_until_a_correction_restates_them(spark):
    at = lambda m, d=1: dt.datetime(2024, m, d)
    tickets = tickets_of(spark, {"journey_status": "Delayed"}, {}, {"loaded_at": at(3)}, {"date_of_purchase": None, "loaded_at": at(3)})
    found = restated.delay_rate_as_reported(tickets.union(tickets), updates_of(
        spark, (1, "T0", at(3), "On Time", None), (2, "T0", at(3), None, None), (3, "T1", at(5), "Delayed", None),
        (4, "T2", at(1), "Delayed", None), (5, "unknown", at(4), "Delayed", None)))
    share = lambda x: Decimal(x).quantize(Decimal("0.01"))
    assert rows_of(found) == [
        ("2024-01", "2024-01", 2, 1, share("50"), 0), ("2024-03", "2024-01", 3, 1, share("33.33"), 1), ("2024-03", None, 1, 0, share("0"), 0),
        ("2024-04", "2024-01", 3, 1, share("33.33"), 0), ("2024-04", None, 1, 0, share("0"), 0),
        ("2024-05", "2024-01", 3, 2, share("66.67"), 1), ("2024-05", None, 1, 0, share("0"), 0)]


def test_only_lines_with_a_clear_meaning_are_recovered(spark):
    good = {**{c: "x" for c in UPLOAD_FIELDS}, "date_of_purchase": "2024-01-05", "date_of_journey": "2024-01-06", "time_of_purchase": "09:00:00",
            "arrival_time": "10:00:00", "actual_arrival_time": None, "price": "5", "journey_status": "On Time"}
    cases = [("valid", {}), ("valid", {"price": "£5"}), ("dates", {"date_of_purchase": "20240105 ", "date_of_journey": "06/01/2024"}),
             ("times", {"time_of_purchase": "9:00:00", "actual_arrival_time": "9:59:00"}), ("price", {"price": "£ 12,50"}),
             ("zeros", {"price": "12.5000"}), ("status", {"journey_status": "DELAYED"}), ("thousands", {"price": "1,234.50"}),
             ("no date", {"date_of_purchase": "2024/02/30"}), ("spaces", {"journey_status": "On  Time"}), ("status", {"journey_status": "delayed"}), ("", {})]
    lines = [("f", n, *({**good, "transaction_id": name, **change}[c] for c in UPLOAD_FIELDS)) for n, (name, change) in enumerate(cases)]
    repaired = repair.repair_uploads(spark.createDataFrame(lines * 2, UPLOAD_SCHEMA))
    found = repair.recovered_tickets(repaired).select(
        "transaction_id", "line_no", "repaired_fields", "date_of_purchase", "price", "actual_arrival_time", "journey_status")
    day, five = dt.date(2024, 1, 5), Decimal("5.00")
    assert rows_of(found) == [
        ("dates", 2, "date_of_purchase,date_of_journey", day, five, None, "On Time"), ("price", 4, "price", day, Decimal("12.50"), None, "On Time"),
        ("status", 6, "journey_status", day, five, None, "Delayed"),
        ("times", 3, "time_of_purchase,actual_arrival_time", day, five, "09:59:00", "On Time"), ("zeros", 5, "price", day, Decimal("12.50"), None, "On Time")]
    assert rows_of(repair.unrepaired_lines(repaired)) == [
        ("f", 11, "", "transaction_id"), ("f", 7, "thousands", "price"), ("f", 8, "no date", "date_of_purchase"), ("f", 9, "spaces", "journey_status")]


def ratios_by_hand(rows) -> dict:
    """Least squares with one column per route and per factor value; a difference counts if no null vector moves it."""
    rows = [r for r in rows if r["price"] is not None and r["price"] > 0]
    names = [*fare_model.FACTORS[:-1]]
    columns = sorted({("route", (r["departure_station"], r["arrival_destination"])) for r in rows} | {(c, r[c]) for r in rows for c in names}, key=repr)
    x = np.array([[float(v == ((r["departure_station"], r["arrival_destination"]) if f == "route" else r[f])) for f, v in columns] for r in rows])
    terms = np.linalg.lstsq(x, np.array([math.log(r["price"]) for r in rows]), rcond=None)[0]
    _, sizes, vectors = np.linalg.svd(x)
    null = vectors[(sizes > 1e-9).sum():]
    found = {}
    for f in names:
        of = [i for i, c in enumerate(columns) if c[0] == f]
        base = min(of, key=lambda i: (-x[:, i].sum(), columns[i][1] is None, columns[i][1] or ""))
        for i in of:
            told = np.allclose(null[:, i], null[:, base], atol=1e-8)
            found[columns[i]] = (int(x[:, i].sum()), math.exp(terms[i] - terms[base]) if told else None)
    return found


@pytest.mark.parametrize("seed", range(3))
def test_price_ratios_match_least_squares_with_a_column_per_route(spark, seed):
    own = random.Random(seed)
    rows = [{**BASE, "departure_station": own.choice(["A", "B", None]), "arrival_destination": own.choice("CDE"), "ticket_class": own.choice(["S", "F", None]),
             "ticket_type": own.choice(["x", "y", "x=y"]), "purchase_type": own.choice(["Online", "", "online"]), "journey_status": own.choice(["a", "b"]),
             "price": own.choice([None, Decimal(0), *(Decimal(own.randrange(1, 9000)) / 100 for _ in range(9))])} for _ in range(150)]
    # A value found on one route alone, and two that always come together.
    rows += [{**BASE, "departure_station": "Z", "ticket_class": "only here"}] * 3 + [{**BASE, "ticket_type": "p", "purchase_type": "q"}] * 2
    found = {(r.factor, r.value): (r.ticket_count, r.price_ratio) for r in fare_model.fare_drivers(tickets_of(spark, *rows)).collect()}
    assert found.pop(("time_of_day", "Morning")) == (len([r for r in rows if r["price"]]), 1.0)
    expected = ratios_by_hand(rows)
    assert found.keys() == expected.keys() and expected["ticket_class", "only here"][1] is None
    for key, (count, ratio) in expected.items():
        assert found[key] == (count, None if ratio is None else pytest.approx(ratio, rel=1e-9)), key


def test_no_priced_tickets_have_no_drivers(spark):
    assert fare_model.fare_drivers(empty_tickets(spark)).count() == 0
