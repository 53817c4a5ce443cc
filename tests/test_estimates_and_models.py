"""Approximate, sampled and learned outputs checked against exact brute-force answers."""

from __future__ import annotations

import calendar
import os
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from railsight import jobs
from railsight.functions import delay_minutes, time_seconds
from railsight.plans import demand, models, network, pricing, punctuality, sampling


@pytest.fixture(scope="module")
def tickets(spark, data_root):
    return jobs.tickets(spark, os.path.join(data_root, "sf0.01")).cache()


def _rank_ok(sorted_values, value, q, tol):
    """True when some position of ``value`` in the sorted list is within tol*n of q*n."""
    n = len(sorted_values)
    positions = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(p - q * n) <= tol * n + 1 for p in positions)


def test_approx_price_quantiles(tickets):
    prices = sorted(r[0] for r in tickets.select("price").dropna().collect())
    for q, price in pricing.approx_price_quantiles(tickets).collect():
        assert _rank_ok(prices, price, q, 0.001)


def test_approx_delay_quantiles_by_station(tickets):
    delay = delay_minutes(time_seconds("actual_arrival_time"), time_seconds("arrival_time"))
    rows = tickets.filter(F.col("journey_status") == "Delayed").select("departure_station", delay.alias("d")) \
        .dropna(subset=["d"]).collect()
    by_station = defaultdict(list)
    for s, d in rows:
        by_station[s].append(d)
    got = punctuality.approx_delay_quantiles_by_station(tickets).collect()
    assert len(got) == len(by_station)
    for s, n, med, p95 in got:
        values = sorted(by_station[s])
        assert n == len(values)
        assert _rank_ok(values, med, 0.5, 0.01) and _rank_ok(values, p95, 0.95, 0.01)


def test_approx_distinct_routes(tickets):
    exact = {r[0]: (r[1], r[2]) for r in tickets.groupBy(F.date_format("date_of_purchase", "yyyy-MM")).agg(
        F.count(F.lit(1)), F.count_distinct("departure_station", "arrival_destination")).collect()}
    for month, n, est in demand.approx_distinct_routes(tickets).collect():
        assert n == exact[month][0]
        assert abs(est - exact[month][1]) <= 0.05 * exact[month][1]


def test_approx_top_routes(tickets):
    n = tickets.count()
    counts = {(r[0], r[1]): r[2] for r in tickets.groupBy("departure_station", "arrival_destination").count().collect()}
    got = {(r[0], r[1]): r[2] for r in demand.approx_top_routes(tickets).collect()}
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.009 * n and abs(c - counts[k]) <= 0.001 * n for k, c in got.items())


def test_reachable_stations_match_breadth_first_search(spark, tickets):
    legs = {(a, b) for a, b in tickets.select("departure_station", "arrival_destination").dropna().collect()
            if a != b}
    nxt = defaultdict(set)
    for a, b in legs:
        nxt[a].add(b)
    expected = {}
    for origin in {a for a, _ in legs}:
        seen, todo = {origin: 0}, deque([origin])
        while todo:
            x = todo.popleft()
            for y in nxt[x]:
                if y not in seen:
                    seen[y] = seen[x] + 1
                    todo.append(y)
        expected.update({(origin, d): k for d, k in seen.items() if d != origin})
    got = {(o, d): k for o, d, k in network.reachable_stations(spark, tickets).collect()}
    assert got == expected


def test_stratified_sample_is_reproducible_and_per_station(tickets):
    a = sampling.stratified_ticket_sample(tickets, fraction=0.2)
    b = sampling.stratified_ticket_sample(tickets.repartition(7), fraction=0.2)
    ids_a = sorted(r[0] for r in a.select("transaction_id").collect())
    assert ids_a == sorted(r[0] for r in b.select("transaction_id").collect())
    total = {r[0]: r[1] for r in tickets.groupBy("departure_station").count().collect()}
    kept = {r[0]: r[1] for r in a.groupBy("departure_station").count().collect()}
    big = [s for s, n in total.items() if n >= 500]
    assert big and all(abs(kept.get(s, 0) / total[s] - 0.2) < 0.05 for s in big)
    only = sampling.stratified_ticket_sample(tickets, fraction=0.0, fractions={"Kingsmere Central": 1.0})
    assert only.count() == total["Kingsmere Central"]


def _log_loss(p):
    p = F.least(F.greatest(p, F.lit(1e-12)), F.lit(1 - 1e-12))
    return -F.avg(F.col("label") * F.log(p) + (1 - F.col("label")) * F.log(1 - p))


def test_delay_model_beats_the_base_rate_on_held_out_rows(tickets):
    scored = models.delay_risk_model(tickets).cache()
    base_rate = scored.filter(~F.col("held_out")).agg(F.avg("label")).first()[0]
    held = scored.filter("held_out")
    n, lo, hi, model_loss, base_loss = held.agg(
        F.count(F.lit(1)), F.min("delay_probability"), F.max("delay_probability"),
        _log_loss(F.col("delay_probability")), _log_loss(F.lit(base_rate))).first()
    assert n > 0 and 0.0 <= lo <= hi <= 1.0
    assert model_loss < base_loss
    assert scored.count() == tickets.count()
    scored.unpersist()


def test_a_single_strength_is_used_without_validation(tickets):
    assert models.choose_reg_param(models.delay_features(tickets), grid=(0.05,)) == 0.05


def test_demand_forecast_covers_every_route(tickets):
    fc = models.monthly_demand_forecast(tickets)
    routes = tickets.filter(F.col("date_of_purchase").isNotNull()).select(
        "departure_station", "arrival_destination").distinct().count()
    assert fc.count() == routes
    assert fc.filter((F.col("forecast_tickets") < 0) | (F.col("forecast_month") != "2024-05")).count() == 0


def monthly_sales(tickets):
    """Tickets and revenue by route and month, months counted from year 0."""
    cells = defaultdict(lambda: [0, 0.0])
    for dep, arr, day, price in tickets.filter(F.col("date_of_purchase").isNotNull()).select(
            "departure_station", "arrival_destination", "date_of_purchase", "price").collect():
        cell = cells[(dep, arr), day.year * 12 + day.month - 1]
        cell[0] += 1
        cell[1] += float(price) if price is not None else 0.0
    return cells


def test_demand_forecast_matches_a_count_by_hand(tickets):
    cells = monthly_sales(tickets)
    days = lambda m: calendar.monthrange(m // 12, m % 12 + 1)[1]
    last = max(m for _, m in cells)
    got = {(r[0], r[1]): r for r in models.monthly_demand_forecast(tickets).collect()}
    assert set(got) == {route for route, _ in cells}
    for route, row in got.items():
        assert row["history_months"] == sum(r == route for r, _ in cells)
        for k, name in enumerate(("forecast_tickets", "forecast_revenue")):
            daily = sum(cells.get((route, m), (0, 0.0))[k] / days(m) for m in (last, last - 1)) / 2
            assert abs(float(row[name]) - daily * days(last + 1)) < 0.011


def test_demand_forecast_beats_repeating_the_last_month(tickets):
    cells = monthly_sales(tickets)
    held_out = max(m for _, m in cells)
    forecasts = models.monthly_demand_forecast(tickets.where(
        F.col("date_of_purchase") < F.make_date(F.lit(held_out // 12), F.lit(held_out % 12 + 1), F.lit(1)))).collect()
    for k, name in enumerate(("forecast_tickets", "forecast_revenue")):
        sold = [cells.get(((r[0], r[1]), held_out), (0, 0.0))[k] for r in forecasts]
        before = [cells.get(((r[0], r[1]), held_out - 1), (0, 0.0))[k] for r in forecasts]
        assert sum(abs(float(r[name]) - s) for r, s in zip(forecasts, sold)) < sum(abs(b - s) for b, s in zip(before, sold))
