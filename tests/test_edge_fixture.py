"""Golden results on the ten-row edge fixture, worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from railsight.plans import demand, fares, pricing, profile, punctuality, quality, relational
from tests.fixtures import edge_tickets, empty_tickets


@pytest.fixture(scope="module")
def t(spark):
    return edge_tickets(spark).cache()


def rows(df):
    return [tuple(r) for r in df.collect()]


def as_set(df):
    return set(rows(df))


def test_profile(t):
    assert rows(profile.row_count(t)) == [(10,)]
    (mn, mx, avg), = rows(profile.price_summary(t))
    assert (mn, mx) == (D("0.00"), D("50.00")) and abs(avg - 20.001111) < 1e-6
    nulls = dict((r[0], r[2]) for r in rows(profile.column_profile(t)))
    assert nulls["time_of_purchase"] == 1 and nulls["price"] == 1
    assert nulls["actual_arrival_time"] == 2 and nulls["reason_for_delay"] == 3 and nulls["transaction_id"] == 0


def test_channel_price_vs_overall(t):
    assert as_set(pricing.channel_price_vs_overall(t)) == {
        ("Online", "2023-12", "10.01 GBP", "20.00 GBP"), ("Online", "2024-01", "45.00 GBP", "20.00 GBP"),
        ("Online", "2024-04", "15.00 GBP", "20.00 GBP"), ("Station", "2024-01", "18.33 GBP", "20.00 GBP"),
        ("Station", "2024-03", "0.00 GBP", "20.00 GBP"),
    }


def test_top_delay_stations(t):
    assert rows(punctuality.top_delay_stations(t).orderBy("avg_time_diff_ranked")) == [
        ("E", D("45.00"), 1), ("A", D("30.00"), 2), ("D", D("30.00"), 3), ("F", D("10.00"), 4), ("B", D("0.00"), 5)]


def test_delay_rate_by_class(t):
    assert as_set(punctuality.delay_rate_by_class(t)) == {
        ("First Class", "2023-12", 2, 1, "50.00%"), ("Standard", "2024-01", 5, 4, "80.00%"),
        ("Standard", "2024-03", 1, 1, "100.00%"), ("Standard", "2024-04", 2, 1, "50.00%")}


def test_delay_by_reason(t):
    assert as_set(punctuality.delay_by_reason(t)) == {
        ("Signal Failure", D("0.00")), ("Staff Shortage", D("-1420.00")), ("Technical Issue", D("10.00")),
        ("Weather", D("30.00")), (None, D("45.00"))}


def test_monthly_revenue_change(t):
    assert rows(pricing.monthly_revenue_change(t)) == [
        ("2023-12", D("20.01"), None, None, None),
        ("2024-01", D("145.00"), D("20.01"), D("124.99"), "624.64%"),
        ("2024-03", D("0.00"), D("145.00"), D("-145.00"), "-100.00%"),
        ("2024-04", D("15.00"), D("0.00"), D("15.00"), None)]


def test_price_by_time_of_day(t):
    assert rows(pricing.price_by_time_of_day(t)) == [
        ("Morning", D("15.01"), 2), ("Midday", D("35.00"), 2), ("Evening", D("27.50"), 2), ("Night", D("8.33"), 4)]


def test_punctuality_by_day_type(t):
    assert rows(punctuality.punctuality_by_day_type(t)) == [("Weekday", 8, 2, 6), ("Weekend", 2, 0, 1)]


def test_top_routes_by_month(t):
    assert as_set(demand.top_routes_by_month(t)) == {
        ("A", "B", "2023-12", 2, 1), ("D", "A", "2024-01", 2, 1), ("B", "A", "2024-01", 1, 2),
        ("C", "A", "2024-01", 1, 3), ("F", "A", "2024-03", 1, 1), ("A", "B", "2024-04", 1, 1),
        ("G", "A", "2024-04", 1, 2)}


def test_top_payment_by_channel(t):
    assert as_set(demand.top_payment_by_channel(t)) == {
        ("Online", "Credit Card", 4, 1), ("Station", "Credit Card", 2, 1)}


def test_booking_lead_time(t):
    assert as_set(demand.booking_lead_time(t)) == {("Advance", D("2.00"), 0.58), ("Anytime", D("0.00"), 0.0)}


def test_price_gap_by_status(t):
    assert rows(pricing.price_gap_by_status(t)) == [(D("12.51"), D("17.50"), D("4.99"), "39.89%")]


def test_delay_by_weekday(t):
    assert rows(punctuality.delay_by_weekday(t)) == [
        ("Monday", D("13.00")), ("Tuesday", D("0.00")), ("Wednesday", D("0.00")), ("Thursday", D("-1420.00")),
        ("Friday", D("45.00")), ("Saturday", D("30.00")), ("Sunday", None)]


def test_monthly_volume_change(t):
    assert as_set(demand.monthly_volume_change(t)) == {
        ("2023-12", 2, None, 1, None), ("2024-01", 5, 3, 4, 3), ("2024-03", 1, -4, 1, -3), ("2024-04", 2, 1, 1, 0)}


def test_overall_figures(t):
    assert rows(punctuality.overall_delay_rate(t)) == [(10, 7, "70.00%")]
    assert rows(punctuality.overall_avg_delay(t)) == [(D("-217.50"),)]
    assert as_set(demand.top_destinations(t)) == {("A", 7, 1), ("B", 3, 2)}


def test_route_punctuality(t):
    expected = {("A", "B", 3, 2, "66.67%"), ("D", "A", 2, 0, "0.00%")}
    expected |= {(x, "A", 1, 0, "0.00%") for x in "BCEFG"}
    assert as_set(punctuality.route_punctuality(t)) == expected


def test_empty_table(spark):
    e = empty_tickets(spark)
    assert rows(profile.row_count(e)) == [(0,)]
    assert rows(profile.price_summary(e)) == [(None, None, None)]
    assert rows(profile.purchase_date_range(e)) == [(None, None)]
    assert rows(pricing.price_gap_by_status(e)) == [(None, None, None, None)]
    assert rows(punctuality.overall_avg_delay(e)) == [(None,)]
    assert rows(punctuality.overall_delay_rate(e)) == [(0, 0, None)]
    assert rows(pricing.approx_price_quantiles(e)) == [(q / 10, None) for q in range(1, 10)]
    assert rows(punctuality.top_delay_stations(e)) == []


def test_route_delay_trend(t):
    # A second delayed A -> B ticket two months later, 45 minutes late.
    later = t.filter("transaction_id = 'TX0000000000000000'").withColumn(
        "transaction_id", F.lit("TX00000000000000AA")).withColumn(
        "date_of_purchase", F.to_date(F.lit("2024-02-10"))).withColumn("actual_arrival_time", F.lit("10:45:00"))
    got = as_set(punctuality.route_delay_trend(t.unionByName(later)))
    assert got == {
        ("A", "B", "2023-12", 1, D("30.00"), None, None), ("A", "B", "2024-02", 1, D("45.00"), D("30.00"), D("15.00")),
        ("B", "A", "2024-01", 1, D("0.00"), None, None), ("C", "A", "2024-01", 1, D("-1420.00"), None, None),
        ("D", "A", "2024-01", 1, D("30.00"), None, None), ("E", "A", "2024-01", 1, D("45.00"), None, None),
        ("F", "A", "2024-03", 1, D("10.00"), None, None), ("G", "A", "2024-04", 1, None, None, None)}
    assert rows(punctuality.route_delay_trend(empty_tickets(t.sparkSession))) == []


def test_late_load_report(t):
    # Station A's tickets are loaded on 2 January and G's journey date is unknown.
    shifted = t.withColumn("loaded_at", F.when(F.col("departure_station") == "A",
                                               F.lit("2024-01-02 09:00:00").cast("timestamp_ntz"))
                           .otherwise(F.col("loaded_at"))) \
        .withColumn("date_of_journey", F.when(F.col("departure_station") == "G", F.lit(None).cast("date"))
                    .otherwise(F.col("date_of_journey")))
    day = dt.date(2024, 5, 1)
    assert as_set(quality.late_load_report(shifted)) == {
        (dt.date(2024, 1, 2), "A", 3, 1, "33.33%", 1), (day, "B", 1, 1, "100.00%", 119),
        (day, "C", 1, 1, "100.00%", 118), (day, "D", 2, 2, "100.00%", 116), (day, "E", 1, 1, "100.00%", 89),
        (day, "F", 1, 1, "100.00%", 58)}


def test_a_month_without_delays_stays_in_the_join(t):
    others = t.where("transaction_id <> 'TX0000000000000000'")  # the delayed ticket of December
    assert as_set(relational.join_inner_equi(others)) == {
        ("2023-12", 1, 0), ("2024-01", 5, 4), ("2024-03", 1, 1), ("2024-04", 2, 1)}


def test_delay_reason_share(t):
    assert as_set(punctuality.delay_reason_share(t)) == {
        ("Weather", 3, "42.86%"), ("Signal Failure", 1, "14.29%"), ("Staff Shortage", 1, "14.29%"),
        ("Technical Issue", 1, "14.29%"), (None, 1, "14.29%")}


def test_a_line_end_makes_a_time_unreadable(t):
    late = t.withColumn("time_of_purchase", F.lit("10:05:07\n"))
    assert [r.purchase_hour for r in demand.hourly_purchase_profile(late).collect()] == [None]
    found = {r[0]: r.invalid_count for r in quality.time_text_quality(late).collect()}
    assert found["time_of_purchase"] == 10


def test_arrivals_past_midnight_on_request(t):
    # Delays of 30, 0, 20 (past midnight), 30, 45 and 10 minutes.
    assert rows(punctuality.overall_avg_delay(t, wrap_midnight=True)) == [(D("22.50"),)]
    assert ("C", D("20.00")) in {r[:2] for r in rows(punctuality.top_delay_stations(t, wrap_midnight=True).select(
        "departure_station", "avg_time_diff"))}


def test_fare_outliers(t):
    cheap = t.filter("departure_station = 'C'").drop("transaction_id", "price")
    fares_ = [("a", 2), ("b", 2), ("c", 3), ("d", 3), ("e", 20), ("f", 21), ("f", 21)]  # lower median of six: 3
    priced = cheap.join(t.sparkSession.createDataFrame(fares_, "transaction_id string, price int"))
    assert rows(fares.fare_outliers(priced).select("transaction_id")) == []
    found = fares.fare_outliers(priced, times_usual=6).select("transaction_id", "usual_price", "group_size")
    assert as_set(found) == {("e", 3, 6), ("f", 3, 6)}


def test_fare_outliers_are_found_without_shuffling_tickets_by_route(spark):
    prices = {None: [1, 1, 1, 10, 11], "A": [2, 2, 2, 2, None, 99], "B": [0, 0, 0, 5, 5], "C": [1, 1, 1, 50]}
    priced = spark.createDataFrame(
        [(f"{station}{i}", station, "Z", "Standard", None, p) for station, of in prices.items() for i, p in enumerate(of)] * 2,
        "transaction_id string, departure_station string, arrival_destination string, ticket_class string, ticket_type string, price int")
    found = fares.fare_outliers(priced)
    assert as_set(found.select("transaction_id", "departure_station", "usual_price", "group_size")) == {("A5", "A", 2, 5), ("None4", None, 1, 5)}
    assert found.count() == 2 and fares.fare_outliers(priced.limit(0)).count() == 0
    assert "SortMergeJoin" not in found._jdf.queryExecution().executedPlan().toString()
