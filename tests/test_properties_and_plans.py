"""Invariants of the analyses and the shape of their physical plans."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from railsight import jobs
from railsight.plans import demand, pricing, profile, punctuality, report


@pytest.fixture(scope="module")
def tickets(spark, data_root):
    return jobs.tickets(spark, os.path.join(data_root, "sf0.01"))


def _sorted(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _alike(df):
    """Rows to compare; the last digits of floating-point sums depend on the order they are added in."""
    return [tuple(pytest.approx(v, rel=1e-12, abs=1e-12) if isinstance(v, float) else v for v in row) for row in _sorted(df)]


@pytest.mark.parametrize("name", sorted(report.REPORT_ANALYSES))
def test_result_does_not_depend_on_partitioning(tickets, name):
    fn = report.REPORT_ANALYSES[name]
    assert _sorted(fn(tickets)) == _alike(fn(tickets.repartition(13, "transaction_id")))


def test_group_counts_sum_to_row_count(tickets):
    n = profile.row_count(tickets).first()[0]
    assert punctuality.delay_rate_by_class(tickets).agg(F.sum("journey_count")).first()[0] == n
    assert pricing.price_by_time_of_day(tickets).agg(F.sum("count_of_tickets")).first()[0] == n
    assert punctuality.punctuality_by_day_type(tickets).agg(F.sum("journey_count")).first()[0] == n
    revenue = tickets.agg(F.sum("price")).first()[0]
    assert pricing.monthly_revenue_change(tickets).agg(F.sum("sum_price")).first()[0] == revenue


def test_ranks_have_no_gaps(tickets):
    ranks = [r[0] for r in pricing.route_revenue_ranking(tickets).select("revenue_rank").collect()]
    assert sorted(ranks) == list(range(1, len(ranks) + 1))
    per_month = demand.top_routes_by_month(tickets).groupBy("month_of_purchase").agg(
        F.collect_list("ticket_count_ranked").alias("r")).collect()
    assert all(sorted(r["r"]) == list(range(1, len(r["r"]) + 1)) for r in per_month)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


#: Analyses that read the tickets more than once, or whose last step starts from a checkpoint.
SCANS = {"delay_reason_share": 2, "fare_outliers": 2, "monthly_demand_forecast": 3, "reachable_stations": 0, "fare_drivers": 0}


@pytest.mark.parametrize("name", sorted(report.REPORT_ANALYSES))
def test_few_scans_and_no_python(spark, tickets, name):
    spark.catalog.clearCache()
    plan = _plan(report.REPORT_ANALYSES[name](tickets))
    assert plan.count("FileScan parquet") == SCANS.get(name, 1), plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_status_filter_reaches_the_scan(spark, tickets):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    spark.catalog.clearCache()
    plan = _plan(punctuality.top_delay_stations(tickets))
    assert "PushedFilters: [IsNotNull(journey_status), EqualTo(journey_status,Delayed)]" in plan
    assert "ReadSchema: struct<departure_station:string,arrival_time:string,actual_arrival_time:string," \
           "journey_status:string>" in plan


def test_top_k_per_group_limits_before_the_shuffle(tickets):
    assert "WindowGroupLimit" in _plan(demand.top_routes_by_month(tickets))
