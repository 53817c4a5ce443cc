"""Entry points over a dataset folder.

A dataset folder holds one Parquet table per name: ``rail_tickets``,
``journey_updates``, ``ticket_uploads`` and ``stations``. Each function here reads the
tables it needs with their explicit schema and returns the result of one
analysis as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import types as T

from railsight.plans import (cleaning, demand, disruption, fare_model, fares, pricing, profile, punctuality, quality, repair, restated,
                             scan, trains)
from railsight.session import work_dir
from railsight.sources import TICKET_SCHEMA, read_journey_updates, read_stations, read_ticket_uploads, read_tickets

# Typed tickets of the upload load, with the export line each was taken from.
UPLOAD_LOAD_SCHEMA = T.StructType(
    TICKET_SCHEMA.fields[:-1]
    + [T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType())])

REPAIRED_SCHEMA = T.StructType(UPLOAD_LOAD_SCHEMA.fields + [T.StructField("repaired_fields", T.StringType())])


def table_path(dataset_dir: str, name: str) -> str:
    return f"{dataset_dir.rstrip('/')}/{name}.parquet"


def tickets(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_tickets(spark, table_path(dataset_dir, "rail_tickets"))


def journey_updates(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_journey_updates(spark, table_path(dataset_dir, "journey_updates"))


def ticket_uploads(spark: SparkSession, dataset_dir: str) -> DataFrame:
    return read_ticket_uploads(spark, table_path(dataset_dir, "ticket_uploads"))


# Scan and profile

def ticket_scan(spark, dataset_dir):
    return scan.ticket_scan(tickets(spark, dataset_dir))


def tickets_enriched(spark, dataset_dir):
    return scan.tickets_enriched(tickets(spark, dataset_dir))


def column_profile(spark, dataset_dir):
    return profile.column_profile(tickets(spark, dataset_dir))


def row_count(spark, dataset_dir):
    return profile.row_count(tickets(spark, dataset_dir))


def price_summary(spark, dataset_dir):
    return profile.price_summary(tickets(spark, dataset_dir))


def purchase_date_range(spark, dataset_dir):
    return profile.purchase_date_range(tickets(spark, dataset_dir))


# Prices and revenue

def channel_price_vs_overall(spark, dataset_dir):
    return pricing.channel_price_vs_overall(tickets(spark, dataset_dir))


def monthly_revenue_change(spark, dataset_dir):
    return pricing.monthly_revenue_change(tickets(spark, dataset_dir))


def price_by_time_of_day(spark, dataset_dir):
    return pricing.price_by_time_of_day(tickets(spark, dataset_dir))


def price_gap_by_status(spark, dataset_dir):
    return pricing.price_gap_by_status(tickets(spark, dataset_dir))


def status_price_pivot(spark, dataset_dir):
    return pricing.status_price_pivot(tickets(spark, dataset_dir))


def cumulative_revenue_by_month(spark, dataset_dir):
    return pricing.cumulative_revenue_by_month(tickets(spark, dataset_dir))


def first_class_premium_by_route(spark, dataset_dir):
    return pricing.first_class_premium_by_route(tickets(spark, dataset_dir))


def price_quantiles_by_class(spark, dataset_dir):
    return pricing.price_quantiles_by_class(tickets(spark, dataset_dir))


def approx_price_quantiles(spark, dataset_dir):
    return pricing.approx_price_quantiles(tickets(spark, dataset_dir))


def route_revenue_ranking(spark, dataset_dir):
    return pricing.route_revenue_ranking(tickets(spark, dataset_dir))


def route_monthly_revenue_change(spark, dataset_dir):
    return pricing.route_monthly_revenue_change(tickets(spark, dataset_dir))


def route_delay_trend(spark, dataset_dir):
    return punctuality.route_delay_trend(tickets(spark, dataset_dir))


# Delays and punctuality

def top_delay_stations(spark, dataset_dir):
    return punctuality.top_delay_stations(tickets(spark, dataset_dir))


def delay_rate_by_class(spark, dataset_dir):
    return punctuality.delay_rate_by_class(tickets(spark, dataset_dir))


def delay_rate_by_journey_month(spark, dataset_dir):
    return punctuality.delay_rate_by_journey_month(tickets(spark, dataset_dir))


def delay_by_reason(spark, dataset_dir):
    return punctuality.delay_by_reason(tickets(spark, dataset_dir))


def punctuality_by_day_type(spark, dataset_dir):
    return punctuality.punctuality_by_day_type(tickets(spark, dataset_dir))


def delay_by_weekday(spark, dataset_dir):
    return punctuality.delay_by_weekday(tickets(spark, dataset_dir))


def overall_delay_rate(spark, dataset_dir):
    return punctuality.overall_delay_rate(tickets(spark, dataset_dir))


def overall_avg_delay(spark, dataset_dir):
    return punctuality.overall_avg_delay(tickets(spark, dataset_dir))


def route_punctuality(spark, dataset_dir):
    return punctuality.route_punctuality(tickets(spark, dataset_dir))


def top_delay_routes(spark, dataset_dir):
    return punctuality.top_delay_routes(tickets(spark, dataset_dir))


def weekday_delay_by_station(spark, dataset_dir):
    return punctuality.weekday_delay_by_station(tickets(spark, dataset_dir))


def delay_reason_share(spark, dataset_dir):
    return punctuality.delay_reason_share(tickets(spark, dataset_dir))


def cancellation_rate_by_route(spark, dataset_dir):
    return punctuality.cancellation_rate_by_route(tickets(spark, dataset_dir))


def station_delay_rank_by_month(spark, dataset_dir):
    return punctuality.station_delay_rank_by_month(tickets(spark, dataset_dir))


def station_delay_outliers(spark, dataset_dir):
    return punctuality.station_delay_outliers(tickets(spark, dataset_dir))


def delay_minutes_histogram(spark, dataset_dir):
    return punctuality.delay_minutes_histogram(tickets(spark, dataset_dir))


def approx_delay_quantiles_by_station(spark, dataset_dir):
    return punctuality.approx_delay_quantiles_by_station(tickets(spark, dataset_dir))


# Demand

def top_routes_by_month(spark, dataset_dir):
    return demand.top_routes_by_month(tickets(spark, dataset_dir))


def top_payment_by_channel(spark, dataset_dir):
    return demand.top_payment_by_channel(tickets(spark, dataset_dir))


def booking_lead_time(spark, dataset_dir):
    return demand.booking_lead_time(tickets(spark, dataset_dir))


def monthly_volume_change(spark, dataset_dir):
    return demand.monthly_volume_change(tickets(spark, dataset_dir))


def top_destinations(spark, dataset_dir):
    return demand.top_destinations(tickets(spark, dataset_dir))


def payment_share_by_channel(spark, dataset_dir):
    return demand.payment_share_by_channel(tickets(spark, dataset_dir))


def hourly_purchase_profile(spark, dataset_dir):
    return demand.hourly_purchase_profile(tickets(spark, dataset_dir))


def channel_mix_by_month(spark, dataset_dir):
    return demand.channel_mix_by_month(tickets(spark, dataset_dir))


def lead_time_histogram(spark, dataset_dir):
    return demand.lead_time_histogram(tickets(spark, dataset_dir))


def approx_distinct_routes(spark, dataset_dir):
    return demand.approx_distinct_routes(tickets(spark, dataset_dir))


def approx_top_routes(spark, dataset_dir):
    return demand.approx_top_routes(tickets(spark, dataset_dir))


def monthly_kpi_summary(spark, dataset_dir):
    return demand.monthly_kpi_summary(tickets(spark, dataset_dir))


def station_scorecard(spark, dataset_dir):
    return demand.station_scorecard(tickets(spark, dataset_dir))


# Data quality

def label_variant_report(spark, dataset_dir):
    return quality.label_variant_report(tickets(spark, dataset_dir))


def duplicate_ticket_report(spark, dataset_dir):
    return quality.duplicate_ticket_report(tickets(spark, dataset_dir))


def time_text_quality(spark, dataset_dir):
    return quality.time_text_quality(tickets(spark, dataset_dir))


def status_consistency_check(spark, dataset_dir):
    return quality.status_consistency_check(tickets(spark, dataset_dir))


def late_load_report(spark, dataset_dir):
    return quality.late_load_report(tickets(spark, dataset_dir))


# Network, sampling and models

def reachable_stations(spark, dataset_dir):
    from railsight.plans import network
    return network.reachable_stations(spark, tickets(spark, dataset_dir))


def stratified_ticket_sample(spark, dataset_dir):
    from railsight.plans import sampling
    return sampling.stratified_ticket_sample(tickets(spark, dataset_dir))


def delay_risk_model(spark, dataset_dir):
    from railsight.plans import models
    return models.delay_risk_model(tickets(spark, dataset_dir))


def monthly_demand_forecast(spark, dataset_dir):
    from railsight.plans import models
    return models.monthly_demand_forecast(tickets(spark, dataset_dir))


# Uploads and journey updates

def ticket_upload_load(spark, dataset_dir):
    """Validate and type the export lines, write tickets and quarantine, read the tickets back."""
    from railsight.plans import uploads as up
    out = work_dir(spark, "ticket_upload_load")
    up.load_ticket_uploads(ticket_uploads(spark, dataset_dir), f"{out}/tickets", f"{out}/rejects")
    return spark.read.schema(UPLOAD_LOAD_SCHEMA).parquet(f"{out}/tickets")


def clean_ticket_table(spark, dataset_dir):
    """Write the clean ticket table, and beside it the station texts that no listed station matches."""
    raw, stations = tickets(spark, dataset_dir), read_stations(spark, table_path(dataset_dir, "stations"))
    out = work_dir(spark, "clean_ticket_table")
    clean = cleaning.clean_tickets(raw, stations)
    clean.write.parquet(f"{out}/tickets")
    cleaning.unlisted_stations(raw, stations).write.parquet(f"{out}/unlisted_stations")
    return spark.read.schema(clean.schema).parquet(f"{out}/tickets")


def journey_status_history(spark, dataset_dir):
    """Write every version of each ticket's journey outcome, and read the table back."""
    from railsight.plans import updates as upd
    out = work_dir(spark, "journey_status_history")
    history = upd.journey_status_history(tickets(spark, dataset_dir), journey_updates(spark, dataset_dir))
    history.write.parquet(out)
    return spark.read.schema(history.schema).parquet(out)


def disruption_episodes(spark, dataset_dir):
    return disruption.disruption_episodes(tickets(spark, dataset_dir))


def punctuality_cube(spark, dataset_dir):
    return disruption.punctuality_cube(tickets(spark, dataset_dir))


def fare_outliers(spark, dataset_dir):
    return fares.fare_outliers(tickets(spark, dataset_dir))


def split_ticket_savings(spark, dataset_dir):
    return fares.split_ticket_savings(tickets(spark, dataset_dir))


def fare_drivers(spark, dataset_dir):
    return fare_model.fare_drivers(tickets(spark, dataset_dir))


def train_runs(spark, dataset_dir):
    return trains.train_runs(tickets(spark, dataset_dir), read_stations(spark, table_path(dataset_dir, "stations")))


def delay_refund_ledger(spark, dataset_dir):
    """Write the ledger of refunds owed, and read the table back."""
    out = work_dir(spark, "delay_refund_ledger")
    ledger = restated.delay_refund_ledger(tickets(spark, dataset_dir), journey_updates(spark, dataset_dir))
    ledger.write.parquet(out)
    return spark.read.schema(ledger.schema).parquet(out)


def delay_rate_as_reported(spark, dataset_dir):
    return restated.delay_rate_as_reported(tickets(spark, dataset_dir), journey_updates(spark, dataset_dir))


def ticket_upload_repair(spark, dataset_dir):
    """Write the recovered tickets, and beside them the lines that are still invalid."""
    out = work_dir(spark, "ticket_upload_repair")
    repair.write_repaired_uploads(ticket_uploads(spark, dataset_dir), f"{out}/tickets", f"{out}/unrepaired_lines")
    return spark.read.schema(REPAIRED_SCHEMA).parquet(f"{out}/tickets")


def ticket_table_refresh(spark, dataset_dir):
    """Write a new version of the ticket table with its rejects and orphans, and sum it up by month."""
    from railsight.plans import refresh
    folder = refresh.refresh_ticket_table(spark, tickets(spark, dataset_dir), ticket_uploads(spark, dataset_dir),
                                          journey_updates(spark, dataset_dir), work_dir(spark, "ticket_table_refresh"))
    return refresh.refresh_summary(spark.read.parquet(f"{folder}/tickets"))


def ticket_incremental_append(spark, dataset_dir):
    """The ticket table with uploaded tickets it does not hold yet; these go to a folder of their own."""
    from railsight.plans import uploads as up
    base = tickets(spark, dataset_dir)
    added = f"{work_dir(spark, 'ticket_incremental_append')}/added"
    up.append_new_tickets(spark, added, ticket_uploads(spark, dataset_dir), base)
    return base.unionByName(read_tickets(spark, added))


def ticket_upload_rejects(spark, dataset_dir):
    from railsight.plans import uploads as up
    return up.ticket_upload_rejects(ticket_uploads(spark, dataset_dir))


def upload_file_summary(spark, dataset_dir):
    from railsight.plans import uploads as up
    return up.upload_file_summary(ticket_uploads(spark, dataset_dir))


def journey_update_merge(spark, dataset_dir):
    """Merge the latest update of each ticket, write the table and the orphans, read the table back."""
    from railsight.plans import updates as upd
    out = work_dir(spark, "journey_update_merge")
    upd.write_merged_tickets(tickets(spark, dataset_dir), journey_updates(spark, dataset_dir),
                             f"{out}/tickets", f"{out}/orphans")
    return read_tickets(spark, f"{out}/tickets")


def orphan_updates(spark, dataset_dir):
    from railsight.plans import updates as upd
    return upd.orphan_updates(tickets(spark, dataset_dir), journey_updates(spark, dataset_dir))


def ticket_table_partitioned_write(spark, dataset_dir):
    """Write the tickets partitioned by purchase month and read the folder back."""
    from railsight.plans import storage
    out = work_dir(spark, "ticket_table_partitioned_write")
    storage.write_partitioned_by_month(tickets(spark, dataset_dir), f"{out}/tickets")
    return storage.read_partitioned_tickets(spark, f"{out}/tickets")


def analysis_report_batch(spark, dataset_dir):
    from railsight.plans import report
    out = work_dir(spark, "analysis_report_batch")
    return report.write_analysis_report(spark, tickets(spark, dataset_dir), out)


# Streaming

def ticket_stream_ingest(spark, dataset_dir):
    from railsight import streaming
    out = work_dir(spark, "ticket_stream_ingest")
    streaming.ingest_ticket_stream(spark, table_path(dataset_dir, "rail_tickets"), f"{out}/tickets",
                                   f"{out}/checkpoint")
    return read_tickets(spark, f"{out}/tickets")


def latest_journey_status(spark, dataset_dir):
    from railsight import streaming
    from railsight.streaming.jobs import read_status_table
    out = work_dir(spark, "latest_journey_status")
    streaming.run_latest_journey_status(spark, table_path(dataset_dir, "journey_updates"), f"{out}/status",
                                        f"{out}/checkpoint")
    return read_status_table(spark, f"{out}/status")


def streaming_monthly_revenue(spark, dataset_dir):
    from railsight import streaming
    from railsight.streaming.jobs import read_result
    out = work_dir(spark, "streaming_monthly_revenue")
    streaming.run_monthly_revenue(spark, table_path(dataset_dir, "rail_tickets"), f"{out}/result",
                                  f"{out}/checkpoint")
    return read_result(spark, f"{out}/result")


def streaming_daily_station_delay(spark, dataset_dir):
    from railsight import streaming
    from railsight.streaming.jobs import read_result
    out = work_dir(spark, "streaming_daily_station_delay")
    streaming.run_daily_station_delay(spark, table_path(dataset_dir, "rail_tickets"), f"{out}/result",
                                      f"{out}/checkpoint")
    return read_result(spark, f"{out}/result")


def streaming_station_alerts(spark, dataset_dir):
    """The board of delayed and cancelled journeys after all updates have been streamed."""
    from railsight.streaming.alerts import run_station_alerts
    from railsight.streaming.jobs import read_result
    out = work_dir(spark, "streaming_station_alerts")
    run_station_alerts(spark, table_path(dataset_dir, "journey_updates"), tickets(spark, dataset_dir),
                       f"{out}/board", f"{out}/checkpoint")
    return read_result(spark, f"{out}/board")


# Relational building blocks, each as a small query over the tickets

def _rel():
    from railsight.plans import relational
    return relational


def project_columns(spark, dataset_dir):
    return scan.project_columns(tickets(spark, dataset_dir))


def filter_compare(spark, dataset_dir):
    return _rel().filter_compare(tickets(spark, dataset_dir))


def filter_in(spark, dataset_dir):
    return _rel().filter_in(tickets(spark, dataset_dir))


def predicate_between(spark, dataset_dir):
    return _rel().predicate_between(tickets(spark, dataset_dir))


def case_when(spark, dataset_dir):
    return _rel().case_when(tickets(spark, dataset_dir))


def staged_query(spark, dataset_dir):
    return _rel().staged_query(tickets(spark, dataset_dir))


def join_cross_scalar(spark, dataset_dir):
    return _rel().join_cross_scalar(tickets(spark, dataset_dir))


def join_inner_equi(spark, dataset_dir):
    return _rel().join_inner_equi(tickets(spark, dataset_dir))


def group_by_columns(spark, dataset_dir):
    return _rel().group_by_columns(tickets(spark, dataset_dir))


def group_by_expression(spark, dataset_dir):
    return _rel().group_by_expression(tickets(spark, dataset_dir))


def agg_count(spark, dataset_dir):
    return _rel().agg_count(tickets(spark, dataset_dir))


def agg_sum(spark, dataset_dir):
    return _rel().agg_sum(tickets(spark, dataset_dir))


def agg_avg(spark, dataset_dir):
    return _rel().agg_avg(tickets(spark, dataset_dir))


def agg_min_max(spark, dataset_dir):
    return _rel().agg_min_max(tickets(spark, dataset_dir))


def agg_stddev_pop(spark, dataset_dir):
    return _rel().agg_stddev_pop(tickets(spark, dataset_dir))


def agg_conditional_count(spark, dataset_dir):
    return _rel().agg_conditional_count(tickets(spark, dataset_dir))


def agg_pivot(spark, dataset_dir):
    return _rel().agg_pivot(tickets(spark, dataset_dir))


def round_two_places(spark, dataset_dir):
    return _rel().round_two_places(tickets(spark, dataset_dir))


def row_number_global(spark, dataset_dir):
    return _rel().row_number_global(tickets(spark, dataset_dir))


def row_number_partitioned(spark, dataset_dir):
    return _rel().row_number_partitioned(tickets(spark, dataset_dir))


def lag_previous(spark, dataset_dir):
    return _rel().lag_previous(tickets(spark, dataset_dir))


def month_bucket(spark, dataset_dir):
    return _rel().month_bucket(tickets(spark, dataset_dir))


def delay_minutes(spark, dataset_dir):
    return _rel().delay_minutes_per_ticket(tickets(spark, dataset_dir))


def lead_days(spark, dataset_dir):
    return _rel().lead_days_per_ticket(tickets(spark, dataset_dir))


def day_of_week(spark, dataset_dir):
    return _rel().day_of_week(tickets(spark, dataset_dir))


def day_name(spark, dataset_dir):
    return _rel().day_name(tickets(spark, dataset_dir))
