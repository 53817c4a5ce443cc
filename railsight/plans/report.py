"""Run every ticket analysis once and write each result to its own folder."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railsight.plans import demand, disruption, fare_model, fares, models, network, pricing, profile, punctuality, quality

# The analyses of the batch report, by output folder name.
REPORT_ANALYSES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "row_count": profile.row_count,
    "price_summary": profile.price_summary,
    "purchase_date_range": profile.purchase_date_range,
    "column_profile": profile.column_profile,
    "channel_price_vs_overall": pricing.channel_price_vs_overall,
    "monthly_revenue_change": pricing.monthly_revenue_change,
    "price_by_time_of_day": pricing.price_by_time_of_day,
    "price_gap_by_status": pricing.price_gap_by_status,
    "status_price_pivot": pricing.status_price_pivot,
    "cumulative_revenue_by_month": pricing.cumulative_revenue_by_month,
    "first_class_premium_by_route": pricing.first_class_premium_by_route,
    "price_quantiles_by_class": pricing.price_quantiles_by_class,
    "route_revenue_ranking": pricing.route_revenue_ranking,
    "route_monthly_revenue_change": pricing.route_monthly_revenue_change,
    "route_delay_trend": punctuality.route_delay_trend,
    "top_delay_stations": punctuality.top_delay_stations,
    "delay_rate_by_class": punctuality.delay_rate_by_class,
    "delay_rate_by_journey_month": punctuality.delay_rate_by_journey_month,
    "delay_by_reason": punctuality.delay_by_reason,
    "punctuality_by_day_type": punctuality.punctuality_by_day_type,
    "delay_by_weekday": punctuality.delay_by_weekday,
    "overall_delay_rate": punctuality.overall_delay_rate,
    "overall_avg_delay": punctuality.overall_avg_delay,
    "route_punctuality": punctuality.route_punctuality,
    "top_delay_routes": punctuality.top_delay_routes,
    "weekday_delay_by_station": punctuality.weekday_delay_by_station,
    "delay_reason_share": punctuality.delay_reason_share,
    "cancellation_rate_by_route": punctuality.cancellation_rate_by_route,
    "station_delay_rank_by_month": punctuality.station_delay_rank_by_month,
    "station_delay_outliers": punctuality.station_delay_outliers,
    "delay_minutes_histogram": punctuality.delay_minutes_histogram,
    "top_routes_by_month": demand.top_routes_by_month,
    "top_payment_by_channel": demand.top_payment_by_channel,
    "booking_lead_time": demand.booking_lead_time,
    "monthly_volume_change": demand.monthly_volume_change,
    "top_destinations": demand.top_destinations,
    "payment_share_by_channel": demand.payment_share_by_channel,
    "hourly_purchase_profile": demand.hourly_purchase_profile,
    "channel_mix_by_month": demand.channel_mix_by_month,
    "lead_time_histogram": demand.lead_time_histogram,
    "monthly_kpi_summary": demand.monthly_kpi_summary,
    "station_scorecard": demand.station_scorecard,
    "time_text_quality": quality.time_text_quality,
    "status_consistency_check": quality.status_consistency_check,
    "late_load_report": quality.late_load_report,
    "label_variant_report": quality.label_variant_report,
    "duplicate_ticket_report": quality.duplicate_ticket_report,
    "approx_price_quantiles": pricing.approx_price_quantiles,
    "approx_delay_quantiles_by_station": punctuality.approx_delay_quantiles_by_station,
    "approx_distinct_routes": demand.approx_distinct_routes,
    "approx_top_routes": demand.approx_top_routes,
    "reachable_stations": lambda tickets: network.reachable_stations(tickets.sparkSession, tickets),
    "delay_risk_model": models.delay_risk_model,
    "monthly_demand_forecast": models.monthly_demand_forecast,
    "disruption_episodes": disruption.disruption_episodes,
    "punctuality_cube": disruption.punctuality_cube,
    "fare_outliers": fares.fare_outliers,
    "split_ticket_savings": fares.split_ticket_savings,
    "fare_drivers": fare_model.fare_drivers,
}


def write_analysis_report(spark: SparkSession, tickets: DataFrame, out_dir: str,
                          analyses: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
                          concurrency: int = 8) -> DataFrame:
    """Write each analysis to ``out_dir/<name>`` and return (analysis, path, row_count).

    Each analysis reads only its own columns, with its filters pushed into
    the scan, so no copy of the ticket table is kept. Each output is replaced
    whole, so a rerun yields the same folders. Up to ``concurrency`` analyses
    are submitted at once, so the small final stages of one overlap the scans
    of the next instead of leaving executors idle.
    """
    chosen = analyses or REPORT_ANALYSES
    root = out_dir.rstrip("/")

    def write(item):
        name, fn = item
        fn(tickets).write.mode("overwrite").parquet(f"{root}/{name}")

    with ThreadPoolExecutor(max_workers=max(1, concurrency)) as pool:
        list(pool.map(write, chosen.items()))
    parts = [spark.read.parquet(f"{root}/{name}").agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("analysis"), F.lit(f"{root}/{name}").alias("path"), "row_count")
             for name in chosen]
    return reduce(DataFrame.unionByName, parts)
