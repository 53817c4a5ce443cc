"""First look at the ticket table: columns, size, price range, date range."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from railsight.operators import unpivot_one_row


def column_profile(tickets: DataFrame) -> DataFrame:
    """One row per column: its name, type and how many rows hold null there.

    All null counts come from a single aggregate over the table.
    """
    fields = tickets.schema.fields
    counts = tickets.agg(*[F.count_if(F.col(f.name).isNull()).alias(f"n{i}") for i, f in enumerate(fields)])
    rows = [(f.name, [f"n{i}"]) for i, f in enumerate(fields)]
    types = F.create_map(*[x for f in fields for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    long = unpivot_one_row(counts, rows, "column_name", ["null_count"])
    return long.select("column_name", types[F.col("column_name")].alias("data_type"),
                       F.col("null_count").cast("bigint"))


def row_count(tickets: DataFrame) -> DataFrame:
    """The number of ticket rows, repeats and rows with nulls included."""
    return tickets.agg(F.count(F.lit(1)).alias("row_count"))


def price_summary(tickets: DataFrame) -> DataFrame:
    """Lowest, highest and unrounded mean price over non-null prices."""
    return tickets.agg(
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.try_divide(F.sum("price").cast("double"), F.count("price")).alias("avg_price"),
    )


def purchase_date_range(tickets: DataFrame) -> DataFrame:
    """First and last purchase date."""
    return tickets.agg(F.min("date_of_purchase").alias("min_date"), F.max("date_of_purchase").alias("max_date"))


# Reference statements (DuckDB) for the profile queries.
ROW_COUNT_SQL = "SELECT count(*) AS row_count FROM rail_tickets"

PRICE_SUMMARY_SQL = """
SELECT min(price) AS min_price, max(price) AS max_price,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_price
FROM rail_tickets
"""

PURCHASE_DATE_RANGE_SQL = """
SELECT min(date_of_purchase) AS min_date, max(date_of_purchase) AS max_date FROM rail_tickets
"""

COLUMN_PROFILE_SQL = """
SELECT * FROM (VALUES
  ('transaction_id', 'string', (SELECT count(*) FILTER (WHERE transaction_id IS NULL) FROM rail_tickets)),
  ('date_of_purchase', 'date', (SELECT count(*) FILTER (WHERE date_of_purchase IS NULL) FROM rail_tickets)),
  ('time_of_purchase', 'string', (SELECT count(*) FILTER (WHERE time_of_purchase IS NULL) FROM rail_tickets)),
  ('purchase_type', 'string', (SELECT count(*) FILTER (WHERE purchase_type IS NULL) FROM rail_tickets)),
  ('payment_method', 'string', (SELECT count(*) FILTER (WHERE payment_method IS NULL) FROM rail_tickets)),
  ('ticket_class', 'string', (SELECT count(*) FILTER (WHERE ticket_class IS NULL) FROM rail_tickets)),
  ('ticket_type', 'string', (SELECT count(*) FILTER (WHERE ticket_type IS NULL) FROM rail_tickets)),
  ('price', 'decimal(12,2)', (SELECT count(*) FILTER (WHERE price IS NULL) FROM rail_tickets)),
  ('departure_station', 'string', (SELECT count(*) FILTER (WHERE departure_station IS NULL) FROM rail_tickets)),
  ('arrival_destination', 'string', (SELECT count(*) FILTER (WHERE arrival_destination IS NULL) FROM rail_tickets)),
  ('date_of_journey', 'date', (SELECT count(*) FILTER (WHERE date_of_journey IS NULL) FROM rail_tickets)),
  ('arrival_time', 'string', (SELECT count(*) FILTER (WHERE arrival_time IS NULL) FROM rail_tickets)),
  ('actual_arrival_time', 'string', (SELECT count(*) FILTER (WHERE actual_arrival_time IS NULL) FROM rail_tickets)),
  ('journey_status', 'string', (SELECT count(*) FILTER (WHERE journey_status IS NULL) FROM rail_tickets)),
  ('reason_for_delay', 'string', (SELECT count(*) FILTER (WHERE reason_for_delay IS NULL) FROM rail_tickets)),
  ('loaded_at', 'timestamp_ntz', (SELECT count(*) FILTER (WHERE loaded_at IS NULL) FROM rail_tickets))
) AS p(column_name, data_type, null_count)
"""
