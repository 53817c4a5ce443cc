"""Validated loading of ticket export files.

Each export line is checked field by field with native expressions (regular
expressions, strict date parsing), typed, and then reduced to one ticket per
trimmed transaction id: the valid line with the smallest (file, line). The
reduction is a ``min`` over a struct, a hash aggregate with partial
aggregation, so no group of lines is ever sorted or collected.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railsight.session import checkpoint_root, path_exists
from railsight.sources import TICKET_COLUMNS, TICKET_SCHEMA, UPLOAD_FIELDS

# Strict field formats of an export line, applied to the trimmed text; \z, unlike $, allows no line end after it.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
TIME_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
PRICE_PATTERN = r"^[0-9]{1,10}(\.[0-9]{1,2})?\z"
STATUS_LABELS = ["On Time", "Delayed", "Cancelled"]
REQUIRED_TEXT = ["purchase_type", "payment_method", "ticket_class", "ticket_type",
                 "departure_station", "arrival_destination"]

# Fields in the order they are checked; the first failing one names the reject.
CHECK_ORDER = [
    "transaction_id", "date_of_purchase", "time_of_purchase", "purchase_type", "payment_method",
    "ticket_class", "ticket_type", "price", "departure_station", "arrival_destination",
    "date_of_journey", "arrival_time", "actual_arrival_time", "journey_status",
]


def _clean(name: str) -> F.Column:
    return F.trim(F.coalesce(F.col(name), F.lit("")))


def _valid_date(c: F.Column) -> F.Column:
    return c.rlike(DATE_PATTERN) & F.try_to_date(c, "yyyy-MM-dd").isNotNull()


def field_checks() -> dict[str, F.Column]:
    """One boolean per checked field: True when the trimmed text is acceptable."""
    v = {name: _clean(name) for name in UPLOAD_FIELDS}
    checks = {
        "transaction_id": v["transaction_id"] != "",
        "date_of_purchase": _valid_date(v["date_of_purchase"]),
        "time_of_purchase": v["time_of_purchase"].rlike(TIME_PATTERN),
        "price": v["price"].rlike(PRICE_PATTERN),
        "date_of_journey": _valid_date(v["date_of_journey"]),
        "arrival_time": v["arrival_time"].rlike(TIME_PATTERN),
        "actual_arrival_time": (v["actual_arrival_time"] == "") | v["actual_arrival_time"].rlike(TIME_PATTERN),
        "journey_status": v["journey_status"].isin(*STATUS_LABELS),
    }
    for name in REQUIRED_TEXT:
        checks[name] = v[name] != ""
    return {name: checks[name] for name in CHECK_ORDER}


def classify_uploads(uploads: DataFrame) -> DataFrame:
    """Every export line with ``reject_reason``: null when valid, else the first failing field."""
    reason = F.coalesce(*[F.when(~ok, F.lit(name)) for name, ok in field_checks().items()])
    return uploads.withColumn("reject_reason", reason)


def typed_ticket_fields() -> list[F.Column]:
    """The fifteen ticket fields of a valid line, trimmed and typed."""
    v = {name: _clean(name) for name in UPLOAD_FIELDS}
    out = []
    for name in UPLOAD_FIELDS:
        if name in ("date_of_purchase", "date_of_journey"):
            col = F.try_to_date(v[name], "yyyy-MM-dd")
        elif name == "price":
            col = v[name].try_cast("decimal(12,2)")
        elif name in ("actual_arrival_time", "reason_for_delay"):
            col = F.when(v[name] != "", v[name])
        else:
            col = v[name]
        out.append(col.alias(name))
    return out


def _kept_lines(classified: DataFrame) -> DataFrame:
    """One row per trimmed transaction id: fields of its smallest (file, line) valid line."""
    valid = classified.filter(F.col("reject_reason").isNull())
    fields = typed_ticket_fields()
    keyed = valid.select(F.struct(F.col("file_name"), F.col("line_no"), *fields).alias("_line"))
    best = keyed.groupBy(F.col("_line.transaction_id").alias("_tid")).agg(F.min("_line").alias("_line"))
    return best.select(*[F.col(f"_line.{c}").alias(c) for c in UPLOAD_FIELDS],
                       F.col("_line.file_name").alias("file_name"), F.col("_line.line_no").alias("line_no"))


def ticket_upload_load(uploads: DataFrame) -> DataFrame:
    """Typed tickets from the valid export lines, one per trimmed transaction id."""
    return _kept_lines(classify_uploads(uploads))


def ticket_upload_rejects(uploads: DataFrame) -> DataFrame:
    """Every export line that fails validation, with the name of its first failing field."""
    classified = classify_uploads(uploads)
    return classified.filter(F.col("reject_reason").isNotNull()).select(
        "file_name", "line_no", "transaction_id", F.col("reject_reason").alias("reason"))


def upload_file_summary(uploads: DataFrame) -> DataFrame:
    """Per export file: lines, valid lines, rejected lines and valid lines not kept.

    A valid line is kept when it is the smallest (file, line) valid line of its
    trimmed transaction id. Per-file kept counts come from a second aggregate
    over the kept lines, so no per-id window is needed.
    """
    classified = classify_uploads(uploads)
    per_file = classified.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.count_if(F.col("reject_reason").isNull()).alias("valid_count"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected_count"),
    )
    valid = classified.filter(F.col("reject_reason").isNull()).select(
        _clean("transaction_id").alias("_tid"), F.struct("file_name", "line_no").alias("_at"))
    kept = valid.groupBy("_tid").agg(F.min("_at").alias("_at")).groupBy(
        F.col("_at.file_name").alias("file_name")).agg(F.count(F.lit(1)).alias("_kept"))
    joined = per_file.join(kept, "file_name", "left")
    return joined.select(
        "file_name", "line_count", "valid_count", "rejected_count",
        (F.col("valid_count") - F.coalesce(F.col("_kept"), F.lit(0))).cast("bigint").alias("duplicate_count"),
    )


def load_ticket_uploads(uploads: DataFrame, tickets_path: str, rejects_path: str) -> None:
    """Write the typed tickets and the quarantine of invalid lines.

    Both outputs are replaced as a whole, so rerunning over the same files
    gives the same tables. Validation runs once: the classified lines are
    persisted and both writes read them.
    """
    classified = classify_uploads(uploads).persist()
    try:
        _kept_lines(classified).write.mode("overwrite").parquet(tickets_path)
        classified.filter(F.col("reject_reason").isNotNull()).select(
            "file_name", "line_no", "transaction_id", F.col("reject_reason").alias("reason")
        ).write.mode("overwrite").parquet(rejects_path)
    finally:
        classified.unpersist()


def append_new_tickets(spark: SparkSession, table_path: str, uploads: DataFrame, base: DataFrame | None = None) -> int:
    """Append the uploaded tickets whose transaction id isn't held yet, and return their number.

    Held are the ids in the folder ``table_path`` and, if given, in ``base``:
    a table that is left as it is, so that the folder takes new tickets only.
    Ids are read alone and meet the upload in one anti join. A rerun, also
    after a stop part-way through the write, finds the ids already appended
    and adds just what is missing.
    """
    fresh = (ticket_upload_load(uploads).drop("file_name", "line_no")
             .withColumn("loaded_at", F.localtimestamp()).select(*TICKET_COLUMNS))
    exists = path_exists(spark, table_path)
    held = [base] if base is not None else []
    if exists:
        held.append(spark.read.schema(TICKET_SCHEMA).parquet(table_path))
    if held:
        ids = reduce(DataFrame.unionAll, [t.select("transaction_id") for t in held])
        fresh = fresh.join(ids, "transaction_id", "left_anti").select(*TICKET_COLUMNS)
    # Pinned in the shared checkpoint folder, so that a retried task never
    # reads the table it is appending to.
    checkpoint_root(spark)
    fresh = fresh.checkpoint(eager=True)
    appended = fresh.count()
    if appended or not exists:
        fresh.write.mode("append").parquet(table_path)
    return appended


# Reference statements (DuckDB).
def _v(c: str) -> str:
    return f"trim(coalesce({c}, ''))"


_SQL_DATE = "(regexp_matches({v}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') AND TRY_CAST({v} AS DATE) IS NOT NULL)"
_SQL_TIME = "regexp_matches({v}, '^([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')"
_SQL_CHECKS = {
    "transaction_id": f"{_v('transaction_id')} <> ''",
    "date_of_purchase": _SQL_DATE.format(v=_v("date_of_purchase")),
    "time_of_purchase": _SQL_TIME.format(v=_v("time_of_purchase")),
    "price": f"regexp_matches({_v('price')}, '^[0-9]{{1,10}}(\\.[0-9]{{1,2}})?$')",
    "date_of_journey": _SQL_DATE.format(v=_v("date_of_journey")),
    "arrival_time": _SQL_TIME.format(v=_v("arrival_time")),
    "actual_arrival_time": f"({_v('actual_arrival_time')} = '' OR {_SQL_TIME.format(v=_v('actual_arrival_time'))})",
    "journey_status": f"{_v('journey_status')} IN ('On Time', 'Delayed', 'Cancelled')",
    **{c: f"{_v(c)} <> ''" for c in REQUIRED_TEXT},
}
_SQL_REASON = "CASE " + " ".join(f"WHEN NOT ({_SQL_CHECKS[c]}) THEN '{c}'" for c in CHECK_ORDER) + " END"
_SQL_TYPED = ", ".join(
    f"CAST({_v(c)} AS DATE) AS {c}" if c in ("date_of_purchase", "date_of_journey")
    else f"CAST({_v(c)} AS DECIMAL(12,2)) AS {c}" if c == "price"
    else f"nullif({_v(c)}, '') AS {c}" if c in ("actual_arrival_time", "reason_for_delay")
    else f"{_v(c)} AS {c}"
    for c in UPLOAD_FIELDS)

_SQL_CLASSIFIED = f"SELECT *, {_SQL_REASON} AS reject_reason FROM ticket_uploads"

TICKET_UPLOAD_LOAD_SQL = f"""
WITH c AS ({_SQL_CLASSIFIED}),
v AS (
  SELECT {_SQL_TYPED}, file_name, line_no,
         row_number() OVER (PARTITION BY {_v('transaction_id')} ORDER BY file_name, line_no) AS k
  FROM c WHERE reject_reason IS NULL
)
SELECT {", ".join(UPLOAD_FIELDS)}, file_name, line_no FROM v WHERE k = 1
"""

TICKET_UPLOAD_REJECTS_SQL = f"""
WITH c AS ({_SQL_CLASSIFIED})
SELECT file_name, line_no, transaction_id, reject_reason AS reason FROM c WHERE reject_reason IS NOT NULL
"""

UPLOAD_FILE_SUMMARY_SQL = f"""
WITH c AS ({_SQL_CLASSIFIED}),
k AS (
  SELECT file_name, row_number() OVER (PARTITION BY {_v('transaction_id')} ORDER BY file_name, line_no) AS k
  FROM c WHERE reject_reason IS NULL
)
SELECT f.file_name, f.line_count, f.valid_count, f.rejected_count,
       coalesce(d.duplicate_count, 0) AS duplicate_count
FROM (SELECT file_name, count(*) AS line_count, count(*) FILTER (WHERE reject_reason IS NULL) AS valid_count,
             count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_count FROM c GROUP BY 1) f
LEFT JOIN (SELECT file_name, count(*) AS duplicate_count FROM k WHERE k > 1 GROUP BY 1) d USING (file_name)
"""
