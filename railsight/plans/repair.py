"""Recovering tickets from rejected export lines whose meaning is clear."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from railsight.plans.uploads import STATUS_LABELS, classify_uploads, typed_ticket_fields
from railsight.sources import UPLOAD_FIELDS

#: Patterns and replacements, applied in order to the trimmed text of a field.
_DATES = ((r"\A([0-9]{4})/([0-9]{2})/([0-9]{2})\z", "$1-$2-$3"), (r"\A([0-9]{4})([0-9]{2})([0-9]{2})\z", "$1-$2-$3"),
          (r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1"))
_TIMES = ((r"\A([0-9]:[0-9]{2}:[0-9]{2})\z", "0$1"),)
_PRICES = ((r"\A£ *", ""), (r",([0-9]{2})\z", ".$1"), (r"(\.[0-9]{2})0+\z", "$1"))
REPAIRS = {"date_of_purchase": _DATES, "date_of_journey": _DATES, "time_of_purchase": _TIMES, "arrival_time": _TIMES,
           "actual_arrival_time": _TIMES, "price": _PRICES}


def _trimmed(name: str) -> Column:
    return F.trim(F.coalesce(F.col(name), F.lit("")))


def _repaired(name: str) -> Column:
    text = _trimmed(name)
    for pattern, replacement in REPAIRS.get(name, ()):
        text = F.regexp_replace(text, pattern, replacement)
    if name == "journey_status":
        for label in STATUS_LABELS:
            text = F.when(F.lower(_trimmed(name)) == label.lower(), label).otherwise(text)
    return text


def repair_uploads(uploads: DataFrame) -> DataFrame:
    """Every export line with its fields repaired, the names of those that changed, and both verdicts.

    ``was_rejected`` tells whether the line fails as it stands;
    ``reject_reason`` is the first field that fails after repair, else null.
    """
    changed = F.array_compact(F.array(*(F.when(_repaired(c) != _trimmed(c), c) for c in UPLOAD_FIELDS)))
    fixed = classify_uploads(uploads).select(
        "file_name", "line_no", F.col("reject_reason").isNotNull().alias("was_rejected"),
        F.array_join(changed, ",").alias("repaired_fields"), *(_repaired(c).alias(c) for c in UPLOAD_FIELDS))
    return classify_uploads(fixed)


def recovered_tickets(repaired: DataFrame) -> DataFrame:
    """One ticket per transaction id that only repaired lines hold, from the first of these lines.

    Lines that were valid as they stood sort before all repaired ones, so a
    single minimum per id also tells which ids are loaded already.
    """
    line = F.struct("was_rejected", "file_name", "line_no", *typed_ticket_fields(), "repaired_fields")
    first = repaired.where("reject_reason is null").groupBy("transaction_id").agg(F.min(line).alias("line"))
    return first.where("line.was_rejected").select(
        *(F.col(f"line.{c}") for c in [*UPLOAD_FIELDS, "file_name", "line_no", "repaired_fields"]))


def unrepaired_lines(repaired: DataFrame) -> DataFrame:
    """The lines that are left for a person to look at, with their first failing field."""
    return repaired.where("reject_reason is not null").select(
        "file_name", "line_no", "transaction_id", F.col("reject_reason").alias("reason")).distinct()


def write_repaired_uploads(uploads: DataFrame, tickets_path: str, lines_path: str) -> None:
    """Write the recovered tickets and the lines that stay invalid; lines are repaired once for both."""
    repaired = repair_uploads(uploads).persist()
    try:
        recovered_tickets(repaired).write.mode("overwrite").parquet(tickets_path)
        unrepaired_lines(repaired).write.mode("overwrite").parquet(lines_path)
    finally:
        repaired.unpersist()
