"""Reproducible stratified samples of tickets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Number of buckets the 64-bit row hash is reduced to when drawing a sample.
_BUCKETS = 1_000_000


def stratified_ticket_sample(tickets: DataFrame, fraction: float = 0.1,
                             fractions: dict[str, float] | None = None,
                             stratum: str = "departure_station", seed: int = 42) -> DataFrame:
    """Keep each ticket with the probability given for its stratum.

    Every stratum gets ``fraction`` unless ``fractions`` names its own. The
    draw is a hash of the transaction id and the seed, not a random number,
    so it is the same on every run and on every retried task, and a busy
    station costs nothing extra: no per-station window, sort or count.
    Copies of one ticket share their id and are kept or dropped together.
    """
    draw = F.pmod(F.xxhash64(F.col("transaction_id"), F.lit(seed)), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))
    rate = F.lit(float(fraction))
    if fractions:
        table = F.create_map(*[x for k, v in fractions.items() for x in (F.lit(k), F.lit(float(v)))])
        rate = F.coalesce(table[F.col(stratum)], rate)
    return tickets.filter(draw < rate)
