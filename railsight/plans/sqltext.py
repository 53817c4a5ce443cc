"""SQL-text helpers for the DuckDB reference statements kept beside each analysis.

The statements restate each analysis independently in plain SQL over the
raw tables (``rail_tickets``, ``journey_updates``, ``ticket_uploads``), so
tests can compare the Spark result with them. Rounding is done with exact
integer arithmetic, since DuckDB's decimal averages and divisions are
doubles.
"""

from __future__ import annotations

TIME_RE = "'^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$'"


def secs(c: str) -> str:
    """Seconds since midnight of a time text, NULL when unreadable."""
    t = f"trim({c})"
    return (f"(CASE WHEN regexp_matches({t}, {TIME_RE}) THEN "
            f"CAST(split_part({t}, ':', 1) AS INTEGER) * 3600 + CAST(split_part({t}, ':', 2) AS INTEGER) * 60"
            f" + CAST(split_part({t}, ':', 3) AS INTEGER) END)")


def delay() -> str:
    """Whole minutes late, truncated toward zero."""
    diff = f"({secs('actual_arrival_time')} - {secs('arrival_time')})"
    return f"(CAST(sign({diff}) AS BIGINT) * (abs({diff}) // 60))"


def wrapped_delay() -> str:
    """Whole minutes late; an arrival that seems over twelve hours early is one on the next day."""
    diff = f"({secs('actual_arrival_time')} - {secs('arrival_time')})"
    diff = f"({diff} + CASE WHEN {diff} < -43200 THEN 86400 ELSE 0 END)"
    return f"(CAST(sign({diff}) AS BIGINT) * (abs({diff}) // 60))"


def rr(n: str, d: str, scale: int = 2, dtype: str = "DECIMAL(18,2)") -> str:
    """``n / d`` rounded half away from zero to ``scale`` decimals; NULL when d is 0 or NULL."""
    f = 10 ** scale
    nn, dd = f"CAST({n} AS HUGEINT)", f"CAST({d} AS HUGEINT)"
    q = f"(sign({nn}) * sign({dd}) * ((2 * {f} * abs({nn}) + abs({dd})) // (2 * abs({dd}))))"
    unit = f"CAST(0.{'0' * (scale - 1)}1 AS DECIMAL({scale + 1},{scale}))" if scale else "1"
    return f"(CASE WHEN {dd} <> 0 THEN CAST(CAST({q} AS DECIMAL(30,0)) * {unit} AS {dtype}) END)"


def pct(n: str, d: str) -> str:
    """``100 * n / d`` to two decimals as text with a percent sign."""
    return f"(CAST({rr(f'100 * ({n})', d, 2, 'DECIMAL(38,2)')} AS VARCHAR) || '%')"


def cents(c: str) -> str:
    return f"CAST(({c}) * 100 AS HUGEINT)"


def price_mean(cond: str | None = None) -> str:
    """Mean price of the (optionally filtered) rows, rounded to two decimals."""
    if cond:
        return rr(f"sum(CASE WHEN {cond} THEN {cents('price')} END)",
                  f"100 * count(CASE WHEN {cond} THEN price END)")
    return rr(f"sum({cents('price')})", "100 * count(price)")


def delay_mean(cond: str | None = None) -> str:
    d = delay()
    if cond:
        return rr(f"sum(CASE WHEN {cond} THEN {d} END)", f"count(CASE WHEN {cond} THEN {d} END)")
    return rr(f"sum({d})", f"count({d})")


def month(c: str) -> str:
    return f"strftime({c}, '%Y-%m')"


def lead() -> str:
    return "(date_of_journey - date_of_purchase)"
