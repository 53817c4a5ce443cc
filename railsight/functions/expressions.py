"""Derived ticket fields and exact rounding, as native column expressions.

Nothing here calls Python per row: each helper returns a ``Column`` that
Catalyst compiles into the stage's generated code.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A readable time of day: optional surrounding spaces, hour 0-23 with one or
# two digits, then two-digit minutes and seconds.
TIME_TEXT_PATTERN = r"^([0-9]|[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"

# Purchase-time bands, inclusive bounds in seconds since midnight; anything
# else, including an unreadable or missing time, is Night.
TIME_BANDS = [("Morning", 18000, 43199), ("Midday", 43200, 61199), ("Evening", 61200, 79199)]
NIGHT = "Night"
BAND_ORDER = ["Morning", "Midday", "Evening", "Night"]

WEEKDAY_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_time_text(c: Column | str) -> Column:
    """True when the text, trimmed of spaces, is H:MM:SS or HH:MM:SS; null stays null."""
    return F.trim(_col(c)).rlike(TIME_TEXT_PATTERN)


def time_seconds(c: Column | str) -> Column:
    """Seconds since midnight of a time-of-day text, null when unreadable.

    Text order is not time order once hours lose their leading zero
    (``9:05:00`` sorts after ``10:00:00``), so every comparison of times goes
    through this number.
    """
    t = F.trim(_col(c))
    hour = F.substring_index(t, ":", 1).try_cast("int")
    minute = F.substring(t, -5, 2).try_cast("int")
    second = F.substring(t, -2, 2).try_cast("int")
    return F.when(t.rlike(TIME_TEXT_PATTERN), hour * 3600 + minute * 60 + second).cast("int")


def short_hour(c: Column | str) -> Column:
    """True for a readable time whose hour has a single digit."""
    t = F.trim(_col(c))
    return t.rlike(TIME_TEXT_PATTERN) & (F.length(t) == 7)


def month_label(c: Column | str) -> Column:
    """Year and month of a date as ``yyyy-MM`` text."""
    return F.date_format(_col(c), "yyyy-MM")


def delay_minutes(actual_sec: Column | str, scheduled_sec: Column | str, wrap_midnight: bool = False) -> Column:
    """Signed whole minutes from scheduled to actual arrival, truncated toward zero.

    An arrival after midnight yields a large negative value, since the time
    texts carry no date. With ``wrap_midnight`` an arrival that seems more
    than twelve hours early counts as one on the next day.
    """
    diff = _col(actual_sec) - _col(scheduled_sec)
    if wrap_midnight:
        diff = F.when(diff < -43200, diff + 86400).otherwise(diff)
    return ((diff - diff % 60) / 60).cast("int")


def lead_days(purchase_date: Column | str, journey_date: Column | str) -> Column:
    """Signed calendar days from purchase to journey."""
    return F.datediff(_col(journey_date), _col(purchase_date))


def day_type(journey_date: Column | str) -> Column:
    """``Weekend`` for a Saturday or Sunday journey, else ``Weekday`` (a null date too)."""
    return F.when(F.dayofweek(_col(journey_date)).isin(1, 7), "Weekend").otherwise("Weekday")


def weekday_name(journey_date: Column | str) -> Column:
    """Full English weekday name, ``Monday`` .. ``Sunday``."""
    return F.date_format(_col(journey_date), "EEEE")


def time_band(seconds: Column | str) -> Column:
    """Morning, Midday, Evening or Night for seconds since midnight."""
    s = _col(seconds)
    expr = None
    for name, lo, hi in TIME_BANDS:
        expr = F.when(s.between(lo, hi), name) if expr is None else expr.when(s.between(lo, hi), name)
    return expr.otherwise(NIGHT)


def order_in(c: Column | str, values: list[str]) -> Column:
    """1-based position of the value in ``values``; 0 when absent or null."""
    arr = F.array(*[F.lit(v) for v in values])
    return F.coalesce(F.array_position(arr, _col(c)), F.lit(0))


def round_ratio(numerator: Column | str, denominator: Column | str, scale: int = 2,
                multiplier: int = 1) -> Column:
    """``multiplier * numerator / denominator`` rounded half away from zero.

    Both inputs must hold whole numbers. The quotient is formed with exact
    integer arithmetic, so no intermediate rounding (double, or a decimal
    division's limited scale) can move a result across a half. Null when the
    denominator is zero or null. Returns ``decimal(33, scale)``.
    """
    n = _col(numerator).cast("decimal(32,0)") * F.lit(multiplier).cast("decimal(10,0)")
    d = _col(denominator).cast("decimal(32,0)")
    factor = 10 ** scale
    a = F.abs(n) * F.lit(2 * factor).cast("decimal(20,0)") + F.abs(d)
    b = F.abs(d) * F.lit(2).cast("decimal(1,0)")
    q = ((a - F.pmod(a, b)) / b).cast("decimal(30,0)")
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    unit = F.lit(Decimal(1).scaleb(-scale)) if scale > 0 else F.lit(Decimal(1))
    return F.when(d != 0, (signed * unit).cast(f"decimal(33,{scale})"))


def mean_rounded(total: Column | str, count: Column | str, input_scale: int = 0,
                 scale: int = 2, dtype: str = "decimal(18,2)") -> Column:
    """Mean ``total / count`` rounded half away from zero, from an exact sum.

    ``input_scale`` is the number of decimals of the summed values (2 for
    prices, 0 for whole minutes or days). Null when the count is zero.
    """
    unit = 10 ** input_scale
    n = _col(total) * F.lit(unit)
    d = _col(count) * F.lit(unit)
    return round_ratio(n, d, scale).cast(dtype)


def pct_text(part: Column | str, whole: Column | str) -> Column:
    """``100 * part / whole`` to two decimals, written as ``12.34%``; null if ``whole`` is 0."""
    return F.concat(round_ratio(part, whole, 2, multiplier=100).cast("string"), F.lit("%"))


def gbp_text(amount: Column | str) -> Column:
    """A two-decimal amount written as ``12.34 GBP``; null stays null."""
    return F.concat(_col(amount).cast("decimal(38,2)").cast("string"), F.lit(" GBP"))
