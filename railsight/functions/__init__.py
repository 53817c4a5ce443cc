"""Column expressions shared by the analyses, all Spark built-ins."""

from railsight.functions.expressions import (
    TIME_TEXT_PATTERN,
    day_type,
    delay_minutes,
    gbp_text,
    is_time_text,
    lead_days,
    mean_rounded,
    month_label,
    pct_text,
    round_ratio,
    short_hour,
    time_band,
    time_seconds,
    weekday_name,
)

__all__ = [
    "TIME_TEXT_PATTERN",
    "day_type",
    "delay_minutes",
    "gbp_text",
    "is_time_text",
    "lead_days",
    "mean_rounded",
    "month_label",
    "pct_text",
    "round_ratio",
    "short_hour",
    "time_band",
    "time_seconds",
    "weekday_name",
]
