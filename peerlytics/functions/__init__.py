"""Column expressions shared by the reports, audits and guards."""

from peerlytics.functions.columns import (
    is_label,
    moment_us,
    month_name,
    starts_with,
    time_of_day,
    time_seconds,
    truncated_percent,
)

__all__ = [
    "is_label",
    "moment_us",
    "month_name",
    "starts_with",
    "time_of_day",
    "time_seconds",
    "truncated_percent",
]
