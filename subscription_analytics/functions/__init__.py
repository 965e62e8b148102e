"""Column expressions shared by the analyses."""

from subscription_analytics.functions.measures import (
    activity_status,
    completed_months,
    hours,
    month_name,
    pct,
    ratio,
    utc_date,
)

__all__ = [
    "activity_status",
    "completed_months",
    "hours",
    "month_name",
    "pct",
    "ratio",
    "utc_date",
]
