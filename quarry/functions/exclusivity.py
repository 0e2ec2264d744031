"""Exclusivity-expiry classifications used by the drug dashboard."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Expiry bucket labels, from expired to exclusive for at least four more years.
EXPIRED = "Expired"
EXPIRING_SOON = "Expiring Soon"
WITHIN_2_YEARS = "Expiring within 2 years"
WITHIN_3_YEARS = "Expiring within 3 years"
EXCLUSIVE_4_YEARS = "Exclusive for next 4 years"
BUCKETS = (EXPIRED, EXPIRING_SOON, WITHIN_2_YEARS, WITHIN_3_YEARS, EXCLUSIVE_4_YEARS)


def expiry_status(days: Column) -> Column:
    """'yet to expire' when days > 0, else 'expired'."""
    return F.when(days > 0, "yet to expire").otherwise("expired")


def expiry_bucket(days: Column) -> Column:
    """<= 0 Expired; 1-365 Expiring Soon; 366-730 within 2 years; 731-1095 within 3
    years; >= 1096 Exclusive for next 4 years; NULL stays NULL."""
    return (F.when(days <= 0, EXPIRED)
            .when(days <= 365, EXPIRING_SOON)
            .when(days <= 730, WITHIN_2_YEARS)
            .when(days <= 1095, WITHIN_3_YEARS)
            .when(days >= 1096, EXCLUSIVE_4_YEARS))


def generic_entry_flag(days: Column, horizon: int = 180) -> Column:
    """1 when exclusivity has ended or ends within ``horizon`` days, else 0."""
    return F.when(days <= horizon, 1).otherwise(0)


def expiring_flag(days: Column, horizon: int = 180) -> Column:
    """1 when 0 < days <= horizon, else 0."""
    return F.when((days > 0) & (days <= horizon), 1).otherwise(0)


def timeline_span(date: Column, days: Column, anchor: str | _dt.date = "2035-01-01") -> Column:
    """Length of a timeline bar: (anchor - date) in days, plus ``days``."""
    return F.datediff(F.lit(str(anchor)).cast("date"), date) + days
