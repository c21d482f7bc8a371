"""Calendar dates of timestamps in UTC, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ordermill.functions.text import col_of


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp.

    ``to_date`` uses the session time zone; shifting the instant by that
    zone's offset first makes the session rendering equal the UTC one.
    """
    return F.to_date(F.to_utc_timestamp(col_of(ts), F.current_timezone()))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")
