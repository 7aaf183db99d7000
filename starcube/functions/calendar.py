"""Calendar buckets in UTC, independent of the session time zone.

``date_trunc`` and ``month`` read timestamps in ``spark.sql.session.timeZone``;
these helpers go through the UTC day number instead, so a job gives the same
buckets whatever time zone its session uses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    """Midnight UTC of the first day of the timestamp's UTC calendar month."""
    first = F.trunc(utc_date(ts), "month")
    return F.timestamp_seconds(F.unix_date(first).cast("long") * F.lit(86400))


def utc_day_start(ts: Column) -> Column:
    """Midnight UTC of the timestamp's UTC calendar day."""
    return F.timestamp_seconds(F.unix_date(utc_date(ts)).cast("long") * F.lit(86400))
