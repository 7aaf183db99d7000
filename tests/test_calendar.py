"""UTC calendar buckets do not depend on the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from starcube.functions.calendar import utc_day_start, utc_month_start


def test_buckets_are_utc_in_any_session_zone(spark):
    instants = [datetime(2023, 1, 31, 23, 30, tzinfo=timezone.utc), datetime(2024, 3, 1, 0, 0, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(int(t.timestamp()),) for t in instants], "s long").select(
        F.timestamp_seconds("s").alias("ts"))
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for zone in ("UTC", "America/Los_Angeles", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            results.append([(r[0], r[1]) for r in df.select(
                F.unix_seconds(utc_month_start(F.col("ts"))), F.unix_seconds(utc_day_start(F.col("ts")))).collect()])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    expected = [(int(datetime(2023, 1, 1, tzinfo=timezone.utc).timestamp()),
                 int(datetime(2023, 1, 31, tzinfo=timezone.utc).timestamp())),
                (int(datetime(2024, 3, 1, tzinfo=timezone.utc).timestamp()),
                 int(datetime(2024, 3, 1, tzinfo=timezone.utc).timestamp()))]
    assert results == [expected] * 3
