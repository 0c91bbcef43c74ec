"""Calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def utc_month_start(ts: Column, spark: SparkSession) -> Column:
    """First instant of the UTC calendar month holding ``ts``.

    ``date_trunc`` works in the session time zone; when that is not UTC the
    instant is moved to UTC wall-clock time, truncated, and moved back.
    """
    tz = spark.conf.get("spark.sql.session.timeZone")
    if tz in ("UTC", "Etc/UTC", "GMT", "Z", "+00:00"):
        return F.date_trunc("month", ts)
    wall_utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), ts.cast("timestamp_ntz"))
    month = F.date_trunc("month", wall_utc).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), month).cast("timestamp")
