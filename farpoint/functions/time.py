"""Arrival-time bucketing of the landing zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def hour_bucket(ts: Column | None = None) -> tuple[Column, Column]:
    """``(day, hour)`` of a timestamp in the session time zone (UTC for the jobs), as ``yy-MM-dd`` and ``HH``.

    With no column, the current time stamps the row, as an archiver does on arrival.
    """
    ts = F.current_timestamp() if ts is None else ts
    return F.date_format(ts, "yy-MM-dd"), F.date_format(ts, "HH")
