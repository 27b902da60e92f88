"""Gate-clock helpers. Gate events arrive in UTC; branch rules use UTC-5 wall time with no DST."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday codes of the grace rules, Sunday first: D L M MI J V S.
WEEKDAY_CODES = ["D", "L", "M", "MI", "J", "V", "S"]
LOCAL_OFFSET_HOURS = -5


def _col(x: Column | str) -> Column:
    return F.col(x) if isinstance(x, str) else x


def to_local(ts: Column | str) -> Column:
    """UTC wall time to UTC-5 wall time, a fixed offset."""
    return _col(ts) + F.make_dt_interval(hours=F.lit(LOCAL_OFFSET_HOURS))


def weekday_code(local_ts: Column | str) -> Column:
    """Rule code of the day of week (``dayofweek`` is 1 for Sunday)."""
    return F.element_at(F.array(*[F.lit(c) for c in WEEKDAY_CODES]), F.dayofweek(_col(local_ts)))


def minute_of_day(local_ts: Column | str) -> Column:
    c = _col(local_ts)
    return (F.hour(c) * 60 + F.minute(c)).cast("int")


def local_literal(time: dt.datetime | dt.date) -> Column:
    """A zone-less time as it reads. A Python datetime literal would pass through the host's zone."""
    return F.lit(time.isoformat()).cast("timestamp_ntz")
