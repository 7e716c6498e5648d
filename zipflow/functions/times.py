"""Event-time parsing and bucket keys.

Events carry ``yyyyMMdd-HHmmss`` text without a zone; it is read as UTC.
Callers must run with ``spark.sql.session.timeZone=UTC`` (the job entry
points set it) so that truncation and epoch conversion agree with that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# First run of 8 digits, a dash and 6 digits anywhere in the text.
EVENT_TIME_RUN = r"(\d{8}-\d{6})"
EVENT_TIME_FORMAT = "yyyyMMdd-HHmmss"

# Integer key layouts of the exported views, by grain.
KEY_FORMATS = {"hour": "yyyyMMddHH", "day": "yyyyMMdd", "second": "yyyyMMddHHmmss"}
GRAINS = ("second", "minute", "hour", "day", "month")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_event_time(c: Column | str) -> Column:
    """First ``yyyyMMdd-HHmmss`` run in the text as a timestamp.

    Null when there is no run or it is no real time (month 13, 30 February,
    hour 24); trailing text such as ``Z`` or ``.250`` is ignored.
    """
    run = F.nullif(F.regexp_extract(_col(c), EVENT_TIME_RUN, 1), F.lit(""))
    return F.try_to_timestamp(run, F.lit(EVENT_TIME_FORMAT))


def truncate(ts: Column | str, grain: str) -> Column:
    """Start of the second, minute, hour, day or month containing ``ts``."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; expected one of {GRAINS}")
    return F.date_trunc(grain, _col(ts))


def bucket_key(ts: Column | str, grain: str) -> Column:
    """Integer key of a bucket: ``yyyyMMddHH`` for hours, ``yyyyMMdd`` for days."""
    if grain == "second":
        return F.date_format(_col(ts), KEY_FORMATS[grain]).cast("bigint")
    return F.date_format(_col(ts), KEY_FORMATS[grain]).cast("int")


def key_to_epoch_ms(key: Column | str, grain: str) -> Column:
    """Integer hour or day key back to epoch milliseconds (UTC).

    All 24 hours stay distinct: the whole key is parsed, not a slice of it.
    """
    text = _col(key).cast("string")
    return F.unix_millis(F.to_timestamp(text, KEY_FORMATS[grain]))


def epoch_ms(ts: Column | str) -> Column:
    """Milliseconds since the epoch of a timestamp."""
    return F.unix_millis(_col(ts))


def clock_label(ts: Column | str) -> Column:
    """``HH:mm:ss`` of a second, as the live feed shows it."""
    return F.date_format(_col(ts), "HH:mm:ss")


def as_datetime(value: str | dt.datetime | dt.date) -> dt.datetime:
    """Parse an ISO date or date-time argument on the driver (a scalar, not data)."""
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day)
    return dt.datetime.fromisoformat(str(value).strip().replace("T", " "))


def period_of(value: str | dt.datetime | dt.date, grain: str) -> dt.datetime:
    """Reduce a date or date-time argument to the start of its hour or day."""
    t = as_datetime(value)
    if grain == "hour":
        return t.replace(minute=0, second=0, microsecond=0)
    if grain == "day":
        return t.replace(hour=0, minute=0, second=0, microsecond=0)
    if grain == "second":
        return t.replace(microsecond=0)
    raise ValueError(f"unknown grain {grain!r}")


def default_period(as_of: str | dt.datetime, grain: str) -> dt.datetime:
    """The period the search form offers: the hour two hours back, or yesterday."""
    t = as_datetime(as_of)
    back = dt.timedelta(hours=2) if grain == "hour" else dt.timedelta(days=1)
    return period_of(t - back, grain)


def previous_period(as_of: str | dt.datetime, grain: str) -> dt.datetime:
    """The clock hour (or calendar day) before the one containing ``as_of``."""
    t = as_datetime(as_of)
    back = dt.timedelta(hours=1) if grain == "hour" else dt.timedelta(days=1)
    return period_of(t - back, grain)


def period_end(start: dt.datetime, grain: str) -> dt.datetime:
    """Exclusive end of the bucket starting at ``start``."""
    return start + {"second": dt.timedelta(seconds=1), "hour": dt.timedelta(hours=1),
                    "day": dt.timedelta(days=1)}[grain]


def archive_folder(hour: dt.datetime) -> str:
    """Archive folder name ``yyyy/MM/dd/HH`` of an hour."""
    return hour.strftime("%Y/%m/%d/%H")


def time_prefix(start: dt.datetime, grain: str) -> str:
    """Text every raw timestamp of the bucket must contain (``yyyyMMdd-HH`` / ``yyyyMMdd-``)."""
    return start.strftime("%Y%m%d-%H") if grain == "hour" else start.strftime("%Y%m%d-")


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """Timestamp literal read in the session time zone (UTC in every job).

    Built from text rather than a Python datetime so that the driver's own
    time zone never shifts it.
    """
    return F.lit(as_datetime(value).strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp")
