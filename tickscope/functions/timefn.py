"""Time columns for tick data.

Tick files stamp each row with a spreadsheet serial day number in UTC. These helpers turn
it into a Spark ``TIMESTAMP`` and derive exchange-local fields from that instant. Every
helper works on epoch microseconds, so none depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days from the spreadsheet epoch (1899-12-30) to the Unix epoch (1970-01-01).
SERIAL_UNIX_EPOCH_DAYS = 25569
MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000
EXCHANGE_TZ = "America/New_York"
# Regular trading hours, both ends included.
DEFAULT_OPEN = "09:30:00"
DEFAULT_CLOSE = "16:00:00"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def serial_to_micros(xltime: Column | str) -> Column:
    """Epoch microseconds of a serial day number.

    The whole days and the fraction are converted apart: multiplying the full serial by
    86400e6 loses about a microsecond near day 40,000, and trades and quotes must land on
    the same instant to meet in the merge.
    """
    x = _col(xltime)
    days = F.floor(x)
    frac_us = F.round((x - days) * F.lit(86400e6)).cast("long")
    return (days - F.lit(SERIAL_UNIX_EPOCH_DAYS)) * F.lit(MICROS_PER_DAY) + frac_us


def serial_to_timestamp(xltime: Column | str) -> Column:
    """UTC instant of a serial day number, as a Spark TIMESTAMP."""
    return F.timestamp_micros(serial_to_micros(xltime))


def exact_div(x: Column, d: int) -> Column:
    """Floor division of a long column by a positive integer, exact for any magnitude."""
    return ((x - F.pmod(x, F.lit(d))) / F.lit(d)).cast("long")


def local_micros(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Wall-clock microseconds since 1970-01-01 in ``tz`` (daylight saving applied)."""
    return F.unix_micros(F.from_utc_timestamp(_col(ts), tz))


def session_date(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Local calendar date of an instant."""
    return F.date_from_unix_date(exact_div(local_micros(ts, tz), MICROS_PER_DAY).cast("int"))


def local_time_of_day_micros(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Microseconds since local midnight."""
    return F.pmod(local_micros(ts, tz), F.lit(MICROS_PER_DAY))


def local_hour(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """Local clock hour, 0 to 23."""
    return F.floor(local_time_of_day_micros(ts, tz) / F.lit(3_600_000_000)).cast("int")


def local_timestamp_ntz(ts: Column | str, tz: str = EXCHANGE_TZ) -> Column:
    """The instant as a wall-clock TIMESTAMP_NTZ in ``tz``."""
    midnight = session_date(ts, tz).cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", local_time_of_day_micros(ts, tz), midnight)


def clock_micros(hhmmss: str) -> int:
    """Microseconds since midnight of an ``HH:MM[:SS[.ffffff]]`` clock time."""
    t = _dt.time.fromisoformat(hhmmss)
    return ((t.hour * 60 + t.minute) * 60 + t.second) * MICROS_PER_SECOND + t.microsecond


def in_trading_hours(
    ts: Column | str,
    open_time: str = DEFAULT_OPEN,
    close_time: str = DEFAULT_CLOSE,
    tz: str = EXCHANGE_TZ,
) -> Column:
    """True when the local time of day lies in [open_time, close_time], both ends in."""
    tod = local_time_of_day_micros(ts, tz)
    return tod.between(clock_micros(open_time), clock_micros(close_time))


def floor_micros(ts: Column | str, width_us: int) -> Column:
    """Index of the ``width_us`` slot holding ``ts``, slots aligned to the Unix epoch.

    Exchange-zone offsets are whole hours, so any slot width dividing one hour is also
    aligned to the local clock.
    """
    return exact_div(F.unix_micros(_col(ts)), width_us)


def slot_start(slot: Column | str, width_us: int) -> Column:
    """Start instant of a slot index from :func:`floor_micros`."""
    return F.timestamp_micros(_col(slot) * F.lit(width_us))


def serial_day(d: _dt.date | str) -> float:
    """Serial day number of a calendar date's UTC midnight."""
    if isinstance(d, str):
        d = _dt.date.fromisoformat(d)
    return float((d - _dt.date(1899, 12, 30)).days)


def serial_range_for_sessions(start: _dt.date | str | None, end: _dt.date | str | None) -> Column | None:
    """A loose ``xltime`` range that holds every row of local sessions in [start, end].

    Session dates are derived from the instant, so Catalyst cannot push a session filter
    into the scan. This superset of it (one day of slack on each side covers any zone
    offset) can be pushed, and lets Parquet skip row groups by their ``xltime`` statistics.
    """
    cond = None
    if start is not None:
        cond = F.col("xltime") >= F.lit(serial_day(start) - 1.0)
    if end is not None:
        hi = F.col("xltime") < F.lit(serial_day(end) + 2.0)
        cond = hi if cond is None else cond & hi
    return cond
