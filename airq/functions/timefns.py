"""Time keys and text forms of timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from airq.functions.parsing import EXPORT_TS_WRITE_FORMAT, _col


def hour_start(c: Column | str) -> Column:
    """Start of the UTC clock hour holding the timestamp."""
    return F.date_trunc("hour", _col(c))


def day_of(c: Column | str) -> Column:
    """UTC calendar date of the timestamp."""
    return F.to_date(_col(c))


def shift_time(c: Column | str, offset: dt.timedelta = dt.timedelta(0)) -> Column:
    """Add a fixed offset (e.g. a local-time shift) before hours are formed."""
    micros = int(offset / dt.timedelta(microseconds=1))
    if micros == 0:
        return _col(c)
    return F.timestamp_add("MICROSECOND", F.lit(micros), _col(c))


def epoch_seconds(c: Column | str) -> Column:
    """Whole seconds since the epoch."""
    return F.unix_seconds(_col(c))


def seconds_between(earlier: Column | str, later: Column | str) -> Column:
    """Whole seconds from one timestamp to another."""
    return F.unix_seconds(_col(later)) - F.unix_seconds(_col(earlier))


def date_parts(c: Column | str) -> dict[str, Column]:
    """Zero-padded year, month, day and hour text of a UTC timestamp."""
    c = _col(c)
    return {
        "year": F.date_format(c, "yyyy"),
        "month": F.date_format(c, "MM"),
        "day": F.date_format(c, "dd"),
        "hour": F.date_format(c, "HH"),
    }


def format_export_timestamp(c: Column | str) -> Column:
    """Timestamp in the legacy export layout ``MM/DD/YYYY HH:MM``."""
    return F.date_format(_col(c), EXPORT_TS_WRITE_FORMAT)


def utc_literal(moment: dt.datetime) -> Column:
    """A timestamp literal; a moment without a time zone is UTC, whatever the process's zone."""
    return F.lit(moment if moment.tzinfo else moment.replace(tzinfo=dt.timezone.utc))
