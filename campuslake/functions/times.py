"""Time handling: zones, epochs, tolerant parsing and two-digit-year date tokens.

Raw times are UTC wall clock stored as ``timestamp_ntz``; the session zone is UTC.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_zone(c: Column | str, zone: str, source_zone: str = "UTC") -> Column:
    """Wall-clock time in ``zone`` of a ``timestamp_ntz`` read in ``source_zone``; daylight saving applies."""
    return F.convert_timezone(F.lit(source_zone), F.lit(zone), _c(c))


def from_epoch(c: Column | str) -> Column:
    """Epoch seconds as a timestamp (instant)."""
    return F.timestamp_seconds(_c(c))


def from_epoch_ntz(c: Column | str) -> Column:
    """Epoch seconds as UTC wall clock (``timestamp_ntz``), whatever the session zone."""
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=_c(c))


def ntz(value) -> Column:
    """A wall-clock literal (datetime, date or text) as ``timestamp_ntz``, independent of the session zone."""
    if isinstance(value, _dt.datetime):
        text = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp_ntz")


def parse_any(c: Column | str, formats: list[str] | tuple[str, ...], blank_is_null: bool = True) -> Column:
    """First format that parses the whole value, as ``timestamp_ntz``; null when none does."""
    v = _c(c)
    if blank_is_null:
        v = F.nullif(v, F.lit(""))
    # read as UTC instants, so that no wall clock falls into a gap of the session zone
    parsed = [F.try_to_timestamp(F.concat(v, F.lit(" +0000")), F.lit(f"{f} Z")) for f in formats]
    out = parsed[0] if len(parsed) == 1 else F.coalesce(*parsed)
    return from_epoch_ntz((F.unix_micros(out) / F.lit(1_000_000).cast("decimal(7,0)")).cast("decimal(18,6)"))


def minute_of_time(c: Column | str) -> Column:
    """Whole minutes of a ``timestamp_ntz`` since 1970, whatever the session zone."""
    c = _c(c)
    return F.datediff(F.to_date(c), F.lit("1970-01-01")) * 1440 + F.hour(c) * 60 + F.minute(c)


def shift_hms(base: Column | str, offset: Column | str) -> Column:
    """``base`` plus an ``HH:mm:ss`` offset; null when the offset does not parse."""
    iv = _c(offset).try_cast("interval hour to second")
    return _c(base) + iv


def hms_parses(offset: Column | str) -> Column:
    return _c(offset).try_cast("interval hour to second").isNotNull()


def date_token_to_date(c: Column | str) -> Column:
    """Read a ``ddMMyy`` token; years 69-99 are 19xx and 00-68 are 20xx; null when unreadable."""
    v = _c(c)
    ok = v.rlike(r"^[0-9]{6}$")
    yy = F.substring(v, 5, 2).cast("int")
    century = F.when(yy >= 69, F.lit("19")).otherwise(F.lit("20"))
    full = F.concat(F.substring(v, 1, 4), century, F.substring(v, 5, 2))
    return F.when(ok, F.try_to_timestamp(full, F.lit("ddMMyyyy"))).cast("date")


def age_days(c: Column | str, as_of: _dt.date | str) -> Column:
    """Whole days from the date ``c`` to ``as_of`` (negative for future dates)."""
    return F.datediff(F.lit(str(as_of)).cast("date"), _c(c))


def before_after(c: Column | str, pivot: Column | str) -> Column:
    """'after' when ``c`` falls in a later minute than ``pivot``, else 'before' (nulls included)."""
    later = minute_of_time(c) > minute_of_time(pivot)
    return F.when(later, F.lit("after")).otherwise(F.lit("before"))
