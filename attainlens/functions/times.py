"""Time handling.

The course database stores zoneless local wall-clock times; the export
names each hourly file by its UTC hour (``YYYY-MM-DD_HH.json``) and stamps
events with instants.  Every conversion here is explicit, so results do not
depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from attainlens.schemas import LOCAL_TZ

_SITE_HOUR = r"^\d{4}-\d{2}-\d{2}_\d{2}"
_DURATION = r"^\s*(?:(\d+) days?,\s*)?(\d+):(\d{1,2}):(\d{1,2})(?:\.\d+)?\s*$"
SECONDS_PER_DAY = 86400


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def export_hour(site: Column | str = "site") -> Column:
    """The UTC hour named by an export file name, as a zoneless timestamp."""
    s = _c(site)
    return F.when(s.rlike(_SITE_HOUR),
                  F.to_timestamp_ntz(F.substring(s, 1, 13), F.lit("yyyy-MM-dd_HH")))


def clock_micros(ntz: Column | str) -> Column:
    """Microseconds from 1970 to a zoneless time, by its own clock; no time zone plays a part."""
    c = _c(ntz)
    seconds = F.unix_date(c.cast("date")).cast("bigint") * SECONDS_PER_DAY + F.hour(c) * 3600 + F.minute(c) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint")


def ntz_utc_to_instant(ntz_utc: Column | str) -> Column:
    """A zoneless UTC wall-clock time as an instant (``timestamp``)."""
    return F.timestamp_micros(clock_micros(_c(ntz_utc).cast("timestamp_ntz")))


def instant_to_ntz_utc(ts: Column | str) -> Column:
    """An instant as its zoneless UTC wall-clock time."""
    seconds = (F.unix_micros(_c(ts)).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def export_hour_instant(site: Column | str = "site") -> Column:
    return ntz_utc_to_instant(export_hour(site))


def local_to_utc(local_ntz: Column | str, tz: str = LOCAL_TZ) -> Column:
    """Zoneless local time to zoneless UTC time."""
    return F.convert_timezone(F.lit(tz), F.lit("UTC"), _c(local_ntz))


def utc_to_local(utc_ntz: Column | str, tz: str = LOCAL_TZ) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), _c(utc_ntz))


def local_date_of_utc(utc_ntz: Column | str, tz: str = LOCAL_TZ) -> Column:
    """The local calendar date of a zoneless UTC time."""
    return F.to_date(utc_to_local(utc_ntz, tz))


def export_day(site: Column | str = "site", tz: str = LOCAL_TZ) -> Column:
    """The local day an export row belongs to: the local date of its file's hour."""
    return local_date_of_utc(export_hour(site), tz)


def seconds_early(submitted_at: Column | str, due_date: Column | str) -> Column:
    """Seconds from submission to deadline; negative when late, 0 when either is missing."""
    sub, due = _c(submitted_at), _c(due_date)
    # By the clock, so a session zone with DST cannot shift it.
    diff = clock_micros(due) - clock_micros(sub)
    return F.coalesce(F.floor(diff / F.lit(1_000_000)).cast("bigint"), F.lit(0).cast("bigint"))


def spent_seconds(spent_time: Column | str, wrap_days: bool = True, numeric: bool = False) -> Column:
    """Seconds of an ``H:MM:SS`` duration (hours may pass 23; ``N day(s), H:MM:SS``
    is accepted too).  Missing or unreadable text gives 0.  With ``wrap_days``
    only the seconds within the day count, so ``25:00:00`` gives 3600.
    ``numeric=True`` reads a column that already holds seconds.
    """
    t = _c(spent_time)
    if numeric:
        total = F.floor(t.try_cast("double")).cast("bigint")
    else:
        days = F.coalesce(F.regexp_extract(t, _DURATION, 1).try_cast("bigint"), F.lit(0))
        h = F.regexp_extract(t, _DURATION, 2).try_cast("bigint")
        m = F.regexp_extract(t, _DURATION, 3).try_cast("bigint")
        s = F.regexp_extract(t, _DURATION, 4).try_cast("bigint")
        total = days * SECONDS_PER_DAY + h * 3600 + m * 60 + s
    if wrap_days:
        total = F.pmod(total, F.lit(SECONDS_PER_DAY))
    return F.coalesce(total, F.lit(0)).cast("bigint")


def date_key(d: Column | str) -> Column:
    """A date as an integer ``yyyyMMdd`` key."""
    return F.date_format(_c(d), "yyyyMMdd").cast("int")


def date_of_key(key: Column | str) -> Column:
    return F.to_date(_c(key).cast("string"), "yyyyMMdd")


def with_date_key(df: DataFrame, name: str, day: str, offset: int = 0) -> DataFrame:
    """Add ``name``: the ``yyyyMMdd`` integer key of ``day`` (``yyyy-MM-dd`` or
    ``yyyyMMdd``) shifted by ``offset`` days, as rows are stamped by run day."""
    text = day if "-" in day else f"{day[:4]}-{day[4:6]}-{day[6:8]}"
    return df.withColumn(name, date_key(F.date_add(F.to_date(F.lit(text)), int(offset))))
