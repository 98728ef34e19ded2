"""Event-time arithmetic on epoch milliseconds.

The shop's wall clock is UTC+8: dates, day windows and the ``yyyy-MM-dd
HH:mm:ss`` texts of the warehouse are all read at that offset.  Everything here
is integer arithmetic on epoch milliseconds, so results do not depend on the
session time zone and stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The shop's wall clock: UTC+8, in milliseconds.
LOCAL_OFFSET_MS = 8 * 3600 * 1000
SECOND_MS = 1000
DAY_MS = 86_400_000
TEN_SECONDS_MS = 10_000

# Largest epoch-ms magnitude that still fits a microsecond timestamp.
MAX_TIMESTAMP_MS = 9_000_000_000_000_000

_DATE_TIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def plus(c: Column | str, n: int) -> Column:
    """``c + n`` for longs; null instead of an overflow error."""
    return F.try_add(_col(c), F.lit(n))


def in_range(ts_ms: Column | str) -> Column:
    """The epoch-ms value when it fits a timestamp, else null."""
    ts = _col(ts_ms)
    return F.when(F.abs(ts) <= F.lit(MAX_TIMESTAMP_MS), ts)


def event_timestamp(ts_ms: Column | str) -> Column:
    """TIMESTAMP of an epoch-ms value; null when it is out of range."""
    return F.timestamp_millis(in_range(ts_ms))


def floor_div(c: Column | str, n: int) -> Column:
    """Exact floor division of a long column by a positive constant."""
    c = _col(c)
    return (F.try_subtract(c, F.pmod(c, F.lit(n))) / F.lit(n)).cast("long")


def window_start(ts_ms: Column | str, size_ms: int, offset_ms: int = 0) -> Column:
    """Start (epoch ms) of the half-open window of ``size_ms`` holding ``ts_ms``.

    Windows are aligned to the epoch shifted by ``offset_ms``: with offset 0
    they are epoch-aligned, with the local offset and one day they are local
    calendar days.
    """
    ts = in_range(ts_ms)
    return ts - F.pmod(ts + F.lit(offset_ms), F.lit(size_ms))


def local_date(ts_ms: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Calendar date of an epoch-ms instant on the local wall clock."""
    return F.date_from_unix_date(floor_div(plus(in_range(ts_ms), offset_ms), DAY_MS).cast("int"))


def local_text(ts_ms: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of an epoch-ms instant on the local wall clock."""
    secs = floor_div(plus(in_range(ts_ms), offset_ms), SECOND_MS)
    day = floor_div(secs, 86_400)
    sod = F.pmod(secs, F.lit(86_400))
    return F.format_string(
        "%s %02d:%02d:%02d",
        F.date_from_unix_date(day.cast("int")).cast("string"),
        floor_div(sod, 3600),
        F.pmod(floor_div(sod, 60), F.lit(60)),
        F.pmod(sod, F.lit(60)),
    )


def _offset_text(offset_ms: int) -> str:
    sign = "+" if offset_ms >= 0 else "-"
    minutes = abs(offset_ms) // 60_000
    return f"{sign}{minutes // 60:02d}:{minutes % 60:02d}"


def parse_local_time(text: Column | str, offset_ms: int = LOCAL_OFFSET_MS) -> Column:
    """Epoch ms of a local ``yyyy-MM-dd HH:mm:ss`` text; a bare date means midnight.

    Any other form, or an impossible date, gives null rather than an error.
    """
    t = _col(text)
    suffix = F.lit(" " + _offset_text(offset_ms))
    fmt = "yyyy-MM-dd HH:mm:ss XXX"
    full = F.try_to_timestamp(F.concat(t, suffix), F.lit(fmt))
    bare = F.try_to_timestamp(F.concat(t, F.lit(" 00:00:00"), suffix), F.lit(fmt))
    return (
        F.when(t.rlike(_DATE_TIME_RE), F.unix_millis(full))
        .when(t.rlike(_DATE_RE), F.unix_millis(bare))
    )


def completed_years(birthday: Column | str, as_of: str) -> Column:
    """Whole years from a ``yyyy-MM-dd`` birthday text to the date ``as_of``."""
    b = F.try_to_date(_col(birthday), "yyyy-MM-dd")
    a = F.lit(as_of).cast("date")
    before_birthday = (F.month(a) < F.month(b)) | (
        (F.month(a) == F.month(b)) & (F.dayofmonth(a) < F.dayofmonth(b))
    )
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")
