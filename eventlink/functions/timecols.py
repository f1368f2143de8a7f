"""Date and time column expressions.

Every function here returns a native Spark ``Column``; nothing runs in Python
per row. Timestamps are ``TIMESTAMP_NTZ`` wall-clock values, so results never
depend on the session time zone: arithmetic uses day-time intervals and
calendar fields, never ``unix_timestamp`` or ``timestampdiff``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date with any single separator, e.g. 01/03/2024 or 1-3-2024.
_DMY = r"^\s*(\d{1,2})[^0-9](\d{1,2})[^0-9](\d{4})\s*$"
# Day-first date with hour and minute, e.g. 01/03/2024 06:05.
_DMY_HM = r"^\s*(\d{1,2})[^0-9](\d{1,2})[^0-9](\d{4})\s+(\d{1,2}):(\d{2})\s*$"
# Clock time without a date, e.g. 7:05:00 or 23:59:59.
_HMS = r"^\s*(\d{1,2}):(\d{2}):(\d{2})\s*$"

_EPOCH_DATE = "1970-01-01"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value: dt.datetime | None) -> Column:
    """A Python wall-clock time as a literal that no session time zone shifts."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")


def start_of_hour(ts: Column | str) -> Column:
    """The wall-clock hour that a timestamp lies in."""
    c = _col(ts).cast("timestamp_ntz")
    return c.cast("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(c))


def _written_as(c: Column, *forms: str) -> Column:
    """Whether a text has one of ``forms``, in which 0 stands for any digit. Far cheaper than a pattern."""
    return F.translate(c, "123456789", "000000000").isin(*forms)


def _iso_date(c: Column) -> Column:
    """``dd/mm/yyyy`` at the start of a text, as ``yyyy-mm-dd``."""
    return F.concat(F.substring(c, 7, 4), F.lit("-"), F.substring(c, 4, 2), F.lit("-"), F.substring(c, 1, 2))


def _parts(c: Column) -> Column:
    # Runs of non-digits become one space, so the split below is a plain one-character split.
    return F.split(F.regexp_replace(c, "[^0-9]+", " "), " ")


def _part(parts: Column, i: int) -> Column:
    return F.element_at(parts, i).try_cast("int")


def parse_dmy(c: Column | str) -> Column:
    """Day-first date text to ``DATE``; null when absent or invalid.

    The text is put in the order ``yyyy-m-d`` and cast, which rejects impossible
    dates such as 30/02/2024. Only unusual forms need a regular expression for it.
    """
    c = _col(c)
    iso = F.when(_written_as(c, "00/00/0000"), _iso_date(c)).when(c.rlike(_DMY), F.regexp_replace(c, _DMY, "$3-$2-$1"))
    return iso.try_cast("date")


def parse_dmy_hm(c: Column | str) -> Column:
    """Day-first date with ``HH:MM`` to ``TIMESTAMP_NTZ``; null when invalid."""
    c = _col(c)
    usual = F.concat(_iso_date(c), F.substring(c, 11, 6), F.lit(":00"))
    iso = F.when(_written_as(c, "00/00/0000 00:00"), usual).when(c.rlike(_DMY_HM), F.regexp_replace(c, _DMY_HM, "$3-$2-$1 $4:$5:00"))
    return iso.try_cast("timestamp_ntz")


def clock_parts(c: Column | str) -> Column:
    """The digit groups of a clock text, as an array of strings; null for any other text."""
    c = _col(c)
    return F.when(_written_as(c, "00:00:00", "0:00:00"), F.split(c, ":")).when(c.rlike(_HMS), _parts(F.btrim(c)))


def seconds_from_parts(parts: Column) -> Column:
    """Seconds after midnight from the :func:`clock_parts` of a text; null when invalid."""
    h, m, s = _part(parts, 1), _part(parts, 2), _part(parts, 3)
    return F.when((h < 24) & (m < 60) & (s < 60), h * 3600 + m * 60 + s)


def clock_seconds(c: Column | str) -> Column:
    """``H:MM:SS`` clock text to seconds after midnight (``INT``); null when invalid."""
    return seconds_from_parts(clock_parts(c))


def date_from_filename(c: Column | str) -> Column:
    """The ``yyyy-MM-dd`` date in the first ten characters of a file name, else null."""
    c = _col(c)
    head = F.substring(c, 1, 10)
    return F.when(head.rlike(r"^\d{4}-\d{2}-\d{2}$"), head.try_cast("date"))


def at_seconds(day: Column | str, seconds: Column | str) -> Column:
    """A date plus a number of seconds, as a wall-clock ``TIMESTAMP_NTZ``."""
    day, seconds = _col(day), _col(seconds)
    return day.cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def day_start(day: Column | str, shift_days: int = 0) -> Column:
    """Midnight of a date moved by whole days, as ``TIMESTAMP_NTZ``."""
    return F.date_add(_col(day), shift_days).cast("timestamp_ntz")


def rollover_timestamp(day: Column | str, anchor: Column | str, seconds: Column | str) -> Column:
    """Dates a later clock time relative to an anchor clock time on ``day``.

    Same day when ``seconds >= anchor``, otherwise the next day (at most one
    day). Null when any input is null.
    """
    day, anchor, seconds = _col(day), _col(anchor), _col(seconds)
    return (
        F.when(seconds >= anchor, at_seconds(day, seconds))
        .when(seconds < anchor, at_seconds(F.date_add(day, 1), seconds))
    )


def epoch_seconds(ts: Column | str) -> Column:
    """Seconds since 1970-01-01 of a wall-clock timestamp, fractions kept (``DECIMAL``)."""
    ts = _col(ts)
    days = F.datediff(ts.cast("date"), F.lit(_EPOCH_DATE).cast("date")).cast("decimal(20,6)")
    secs = F.hour(ts) * 3600 + F.minute(ts) * 60
    return days * 86400 + secs.cast("decimal(20,6)") + F.extract(F.lit("SECOND"), ts).cast("decimal(20,6)")


def epoch_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp (``BIGINT``), to compare one time with many cheaply."""
    return (epoch_seconds(ts) * 1_000_000).cast("bigint")


def abs_gap_seconds(a: Column | str, b: Column | str) -> Column:
    """Absolute seconds between two timestamps as ``DOUBLE``; null if either is null."""
    return F.abs(epoch_seconds(a) - epoch_seconds(b)).cast("double")


def signed_gap_seconds(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds as ``DOUBLE``."""
    return (epoch_seconds(later) - epoch_seconds(earlier)).cast("double")


def time_bucket(ts: Column | str, width_seconds: int) -> Column:
    """Index of the ``width_seconds``-wide slot holding ``ts`` (``BIGINT``)."""
    return F.floor(epoch_seconds(ts) / F.lit(width_seconds)).cast("bigint")


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in minutes as ``DOUBLE``."""
    return signed_gap_seconds(later, earlier) / 60.0
