"""Time parsing, formatting and bucketing that never depends on the session time zone.

Event times in the inputs are wall-clock text without a zone; they are parsed
into ``TIMESTAMP_NTZ`` values by calendar fields, so no daylight-saving rule
can shift or reject them.  Epoch seconds are turned into UTC dates by
arithmetic, and access-log instants carry their own offset.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# dd/MM/yyyy HH:mm:ss, two-digit fields, seconds 00-59.
_DMY_TIME = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d$"


def parse_dmy_time(text: str | Column) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text as a wall-clock ``TIMESTAMP_NTZ``.

    The text must have exactly that shape and name a real calendar date and a
    24-hour clock time; anything else (``"NaN"``, ``31/02/...``, ``24:00:00``)
    gives NULL.  No time zone takes part.
    """
    t = _col(text)
    p = F.split(t, "[/ :]")
    ts = F.try_make_timestamp_ntz(
        F.get(p, 2).cast("int"),
        F.get(p, 1).cast("int"),
        F.get(p, 0).cast("int"),
        F.get(p, 3).cast("int"),
        F.get(p, 4).cast("int"),
        F.get(p, 5).cast("int"),
    )
    return F.when(t.rlike(_DMY_TIME), ts)


def ntz_text(ts: str | Column, clock: int = 24) -> Column:
    """A ``TIMESTAMP_NTZ`` as ``yyyy/MM/dd HH:mm:ss`` text.

    Formatting starts from the zone-free string cast, never from the session
    zone.  ``clock=12`` writes the hour on a 12-hour clock without AM/PM, as
    some legacy reports do (03:00 and 15:00 then look alike).
    """
    text = F.translate(F.substring(_col(ts).cast("string"), 1, 19), "-", "/")
    if clock == 24:
        return text
    h12 = F.lpad((F.pmod(F.hour(_col(ts)) + 11, F.lit(12)) + 1).cast("string"), 2, "0")
    return F.concat(F.substring(text, 1, 11), h12, F.substring(text, 14, 6))


def reformat_time(text: str | Column, clock: int = 24) -> Column:
    """``dd/MM/yyyy HH:mm:ss`` text rewritten as ``yyyy/MM/dd HH:mm:ss``; NULL if unreadable."""
    return ntz_text(parse_dmy_time(text), clock)


def hour_bucket(ts: str | Column, clock: int = 24) -> Column:
    """Hour label ``yyyy/MM/dd HH`` of a ``TIMESTAMP_NTZ`` (NULL stays NULL)."""
    return F.substring(ntz_text(ts, clock), 1, 13)


def month_bucket(ts: str | Column) -> Column:
    """Month label ``yyyyMM`` of a ``TIMESTAMP_NTZ`` (NULL stays NULL)."""
    text = _col(ts).cast("string")
    return F.concat(F.substring(text, 1, 4), F.substring(text, 6, 2))


def epoch_utc_date(seconds: str | Column) -> Column:
    """The UTC calendar date of epoch seconds, as a DATE."""
    return F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))


def epoch_utc_year(seconds: str | Column) -> Column:
    """The UTC calendar year of epoch seconds, as INT."""
    return F.year(epoch_utc_date(seconds))


def epoch_utc_month(seconds: str | Column) -> Column:
    """The UTC calendar month of epoch seconds as ``yyyyMM`` INT."""
    d = epoch_utc_date(seconds)
    return (F.year(d) * 100 + F.month(d)).cast("int")


def truncate_instant(ts: str | Column, seconds: int) -> Column:
    """A TIMESTAMP truncated to a multiple of ``seconds`` since the epoch (UTC)."""
    s = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def instant_utc_date(ts: str | Column) -> Column:
    """The UTC date of a TIMESTAMP instant."""
    return epoch_utc_date(F.unix_seconds(_col(ts)))


_CLF_TIME = r"^\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4}$"


def parse_clf_time(text: str | Column) -> Column:
    """Access-log time ``dd/Mon/yyyy:HH:mm:ss +hhmm`` as an instant (TIMESTAMP).

    The offset in the text fixes the instant, so the result does not depend on
    the session time zone; unreadable text gives NULL.
    """
    t = _col(text)
    return F.when(t.rlike(_CLF_TIME), F.try_to_timestamp(t, F.lit("dd/MMM/yyyy:HH:mm:ss Z")))
