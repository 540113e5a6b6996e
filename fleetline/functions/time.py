"""Time expressions that give the same answer in every session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Payload timestamp text: date, time, and an optional fraction of 1 to 6 digits.
PAYLOAD_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
PAYLOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"

_MINUTE_US = 60_000_000
_HOUR_US = 3_600_000_000
_DAY_US = 86_400_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_payload_time(text) -> Column:
    """True when the text is ``YYYY-MM-DD HH:MM:SS[.f{1,6}]`` naming a real calendar time."""
    t = _col(text)
    return t.rlike(PAYLOAD_TIME_PATTERN) & F.try_to_timestamp(t, F.lit(PAYLOAD_TIME_FORMAT)).isNotNull()


def payload_time_utc(text) -> Column:
    """Payload time text read as a UTC instant (TimestampType); null when malformed."""
    t = _col(text)
    return F.when(
        t.rlike(PAYLOAD_TIME_PATTERN),
        F.try_to_timestamp(F.concat(t, F.lit("+0000")), F.lit(PAYLOAD_TIME_FORMAT + "Z")),
    )


def payload_time_local(text) -> Column:
    """Payload time text read as a zone-less time (TimestampNTZType); null when malformed."""
    t = _col(text)
    return F.when(is_payload_time(t), F.to_timestamp_ntz(t, F.lit(PAYLOAD_TIME_FORMAT)))


def storage_time(text) -> Column:
    """Zone-less payload time rounded half up to the whole second, as history stores it."""
    t = _col(text)
    frac = F.concat(F.lit("0"), F.regexp_extract(t, r"(\.\d{1,6})$", 1)).cast("decimal(7,6)")
    shift = F.when(frac >= F.lit(0.5), F.lit(1)).otherwise(F.lit(0)) - frac
    return payload_time_local(t) + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), shift)


def timestamp_text(ts) -> Column:
    """``YYYY-MM-DD HH:MM:SS.ffffff`` of a zone-less time, with no fraction when it is zero.

    The cast to text reads no time zone (``date_format`` would shift times that the
    session's zone skips in spring); it drops the zeros that end a fraction.
    """
    text = _col(ts).cast("timestamp_ntz").cast("string")
    return F.when(F.instr(text, ".") > 0, F.rpad(text, F.instr(text, ".") + 6, "0")).otherwise(text)


def _truncate(ts, unit_us: int) -> Column:
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(unit_us)))


def utc_minute(ts) -> Column:
    """Instant truncated to its UTC minute."""
    return _truncate(ts, _MINUTE_US)


def utc_hour(ts) -> Column:
    """Instant truncated to its UTC hour."""
    return _truncate(ts, _HOUR_US)


def utc_date(ts) -> Column:
    """UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(_DAY_US)).cast("int"))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds with microsecond precision (both instants)."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(1_000_000.0)


def ntz_epoch_seconds(ts) -> Column:
    """Whole seconds since 1970-01-01 00:00 of a zone-less time."""
    t = _col(ts)
    return (
        F.unix_date(F.to_date(t)).cast("bigint") * F.lit(86400)
        + F.hour(t) * F.lit(3600)
        + F.minute(t) * F.lit(60)
        + F.second(t)
    )
