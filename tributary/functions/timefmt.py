"""Reading and writing ISO-8601 times as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A date, or a date and a time to minutes or seconds with an optional
# fraction, then an optional zone: Z or +hh:mm / -hh:mm.
ISO_8601_PATTERN = (
    r"^(\d{4})-(\d{2})-(\d{2})"
    r"(?:T(\d{2}):(\d{2})(?::(\d{2})(?:\.(\d+))?)?(Z|[+-]\d{2}:\d{2})?)?$"
)


def iso_timestamp(text: Column) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; anything else gives null.

    A missing zone means UTC.  Fractions beyond microseconds are cut.
    """
    t = F.trim(text)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_8601_PATTERN, i)

    matched = t.rlike(ISO_8601_PATTERN)
    frac = F.rpad(F.substring(part(7), 1, 6), 6, "0")
    seconds = F.concat(
        F.when(part(6) == "", F.lit("00")).otherwise(part(6)), F.lit("."), frac
    ).cast("decimal(8,6)")
    hour = F.when(part(4) == "", F.lit("0")).otherwise(part(4)).cast("int")
    minute = F.when(part(5) == "", F.lit("0")).otherwise(part(5)).cast("int")
    zone = F.when((part(8) == "") | (part(8) == "Z"), F.lit("UTC")).otherwise(part(8))
    ts = F.try_make_timestamp(
        part(1).cast("int"),
        part(2).cast("int"),
        part(3).cast("int"),
        hour,
        minute,
        seconds,
        zone,
    )
    return F.when(matched, ts)


def epoch_seconds_timestamp(seconds: Column) -> Column:
    """Epoch seconds (a double) as a timestamp rounded to the microsecond."""
    return F.timestamp_micros(F.round(seconds * F.lit(1_000_000)).cast("bigint"))


def epoch_millis_timestamp(millis: Column) -> Column:
    """Epoch milliseconds as a timestamp."""
    return F.timestamp_millis(millis.cast("bigint"))


def iso_utc_text(ts: Column) -> Column:
    """A timestamp as YYYY-MM-DDTHH:MM:SS.ffffffZ in UTC."""
    return F.date_format(
        F.to_utc_timestamp(ts, "UTC"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    )


def millis_between(start: Column, end: Column) -> Column:
    """end minus start in milliseconds, truncated toward zero."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.when(micros >= 0, F.floor(micros / F.lit(1000))).otherwise(F.ceil(micros / F.lit(1000))).cast("bigint")
