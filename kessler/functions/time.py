"""Clock helpers that give UTC results whatever the session time zone is.

They work on the microsecond count since the Unix epoch, so a date or a
timestamp text never depends on ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_MINUTE = 60_000_000
MICROS_PER_SECOND = 1_000_000

# Text pattern of element-set epochs: ISO date and time, optional fraction.
EPOCH_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: Column | str) -> Column:
    """UTC calendar day of a timestamp."""
    micros = F.unix_micros(col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def _micro_of_day(ts: Column | str) -> Column:
    return F.pmod(F.unix_micros(col(ts)), F.lit(MICROS_PER_DAY))


def _part(mod: Column, unit: int, span: int) -> Column:
    return F.pmod(((mod - F.pmod(mod, F.lit(unit))) / F.lit(unit)).cast("long"), F.lit(span))


def utc_clock_parts(ts: Column | str) -> tuple[Column, Column, Column, Column]:
    """Hour, minute, second and microsecond of a timestamp in UTC."""
    mod = _micro_of_day(ts)
    hours = _part(mod, MICROS_PER_HOUR, 24)
    minutes = _part(mod, MICROS_PER_MINUTE, 60)
    seconds = _part(mod, MICROS_PER_SECOND, 60)
    micros = F.pmod(mod, F.lit(MICROS_PER_SECOND))
    return hours, minutes, seconds, micros


def utc_iso_micros(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH:mm:ss.SSSSSS`` in UTC, always six fraction digits."""
    h, m, s, us = utc_clock_parts(ts)
    return F.when(
        col(ts).isNotNull(),
        F.concat(
            utc_date(ts).cast("string"),
            F.lit("T"),
            F.format_string("%02d:%02d:%02d.%06d", h, m, s, us),
        ),
    )


def utc_hhmmss_z(ts: Column | str) -> Column:
    """Compact UTC clock stamp ``HHmmssZ`` used in archive file names."""
    h, m, s, _ = utc_clock_parts(ts)
    return F.format_string("%02d%02d%02dZ", h, m, s)


def parse_utc_epoch(text: Column | str) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss[.ffffff]`` as a UTC instant; null if malformed."""
    return F.try_to_timestamp(F.concat(col(text), F.lit("+00:00")), F.lit(EPOCH_PATTERN))


def utc_timestamp_literal(value: str) -> Column:
    """A UTC timestamp literal from ``yyyy-MM-dd HH:mm:ss`` text."""
    return F.to_timestamp(F.lit(value.replace(" ", "T") + "+00:00"), EPOCH_PATTERN)


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in days with microsecond precision."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_DAY))


def minute_gap_days(later: Column | str, earlier: Column | str) -> Column:
    """Minute boundaries crossed between two instants, divided by 1440."""

    def minutes(c: Column | str) -> Column:
        micros = F.unix_micros(col(c))
        return (micros - F.pmod(micros, F.lit(MICROS_PER_MINUTE))) / F.lit(MICROS_PER_MINUTE)

    return (minutes(later) - minutes(earlier)) / F.lit(1440.0)
