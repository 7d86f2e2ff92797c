"""Time expressions that never depend on the session time zone.

Creation times travel as epoch seconds.  The index stores the UTC instant and,
in a separate ``TIMESTAMP_NTZ`` column, the wall-clock time of a display zone
(Europe/Rome by default).  Wall time repeats an hour when clocks go back, so it
is only ever displayed or bucketed, never ordered or watermarked.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DISPLAY_ZONE = "Europe/Rome"


# The two date layouts the index accepts for its date fields.
ISO_WITH_OFFSET_FORMATS = ("yyyy-MM-dd'T'HH:mm:ssXX", "yyyy-MM-dd'T'HH:mm:ssXXX")
PLAIN_UTC_FORMAT = "yyyy-MM-dd HH:mm:ss"


#: Epoch seconds of the years 1 to 9999, which every time type can hold.
FIRST_SECOND, LAST_SECOND = -62_135_596_800, 253_402_300_799


def _representable(seconds: Column) -> Column:
    """The seconds, or null for an instant outside the years 1 to 9999."""
    return F.when(seconds.between(FIRST_SECOND, LAST_SECOND), seconds)


def epoch_to_timestamp(seconds: Column) -> Column:
    """Epoch seconds (64-bit) to a TIMESTAMP instant; null, and what no instant can hold, gives null."""
    return F.timestamp_seconds(_representable(seconds))


def utc_wall_clock(seconds: Column) -> Column:
    """Epoch seconds to the UTC wall-clock time as TIMESTAMP_NTZ."""
    return F.timestamp_add("SECOND", _representable(seconds), F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'"))


def local_wall_clock(seconds: Column, zone: str = DISPLAY_ZONE) -> Column:
    """Epoch seconds to the wall-clock time of ``zone`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_wall_clock(seconds))


def utc_day(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(_representable(seconds) / F.lit(86400)).cast("int"))


def utc_hour_start(seconds: Column) -> Column:
    """Start of the UTC hour holding epoch seconds, as an instant."""
    return F.timestamp_seconds(F.floor(_representable(seconds) / F.lit(3600)) * F.lit(3600))


def timestamp_to_epoch(ts: Column) -> Column:
    """TIMESTAMP instant to whole epoch seconds (truncating fractions)."""
    return F.unix_seconds(ts)


def parse_index_date(text: Column) -> Column:
    """Read ``yyyy-MM-dd'T'HH:mm:ss`` plus an offset (+HHMM, +HH:MM or Z), or
    ``yyyy-MM-dd HH:mm:ss`` read as UTC, as an instant; anything else is null."""
    with_offset = [F.try_to_timestamp(text, F.lit(fmt)) for fmt in ISO_WITH_OFFSET_FORMATS]
    plain_utc = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit(PLAIN_UTC_FORMAT + "XXX"))
    return F.coalesce(*with_offset, plain_utc)
