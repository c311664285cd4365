"""Strict ISO date and date-time parsing of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-M-d, then optionally 'T' or a space and HH:mm or HH:mm:ss with a fraction,
# then optionally 'Z' or a +HH:mm / -HH:mm offset (dropped, never shifted).
ISO_DATE_TIME = (
    r"^(\d{4})-(\d{1,2})-(\d{1,2})"
    r"(?:[T ](\d{2}):(\d{2})(?::(\d{2})(\.\d+)?)?)?"
    r"(?:Z|[+-]\d{2}:\d{2})?$"
)


def iso_timestamp(text: Column) -> Column:
    """Parse trimmed text that is a real calendar ISO date or date-time, else null.

    Unlike a plain cast, this refuses a bare year, 'today', '25/12/2024' or a time of
    day alone, and it ignores a zone offset instead of shifting the time.
    """
    t = F.trim(text.cast("string"))
    ok = t.rlike(ISO_DATE_TIME)

    def part(i: int) -> Column:
        return F.regexp_extract(t, ISO_DATE_TIME, i)

    hour = F.when(part(4) == "", F.lit("0")).otherwise(part(4)).cast("int")
    minute = F.when(part(5) == "", F.lit("0")).otherwise(part(5)).cast("int")
    sec_text = F.concat(
        F.when(part(6) == "", F.lit("0")).otherwise(part(6)),
        F.substring(part(7), 1, 7),  # microseconds; further digits are cut
    )
    seconds = sec_text.try_cast("decimal(16,6)")
    stamp = F.try_make_timestamp_ntz(
        part(1).cast("int"), part(2).cast("int"), part(3).cast("int"), hour, minute, seconds
    )
    return F.when(ok & (seconds < F.lit(60)), stamp)


def is_iso_timestamp(text: Column) -> Column:
    """True when :func:`iso_timestamp` reads the text."""
    return iso_timestamp(text).isNotNull()
