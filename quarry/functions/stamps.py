"""Time stamps in the CRM's text form and run labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import col_of

# CRM stamp text, e.g. 2025-03-04T10:15:30.000+0000 (always UTC).
CRM_STAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\+0000$"
CRM_STAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSZ"
# Run label: fetch time as 14 digits.
BATCH_LABEL_FORMAT = "yyyyMMddHHmmss"
# Text form of load times and timestamps exported as text.
LOAD_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_crm_stamp(c: Column | str) -> Column:
    """UTC instant of CRM stamp text; '', NULL or any other form gives NULL."""
    c = col_of(c)
    return F.when(c.rlike(CRM_STAMP_PATTERN),
                  F.try_to_timestamp(c, F.lit(CRM_STAMP_FORMAT)))


def version_time(modified: Column | str, created: Column | str) -> Column:
    """A record's version time: the parsed modified stamp, else the parsed created one."""
    return F.coalesce(parse_crm_stamp(modified), parse_crm_stamp(created))


def latest_stamp(created: Column | str, modified: Column | str) -> Column:
    """The later of the two parsed stamps, ignoring missing ones."""
    return F.greatest(parse_crm_stamp(created), parse_crm_stamp(modified))


def batch_label(c: Column | str) -> Column:
    """A time as 14 digits, yyyyMMddHHmmss, fractions dropped."""
    return F.date_format(col_of(c), BATCH_LABEL_FORMAT)


def as_text(c: Column | str) -> Column:
    """A timestamp as yyyy-MM-dd HH:mm:ss text."""
    return F.date_format(col_of(c), LOAD_TIME_FORMAT)


def utc_instant(wall_clock: Column | str) -> Column:
    """A UTC wall-clock time (TIMESTAMP_NTZ, or text) as an instant, whatever
    the session time zone."""
    ntz = col_of(wall_clock).cast("timestamp_ntz")
    return F.convert_timezone(F.lit("UTC"), F.current_timezone(), ntz).cast("timestamp")


def utc_wall_clock(instant: Column | str) -> Column:
    """An instant as its UTC wall-clock time (TIMESTAMP_NTZ)."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), col_of(instant).cast("timestamp_ntz"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in seconds with fractions, for wall-clock timestamps."""
    return F.timestamp_diff("MICROSECOND", col_of(start), col_of(end)) / F.lit(1e6)
