"""Time labels that do not depend on the session time zone.

``date_format`` renders in the session zone. Shifting an instant onto the
zone-less epoch first (``TIMESTAMP_NTZ``) makes the text UTC whatever the
session says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC = "yyyy-MM-dd'T'HH:mm:ss'Z'"
ISO_LOCAL = "yyyy-MM-dd'T'HH:mm:ss"


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as a zone-less timestamp."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def iso_utc(ts: Column) -> Column:
    """ISO date-time with a ``Z`` suffix, such as ``2024-01-01T00:00:00Z``."""
    return F.date_format(utc_wall_clock(ts), ISO_UTC)


def iso_local(ts: Column) -> Column:
    """ISO date-time of the UTC reading without zone, such as ``2024-01-01T00:00:00``."""
    return F.date_format(utc_wall_clock(ts), ISO_LOCAL)


def window_label(key: Column, start: Column, end: Column) -> Column:
    """``<key> : <start> -> <end>`` with UTC ISO bounds."""
    return F.format_string("%s : %s -> %s", key, iso_utc(start), iso_utc(end))


def report_line(start: Column, end: Column, key: Column, count: Column) -> Column:
    """``<start> -> <end> -> <key> -> <count>`` with zone-less UTC bounds."""
    return F.concat_ws(" -> ", iso_local(start), iso_local(end), key, count.cast("string"))
