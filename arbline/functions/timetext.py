"""UTC time text, day and hour buckets, and serving row keys.

All of these are computed from epoch numbers with timezone-free arithmetic
(calendar dates from day numbers), so they give the same text whatever the session time zone.
Values outside years 1-9999 give NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from arbline.functions.decoding import floor_div

_MIN_S = -62135596800          # 0001-01-01 00:00:00 UTC
_MAX_S = 253402300799          # 9999-12-31 23:59:59 UTC


def _in_range_s(seconds: Column) -> Column:
    return seconds.between(F.lit(_MIN_S), F.lit(_MAX_S))


def second_text(seconds: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch second, in UTC."""
    day = F.date_from_unix_date(floor_div(seconds, 86400).cast(T.IntegerType()))
    sod = F.pmod(seconds, F.lit(86400))
    clock = F.format_string("%02d:%02d:%02d", F.call_function("div", sod, F.lit(3600)),
                            F.call_function("div", F.pmod(sod, F.lit(3600)), F.lit(60)),
                            F.pmod(sod, F.lit(60)))
    return F.when(_in_range_s(seconds), F.concat(day.cast(T.StringType()), F.lit(" "), clock))


def millis_text(millis: Column) -> Column:
    """Second text of an epoch millisecond plus ``.`` and the milliseconds
    without trailing zeros; no fraction when the milliseconds are zero."""
    seconds = floor_div(millis, 1000)
    ms = F.pmod(millis, F.lit(1000))
    fraction = F.regexp_replace(F.lpad(ms.cast(T.StringType()), 3, "0"), "0+$", "")
    return F.when(ms == 0, second_text(seconds)) \
        .otherwise(F.concat(second_text(seconds), F.lit("."), fraction))


def utc_day(seconds: Column) -> Column:
    """The UTC calendar date of an epoch second."""
    return F.when(_in_range_s(seconds),
                  F.date_from_unix_date(floor_div(seconds, 86400).cast(T.IntegerType())))


def utc_hour_start(seconds: Column) -> Column:
    """The start of the UTC hour of an epoch second, as a timestamp."""
    return F.when(_in_range_s(seconds), F.timestamp_seconds(seconds - F.pmod(seconds, F.lit(3600))))


def utc_day_text(millis: Column) -> Column:
    """``yyyy-MM-dd`` of the UTC date of an epoch millisecond."""
    return utc_day(floor_div(millis, 1000)).cast(T.StringType())


def row_key(symbol: Column, millis: Column) -> Column:
    """Serving row key ``symbol|epoch-ms``: symbol first, so key order groups
    a symbol's rows and orders them by time within it."""
    return F.concat(symbol, F.lit("|"), millis.cast(T.StringType()))


def second_row_key(symbol: Column, seconds: Column) -> Column:
    """Row key of a one-second bucket: the bucket start in milliseconds."""
    return row_key(symbol, F.try_multiply(seconds, F.lit(1000)))


def millis_to_event_time(millis: Column) -> Column:
    """Event timestamp keeping milliseconds, for watermarks and range joins."""
    return F.when(_in_range_s(floor_div(millis, 1000)), F.timestamp_millis(millis))
