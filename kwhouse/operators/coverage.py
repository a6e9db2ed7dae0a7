"""Time covered by overlapping spans, per calendar day of a time zone.

Spans are cut at local midnights first, so that a group to be ordered holds one key's spans of one
day, however long its history is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def local_wall(micros: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` of an instant given in microseconds since 1970, UTC."""
    seconds = (micros.cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    utc = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds)
    return F.convert_timezone(F.lit("UTC"), zone, utc)


def local_date(micros: Column, zone: Column) -> Column:
    """Calendar date in ``zone`` of an instant given in microseconds since 1970, UTC."""
    return F.to_date(local_wall(micros, zone))


def midnight_micros(date: Column, zone: Column) -> Column:
    """The instant at which ``date`` begins in ``zone``, in microseconds since 1970, UTC."""
    zero = F.lit(0)
    return F.unix_micros(F.make_timestamp(F.year(date), F.month(date), F.day(date), zero, zero, zero, zone))


def cut_by_local_day(spans: DataFrame, start: str, end: str, zone: str) -> DataFrame:
    """One row per span and local date it covers, with ``id_day`` and its part of it, ``from_us`` to ``to_us``.

    ``start`` and ``end`` are instants. Spans without either, or not ending after their start, cover nothing.
    """
    first, last, tz = F.unix_micros(F.col(start)), F.unix_micros(F.col(end)), F.col(zone)
    dates = F.sequence(local_date(first, tz), local_date(last, tz), F.expr("INTERVAL 1 DAY"))
    days = spans.where(F.col(end) > F.col(start)).withColumn("id_day", F.explode(dates))
    return (
        days.withColumn("from_us", F.greatest(first, midnight_micros(F.col("id_day"), tz)))
        .withColumn("to_us", F.least(last, midnight_micros(F.date_add("id_day", 1), tz)))
        .where(F.col("to_us") > F.col("from_us"))
    )


def newly_covered(keys: Sequence[str], where: Column | None = None) -> Column:
    """Microseconds of a row's part that no earlier part of the same ``keys`` covers.

    Added up over a group, they are the time covered at least once. With ``where``, only rows that
    meet it count.
    """
    earlier = Window.partitionBy(*keys).orderBy("from_us", "to_us").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("to_us") if where is None else F.when(where, F.col("to_us"))
    return F.greatest(F.lit(0), end - F.greatest(F.col("from_us"), F.max(end).over(earlier)))
