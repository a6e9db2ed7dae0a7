"""Calendar-day splitting of sessions and metered energy from cumulative readings.

A session becomes one row per calendar date it touches on its written wall clock; the rows
come from ``sequence`` + ``posexplode``, so the split runs inside generated code. Energy per
day comes from the last cumulative reading of each reading day minus the previous reading
day's, aligned to the day rows by ordinal (the default) or by date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kwhouse.functions import allocate_energy, day_overlap, round_minutes, elapsed_wall_micros, sub_session_key
from kwhouse.operators.relational import first_per_key, arrival_order


def split_by_day(
    df: DataFrame,
    start: str,
    end: str,
    key: str = "session_id",
) -> DataFrame:
    """One row per calendar date from ``date(start)`` to ``date(end)`` inclusive.

    ``start`` and ``end`` are wall-clock timestamps; a null ``end`` means the interval is still
    open and counts as ending at ``start``. An end on an earlier date gives no rows. Adds
    ``n`` (from 1), ``id_day``, ``day_segment_start``/``day_segment_end`` (the interval clipped
    to the day), ``total_duration_min`` (half-even to 2 places), ``session_days`` (the
    session's row count) and ``sub_session_id``.
    """
    ws = F.col(start)
    we = F.coalesce(F.col(end), ws)
    d0 = F.to_date(ws)
    d1 = F.to_date(we)
    days = F.when(d1 >= d0, F.sequence(d0, d1, F.expr("INTERVAL 1 DAY"))).otherwise(
        F.array().cast("array<date>")
    )
    out = df.withColumn("_we", we).select(
        "*",
        F.size(days).cast("bigint").alias("session_days"),
        F.posexplode(days).alias("_pos", "id_day"),
    )
    day_start = F.col("id_day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("id_day"), 1).cast("timestamp_ntz")
    seg_start = F.greatest(day_start, F.col(start))
    seg_end = F.least(day_end, F.col("_we"))
    return (
        out.withColumn("n", (F.col("_pos") + 1).cast("bigint"))
        .withColumn("day_segment_start", seg_start)
        .withColumn("day_segment_end", seg_end)
        .withColumn("total_duration_min", round_minutes(elapsed_wall_micros(seg_start, seg_end)))
        .withColumn("sub_session_id", sub_session_key(F.col(key), F.col("n")))
        .drop("_pos", "_we")
    )


def first_day_minutes(start: str, end: str) -> "F.Column":
    """Minutes of an interval on its first calendar date (wall clock, half-even to 2 places)."""
    ws = F.col(start)
    we = F.coalesce(F.col(end), ws)
    return day_overlap(ws, we, F.to_date(ws))


def last_reading_per_day(
    readings: DataFrame,
    keys: tuple[str, ...] = ("id", "source_system"),
    instant: str = "reading_time",
    wall: str = "reading_wall",
) -> DataFrame:
    """Latest reading per session key and written local date, after dropping unparseable times.

    Ties on the instant go to the later arrival. Adds ``reading_date``.
    """
    parsed = readings.where(F.col(instant).isNotNull()).withColumn("reading_date", F.to_date(F.col(wall)))
    return first_per_key(
        parsed, [*keys, "reading_date"], [F.col(instant).desc(), *arrival_order(descending=True)]
    )


def reading_day_ordinal(
    days: DataFrame, keys: tuple[str, ...] = ("id", "source_system"), date: str = "reading_date", out: str = "m"
) -> DataFrame:
    """Number each key's reading days from 1 in date order; calendar gaps do not skip numbers."""
    w = Window.partitionBy(*keys).orderBy(F.col(date))
    return days.withColumn(out, F.row_number().over(w).cast("bigint"))


def counter_delta(
    df: DataFrame,
    keys: tuple[str, ...],
    order: str,
    value: str,
    out: str = "delta",
) -> DataFrame:
    """Value minus the previous row's value; a missing or null previous value counts as 0."""
    w = Window.partitionBy(*keys).orderBy(F.col(order))
    prev = F.lag(F.col(value)).over(w)
    return df.withColumn(out, F.col(value) - F.coalesce(prev, F.lit(0.0)))


def daily_reading_deltas(
    readings: DataFrame,
    keys: tuple[str, ...] = ("id", "source_system"),
    instant: str = "reading_time",
    wall: str = "reading_wall",
) -> DataFrame:
    """Energy per reading day: last cumulative reading of the day minus the previous reading day's.

    Returns the key columns, ``reading_date``, ordinal ``m`` and ``delta``. One window pass
    numbers the days and takes the lag, since both share the same partitioning and order.
    """
    last = last_reading_per_day(readings, keys, instant, wall)
    w = Window.partitionBy(*keys).orderBy(F.col("reading_date"))
    prev = F.lag(F.col("energy")).over(w)
    return last.select(
        *keys,
        "reading_date",
        F.row_number().over(w).cast("bigint").alias("m"),
        (F.col("energy") - F.coalesce(prev, F.lit(0.0))).alias("delta"),
    )


def attach_daily_energy(
    days: DataFrame,
    deltas: DataFrame,
    on: dict[str, str],
    align: str = "ordinal",
    out: str = "supplied_energy_day",
) -> DataFrame:
    """Join metered deltas to day rows: by ``n = m`` (``align="ordinal"``) or ``id_day = reading_date``.

    ``on`` maps day-row key columns to delta key columns. Days without a delta keep null.
    """
    if align not in ("ordinal", "date"):
        raise ValueError("align must be 'ordinal' or 'date'")
    day_col, delta_col = ("n", "m") if align == "ordinal" else ("id_day", "reading_date")
    right = deltas.select(
        *[F.col(d).alias(f"_e_{i}") for i, d in enumerate(on.values())],
        F.col(delta_col).alias("_e_pos"),
        F.col("delta").alias(out),
    )
    cond = [F.col(s) == F.col(f"_e_{i}") for i, s in enumerate(on)] + [F.col(day_col) == F.col("_e_pos")]
    joined = days.join(right, cond, "left")
    return joined.drop(*[f"_e_{i}" for i in range(len(on))], "_e_pos")


def day_energy(metered: str, total: str, ordinal: str = "n") -> "F.Column":
    """Energy of a day row (see ``allocate_energy``)."""
    return allocate_energy(F.col(metered), F.col(total), F.col(ordinal))
