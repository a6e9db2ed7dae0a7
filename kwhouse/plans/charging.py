"""Reports on how charging runs: sessions that belong together, sites at their busiest, energy by the hour.

Every job has the signature ``(spark, base) -> DataFrame`` and reads whole tables from ``base``.
The functions beneath take DataFrames and hold the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhouse.functions import duration, nan_to_null, parse_instant, to_kilo
from kwhouse.operators.coverage import cut_by_local_day, local_wall
from kwhouse.operators.graph import components
from kwhouse.operators.relational import arrival_order, first_per_key, multi_day
from kwhouse.plans import builders as B
from kwhouse.runtime import materialized
from kwhouse.sources.feeds import Feeds

MICROS_PER_HOUR = 3_600_000_000


def with_zone(df: DataFrame, systems: DataFrame) -> DataFrame:
    """Adds the tenant's time zone; the tenants are a fixed table."""
    zones = systems.select(F.col("id").alias("source_system_id"), "time_zone")
    return df.join(F.broadcast(zones), "source_system_id")


# ---------------------------------------------------------------- sessions that extend each other


def extension_chains(versions: DataFrame) -> DataFrame:
    """One row per group of sessions that extend each other, in either direction and over any number of steps.

    Links to the session itself, or to one that isn't in ``versions``, are none.
    """
    rows = versions.select(
        F.struct("source_system_id", "id").alias("node"), "start_instant", "stop_instant",
        F.struct("source_system_id", F.col("extendedBySessionId").alias("id")).alias("other"),
        nan_to_null(to_kilo("energy")).alias("energy"), duration("start_instant", "stop_instant", "minutes").alias("minutes"),
    )
    named = rows.where(F.col("other.id").isNotNull() & (F.col("other") != F.col("node"))).select("node", "other")
    links = materialized(named.join(rows.select(F.col("node").alias("other")), "other", "left_semi"))
    chained = rows.join(components(links), "node")
    first = F.min(F.struct("start_instant", "node.id")).getField("id")
    return chained.groupBy("root").agg(
        first.alias("first_session_id"), F.count("*").alias("sessions"), F.min("start_instant").alias("started_at"),
        F.max("stop_instant").alias("stopped_at"), F.sum("energy").alias("total_energy_kwh"),
        F.sum("minutes").alias("total_duration_min"),
    ).select(
        "first_session_id", "root.source_system_id", "sessions", "started_at", "stopped_at",
        "total_energy_kwh", "total_duration_min",
    )


def session_extension_chains(spark: SparkSession, base: str) -> DataFrame:
    """Charges that the vendor has cut into several sessions, put together again."""
    f = Feeds(spark, base)
    columns = ["id", "source_system_id", "start_instant", "stop_instant", "extendedBySessionId", "energy"]
    return extension_chains(materialized(B.session_versions(f.read("charging_sessions"), f.read("source_systems")).select(*columns)))


# ---------------------------------------------------------------- sites at their busiest


def peak_by_day(spans: DataFrame, keys: list[str]) -> DataFrame:
    """Most of ``spans`` running at once per ``keys`` and local day, and since when.

    ``spans`` hold ``start_instant``, ``stop_instant`` and ``time_zone``. Starts and stops are added up per
    instant first, so a span that starts as another stops doesn't overlap it.
    """
    group = [*keys, "id_day"]
    parts = cut_by_local_day(spans, "start_instant", "stop_instant", "time_zone")
    steps = F.explode(F.array(
        F.struct(F.col("from_us").alias("at"), F.lit(1).alias("step")),
        F.struct(F.col("to_us").alias("at"), F.lit(-1).alias("step")),
    ))
    changes = parts.select(*group, steps.alias("change")).groupBy(*group, "change.at").agg(F.sum("change.step").alias("change"))
    running = changes.withColumn("running", F.sum("change").over(Window.partitionBy(*group).orderBy("at")))
    top = F.max(F.struct("running", (-F.col("at")).alias("before")))
    return running.groupBy(*group).agg(top.alias("top")).select(
        *group, F.col("top.running").alias("peak_sessions"), F.timestamp_micros(-F.col("top.before")).alias("peak_at")
    )


def socket_places(sockets: DataFrame, chargers: DataFrame) -> DataFrame:
    """``evseId, source_system, location_source_id`` of the sockets whose charger has a location."""
    at = B.latest_charge_points(chargers).select(
        F.col("id").alias("charge_point_id"), "source_system", F.col("locationId").alias("location_source_id")
    )
    placed = B.latest_sockets(sockets).select(F.col("id").alias("evseId"), "source_system", "charge_point_id")
    return placed.join(at.where(F.col("location_source_id").isNotNull()), ["charge_point_id", "source_system"]).drop("charge_point_id")


def peak_sessions_per_location(spark: SparkSession, base: str) -> DataFrame:
    """How many sessions ran at once at each location at its busiest moment of each day."""
    f = Feeds(spark, base)
    systems = f.read("source_systems")
    versions = B.session_versions(f.read("charging_sessions"), systems)
    spans = versions.select("evseId", "source_system", "source_system_id", "start_instant", "stop_instant")
    placed = spans.join(socket_places(f.read("evses"), f.read("charge_points")), ["evseId", "source_system"])
    return peak_by_day(with_zone(placed, systems), ["location_source_id", "source_system_id"])


# ---------------------------------------------------------------- energy by the hour


def hourly_energy(versions: DataFrame, readings: DataFrame, systems: DataFrame) -> DataFrame:
    """Metered energy of each session of ``versions`` per clock hour of its tenant's time zone.

    The counter starts from 0 with the session and is taken to rise evenly between readings. Time
    zones have to change their clocks by whole hours.
    """
    keys = ["id", "source_system"]
    used = readings.withColumns({"at": parse_instant("timestamp"), "energy": nan_to_null("energy")})
    used = used.where(F.col("at").isNotNull() & F.col("energy").isNotNull())
    started = versions.select(*keys, "source_system_id", "start_instant")
    used = used.join(started, keys).where(F.col("at") > F.col("start_instant"))
    counter = first_per_key(used, [*keys, "at"], arrival_order(descending=True))

    before = Window.partitionBy(*keys).orderBy("at")
    rises = with_zone(counter, systems).select(
        "id", "source_system_id", "time_zone",
        F.unix_micros(F.coalesce(F.lag("at").over(before), "start_instant")).alias("from_us"),
        F.unix_micros("at").alias("to_us"),
        (F.col("energy") - F.coalesce(F.lag("energy").over(before), F.lit(0.0))).alias("rise"),
    )
    minutes = F.minute(local_wall(F.col("from_us"), F.col("time_zone")))
    past = minutes.cast("long") * 60_000_000 + F.pmod("from_us", F.lit(60_000_000))  # since the clock hour began
    first = F.col("from_us") - past
    hours = F.sequence(first, F.col("to_us") - 1, F.lit(MICROS_PER_HOUR))
    parts = rises.withColumn("hour_us", F.explode(hours))
    begin = F.greatest("from_us", "hour_us")
    end = F.least("to_us", F.col("hour_us") + MICROS_PER_HOUR)
    share = F.col("rise") * ((end - begin) / (F.col("to_us") - F.col("from_us")))
    return parts.groupBy(
        F.col("id").alias("source_id"), "source_system_id", F.timestamp_micros("hour_us").alias("hour_start")
    ).agg(F.sum(share).alias("energy_kwh"))


def energy_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Load curve of each session over several days, from its meter readings."""
    f = Feeds(spark, base)
    systems = f.read("source_systems")
    versions = multi_day(B.session_versions(f.read("charging_sessions"), systems), "start_wall", "stop_wall")
    return hourly_energy(versions, f.read("session_readings"), systems)
