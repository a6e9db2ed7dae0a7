"""The nightly refresh: every load in order, then the readings that came late, and what the tables hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.operators.intervals import attach_daily_energy, day_energy
from kwhouse.operators.relational import multi_day
from kwhouse.plans import builders as B
from kwhouse.plans.pipelines import fresh_warehouse, key_band, key_map, load_all, stored_sessions, upsert_bands
from kwhouse.schemas import FEEDS, UPSERT_KEYS
from kwhouse.sources.feeds import Feeds
from kwhouse.sources.warehouse import Warehouse

SET_ASIDE = {"ev_charger": "ev_charger_rejected", "ev_charger_socket": "ev_charger_socket_rejected"}


# ---------------------------------------------------------------- the whole warehouse


def check_tenants(f: Feeds) -> None:
    """Fail if any feed holds a tenant that the registry doesn't know."""
    names = reduce(DataFrame.union, [f.read(feed).select("source_system").distinct() for feed in FEEDS]).distinct()
    known = f.read("source_systems").select(F.col("source_name").alias("source_system"))
    unknown = names.join(known, "source_system", "left_anti").limit(10).collect()
    if unknown:
        raise ValueError(f"unknown source systems: {', '.join(str(row[0]) for row in unknown)}")


def table_report(wh: Warehouse) -> DataFrame:
    """Rows of each warehouse table, and rows of its last batch that couldn't be loaded for want of a usable key."""

    def count(rows: DataFrame | None, name: str) -> DataFrame:
        if rows is None:
            return wh.spark.range(1).select(F.lit(0).cast("bigint").alias(name))
        return rows.agg(F.count("*").alias(name))

    reports = []
    for table in UPSERT_KEYS:
        rows = stored_sessions(wh) if table == "ev_charger_session" else wh.read(table)
        aside = wh.read(SET_ASIDE[table]) if table in SET_ASIDE else None
        both = count(rows, "row_count").crossJoin(count(aside, "set_aside"))  # one row each
        reports.append(both.select(F.lit(table).alias("table_name"), "row_count", "set_aside"))
    return reduce(DataFrame.union, reports)


def refresh_warehouse(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Bring all eleven tables up to date with the feeds; returns ``table_report``.

    Nothing is written if a feed holds an unknown tenant.
    """
    check_tenants(Feeds(spark, feeds_base))
    load_all(spark, feeds_base, warehouse_root)
    return table_report(Warehouse(spark, warehouse_root))


def refreshed_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """What the tables of a new warehouse hold after two refreshes, the second of which finds nothing new."""
    root = fresh_warehouse(spark)
    refresh_warehouse(spark, base, root)
    return refresh_warehouse(spark, base, root)


# ---------------------------------------------------------------- readings that land after their session


def late_sessions(sessions: DataFrame, readings: DataFrame, systems: DataFrame) -> DataFrame:
    """``session_versions`` of finished sessions over several days with a reading landed after the session itself."""
    newest = readings.groupBy("id", "source_system").agg(F.max("fetched_at").alias("last_reading_at"))
    concerned = sessions.join(newest, ["id", "source_system"], "left_semi")
    versions = multi_day(B.session_versions(concerned, systems), "start_wall", "stop_wall")
    late = versions.join(newest, ["id", "source_system"])
    return late.where(F.col("last_reading_at") > F.col("fetched_at")).drop("last_reading_at")


def metered_days(versions: DataFrame, readings: DataFrame) -> DataFrame:
    """The energy of each day row of ``versions``, from all readings given."""
    days = attach_daily_energy(
        B.session_day_rows(versions), B.metered_deltas(versions, readings),
        {"session_id": "id", "source_system": "source_system"},
    )
    return days.select(
        "sub_session_id", "source_system_id", "session_id", "id_day", "last_update_date",
        day_energy("supplied_energy_day", "session_energy_kwh").alias("energy_after"),
    )


def apply_late_readings(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Correct stored day rows whose meter readings landed after their session was loaded.

    Reads the readings landed since the last run, works out the days of their sessions anew from all of
    their readings, and rewrites the rows whose energy differs. Returns the rows looked at, with
    ``energy_before`` and ``energy_after``. A session whose newest version isn't stored yet is left to
    ``load_sessions``, which reads all of its readings.
    """
    f, wh = Feeds(spark, feeds_base), Warehouse(spark, warehouse_root)
    systems = f.read("source_systems")
    readings = f.read("session_readings")
    seen = wh.progress("session_readings")
    fresh = readings
    if seen is not None:  # one row per tenant; the last moment is read again, as more may have landed in it
        known = seen.join(systems, F.col("source_system_id") == F.col("id")).select("newest", "source_name")
        since = F.coalesce(F.col("fetched_at") >= F.col("newest"), F.lit(True))
        fresh = readings.join(F.broadcast(known), F.col("source_system") == F.col("source_name"), "left").where(since)
        fresh = fresh.select(*readings.columns)
    versions = late_sessions(f.read("charging_sessions"), fresh, systems).select(*B.DAY_COLUMNS).checkpoint()

    # the stored rows are found by the warehouse ids of their sessions, in the bands that hold them
    keys = versions.select(F.col("id").alias("source_id"), "source_system_id")
    bands = [row[0] for row in keys.select(key_band("source_system_id", "source_id")).distinct().collect()]
    serials = key_map(wh.read("ev_charger_session", bands), spark).join(keys, ["source_id", "source_system_id"], "left_semi")
    serials = serials.select(F.col("id").alias("session_serial_id"), "source_system_id").checkpoint()
    bands = [row[0] for row in serials.select(key_band("source_system_id", "session_serial_id")).distinct().collect()]
    days = wh.read("ev_charger_session_daily", bands)
    stored = days.join(serials, ["session_serial_id", "source_system_id"], "left_semi").select(
        "sub_session_id", "source_system_id", "session_serial_id",
        F.col("total_energy_kwh").alias("energy_before"), F.col("last_update_date").alias("stored_version"),
    )
    concerned = readings.join(versions, ["id", "source_system"], "left_semi")
    compared = metered_days(versions, concerned).join(stored, ["sub_session_id", "source_system_id"])
    compared = compared.where(F.col("last_update_date").eqNullSafe(F.col("stored_version"))).checkpoint()

    corrected = compared.where(~F.col("energy_before").eqNullSafe(F.col("energy_after"))).select(
        "sub_session_id", "source_system_id", "session_serial_id", F.col("energy_after").alias("total_energy_kwh")
    )
    upsert_bands(wh, "ev_charger_session_daily", corrected, id_order=("session_serial_id", "sub_session_id"))
    landed = fresh.join(systems.select("source_name", F.col("id").alias("source_system_id")), F.col("source_system") == F.col("source_name"))
    wh.advance("session_readings", landed, "fetched_at")
    return compared.select("sub_session_id", "source_system_id", "session_id", "id_day", "energy_before", "energy_after")
