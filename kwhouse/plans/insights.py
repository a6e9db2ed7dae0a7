"""Reports that put several feeds together: metering, availability, use, authorizations and revenue.

Every job has the signature ``(spark, base) -> DataFrame`` and reads whole tables from ``base``.
The functions beneath take DataFrames and hold the rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.functions import first_or_scalar, nan_to_null, nested_field, parse_instant, to_id, to_kilo
from kwhouse.operators.coverage import cut_by_local_day, midnight_micros, newly_covered
from kwhouse.operators.intervals import attach_daily_energy, day_energy
from kwhouse.operators.relational import latest_per_key, tag_source_system
from kwhouse.plans import builders as B
from kwhouse.plans.charging import with_zone
from kwhouse.plans.keymaps import KeyMaps
from kwhouse.sources.feeds import Feeds

MICROS_PER_MINUTE = 60_000_000.0


# ---------------------------------------------------------------- metered energy


def reconcile_energy(versions: DataFrame, readings: DataFrame) -> DataFrame:
    """Session total, metered energy and energy of the day rows, one row per session of ``versions``.

    ``reading_unit`` is the unit, kWh or Wh, in which the readings come closer to the session total.
    Sessions without readings keep null in what is derived from them.
    """
    keys = ["id", "source_system"]
    deltas = B.metered_deltas(versions, readings)
    metered = deltas.groupBy(*keys).agg(F.sum("delta").alias("metered_kwh"))
    days = attach_daily_energy(
        B.session_day_rows(versions), deltas, {"session_id": "id", "source_system": "source_system"}
    )
    energy = day_energy("supplied_energy_day", "session_energy_kwh")
    by_day = days.groupBy(F.col("session_id").alias("id"), "source_system").agg(F.sum(energy).alias("day_kwh"))
    sessions = versions.select(*keys, "source_system_id", nan_to_null(to_kilo("energy")).alias("session_kwh"))
    gap = F.col("metered_kwh") - F.col("session_kwh")
    gap_if_wh = F.col("metered_kwh") / 1000 - F.col("session_kwh")
    return sessions.join(metered, keys, "left").join(by_day, keys, "left").select(
        F.col("id").alias("source_id"), "source_system_id", "session_kwh", "metered_kwh", "day_kwh",
        F.round(gap, 3).alias("difference_kwh"),
        F.when(F.abs(gap) <= F.abs(gap_if_wh), "kWh").when(gap.isNotNull(), "Wh").alias("reading_unit"),
    )


def session_energy_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    """Compares each session's total with its meter readings and with the energy of its day rows."""
    f = Feeds(spark, base)
    versions = B.session_versions(f.read("charging_sessions"), f.read("source_systems"))
    return reconcile_energy(versions, f.read("session_readings"))


# ---------------------------------------------------------------- availability and use of sockets


def outage_spans(raw: DataFrame, systems: DataFrame, socket_ids: DataFrame) -> DataFrame:
    """From when to when each known socket was out of service; an open outage lasts until the feed's last fetch."""
    last_fetch = raw.agg(F.max("fetched_at")).scalar()
    outages = B.distinct_outages(raw, systems, socket_ids)
    return outages.select(
        F.col("evseId").alias("socket_source_id"), "source_system_id", "start_date",
        F.coalesce("end_date", last_fetch).alias("end_date"),
    )


def availability_by_day(outages: DataFrame, systems: DataFrame) -> DataFrame:
    """Minutes out of service and minutes left per socket and local day; overlapping outages count once."""
    keys = ["socket_source_id", "source_system_id", "id_day"]
    parts = cut_by_local_day(with_zone(outages, systems), "start_date", "end_date", "time_zone")
    covered = parts.withColumn("new_us", newly_covered(keys)).groupBy(*keys, "time_zone").agg(F.sum("new_us").alias("us"))
    zone = F.col("time_zone")
    length = midnight_micros(F.date_add("id_day", 1), zone) - midnight_micros(F.col("id_day"), zone)
    return covered.select(
        *keys,
        (F.col("us") / MICROS_PER_MINUTE).alias("outage_minutes"),
        ((length - F.col("us")) / MICROS_PER_MINUTE).alias("available_minutes"),
    )


def socket_availability_per_day(spark: SparkSession, base: str) -> DataFrame:
    """How long each socket was out of service on each local day, and how long it was available."""
    f = Feeds(spark, base)
    maps = KeyMaps(f)
    return availability_by_day(outage_spans(f.read("downtime_events"), maps.systems, maps.sockets), maps.systems)


def utilisation_by_month(sessions: DataFrame, outages: DataFrame, systems: DataFrame) -> DataFrame:
    """Share of its in-service time that each socket was occupied, per local month.

    Both inputs hold ``socket_source_id, source_system_id, start_date, end_date``. Time in several
    sessions counts once, and time in an outage counts as out of service even during a session.
    """
    keys = ["socket_source_id", "source_system_id"]
    spans = sessions.withColumn("outage", F.lit(False)).unionByName(outages.withColumn("outage", F.lit(True)))
    parts = cut_by_local_day(with_zone(spans, systems), "start_date", "end_date", "time_zone")
    month, zone = F.trunc("id_day", "month"), F.col("time_zone")
    covered = (
        parts.withColumn("any_us", newly_covered([*keys, "id_day"]))
        .withColumn("out_us", newly_covered([*keys, "id_day"], F.col("outage")))
        .groupBy(*keys, month.alias("month"), "time_zone")
        .agg(F.sum("any_us").alias("any_us"), F.sum("out_us").alias("out_us"))
    )
    length = midnight_micros(F.add_months("month", 1), zone) - midnight_micros(F.col("month"), zone)
    in_service, occupied = length - F.col("out_us"), F.col("any_us") - F.col("out_us")
    return covered.select(
        *keys, "month",
        (in_service / MICROS_PER_MINUTE).alias("in_service_minutes"),
        (occupied / MICROS_PER_MINUTE).alias("occupied_minutes"),
        F.when(in_service > 0, occupied / in_service).alias("utilisation"),
    )


def socket_utilisation_per_month(spark: SparkSession, base: str) -> DataFrame:
    """How much of the time each socket was in service it spent charging, month by month."""
    f = Feeds(spark, base)
    maps = KeyMaps(f)
    sockets = maps.sockets.select(F.col("source_id").alias("socket_source_id"), "source_system_id")
    sessions = B.session_versions(f.read("charging_sessions"), maps.systems).select(
        F.col("evseId").alias("socket_source_id"), "source_system_id",
        F.col("start_instant").alias("start_date"), F.col("stop_instant").alias("end_date"),
    )
    known = sessions.join(sockets, ["socket_source_id", "source_system_id"], "left_semi")
    outages = outage_spans(f.read("downtime_events"), maps.systems, maps.sockets)
    return utilisation_by_month(known, outages, maps.systems)


# ---------------------------------------------------------------- authorizations


def outcomes_by_charger(authorizations: DataFrame, versions: DataFrame, systems: DataFrame) -> DataFrame:
    """Attempts to start a charge per charger: how they ended, and accepted ones that no session names.

    The charger is the vendor's id as written, known or not; attempts without one share a row per tenant.
    """
    stamped = authorizations.withColumn("last_update_date", parse_instant("lastUpdatedAt"))
    latest = tag_source_system(latest_per_key(stamped, B.FEED_KEY, "last_update_date"), systems)
    charger = to_id(first_or_scalar("chargePointId"))
    attempts = latest.select(
        "id", "source_system_id", F.lower("status").alias("outcome"),
        F.when(charger != 0, charger).alias("charger_source_id"),
    )
    used = versions.select(F.col("authorizationId").alias("id"), "source_system_id", F.lit(True).alias("used"))
    joined = attempts.join(used.distinct(), ["id", "source_system_id"], "left")
    outcome = F.col("outcome")
    return joined.groupBy("source_system_id", "charger_source_id").agg(
        F.count("*").alias("attempts"),
        *[F.count_if(outcome == name).alias(name) for name in ("accepted", "rejected", "expired")],
        (F.count_if(outcome == "rejected") / F.count("*")).alias("rejected_share"),
        F.count_if((outcome == "accepted") & F.col("used").isNull()).alias("accepted_unused"),
    )


def authorization_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Per charger, how many attempts to charge were refused and how many accepted ones came to nothing."""
    f = Feeds(spark, base)
    systems = f.read("source_systems")
    versions = B.session_versions(f.read("charging_sessions"), systems)
    return outcomes_by_charger(f.read("authorizations"), versions, systems)


# ---------------------------------------------------------------- revenue


def socket_owners(sockets: DataFrame, chargers: DataFrame, partners: DataFrame, systems: DataFrame) -> DataFrame:
    """``(evseId, source_system_id)`` with the id and name of the partner that owns the socket's charger."""
    owned = tag_source_system(B.latest_charge_points(chargers), systems).select(
        F.col("id").alias("charge_point_id"), "source_system_id",
        nested_field("partner", "id").alias("partner_source_id"),
    )
    named = B.build_partners(partners, systems).select(
        F.col("source_id").alias("partner_source_id"), "source_system_id", F.col("name").alias("partner_name")
    )
    placed = tag_source_system(B.latest_sockets(sockets), systems).select(
        F.col("id").alias("evseId"), "source_system_id", "charge_point_id"
    )
    return (
        placed.join(owned, ["charge_point_id", "source_system_id"])
        .join(named, ["partner_source_id", "source_system_id"])
        .drop("charge_point_id")
    )


def statement_by_month(versions: DataFrame, owners: DataFrame) -> DataFrame:
    """Sessions, energy and net revenue per partner, currency and month of the written start date.

    Sessions on sockets without a known partner, or without a currency, are added up in rows of their own.
    """
    rows = versions.join(owners, ["evseId", "source_system_id"], "left")
    return rows.groupBy(
        "source_system_id", "partner_source_id", F.upper("currency").alias("currency"),
        F.trunc(F.to_date("start_wall"), "month").alias("month"), "partner_name",
    ).agg(
        F.count("*").alias("sessions"),
        F.sum(nan_to_null(to_kilo("energy"))).alias("energy_kwh"),
        F.sum(nan_to_null(nested_field("totalAmount", "withoutTax"))).alias("net_revenue"),
    )


def partner_month_statement(spark: SparkSession, base: str) -> DataFrame:
    """What each partner's chargers delivered and earned, month by month."""
    f = Feeds(spark, base)
    systems = f.read("source_systems")
    owners = socket_owners(f.read("evses"), f.read("charge_points"), f.read("partners"), systems)
    return statement_by_month(B.session_versions(f.read("charging_sessions"), systems), owners)
