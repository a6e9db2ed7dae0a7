"""Figures that are added up over tenants, partners, countries and months, from parts that can be combined again.

Every job has the signature ``(spark, base) -> DataFrame`` and reads whole tables from ``base``.
The functions beneath take DataFrames and hold the rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.functions import nan_to_null, nested_field, parse_instant, to_kilo, wall_clock
from kwhouse.operators.coverage import midnight_micros
from kwhouse.operators.relational import latest_per_key, tag_source_system
from kwhouse.plans import builders as B
from kwhouse.plans.charging import with_zone
from kwhouse.runtime import scratch_path
from kwhouse.sources.feeds import Feeds

SKETCH_BITS = 14  # 2**14 registers: an estimate is off by 1 % or more in fewer than one of five cases, by 5 % never in practice


def month_of(date: Column | str) -> Column:
    return F.trunc(F.to_date(date), "month")


def charger_facts(chargers: DataFrame, partners: DataFrame, locations: DataFrame, systems: DataFrame) -> DataFrame:
    """``charge_point_id, source_system_id`` with the known partner that owns the charger and its country."""
    latest = tag_source_system(B.latest_charge_points(chargers), systems).select(
        F.col("id").alias("charge_point_id"), "source_system_id", "locationId", nested_field("partner", "id").alias("owner")
    )
    known = B.build_partners(partners, systems).select(
        F.col("source_id").alias("owner"), "source_system_id", F.col("source_id").alias("partner_source_id")
    )
    places = B.build_locations(locations, systems).select(
        F.col("source_id").alias("locationId"), "source_system_id", F.upper("country").alias("country")
    )
    owned = latest.join(known, ["owner", "source_system_id"], "left")
    return owned.join(places, ["locationId", "source_system_id"], "left").drop("owner", "locationId")


def with_charger(versions: DataFrame, sockets: DataFrame, systems: DataFrame) -> DataFrame:
    """Sessions with the ``charge_point_id`` of their socket, null if the socket is unknown."""
    placed = tag_source_system(B.latest_sockets(sockets), systems)
    placed = placed.select(F.col("id").alias("evseId"), "source_system_id", "charge_point_id")
    return versions.join(placed, ["evseId", "source_system_id"], "left")


# ---------------------------------------------------------------- all levels at once


def cube(facts: DataFrame) -> DataFrame:
    """Sessions and energy at every combination of levels; a level added up over is null and flagged.

    ``facts`` hold counts and sums by tenant, partner, country and month. Partners are numbered per
    tenant, so there is no partner level over all tenants.
    """
    tenant, partner, country, month = (F.col(c) for c in ("source_system_id", "partner_source_id", "country", "month"))
    sets = [
        [*owner, *place, *time]
        for owner in ([tenant, partner], [tenant], []) for place in ([country], []) for time in ([month], [])
    ]

    def summed(column: Column, name: str) -> Column:
        return (F.grouping(column) == 1).alias(name)

    return facts.groupingSets(sets, tenant, partner, country, month).agg(
        summed(tenant, "all_tenants"), summed(partner, "all_partners"), summed(country, "all_countries"),
        summed(month, "all_months"), F.sum("sessions").alias("sessions"), F.sum("energy_kwh").alias("energy_kwh"),
    )


def energy_cube(spark: SparkSession, base: str) -> DataFrame:
    """Sessions and energy by tenant, partner, country and month, with all subtotals.

    The sessions are counted once, at the finest level; the subtotals are made of these few rows.
    """
    f = Feeds(spark, base)
    systems = f.read("source_systems")
    versions = with_charger(B.session_versions(f.read("charging_sessions"), systems), f.read("evses"), systems)
    chargers = charger_facts(f.read("charge_points"), f.read("partners"), f.read("locations"), systems)
    by_charger = versions.groupBy("source_system_id", "charge_point_id", month_of("start_wall").alias("month")).agg(
        F.count("*").alias("sessions"), F.sum(nan_to_null(to_kilo("energy"))).alias("energy_kwh")
    )
    facts = by_charger.join(chargers, ["charge_point_id", "source_system_id"], "left")
    finest = facts.groupBy("source_system_id", "partner_source_id", "country", "month")
    return cube(finest.agg(F.sum("sessions").alias("sessions"), F.sum("energy_kwh").alias("energy_kwh")))


# ---------------------------------------------------------------- different users


def daily_user_sketches(versions: DataFrame) -> DataFrame:
    """Per tenant, charger and date: the number of sessions and a sketch of the users who charged.

    Sketches of any chargers and days can be united without reading the sessions again; uniting them
    doesn't add to the error.
    """
    return versions.groupBy("source_system_id", "charge_point_id", F.to_date("start_wall").alias("id_day")).agg(
        F.count("*").alias("sessions"), F.hll_sketch_agg("userId", F.lit(SKETCH_BITS)).alias("users")
    )


def users_by_partner(sketches: DataFrame, chargers: DataFrame) -> DataFrame:
    """Sessions and the estimated number of different users per partner and month, from the daily sketches."""
    owned = sketches.join(chargers, ["charge_point_id", "source_system_id"], "left")
    return owned.groupBy("source_system_id", "partner_source_id", month_of("id_day").alias("month")).agg(
        F.sum("sessions").alias("sessions"),
        F.hll_sketch_estimate(F.hll_union_agg("users")).cast("double").alias("users"),
    )


def distinct_users_rollup(spark: SparkSession, base: str) -> DataFrame:
    """How many different users charge at each partner's chargers per month; the daily summaries are stored."""
    f = Feeds(spark, base)
    systems = f.read("source_systems")
    versions = with_charger(B.session_versions(f.read("charging_sessions"), systems), f.read("evses"), systems)
    folder = scratch_path(spark, "daily-users")
    daily_user_sketches(versions).write.parquet(folder)
    chargers = charger_facts(f.read("charge_points"), f.read("partners"), f.read("locations"), systems).drop("country")
    return users_by_partner(spark.read.parquet(folder), chargers)


# ---------------------------------------------------------------- months restated after their close

CLOSING_DAY = 5  # of the next month, when the loads no longer look back to the month


def restate(raw: DataFrame, systems: DataFrame) -> DataFrame:
    """Each month's sessions, energy and net revenue as known at its close, beside what is known now.

    For every month that some version of a session starts in, the session's newest version landed before
    the month's close tells whether it was counted there.
    """
    key = ["id", "source_system_id"]
    started = F.when(parse_instant("startedAt").isNotNull(), wall_clock("startedAt"))
    rows = with_zone(tag_source_system(raw, systems), systems).select(
        *key, "source_system_id", "time_zone", "fetched_at", "page_no", "page_pos", F.upper("currency").alias("currency"),
        parse_instant("lastUpdatedAt").alias("last_update_date"), month_of(started).alias("month"),
        nan_to_null(to_kilo("energy")).alias("energy_kwh"),
        nan_to_null(nested_field("totalAmount", "withoutTax")).alias("net_revenue"),
    )
    months = rows.where("month is not null").select(*key, F.col("month").alias("closing"), "time_zone").distinct()
    closed_at = midnight_micros(F.date_add(F.add_months("closing", 1), CLOSING_DAY - 1), F.col("time_zone"))
    months = months.select(*key, "closing", F.timestamp_micros(closed_at).alias("closed_at"))
    known = rows.join(months, key).where(F.col("fetched_at") < F.col("closed_at"))
    closed = latest_per_key(known, [*key, "closing"], "last_update_date").where(F.col("month") == F.col("closing"))
    now = latest_per_key(rows, key, "last_update_date").where("month is not null")

    figures = [F.lit(1).alias("sessions"), "energy_kwh", "net_revenue"]
    both = closed.select("source_system_id", "currency", "month", F.lit("closed").alias("side"), *figures).unionByName(
        now.select("source_system_id", "currency", "month", F.lit("now").alias("side"), *figures)
    )

    def total(column: str, side: str) -> Column:
        return F.sum(F.when(F.col("side") == side, F.col(column)))

    return both.groupBy("source_system_id", "currency", "month").agg(
        *[F.coalesce(total("sessions", s), F.lit(0)).alias(f"sessions_{s}") for s in ("closed", "now")],
        *[total(c, s).alias(f"{c}_{s}") for c in ("energy_kwh", "net_revenue") for s in ("closed", "now")],
    )


def restated_months(spark: SparkSession, base: str) -> DataFrame:
    """What corrections and late records have made of the months since they were closed."""
    f = Feeds(spark, base)
    return restate(f.read("charging_sessions"), f.read("source_systems"))
