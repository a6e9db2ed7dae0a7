"""Operator-level jobs over whole landed tables.

Each job ``(spark, base, ...) -> DataFrame`` applies one operator of the library to the feeds
in folder ``base`` and returns flat, named columns; parameters have defaults that make a
useful report. They double as the executable specification of each operator.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwhouse.functions import (
    blank_to_boolean,
    day_label,
    duration,
    first_or_scalar,
    fold_case,
    hour_label,
    nan_to_null,
    nested_field,
    parse_instant,
    pick_translation,
    socket_key,
    strip_control_chars,
    sub_session_key,
    to_id,
    to_kilo,
    wall_clock,
)
from kwhouse.operators.intervals import (
    attach_daily_energy,
    daily_reading_deltas,
    first_day_minutes,
    last_reading_per_day,
    reading_day_ordinal,
)
from kwhouse.operators.merge import conform, key_violations
from kwhouse.operators.relational import (
    apply_functions,
    dedupe_intervals,
    distinct_rows,
    duplicate_rows,
    explode_links,
    group_size,
    last_arrival,
    latest_per_key,
    map_status,
    max_value,
    multi_day,
    only_downtime,
    require,
    resolve_key,
    resolve_required,
    restrict_to_keys,
    tag_source_system,
    valid_ids,
)
from kwhouse.plans import builders as B
from kwhouse.plans.keymaps import KeyMaps
from kwhouse.sources.feeds import Feeds, filter_by, read_since, select_table

LANDED = ("id", "source_system", "page_no", "page_pos")


def _readings(f: Feeds) -> DataFrame:
    return (
        f.read("session_readings")
        .withColumn("reading_time", parse_instant("timestamp"))
        .withColumn("reading_wall", wall_clock("timestamp"))
    )


def _latest_sessions(f: Feeds) -> DataFrame:
    raw = f.read("charging_sessions").withColumn("last_update_date", parse_instant("lastUpdatedAt"))
    return latest_per_key(raw, B.FEED_KEY, "last_update_date")


# ---------------------------------------------------------------- aggregates


def latest_session_update(spark: SparkSession, base: str) -> DataFrame:
    """Per tenant, the greatest session update instant; null for a tenant without sessions."""
    f = Feeds(spark, base)
    sessions = f.read("charging_sessions").withColumn("_stamp", parse_instant("lastUpdatedAt"))
    per_tenant = max_value(sessions, "_stamp", by=["source_system"])
    systems = f.read("source_systems").select("source_name")
    return systems.join(
        per_tenant, systems["source_name"] == per_tenant["source_system"], "left"
    ).select("source_name", F.col("max_value").alias("max_last_update"))


def session_feed_totals(
    spark: SparkSession,
    base: str,
    functions: Mapping[str, str] | None = None,
) -> DataFrame:
    """Named SQL functions over whole session feed columns (default: total energy, ids, top amount)."""
    f = Feeds(spark, base)
    return apply_functions(f.read("charging_sessions"), functions or {"energy": "sum", "id": "count", "amount": "max"})


def sockets_used_by_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (socket id, tenant) pairs referenced by landed session rows."""
    return distinct_rows(Feeds(spark, base).read("charging_sessions"), ["evseId", "source_system"])


def charger_socket_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per charger: socket count and the type and kW power of its strongest socket."""
    return B.socket_summary(B.latest_sockets(Feeds(spark, base).read("evses")))


def first_reported_outages(spark: SparkSession, base: str) -> DataFrame:
    """First arrival of each outage interval per socket over all landed rows."""
    keys = ["source_system", "evseId", "startedAt", "endedAt"]
    kept = dedupe_intervals(Feeds(spark, base).read("downtime_events"), keys)
    return kept.select(*keys, "id", "page_no", "page_pos")


def duplicate_socket_keys(spark: SparkSession, base: str) -> DataFrame:
    """Socket rows whose text business key repeats within the tenant, with the copy count."""
    from kwhouse.plans.tables import sockets_table

    sockets = sockets_table(spark, base)
    dups = duplicate_rows(sockets, ["socket_id", "source_system_id"], "copies")
    return dups.select("source_id", "source_system_id", "socket_id", "copies")


def sockets_per_charger(spark: SparkSession, base: str) -> DataFrame:
    """Each socket with the number of sockets its charger has."""
    sockets = B.latest_sockets(Feeds(spark, base).read("evses"))
    sized = group_size(sockets, ["charge_point_id", "source_system"], "group_size")
    return sized.select(F.col("id").alias("source_id"), "source_system", "charge_point_id", "group_size")


def charger_key_violations(spark: SparkSession, base: str) -> DataFrame:
    """Charger rows a load must set aside: null or repeated ``(charger_id, tenant)`` keys."""
    from kwhouse.plans.tables import chargers_table

    bad = key_violations(chargers_table(spark, base), ["charger_id", "source_system_id"], ["source_system_id"])
    return bad.select("source_id", "source_system_id", "charger_id", "problem", "copies")


# ---------------------------------------------------------------- readings


def last_daily_readings(spark: SparkSession, base: str) -> DataFrame:
    """Latest reading of each session on each written local date."""
    last = last_reading_per_day(_readings(Feeds(spark, base)))
    return last.select("id", "source_system", "reading_date", "reading_time", "energy")


def reading_deltas(spark: SparkSession, base: str) -> DataFrame:
    """Energy per reading day from cumulative readings."""
    return daily_reading_deltas(_readings(Feeds(spark, base)))


def reading_days(spark: SparkSession, base: str) -> DataFrame:
    """Ordinal of each day on which a session has readings."""
    readings = _readings(Feeds(spark, base)).where(F.col("reading_time").isNotNull())
    days = readings.select("id", "source_system", F.to_date("reading_wall").alias("reading_date")).distinct()
    return reading_day_ordinal(days)


def reading_day_keys(spark: SparkSession, base: str) -> DataFrame:
    """Sub-session key of each reading day."""
    days = reading_days(spark, base)
    return days.select("id", "source_system", "reading_date", sub_session_key("id", "m").alias("sub_session_id"))


# ---------------------------------------------------------------- versions and filters


def latest_authorization_versions(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of each authorization by its update instant."""
    raw = Feeds(spark, base).read("authorizations").withColumn("_stamp", parse_instant("lastUpdatedAt"))
    latest = latest_per_key(raw, B.FEED_KEY, "_stamp")
    return latest.select("id", "source_system", "status", "lastUpdatedAt", "page_no", "page_pos")


def normalized_sessions(spark: SparkSession, base: str) -> DataFrame:
    """The session feed with ignored fields dropped and the rest renamed to warehouse names."""
    return B.normalize_sessions(Feeds(spark, base).read("charging_sessions"))


def tenant_tagged_locations(spark: SparkSession, base: str) -> DataFrame:
    """Location rows stamped with their tenant's warehouse id; unknown tenants fail the job."""
    f = Feeds(spark, base)
    tagged = tag_source_system(f.read("locations"), f.read("source_systems"))
    return tagged.select("id", "source_system", "source_system_id", "page_no", "page_pos")


def open_active_sessions(
    spark: SparkSession,
    base: str,
    tenant: str = "Brellow EV",
    statuses: Sequence[str] = ("active", "Active"),
) -> DataFrame:
    """Session records of one tenant in the given statuses that have no stop time."""
    rows = filter_by(
        Feeds(spark, base).read("charging_sessions"),
        {"source_system": tenant, "status": tuple(statuses), "stoppedAt": None},
    )
    return rows.select("id", "status", "startedAt", "page_no", "page_pos")


def outage_records(spark: SparkSession, base: str) -> DataFrame:
    """Outage records whose type is exactly ``downtime``."""
    rows = only_downtime(Feeds(spark, base).read("downtime_events"))
    return rows.select("id", "source_system", "evseId", "startedAt", "endedAt", "page_no", "page_pos")


def sessions_with_start(spark: SparkSession, base: str, required: Sequence[str] = ("startedAt",)) -> DataFrame:
    """Session records that have every required column."""
    rows = require(Feeds(spark, base).read("charging_sessions"), required)
    return rows.select("id", "source_system", "startedAt", "page_no", "page_pos")


def multi_day_session_list(spark: SparkSession, base: str) -> DataFrame:
    """Finished sessions whose written start and stop fall on different dates."""
    f = Feeds(spark, base)
    versions = B.session_versions(f.read("charging_sessions"), f.read("source_systems"))
    kept = multi_day(versions, "start_wall", "stop_wall")
    return kept.select(
        F.col("id").alias("source_id"), "source_system_id",
        F.col("start_wall").alias("start_date"), F.col("stop_wall").alias("end_date"),
    )


def referenced_charger_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct usable charger ids referenced by authorizations, per tenant."""
    raw = Feeds(spark, base).read("authorizations")
    ids = raw.select("source_system", to_id(first_or_scalar("chargePointId")).alias("charger_source_id"))
    return valid_ids(ids, "charger_source_id", by=["source_system"])


def sessions_updated_since(spark: SparkSession, base: str, since: str = "2024-06-01T00:00:00Z") -> DataFrame:
    """Session records updated strictly after ``since``, as an incremental run requests them."""
    rows = read_since(Feeds(spark, base).read("charging_sessions"), "lastUpdatedAt", since, out="last_update_date")
    return rows.select("id", "source_system", "last_update_date", "page_no", "page_pos")


def tenant_socket_statuses(
    spark: SparkSession,
    base: str,
    tenant: str = "Quintaro Charge",
    statuses: Sequence[str] = ("available", "occupied"),
) -> DataFrame:
    """Distinct socket ids, chargers and statuses of one tenant in a set of statuses."""
    return select_table(
        Feeds(spark, base).read("evses"),
        ["id", "charge_point_id", "status"],
        where={"source_system": tenant, "status": tuple(statuses)},
        distinct=True,
    )


SESSION_TARGET = T.StructType(
    [
        T.StructField("source_id", T.LongType()),
        T.StructField("source_system_id", T.LongType()),
        T.StructField("total_price", T.DoubleType()),
        T.StructField("total_energy_kwh", T.DoubleType()),
        T.StructField("session_days", T.LongType()),
        T.StructField("authorization_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
    ]
)


def conformed_sessions(spark: SparkSession, base: str, target: T.StructType = SESSION_TARGET) -> DataFrame:
    """Normalized session rows reduced to the columns a target table declares, in its types."""
    return conform(normalized_sessions(spark, base), target)


# ---------------------------------------------------------------- lookups and joins


def session_socket_keys(spark: SparkSession, base: str) -> DataFrame:
    """Warehouse socket id of each session's vendor socket id, scoped by tenant."""
    f = Feeds(spark, base)
    maps = KeyMaps(f)
    latest = tag_source_system(_latest_sessions(f), maps.systems)
    rows = latest.select(F.col("id").alias("source_id"), "source_system_id", F.col("evseId").alias("socket_source_id"))
    keyed = resolve_key(rows, maps.all_sockets, {"socket_source_id": "source_id", "source_system_id": "source_system_id"}, out="socket_id")
    return keyed.select("source_id", "source_system_id", "socket_source_id", "socket_id")


def session_status_keys(spark: SparkSession, base: str) -> DataFrame:
    """Session status text replaced by its dictionary id within the tenant."""
    f = Feeds(spark, base)
    latest = tag_source_system(_latest_sessions(f), f.read("source_systems"))
    rows = latest.select(F.col("id").alias("source_id"), "source_system_id", F.col("status").alias("status_text"))
    mapped = map_status(rows, f.read("status_codes"), "session_status", "status_text", out="status")
    return mapped.select("source_id", "source_system_id", "status_text", "status")


def chargers_with_socket_summary(spark: SparkSession, base: str) -> DataFrame:
    """Chargers with their socket summary; chargers without sockets are dropped."""
    f = Feeds(spark, base)
    summary = B.socket_summary(B.latest_sockets(f.read("evses")))
    joined = B.attach_socket_summary(B.latest_charge_points(f.read("charge_points")), summary)
    tagged = tag_source_system(joined, f.read("source_systems"))
    return tagged.select(F.col("id").alias("source_id"), "source_system_id", "name", "no_socket", "type", "max_power")


def charger_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Latitude and longitude of each charger's location."""
    f = Feeds(spark, base)
    located = B.attach_coordinates(
        B.latest_charge_points(f.read("charge_points")), last_arrival(f.read("locations"), B.FEED_KEY)
    )
    tagged = tag_source_system(located, f.read("source_systems"))
    return tagged.select(
        F.col("id").alias("source_id"), "source_system_id",
        F.col("locationId").alias("location_source_id"), "latitude", "longitude",
    )


def socket_charger_names(spark: SparkSession, base: str) -> DataFrame:
    """Each socket with its charger's name; sockets of unknown chargers are dropped."""
    f = Feeds(spark, base)
    named = B.attach_charger(B.latest_sockets(f.read("evses")), B.latest_charge_points(f.read("charge_points")))
    tagged = tag_source_system(named, f.read("source_systems"))
    return tagged.select(
        F.col("id").alias("source_id"), "source_system_id",
        F.col("charge_point_id").alias("charge_point_source_id"), "charger_name",
    )


def _metered_day_rows(f: Feeds) -> DataFrame:
    versions = B.session_versions(f.read("charging_sessions"), f.read("source_systems"))
    days = B.session_day_rows(versions)
    deltas = B.metered_deltas(versions, f.read("session_readings"))
    return attach_daily_energy(days, deltas, {"session_id": "id", "source_system": "source_system"})


def day_metered_energy(spark: SparkSession, base: str) -> DataFrame:
    """Metered energy joined to session day rows by reading-day ordinal."""
    rows = _metered_day_rows(Feeds(spark, base))
    return rows.select("sub_session_id", "source_system_id", "n", "supplied_energy_day")


def day_energy(spark: SparkSession, base: str) -> DataFrame:
    """Energy of each day row: metered, else the session total on day 1, else 0."""
    rows = _metered_day_rows(Feeds(spark, base))
    return rows.select(
        "sub_session_id", "source_system_id",
        B.day_energy("supplied_energy_day", "session_energy_kwh", "n").alias("total_energy_kwh"),
    )


def sockets_of_landed_sessions(spark: SparkSession, base: str, day: str = "2024-05-01") -> DataFrame:
    """Socket rows referenced by the session rows landed on one UTC day."""
    f = Feeds(spark, base)
    start = F.lit(f"{day}T00:00:00Z").cast("timestamp")
    # a range on the raw column, so the Parquet scan can skip row groups
    batch = f.read("charging_sessions").where(
        (F.col("fetched_at") >= start) & (F.col("fetched_at") < start + F.expr("INTERVAL 1 DAY"))
    )
    rows = restrict_to_keys(f.read("evses"), batch, {"id": "evseId", "source_system": "source_system"})
    return rows.select("id", "source_system", "page_no", "page_pos")


def outage_socket_keys(spark: SparkSession, base: str) -> DataFrame:
    """Outage records with their warehouse socket id; unknown sockets are dropped."""
    f = Feeds(spark, base)
    maps = KeyMaps(f)
    tagged = tag_source_system(f.read("downtime_events"), maps.systems)
    known = resolve_required(tagged, maps.all_sockets, {"evseId": "source_id", "source_system_id": "source_system_id"}, out="socket_id")
    return known.select("id", "source_system", "socket_id", "page_no", "page_pos")


def strongest_sockets(spark: SparkSession, base: str) -> DataFrame:
    """The strongest socket of each charger and its power in W."""
    top = B.top_socket(B.latest_sockets(Feeds(spark, base).read("evses")))
    return top.select("charge_point_id", "source_system", F.col("id").alias("socket_id"), nan_to_null("_power").alias("max_power_w"))


# ---------------------------------------------------------------- reshaping


def user_group_links(spark: SparkSession, base: str) -> DataFrame:
    """One row per user and listed group id; users without groups keep one null row."""
    users = last_arrival(Feeds(spark, base).read("user_accounts"), B.FEED_KEY)
    links = explode_links(users, "userGroupIds", "group_source_id", "pos")
    return links.select(F.col("id").alias("source_id"), "source_system", "pos", "group_source_id")


def session_day_split(spark: SparkSession, base: str) -> DataFrame:
    """One row per session and calendar day, clipped to the session, with wall-clock minutes."""
    f = Feeds(spark, base)
    versions = B.session_versions(f.read("charging_sessions"), f.read("source_systems"))
    days = B.session_day_rows(versions)
    return days.select(
        "sub_session_id", "source_system_id", "session_id", "n", "id_day",
        "day_segment_start", "day_segment_end", "total_duration_min",
    )


def roaming_fields(spark: SparkSession, base: str) -> DataFrame:
    """Authorization rows with the roaming object's fields promoted to columns."""
    flat = B.flatten_roaming(Feeds(spark, base).read("authorizations"))
    return flat.select("id", "source_system", "status", "emsp", "page_no", "page_pos")


# ---------------------------------------------------------------- per-row functions


def location_coordinates(spark: SparkSession, base: str) -> DataFrame:
    """Latitude and longitude read from each location's geoposition object."""
    rows = Feeds(spark, base).read("locations")
    return rows.select(
        *LANDED,
        nested_field("geoposition", "latitude").alias("latitude"),
        nested_field("geoposition", "longitude").alias("longitude"),
    )


def location_names(spark: SparkSession, base: str) -> DataFrame:
    """The name translation chosen by each location's country."""
    rows = Feeds(spark, base).read("locations")
    return rows.select(*LANDED, pick_translation("name", "country").alias("name_text"))


def authorization_socket_values(spark: SparkSession, base: str) -> DataFrame:
    """Socket id text of each authorization, unwrapped from a list when it is one."""
    rows = Feeds(spark, base).read("authorizations")
    return rows.select(*LANDED, first_or_scalar("evseId").alias("evse_value"))


def authorization_charger_ids(spark: SparkSession, base: str) -> DataFrame:
    """Charger id of each authorization, unwrapped and read as an integer."""
    rows = Feeds(spark, base).read("authorizations")
    return rows.select(*LANDED, to_id(first_or_scalar("chargePointId")).alias("charger_source_id"))


def socket_case_folded(spark: SparkSession, base: str) -> DataFrame:
    """Socket current types upper-cased and statuses lower-cased."""
    rows = Feeds(spark, base).read("evses")
    return rows.select(
        *LANDED,
        fold_case("currentType", upper=True).alias("type"),
        fold_case("status").alias("status_lower"),
    )


def socket_business_keys(spark: SparkSession, base: str) -> DataFrame:
    """Business key of each socket with a known charger: charger name and physical reference."""
    f = Feeds(spark, base)
    named = B.attach_charger(B.latest_sockets(f.read("evses")), B.latest_charge_points(f.read("charge_points")))
    return named.select(
        F.col("id").alias("source_id"), "source_system",
        socket_key("charger_name", "physicalReference").alias("socket_key"),
    )


def session_energy_kwh(spark: SparkSession, base: str) -> DataFrame:
    """Session energy converted from Wh to kWh."""
    rows = Feeds(spark, base).read("charging_sessions")
    return rows.select(*LANDED, to_kilo("energy").alias("energy_kwh"))


def reading_instants(spark: SparkSession, base: str) -> DataFrame:
    """Instant of each reading timestamp; unparseable text gives null."""
    rows = Feeds(spark, base).read("session_readings")
    return rows.select(*LANDED, parse_instant("timestamp").alias("reading_time"))


def session_start_wall_clock(spark: SparkSession, base: str) -> DataFrame:
    """Written local start date-time of each session record, offset dropped."""
    rows = Feeds(spark, base).read("charging_sessions")
    return rows.select(*LANDED, wall_clock("startedAt").alias("start_wall"))


def outage_durations(spark: SparkSession, base: str) -> DataFrame:
    """Seconds and minutes between each outage record's start and end instants."""
    rows = Feeds(spark, base).read("downtime_events")
    start, end = parse_instant("startedAt"), parse_instant("endedAt")
    return rows.select(
        *LANDED,
        duration(start, end, "seconds").alias("seconds"),
        duration(start, end, "minutes").alias("minutes"),
    )


def session_start_labels(spark: SparkSession, base: str) -> DataFrame:
    """Hour and day labels of each session record's written start."""
    rows = Feeds(spark, base).read("charging_sessions")
    wall = wall_clock("startedAt")
    return rows.select(*LANDED, hour_label(wall).alias("start_hour"), day_label(wall).alias("start_day"))


def session_first_day_minutes(spark: SparkSession, base: str) -> DataFrame:
    """Minutes each session spends on its first calendar day (wall clock)."""
    f = Feeds(spark, base)
    versions = B.session_versions(f.read("charging_sessions"), f.read("source_systems"))
    return versions.select(
        F.col("id").alias("source_id"), "source_system_id",
        first_day_minutes("start_wall", "stop_wall").alias("first_day_min"),
    )


def user_email_flags(spark: SparkSession, base: str) -> DataFrame:
    """E-mail verification text read as a boolean."""
    rows = Feeds(spark, base).read("user_accounts")
    return rows.select(*LANDED, blank_to_boolean("emailVerified").alias("email_verified"))


def session_amounts(spark: SparkSession, base: str) -> DataFrame:
    """Session amounts with NaN turned into null."""
    rows = Feeds(spark, base).read("charging_sessions")
    return rows.select(
        *LANDED,
        nan_to_null("amount").alias("amount"),
        nan_to_null(nested_field("totalAmount", "withoutTax")).alias("without_tax"),
    )


def user_names_cleaned(spark: SparkSession, base: str) -> DataFrame:
    """User first and last names with control characters removed."""
    rows = Feeds(spark, base).read("user_accounts")
    return rows.select(
        *LANDED,
        strip_control_chars("firstName").alias("first_name"),
        strip_control_chars("lastName").alias("last_name"),
    )
