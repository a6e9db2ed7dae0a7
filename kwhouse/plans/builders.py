"""Table builders: landed feeds in, warehouse rows out.

Each builder is a lazy DataFrame plan. Lookups against other warehouse tables take those
tables' key maps ``(source_id, source_system_id, id)`` as arguments, so the same builder
serves a full load (maps read from the warehouse) and a stand-alone report (maps computed
as a fresh load would write them, see ``kwhouse.plans.keymaps``).

Vendor ids are unique only per tenant, so every lookup is scoped by ``source_system_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwhouse.functions import (
    blank_to_boolean,
    duration,
    first_or_scalar,
    fold_case,
    hour_label,
    nan_to_null,
    nested_field,
    parse_instant,
    pick_translation,
    socket_key,
    to_id,
    to_kilo,
    wall_clock,
)
from kwhouse.operators.intervals import attach_daily_energy, daily_reading_deltas, day_energy, split_by_day
from kwhouse.operators.relational import (
    dedupe_intervals,
    flatten_struct,
    last_arrival,
    latest_per_key,
    map_status,
    normalize,
    only_downtime,
    resolve_key,
    resolve_required,
    tag_source_system,
    top_per_group,
)

FEED_KEY = ("id", "source_system")
KEYS = ("source_id", "source_system_id")


def _scoped(column: str) -> dict[str, str]:
    return {column: "source_id", "source_system_id": "source_system_id"}


# ---------------------------------------------------------------- partners, users, groups


def build_partners(raw: DataFrame, systems: DataFrame) -> DataFrame:
    """Partner dimension: one row per partner and tenant, last arrival wins, text verbatim."""
    latest = last_arrival(raw, FEED_KEY)
    return tag_source_system(latest, systems).select(
        F.col("id").alias("source_id"),
        "source_system_id",
        "name",
        F.col("vatNo").alias("vat_number"),
        F.col("contactPerson").alias("contact_person"),
    )


def build_user_groups(raw: DataFrame, systems: DataFrame) -> DataFrame:
    """User-group dimension: one row per group and tenant, last arrival wins."""
    latest = last_arrival(raw, FEED_KEY)
    return tag_source_system(latest, systems).select(F.col("id").alias("source_id"), "source_system_id", "name")


def build_users(raw: DataFrame, systems: DataFrame, codes: DataFrame) -> DataFrame:
    """User dimension with a boolean e-mail flag and the ``user_status`` key."""
    latest = tag_source_system(last_arrival(raw, FEED_KEY), systems)
    rows = latest.select(
        F.col("id").alias("source_id"),
        "source_system_id",
        "email",
        blank_to_boolean("emailVerified").alias("email_verified"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("receiveNewsAndPromotions").alias("receive_news_and_promotions"),
        parse_instant("createdAt").alias("created_at"),
        F.col("status").alias("status_text"),
    )
    mapped = map_status(rows, codes, "user_status", "status_text", out="status")
    return mapped.select(
        *KEYS, "email", "email_verified", "first_name", "last_name",
        "receive_news_and_promotions", "created_at", "status",
    )


def build_memberships(
    raw_users: DataFrame, systems: DataFrame, user_ids: DataFrame, group_ids: DataFrame
) -> DataFrame:
    """User-to-group bridge resolved to warehouse ids; links that do not resolve are dropped.

    Each user record is joined on its own ``(id, tenant)``, never aligned by position.
    """
    latest = tag_source_system(last_arrival(raw_users, FEED_KEY), systems)
    links = latest.select(
        F.col("id").alias("user_source_id"),
        "source_system_id",
        F.explode(F.col("userGroupIds")).alias("group_source_id"),
    )
    users = resolve_required(links, user_ids, _scoped("user_source_id"), out="user_id")
    both = resolve_required(users, group_ids, _scoped("group_source_id"), out="user_group_id")
    return both.select("user_id", "user_group_id", "source_system_id").distinct()


# ---------------------------------------------------------------- inventory


def build_locations(raw: DataFrame, systems: DataFrame) -> DataFrame:
    """Locations with one name and one address chosen by the location's country."""
    latest = tag_source_system(last_arrival(raw, FEED_KEY), systems)
    return latest.select(
        F.col("id").alias("source_id"),
        "source_system_id",
        pick_translation("name", "country").alias("local"),
        pick_translation("address", "country").alias("address"),
        "country",
    )


def latest_sockets(raw_evses: DataFrame) -> DataFrame:
    """Last arrival per socket id and tenant."""
    return last_arrival(raw_evses, FEED_KEY)


def latest_charge_points(raw_cp: DataFrame) -> DataFrame:
    """Last arrival per charge point id and tenant."""
    return last_arrival(raw_cp, FEED_KEY)


def _power_rank(power: str) -> list:
    """Order putting the strongest socket first: NaN and null last, ties to the lowest id."""
    p = F.col(power)
    usable = p.isNotNull() & ~F.isnan(p)
    return [usable.desc(), F.when(usable, p).desc_nulls_last(), F.col("id").asc()]


def top_socket(sockets: DataFrame, group: tuple[str, ...] = ("charge_point_id", "source_system")) -> DataFrame:
    """The strongest socket of each charger (by ``powerOptions.maxPower``); null charger ids ignored."""
    s = sockets.where(F.col(group[0]).isNotNull()).withColumn("_power", nested_field("powerOptions", "maxPower"))
    return top_per_group(s, group, _power_rank("_power"))


def socket_summary(sockets: DataFrame, group: tuple[str, ...] = ("charge_point_id", "source_system")) -> DataFrame:
    """Per charger: ``no_socket`` and the upper-cased type and kW power of its strongest socket.

    One aggregate: the count and a max over an ordering struct, so groups combine map-side.
    """
    p = nested_field("powerOptions", "maxPower")
    usable = p.isNotNull() & ~F.isnan(p)
    best = F.max(
        F.struct(
            usable.alias("usable"),
            F.when(usable, p).alias("power"),
            (-F.col("id")).alias("neg_id"),
            fold_case("currentType", upper=True).alias("type"),
        )
    )
    return (
        sockets.where(F.col(group[0]).isNotNull())
        .groupBy(*group)
        .agg(F.count(F.lit(1)).alias("no_socket"), best.alias("_best"))
        .select(
            *group,
            "no_socket",
            F.col("_best.type").alias("type"),
            to_kilo(F.col("_best.power")).alias("max_power"),
        )
    )


def attach_socket_summary(charge_points: DataFrame, summary: DataFrame) -> DataFrame:
    """Chargers with their socket summary; chargers without sockets are dropped (inner join)."""
    s = summary.withColumnRenamed("charge_point_id", "_cp").withColumnRenamed("source_system", "_tenant")
    clashing = [c for c in s.columns if c in charge_points.columns]
    joined = charge_points.drop(*clashing).join(
        s, (F.col("id") == F.col("_cp")) & (F.col("source_system") == F.col("_tenant")), "inner"
    )
    return joined.drop("_cp", "_tenant")


def attach_coordinates(charge_points: DataFrame, locations: DataFrame) -> DataFrame:
    """Copy latitude and longitude of each charger's location (same tenant); NaN becomes null."""
    loc = locations.select(
        F.col("id").alias("_loc_id"),
        F.col("source_system").alias("_loc_tenant"),
        nan_to_null(nested_field("geoposition", "latitude")).alias("latitude"),
        nan_to_null(nested_field("geoposition", "longitude")).alias("longitude"),
    )
    joined = charge_points.join(
        loc,
        (F.col("locationId") == F.col("_loc_id")) & (F.col("source_system") == F.col("_loc_tenant")),
        "left",
    )
    return joined.drop("_loc_id", "_loc_tenant")


def attach_charger(sockets: DataFrame, charge_points: DataFrame) -> DataFrame:
    """Sockets with their charger's name as ``charger_name``; sockets of unknown chargers are dropped."""
    cp = charge_points.select(
        F.col("id").alias("_cp_id"), F.col("source_system").alias("_cp_tenant"), F.col("name").alias("charger_name")
    )
    joined = sockets.join(
        cp,
        (F.col("charge_point_id") == F.col("_cp_id")) & (F.col("source_system") == F.col("_cp_tenant")),
        "inner",
    )
    return joined.drop("_cp_id", "_cp_tenant")


def build_chargers(
    raw_cp: DataFrame,
    raw_evses: DataFrame,
    raw_locations: DataFrame,
    systems: DataFrame,
    codes: DataFrame,
    location_ids: DataFrame,
    partner_ids: DataFrame,
) -> DataFrame:
    """Chargers with socket summary, location coordinates and five warehouse keys."""
    cps = latest_charge_points(raw_cp).withColumnRenamed("type", "network_type")
    summary = socket_summary(latest_sockets(raw_evses)).withColumnRenamed("type", "socket_type")
    with_sockets = attach_socket_summary(cps, summary)
    located = attach_coordinates(with_sockets, last_arrival(raw_locations, FEED_KEY))
    tagged = tag_source_system(located, systems)
    rows = tagged.select(
        F.col("name").alias("charger_id"),
        "source_system_id",
        F.col("id").alias("source_id"),
        F.col("network_type").alias("network"),
        parse_instant("integratedAt").alias("start_operation_date"),
        F.col("socket_type").alias("type"),
        "max_power",
        "no_socket",
        "latitude",
        "longitude",
        F.col("locationId").alias("location_source_id"),
        nested_field("partner", "id").alias("partner_source_id"),
        F.col("status").alias("status_text"),
        F.col("networkStatus").alias("connectivity_text"),
        F.col("hardwareStatus").alias("hardware_text"),
    )
    return _finish_chargers(rows, codes, location_ids, partner_ids)


def _finish_chargers(rows: DataFrame, codes: DataFrame, location_ids: DataFrame, partner_ids: DataFrame) -> DataFrame:
    keyed = resolve_key(rows, location_ids, _scoped("location_source_id"), out="local")
    keyed = resolve_key(keyed, partner_ids, _scoped("partner_source_id"), out="partner")
    keyed = map_status(keyed, codes, "charger_status", "status_text", out="status")
    keyed = map_status(keyed, codes, "charger_connection_status", "connectivity_text", out="status_connectivity")
    keyed = map_status(keyed, codes, "charger_hardware_status", "hardware_text", out="status_hardware")
    return keyed.select(
        "charger_id", "source_system_id", "source_id", "network", "start_operation_date", "type",
        "max_power", "no_socket", "latitude", "longitude", "local", "partner", "status",
        "status_connectivity", "status_hardware",
    )


def build_sockets(
    raw_evses: DataFrame,
    raw_cp: DataFrame,
    systems: DataFrame,
    codes: DataFrame,
    charger_ids: DataFrame,
) -> DataFrame:
    """Sockets with kW power, the ``{charger name}_{reference}`` business key and three keys."""
    named = attach_charger(latest_sockets(raw_evses), latest_charge_points(raw_cp))
    tagged = tag_source_system(named, systems)
    rows = tagged.select(
        socket_key("charger_name", "physicalReference").alias("socket_id"),
        "source_system_id",
        F.col("id").alias("source_id"),
        F.col("charge_point_id").alias("charge_point_source_id"),
        fold_case("currentType", upper=True).alias("type"),
        nan_to_null(to_kilo(nested_field("powerOptions", "maxPower"))).alias("max_power"),
        F.col("physicalReference").alias("physical_reference"),
        F.col("status").alias("status_text"),
        F.col("hardwareStatus").alias("hardware_text"),
    )
    keyed = resolve_key(rows, charger_ids, _scoped("charge_point_source_id"), out="charger_id")
    keyed = map_status(keyed, codes, "charger_socket_status", "status_text", out="status")
    keyed = map_status(keyed, codes, "charger_socket_hardware_status", "hardware_text", out="status_hardware")
    return keyed.select(
        "socket_id", "source_system_id", "source_id", "charge_point_source_id", "charger_id", "type",
        "max_power", "physical_reference", "status", "status_hardware",
    )


# ---------------------------------------------------------------- authorizations

AUTH_DROP = ("createdAt", "platformId", "platformRoleId", "platformRole", "sessionIds")


def flatten_roaming(raw: DataFrame) -> DataFrame:
    """Promote roaming fields to columns, less platform fields, session ids and ``createdAt``."""
    return normalize(flatten_struct(raw, "roaming", AUTH_DROP), drop=AUTH_DROP)


def build_authorizations(
    raw: DataFrame,
    systems: DataFrame,
    charger_ids: DataFrame,
    socket_ids: DataFrame,
    user_ids: DataFrame,
) -> DataFrame:
    """Latest state of each authorization with ids unwrapped and three keys resolved.

    The latest version is chosen before the lookups, since they preserve row counts.
    """
    stamped = raw.withColumn("last_update_date", parse_instant("lastUpdatedAt"))
    latest = latest_per_key(stamped, FEED_KEY, "last_update_date")
    flat = tag_source_system(flatten_roaming(latest), systems)
    rows = flat.select(
        F.col("id").alias("source_id"),
        "source_system_id",
        F.col("idTagUid").alias("card_id"),
        to_id(first_or_scalar("chargePointId")).alias("charger_source_id"),
        to_id(first_or_scalar("evseId")).alias("socket_source_id"),
        F.col("userId").alias("user_source_id"),
        "status",
        "last_update_date",
        F.col("rejectionReason").alias("rejection_reason"),
        F.col("source").alias("source_type"),
        "emsp",
    )
    keyed = resolve_key(rows, charger_ids, _scoped("charger_source_id"), out="charger_id")
    keyed = resolve_key(keyed, socket_ids, _scoped("socket_source_id"), out="socket_id")
    keyed = resolve_key(keyed, user_ids, _scoped("user_source_id"), out="user_id")
    return keyed.select(
        "source_id", "source_system_id", "card_id", "charger_id", "socket_id", "user_id", "status",
        "last_update_date", "rejection_reason", "source_type", "emsp",
    )


# ---------------------------------------------------------------- sessions

SESSION_DROP = (
    "chargePointId", "connectorId", "reason", "powerKw", "tax", "currency", "nonBillableEnergy",
    "paymentType", "paymentMethodId", "terminalId", "paymentStatus", "idTagLabel",
    "extendingSessionId", "reimbursementEligibility", "tariffSnapshotId", "electricityCost",
    "externalSessionId", "evsePhysicalReference", "paymentStatusUpdatedAt", "receiptId",
    "energyConsumption", "billingStatus", "power", "socPercent", "idTag",
)
SESSION_RENAME = {
    "id": "source_id",
    "evseId": "socket_source_id",
    "startedAt": "start_date",
    "stoppedAt": "end_date",
    "energy": "total_energy_kwh",
    "amount": "total_price",
    "authorizationId": "authorization_id",
    "lastUpdatedAt": "last_update_date",
    "userId": "user_id",
}


def normalize_sessions(raw: DataFrame) -> DataFrame:
    """Drop the session fields the warehouse ignores and rename the rest to warehouse names."""
    return normalize(raw, SESSION_DROP, SESSION_RENAME)


def session_versions(raw: DataFrame, systems: DataFrame, started_only: bool = True) -> DataFrame:
    """Latest version of each session with both clocks parsed; sessions without a usable start are dropped.

    With ``started_only=False`` they stay, with a null ``start_wall``. Adds ``start_instant``, ``stop_instant``, ``start_wall``, ``stop_wall`` and
    ``last_update_date``; keeps the tenant name for joins with other feeds.
    """
    stamped = raw.withColumn("last_update_date", parse_instant("lastUpdatedAt"))
    latest = latest_per_key(stamped, FEED_KEY, "last_update_date")
    parsed = (
        latest.withColumn("start_instant", parse_instant("startedAt"))
        .withColumn("stop_instant", parse_instant("stoppedAt"))
        .withColumn("start_wall", wall_clock("startedAt"))
        .withColumn("stop_wall", wall_clock("stoppedAt"))
        .withColumn("start_wall", F.when(F.col("start_instant").isNotNull(), F.col("start_wall")))
    )
    return tag_source_system(parsed.where(F.col("start_wall").isNotNull()) if started_only else parsed, systems)


def build_sessions(
    versions: DataFrame, codes: DataFrame, socket_ids: DataFrame, authorization_ids: DataFrame
) -> DataFrame:
    """Session fact rows from ``session_versions``: kWh, minutes, net price, start hour and keys."""
    rows = versions.select(
        F.col("id").alias("source_id"),
        "source_system_id",
        F.col("id").alias("session_id"),
        F.col("evseId").alias("socket_source_id"),
        F.col("userId").alias("user_id"),
        F.col("authorizationId").alias("authorization_source_id"),
        F.col("status").alias("status_text"),
        F.col("start_wall").alias("start_date"),
        F.col("stop_wall").alias("end_date"),
        hour_label("start_wall").alias("start_hour"),
        nan_to_null(to_kilo("energy")).alias("total_energy_kwh"),
        duration("start_instant", "stop_instant", "minutes").alias("total_duration_min"),
        nan_to_null("amount").alias("total_price"),
        nan_to_null(nested_field("totalAmount", "withoutTax")).alias("total_price_without_taxes"),
        "last_update_date",
    )
    keyed = resolve_key(rows, socket_ids, _scoped("socket_source_id"), out="socket_id")
    keyed = resolve_key(keyed, authorization_ids, _scoped("authorization_source_id"), out="authorization_id")
    keyed = map_status(keyed, codes, "session_status", "status_text", out="status")
    return keyed.select(
        "source_id", "source_system_id", "session_id", "socket_id", "user_id", "authorization_id",
        "status", "start_date", "end_date", "start_hour", "total_energy_kwh", "total_duration_min",
        "total_price", "total_price_without_taxes", "last_update_date",
    )


# Columns of ``session_versions`` that the day rows and their energy need.
DAY_COLUMNS = (
    "id", "source_system", "source_system_id", "start_wall", "stop_wall", "stop_instant", "status",
    "authorizationId", "energy", "totalAmount", "last_update_date",
)
# Columns of ``session_versions`` that session rows and their day rows need.
SESSION_COLUMNS = (*DAY_COLUMNS, "start_instant", "evseId", "userId", "amount")


def session_day_rows(versions: DataFrame) -> DataFrame:
    """Day rows of ``session_versions``: one per session and calendar date, with clipped minutes."""
    base = versions.select(
        F.col("id").alias("session_id"),
        "source_system",
        "source_system_id",
        "start_wall",
        "stop_wall",
        "stop_instant",
        "status",
        F.col("authorizationId").alias("authorization_id"),
        hour_label("start_wall").alias("start_hour"),
        nan_to_null(to_kilo("energy")).alias("session_energy_kwh"),
        nan_to_null(nested_field("totalAmount", "withoutTax")).alias("total_price_without_taxes"),
        "last_update_date",
    )
    return split_by_day(base, "start_wall", "stop_wall", key="session_id")


def metered_deltas(versions: DataFrame, readings: DataFrame) -> DataFrame:
    """Daily reading deltas of finished multi-day sessions only (the sessions readings apply to)."""
    multi = versions.where(
        F.col("stop_wall").isNotNull() & (F.to_date("start_wall") != F.to_date("stop_wall"))
    ).select(F.col("id").alias("_sid"), F.col("source_system").alias("_st"))
    parsed = readings.withColumn("reading_time", parse_instant("timestamp")).withColumn(
        "reading_wall", wall_clock("timestamp")
    )
    used = parsed.join(
        multi, (F.col("id") == F.col("_sid")) & (F.col("source_system") == F.col("_st")), "left_semi"
    )
    return daily_reading_deltas(used)


def build_session_days(
    versions: DataFrame,
    readings: DataFrame,
    session_ids: DataFrame,
    align: str = "ordinal",
    reading_divisor: float = 1.0,
) -> DataFrame:
    """Minutes and energy each session contributes to each calendar day.

    Energy is the metered delta of the matching reading day (by ordinal, or by date with
    ``align="date"``), else the session total on day 1 and 0 on later days. Status and
    authorization ids stay as the feed wrote them; ``session_serial_id`` is the session's
    warehouse id from ``session_ids``.
    """
    days = session_day_rows(versions)
    deltas = metered_deltas(versions, readings)
    if reading_divisor != 1.0:
        deltas = deltas.withColumn("delta", F.col("delta") / F.lit(float(reading_divisor)))
    metered = attach_daily_energy(days, deltas, {"session_id": "id", "source_system": "source_system"}, align)
    serial = session_ids.select(
        F.col("source_id").alias("_serial_sid"),
        F.col("source_system_id").alias("_serial_tid"),
        F.col("id").alias("session_serial_id"),
    )
    keyed = metered.join(
        serial,
        (F.col("session_id") == F.col("_serial_sid")) & (F.col("source_system_id") == F.col("_serial_tid")),
        "left",
    )
    return keyed.select(
        "sub_session_id",
        "source_system_id",
        "session_id",
        "session_serial_id",
        "id_day",
        "total_duration_min",
        day_energy("supplied_energy_day", "session_energy_kwh", "n").alias("total_energy_kwh"),
        "session_days",
        "status",
        "authorization_id",
        "start_hour",
        "total_price_without_taxes",
        "last_update_date",
    )


# ---------------------------------------------------------------- downtime


def distinct_outages(raw: DataFrame, systems: DataFrame, socket_ids: DataFrame) -> DataFrame:
    """Outage records of known sockets, each outage once, with instants ``start_date`` and ``end_date``.

    Keeps ``type == 'downtime'``, resolves the socket (dropping unknown ones), keeps the first
    arrival per ``(socket, start text, end text)`` and then the last arrival per outage id.
    Overlapping outages are not merged.
    """
    outages = tag_source_system(only_downtime(raw), systems)
    known = resolve_required(outages, socket_ids, _scoped("evseId"), out="socket_id")
    distinct = dedupe_intervals(known, ("socket_id", "startedAt", "endedAt"))
    latest = last_arrival(distinct, ("id", "source_system_id"))
    return latest.withColumn("start_date", parse_instant("startedAt")).withColumn("end_date", parse_instant("endedAt"))


def build_downtime(raw: DataFrame, systems: DataFrame, socket_ids: DataFrame) -> DataFrame:
    """The outages of ``distinct_outages`` with their length in minutes and seconds."""
    seconds = duration("start_date", "end_date", "seconds")
    return distinct_outages(raw, systems, socket_ids).select(
        F.col("id").alias("source_id"),
        "source_system_id",
        "socket_id",
        "start_date",
        "end_date",
        (seconds / F.lit(60.0)).alias("total_downtime_minutes"),
        seconds.alias("total_downtime_seconds"),
    )
