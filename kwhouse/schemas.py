"""Declared schemas of the landed feeds and lookup tables.

Vendor fields keep their camelCase names. Every landed feed row also carries four landing
columns: the tenant name, the landing time, the response page and the position in the page.
Arrival order is ``(fetched_at, page_no, page_pos)``.
"""

from __future__ import annotations

from pyspark.sql import types as T

STR = T.StringType()
LONG = T.LongType()
INT = T.IntegerType()
DBL = T.DoubleType()
BOOL = T.BooleanType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


LANDING = (("source_system", STR), ("fetched_at", TS), ("page_no", LONG), ("page_pos", INT))
ARRIVAL = ("fetched_at", "page_no", "page_pos")
TENANT = "source_system"

TRANSLATION = T.ArrayType(_struct(("locale", STR), ("translation", STR)))

RECORDS: dict[str, T.StructType] = {
    "partners": _struct(
        ("id", LONG), ("name", STR), ("vatNo", STR), ("contactPerson", STR), ("regNo", STR), ("postcode", STR),
        ("faultNotificationsEmail", STR), ("monthlyPlatformFee", DBL), ("externalId", STR),
        ("lastUpdatedAt", STR),
    ),
    "user_groups": _struct(
        ("id", LONG), ("name", STR), ("partnerId", LONG), ("description", STR), ("lastUpdatedAt", STR)
    ),
    "user_accounts": _struct(
        ("id", LONG), ("email", STR), ("emailVerified", STR), ("firstName", STR), ("middleName", STR),
        ("lastName", STR), ("receiveNewsAndPromotions", BOOL), ("createdAt", STR), ("status", STR),
        ("userGroupIds", T.ArrayType(LONG)), ("postCode", STR), ("vehicleNo", STR), ("lastUpdatedAt", STR),
    ),
    "locations": _struct(
        ("id", LONG), ("country", STR), ("name", TRANSLATION), ("address", TRANSLATION),
        ("geoposition", _struct(("latitude", DBL), ("longitude", DBL))), ("status", STR),
        ("description", STR), ("postCode", STR), ("workingHours", STR), ("lastUpdatedAt", STR),
    ),
    "charge_points": _struct(
        ("id", LONG), ("name", STR), ("type", STR), ("network", STR), ("locationId", LONG), ("status", STR),
        ("networkStatus", STR), ("hardwareStatus", STR), ("integratedAt", STR),
        ("partner", _struct(("id", LONG))), ("modelId", LONG), ("tags", T.ArrayType(STR)),
        ("lastUpdatedAt", STR), ("createdAt", STR),
    ),
    "evses": _struct(
        ("id", LONG), ("charge_point_id", LONG), ("currentType", STR),
        ("powerOptions", _struct(("maxPower", DBL), ("phases", INT))), ("physicalReference", STR),
        ("status", STR), ("hardwareStatus", STR), ("label", STR), ("tariffGroupId", LONG),
        ("allowsReservation", BOOL), ("lastUpdatedAt", STR),
    ),
    "authorizations": _struct(
        ("id", LONG), ("userId", LONG), ("idTagUid", STR), ("chargePointId", STR), ("evseId", STR),
        ("status", STR), ("lastUpdatedAt", STR), ("rejectionReason", STR), ("source", STR),
        ("createdAt", STR),
        ("roaming", _struct(
            ("platformId", LONG), ("platformRoleId", LONG), ("platformRole", STR), ("emsp", STR),
            ("sessionIds", T.ArrayType(LONG)),
        )),
    ),
    "charging_sessions": _struct(
        ("id", LONG), ("evseId", LONG), ("chargePointId", LONG), ("userId", LONG), ("authorizationId", LONG),
        ("status", STR), ("startedAt", STR), ("stoppedAt", STR), ("lastUpdatedAt", STR), ("energy", DBL),
        ("amount", DBL), ("totalAmount", _struct(("withTax", DBL), ("withoutTax", DBL))),
        ("currency", STR), ("powerKw", DBL), ("reason", STR), ("paymentType", STR),
        ("paymentStatus", STR), ("idTag", STR), ("socPercent", INT), ("extendedBySessionId", LONG),
        ("originalSessionId", LONG),
    ),
    "session_readings": _struct(("id", LONG), ("timestamp", STR), ("energy", DBL), ("power", DBL)),
    "downtime_events": _struct(
        ("id", LONG), ("evseId", LONG), ("chargePointId", LONG), ("locationId", LONG), ("type", STR),
        ("startedAt", STR), ("endedAt", STR), ("entryMode", STR), ("statuses", T.ArrayType(STR)),
        ("lastUpdatedAt", STR),
    ),
}

FEEDS: dict[str, T.StructType] = {
    name: T.StructType(list(rec.fields) + [T.StructField(n, t, True) for n, t in LANDING])
    for name, rec in RECORDS.items()
}

LOOKUPS: dict[str, T.StructType] = {
    "source_systems": _struct(("id", LONG), ("source_name", STR), ("time_zone", STR), ("created_at", TS)),
    "status_codes": _struct(("id", LONG), ("dictionary", STR), ("source_status", STR), ("source_entity", LONG)),
}

SCHEMAS: dict[str, T.StructType] = {**FEEDS, **LOOKUPS}

# The eleven warehouse tables and their upsert keys.
UPSERT_KEYS: dict[str, tuple[str, ...]] = {
    "partners": ("source_id", "source_system_id"),
    "users": ("source_id", "source_system_id"),
    "user_group": ("source_id", "source_system_id"),
    "user_group_user": ("user_id", "user_group_id"),
    "locations": ("source_id", "source_system_id"),
    "ev_charger": ("charger_id", "source_system_id"),
    "ev_charger_socket": ("socket_id", "source_system_id"),
    "authorizations_history": ("source_id", "source_system_id"),
    "ev_charger_session": ("source_id", "source_system_id"),
    "ev_charger_session_daily": ("sub_session_id", "session_serial_id"),
    "socket_downtime": ("source_id", "source_system_id"),
}
