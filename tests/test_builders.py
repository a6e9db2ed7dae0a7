"""Table builders and reads on small hand-written feeds, with the rows they must return."""

from __future__ import annotations

import datetime as dt

from kwhouse.operators.relational import distinct_rows, max_value, require, restrict_to_keys, valid_ids
from kwhouse.plans import builders as B
from kwhouse.sources.feeds import read_since
from tests.rows import codes, feed, systems

KEY_MAP = "source_id long, source_system_id long, id long"


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


def test_partners_and_groups_keep_the_last_arrival_per_tenant(spark):
    raw = feed(spark, "partners", [
        {"id": 1, "name": "Old", "vatNo": "V1"}, {"id": 1, "name": " New ", "vatNo": None, "contactPerson": "Ann"},
    ]).union(feed(spark, "partners", [{"id": 1, "name": "Other"}], tenant="Beta"))
    built = B.build_partners(raw, systems(spark))
    assert rows(built, *built.columns) == [(1, 1, " New ", None, "Ann"), (1, 2, "Other", None, None)]
    groups = B.build_user_groups(feed(spark, "user_groups", [{"id": 4, "name": "a"}, {"id": 4, "name": None}]), systems(spark))
    assert rows(groups, *groups.columns) == [(4, 1, None)]


def test_users_read_flags_times_and_status(spark):
    raw = feed(spark, "user_accounts", [
        {"id": 1, "emailVerified": "TRUE", "createdAt": "2024-05-01T10:00:00+02:00", "status": "Enabled"},
        {"id": 2, "emailVerified": "", "createdAt": "soon", "status": "gone"},
    ])
    dictionary = codes(spark, [(7, "user_status", "enabled", 1), (8, "user_status", "gone", 2)])
    built = B.build_users(raw, systems(spark), dictionary)
    assert rows(built, "source_id", "email_verified", "created_at", "status") == [
        (1, True, dt.datetime(2024, 5, 1, 8), 7), (2, None, None, None),
    ]


def test_locations_take_the_translation_of_their_country(spark):
    built = B.build_locations(feed(spark, "locations", [
        {"id": 1, "country": "pl", "name": [("en", "Station"), ("pl", "Stacja")], "address": [("en", "Road 1")]},
        {"id": 2, "country": "pl", "name": [("pl", None), ("en", "Station")], "address": []},
    ]), systems(spark))
    assert rows(built, "source_id", "local", "address") == [(1, "Stacja", "Road 1"), (2, None, None)]


def inventory(spark):
    points = feed(spark, "charge_points", [
        {"id": 1, "name": "A", "type": "public", "locationId": 5, "partner": (9,), "status": "on", "networkStatus": "UP"},
        {"id": 2, "name": "no sockets", "locationId": 5},
    ])
    sockets = feed(spark, "evses", [
        {"id": 10, "charge_point_id": 1, "currentType": "ac", "powerOptions": (22000.0, 3), "physicalReference": "1"},
        {"id": 11, "charge_point_id": 1, "currentType": "dc", "powerOptions": (50000.0, 3), "physicalReference": None},
        {"id": 12, "charge_point_id": 77, "currentType": "dc", "powerOptions": (90000.0, 3)},
    ])
    return points, sockets


def test_chargers_and_sockets(spark):
    points, sockets = inventory(spark)
    places = feed(spark, "locations", [{"id": 5, "geoposition": (52.5, float("nan"))}])
    dictionary = codes(spark, [(1, "charger_status", "ON", 1), (2, "charger_connection_status", "up", 1)])
    location_ids, partner_ids = (spark.createDataFrame([r], KEY_MAP) for r in ((5, 1, 50), (9, 2, 90)))
    chargers = B.build_chargers(points, sockets, places, systems(spark), dictionary, location_ids, partner_ids)
    columns = "charger_id network type max_power no_socket latitude longitude local partner status status_connectivity"
    assert rows(chargers, *columns.split()) == [("A", "public", "DC", 50.0, 2, 52.5, None, 50, None, 1, 2)]
    built = B.build_sockets(sockets, points, systems(spark), dictionary, spark.createDataFrame([(1, 1, 100)], KEY_MAP))
    assert rows(built, "socket_id", "source_id", "charger_id", "type", "max_power") == [
        ("A_1", 10, 100, "AC", 22.0), ("A_None", 11, 100, "DC", 50.0),
    ]


def test_sockets_and_chargers_joined_with_their_surroundings(spark):
    points, sockets = inventory(spark)
    assert rows(B.attach_charger(sockets, points), "id", "charger_name") == [(10, "A"), (11, "A")]
    assert rows(B.top_socket(sockets), "charge_point_id", "id") == [(1, 11), (77, 12)]
    elsewhere = feed(spark, "locations", [{"id": 5, "geoposition": (1.0, 2.0)}], tenant="Beta")
    assert rows(B.attach_coordinates(points, elsewhere), "id", "latitude") == [(1, None), (2, None)]
    used = spark.createDataFrame([(10, "Alpha"), (10, "Alpha"), (11, "Beta"), (None, "Alpha")], "evse long, tenant string")
    assert rows(restrict_to_keys(sockets, used, {"id": "evse", "source_system": "tenant"}), "id") == [(10,)]


def test_session_reads(spark):
    raw = feed(spark, "charging_sessions", [
        {"id": 1, "evseId": 5, "startedAt": "2024-05-01T10:00:00Z", "lastUpdatedAt": "2024-05-01T12:00:00+02:00"},
        {"id": 2, "evseId": 5, "startedAt": None, "lastUpdatedAt": "2024-05-01T10:00:01Z"},
        {"id": 3, "evseId": 0, "startedAt": "x", "lastUpdatedAt": None},
        {"id": 4, "evseId": None, "startedAt": "", "lastUpdatedAt": "2024-04-01T10:00:00Z"},
    ])
    assert rows(read_since(raw, "lastUpdatedAt", "2024-05-01T10:00:00Z"), "id") == [(2,)]
    assert rows(require(raw, ["startedAt", "evseId"]), "id") == [(1,), (3,)]
    assert rows(valid_ids(raw, "evseId"), "evseId") == [(5,)]
    assert rows(distinct_rows(raw, ["evseId"]), "evseId") == [(0,), (5,), (None,)]
    assert rows(max_value(raw, "id", where={"evseId": 5}), "max_value") == [(2,)]
    assert rows(max_value(raw, "id", where={"evseId": 6}), "max_value") == [(None,)]
    named = B.normalize_sessions(raw)
    assert {"source_id", "start_date", "last_update_date"} <= set(named.columns)
    assert not {"id", "startedAt", "reason", "idTag"} & set(named.columns)
    assert rows(named, "source_id", "start_date")[0] == (1, "2024-05-01T10:00:00Z")
