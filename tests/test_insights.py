"""Reports over several feeds on small cases with hand-written results."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kwhouse.plans import builders as B
from kwhouse.plans import insights
from kwhouse.schemas import LOOKUPS
from tests.rows import T0, feed

SPANS = "socket_source_id bigint, source_system_id bigint, start_date timestamp, end_date timestamp"


@pytest.fixture(scope="module")
def tenants(spark):
    rows = [(1, "Alpha", "Europe/Warsaw", T0), (2, "Beta", "America/Sao_Paulo", T0)]
    return spark.createDataFrame(rows, LOOKUPS["source_systems"])


def spans(spark, rows):
    def instant(text):
        return text and dt.datetime.fromisoformat(text + "+00:00")

    return spark.createDataFrame([(s, t, instant(a), instant(b)) for s, t, a, b in rows], SPANS)


def sessions(spark, tenants, rows):
    stamped = [{"lastUpdatedAt": "2024-03-05T00:00:00Z", "status": "finished", **r} for r in rows]
    return B.session_versions(feed(spark, "charging_sessions", stamped), tenants)


def test_availability_merges_overlaps_and_follows_clock_changes(spark, tenants):
    outages = spans(spark, [
        (1, 1, "2024-03-30T22:00:00", "2024-03-31T23:00:00"),  # the last hour of 30 March to 1 am on 1 April
        (1, 1, "2024-03-31T05:00:00", "2024-03-31T06:00:00"),  # within the first
        (1, 1, "2024-03-31T22:30:00", "2024-03-31T23:30:00"),  # overlaps its end
        (1, 1, "2024-03-30T22:00:00", "2024-03-31T23:00:00"),  # repeated
        (1, 2, "2024-05-01T02:00:00", "2024-05-01T03:00:00"),  # another tenant's socket 1, the evening before
        (2, 1, "2024-05-01T10:00:00", "2024-05-01T10:00:00"),  # empty
        (2, 1, "2024-05-02T10:00:00", "2024-05-01T10:00:00"),  # reversed
        (2, 1, None, "2024-05-01T10:00:00"),
    ])
    rows = insights.availability_by_day(outages, tenants).collect()
    got = {(r[0], r[1], r[2].isoformat()): (r[3], r[4]) for r in rows}
    assert got == {
        (1, 1, "2024-03-30"): (60.0, 1380.0),
        (1, 1, "2024-03-31"): (1380.0, 0.0),
        (1, 1, "2024-04-01"): (90.0, 1350.0),
        (1, 2, "2024-04-30"): (60.0, 1380.0),
    }


def test_days_do_not_depend_on_the_session_time_zone(spark, tenants):
    outages = spans(spark, [(1, 1, "2024-10-26T20:00:00", "2024-10-28T02:00:00")])
    want = insights.availability_by_day(outages, tenants).collect()
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert insights.availability_by_day(outages, tenants).collect() == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert sorted(r["outage_minutes"] for r in want) == [120.0, 180.0, 1500.0]


def test_utilisation_leaves_outages_out(spark, tenants):
    busy = spans(spark, [
        (1, 1, "2024-06-10T10:00:00", "2024-06-10T12:00:00"),
        (1, 1, "2024-06-10T11:00:00", "2024-06-10T13:00:00"),
        (1, 1, "2024-06-12T10:00:00", None),
        (2, 1, "2024-06-30T21:00:00", "2024-06-30T23:00:00"),  # one hour in June, one in July
    ])
    outages = spans(spark, [
        (1, 1, "2024-06-10T12:30:00", "2024-06-10T14:30:00"),
        (3, 1, "2024-05-31T22:00:00", "2024-06-30T22:00:00"),  # all of June
    ])
    rows = insights.utilisation_by_month(busy, outages, tenants).collect()
    got = {(r[0], r["month"].month): (r["in_service_minutes"], r["occupied_minutes"], r["utilisation"]) for r in rows}
    assert got == {
        (1, 6): (43080.0, 150.0, 150 / 43080),
        (2, 6): (43200.0, 60.0, 60 / 43200),
        (2, 7): (44640.0, 60.0, 60 / 44640),
        (3, 6): (0.0, 0.0, None),
    }


def test_energy_is_compared_with_readings_in_either_unit(spark, tenants):
    long = {"startedAt": "2024-03-01T22:00:00Z", "stoppedAt": "2024-03-02T02:00:00Z", "energy": 30000.0}
    versions = sessions(spark, tenants, [
        {"id": 1, **long}, {"id": 2, **long}, {"id": 3, **long},
        {"id": 4, "startedAt": "2024-03-01T10:00:00Z", "stoppedAt": "2024-03-01T11:00:00Z", "energy": 5000.0},
    ])
    readings = feed(spark, "session_readings", [
        {"id": i, "timestamp": t, "energy": e}
        for i, t, e in [
            (1, "2024-03-01T23:00:00Z", 10.0), (1, "2024-03-02T02:00:00Z", 29.5),
            (2, "2024-03-01T23:00:00Z", 10000.0), (2, "2024-03-02T02:00:00Z", 30000.0),
            (4, "2024-03-01T10:30:00Z", 2.0),
        ]
    ])
    for rows in (readings, readings.unionAll(readings)):
        got = {r[0]: tuple(r)[2:] for r in insights.reconcile_energy(versions, rows).collect()}
        assert got == {
            1: (30.0, 29.5, 29.5, -0.5, "kWh"),
            2: (30.0, 30000.0, 30000.0, 29970.0, "Wh"),
            3: (30.0, None, 30.0, None, None),
            4: (5.0, None, 5.0, None, None),
        }


def test_authorizations_are_counted_per_charger(spark, tenants):
    attempts = feed(spark, "authorizations", [
        {"id": 1, "chargePointId": "7", "status": "pending", "lastUpdatedAt": "2024-03-01T10:00:00Z"},
        {"id": 1, "chargePointId": "[7, 8]", "status": "Accepted", "lastUpdatedAt": "2024-03-01T10:01:00Z"},
        {"id": 2, "chargePointId": "7.0", "status": "accepted"},
        {"id": 3, "chargePointId": "7", "status": "REJECTED"},
        {"id": 4, "chargePointId": "7", "status": None},
        {"id": 5, "chargePointId": "[]", "status": "expired"},
        {"id": 6, "chargePointId": "0", "status": "accepted"},
    ])
    start = {"startedAt": "2024-03-01T10:02:00Z"}
    versions = sessions(spark, tenants, [
        {"id": 1, "authorizationId": 1, **start}, {"id": 2, "authorizationId": 1, **start}, {"id": 3, **start},
    ])
    rows = insights.outcomes_by_charger(attempts, versions, tenants).collect()
    assert {tuple(r) for r in rows} == {(1, 7, 4, 2, 1, 0, 0.25, 1), (1, None, 2, 1, 0, 1, 0.0, 1)}


def test_statement_adds_up_all_sessions(spark, tenants):
    owners = insights.socket_owners(
        feed(spark, "evses", [{"id": 10, "charge_point_id": 1}, {"id": 11, "charge_point_id": 2}, {"id": 12}]),
        feed(spark, "charge_points", [{"id": 1, "partner": (5,)}, {"id": 2, "partner": (6,)}]),
        feed(spark, "partners", [{"id": 5, "name": "Acme"}]),
        tenants,
    )
    march, april = "2024-03-31T23:30:00+02:00", "2024-04-01T00:30:00+02:00"
    versions = sessions(spark, tenants, [
        {"id": 1, "evseId": 10, "startedAt": march, "currency": "eur", "energy": 1000.0, "totalAmount": (2.4, 2.0)},
        {"id": 2, "evseId": 10, "startedAt": march, "currency": "EUR", "energy": None, "totalAmount": None},
        {"id": 3, "evseId": 10, "startedAt": april, "currency": "EUR", "energy": None, "totalAmount": None},
        {"id": 4, "evseId": 11, "startedAt": march, "currency": None, "energy": 500.0, "totalAmount": (1.2, float("nan"))},
        {"id": 5, "evseId": None, "startedAt": march, "currency": None, "energy": 500.0, "totalAmount": (1.2, 1.0)},
    ])
    rows = insights.statement_by_month(versions, owners).withColumn("month", F.month("month")).collect()
    assert {tuple(r) for r in rows} == {
        (1, 5, "EUR", 3, "Acme", 2, 1.0, 2.0),
        (1, 5, "EUR", 4, "Acme", 1, None, None),
        (1, None, None, 3, None, 2, 1.0, 1.0),
    }
