"""Edge cases: unit divisor, vendor versus warehouse ids, empty input, zero ids, resume points."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kwhouse.plans import builders as B
from kwhouse.plans.keymaps import ranked
from kwhouse.plans.pipelines import records_after, resume_points
from tests.rows import feed, systems

EMPTY_IDS = "source_id long, source_system_id long, id long"


def _session_feed(spark):
    return feed(spark, "charging_sessions", [
        {"id": 1, "userId": 555, "authorizationId": 77, "status": "Finished", "startedAt": "2024-03-01T22:00:00Z",
         "stoppedAt": "2024-03-02T02:00:00Z", "lastUpdatedAt": "2024-03-02T02:00:00Z", "energy": 9000.0},
    ])


def test_reading_divisor_and_raw_ids_on_day_rows(spark):
    raw = _session_feed(spark)
    readings = feed(spark, "session_readings", [
        {"id": 1, "timestamp": "2024-03-01T23:00:00Z", "energy": 3000.0},
        {"id": 1, "timestamp": "2024-03-02T02:00:00Z", "energy": 9000.0},
    ])
    versions = B.session_versions(raw, systems(spark))
    ids = ranked(versions.select(F.col("id").alias("source_id"), "source_system_id"))
    days = B.build_session_days(versions, readings, ids, reading_divisor=1000.0).orderBy("sub_session_id").collect()
    assert [r["total_energy_kwh"] for r in days] == [3.0, 6.0]
    assert {(r["status"], r["authorization_id"]) for r in days} == {("Finished", 77)}


def test_session_user_stays_vendor_id(spark):
    versions = B.session_versions(_session_feed(spark), systems(spark))
    empty = spark.createDataFrame([], EMPTY_IDS)
    codes = spark.createDataFrame([], "id long, dictionary string, source_status string, source_entity long")
    row = B.build_sessions(versions, codes, empty, empty).first()
    assert row["user_id"] == 555 and row["authorization_id"] is None and row["socket_id"] is None


def test_empty_feeds_give_typed_empty_tables(spark):
    sys_ = systems(spark)
    empty_ids = spark.createDataFrame([], EMPTY_IDS)
    raw = feed(spark, "authorizations", [])
    out = B.build_authorizations(raw, sys_, empty_ids, empty_ids, empty_ids)
    assert out.count() == 0 and "charger_id" in out.columns
    days = B.build_session_days(B.session_versions(feed(spark, "charging_sessions", []), sys_),
                                feed(spark, "session_readings", []), empty_ids)
    assert days.count() == 0 and days.schema["total_energy_kwh"].dataType.typeName() == "double"


def test_zero_and_list_ids_on_authorizations(spark):
    raw = feed(spark, "authorizations", [
        {"id": 1, "chargePointId": "0", "evseId": "[5,6]", "userId": 0, "lastUpdatedAt": "2024-03-01T00:00:00Z"},
        {"id": 2, "chargePointId": "[]", "evseId": "5.0", "userId": 9, "lastUpdatedAt": "2024-03-01T00:00:00Z"},
    ])
    dims = spark.createDataFrame([(0, 1, 100), (5, 1, 500), (9, 1, 900)], EMPTY_IDS)
    chargers = spark.createDataFrame([(7, 1, 70)], EMPTY_IDS)
    out = {r["source_id"]: r for r in B.build_authorizations(raw, systems(spark), chargers, dims, dims).collect()}
    assert out[1]["charger_id"] is None and out[1]["socket_id"] == 500
    assert out[2]["charger_id"] is None and out[2]["socket_id"] == 500 and out[2]["user_id"] == 900


def test_resume_points_are_per_tenant(spark):
    sys_ = systems(spark, ("Alpha", "Beta", "Gamma"))
    stored = spark.createDataFrame(
        [(1, dt.datetime(2024, 3, 10)), (1, dt.datetime(2024, 3, 1)), (2, dt.datetime(2024, 1, 5))],
        "source_system_id long, start_date timestamp",
    )
    got = {r["source_system_id"]: r["resume_at"] for r in resume_points(stored, "start_date", sys_).collect()}
    assert got == {1: dt.datetime(2024, 3, 6), 2: dt.datetime(2024, 1, 1), 3: dt.datetime(2022, 1, 1)}
    assert {r["source_system_id"] for r in resume_points(None, "start_date", sys_).collect()} == {1, 2, 3}
    rows = feed(spark, "downtime_events", [
        {"id": 1, "lastUpdatedAt": "2024-03-07T00:00:00Z"},
        {"id": 2, "lastUpdatedAt": "2024-03-05T00:00:00Z"},
        {"id": 3, "lastUpdatedAt": None},
    ]).unionByName(feed(spark, "downtime_events", [{"id": 4, "lastUpdatedAt": "2024-03-05T00:00:00Z"}], tenant="Beta"))
    kept = records_after(rows, sys_, resume_points(stored, "start_date", sys_))
    assert sorted(r["id"] for r in kept.collect()) == [1, 4]
