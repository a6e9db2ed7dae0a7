"""The daily split and energy allocation on the worked session cases."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kwhouse.plans import builders as B
from kwhouse.plans.keymaps import ranked
from tests.rows import feed, systems

Z = "+00:00"


def ts(day: int, hh: int, mm: int, ss: int = 0) -> str:
    return f"2024-03-{day:02d}T{hh:02d}:{mm:02d}:{ss:02d}{Z}"


SESSIONS = [
    (1, ts(1, 10, 0), ts(1, 11, 30), 12000.0),
    (2, ts(1, 22, 0), ts(3, 2, 0), 30000.0),
    (3, ts(1, 23, 0), ts(2, 1, 0), 8000.0),
    (4, ts(1, 9, 15), None, 500.0),
    (5, ts(1, 23, 0), ts(2, 0, 0), 7000.0),
    (6, ts(1, 22, 0), ts(3, 2, 0), 30000.0),
    (7, ts(2, 10, 0), ts(1, 10, 0), 1000.0),
    (8, ts(1, 10, 0), ts(1, 9, 30), 1000.0),
    (9, None, ts(1, 10, 0), 1000.0),
    (10, ts(1, 10, 0, 0), ts(1, 10, 0, 10), 0.0),
]
READINGS = [
    (2, ts(1, 23, 0), 2.0), (2, ts(1, 23, 55), 4.0), (2, ts(2, 23, 55), 26.0), (2, ts(3, 2, 0), 30.0),
    (6, ts(1, 23, 55), 4.0), (6, ts(3, 2, 0), 30.0),
]
EXPECTED = {
    "1_01": (90.0, 12.0), "2_01": (120.0, 4.0), "2_02": (1440.0, 22.0), "2_03": (120.0, 4.0),
    "3_01": (60.0, 8.0), "3_02": (60.0, 0.0), "4_01": (0.0, 0.5), "5_01": (60.0, 7.0), "5_02": (0.0, 0.0),
    "6_01": (120.0, 4.0), "6_02": (1440.0, 26.0), "6_03": (120.0, 0.0), "8_01": (-30.0, 1.0),
    "10_01": (0.17, 0.0),
}


@pytest.fixture(scope="module")
def inputs(spark):
    raw = feed(spark, "charging_sessions", [
        {"id": i, "startedAt": a, "stoppedAt": b, "energy": e, "lastUpdatedAt": "2024-03-05T00:00:00Z", "status": "finished"}
        for i, a, b, e in SESSIONS
    ])
    readings = feed(spark, "session_readings", [{"id": i, "timestamp": t, "energy": e} for i, t, e in READINGS])
    sys_ = systems(spark)
    versions = B.session_versions(raw, sys_)
    ids = ranked(versions.select(F.col("id").alias("source_id"), "source_system_id"))
    return versions, readings, ids


def test_worked_cases_by_ordinal(spark, inputs):
    versions, readings, ids = inputs
    days = B.build_session_days(versions, readings, ids).collect()
    got = {r["sub_session_id"]: (r["total_duration_min"], r["total_energy_kwh"]) for r in days}
    assert got == EXPECTED
    assert {r["session_days"] for r in days if r["session_id"] == 2} == {3}
    assert all(r["session_serial_id"] is not None for r in days)


def test_date_alignment(spark, inputs):
    versions, readings, ids = inputs
    days = B.build_session_days(versions, readings, ids, align="date").collect()
    got = {r["sub_session_id"]: r["total_energy_kwh"] for r in days if r["session_id"] == 6}
    assert got == {"6_01": 4.0, "6_02": 0.0, "6_03": 26.0}


def test_minutes_sum_to_wall_duration(spark, inputs):
    versions, _, _ = inputs
    days = B.session_day_rows(versions)
    per = days.groupBy("session_id").agg(
        F.sum(F.timestamp_diff("MICROSECOND", "day_segment_start", "day_segment_end")).alias("micros")
    )
    whole = versions.select(
        F.col("id").alias("session_id"),
        F.timestamp_diff("MICROSECOND", "start_wall", F.coalesce("stop_wall", "start_wall")).alias("span"),
    )
    rows = per.join(whole, "session_id").where(F.col("span") >= 0).collect()
    assert rows and all(r["micros"] == r["span"] for r in rows)


def test_multi_month_session_is_multi_day(spark):
    raw = feed(spark, "charging_sessions", [
        {"id": 1, "startedAt": "2024-01-15T10:00:00Z", "stoppedAt": "2024-02-15T09:00:00Z", "lastUpdatedAt": "2024-02-15T09:00:00Z"},
    ])
    versions = B.session_versions(raw, systems(spark))
    kept = versions.where((F.to_date("start_wall") != F.to_date("stop_wall"))).count()
    assert kept == 1
    assert B.session_day_rows(versions).count() == 32


def test_open_session_and_mixed_offsets(spark):
    raw = feed(spark, "charging_sessions", [
        {"id": 1, "startedAt": "2024-03-01T23:30:00-03:00", "stoppedAt": "2024-03-02T04:30:00+01:00",
         "lastUpdatedAt": "2024-03-02T04:30:00Z", "energy": 1000.0},
    ])
    sessions = B.build_sessions(B.session_versions(raw, systems(spark)), spark.createDataFrame([], "id long, dictionary string, source_status string, source_entity long"),
                                spark.createDataFrame([], "source_id long, source_system_id long, id long"),
                                spark.createDataFrame([], "source_id long, source_system_id long, id long")).first()
    # instants: 02:30Z to 03:30Z is one hour; wall clocks keep the written local times
    assert sessions["total_duration_min"] == 60.0
    assert sessions["start_date"] == dt.datetime(2024, 3, 1, 23, 30)
    assert sessions["end_date"] == dt.datetime(2024, 3, 2, 4, 30)
    assert sessions["start_hour"] == "23:00"
