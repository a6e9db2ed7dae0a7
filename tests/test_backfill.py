"""The set-based backfill equals a literal replay: one upsert per daily cutoff, in order."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from kwhouse.plans.backfill import replay_daily_runs, stored_and_newest
from kwhouse.sources.feeds import Feeds

LOOKBACK = pd.Timedelta(days=4)
INITIAL = pd.Timestamp("2022-01-01", tz="UTC")


def literal_replay(raw: pd.DataFrame) -> dict:
    """Run k at each midnight: resume point from the stored rows, read, take latest, upsert."""
    df = raw.copy()
    df["u"] = pd.to_datetime(df["lastUpdatedAt"], utc=True, errors="coerce", format="ISO8601")
    df["f"] = pd.to_datetime(df["fetched_at"], utc=True)
    first = df["f"].min().normalize()
    last = df["f"].max().normalize()
    stored: dict[tuple, tuple] = {}
    cutoff = first + pd.Timedelta(days=1)
    while cutoff <= last + pd.Timedelta(days=1):
        resume = {}
        for (sid, tenant), (_, u, _arr) in stored.items():
            resume[tenant] = max(resume.get(tenant, u), u)
        seen = df[df["f"] < cutoff]
        bound = seen["source_system"].map(lambda t: resume[t] - LOOKBACK if t in resume else INITIAL)
        batch = seen[seen["u"].notna() & (seen["u"] > bound)]
        batch = batch.sort_values(["u", "f", "page_no", "page_pos"])
        for rec in batch.groupby(["id", "source_system"]).tail(1).itertuples():
            stored[(rec.id, rec.source_system)] = (rec.status, rec.u, (rec.f, rec.page_no, rec.page_pos))
        cutoff += pd.Timedelta(days=1)
    return {k: (v[0], v[1].tz_convert(None).to_pydatetime()) for k, v in stored.items()}


def test_backfill_equals_literal_replay(spark, data_root):
    base = str(data_root / "sf0.001")
    f = Feeds(spark, base)
    raw = f.read("charging_sessions")
    names = {r["id"]: r["source_name"] for r in f.read("source_systems").collect()}
    got = {
        (r["source_id"], names[r["source_system_id"]]): (r["status"], r["last_update_date"])
        for r in replay_daily_runs(raw, f.read("source_systems")).collect()
    }
    want = literal_replay(raw.select("id", "source_system", "status", "lastUpdatedAt", "fetched_at", "page_no", "page_pos").toPandas())
    assert got == want


def test_late_version_beyond_lookback_is_missed(spark):
    from tests.rows import feed, systems

    def day(d):
        return dt.datetime(2024, 3, d, 12, tzinfo=dt.timezone.utc)

    raw = feed(spark, "charging_sessions", [
        {"id": 1, "status": "v1", "lastUpdatedAt": "2024-03-01T10:00:00Z", "fetched_at": day(1)},
        {"id": 2, "status": "w1", "lastUpdatedAt": "2024-03-10T10:00:00Z", "fetched_at": day(10)},
        # landed weeks late with an old stamp: behind the resume point by then
        {"id": 1, "status": "v2", "lastUpdatedAt": "2024-03-02T10:00:00Z", "fetched_at": day(20)},
        # landed late but inside the lookback
        {"id": 2, "status": "w2", "lastUpdatedAt": "2024-03-08T10:00:00Z", "fetched_at": day(11)},
    ])
    out = {r["source_id"]: r["status"] for r in replay_daily_runs(raw, systems(spark)).collect()}
    assert out == {1: "v1", 2: "w1"}
    both = {r["source_id"]: r for r in stored_and_newest(raw, systems(spark)).collect()}
    assert [(r["stored_status"], r["newest_status"], r["missed"]) for r in (both[1], both[2])] == [
        ("v1", "v2", True), ("w1", "w1", False),
    ]


def test_backfill_ignores_session_time_zone(spark, data_root):
    base = str(data_root / "sf0.001")
    f = Feeds(spark, base)

    def stored():
        rows = replay_daily_runs(f.read("charging_sessions"), f.read("source_systems")).select(
            "source_id", "source_system_id", "status", F.unix_micros("last_update_date").alias("u")
        )
        return sorted(tuple(r) for r in rows.collect())

    utc = stored()
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        assert stored() == utc
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
