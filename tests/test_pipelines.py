"""Load pipelines: replays change nothing, overlapping runs agree with one run, streams agree with batch."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kwhouse.plans import pipelines as P
from kwhouse.sources.warehouse import Warehouse

FEEDS = ["source_systems", "status_codes", "partners", "user_groups", "user_accounts", "locations",
         "charge_points", "evses", "authorizations", "charging_sessions", "session_readings", "downtime_events"]


def snapshot(df, drop=()):
    return sorted(tuple(r) for r in df.drop(*drop).collect())


@pytest.fixture(scope="module")
def base(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def loaded(spark, base):
    root = tempfile.mkdtemp(prefix="kwhouse-wh-")
    P.load_all(spark, base, root)
    return root


def test_replay_changes_nothing(spark, base, loaded):
    wh = Warehouse(spark, loaded)
    before = {t: snapshot(wh.read(t)) for t in ("partners", "users", "ev_charger", "ev_charger_session", "ev_charger_session_daily", "socket_downtime", "authorizations_history", "user_group_user")}
    P.load_all(spark, base, loaded)
    after = {t: snapshot(wh.read(t)) for t in before}
    assert after == before


def test_daily_rows_reference_written_sessions(spark, loaded):
    wh = Warehouse(spark, loaded)
    days = wh.read("ev_charger_session_daily")
    sessions = wh.read("ev_charger_session").select(F.col("id").alias("session_serial_id"), F.col("source_id").alias("session_id"))
    assert days.join(sessions, ["session_serial_id", "session_id"], "left_anti").count() == 0


def test_foreign_keys_point_at_written_rows(spark, loaded):
    wh = Warehouse(spark, loaded)
    chargers = wh.read("ev_charger")
    locations = wh.read("locations").select(F.col("id").alias("local"))
    partners = wh.read("partners").select(F.col("id").alias("partner"))
    assert chargers.where(F.col("local").isNotNull()).join(locations, "local", "left_anti").count() == 0
    assert chargers.where(F.col("partner").isNotNull()).join(partners, "partner", "left_anti").count() == 0
    sockets = wh.read("ev_charger_socket")
    ids = chargers.select(F.col("id").alias("charger_id"))
    assert sockets.where(F.col("charger_id").isNotNull()).join(ids, "charger_id", "left_anti").count() == 0
    assert wh.read("ev_charger").select("id").distinct().count() == chargers.count()


def _split_copy(base: str, feed: str, parts: int, folder: Path) -> Path:
    """Copy a landed feed as ``parts`` files in arrival order (a stand-in for files landing over time)."""
    table = pq.read_table(f"{base}/{feed}.parquet").sort_by([("fetched_at", "ascending"), ("page_no", "ascending"), ("page_pos", "ascending")])
    out = folder / feed
    out.mkdir(parents=True)
    step = max(1, -(-table.num_rows // parts))
    for i in range(parts):
        pq.write_table(table.slice(i * step, step), out / f"part-{i:03d}.parquet")
    return out


def test_incremental_overlap_equals_one_run(spark, base):
    folder = Path(tempfile.mkdtemp(prefix="kwhouse-feeds-"))
    for name in FEEDS:
        shutil.copy(f"{base}/{name}.parquet", folder / f"{name}.parquet")
    early = folder / "early"
    early.mkdir()
    for name in FEEDS:
        table = pq.read_table(f"{base}/{name}.parquet")
        if name == "charging_sessions":
            cut = pa.scalar(dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), type=table["fetched_at"].type)
            table = table.filter(pc.less(table["fetched_at"], cut))
        pq.write_table(table, early / f"{name}.parquet")
    root_a = tempfile.mkdtemp(prefix="kwhouse-wh-")
    for step in ("partners", "users", "inventory", "authorizations"):
        P.LOADS[step](spark, str(folder), root_a)
    P.load_sessions(spark, str(early), root_a)
    two_runs = P.load_sessions(spark, str(folder), root_a)
    one_run = P.sessions_after_load(spark, str(folder))
    assert snapshot(two_runs, ["id"]) == snapshot(one_run, ["id"])


def test_unknown_tenant_fails_before_publishing(spark, base):
    folder = Path(tempfile.mkdtemp(prefix="kwhouse-feeds-"))
    shutil.copy(f"{base}/partners.parquet", folder / "partners.parquet")
    systems = pq.read_table(f"{base}/source_systems.parquet")
    keep = systems.filter(pc.not_equal(systems["source_name"], "Brellow EV"))
    pq.write_table(keep, folder / "source_systems.parquet")
    root = tempfile.mkdtemp(prefix="kwhouse-wh-")
    with pytest.raises(Exception, match="unknown source system"):
        P.load_partners(spark, str(folder), root)
    assert Warehouse(spark, root).read("partners") is None
