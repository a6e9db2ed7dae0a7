"""Lookups, dedup, group counts and builders on small hand-built feeds with odd rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kwhouse.operators.relational import (
    apply_functions,
    dedupe_intervals,
    duplicate_rows,
    explode_links,
    group_size,
    latest_per_key,
    map_status,
    resolve_key,
    tag_source_system,
    union_batches,
)
from kwhouse.plans import builders as B
from kwhouse.sources.feeds import filter_by, select_table
from tests.rows import codes, feed, systems


def test_resolve_key_scoped_greatest_and_null_safe(spark):
    df = spark.createDataFrame([(7, 1), (7, 2), (None, 1), (8, 1)], "v long, source_system_id long")
    dim = spark.createDataFrame([(7, 1, 100), (7, 1, 101), (7, 2, 200), (None, 1, 999)], "source_id long, source_system_id long, id long")
    out = resolve_key(df, dim, {"v": "source_id", "source_system_id": "source_system_id"}, out="wid")
    assert out.count() == 4
    got = sorted((r["v"] or 0, r["source_system_id"], r["wid"]) for r in out.collect())
    assert got == [(0, 1, None), (7, 1, 101), (7, 2, 200), (8, 1, None)]


def test_map_status_ignores_case_not_blanks(spark):
    df = spark.createDataFrame([("ACTIVE", 1), (" active", 1), ("active", 2), (None, 1)], "s string, source_system_id long")
    dictionary = codes(spark, [(5, "user_status", "Active", 1), (6, "user_status", "ACTIVE", 1), (7, "other", "active", 2)])
    out = map_status(df, dictionary, "user_status", "s", out="status")
    assert sorted((r["s"] or "", r["status"] or 0) for r in out.collect()) == [("", 0), (" active", 0), ("ACTIVE", 6), ("active", 0)]


def test_tag_source_system_fails_on_unknown(spark):
    df = feed(spark, "locations", [{"id": 1}], tenant="Nobody")
    with pytest.raises(Exception, match="unknown source system"):
        tag_source_system(df, systems(spark)).collect()


def test_latest_per_key_nulls_last_ties_to_last_arrival(spark):
    t1 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    t2 = dt.datetime(2024, 1, 2, tzinfo=dt.timezone.utc)
    df = feed(spark, "authorizations", [
        {"id": 1, "lastUpdatedAt": "2024-01-01T10:00:00Z", "status": "a", "fetched_at": t1},
        {"id": 1, "lastUpdatedAt": "2024-01-01T11:00:00Z", "status": "b", "fetched_at": t1},
        {"id": 1, "lastUpdatedAt": None, "status": "c", "fetched_at": t2},
        {"id": 2, "lastUpdatedAt": "2024-01-01T10:00:00Z", "status": "x", "fetched_at": t1},
        {"id": 2, "lastUpdatedAt": "2024-01-01T10:00:00Z", "status": "y", "fetched_at": t2},
        {"id": 3, "lastUpdatedAt": None, "status": "p", "fetched_at": t1},
        {"id": 3, "lastUpdatedAt": "garbage", "status": "q", "fetched_at": t2},
    ])
    stamped = df.withColumn("u", F.col("lastUpdatedAt").try_cast("timestamp"))
    got = sorted((r["id"], r["status"]) for r in latest_per_key(stamped, ["id", "source_system"], "u").collect())
    assert got == [(1, "b"), (2, "y"), (3, "q")]


def test_dedupe_intervals_null_end_equal(spark):
    df = feed(spark, "downtime_events", [
        {"id": 1, "evseId": 5, "startedAt": "s", "endedAt": None, "page_pos": 3},
        {"id": 2, "evseId": 5, "startedAt": "s", "endedAt": None, "page_pos": 1},
        {"id": 3, "evseId": 5, "startedAt": "s", "endedAt": "e", "page_pos": 2},
    ])
    kept = dedupe_intervals(df, ["source_system", "evseId", "startedAt", "endedAt"])
    assert sorted(r["id"] for r in kept.collect()) == [2, 3]


def test_group_size_and_duplicates(spark):
    df = spark.createDataFrame([(1, 10), (2, 10), (3, None), (4, 11)], "id long, g long")
    sized = {r["id"]: r["n"] for r in group_size(df, ["g"], "n").collect()}
    assert sized == {1: 2, 2: 2, 3: None, 4: 1}
    keys = spark.createDataFrame([(1, "a"), (2, "a"), (3, None), (4, None), (5, "b")], "id long, k string")
    dups = sorted((r["id"], r["copies"]) for r in duplicate_rows(keys, ["k"]).collect())
    assert dups == [(1, 2), (2, 2), (3, 2), (4, 2)]


def test_filter_select_and_apply_functions(spark):
    df = spark.createDataFrame([(1, "active", None), (2, "Active", "x"), (3, " active", None), (4, None, None)], "id long, status string, stop string")
    assert sorted(r["id"] for r in filter_by(df, {"status": ("active", "Active"), "stop": None}).collect()) == [1]
    assert filter_by(df, {"status": ()}).count() == 0
    with pytest.raises(ValueError):
        select_table(df, [])
    with pytest.raises(ValueError):
        select_table(df, ["nope"])
    assert select_table(df.union(df), ["status"], distinct=True).count() == 4
    nums = spark.createDataFrame([(1.0, 1), (float("nan"), None), (None, 3)], "a double, b long")
    row = apply_functions(nums, {"a": "max", "b": "count"}).first()
    assert row["count_b"] == 2 and row["max_a"] != row["max_a"]
    with pytest.raises(Exception):
        apply_functions(nums, {"a": "no_such_function"}).collect()


def test_union_and_explode(spark):
    a = spark.createDataFrame([(1, "x")], "id long, t string")
    b = spark.createDataFrame([("y", 2, 0.5)], "t string, id long, p double")
    u = union_batches([a, b])
    assert sorted((r["id"], r["p"]) for r in u.collect()) == [(1, None), (2, 0.5)]
    users = spark.createDataFrame([(1, [10, 11, 10]), (2, []), (3, None)], "id long, g array<long>")
    links = sorted((r["id"], r["pos"], r["gid"]) for r in explode_links(users, "g", "gid").collect())
    assert links == [(1, 0, 10), (1, 1, 11), (1, 2, 10), (2, None, None), (3, None, None)]


def test_socket_summary_and_chargers_without_sockets(spark):
    sockets = feed(spark, "evses", [
        {"id": 3, "charge_point_id": 1, "currentType": "ac", "powerOptions": (22000.0, 3)},
        {"id": 2, "charge_point_id": 1, "currentType": "dc", "powerOptions": (50000.0, 3)},
        {"id": 1, "charge_point_id": 1, "currentType": "ac", "powerOptions": None},
        {"id": 4, "charge_point_id": 2, "currentType": "ac", "powerOptions": (float("nan"), 1)},
        {"id": 5, "charge_point_id": 2, "currentType": "dc", "powerOptions": (None, 1)},
        {"id": 6, "charge_point_id": 3, "currentType": "ac", "powerOptions": (7000.0, 1)},
        {"id": 7, "charge_point_id": 3, "currentType": "dc", "powerOptions": (7000.0, 1)},
    ])
    summary = {r["charge_point_id"]: (r["no_socket"], r["type"], r["max_power"]) for r in B.socket_summary(sockets).collect()}
    assert summary == {1: (3, "DC", 50.0), 2: (2, "AC", None), 3: (2, "AC", 7.0)}
    cps = feed(spark, "charge_points", [{"id": 1, "name": "A"}, {"id": 9, "name": "no sockets"}])
    joined = B.attach_socket_summary(cps, B.socket_summary(sockets))
    assert [r["id"] for r in joined.collect()] == [1]


def test_memberships_join_each_user_by_its_own_id(spark):
    users = feed(spark, "user_accounts", [
        {"id": 1, "userGroupIds": [10, 11]}, {"id": 2, "userGroupIds": []}, {"id": 3, "userGroupIds": [99]},
    ])
    user_ids = spark.createDataFrame([(3, 1, 300), (1, 1, 100), (2, 1, 200)], "source_id long, source_system_id long, id long")
    group_ids = spark.createDataFrame([(10, 1, 1000), (11, 1, 1100), (10, 2, 9999)], "source_id long, source_system_id long, id long")
    out = B.build_memberships(users, systems(spark), user_ids, group_ids)
    assert sorted((r["user_id"], r["user_group_id"]) for r in out.collect()) == [(100, 1000), (100, 1100)]


def test_downtime_worked_case(spark):
    events = feed(spark, "downtime_events", [
        {"id": 1, "evseId": 5, "type": "downtime", "startedAt": "2024-03-01T10:00:00Z", "endedAt": "2024-03-01T10:01:30Z"},
        {"id": 2, "evseId": 5, "type": "downtime", "startedAt": "2024-03-01T10:00:00Z", "endedAt": "2024-03-01T10:01:30Z"},
        {"id": 3, "evseId": 5, "type": "maintenance", "startedAt": "2024-03-01T12:00:00Z", "endedAt": "2024-03-01T12:01:30Z"},
        {"id": 4, "evseId": 6, "type": "downtime", "startedAt": "2024-03-01T10:00:00Z", "endedAt": "2024-03-01T10:01:30Z"},
    ])
    socket_ids = spark.createDataFrame([(5, 1, 50)], "source_id long, source_system_id long, id long")
    out = B.build_downtime(events, systems(spark), socket_ids).collect()
    assert [(r["source_id"], r["socket_id"], r["total_downtime_minutes"], r["total_downtime_seconds"]) for r in out] == [(1, 50, 1.5, 90.0)]
