"""Upsert, surrogate ids, conformance and key validation."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from kwhouse.operators.merge import assign_ids, conform, key_violations, rank_keys, split_loadable, upsert

KEYS = ["k"]


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_upsert_worked_case(spark):
    target = spark.createDataFrame([(1, "a", 1, 9)], "id long, k string, x long, y long")
    batch = spark.createDataFrame([("a", 2), ("b", 3)], "k string, x long")
    out = upsert(target, batch, KEYS)
    assert rows(out, "id", "k", "x", "y") == [(1, "a", 2, 9), (2, "b", 3, None)]
    full = spark.createDataFrame([("a", 2, None), ("b", 3, None)], "k string, x long, y long")
    assert rows(upsert(target, full, KEYS), "id", "k", "x", "y") == [(1, "a", 2, None), (2, "b", 3, None)]
    assert rows(upsert(target, full, KEYS, exclude_update=["y"]), "id", "k", "x", "y") == [(1, "a", 2, 9), (2, "b", 3, None)]


def test_upsert_is_idempotent_and_keeps_ids(spark):
    target = spark.createDataFrame([(5, "a", 1), (9, "c", 1)], "id long, k string, x long")
    batch = spark.createDataFrame([("a", 2), ("b", 3), ("d", 4)], "k string, x long")
    once = upsert(target, batch, KEYS)
    once_rows = rows(once, "id", "k", "x")
    twice = upsert(spark.createDataFrame(once.collect(), once.schema), batch, KEYS)
    assert rows(twice, "id", "k", "x") == once_rows
    assert once_rows == [(5, "a", 2), (9, "c", 1), (10, "b", 3), (11, "d", 4)]


def test_upsert_rejects_bad_batches_and_ignores_empty(spark):
    target = spark.createDataFrame([(1, "a", 1)], "id long, k string, x long")
    with pytest.raises(ValueError):
        upsert(target, spark.createDataFrame([("b", 1), ("b", 2)], "k string, x long"), KEYS)
    with pytest.raises(ValueError):
        upsert(target, spark.createDataFrame([(None, 1)], "k string, x long"), KEYS)
    empty = spark.createDataFrame([], "k string, x long")
    assert rows(upsert(target, empty, KEYS), "id", "k", "x") == [(1, "a", 1)]


def test_upsert_guard_keeps_newer_version(spark):
    target = spark.createDataFrame([(1, "a", 5, "new")], "id long, k string, v long, s string")
    batch = spark.createDataFrame([("a", 3, "old"), ("b", None, "x")], "k string, v long, s string")
    out = upsert(target, batch, KEYS, guard="v")
    assert rows(out, "id", "k", "v", "s") == [(1, "a", 5, "new"), (2, "b", None, "x")]


def test_rank_keys_is_dense_ordered_and_partition_independent(spark):
    data = [(t, i) for t in (2, 1) for i in range(50, 0, -1)]
    df = spark.createDataFrame(data, "t long, i long")
    for parts in (1, 3, 7):
        ids = rank_keys(df.repartition(parts), ["t", "i"])
        got = sorted((r["t"], r["i"], r["id"]) for r in ids.collect())
        assert [g[2] for g in got] == list(range(1, 101))


def test_assign_ids_existing_keep_theirs(spark):
    existing = spark.createDataFrame([("a", 10), ("c", 30)], "k string, id long")
    batch = spark.createDataFrame([("c",), ("b",), ("a",), ("d",), ("b",)], "k string")
    got = rows(assign_ids(batch, ["k"], existing), "k", "id")
    assert got == [("a", 10), ("b", 31), ("c", 30), ("d", 32)]
    again = rows(assign_ids(batch, ["k"], spark.createDataFrame(got, "k string, id long")), "k", "id")
    assert again == got


def test_conform(spark):
    df = spark.createDataFrame([(1, "2", float("nan"), "z")], "a long, b string, c double, extra string")
    target = T.StructType([T.StructField("c", T.DoubleType()), T.StructField("b", T.LongType()), T.StructField("q", T.StringType())])
    out = conform(df, target)
    assert out.columns == ["c", "b"] and out.first()["b"] == 2 and out.first()["c"] is None
    with pytest.raises(ValueError):
        conform(df, T.StructType([T.StructField("nope", T.LongType())]))


def test_key_violations_and_split(spark):
    df = spark.createDataFrame(
        [(1, "x", 11), (2, "x", 11), (3, None, 11), (4, None, 11), (5, "y", 11), (6, "x", 12)],
        "source_id long, charger_id string, source_system_id long",
    )
    bad = key_violations(df, ["charger_id", "source_system_id"], ["source_system_id"])
    got = sorted((r["source_id"], r["problem"], r["copies"]) for r in bad.collect())
    assert got == [(1, "repeated key", 2), (2, "repeated key", 2), (3, "null key", 2), (4, "null key", 2)]
    good, _ = split_loadable(df, ["charger_id", "source_system_id"], ["source_system_id"])
    assert sorted(r["source_id"] for r in good.collect()) == [5, 6]
