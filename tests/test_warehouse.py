"""The warehouse store: band-local rewrites, progress that is noted last, and nothing left behind."""

from __future__ import annotations

import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from kwhouse.plans.pipelines import newly_reported, records_after, resume_points, upsert_bands
from kwhouse.sources.warehouse import Warehouse, write_table

SCHEMA = "source_id long, source_system_id long, start_date timestamp, note string"
FAR = (1 << 20) * 5


def data_files(folder: Path) -> set[Path]:
    return {p for p in folder.rglob("*.parquet") if p.is_file()}


def test_upsert_rewrites_only_the_bands_it_touches(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.read("socket_downtime") is None
    first = spark.createDataFrame([(1, 1, None, "a"), (FAR, 1, None, "b"), (FAR + 1, 1, None, "c")], SCHEMA)
    upsert_bands(wh, "socket_downtime", first)
    table = tmp_path / "socket_downtime"
    far = data_files(table / "band=1-5")
    near = data_files(table / "band=1-0")
    upsert_bands(wh, "socket_downtime", spark.createDataFrame([(1, 1, None, "a2"), (2, 1, None, "d")], SCHEMA))
    assert data_files(table / "band=1-5") == far
    assert not data_files(table / "band=1-0") & near  # the replaced files are gone
    rows = sorted((r["source_id"], r["id"], r["note"]) for r in wh.read("socket_downtime").collect())
    assert rows == [(1, 1, "a2"), (2, 4, "d"), (FAR, 2, "b"), (FAR + 1, 3, "c")]


def test_runs_without_rows_change_nothing(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    none = spark.createDataFrame([], SCHEMA)
    upsert_bands(wh, "socket_downtime", none)
    assert wh.read("socket_downtime").count() == 0 and "id" in wh.read("socket_downtime").columns
    upsert_bands(wh, "socket_downtime", spark.createDataFrame([(1, 1, None, "a")], SCHEMA))
    files = data_files(tmp_path)
    upsert_bands(wh, "socket_downtime", none)
    assert data_files(tmp_path) == files
    assert [(r["id"], r["note"]) for r in wh.read("socket_downtime").collect()] == [(1, "a")]


def test_a_repeated_run_completes_one_that_failed(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    batch = spark.createDataFrame([(1, 1, None, "a"), (2, 1, None, "b")], SCHEMA)
    upsert_bands(wh, "socket_downtime", batch.where("source_id = 2"))
    wh.reserve_ids("socket_downtime", 7)  # a run that stopped after it had reserved ids
    upsert_bands(wh, "socket_downtime", batch)
    upsert_bands(wh, "socket_downtime", batch)
    rows = sorted((r["source_id"], r["id"]) for r in wh.read("socket_downtime").collect())
    assert rows == [(1, 8), (2, 1)]


def test_progress_keeps_the_latest_time_of_each_tenant(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    assert wh.progress("partners") is None and wh.last_id("partners") == 0
    stamp = F.col("day").cast("timestamp")

    def loaded(*rows):
        return spark.createDataFrame(list(rows), "source_system_id long, day string").withColumn("at", stamp)

    wh.advance("partners", loaded((1, "2024-01-05"), (2, None)), "at")
    wh.advance("partners", loaded((1, "2024-01-03"), (2, "2024-02-01")), "at")
    wh.advance("users", loaded((1, "2025-01-01")), "at")
    assert {r[0]: str(r[1])[:10] for r in wh.progress("partners").collect()} == {1: "2024-01-05", 2: "2024-02-01"}


def test_write_table_parquet_and_catalog(spark, tmp_path):
    df = spark.createDataFrame([(2, 11, "b"), (1, 11, "a"), (1, 12, "c")], "source_id long, source_system_id long, name string")
    out = str(tmp_path / "partners")
    write_table(df, "partners", out, mode="parquet")
    assert sorted(tuple(r) for r in spark.read.parquet(out).collect()) == sorted(tuple(r) for r in df.collect())
    name = f"partners_{uuid.uuid4().hex[:8]}"
    write_table(df, "partners", name, mode="catalog")
    table = spark.table(name)
    assert table.count() == 3
    detail = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    assert any("Bucket Columns" in r[0] and "source_id" in r[1] for r in detail)
    spark.sql(f"DROP TABLE {name}")


def test_records_of_an_unknown_tenant_fail_the_run(spark):
    systems = spark.createDataFrame([(1, "A")], "id long, source_name string")
    feed = spark.createDataFrame([(1, "A", "2024-05-01T00:00:00Z"), (2, "B", None)], "id long, source_system string, lastUpdatedAt string")
    resume = resume_points(None, "last_update_date", systems)
    assert records_after(feed.where("id = 1"), systems, resume).count() == 1
    with pytest.raises(Exception, match="unknown source system: B"):
        records_after(feed, systems, resume).collect()


def test_outages_reported_again_are_not_stored_twice(spark):
    schema = "source_id long, source_system_id long, socket_id long, start_date string, end_date string"
    stored = spark.createDataFrame([(1, 1, 7, "a", None), (2, 1, 7, "a", "b")], schema)
    batch = [(1, 1, 7, "a", None), (5, 1, 7, "a", None), (6, 1, 7, "a", "b"), (7, 1, 7, "a", "c"), (8, 2, 7, "a", "b")]
    kept = newly_reported(spark.createDataFrame(batch, schema), stored).collect()
    assert sorted(r["source_id"] for r in kept) == [1, 7, 8]
