"""Helpers that build small feed frames from dicts, filling absent fields with null."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from kwhouse.schemas import FEEDS, LOOKUPS

T0 = dt.datetime(2024, 9, 1, tzinfo=dt.timezone.utc)


def feed(spark: SparkSession, name: str, rows: list[dict], tenant: str = "Alpha") -> DataFrame:
    schema = FEEDS[name]
    out = []
    for i, r in enumerate(rows):
        base = {"source_system": tenant, "fetched_at": T0, "page_no": 1, "page_pos": i}
        base.update(r)
        out.append(tuple(base.get(f.name) for f in schema.fields))
    return spark.createDataFrame(out, schema)


def systems(spark: SparkSession, names=("Alpha", "Beta")) -> DataFrame:
    rows = [(i + 1, n, "UTC", T0) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, LOOKUPS["source_systems"])


def codes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, LOOKUPS["status_codes"])
