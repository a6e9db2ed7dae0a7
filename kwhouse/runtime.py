"""Session helpers shared by jobs: the checkpoint folder and a default local session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

TIDY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder used for checkpoints and scratch tables.

    Taken from the SparkContext, else from ``spark.checkpoint.dir``; a job never invents a
    machine-local folder, so a session without either setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root, unique to this call."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def tidied(spark: SparkSession) -> Iterator[None]:
    """Inside, a query's shuffle files go as soon as its result is written.

    This holds for data frames made inside: Spark takes the setting when a frame is made, not when it runs.
    """
    before = spark.conf.get(TIDY, "false")
    spark.conf.set(TIDY, "true")
    try:
        yield
    finally:
        spark.conf.set(TIDY, before)


def materialized(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, so that later steps don't recompute it."""
    checkpoint_root(df.sparkSession)
    with tidied(df.sparkSession):
        return df.select("*").checkpoint()


def local_session(cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs assume (UTC clock, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("kwhouse")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
