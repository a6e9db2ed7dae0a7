"""Structured Streaming loads of the session and authorization feeds.

The landed feed is read as a file stream with its declared schema. Each micro-batch is
upserted exactly as an incremental batch run would be (latest version per key within the
batch, never replacing a stored version with an older one). A replayed micro-batch after a restart
re-applies the same upsert, which changes nothing, so the checkpoint gives effectively-once results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kwhouse.plans.pipelines import stored_sessions, upsert_authorizations, upsert_sessions
from kwhouse.schemas import FEEDS
from kwhouse.sources.feeds import Feeds
from kwhouse.sources.warehouse import Warehouse


FILES_PER_BATCH = 1000  # bounds a micro-batch when a stream starts on a long history


def _run(
    spark: SparkSession,
    feed: str,
    source: str,
    checkpoint: str,
    handle,
    max_files_per_trigger: int | None,
) -> None:
    reader = spark.readStream.schema(FEEDS[feed])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(source)
    query = (
        stream.writeStream.foreachBatch(lambda df, _epoch: handle(df))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_session_loads(
    spark: SparkSession,
    source: str,
    feeds_base: str,
    warehouse_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landed session files from ``source`` into ``ev_charger_session`` and its daily split.

    Readings and dictionaries are static tables from ``feeds_base``. Returns the sessions whose newest
    version has a usable start, however the feed was cut into batches.
    """
    f = Feeds(spark, feeds_base)

    def handle(batch: DataFrame) -> None:
        upsert_sessions(spark, batch, f, Warehouse(spark, warehouse_root), started_only=False)

    _run(spark, "charging_sessions", source, checkpoint, handle, max_files_per_trigger)
    return stored_sessions(Warehouse(spark, warehouse_root))


def stream_authorization_loads(
    spark: SparkSession,
    source: str,
    feeds_base: str,
    warehouse_root: str,
    checkpoint: str,
    max_files_per_trigger: int | None = FILES_PER_BATCH,
) -> DataFrame:
    """Stream landed authorization files from ``source`` into ``authorizations_history``."""
    f = Feeds(spark, feeds_base)

    def handle(batch: DataFrame) -> None:
        upsert_authorizations(spark, batch, f, Warehouse(spark, warehouse_root))

    _run(spark, "authorizations", source, checkpoint, handle, max_files_per_trigger)
    return Warehouse(spark, warehouse_root).read("authorizations_history")


def landed_files(base: str, feed: str) -> str:
    """Stream source for a landed feed: the file itself, written as an exact glob."""
    return f"{base.rstrip('/')}/{feed}[.]parquet"


def sessions_after_stream(spark: SparkSession, base: str) -> DataFrame:
    """``ev_charger_session`` after streaming the whole landed session feed into a warehouse
    that already holds the inventory and authorizations."""
    from kwhouse.plans.pipelines import LOADS, fresh_warehouse
    from kwhouse.runtime import scratch_path

    root = fresh_warehouse(spark)
    for name in ("partners", "users", "inventory", "authorizations"):
        LOADS[name](spark, base, root)
    table = stream_session_loads(
        spark, landed_files(base, "charging_sessions"), base, root, scratch_path(spark, "stream-sessions")
    )
    return table.drop("id")


def authorizations_after_stream(spark: SparkSession, base: str) -> DataFrame:
    """``authorizations_history`` after streaming the whole landed authorization feed."""
    from kwhouse.plans.pipelines import LOADS, fresh_warehouse
    from kwhouse.runtime import scratch_path

    root = fresh_warehouse(spark)
    for name in ("partners", "users", "inventory"):
        LOADS[name](spark, base, root)
    table = stream_authorization_loads(
        spark, landed_files(base, "authorizations"), base, root, scratch_path(spark, "stream-authorizations")
    )
    return table.drop("id")
