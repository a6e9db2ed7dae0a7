"""Alarms for sessions that have gone quiet, raised while the session feed streams in.

Time is the landing time of the feed, so a replay raises the same alarms as the live stream did. Known of
each session are the newest version's time, whether it is open, and when an alarm is due. Sessions are dealt
into lots, each with one state and one call for all of its sessions, as a call takes far longer than a session.
For long histories choose RocksDB as the session's state store, which keeps states on disk.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kwhouse.functions import parse_instant
from kwhouse.operators.relational import tag_source_system
from kwhouse.runtime import scratch_path
from kwhouse.schemas import ARRIVAL, FEEDS
from kwhouse.sources.feeds import Feeds
from kwhouse.streaming.loads import FILES_PER_BATCH, landed_files

QUIET = dt.timedelta(hours=24)
NEVER = -(1 << 63)  # earlier than any instant; also the due time of a session that awaits no alarm
LOTS = 1024  # groups into which the sessions of a tenant are dealt; a started stream has to keep its number
CLOCK = "fetched_at timestamp"
ALARM = "id long, source_system string, stalled_us long, updated_us long"
SESSION = np.dtype([("id", "<i8"), ("updated", "<i8"), ("due", "<i8"), ("open", "?")])


def follow(sessions: np.ndarray, landed: pd.DataFrame, quiet_us: int, past_ms: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``sessions`` after their newly ``landed`` versions, and the states in which alarms became due.

    All that landed before ``past_ms`` has been seen.
    """
    landed = landed.sort_values(["at_us", "page_no", "page_pos"])
    at = np.concatenate([np.full(len(sessions), NEVER), landed["at_us"].to_numpy(np.int64)])
    rows = np.empty(len(at), SESSION)
    rows[: len(sessions)] = sessions
    fresh = rows[len(sessions) :]
    fresh["id"], fresh["updated"], fresh["open"] = landed["id"], landed["updated_us"], landed["open"]
    fresh["due"] = at[len(sessions) :] + quiet_us
    order = np.argsort(rows["id"], kind="stable")
    rows, at = rows[order], at[order]

    first = np.diff(rows["id"], prepend=rows["id"][:1] - 1) != 0  # what was known of a session, else its first version
    newest = pd.Series(rows["updated"]).groupby(np.cumsum(first)).cummax().to_numpy()
    before = np.roll(newest, 1)
    news = np.flatnonzero(first | (rows["updated"] > before))
    standing = first | (rows["updated"] >= before)

    ends = np.append(news[1:], len(rows))
    final = np.append(first[news[1:]], True)  # the last news of its session
    due = rows["due"][news]
    passed = at[np.where(final, ends - 1, ends)] > due  # a later row shows that the time is over
    passed |= final & (due // 1000 + 1 < past_ms)
    place = np.arange(len(rows))
    in_time = at <= np.repeat(due, ends - news)
    alarms = rows[news]
    alarms["open"] = rows["open"][np.maximum.reduceat(np.where(standing & in_time, place, news.repeat(ends - news)), news)]
    after = rows[news]
    after["open"] = rows["open"][np.maximum.reduceat(np.where(standing, place, 0), news)]
    after["due"][passed] = NEVER
    return after[final], alarms[passed & (due > NEVER) & alarms["open"]]


def watch(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState, quiet_us: int) -> Iterator[pd.DataFrame]:
    """Alarms of one lot of sessions from their newly landed versions, or from the time that has passed."""
    landed = [] if state.hasTimedOut else list(batches)
    if pd.isna(key[1]):  # a mark of the clock, which only moves the watermark
        return
    sessions = np.frombuffer(state.get[0], SESSION) if state.exists else np.empty(0, SESSION)
    versions = pd.concat(landed) if landed else pd.DataFrame(columns=["id", *ARRIVAL, "at_us", "updated_us", "open"])
    past = state.getCurrentWatermarkMs()
    sessions, alarms = follow(sessions, versions, quiet_us, past)
    state.update((sessions.tobytes(),))
    waiting = sessions["due"][sessions["due"] > NEVER]
    if len(waiting):  # once all that landed up to the next due time has been seen
        state.setTimeoutTimestamp(max(int(waiting.min()) // 1000 + 1, past + 1))
    if len(alarms):
        columns = {"id": alarms["id"], "source_system": key[0], "stalled_us": alarms["due"], "updated_us": alarms["updated"]}
        yield pd.DataFrame(columns)


def stream_stall_alarms(
    spark: SparkSession,
    source: str,
    folder: str,
    landed_until: dt.datetime | None = None,
    quiet: dt.timedelta = QUIET,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read what has newly landed in ``source`` and append the alarms that are due; returns all alarms so far.

    An alarm ``(id, source_system, stalled_us, updated_us)`` is due when an open session had no newer version
    for ``quiet``. Files have to arrive in the order of their ``fetched_at``. ``folder`` holds the alarms,
    the stream's checkpoint and its clock: call again with the same folder to go on. An alarm is raised once the feed has
    moved past its due time. In a quiet feed nothing moves, so pass ``landed_until`` to say that all
    rows up to then have landed: alarms due by then are raised too.
    """
    folder = folder.rstrip("/")
    clock, alarms = f"{folder}/clock", f"{folder}/alarms"
    quiet_us = quiet // dt.timedelta(microseconds=1)
    spark.createDataFrame([], CLOCK).write.mode("append").parquet(clock)

    def catch_up() -> None:
        feed = spark.readStream.schema(FEEDS["charging_sessions"]).option("maxFilesPerTrigger", max_files_per_trigger)
        marks = spark.readStream.schema(CLOCK).parquet(clock)
        rows = feed.parquet(source).unionByName(marks, allowMissingColumns=True).select(
            "id", "source_system", F.pmod(F.xxhash64("id"), F.when(F.col("id").isNotNull(), LOTS)).alias("lot"),
            *ARRIVAL, F.unix_micros("fetched_at").alias("at_us"),
            F.coalesce(F.unix_micros(parse_instant("lastUpdatedAt")), F.lit(NEVER)).alias("updated_us"),
            parse_instant("stoppedAt").isNull().alias("open"),
        )
        timed = rows.withWatermark("fetched_at", "1 millisecond")  # rows of the last moment may still come
        found = timed.groupBy("source_system", "lot").applyInPandasWithState(
            lambda key, batches, state: watch(key, batches, state, quiet_us),
            ALARM, "sessions binary", "append", GroupStateTimeout.EventTimeTimeout,
        )
        stream = found.writeStream.format("parquet").option("checkpointLocation", f"{folder}/checkpoint")
        stream.trigger(availableNow=True).start(alarms).awaitTermination()

    catch_up()
    if landed_until is not None:  # the clock moves only after all of the feed has been read
        past = landed_until + dt.timedelta(milliseconds=3)  # beyond the watermark's delay and its whole milliseconds
        spark.createDataFrame([(past,)], CLOCK).coalesce(1).write.mode("append").parquet(clock)
        catch_up()
    return spark.read.schema(ALARM).parquet(alarms)


def stalled_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Open sessions without news for 24 hours, as a stream over the whole session feed reports them."""
    f = Feeds(spark, base)
    until = f.read("charging_sessions").agg(F.max("fetched_at")).first()[0]
    alarms = stream_stall_alarms(spark, landed_files(base, "charging_sessions"), scratch_path(spark, "stalled"), until)
    updated = F.when(F.col("updated_us") > NEVER, F.timestamp_micros("updated_us"))
    return tag_source_system(alarms, f.read("source_systems")).select(
        F.col("id").alias("source_id"), "source_system_id",
        F.timestamp_micros("stalled_us").alias("stalled_at"), updated.alias("last_update_date"),
    ).where(F.col("stalled_at") <= F.lit(until))
