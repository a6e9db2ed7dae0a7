"""Replay of a landed feed as daily incremental runs with the four-day lookback.

Run ``k`` happens at midnight UTC ``c_k`` (the first one the day after the first landing).
It sees records landed before ``c_k`` whose update instant is later than its tenant's resume
point ``R_k`` (stored maximum less the lookback, else the first-load date), takes the latest
version per key and upserts it. A version that lands after the lookback has passed it is
never loaded: that is what the replay shows.

The runs are evaluated as one distributed plan instead of one job per day:

* the stored maximum after run ``k`` is the greatest stamp (after the first-load date) of
  any record landed before ``c_k``: the newest such record always passes its own run's
  bound, and every loaded record is older. So ``R_k`` per tenant is a running maximum over
  the per-day maxima, a table of one row per tenant and day of the replay;
* a record is loaded in the first run after it lands, exactly when its stamp is later than
  that run's ``R_k``, and never later (``R_k`` only grows);
* each run's upsert keeps, per key, the newer of the stored and the new version (ties go to
  the later arrival), so the sequence of upserts folds into the latest loaded version.

The per-day table is bounded by tenants times the days in the replay, not by the data, so
it is broadcast to the record scan; the records themselves shuffle once, by key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhouse.functions import parse_instant
from kwhouse.operators.relational import latest_per_key, tag_source_system
from kwhouse.plans.pipelines import INITIAL_LOAD, LOOKBACK_DAYS
from kwhouse.sources.feeds import Feeds


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts)) / F.lit(86400)).cast("int"))


def first_landing_day(feed: DataFrame):
    """UTC date of the first landing (one scalar)."""
    return feed.agg(F.min(utc_day("fetched_at"))).first()[0]


def with_runs(feed: DataFrame, first_day=None) -> DataFrame:
    """Adds ``run``: the first daily run after each record landed (1 = the day after the first landing).

    Days are UTC dates of ``fetched_at``; ``first_day`` defaults to the feed's first landing day.
    """
    first_day = first_day if first_day is not None else first_landing_day(feed)
    if first_day is None:
        return feed.withColumn("run", F.lit(None).cast("bigint"))
    return feed.withColumn(
        "run", (F.date_diff(utc_day("fetched_at"), F.lit(first_day)) + 1).cast("bigint")
    )


def run_resume_points(
    feed: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    initial: str = INITIAL_LOAD,
    first_day=None,
) -> DataFrame:
    """Per tenant and daily run: ``run`` (from 1) and the resume point ``resume_at`` of that run.

    ``feed`` needs ``source_system``, ``fetched_at`` and the parsed stamp ``_stamp``. Only
    runs that receive new records are listed; other runs load nothing.
    """
    first = F.lit(initial).cast("timestamp")
    per_day = (
        with_runs(feed, first_day)
        .groupBy("source_system", "run")
        .agg(F.max(F.when(F.col("_stamp") > first, F.col("_stamp"))).alias("_day_max"))
    )
    before = Window.partitionBy("source_system").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    stored_max = F.max("_day_max").over(before)
    back = stored_max - F.make_dt_interval(F.lit(lookback_days))
    return per_day.select("source_system", "run", F.coalesce(back, first).alias("resume_at"))


def with_outcome(
    feed: DataFrame, stamp: str = "lastUpdatedAt", lookback_days: int = LOOKBACK_DAYS, initial: str = INITIAL_LOAD
) -> DataFrame:
    """Records with a readable ``stamp`` (as ``_stamp``), and whether the daily runs load them (``_loaded``)."""
    stamped = feed.withColumn("_stamp", parse_instant(stamp))
    first_day = first_landing_day(stamped)
    runs = run_resume_points(stamped, lookback_days, initial, first_day)
    seen = with_runs(stamped, first_day).join(F.broadcast(runs), ["source_system", "run"], "inner")
    return seen.where(F.col("_stamp").isNotNull()).withColumn("_loaded", F.col("_stamp") > F.col("resume_at"))


def replay_daily_runs(
    feed: DataFrame,
    systems: DataFrame,
    stamp: str = "lastUpdatedAt",
    lookback_days: int = LOOKBACK_DAYS,
    initial: str = INITIAL_LOAD,
) -> DataFrame:
    """The stored rows after replaying ``feed`` as daily incremental runs (see module doc).

    Returns ``source_id``, ``source_system_id``, ``status`` and ``last_update_date``.
    """
    loaded = with_outcome(feed, stamp, lookback_days, initial).where("_loaded")
    stored = latest_per_key(loaded, ("id", "source_system"), "_stamp")
    return tag_source_system(stored, systems).select(
        F.col("id").alias("source_id"), "source_system_id", "status", F.col("_stamp").alias("last_update_date")
    )


def stored_and_newest(feed: DataFrame, systems: DataFrame) -> DataFrame:
    """Each record's newest version beside the one that daily runs have stored in the end.

    ``missed`` says that the newest version was never loaded; a record of which no version was loaded has
    null in the ``stored_*`` columns.
    """
    newest = tag_source_system(latest_per_key(with_outcome(feed), ("id", "source_system"), "_stamp"), systems)
    newest = newest.select(
        F.col("id").alias("source_id"), "source_system_id", F.col("status").alias("newest_status"),
        F.col("_stamp").alias("newest_update_date"), (~F.col("_loaded")).alias("missed"),
    )
    stored = replay_daily_runs(feed, systems).select(
        F.col("source_id").alias("_id"), F.col("source_system_id").alias("_tenant"),
        F.col("status").alias("stored_status"), F.col("last_update_date").alias("stored_update_date"),
    )
    same = F.col("source_id").eqNullSafe(F.col("_id")) & (F.col("source_system_id") == F.col("_tenant"))
    return newest.join(stored, same, "left").drop("_id", "_tenant")


def daily_load_replay(spark: SparkSession, base: str) -> DataFrame:
    """What daily session loads would have stored by now, and which newest versions came too late for them."""
    f = Feeds(spark, base)
    return stored_and_newest(f.read("charging_sessions"), f.read("source_systems"))
