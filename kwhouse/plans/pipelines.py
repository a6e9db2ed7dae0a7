"""The six load pipelines: full loads of dimensions, incremental loads of facts.

Every load builds its rows with ``kwhouse.plans.builders``, resolves keys against the tables
already in the warehouse and upserts into the stored table. Incremental feeds re-read a four-day
overlap before the latest time loaded, per tenant, so late changes inside the lookback are absorbed
and a replay changes nothing. That time is noted last: a load that failed is run again from the same point.

Load order follows the lookups: partners before inventory; inventory and users before
authorizations; inventory and authorizations before sessions; inventory before downtime.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.functions import parse_instant
from kwhouse.operators.merge import new_ids, split_loadable, upsert
from kwhouse.operators.relational import duplicate_rows, multi_day, restrict_to_keys, union_batches
from kwhouse.plans import builders as B
from kwhouse.runtime import checkpoint_root
from kwhouse.schemas import UPSERT_KEYS
from kwhouse.sources.feeds import Feeds
from kwhouse.sources.pages import update_requests
from kwhouse.sources.warehouse import Warehouse

INITIAL_LOAD = "2022-01-01T00:00:00Z"  # first-load date, an instant in UTC
LOOKBACK_DAYS = 4
ID_ORDER = ("source_system_id", "source_id")


def key_map(table: DataFrame | None, spark: SparkSession) -> DataFrame:
    """``(source_id, source_system_id, id)`` of a stored table; empty when it does not exist."""
    if table is None:
        return spark.createDataFrame([], "source_id bigint, source_system_id bigint, id bigint")
    return table.select("source_id", "source_system_id", "id")


def resume_points(
    target: DataFrame | None,
    column: str,
    systems: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    initial: str = INITIAL_LOAD,
) -> DataFrame:
    """Per tenant, the maximum of ``column`` in ``target`` less the lookback, else the first-load date.

    ``target`` is a stored table, or what the warehouse notes about it (``Warehouse.progress``). One row
    per ``source_systems`` id, tenants without stored rows included.
    """
    tenants = systems.select(F.col("id").alias("source_system_id"))
    first = F.lit(initial).cast("timestamp")
    if target is None:
        return tenants.withColumn("resume_at", first)
    stored = target.groupBy("source_system_id").agg(F.max(column).alias("_max"))
    joined = tenants.join(stored, "source_system_id", "left")
    back = F.col("_max") - F.make_dt_interval(F.lit(lookback_days))
    return joined.select("source_system_id", F.coalesce(back, first).alias("resume_at"))


def records_after(feed: DataFrame, systems: DataFrame, resume: DataFrame, stamp: str = "lastUpdatedAt") -> DataFrame:
    """Feed records whose ``stamp`` instant is later than their tenant's resume point.

    The bounds hold one row per tenant (a grouping by tenant), so they are broadcast: a
    shuffle keyed by tenant would put a large tenant's whole feed into one task. A record of a
    tenant that the registry doesn't know fails the run.
    """
    bounds = systems.select(F.col("source_name").alias("_tenant"), F.col("id").alias("_tid")).join(
        resume.withColumnRenamed("source_system_id", "_tid"), "_tid"
    )
    joined = feed.join(F.broadcast(bounds), feed["source_system"] == bounds["_tenant"], "left")
    unknown = F.concat(F.lit("unknown source system: "), F.coalesce("source_system", F.lit("NULL")))
    newer = F.when(F.col("_tid").isNull(), F.raise_error(unknown).cast("boolean")).otherwise(
        parse_instant(stamp) > F.col("resume_at")
    )
    return joined.where(newer).drop("_tenant", "_tid", "resume_at")


# Incremental feeds and the tables they fill.
INCREMENTAL = {
    "authorizations": "authorizations_history",
    "charging_sessions": "ev_charger_session",
    "downtime_events": "socket_downtime",
}


def next_bounds(wh: Warehouse, table: str, systems: DataFrame) -> DataFrame:
    """From when on each tenant's records have to be read to bring ``table`` up to date."""
    return resume_points(wh.progress(table), "newest", systems)


def next_requests(spark: SparkSession, systems: DataFrame, warehouse_root: str) -> DataFrame:
    """What to ask the vendor's API next, per incremental feed and tenant: changes since its resume point."""
    wh = Warehouse(spark, warehouse_root)
    return union_batches([
        update_requests(feed, next_bounds(wh, table, systems), systems)
        for feed, table in INCREMENTAL.items()
    ])


def reading_requests(feed_rows: DataFrame, systems: DataFrame) -> DataFrame:
    """Sessions among newly landed rows whose meter readings are needed, as ``fetch_children`` takes them.

    Only finished sessions over several days are split by their readings.
    """
    versions = multi_day(B.session_versions(feed_rows, systems), "start_wall", "stop_wall")
    return versions.select(F.col("id").alias("parent_id"), "source_system")


WHOLE = "all"  # the band of a table that is stored as one


def _publish(wh: Warehouse, table: str, batch: DataFrame, **kw) -> DataFrame:
    """Upsert a whole dimension; its rows share one band."""
    wh.write_bands(table, upsert(wh.read(table), batch, UPSERT_KEYS[table], **kw), F.lit(WHOLE))
    return wh.read(table)


# ---------------------------------------------------------------- full loads


def load_partners(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Full load of ``partners``; an unknown tenant fails the job before anything is written."""
    f = Feeds(spark, feeds_base)
    wh = Warehouse(spark, warehouse_root)
    batch = B.build_partners(f.read("partners"), f.read("source_systems"))
    return _publish(wh, "partners", batch, id_order=ID_ORDER)


def load_users(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Full load of ``users``, then ``user_group``, then the ``user_group_user`` bridge."""
    f = Feeds(spark, feeds_base)
    wh = Warehouse(spark, warehouse_root)
    systems = f.read("source_systems")
    users = _publish(wh, "users", B.build_users(f.read("user_accounts"), systems, f.read("status_codes")), id_order=ID_ORDER)
    groups = _publish(wh, "user_group", B.build_user_groups(f.read("user_groups"), systems), id_order=ID_ORDER)
    bridge = B.build_memberships(f.read("user_accounts"), systems, key_map(users, spark), key_map(groups, spark))
    _publish(wh, "user_group_user", bridge, id_col=None)
    return wh.read("users")


def load_inventory(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Full load of ``locations``, then ``ev_charger``, then ``ev_charger_socket``.

    Rows whose upsert key is null or repeated in the batch are set aside into
    ``ev_charger_rejected`` / ``ev_charger_socket_rejected`` with their key and problem;
    socket business-key collisions are also reported in ``ev_charger_socket_duplicates``.
    """
    f = Feeds(spark, feeds_base)
    wh = Warehouse(spark, warehouse_root)
    checkpoint_root(spark)
    systems, codes = f.read("source_systems"), f.read("status_codes")
    locations = _publish(wh, "locations", B.build_locations(f.read("locations"), systems), id_order=ID_ORDER)

    # each batch feeds the loadable rows, the rejects and the key report: build it once
    chargers = B.build_chargers(
        f.read("charge_points"), f.read("evses"), f.read("locations"), systems, codes,
        key_map(locations, spark), key_map(wh.read("partners"), spark),
    ).checkpoint(eager=True)
    good, bad = split_loadable(chargers, UPSERT_KEYS["ev_charger"], ("source_system_id",))
    wh.write_whole("ev_charger_rejected", bad)
    stored_chargers = _publish(wh, "ev_charger", good, id_order=ID_ORDER)

    sockets = B.build_sockets(
        f.read("evses"), f.read("charge_points"), systems, codes, key_map(stored_chargers, spark)
    ).checkpoint(eager=True)
    good, bad = split_loadable(sockets, UPSERT_KEYS["ev_charger_socket"], ("source_system_id",))
    dups = duplicate_rows(sockets, ["socket_id", "source_system_id"], "copies").select(
        "source_id", "source_system_id", "socket_id", "copies"
    )
    wh.write_whole("ev_charger_socket_rejected", bad)
    wh.write_whole("ev_charger_socket_duplicates", dups)
    _publish(wh, "ev_charger_socket", good, id_order=ID_ORDER)
    return wh.read("ev_charger")


# ---------------------------------------------------------------- incremental loads

# Fact tables are stored in key bands: the tenant and a run of 2**20 consecutive vendor (or
# warehouse) ids. Ids grow with time, so an incremental batch touches the newest bands (and
# the bands of the few late corrections) and only those are read and rewritten.
BAND_BITS = 20
BANDS = {
    "ev_charger_session": ("source_system_id", "source_id"),
    "authorizations_history": ("source_system_id", "source_id"),
    "socket_downtime": ("source_system_id", "source_id"),
    "ev_charger_session_daily": ("source_system_id", "session_serial_id"),
}


def key_band(tenant: str, key: str) -> Column:
    """Band label ``{tenant}-{key >> BAND_BITS}`` of a row."""
    return F.concat_ws("-", F.col(tenant).cast("string"), F.shiftright(F.col(key), BAND_BITS).cast("string"))


def upsert_bands(
    wh: Warehouse, table: str, batch: DataFrame, id_order: tuple[str, ...] = ID_ORDER, guard: str | None = None
) -> DataFrame:
    """Upsert ``batch`` into the bands it touches; returns the batch, computed once.

    Other bands are neither read nor written. New ids follow the last one given out; they are
    reserved first, so that a failed run can't give an id to two keys. The labels of the touched
    bands go through the driver: one short text for a million ids.
    """
    checkpoint_root(wh.spark)
    band, keys = key_band(*BANDS[table]), UPSERT_KEYS[table]
    batch = batch.checkpoint(eager=True)
    touched = [row[0] for row in batch.select(band).distinct().collect()]
    target = wh.read(table, touched)
    ids = new_ids(target, batch, keys, id_order, wh.last_id(table))
    last = ids.agg(F.max("id")).first()[0]
    if last is not None:
        wh.reserve_ids(table, last)
    if touched or target is None:
        wh.write_bands(table, upsert(target, batch, keys, guard=guard, ids=ids), band)
    return batch


def upsert_authorizations(spark: SparkSession, feed_rows: DataFrame, f: Feeds, wh: Warehouse) -> DataFrame:
    """Build authorization rows from ``feed_rows`` (latest version per key) and upsert them.

    A stored row is never replaced by an older version; on equal stamps the batch wins.
    """
    rows = B.build_authorizations(
        feed_rows, f.read("source_systems"), key_map(wh.read("ev_charger"), spark),
        key_map(wh.read("ev_charger_socket"), spark), key_map(wh.read("users"), spark),
    )
    loaded = upsert_bands(wh, "authorizations_history", rows, guard="last_update_date")
    wh.advance("authorizations_history", loaded, "last_update_date")
    return wh.read("authorizations_history")


def load_authorizations(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Incremental upsert of ``authorizations_history`` from the per-tenant resume point."""
    f = Feeds(spark, feeds_base)
    wh = Warehouse(spark, warehouse_root)
    systems = f.read("source_systems")
    resume = next_bounds(wh, "authorizations_history", systems)
    return upsert_authorizations(spark, records_after(f.read("authorizations"), systems, resume), f, wh)


def stored_sessions(wh: Warehouse) -> DataFrame | None:
    """The session table without the rows that only remember a newest version without a usable start."""
    table = wh.read("ev_charger_session")
    return table if table is None else table.where(F.col("start_date").isNotNull())


def upsert_sessions(
    spark: SparkSession, feed_rows: DataFrame, f: Feeds, wh: Warehouse, started_only: bool = True
) -> DataFrame:
    """Upsert sessions from ``feed_rows`` and then their day rows.

    A newest version without a usable start is skipped, so an older one stays stored. With
    ``started_only=False`` it replaces the older one by a row without ``start_date``, which
    ``stored_sessions`` leaves out; a version older than that stays out as well.

    The day rows carry the warehouse ids of the stored sessions, so they come second. The resume
    point advances after both: a run that fails in between is repeated and completes the day rows.
    """
    systems = f.read("source_systems")
    had_sessions = wh.read("ev_charger_session") is not None
    checkpoint_root(spark)
    # the session rows, their day rows and the choice of readings all start from here: read the feed once
    versions = B.session_versions(feed_rows, systems, started_only).select(*B.SESSION_COLUMNS).checkpoint(eager=True)
    # a small batch needs few keys of the long history
    used = versions.select(F.col("authorizationId").alias("_used"), F.col("source_system_id").alias("_tenant")).distinct()
    authorizations = restrict_to_keys(
        key_map(wh.read("authorizations_history"), spark), used, {"source_id": "_used", "source_system_id": "_tenant"}
    )
    sessions = B.build_sessions(
        versions, f.read("status_codes"), key_map(wh.read("ev_charger_socket"), spark), authorizations
    )
    upsert_bands(wh, "ev_charger_session", sessions, guard="last_update_date")
    # the touched bands hold every session of this batch with its warehouse id
    touched = sorted(r[0] for r in versions.select(key_band("source_system_id", "id")).distinct().collect())
    if had_sessions and not touched:
        return stored_sessions(wh)
    written = wh.read("ev_charger_session", touched)
    seen = versions
    versions = versions.where(F.col("start_wall").isNotNull())
    if had_sessions:
        # day rows follow the version that won the upsert only
        won = versions.select(
            F.col("id").alias("_wid"), F.col("source_system_id").alias("_wtid"),
            F.col("last_update_date").alias("_wstamp"),
        )
        kept = written.join(
            won,
            (F.col("source_id") == F.col("_wid")) & (F.col("source_system_id") == F.col("_wtid"))
            & F.col("last_update_date").eqNullSafe(F.col("_wstamp")),
            "left_semi",
        ).select(F.col("source_id").alias("_kid"), F.col("source_system_id").alias("_ktid"))
        versions = versions.join(
            kept, (F.col("id") == F.col("_kid")) & (F.col("source_system_id") == F.col("_ktid")), "left_semi"
        )
    readings = f.read("session_readings").join(
        versions.select(F.col("id").alias("_sid"), F.col("source_system").alias("_st")),
        (F.col("id") == F.col("_sid")) & (F.col("source_system") == F.col("_st")),
        "left_semi",
    )
    days = B.build_session_days(versions, readings, key_map(written, spark))
    upsert_bands(wh, "ev_charger_session_daily", days, id_order=("session_serial_id", "sub_session_id"))
    wh.advance("ev_charger_session", seen, "last_update_date")
    return stored_sessions(wh)


def load_sessions(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Incremental load of ``ev_charger_session`` and ``ev_charger_session_daily``."""
    f = Feeds(spark, feeds_base)
    wh = Warehouse(spark, warehouse_root)
    systems = f.read("source_systems")
    resume = next_bounds(wh, "ev_charger_session", systems)
    return upsert_sessions(spark, records_after(f.read("charging_sessions"), systems, resume), f, wh)


def newly_reported(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """``rows`` without outages that are stored already under another id: same socket, start and end."""
    same = ["source_system_id", "socket_id", "start_date", "end_date"]
    old = stored.select(F.col("source_id").alias("_other"), *[F.col(c).alias(f"_{c}") for c in same])
    match = F.col("source_id") != F.col("_other")
    for c in same:
        match &= F.col(c).eqNullSafe(F.col(f"_{c}"))
    return rows.join(old, match, "left_anti")


def load_downtime(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Incremental load of ``socket_downtime``; the resume point comes from the outage starts loaded so far."""
    f = Feeds(spark, feeds_base)
    wh = Warehouse(spark, warehouse_root)
    systems = f.read("source_systems")
    stored = wh.read("socket_downtime")
    resume = next_bounds(wh, "socket_downtime", systems)
    batch_feed = records_after(f.read("downtime_events"), systems, resume)
    rows = B.build_downtime(batch_feed, systems, key_map(wh.read("ev_charger_socket"), spark))
    if stored is not None:
        rows = newly_reported(rows, stored)
    loaded = upsert_bands(wh, "socket_downtime", rows)
    wh.advance("socket_downtime", loaded, "start_date")
    return wh.read("socket_downtime")


LOADS = {
    "partners": load_partners,
    "users": load_users,
    "inventory": load_inventory,
    "authorizations": load_authorizations,
    "sessions": load_sessions,
    "downtime": load_downtime,
}


def load_all(spark: SparkSession, feeds_base: str, warehouse_root: str) -> None:
    """Run the six pipelines in dependency order."""
    for name in ("partners", "users", "inventory", "authorizations", "sessions", "downtime"):
        LOADS[name](spark, feeds_base, warehouse_root)


# ---------------------------------------------------------------- loads into a fresh warehouse


def fresh_warehouse(spark: SparkSession) -> str:
    """A new, empty warehouse root under the session's shared checkpoint folder."""
    from kwhouse.runtime import scratch_path

    return scratch_path(spark, "warehouse")


def _fresh_load(spark: SparkSession, base: str, steps: tuple[str, ...]) -> DataFrame:
    root = fresh_warehouse(spark)
    out = None
    for name in steps:
        out = LOADS[name](spark, base, root)
    return out


def partners_after_load(spark: SparkSession, base: str) -> DataFrame:
    """``partners`` after one full load into an empty warehouse."""
    return _fresh_load(spark, base, ("partners",))


def users_after_load(spark: SparkSession, base: str) -> DataFrame:
    """``users`` after one full user load (with groups and the bridge) into an empty warehouse."""
    return _fresh_load(spark, base, ("users",))


def chargers_after_load(spark: SparkSession, base: str) -> DataFrame:
    """``ev_charger`` after loading partners and the inventory into an empty warehouse."""
    return _fresh_load(spark, base, ("partners", "inventory"))


def authorizations_after_load(spark: SparkSession, base: str) -> DataFrame:
    """``authorizations_history`` after one incremental run on a warehouse holding its dimensions."""
    return _fresh_load(spark, base, ("partners", "users", "inventory", "authorizations"))


def sessions_after_load(spark: SparkSession, base: str) -> DataFrame:
    """``ev_charger_session`` after one incremental run on a warehouse holding its dimensions."""
    return _fresh_load(spark, base, ("partners", "users", "inventory", "authorizations", "sessions"))


def downtime_after_load(spark: SparkSession, base: str) -> DataFrame:
    """``socket_downtime`` after one incremental run on a warehouse holding the inventory."""
    return _fresh_load(spark, base, ("partners", "inventory", "downtime"))


def export_tables(spark: SparkSession, warehouse_root: str, destination: str, mode: str = "parquet") -> DataFrame:
    """Persist every stored warehouse table under its upsert key; returns one row per table.

    ``mode`` is ``parquet``, which writes ``{destination}/{table}``, or ``catalog``, for the catalog
    tables ``{destination}_{table}``.
    The summary counts the rows written, read back from the destination.
    """
    from kwhouse.sources.warehouse import write_table

    wh = Warehouse(spark, warehouse_root)
    summary = []
    for table, keys in UPSERT_KEYS.items():
        df = stored_sessions(wh) if table == "ev_charger_session" else wh.read(table)
        if df is None:
            continue
        target = {"parquet": f"{destination.rstrip('/')}/{table}", "catalog": f"{destination}_{table}"}[mode]
        write_table(df, table, target, mode=mode)
        written = {"parquet": spark.read.parquet, "catalog": spark.table}[mode](target)
        summary.append(
            written.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(table).alias("table"), F.lit(",".join(keys)).alias("upsert_key"), "rows"
            )
        )
    out = summary[0]
    for part in summary[1:]:
        out = out.unionByName(part)
    return out


def exported_warehouse(spark: SparkSession, base: str) -> DataFrame:
    """Load all six pipelines into a fresh warehouse and export the eleven tables as Parquet."""
    from kwhouse.runtime import scratch_path

    root = fresh_warehouse(spark)
    load_all(spark, base, root)
    return export_tables(spark, root, scratch_path(spark, "export"), "parquet")
