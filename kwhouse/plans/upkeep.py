"""Looking after a loaded warehouse: which keys are missing and why, and erasing the data of deleted accounts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.functions import first_or_scalar, parse_instant, to_id
from kwhouse.operators.relational import last_arrival, latest_per_key, tag_source_system
from kwhouse.plans import builders as B
from kwhouse.plans.pipelines import BANDS, LOADS, WHOLE, fresh_warehouse, key_band, load_all, stored_sessions
from kwhouse.runtime import materialized
from kwhouse.sources.feeds import Feeds
from kwhouse.sources.warehouse import Warehouse

OWNER = ["source_id", "source_system_id"]

# ---------------------------------------------------------------- missing keys

#: Per warehouse table its feed and, per key column, the vendor's field and the feed it points to (none for a status text).
REFERENCES: dict[str, tuple[str, dict[str, tuple[str, str | None]]]] = {
    "ev_charger": ("charge_points", {
        "local": ("locationId", "locations"), "partner": ("partner.id", "partners"), "status": ("status", None),
        "status_connectivity": ("networkStatus", None), "status_hardware": ("hardwareStatus", None),
    }),
    "ev_charger_socket": ("evses", {
        "charger_id": ("charge_point_id", "charge_points"), "status": ("status", None), "status_hardware": ("hardwareStatus", None),
    }),
    "users": ("user_accounts", {"status": ("status", None)}),
    "authorizations_history": ("authorizations", {
        "charger_id": ("chargePointId", "charge_points"), "socket_id": ("evseId", "evses"), "user_id": ("userId", "user_accounts"),
    }),
    "ev_charger_session": ("charging_sessions", {
        "socket_id": ("evseId", "evses"), "authorization_id": ("authorizationId", "authorizations"), "status": ("status", None),
    }),
}
VERSIONED = ("authorizations", "charging_sessions")  # the newest version counts, not the last arrival


def _records(f: Feeds, feed: str) -> DataFrame:
    """The landed record that each warehouse row is built from."""
    rows = f.read(feed)
    newest = latest_per_key(rows, B.FEED_KEY, parse_instant("lastUpdatedAt")) if feed in VERSIONED else last_arrival(rows, B.FEED_KEY)
    return tag_source_system(newest, f.read("source_systems"))


def _vendor_id(records: DataFrame, field: str) -> Column:
    """A usable vendor id; null for 0, an empty list or text that is no id."""
    text = records.select(field).schema[0].dataType.simpleString() == "string"
    return F.nullif(to_id(first_or_scalar(field)) if text else F.col(field), F.lit(0))


def missing_keys(stored: DataFrame, records: DataFrame, columns: dict[str, tuple[str, str | None]]) -> DataFrame:
    """``column_name, feed, source_system_id, resolved, given, vendor_id, n``: rows by what became of each key column.

    ``vendor_id`` is filled only for keys that are missing, so there are few groups however large the table is.
    """
    fields = []
    for column, (field, feed) in columns.items():
        vendor = _vendor_id(records, field) if feed else F.lit(None).cast("long")
        given = vendor.isNotNull() if feed else F.col(field).isNotNull()
        fields.append(F.struct(F.lit(column).alias("column_name"), F.lit(feed).cast("string").alias("feed"), given.alias("given"), vendor.alias("vendor")))
    asked = records.select(F.col("id").alias("source_id"), "source_system_id", F.array(*fields).alias("asked"))
    keys = stored.select(*OWNER, F.array(*[F.col(c).isNotNull() for c in columns]).alias("found"))
    pairs = keys.join(asked, OWNER).select("source_system_id", F.explode(F.arrays_zip("asked", "found")).alias("key"))
    each = pairs.select("source_system_id", "key.asked.*", F.col("key.found").alias("resolved"))
    missing = F.when(~F.col("resolved"), F.col("vendor")).alias("vendor_id")
    return each.groupBy("column_name", "feed", "source_system_id", "resolved", "given", missing).agg(F.count("*").alias("n"))


def key_audit(f: Feeds, wh: Warehouse) -> DataFrame:
    """For each key column and tenant, how many rows have a key and why the others lack it.

    ``not_given``: the vendor names nothing. ``not_loaded``: the record has landed but has no row in the
    warehouse. ``unknown``: it never landed, or the status isn't in the dictionary.
    """
    audits = []
    for table, (feed, columns) in REFERENCES.items():
        stored = stored_sessions(wh) if table == "ev_charger_session" else wh.read(table)
        audits.append(missing_keys(stored, _records(f, feed), columns).withColumn("table_name", F.lit(table)))
    feeds = sorted({feed for _, columns in REFERENCES.values() for _, feed in columns.values() if feed})
    landed = reduce(DataFrame.union, [f.read(x).select(F.lit(x).alias("feed"), "source_system", "id").distinct() for x in feeds])
    landed = tag_source_system(landed, f.read("source_systems")).select(
        "feed", "source_system_id", F.col("id").alias("vendor_id"), F.lit(True).alias("landed")
    )
    explained = reduce(DataFrame.union, audits).join(landed, ["feed", "source_system_id", "vendor_id"], "left")
    lacks, has_landed = ~F.col("resolved"), F.col("landed").isNotNull()
    count = lambda which: F.sum(F.when(which, F.col("n")).otherwise(0))
    return explained.groupBy("table_name", "column_name", "source_system_id").agg(
        F.sum("n").alias("row_count"), count(F.col("resolved")).alias("resolved"),
        count(lacks & ~F.col("given")).alias("not_given"), count(lacks & F.col("given") & has_landed).alias("not_loaded"),
        count(lacks & F.col("given") & ~has_landed).alias("unknown"),
    )


def warehouse_key_audit(spark: SparkSession, base: str) -> DataFrame:
    """The keys that a new warehouse lacks after all loads."""
    root = fresh_warehouse(spark)
    load_all(spark, base, root)
    return key_audit(Feeds(spark, base), Warehouse(spark, root))


# ---------------------------------------------------------------- deleted accounts

#: Columns to clear where a deleted user is named, and the columns that name one, beside those of ``deleted_users``.
PERSONAL = {
    "authorizations_history": (["user_id", "card_id"], {"user_id": "user_id"}),
    "ev_charger_session": (["user_id"], {"user_id": "source_id", "source_system_id": "source_system_id"}),
}


def deleted_users(f: Feeds, wh: Warehouse) -> DataFrame:
    """``source_id, source_system_id, user_id`` of the users whose newest record says that they are deleted."""
    gone = _records(f, "user_accounts").where(F.lower("status") == "deleted")
    stored = wh.read("users").select(*OWNER, F.col("id").alias("user_id"))
    return gone.select(F.col("id").alias("source_id"), "source_system_id").join(stored, OWNER)


def _clear(rows: DataFrame, users: DataFrame, named_by: dict[str, str], columns: list[str]) -> DataFrame:
    """``rows`` with ``columns`` null where they name one of ``users``."""
    marks = users.select(*[F.col(u).alias(f"_{u}") for u in named_by.values()], F.lit(True).alias("_gone"))
    same = reduce(Column.__and__, [F.col(c) == F.col(f"_{u}") for c, u in named_by.items()])
    kept = {c: F.when(F.col("_gone").isNull(), F.col(c)) for c in columns}
    return rows.join(marks, same, "left").withColumns(kept).select(*rows.columns)


def erase_deleted_users(spark: SparkSession, feeds_base: str, warehouse_root: str) -> DataFrame:
    """Take the personal data of deleted accounts out of all tables; facts and totals stay.

    Names and e-mail, group memberships, and the user and card on authorizations and sessions go. Returns
    one row per deleted user with the rows that this run changed. Stored files that held the data are
    replaced. A later load brings back what the feeds still hold, so run this after each load; a run that
    was cut short is simply repeated.
    """
    f, wh = Feeds(spark, feeds_base), Warehouse(spark, warehouse_root)
    gone = materialized(deleted_users(f, wh))

    def named(table: str, columns: dict[str, str], name: str) -> DataFrame:
        per_user = wh.read(table).groupBy(*columns).agg(F.count("*").alias(name))  # a much-used account is one row
        return per_user.select(*[F.col(c).alias(u) for c, u in columns.items()], name)

    by_id = {"user_id": "user_id"}
    report = gone.join(named("user_group_user", by_id, "memberships"), "user_id", "left")
    report = report.join(named("authorizations_history", by_id, "authorizations"), "user_id", "left")
    report = report.join(named("ev_charger_session", PERSONAL["ev_charger_session"][1], "sessions"), OWNER, "left")
    report = materialized(report.select(*OWNER, "memberships", "authorizations", "sessions").fillna(0))

    for table, (columns, named_by) in PERSONAL.items():
        rows, band = wh.read(table), key_band(*BANDS[table])
        same = reduce(Column.__and__, [rows[c] == gone[u] for c, u in named_by.items()])
        touched = [row[0] for row in rows.join(gone, same, "left_semi").select(band).distinct().collect()]
        if touched:
            wh.write_bands(table, _clear(wh.read(table, touched), gone, named_by, columns), band)
    links = wh.read("user_group_user").join(gone, "user_id", "left_anti")
    if links.isEmpty():
        wh.empty_band("user_group_user", WHOLE)
    else:
        wh.write_bands("user_group_user", links, F.lit(WHOLE))
    users = _clear(wh.read("users"), gone, {"id": "user_id"}, ["email", "first_name", "last_name"])
    wh.write_bands("users", users, F.lit(WHOLE))
    return report


def erased_users(spark: SparkSession, base: str) -> DataFrame:
    """What is erased for each deleted account from a warehouse that has just been loaded."""
    root = fresh_warehouse(spark)
    for name in ("partners", "users", "inventory", "authorizations", "sessions"):
        LOADS[name](spark, base, root)
    return erase_deleted_users(spark, base, root)
