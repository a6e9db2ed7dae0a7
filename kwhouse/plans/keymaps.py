"""Warehouse key maps ``(source_id, source_system_id, id)`` as a fresh full load assigns them.

Stand-alone reports resolve surrogate keys against these maps, so their keys equal those a
load into an empty warehouse writes: ids are ranks by ``(source_system_id, source_id)`` over
the rows that load would accept. Chargers and sockets whose business key is null or repeated
in the batch are set aside by the load, so they get no id here either. Incremental feeds
(authorizations, sessions) load records stamped after the first-load date.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwhouse.functions import parse_instant, socket_key
from kwhouse.operators.merge import assign_ids, split_loadable
from kwhouse.operators.relational import last_arrival, tag_source_system
from kwhouse.plans import builders as B
from kwhouse.sources.feeds import Feeds

INITIAL_LOAD = "2022-01-01T00:00:00Z"  # first-load date, an instant in UTC
ID_ORDER = ("source_system_id", "source_id")


def ranked(df: DataFrame) -> DataFrame:
    """Ids 1..n in ``(source_system_id, source_id)`` order, as ``(source_id, source_system_id, id)``."""
    return assign_ids(df, ID_ORDER).select("source_id", "source_system_id", "id")


def charger_keys(raw_cp: DataFrame, raw_evses: DataFrame, systems: DataFrame) -> DataFrame:
    """``(charger_id, source_system_id, source_id)`` of chargers that have at least one socket."""
    sockets = B.latest_sockets(raw_evses).select(
        F.col("charge_point_id").alias("_cp"), F.col("source_system").alias("_tenant")
    )
    cps = B.latest_charge_points(raw_cp)
    with_sockets = cps.join(
        sockets, (F.col("id") == F.col("_cp")) & (F.col("source_system") == F.col("_tenant")), "left_semi"
    )
    return tag_source_system(with_sockets, systems).select(
        F.col("name").alias("charger_id"), "source_system_id", F.col("id").alias("source_id")
    )


def socket_keys(raw_evses: DataFrame, raw_cp: DataFrame, systems: DataFrame) -> DataFrame:
    """``(socket_id, source_system_id, source_id)`` of sockets whose charger is known."""
    named = B.attach_charger(B.latest_sockets(raw_evses), B.latest_charge_points(raw_cp))
    return tag_source_system(named, systems).select(
        socket_key("charger_name", "physicalReference").alias("socket_id"),
        "source_system_id",
        F.col("id").alias("source_id"),
    )


def stamped_keys(raw: DataFrame, systems: DataFrame, since: str = INITIAL_LOAD) -> DataFrame:
    """``(source_id, source_system_id)`` of records stamped after ``since``."""
    fresh = raw.where(parse_instant("lastUpdatedAt") > F.lit(since).cast("timestamp"))
    keys = fresh.select("id", "source_system").distinct()
    return tag_source_system(keys, systems).select(F.col("id").alias("source_id"), "source_system_id")


def loaded_session_ids(versions: DataFrame) -> DataFrame:
    """Session ids of a fresh load: ranks over the latest versions stamped after the first-load date."""
    loaded = versions.where(F.col("last_update_date") > F.lit(INITIAL_LOAD).cast("timestamp"))
    return ranked(loaded.select(F.col("id").alias("source_id"), "source_system_id"))


class KeyMaps:
    """Key maps of one feed folder, each computed once per instance."""

    def __init__(self, feeds: Feeds):
        self.feeds = feeds

    @cached_property
    def systems(self) -> DataFrame:
        return self.feeds.read("source_systems")

    @cached_property
    def partners(self) -> DataFrame:
        return ranked(B.build_partners(self.feeds.read("partners"), self.systems))

    @cached_property
    def locations(self) -> DataFrame:
        return ranked(B.build_locations(self.feeds.read("locations"), self.systems))

    @cached_property
    def users(self) -> DataFrame:
        raw = last_arrival(self.feeds.read("user_accounts"), B.FEED_KEY)
        return ranked(tag_source_system(raw, self.systems).select(F.col("id").alias("source_id"), "source_system_id"))

    @cached_property
    def user_groups(self) -> DataFrame:
        return ranked(B.build_user_groups(self.feeds.read("user_groups"), self.systems))

    @cached_property
    def chargers(self) -> DataFrame:
        keys = charger_keys(self.feeds.read("charge_points"), self.feeds.read("evses"), self.systems)
        loadable, _ = split_loadable(keys, ("charger_id", "source_system_id"), ("source_system_id",))
        return ranked(loadable)

    @cached_property
    def sockets(self) -> DataFrame:
        keys = socket_keys(self.feeds.read("evses"), self.feeds.read("charge_points"), self.systems)
        loadable, _ = split_loadable(keys, ("socket_id", "source_system_id"), ("source_system_id",))
        return ranked(loadable)

    @cached_property
    def all_sockets(self) -> DataFrame:
        """Every socket of ``build_sockets``, repeated business keys included."""
        keys = socket_keys(self.feeds.read("evses"), self.feeds.read("charge_points"), self.systems)
        return ranked(keys)

    @cached_property
    def authorizations(self) -> DataFrame:
        return ranked(stamped_keys(self.feeds.read("authorizations"), self.systems))

    @cached_property
    def sessions(self) -> DataFrame:
        return loaded_session_ids(B.session_versions(self.feeds.read("charging_sessions"), self.systems))
