"""Chains, peaks, hourly energy and user counts on small rows that are made up for the tests."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from kwhouse.operators.graph import components
from kwhouse.plans import charging, rollups

ZONES = "id long, source_name string, time_zone string"


def test_components_of_paths_cycles_and_hubs(spark):
    path = [(i, i + 1) for i in range(10, 40)]
    cycle = [(52, 51), (51, 50), (50, 52)]
    hub = [(99, i) for i in range(60, 70)]
    found = defaultdict(set)
    for node, root in components(spark.createDataFrame(path + cycle + hub, "node long, other long")).collect():
        found[root].add(node)
    assert found == {10: set(range(10, 41)), 50: {50, 51, 52}, 60: {*range(60, 70), 99}}


def test_chains_keep_tenants_apart_and_close_cycles(spark):
    def row(tenant, i, by, start, stop="2024-01-02 00:00:00"):
        return (i, tenant, start, stop, by, 1000.0)

    rows = [
        row(1, 1, 2, "2024-01-01 05:00:00"), row(1, 2, 3, "2024-01-01 04:00:00"), row(1, 3, 1, "2024-01-01 06:00:00", None),
        row(1, 4, 4, "2024-01-01 00:00:00"), row(1, 5, 77, "2024-01-01 00:00:00"), row(1, 6, None, "2024-01-01 00:00:00"),
        row(2, 1, None, "2024-01-01 00:00:00"), row(2, 2, None, "2024-01-01 00:00:00"),
    ]
    versions = spark.createDataFrame(
        rows, "id long, source_system_id long, start_instant string, stop_instant string, extendedBySessionId long, energy double"
    ).withColumns({c: F.col(c).cast("timestamp") for c in ("start_instant", "stop_instant")})
    chains = charging.extension_chains(versions).collect()
    assert [(r.first_session_id, r.source_system_id, r.sessions, r.total_energy_kwh) for r in chains] == [(2, 1, 3, 3.0)]
    assert chains[0].total_duration_min == (20 + 19) * 60.0
    assert charging.extension_chains(versions.where("id > 3")).count() == 0


def test_peak_counts_touching_sessions_once_and_cuts_at_midnight(spark):
    spans = [("09:00", "10:00"), ("10:00", "11:00"), ("10:30", "12:00"), ("22:30", "23:30"), ("12:00", "12:00"), ("13:00", None)]
    rows = [(7, f"2024-01-10 {a}:00", b and f"2024-01-10 {b}:00", "Europe/Warsaw") for a, b in spans]
    df = spark.createDataFrame(rows, "place long, start_instant string, stop_instant string, time_zone string")
    df = df.withColumns({c: F.col(c).cast("timestamp") for c in ("start_instant", "stop_instant")})
    got = [(str(r.id_day), r.peak_sessions, str(r.peak_at)) for r in charging.peak_by_day(df, ["place"]).orderBy("id_day").collect()]
    assert got == [("2024-01-10", 2, "2024-01-10 10:30:00"), ("2024-01-11", 1, "2024-01-10 23:00:00")]


def test_hours_add_up_to_the_counter_across_a_clock_change(spark):
    systems = spark.createDataFrame([(1, "A", "Europe/Warsaw")], ZONES)
    versions = spark.createDataFrame([(5, "A", 1, "2024-10-26T23:30:00Z")], "id long, source_system string, source_system_id long, t string")
    versions = versions.select("*", F.to_timestamp("t").alias("start_instant"))
    stamps = [("2024-10-27T00:30:00Z", 4.0), ("2024-10-27T02:30:00Z", 3.0), ("broken", 9.0), ("2024-10-27T01:00:00Z", None),
              ("2024-10-26T23:30:00Z", 8.0), ("2024-10-27T02:30:00Z", 3.5)]
    readings = spark.createDataFrame(
        [(5, "A", t, e, 1, i) for i, (t, e) in enumerate(stamps)],
        "id long, source_system string, timestamp string, energy double, page_no long, page_pos int",
    ).withColumn("fetched_at", F.lit("2024-11-01").cast("timestamp"))
    hours = charging.hourly_energy(versions, readings, systems).orderBy("hour_start").collect()
    assert [(r.hour_start.hour, r.energy_kwh) for r in hours] == [(23, 2.0), (0, 2 - 0.125), (1, -0.25), (2, -0.125)]


def test_sketches_of_days_count_users_once(spark):
    rows = spark.range(60_000).select(
        F.lit(1).alias("source_system_id"), (F.col("id") % 7).alias("charge_point_id"),
        F.expr("timestamp_ntz'2024-03-01 08:00:00' + make_dt_interval(cast(id % 28 as int))").alias("start_wall"),
        F.when(F.col("id") % 10 > 0, F.col("id") % 20_011).alias("userId"),
    )
    chargers = spark.createDataFrame([(i, 1, None if i == 6 else 40 + i // 3) for i in range(6)], "charge_point_id long, source_system_id int, partner_source_id long")
    got = {r.partner_source_id: r for r in rollups.users_by_partner(rollups.daily_user_sketches(rows), chargers).collect()}
    partner = F.when(F.col("charge_point_id") < 6, 40 + F.floor(F.col("charge_point_id") / 3))
    for partner_id, sessions, users in rows.groupBy(partner).agg(F.count("*"), F.count_distinct("userId")).collect():
        assert got[partner_id].sessions == sessions
        assert abs(got[partner_id].users - users) <= 0.05 * users
    nobody = rollups.users_by_partner(rollups.daily_user_sketches(rows.where("userId is null")), chargers)
    assert {r.users for r in nobody.collect()} == {0.0}
