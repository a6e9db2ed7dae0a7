"""Missing keys are explained, and deleted accounts leave no personal data behind."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from kwhouse.plans.pipelines import load_authorizations, load_sessions, load_users
from kwhouse.plans.upkeep import REFERENCES, erase_deleted_users, key_audit, missing_keys
from kwhouse.schemas import FEEDS, LOOKUPS
from kwhouse.sources.feeds import Feeds
from kwhouse.sources.warehouse import Warehouse
from tests.rows import feed, systems

TABLES = ["users", "user_group", "user_group_user", "authorizations_history", "ev_charger_session", "ev_charger_session_daily"]


def test_missing_keys_tell_what_the_vendor_gave(spark):
    # made up for the test: raw charger ids as the vendor writes them, and the key that the warehouse found
    raw = [("7", 1), ("[7, 8]", 1), ("9.0", None), ("9", None), ("0", None), ("[]", None), (None, None), ("charger", None)]
    records = feed(spark, "authorizations", [{"id": i, "chargePointId": r, "status": r} for i, (r, _) in enumerate(raw)])
    stored = spark.createDataFrame([(i, 1, k, k) for i, (_, k) in enumerate(raw)], "source_id long, source_system_id long, charger_id long, status long")
    columns = {"charger_id": ("chargePointId", "charge_points"), "status": ("status", None)}
    out = missing_keys(stored, records.withColumn("source_system_id", F.lit(1).cast("long")), columns)
    got = {(r.column_name, r.resolved, r.given, r.vendor_id): r.n for r in out.collect()}
    assert got == {
        ("charger_id", True, True, None): 2, ("charger_id", False, True, 9): 2, ("charger_id", False, False, None): 4,
        ("status", True, True, None): 2, ("status", False, True, None): 5, ("status", False, False, None): 1,
    }


def test_deleted_accounts_are_erased_everywhere(spark, data_root, tmp_path):
    for name in [*FEEDS, *LOOKUPS]:
        rows = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        if name == "user_accounts":  # two thirds of all accounts are deleted, for this test only
            status = ["Deleted" if i % 3 else "active" for i in rows["id"].to_pylist()]
            rows = rows.set_column(rows.column_names.index("status"), "status", pa.array(status, rows.schema.field("status").type))
        pq.write_table(rows, tmp_path / f"{name}.parquet")
    base, root = str(tmp_path), str(tmp_path / "warehouse")
    wh = Warehouse(spark, root)

    def load_and_erase():
        for load in (load_users, load_authorizations, load_sessions):
            load(spark, base, root)
        before = {t: wh.read(t).toPandas() for t in TABLES}
        report = erase_deleted_users(spark, base, root).toPandas()
        return before, report, {t: wh.read(t).toPandas() for t in TABLES}

    before, report, after = load_and_erase()
    users = before["users"]
    gone = users[users["source_id"] % 3 != 0]
    assert len(report) == len(gone) and report[["memberships", "authorizations", "sessions"]].sum().min() > 0
    ids, owners = set(gone["id"]), set(zip(gone["source_id"], gone["source_system_id"]))
    keys = {"users": "id", "authorizations_history": "id", "ev_charger_session": "id", "ev_charger_session_daily": "id"}
    cleared = {
        "users": (["email", "first_name", "last_name"], lambda r: r["id"] in ids),
        "authorizations_history": (["user_id", "card_id"], lambda r: r["user_id"] in ids),
        "ev_charger_session": (["user_id"], lambda r: (r["user_id"], r["source_system_id"]) in owners),
        "ev_charger_session_daily": ([], lambda r: False),
    }
    for table, (columns, names_one) in cleared.items():
        wanted = before[table].set_index(keys[table]).sort_index()
        wanted.loc[before[table].set_index(keys[table]).sort_index().reset_index().apply(names_one, axis=1).to_numpy(), columns] = None
        got = after[table].set_index(keys[table]).sort_index()
        assert wanted.astype(object).where(wanted.notna(), None).equals(got.astype(object).where(got.notna(), None)), table
    links = before["user_group_user"]
    assert len(after["user_group_user"]) == (~links["user_id"].isin(ids)).sum() == len(links) - report["memberships"].sum()
    assert len(after["user_group"]) == len(before["user_group"])

    again = load_and_erase()[2]  # the feeds still hold the data, so it comes back and goes again
    assert {t: sorted(map(str, x.to_numpy().tolist())) for t, x in again.items()} == {
        t: sorted(map(str, x.to_numpy().tolist())) for t, x in after.items()
    }


def test_a_band_can_be_emptied(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.write_bands("links", spark.range(3), F.lit("all"))
    wh.empty_band("links", "all")
    assert wh.read("links").count() == 0
    wh.write_bands("links", spark.range(2), F.lit("all"))
    assert wh.read("links").count() == 2


def test_audit_tells_records_without_a_row_from_unknown_ones(spark, tmp_path):
    # made up for the test: location 1 is in the warehouse, 2 has landed only, 3 never did
    base, wh = str(tmp_path / "feeds"), Warehouse(spark, str(tmp_path / "warehouse"))
    landed = {
        "charge_points": [{"id": i, "locationId": at, "status": "on"} for i, at in enumerate([1, 2, 3, 0, None, 2])],
        "locations": [{"id": 1}, {"id": 2}, {"id": 2}],
    }
    for name in FEEDS:
        feed(spark, name, landed.get(name, [])).write.parquet(f"{base}/{name}.parquet")
    systems(spark).write.parquet(f"{base}/source_systems.parquet")
    for table, (_, columns) in REFERENCES.items():
        keys = ", ".join(f"{c} long" for c in columns)
        rows = [(i, 1, 5 if i == 0 else None, None, 8, None, None) for i in range(6)] if table == "ev_charger" else []
        stored = spark.createDataFrame(rows, f"source_id long, source_system_id long, {keys}")
        wh.write_bands(table, stored.withColumn("start_date", F.current_timestamp()), F.lit("all"))
    out = {r.column_name: tuple(r)[3:] for r in key_audit(Feeds(spark, base), wh).collect()}
    assert out == {
        "local": (6, 1, 2, 2, 1), "partner": (6, 0, 6, 0, 0), "status": (6, 6, 0, 0, 0),
        "status_connectivity": (6, 0, 6, 0, 0), "status_hardware": (6, 0, 6, 0, 0),
    }
