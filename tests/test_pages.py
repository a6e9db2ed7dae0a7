"""Cursor chains, stop rules, per-parent requests and envelope decoding with a transport double."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import types as T

from kwhouse.plans.pipelines import next_requests
from kwhouse.sources.pages import decode_children, decode_pages, fetch_children, fetch_pages, update_requests
from tests.rows import feed, systems

RECORD = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])


class Pages:
    """Answers from a fixed dict of (feed, tenant, cursor) -> response; made-up pages for the test."""

    def __init__(self, pages):
        self.pages = pages

    def __call__(self, feed, tenant, params, cursor):
        if "parent_id" in params:
            if params["parent_id"] == 13:
                raise ConnectionError("timeout")
            return {"data": [{"id": params["parent_id"] * 10 + i, "name": f"c{i}"} for i in range(2)]}
        return self.pages.get((feed, tenant, cursor), {"data": [], "meta": {"next_cursor": None}})


CHAIN = {
    ("partners", "A", "null"): {"data": [{"id": 1, "name": "a"}, {"id": 2, "name": "b"}], "meta": {"next_cursor": "c2"}},
    ("partners", "A", "c2"): {"data": [{"id": 3, "name": "c"}], "meta": {"next_cursor": "c3"}},
    ("partners", "A", "c3"): {"data": [], "meta": {"next_cursor": "c4"}},
    ("partners", "A", "c4"): {"data": [{"id": 99, "name": "never"}], "meta": {"next_cursor": None}},
    ("locations", "A", "null"): {"data": [], "meta": {"next_cursor": "l2"}},
    ("locations", "A", "l2"): {"data": [{"id": 7, "name": "x", "extra": 1}], "meta": {"next_cursor": ""}},
    ("downtime_events", "A", None): {"data": [{"id": 5, "name": "d"}], "meta": {"next_cursor": None}},
}


def requests(spark, feeds):
    return spark.createDataFrame([(f, "A") for f in feeds], "feed string, source_system string")


def test_chains_follow_cursors_and_stop(spark):
    pages = fetch_pages(requests(spark, ["partners", "locations", "downtime_events"]), Pages(CHAIN))
    got = sorted((r["feed"], r["page_no"], r["cursor"]) for r in pages.collect())
    assert got == [
        ("downtime_events", 0, None),
        ("locations", 0, "null"), ("locations", 1, "l2"),
        ("partners", 0, "null"), ("partners", 1, "c2"), ("partners", 2, "c3"),
    ]


def test_decode_keeps_arrival_positions(spark):
    pages = fetch_pages(requests(spark, ["partners", "locations"]), Pages(CHAIN))
    rows = decode_pages(pages, RECORD).collect()
    got = sorted((r["id"], r["name"], r["page_no"], r["page_pos"]) for r in rows)
    assert got == [(1, "a", 0, 0), (2, "b", 0, 1), (3, "c", 1, 0), (7, "x", 1, 0)]


def test_children_tag_parent_and_keep_errors(spark):
    parents = spark.createDataFrame([(11, "A"), (12, "A"), (13, "A")], "parent_id long, source_system string")
    children = fetch_children(parents, "evses", Pages({}))
    errors = [r["parent_id"] for r in children.collect() if r["error"]]
    assert errors == [13]
    rows = decode_children(children, RECORD, "charge_point_id").collect()
    assert sorted((r["id"], r["charge_point_id"]) for r in rows) == [(110, 11), (111, 11), (120, 12), (121, 12)]
    assert json.loads(children.where("parent_id = 11").first()["body"])["data"][0]["id"] == 110


def test_request_parameters_reach_the_transport(spark):
    class Recorder:
        """Records the parameters of each call; made-up responses for the test."""

        def __call__(self, feed, tenant, params, cursor):
            return {"data": [{"id": 1, "name": json.dumps(params, sort_keys=True)}], "meta": {"next_cursor": None}}

    reqs = spark.createDataFrame(
        [("charging_sessions", "A", '{"filter[lastUpdatedAfter]": "2024-06-01T00:00:00Z"}')],
        "feed string, source_system string, params string",
    )
    rows = decode_pages(fetch_pages(reqs, Recorder()), RECORD).collect()
    seen = [json.loads(r["name"]) for r in rows]
    assert seen == [{"filter[lastUpdatedAfter]": "2024-06-01T00:00:00Z"}]


def test_next_requests_start_at_the_resume_points(spark, tmp_path):
    tenants = systems(spark, ("A", "B"))
    at = dt.datetime(2024, 6, 1, 12, 30, tzinfo=dt.timezone.utc)
    resume = spark.createDataFrame([(2, at)], "source_system_id long, resume_at timestamp")
    (row,) = update_requests("charging_sessions", resume, tenants).collect()
    assert (row["feed"], row["source_system"]) == ("charging_sessions", "B")
    assert json.loads(row["params"]) == {"filter[lastUpdatedAfter]": "2024-06-01T12:30:00.000000Z"}
    first = next_requests(spark, tenants, str(tmp_path / "empty")).collect()
    assert len(first) == 6 and all("2022-01-01T00:00:00.000000Z" in r["params"] for r in first)


class Meters:
    """Answers with the meter readings of one session; made up for the test."""

    def __call__(self, feed, tenant, params, cursor):
        assert (feed, params["parent_id"]) == ("session_readings", 2)
        return {"data": [{"timestamp": f"2024-03-{day}T23:50:00+00:00", "energy": kwh} for day, kwh in (("01", 4.0), ("02", 9.0))]}
