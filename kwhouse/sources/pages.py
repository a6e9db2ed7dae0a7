"""Vendor API pages: following cursor chains, per-parent child requests, decoding envelopes.

A list feed answers with ``{"data": [...], "meta": {"next_cursor": ...}}``. Fetching is a
job from a table of requests to a table of pages: each request row is one cursor chain
(one feed of one tenant), chains are spread over tasks with ``mapInPandas`` and each chain
is followed serially inside its task, passing each page on as it arrives. The HTTP client is a
caller-supplied ``transport`` callable, so the same job runs against the live API, a
recorded folder of responses or a test double.

Decoding is pure Spark: ``from_json`` with the feed's declared record schema, then
``posexplode`` of ``data`` keeps the position in the page as part of the arrival order.
``land_pages`` stores the decoded records as the feed tables that the loads read.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwhouse.schemas import FEEDS, RECORDS

Transport = Callable[[str, str, dict, "str | None"], dict]

PAGE_ROWS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("page_no", T.LongType()),
        T.StructField("cursor", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

LIST_FEEDS = (
    "partners", "user_groups", "user_accounts", "locations", "charge_points",
    "charging_sessions", "authorizations", "downtime_events",
)

UPDATED_AFTER = "filter[lastUpdatedAfter]"  # the API's name for the bound of an incremental request

# Feeds whose chain also stops on an empty page, and the feed whose first call sends no cursor.
STOP_ON_EMPTY = ("partners", "charging_sessions", "authorizations", "downtime_events")
NO_FIRST_CURSOR = ("downtime_events",)


def envelope_schema(record: T.StructType) -> T.StructType:
    """Schema of one list-feed response."""
    return T.StructType(
        [
            T.StructField("data", T.ArrayType(record)),
            T.StructField("meta", T.StructType([T.StructField("next_cursor", T.StringType())])),
        ]
    )


def _follow(transport: Transport, feed: str, tenant: str, params: dict) -> Iterator[tuple]:
    cursor: str | None = None if feed in NO_FIRST_CURSOR else "null"
    page_no = 0
    while True:
        response = transport(feed, tenant, params, cursor)
        body = json.dumps(response, separators=(",", ":"))
        yield (feed, tenant, page_no, cursor, body, pd.Timestamp.now(tz="UTC"))
        nxt = (response.get("meta") or {}).get("next_cursor")
        page_no += 1
        if not nxt or nxt == "null":
            return
        if feed in STOP_ON_EMPTY and not response.get("data"):
            return
        cursor = nxt


def fetch_pages(
    requests: DataFrame,
    transport: Transport,
    parallelism: int | None = None,
) -> DataFrame:
    """One row per fetched page: ``feed, source_system, page_no, cursor, body`` (JSON text) and ``fetched_at``.

    ``requests`` has ``feed``, ``source_system`` and optional ``params`` (JSON object text,
    e.g. an updated-after bound). Chains run in parallel; one chain is serial by nature.
    """
    has_params = "params" in requests.columns
    cols = ["feed", "source_system"] + (["params"] if has_params else [])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for rec in pdf.itertuples(index=False):
                params = json.loads(rec.params) if has_params and rec.params else {}
                for page in _follow(transport, rec.feed, rec.source_system, params):
                    yield pd.DataFrame([page], columns=PAGE_ROWS.names)

    n = parallelism or requests.sparkSession.sparkContext.defaultParallelism
    return requests.select(*cols).repartition(n, "feed", "source_system").mapInPandas(run, PAGE_ROWS)


def decode_pages(pages: DataFrame, record: T.StructType) -> DataFrame:
    """One row per element of each page's ``data``, with ``fetched_at``, ``page_no`` and ``page_pos``.

    A page without ``data`` gives no rows. Record fields come from the declared schema;
    fields the response lacks are null and unknown fields are ignored.
    """
    parsed = pages.select(
        "source_system", "fetched_at", "page_no", F.from_json("body", envelope_schema(record)).alias("_page")
    )
    exploded = parsed.select(
        "source_system", "fetched_at", "page_no", F.posexplode(F.col("_page.data")).alias("page_pos", "_rec")
    )
    return exploded.select(
        *[F.col("_rec").getField(f.name).alias(f.name) for f in record.fields],
        "source_system", "fetched_at", "page_no", F.col("page_pos").cast("int").alias("page_pos"),
    )


def land_pages(pages: DataFrame, base: str) -> None:
    """Appends the records of ``pages`` to the feed tables below ``base``, one table per list feed.

    ``pages`` is read once per feed, so store what ``fetch_pages`` returns before landing it. Landing
    a page twice does no harm: the loads keep one row per record and version.
    """
    for feed in LIST_FEEDS:
        rows = decode_pages(pages.where(F.col("feed") == feed), RECORDS[feed])
        rows.select(*FEEDS[feed].names).write.mode("append").parquet(f"{base.rstrip('/')}/{feed}.parquet")


def update_requests(feed: str, resume: DataFrame, systems: DataFrame) -> DataFrame:
    """Requests for what changed in ``feed`` after each tenant's resume point, as ``fetch_pages`` takes them.

    ``resume`` holds ``source_system_id, resume_at``.
    """
    tenants = systems.select(F.col("id").alias("source_system_id"), F.col("source_name").alias("source_system"))
    written = F.to_json(
        F.create_map(F.lit(UPDATED_AFTER), F.col("resume_at")),
        {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"},
    )
    return resume.join(F.broadcast(tenants), "source_system_id").select(
        F.lit(feed).alias("feed"), "source_system", written.alias("params")
    )


CHILD_ROWS = T.StructType(
    [
        T.StructField("feed", T.StringType()),
        T.StructField("source_system", T.StringType()),
        T.StructField("parent_id", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
    ]
)


def fetch_children(
    parents: DataFrame,
    feed: str,
    transport: Transport,
    parallelism: int | None = None,
) -> DataFrame:
    """One unpaginated request per parent row (``parent_id``, ``source_system``).

    Returns ``feed, source_system, parent_id, body, error``: a failed request becomes a row
    with its error text instead of silently dropping the other parents' results.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out: list[tuple[Any, ...]] = []
            for rec in pdf.itertuples(index=False):
                try:
                    body = transport(feed, rec.source_system, {"parent_id": int(rec.parent_id)}, None)
                    out.append((feed, rec.source_system, int(rec.parent_id), json.dumps(body, separators=(",", ":")), None))
                except Exception as exc:  # the error is kept as data, per parent
                    out.append((feed, rec.source_system, int(rec.parent_id), None, f"{type(exc).__name__}: {exc}"))
            yield pd.DataFrame(out, columns=[f.name for f in CHILD_ROWS.fields])

    n = parallelism or parents.sparkSession.sparkContext.defaultParallelism
    return (
        parents.select("parent_id", "source_system")
        .repartition(n, "source_system", "parent_id")
        .mapInPandas(run, CHILD_ROWS)
    )


def decode_children(children: DataFrame, record: T.StructType, parent_column: str) -> DataFrame:
    """Child records of each response's ``data``, tagged with the parent id as ``parent_column``."""
    parsed = children.where(F.col("error").isNull()).select(
        "source_system", "parent_id", F.from_json("body", envelope_schema(record)).alias("_page")
    )
    exploded = parsed.select("source_system", "parent_id", F.posexplode(F.col("_page.data")).alias("page_pos", "_rec"))
    return exploded.select(
        *[F.col("_rec").getField(f.name).alias(f.name) for f in record.fields if f.name != parent_column],
        F.col("parent_id").alias(parent_column),
        "source_system",
        F.col("page_pos").cast("int").alias("page_pos"),
    )


def land_children(children: DataFrame, feed: str, base: str, parent_column: str) -> None:
    """Appends the records of ``fetch_children`` to the feed table below ``base``; each request is one page.

    ``children`` is best stored first: its failed requests, which are left out here, can then be asked again.
    Landing a response twice does no harm.
    """
    rows = decode_children(children, RECORDS[feed], parent_column)
    landed = rows.withColumns({"fetched_at": F.current_timestamp(), "page_no": F.col(parent_column)})
    landed.select(*FEEDS[feed].names).write.mode("append").parquet(f"{base.rstrip('/')}/{feed}.parquet")
