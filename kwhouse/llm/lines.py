"""Line deduplication that can be extended and undone document by document.

An exact table counts, for each distinct line, the documents that hold it; documents are added to or
taken off the counts by adding or subtracting their own. The lines found in many documents also sit in
cuckoo filters, one per shard of the key space, which take single insertions and deletions as lines
cross the threshold. The filters hold a few bytes per frequent line, so texts are cleaned where they
lie, without a shuffle: a line goes if its filter knows it and it isn't one of the few rare lines that
the exact table shows to look the same to the filter.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import read_table, stored

BLANKS = b" \t\n\v\f\r"
MIN_DOCS = 10
BUCKETS = 1 << 14  # of one filter, with SLOTS fingerprints of 32 bits each
SLOTS = 4
SHARD_KEYS = 50_000  # planned lines per filter: three quarters of its slots
PART_SHARDS = 128  # filters broadcast at a time: 32 MB
MAX_MOVES = 500

_KEY = pa.schema([("high", pa.int64()), ("low", pa.int64())])


def line_key(line: bytes) -> bytes:
    """128-bit hash of a line without outer ASCII white space, A-Z lower-cased; empty for a blank line."""
    line = line.strip(BLANKS).lower()
    return xxhash.xxh3_128_digest(line) if line else b""


def _halves(digests: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


def count_lines(docs: DataFrame) -> DataFrame:
    """``high, low, n_docs``: for each distinct line that isn't blank, the number of rows of ``docs`` that hold it."""

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[bytes] = []
            for text in batch.column(0):
                found += {line_key(x) for x in (text.as_py() or "").encode().split(b"\n")} - {b""}
            both = _halves(found)
            yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], schema=_KEY)

    lines = docs.select("text").mapInArrow(keys, "high long, low long")
    return lines.groupBy("high", "low").agg(F.count(F.lit(1)).alias("n_docs"))


def add_counts(counts: DataFrame, other: DataFrame, sign: int = 1) -> DataFrame:
    """Counts after the documents behind ``other`` came (``sign`` 1) or went (-1); lines of no document go."""
    both = counts.unionByName(other.withColumn("n_docs", F.col("n_docs") * F.lit(sign)))
    return both.groupBy("high", "low").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") > 0)


def _places(high: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint and the two buckets of each key; either bucket follows from the other and the fingerprint."""
    bits = np.asarray(high).astype(np.uint64)
    mark = ((bits >> np.uint64(32)) | np.uint64(1)).astype(np.uint32)
    first = (bits & np.uint64(BUCKETS - 1)).astype(np.int64)
    return mark, first, first ^ _hop(mark)


def _hop(mark: np.ndarray) -> np.ndarray:
    return ((mark.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(40)).astype(np.int64) & (BUCKETS - 1)


class CuckooFilter:
    """A set of keys that answers "perhaps" or "no", with deletion."""

    def __init__(self, table: bytes | None = None) -> None:
        size = BUCKETS * SLOTS
        self.table = (np.zeros(size, "<u4") if table is None else np.frombuffer(table, "<u4").copy()).reshape(-1, SLOTS)

    def insert(self, high: np.ndarray) -> None:
        for mark, *pair in zip(*(x.tolist() for x in _places(high))):
            for bucket in pair:
                free = np.flatnonzero(self.table[bucket] == 0)
                if len(free):
                    self.table[bucket, free[0]] = mark
                    break
            else:
                self._push(mark, pair[0])

    def _push(self, mark: int, bucket: int) -> None:
        for move in range(MAX_MOVES):
            slot = (mark + move) % SLOTS
            mark, self.table[bucket, slot] = int(self.table[bucket, slot]), mark
            bucket ^= int(_hop(np.array([mark], np.uint32))[0])
            free = np.flatnonzero(self.table[bucket] == 0)
            if len(free):
                self.table[bucket, free[0]] = mark
                return
        raise ValueError("a line filter is full: build the filters anew from the counts")

    def delete(self, high: np.ndarray) -> None:
        """Takes out keys that were inserted before."""
        for mark, *pair in zip(*(x.tolist() for x in _places(high))):
            for bucket in pair:
                held = np.flatnonzero(self.table[bucket] == mark)
                if len(held):
                    self.table[bucket, held[0]] = 0
                    break


def _known(tables: np.ndarray, shard: np.ndarray, high: np.ndarray) -> np.ndarray:
    mark, first, second = _places(high)
    mark = mark[:, None]
    return (tables[shard, first] == mark).any(axis=1) | (tables[shard, second] == mark).any(axis=1)


def build_filters(counts: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``shard, shards, filter``: cuckoo filters of the lines found in at least ``min_docs`` documents."""
    frequent = counts.where(F.col("n_docs") >= min_docs)
    shards = frequent.count() // SHARD_KEYS + 1
    empty = counts.sparkSession.range(shards).select(F.col("id").alias("shard"), F.lit(shards).alias("shards"))
    empty = empty.withColumn("filter", F.lit(CuckooFilter().table.tobytes()))
    return update_filters(empty, frequent, frequent.limit(0))


def update_filters(filters: DataFrame, risen: DataFrame, fallen: DataFrame) -> DataFrame:
    """The filters after some lines have reached the threshold and others fell below it.

    Both tables hold ``high, low``. Each shard is changed by a task of its own.
    """
    shards = filters.select("shards").first()[0]
    changes = risen.select("high", "low", F.lit(True).alias("rises"))
    changes = changes.unionByName(fallen.select("high", "low", F.lit(False).alias("rises")))
    changes = changes.withColumn("shard", F.pmod("low", F.lit(shards)))

    def change(old: pd.DataFrame, new: pd.DataFrame) -> pd.DataFrame:
        held = CuckooFilter(old["filter"].iloc[0])
        held.delete(new["high"][~new["rises"]].to_numpy())
        held.insert(new["high"][new["rises"]].to_numpy())
        return old.assign(filter=held.table.tobytes())

    pairs = filters.groupBy("shard").cogroup(changes.groupBy("shard"))
    return pairs.applyInPandas(change, "shard long, shards long, filter binary")


def drop_lines(docs: DataFrame, counts: DataFrame, filters: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` without the lines found in ``min_docs`` documents or more, plus ``n_lines`` (before) and ``n_dropped``.

    ``counts`` must cover ``docs``. Columns of those two names are replaced; all others stay. Blank
    lines stay. A null text stays null and counts as one line; a text that loses every line is empty.
    The filters are broadcast ``PART_SHARDS`` at a time; with more of them, the texts pass several times.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    breaks = F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit("")))
    docs = docs.withColumns({"n_lines": (breaks + 1).cast("long"), "n_dropped": F.lit(0).cast("long")})
    shards = filters.select("shards").first()[0]
    at, dropped_at = docs.columns.index("text"), docs.columns.index("n_dropped")
    rare = counts.where(F.col("n_docs") < min_docs).select("high", "low")

    for first in range(0, shards, PART_SHARDS):
        part = filters.where(F.col("shard").between(first, first + PART_SHARDS - 1)).orderBy("shard").collect()
        tables = spark.sparkContext.broadcast(np.stack([CuckooFilter(r["filter"]).table for r in part]))

        def known(both: np.ndarray, first=first, tables=tables) -> np.ndarray:
            shard = both[:, 1] % shards - first
            here = (shard >= 0) & (shard < len(tables.value))
            return here & _known(tables.value, np.where(here, shard, 0), both[:, 0])

        def alike(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield batch.filter(pa.array(known(np.stack([c.to_numpy() for c in batch.columns], axis=1))))

        # one rare line in hundreds of millions: its fingerprint equals that of a frequent line
        spared = {(r["high"], r["low"]) for r in rare.mapInArrow(alike, rare.schema).collect()}

        def clean(batches: Iterator[pa.RecordBatch], known=known, spared=spared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                texts = [None if t is None else t.encode().split(b"\n") for t in batch.column(at).to_pylist()]
                keys = [line_key(x) for lines in texts for x in lines or ()]
                full = np.array([bool(k) for k in keys], bool)
                both = _halves(keys)
                gone = np.zeros(len(keys), bool)
                gone[full] = known(both)
                if spared:
                    gone[full] &= [tuple(k) not in spared for k in both.tolist()]
                out, n_dropped, start = [], batch.column(dropped_at).to_pylist(), 0
                for i, lines in enumerate(texts):
                    here = gone[start : start + len(lines or ())]
                    start += len(here)
                    if here.any():
                        lines = [x for x, g in zip(lines, here) if not g]
                        n_dropped[i] += int(here.sum())
                    out.append(None if lines is None else b"\n".join(lines).decode())
                columns = list(batch.columns)
                columns[at] = pa.array(out, batch.schema.field(at).type)
                columns[dropped_at] = pa.array(n_dropped, pa.int64())
                yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

        docs = docs.mapInArrow(clean, docs.schema)
        if first + PART_SHARDS < shards:
            docs = stored(docs, "lines")
    return docs


def without_frequent_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` cleaned by the counts of their own lines (see ``drop_lines``)."""
    counts = stored(count_lines(docs), "line-counts")
    return drop_lines(docs, counts, stored(build_filters(counts, min_docs), "line-filters"), min_docs)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Number of lines of each document, how many go, and a checksum of the text that stays."""
    cleaned = without_frequent_lines(read_table(spark, folder, "documents", "doc_id text"))
    checksum = F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", checksum)
