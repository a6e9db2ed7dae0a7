"""Removal of passages that an earlier document has already, found by prefix-free parsing.

A rolling hash over the bytes triggers the ends of phrases: each string of ``LENGTH`` bytes belongs to the
phrase of its smallest hash, so equal strings lie in phrases with equal triggers wherever they occur. A
phrase is the text that its strings cover. Repetitive text gives few distinct phrases:

1. The dictionary: phrases are sorted by trigger, content and document. All strings of a phrase that an
   earlier document holds as a whole are repeats.
2. Only phrases that differ but agree in their trigger and the bytes on one side of it, as at the edges of a
   repeated passage, need a look inside: their bytes are brought together by trigger, their suffixes are sorted
   by their first ``LENGTH`` bytes, and all but the earliest document's are repeats.
3. The parse, which says where each phrase lies in its document, turns both into places in the texts.

Full suffix arrays of dictionary and parse would also order strings that differ; removal only needs to know
which are equal, so phrases and suffixes are sorted by hash, in as many shards as the corpus needs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import join_side, materialized, read_table, shuffle_partitions, stored
from kwhouse.llm.hashing import GOLDEN, mixed, range_hashes

LENGTH = 50  # bytes of a repeated string
TRIGGER = 16  # bytes that the rolling hash sees
CHUNK = 2_000_000  # bytes parsed at a time
ENTRIES = 1_000_000  # sent out at a time
FIRST = -(1 << 63)
SHARD = 64_000_000  # bytes of text whose phrases one task compares

#: A string or phrase: its key, a second hash, of its whole content, hashes of what lies before and after the trigger, its
#: document, where it lies there, and how far behind its start the trigger lies.
ENTRY = np.dtype(
    [("key", "<u8"), ("content", "<u8"), ("before", "<u2"), ("after", "<u2")]
    + [("doc", "<i8"), ("text", "<i8"), ("start", "<i8"), ("count", "<i8"), ("at", "<i8")]
)
PLACES = ("doc", "text", "start", "count", "at")
HASHES = ("content", "before", "after")
SPANS = "doc long, text_hash long, start long, count long"


def _smallest(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the minimum of each ``width`` neighbours lies, the first of equal ones; by doubling."""
    at, reach = np.arange(len(hashes)), 1
    while reach < width:
        step = min(reach, width - reach)
        left = hashes[:-step] <= hashes[step:]
        hashes, at = np.where(left, hashes[:-step], hashes[step:]), np.where(left, at[:-step], at[step:])
        reach += step
    return at


def parts_of(text: bytes, length: int) -> Iterator[tuple[int, bytes]]:
    """A long text in parts that share no string of ``length`` bytes, with where each begins."""
    for begin in range(0, max(len(text) - length + 1, 1), CHUNK):
        yield begin, text[begin : begin + CHUNK + length - 1]


def parse(
    texts: list[bytes], docs: np.ndarray, marks: np.ndarray, length: int = LENGTH, begins: np.ndarray | None = None
) -> np.ndarray:
    """The phrases of several texts, whose ids and marks are given, and where they begin if they are parts."""
    data = np.frombuffer(b"".join(texts) + bytes(8), np.uint8)
    sizes = np.array([len(t) for t in texts])
    ends = np.cumsum(sizes)
    total = int(ends[-1])
    strings = np.maximum(0, sizes - length + 1)
    if not strings.any():
        return np.empty(0, ENTRY)
    eight = np.ndarray((total,), "<u8", data, strides=(1,))
    rolling = mixed(eight[: total - TRIGGER + 1] * np.uint64(GOLDEN) + mixed(eight[8 : total - TRIGGER + 9]))
    owner = np.repeat(np.arange(len(texts)), strings)
    places = np.arange(len(owner)) + (ends - sizes - np.cumsum(strings) + strings)[owner]
    trigger = _smallest(rolling, length - TRIGGER + 1)[places]  # inside its string, so no two texts share one
    first = np.flatnonzero(np.diff(trigger, prepend=-1))
    trigger, start, owner = trigger[first], places[first], owner[first]
    out = np.empty(len(first), ENTRY)
    out["count"] = np.diff(np.append(first, len(places)))
    out["key"], out["start"] = rolling[trigger], start - (ends - sizes)[owner]
    out["doc"], out["text"], out["at"] = docs[owner], marks[owner], trigger - start
    if begins is not None:
        out["start"] += begins[owner]
    # a string holds all of these bytes on one side of its trigger at least
    side, after = (length - TRIGGER) // 2, trigger + TRIGGER
    for name, a, b in (
        ("content", start, start + out["count"] + length - 1),
        ("before", np.maximum(trigger - side, 0), trigger),
        ("after", after, np.minimum(after + side, total)),
    ):
        out[name] = range_hashes(data[:total], a, b).astype(ENTRY[name])
    return out


def _earliest(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``entries`` by key, content and document, and whether an earlier document has the same content.

    Frequent triggers have very many phrases, so these must agree in 64 bits of content and in their length too.
    """
    entries = entries[np.lexsort([entries[f] for f in ("doc", "count", "content", "key")])]
    new = np.logical_or.reduce([entries[f][1:] != entries[f][:-1] for f in ("key", "content", "count")])
    heads = np.flatnonzero(np.concatenate([[True], new])[: len(entries)])
    least = np.repeat(entries["doc"][heads], np.diff(np.append(heads, len(entries))))
    return entries, entries["doc"] > least


def _squeezed(entries: np.ndarray) -> bytes:
    """The places of ``entries``. Equal bytes of all numbers stand together, as the high ones are mostly zero."""
    columns = [np.diff(entries[f], prepend=0) if f in ("doc", "text") else entries[f] for f in PLACES]
    planes = [np.ascontiguousarray(c).view(np.uint8).reshape(-1, 8).T.tobytes() for c in columns]
    return zstandard.ZstdCompressor(level=1).compress(b"".join(planes))


def _restored(n: int, places: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(places), np.uint8).reshape(len(PLACES), 8, n)
    out = np.zeros(n, ENTRY)
    for name, column in zip(PLACES, planes):
        values = np.ascontiguousarray(column.T).view("<i8")[:, 0]
        out[name] = np.cumsum(values) if name in ("doc", "text") else values
    return out


def _packed(entries: np.ndarray, repeated: np.ndarray, shards: int) -> pa.RecordBatch:
    """Two rows at most for each shard: entries that need comparing, by key, and the places of others, dealt anywhere.

    In a shard, half of the key's bits tell triggers apart.
    """
    shard = np.where(repeated, mixed(entries["start"].view("<u8") + entries["doc"].view("<u8")), entries["key"]) % np.uint64(shards)
    order = np.lexsort((entries["start"], entries["doc"], repeated, shard))
    entries, repeated, shard = entries[order], repeated[order], shard[order].astype(np.int64)
    heads = np.flatnonzero(np.diff(2 * shard + repeated, prepend=-1))
    places, hashes = [], []
    for part, known in zip(np.split(entries, heads[1:]), repeated[heads]):
        places.append(_squeezed(part))
        high = (part["key"] >> np.uint64(32)).astype("<u4")
        hashes.append(None if known else b"".join(x.tobytes() for x in (high, *(part[f] for f in HASHES))))
    sizes = np.diff(np.append(heads, len(entries)))
    columns = [pa.array(shard[heads]), pa.array(sizes), pa.array(places, pa.binary()), pa.array(hashes, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, names=["shard", "n", "places", "hashes"])


def _unpacked(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    parts, marks = [], []
    for n, places, hashes in zip(*(table[c].to_pylist() for c in ("n", "places", "hashes"))):
        part, at = _restored(n, places), 4 * n
        if hashes is not None:
            part["key"] = np.frombuffer(hashes, "<u4", n)
            for name in HASHES:
                part[name] = np.frombuffer(hashes, ENTRY[name], n, at)
                at += n * ENTRY[name].itemsize
        parts.append(part)
        marks.append(np.full(n, hashes is None))
    return np.concatenate(parts), np.concatenate(marks)


def _compared_phrases(rows: DataFrame, phrases_of: Callable[[Iterator[pa.RecordBatch]], Iterator[np.ndarray]], shards: int) -> DataFrame:
    """The phrases of ``rows`` that are repeats or need a look inside, found by trigger in shards.

    What repeats within a task's own phrases is settled there, so a frequent trigger sends few.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []
        for entries in phrases_of(batches):
            waiting.append(entries)
            if sum(map(len, waiting)) >= ENTRIES:
                yield _packed(*_earliest(np.concatenate(waiting)), shards)
                waiting.clear()
        if sum(map(len, waiting)):
            yield _packed(*_earliest(np.concatenate(waiting)), shards)

    def receive(table: pa.Table) -> pa.Table:
        entries, repeated = _unpacked(table)
        compared, again = _earliest(entries[~repeated])
        entries = np.concatenate([entries[repeated], compared])
        repeated = np.concatenate([np.ones(len(entries) - len(again), bool), again])
        keep, unsure = _phrases_to_keep(entries, repeated)
        entries, unsure = entries[keep], unsure[keep]
        order = np.lexsort((entries["start"], entries["doc"]))
        entries, unsure = entries[order], unsure[order]
        columns = [pa.array(entries[f]) for f in PLACES[:4]]
        inside = [pa.array(np.where(unsure, entries[f], 0).astype(np.int64)) for f in ("at", "key")]
        return pa.table([*columns, *inside, pa.array(unsure)], names=["doc", "text_hash", "start", "count", "at", "trigger", "unsure"])

    sent = rows.mapInArrow(send, "shard long, n long, places binary, hashes binary")
    return sent.repartition(shards, "shard").groupBy("shard").applyInArrow(receive, f"{SPANS}, at long, trigger long, unsure boolean")


def _slices(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The places of several slices, one after the other."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def repeated_strings(phrases: np.ndarray, data: np.ndarray, length: int) -> np.ndarray:
    """For each string of ``phrases``, whose bytes follow each other in ``data``, whether an earlier document has it.

    Equal strings have their trigger at the same place, so those of each place are compared on their own.
    """
    counts, words = phrases["count"], np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    firsts, begins = np.cumsum(counts) - counts, np.cumsum(counts + length - 1) - counts - length + 1
    out = np.zeros(counts.sum(), bool)
    for place in range(length - TRIGGER + 1):
        inside = phrases["at"] - place
        chosen = np.flatnonzero((inside >= 0) & (inside < counts))
        inside = inside[chosen]
        strings, begin = np.zeros(len(chosen), ENTRY), begins[chosen] + inside
        one, two = np.zeros(len(chosen), np.uint64), np.ones(len(chosen), np.uint64)
        for step in (*range(0, length - 8, 8), length - 8):
            word = words[begin + step]
            one, two = mixed(one * np.uint64(GOLDEN) + word), mixed(two * np.uint64(GOLDEN) + word)
        strings["key"], strings["content"], strings["doc"], strings["start"] = one, two, phrases["doc"][chosen], firsts[chosen] + inside
        strings, again = _earliest(strings)
        out[strings["start"][again]] = True
    return out


def _compared_strings(asked: DataFrame, length: int, shards: int) -> DataFrame:
    """The repeated strings inside the phrases that ``asked`` lists with their texts, as spans.

    The phrases meet by trigger as they are: their bytes take far less room than a hash of each string.
    """
    def packed(phrases: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        sizes = phrases["count"] + length - 1
        begins = np.cumsum(sizes) - sizes
        shard = (mixed(phrases["key"]) % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((phrases["key"], shard))  # phrases of one trigger are alike, so they compress well together
        heads = np.flatnonzero(np.diff(shard[order], prepend=-1))
        rows = []
        for part in np.split(order, heads[1:]):
            texts = data[_slices(begins[part], sizes[part])].tobytes()
            rows.append((shard[part[0]], len(part), _squeezed(phrases[part]), zstandard.ZstdCompressor(level=1).compress(texts)))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary(), pa.binary()))]
        return pa.RecordBatch.from_arrays(columns, names=["shard", "n", "places", "texts"])

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            ids, hashes = batch["doc"].to_numpy(), batch["text_hash"].to_numpy()
            for i, (text, (starts, counts, ats, triggers)) in enumerate(zip(batch["text"], _span_arrays(batch["spans"], 4))):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                lots = np.cumsum(counts + length - 1) // CHUNK
                for lot in np.unique(lots):
                    here = lots == lot
                    phrases = np.zeros(here.sum(), ENTRY)
                    phrases["doc"], phrases["text"] = ids[i], hashes[i]
                    phrases["start"], phrases["count"], phrases["at"], phrases["key"] = starts[here], counts[here], ats[here], triggers[here]
                    waiting.append((phrases, data[_slices(starts[here], counts[here] + length - 1)]))
                    size += len(waiting[-1][1])
                    if size >= 8 * CHUNK:
                        yield packed(*map(np.concatenate, zip(*waiting)))
                        waiting, size = [], 0
        if waiting:
            yield packed(*map(np.concatenate, zip(*waiting)))

    def receive(table: pa.Table) -> pa.Table:
        phrases = np.concatenate([_restored(n, places) for n, places in zip(table["n"].to_pylist(), table["places"].to_pylist())])
        texts = b"".join(zstandard.ZstdDecompressor().decompress(t) for t in table["texts"].to_pylist())
        again = repeated_strings(phrases, np.frombuffer(texts, np.uint8), length)
        counts = phrases["count"]
        firsts = np.cumsum(counts) - counts
        edge = np.zeros(len(again) + 1, bool)
        edge[firsts] = edge[-1] = True  # a run of repeated strings ends with its phrase
        heads = np.flatnonzero(again & (edge[:-1] | ~np.roll(again, 1)))
        tails = np.flatnonzero(again & (edge[1:] | ~np.roll(again, -1)))
        owner = np.searchsorted(firsts, heads, "right") - 1
        columns = [phrases["doc"][owner], phrases["text"][owner], phrases["start"][owner] + heads - firsts[owner], tails - heads + 1]
        return pa.table([pa.array(c) for c in columns], names=["doc", "text_hash", "start", "count"])

    sent = asked.mapInArrow(send, "shard long, n long, places binary, texts binary")
    return sent.repartition(shards, "shard").groupBy("shard").applyInArrow(receive, SPANS)


def _elsewhere(entries: np.ndarray, *fields: str) -> np.ndarray:
    """Whether another document has an entry with the same values in ``fields``."""
    order = np.lexsort([entries[f] for f in fields])
    new = np.zeros(len(entries), bool)
    new[:1] = True
    for field in fields:
        new[1:] |= np.diff(entries[field][order].astype("<u8")) != 0
    heads = np.flatnonzero(new)
    docs, out = entries["doc"][order], np.zeros(len(entries), bool)
    if len(heads):
        several = np.minimum.reduceat(docs, heads) < np.maximum.reduceat(docs, heads)
        out[order] = np.repeat(several, np.diff(np.append(heads, len(entries))))
    return out


def _phrases_to_keep(entries: np.ndarray, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Repeats, and phrases that may have strings in common with a different phrase of another document."""
    unsure = np.zeros(len(entries), bool)
    rest = entries[~repeated]  # one document for each phrase
    unsure[~repeated] = _elsewhere(rest, "key", "before") | _elsewhere(rest, "key", "after")
    return repeated | unsure, unsure


def _with_spans(docs: DataFrame, spans: DataFrame, how: str, *more: str) -> DataFrame:
    """``docs`` with the list of their ``spans``, by id and text, so that rows with equal ids keep apart."""
    lists = spans.groupBy("doc", "text_hash").agg(F.collect_list(F.struct("start", "count", *more)).alias("spans"))
    lists = lists.withColumnsRenamed({"doc": "_doc", "text_hash": "_hash"})
    return docs.join(lists, (F.col("doc") == F.col("_doc")) & (F.col("text_hash") == F.col("_hash")), how).drop("_doc", "_hash")


def _span_arrays(column: pa.Array, fields: int = 2) -> Iterator[list[np.ndarray]]:
    for spans in column:
        values = spans.values
        yield [np.zeros(0, int) if values is None else values.field(i).to_numpy() for i in range(fields)]


def remove_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (binary) for each row of ``docs(doc_id, text)``.

    Removed is each byte covered by a string of ``length`` bytes (``TRIGGER`` at least) that also starts in
    a document with a smaller id, as the texts were given. Null is an empty text; a null id is smaller than
    all others. Rows with equal ids are not earlier than each other.
    """
    docs = docs.select("doc_id", F.coalesce("doc_id", F.lit(FIRST)).cast("long").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    repeated_ids = materialized(docs.groupBy("doc").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1))
    if repeated_ids.isEmpty():
        docs = docs.withColumn("text_hash", F.lit(0).cast("long"))
    else:
        docs = join_side(docs, repeated_ids, "doc", F.xxhash64("text"))
        docs = docs.withColumn("text_hash", F.when(F.col("rows") > 1, F.xxhash64("text")).otherwise(0)).drop("rows")

    def parsed(parts: list[tuple[bytes, int, int]], ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        texts, rows, begins = zip(*parts)
        rows = np.array(rows)
        return parse(list(texts), ids[rows], hashes[rows], length, np.array(begins))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            ids, hashes = batch["doc"].to_numpy(), batch["text_hash"].to_numpy()
            waiting, size = [], 0
            for i, text in enumerate(batch["text"]):
                for begin, part in parts_of(text.as_py().encode(), length):
                    waiting.append((part, i, begin))
                    size += len(part)
                    if size >= CHUNK:
                        yield parsed(waiting, ids, hashes)
                        waiting, size = [], 0
            if waiting:
                yield parsed(waiting, ids, hashes)

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(shuffle_partitions(docs.sparkSession), size // SHARD)
    found = stored(_compared_phrases(docs.select("doc", "text_hash", "text"), phrases, shards), "phrases")
    asked = _with_spans(docs, found.where("unsure"), "inner", "at", "trigger").select("doc", "text_hash", "text", "spans")
    inside = stored(_compared_strings(asked, length, shards), "strings")
    spans = found.where("not unsure").select(*inside.columns).unionByName(inside)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, (starts, counts) in zip(batch["text"], _span_arrays(batch["spans"])):
                data = text.as_py().encode()
                order = np.argsort(starts)
                reached = np.maximum.accumulate((starts + counts + length - 1)[order])
                heads = np.flatnonzero(starts[order] > np.concatenate([[-1], reached[:-1]])[: len(starts)])  # of removed runs
                begins, ends = starts[order][heads], reached[np.append(heads[1:], len(starts)) - 1] if len(heads) else heads
                kept = b"".join(data[a:b] for a, b in zip([0, *ends], [*begins, len(data)]))
                out.append((len(data), len(data) - len(kept), len(heads), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            if out:
                yield pa.RecordBatch.from_arrays([batch["doc_id"], *columns], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    cleaned = _with_spans(docs, spans, "left").select("doc_id", "text", "spans")
    return cleaned.mapInArrow(cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier ones hold already, and a checksum of what stays."""
    cleaned = remove_repeats(read_table(spark, folder, "documents", "doc_id text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
