"""Groups of documents whose sets of word n-grams are linked by a Jaccard similarity.

1. Equal sets become one. Each distinct set is dealt into more parts than two similar sets can differ
   in, so similar sets have whole parts in common; parts are compared by hash.
2. Sets with a common part are gathered (their connected components), far fewer than the whole corpus.
3. Inside a gathered group, inverted lists hold the sets in order of size, so that each list is entered
   where sizes begin to fit and left where they end. The overlaps of a set that is similar to one just
   answered are that one's overlaps, corrected by the few n-grams in which the two differ. Sets already
   linked need no more answers. Large groups are split into blocks, and every pair of blocks has a task.

Parts that are empty or too small to tell sets apart are left out where enough others remain. Small sets have
few parts. Those that could lose all common parts in this way are compared by their first n-grams in hash order
as well: so many that two similar sets can't differ in all of them.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from functools import cache
from math import exp, factorial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhouse.llm.common import materialized, read_table, stored
from kwhouse.llm.hashing import GOLDEN, mixed, shingle_hashes
from kwhouse.operators.graph import components

WIDTH, PERCENT = 5, 80  # words in an n-gram; least similarity
SPARE = 3  # parts beyond the greatest number of differences
ENOUGH = 25  # common parts to expect of two sets that are only just similar
SMALL = 60  # n-grams of a set with few parts
BLOCK = 2_000_000  # n-grams of a block of sets


def ngram_set(text: str | None, width: int) -> np.ndarray:
    """Sorted hashes of the distinct n-grams of a text, A-Z lower-cased."""
    return np.unique(shingle_hashes((text or "").encode().lower(), width))


def _set_id(hashes: np.ndarray) -> int | None:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63) if len(hashes) else None


@cache
def _size_class(number: int, percent: int) -> tuple[int, int, int, int]:
    """First size of a class of sizes, its number of parts, and the fewest n-grams that a part needs.

    Last, the number of parts that two similar sets of the class have in common at least, empty ones included.
    """
    step = 1.2 * 100 / percent
    first, after = int(step**number), int(step ** (number + 1))
    differences = after * (100 - percent) // percent
    parts = differences + SPARE
    common = first * (percent / 100) ** 2 / parts  # n-grams of a part that two similar sets share, at least
    untouched = parts * (1 - 1 / parts) ** differences
    least, share = 1, 1 - exp(-common)
    while common < 100:
        share -= exp(-common) * common**least / factorial(least)
        if untouched * share < ENOUGH:
            break
        least += 1
    return first, parts, least, parts - 2 * (after - 1) * (100 - percent) // (100 + percent)


def part_keys(hashes: np.ndarray, percent: int) -> np.ndarray:
    """A key for each part of a set; sets of a similarity of ``percent`` or more have keys in common."""
    size = len(hashes)
    if size * (100 - percent) < percent:
        return hashes[:0]  # too small to differ in anything
    number = 0
    while _size_class(number + 1, percent)[0] <= size:
        number += 1
    numbers = [number]
    if size * 100 >= _size_class(number + 1, percent)[0] * percent:
        numbers.append(number + 1)  # similar sets may be of the next class
    keys = []
    for number in numbers:
        first, parts, least, common = _size_class(number, percent)
        part = (hashes % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        starts = np.flatnonzero(np.diff(part[order], prepend=-1))
        sums = np.add.reduceat(mixed(hashes[order] + np.uint64(GOLDEN)), starts)
        full = np.diff(np.append(starts, size)) >= least
        label = part[order][starts].astype(np.uint64) * np.uint64(64) + np.uint64(number)
        keys.append(mixed(sums + mixed(label))[full])
        if first < SMALL and parts - np.count_nonzero(full) >= common:  # all common parts may be left out
            some = hashes[: size - -(-size * percent // 100) + 1]
            keys.append(mixed(some + mixed(np.array([parts * 64 + number], np.uint64))))
    return np.concatenate(keys)


def _first_keys(sets: list[np.ndarray], nodes: list[int | None], percent: int) -> tuple[pa.Array, pa.Array]:
    """For each set the keys that no set before it has, and the first sets that have its other keys.

    So a key that very many sets have leaves each batch of rows only once.
    """
    fresh = {node: s for node, s in zip(reversed(nodes), reversed(sets))}  # copies of a set add nothing
    places = {node: i for i, node in reversed(list(enumerate(nodes)))}
    order = sorted(fresh, key=places.__getitem__)
    keys = [part_keys(fresh[node], percent) for node in order]
    owner = np.repeat(np.arange(len(order)), [len(k) for k in keys])
    _, first, same = np.unique(np.concatenate([*keys, np.zeros(0, np.uint64)]), return_index=True, return_inverse=True)
    holder = owner[first][same]
    own: list[np.ndarray | None] = [None] * len(sets)
    met: list[list[int] | None] = [None] * len(sets)
    ends = np.cumsum([len(k) for k in keys])
    for i, (node, k, end) in enumerate(zip(order, keys, ends)):
        holders = holder[end - len(k) : end]
        own[places[node]] = k[holders == i].view(np.int64)
        met[places[node]] = [order[h] for h in np.unique(holders[holders != i])]
    return pa.array(own, pa.list_(pa.int64())), pa.array(met, pa.list_(pa.int64()))


def linked_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the number of the first set that links connect it with."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    n = len(sets)
    vocabulary, tokens = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    ends = np.cumsum(sizes)
    own = [tokens[e - s : e] for s, e in zip(sizes, ends)]
    lists = np.sort(tokens * n + np.repeat(np.arange(n), sizes))  # by n-gram, then by size of the set
    waiting = np.ones(n, bool)
    label = np.arange(n)

    def overlaps(some: np.ndarray, low: int, high: int) -> np.ndarray:
        starts, stops = np.searchsorted(lists, some * n + low), np.searchsorted(lists, some * n + high)
        lengths = stops - starts
        at = np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        return np.bincount(lists[at] % n - low, minlength=high - low)

    def fitting(size: int, times: int) -> tuple[int, int]:
        """Positions of the sets whose size is within the similarity, ``times`` over."""
        reach = (percent / 100) ** times
        return np.searchsorted(sizes, size * reach - 1e-6), np.searchsorted(sizes, size / reach + 1e-6, side="right")

    for root in range(n):
        if not waiting[root]:
            continue
        waiting[root] = False
        queue = deque([(root, None)])
        while queue:
            i, near = queue.popleft()
            low, high = fitting(sizes[i], 1)
            if not waiting[low:high].any():
                continue
            if near is None:
                wide, end = fitting(sizes[i], 2)
                common = overlaps(own[i], wide, end)
                base = (i, wide, end, common)
            else:  # from the answers of a similar set
                j, wide, end, common = near
                common = common + overlaps(np.setdiff1d(own[i], own[j], True), wide, end)
                common -= overlaps(np.setdiff1d(own[j], own[i], True), wide, end)
                base = None
            union = sizes[i] + sizes[wide:end] - common
            found = wide + np.flatnonzero((100 * common >= percent * union) & waiting[wide:end])
            waiting[found] = False
            label[found] = root
            queue.extend((int(f), base) for f in found)
    out = np.empty(n, np.int64)
    out[order] = order[label]
    return out


def _links(members: DataFrame, width: int, percent: int) -> DataFrame:
    """``node, other``: the links inside each task's group of texts, as a star for each connected part."""

    def link(table: pa.Table) -> pa.Table:
        sets = {_set_id(s): s for s in (ngram_set(t, width) for t in table["text"].to_pylist())}
        nodes = np.array(list(sets), np.int64)
        label = linked_sets(list(sets.values()), percent)
        linked = label != np.arange(len(nodes))
        return pa.table({"node": nodes[linked], "other": nodes[label[linked]]})

    return members.groupBy("group", "one", "two").applyInArrow(link, "node long, other long")


def similar_groups(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row: links join sets with 100 * common >= percent * union.

    The component's id is the smallest ``doc_id`` in it. A text of fewer than ``width`` words is one
    n-gram; a text without words, or null, has none and stays alone. Rows with a repeated or null id are
    documents of their own.
    """
    return _grouped(docs, width, percent).select("doc_id", "n_shingles", "component_id")


def _least_row() -> tuple[Column, Column]:
    """Smallest id of a group, null only if all are, and the text of a row that has it."""
    copy = F.coalesce(F.min_by("copy", "doc_id"), F.min("copy"))
    return F.min("doc_id").alias("doc_id"), copy.alias("copy")


def _grouped(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """``similar_groups`` with a hash of each row's text, ``copy``, and a number for its group, null without words."""
    docs = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("copy"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [ngram_set(t.as_py(), width) for t in batch.column(2)]
            nodes = [_set_id(s) for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            columns = [batch.column(0), batch.column(1), pa.array(nodes, pa.int64()), sizes, *_first_keys(sets, nodes, percent)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "copy", "node", "n_shingles", "keys", "met"])

    kept = "doc_id long, copy long, node long, n_shingles long, keys array<long>, met array<long>"
    sketches = stored(docs.mapInArrow(sketch, kept), "sets")
    sets = sketches.where("node is not null").groupBy("node")
    sets = materialized(sets.agg(*_least_row(), F.first("n_shingles").alias("n_shingles")))

    parts = sketches.select("node", F.explode("keys").alias("key"))
    met = parts.select("node", F.min("node").over(Window.partitionBy("key")).alias("other"))
    met = met.unionByName(sketches.select("node", F.explode("met").alias("other")))
    met = materialized(met.where(F.col("node") != F.col("other")).distinct())
    gathered = materialized(components(met))

    members = sets.join(gathered, "node")
    volume = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK).alias("blocks"))
    members = members.join(volume, "root").withColumn("own", F.pmod(F.xxhash64("node"), F.col("blocks")))
    members = members.withColumn("against", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select(
        F.col("doc_id").alias("member"),
        F.col("copy").alias("member_copy"),
        F.col("root").alias("group"),
        F.least("own", "against").alias("one"),
        F.greatest("own", "against").alias("two"),
    )
    same = docs["doc_id"].eqNullSafe(members["member"]) & (docs["copy"] == members["member_copy"])
    texts = docs.join(members, same).select("text", "group", "one", "two")
    roots = components(materialized(_links(texts, width, percent)))

    named = sets.select("node", F.col("doc_id").alias("least")).join(roots, "node", "left")
    named = materialized(named.select("node", "least", F.coalesce("root", "node").alias("root")))
    smallest = named.groupBy("root").agg(F.min("least").alias("component_id"))
    named = materialized(named.join(smallest, "root").select("node", "root", "component_id"))
    out = sketches.select("doc_id", "copy", "node", "n_shingles").join(named, "node", "left")
    return out.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def one_of_each_group(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """One row of each group, that with the smallest id, all columns of ``docs`` kept.

    Documents without words stay. Rows that repeat both id and text count once. Null ids come last.
    """
    groups = _grouped(docs, width, percent)
    chosen = groups.where("root is not null").groupBy("root").agg(*_least_row()).drop("root")
    chosen = chosen.unionByName(groups.where("root is null").select("doc_id", "copy")).toDF("_kept", "_kept_copy")
    rows = docs.withColumn("_copy", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(chosen["_kept"]) & (rows["_copy"] == chosen["_kept_copy"])
    return rows.join(chosen, same, "left_semi").dropDuplicates(["doc_id", "_copy"]).drop("_copy")


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word runs."""
    return similar_groups(read_table(spark, folder, "documents", "doc_id text"), width=3, percent=90)
