"""Reversed ranked search: the queries are indexed, and the documents stream past them.

The index lists, for each term, the items that ask for it. It is built for a bounded lot of items at a time and
broadcast. Each document's term counts are looked up in it once, and every task keeps the best documents of
each item seen so far; these short lists are merged in the end. No document is ever indexed or sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhouse.llm.common import read_table, stored
from kwhouse.llm.hashing import range_hashes

BEST = 20
LOT = 4_000_000  # terms of the items that are searched for at once
CELLS = 200_000  # scores that a task holds at once
SCALE, HALF, LENGTH_PART = 1_000_000_000, 12, 25  # of the score, in whole numbers
LETTER = np.array([chr(b).isalnum() if b < 128 else True for b in range(256)])


def term_counts(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct terms of a text, and how often it has each.

    Terms are runs of ASCII letters, digits and any characters beyond ASCII; A-Z is lower-cased.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], LETTER[data], [False]]).astype(np.int8)))
    return np.unique(range_hashes(data, edges[::2], edges[1::2]), return_counts=True)


class ItemIndex:
    """For each term of a lot of items, the items that have it and how often."""

    def __init__(self, items: list[tuple[int, np.ndarray, np.ndarray]]):
        self.items = np.array([i for i, _, _ in items], np.int64)
        sizes = [len(terms) for _, terms, _ in items]
        terms = np.concatenate([np.zeros(0, np.uint64), *[t for _, t, _ in items]])
        order = np.argsort(terms, kind="stable")
        self.terms, first = np.unique(terms[order], return_index=True)
        self.bounds = np.append(first, len(terms))
        self.places = np.repeat(np.arange(len(items)), sizes)[order]
        self.times = np.concatenate([np.zeros(0, np.int64), *[n for _, _, n in items]])[order]
        self.weights = np.zeros(len(self.terms), np.int64)

    def find(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``terms``, sorted, the items have: their numbers in the index, and their places in ``terms``."""
        at = np.searchsorted(self.terms, terms)
        at[at == len(self.terms)] = 0
        known = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else np.zeros(0, np.int64)
        return at[known], known

    def scores(self, document: np.ndarray, term: np.ndarray, part: np.ndarray, documents: int) -> np.ndarray:
        """Scores of ``documents`` by item, from the part that each term of each document adds."""
        sizes = self.bounds[term + 1] - self.bounds[term]
        at = np.repeat(self.bounds[term] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        total = np.zeros(documents * len(self.items), np.int64)
        np.add.at(total, np.repeat(document, sizes) * len(self.items) + self.places[at], np.repeat(part, sizes) * self.times[at])
        return total.reshape(documents, len(self.items))


class BestDocuments:
    """The highest scores of each item so far; equal scores go to the smaller id."""

    def __init__(self, items: int, best: int):
        self.best = best
        self.rows = np.zeros((3, 0), np.int64)  # item, score, document
        self.least = np.ones(items, np.int64)  # a score has to reach this

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        document, item = np.nonzero(scores >= self.least)
        rows = np.concatenate([self.rows, np.stack([item, scores[document, item], ids[document]])], axis=1)
        rows = rows[:, np.lexsort([rows[2], -rows[1], rows[0]])]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows = rows[:, rank < self.best]
        full = self.rows[:, rank[rank < self.best] == self.best - 1]
        self.least[full[0]] = full[1]


def _lots(items: DataFrame, size: int) -> Iterator[ItemIndex]:
    """Indexes of ``items(item_id, text)``, each of about ``size`` terms; one lot at a time is on the driver."""
    lot, terms = [], 0
    for row in items.toLocalIterator():
        counts = term_counts(row["text"])
        lot.append((row["item_id"], *counts))
        terms += len(counts[0]) + 1
        if terms >= size:
            yield ItemIndex(lot)
            lot, terms = [], 0
    if lot:
        yield ItemIndex(lot)


def _search(docs: DataFrame, index: ItemIndex, best: int) -> DataFrame:
    context = docs.sparkSession.sparkContext
    shared = context.broadcast(index)

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch.column("text"):
                found, times = term_counts(text.as_py())
                term, place = shared.value.find(found)
                sizes.append(times.sum())
                terms.append(term.astype(np.int32))
                counts.append(times[place].astype(np.int32))
            lists = [pa.array(column, pa.list_(pa.int32())) for column in (terms, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), *lists], names=["doc_id", "size", "terms", "counts"])

    seen = stored(docs.mapInArrow(look_up, "doc_id long, size long, terms array<int>, counts array<int>"), "item-terms")
    documents, total = seen.where("size > 0").agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    for term, df in seen.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        index.weights[term] = floor(1000 * log((2 * documents + 2) / (2 * df + 1)))
    weighted = context.broadcast(index)
    at_once = max(1, CELLS // len(index.items))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = weighted.value
        found = BestDocuments(len(index.items), best)
        for whole in batches:
            for start in range(0, len(whole), at_once):
                batch = whole.slice(start, at_once)
                terms, counts = batch.column("terms"), batch.column("counts")
                document = np.repeat(np.arange(len(batch)), terms.value_lengths().to_numpy())
                term, times = terms.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64)
                length = 100 - LENGTH_PART + LENGTH_PART * batch.column("size").to_numpy() * documents // max(total, 1)
                part = index.weights[term] * (SCALE * times // (1000 * times + HALF * length[document]))
                found.add(batch.column("doc_id").to_numpy(), index.scores(document, term, part, len(batch)))
        item, score, doc_id = found.rows
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (index.items[item], item, doc_id, score)], names=["item_id", "item", "doc_id", "score"])

    ranked = seen.where("size > 0 and doc_id is not null").mapInArrow(rank, "item_id long, item long, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    return ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best).drop("item")


def best_documents(docs: DataFrame, items: DataFrame, best: int = BEST, lot: int = LOT) -> DataFrame:
    """``item_id, rank, doc_id, score``: the documents with the highest scores for each of ``items(item_id, text)``.

    A rare term adds more, and so does a frequent one in a short document. Equal scores go to the smaller id,
    scores of 0 are left out. A null text has no terms. Documents without an id count in the statistics
    but can't be found, items without one are left out, and items that repeat are answered each.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    items = items.where("item_id is not null").select(F.col("item_id").cast("long"), "text")
    found = [stored(_search(docs, index, best), "best-documents") for index in _lots(items, lot)]
    if not found:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    answers = docs.sparkSession.createDataFrame([], found[0].schema)
    for part in found:
        answers = answers.unionByName(part)
    return answers.select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that are most like each benchmark item, by their terms."""
    items = read_table(spark, folder, "benchmark", "item_id text")
    return best_documents(read_table(spark, folder, "documents", "doc_id text"), items)
