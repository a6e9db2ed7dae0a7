"""Quality rules: documents made up of lines that many documents of their host have are left out.

Lines are compared by their words, A-Z lower-cased. A line counts once for each different text of a
host, so copies of one document don't make its lines frequent. Lines that reach the limit are taken out of the
host's documents; a document that loses too many of its words, or keeps too few, is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import join_side, materialized, read_table, stored
from kwhouse.llm.hashing import mixed, range_hashes

LEAST_DOCS = 10  # texts of a host that make a line frequent
LEAST_LEFT = 0.5  # share of its words that a document has to keep
LEAST_WORDS = 10
WINDOW = 5  # words whose repetition within a document counts
SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
FACTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
KEPT = ("row", "doc_id", "version")


class Lines:
    """The words and lines of one text."""

    def __init__(self, text: str | None):
        self.raw = raw = (text or "").encode()
        self.data = np.frombuffer(raw, np.uint8)
        self.in_word = (self.data != 32) & ((self.data < 9) | (self.data > 13))
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.in_word, [False]]).astype(np.int8)))
        self.starts, self.ends = edges[::2], edges[1::2]
        breaks = np.flatnonzero(self.data == 10)
        self.line_starts = np.concatenate([[0], breaks + 1])
        self.line_ends = np.append(breaks, len(raw))
        self.first_words = np.searchsorted(self.starts, np.append(self.line_starts, len(raw) + 1))
        self.words = np.diff(self.first_words)  # words of each line

    def facts(self) -> list[int]:
        """The values of ``FACTS``."""
        characters = np.count_nonzero(self.in_word & ((self.data & 0xC0) != 0x80))
        filled = self.words > 0
        lines = range_hashes(self.data, self.line_starts[filled], self.line_ends[filled])
        return [
            len(self.starts), characters, np.count_nonzero(np.isin(self.data, SYMBOLS)),
            len(lines) - len(np.unique(lines)), self._repeated_words(),
        ]

    def _repeated_words(self) -> int:
        """Words that lie in a window of words found more than once."""
        words = range_hashes(self.data, self.starts, self.ends)
        first = np.arange(max(len(words) - WINDOW + 1, 0))
        _, same, times = np.unique(range_hashes(words, first, first + WINDOW), return_inverse=True, return_counts=True)
        repeated = first[times[same] > 1]
        change = np.zeros(len(words) + 1, np.int64)
        np.add.at(change, repeated, 1)
        np.add.at(change, repeated + WINDOW, -1)
        return int(np.count_nonzero(np.cumsum(change) > 0))

    def keys(self, host: int) -> np.ndarray:
        """A hash of the host and the words of each line."""
        words = range_hashes(np.frombuffer(self.raw.lower(), np.uint8), self.starts, self.ends)  # lowers ASCII only
        lines = range_hashes(words, self.first_words[:-1], self.first_words[1:])
        return mixed(lines ^ np.array([host], np.int64).view(np.uint64)).view(np.int64)

    def without(self, host: int, removed: np.ndarray) -> str:
        """The text without the lines whose keys are ``removed``."""
        kept = ~np.isin(self.keys(host), removed) | (self.words == 0)
        return b"\n".join(self.raw[s:e] for s, e in zip(self.line_starts[kept], self.line_ends[kept])).decode()


def read_lines(docs: DataFrame) -> DataFrame:
    """``row, doc_id, version``, the facts of each document, and its different lines as ``keys`` with their ``words``.

    ``version`` stands for a text and its host. The keys are those of ``Lines``, told apart by host.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            facts, keys, words = [], [], []
            for text, host in zip(batch.column("text"), batch.column("host")):
                lines = Lines(text.as_py())
                facts.append(lines.facts())
                filled = lines.words > 0
                key, which = np.unique(lines.keys(host.as_py())[filled], return_inverse=True)
                keys.append(key)
                words.append(np.bincount(which, lines.words[filled], len(key)).astype(np.int64))
            columns = [pa.array(column, pa.int64()) for column in np.array(facts, np.int64).reshape(-1, len(FACTS)).T]
            columns += [pa.array(column, pa.list_(pa.int64())) for column in (keys, words)]
            columns = [batch.column(c) for c in KEPT] + columns
            yield pa.RecordBatch.from_arrays(columns, names=[*KEPT, *FACTS, "keys", "words"])

    version = F.xxhash64(F.coalesce("text", F.lit("")), "source")
    rows = docs.select(
        "row", F.col("doc_id").cast("long"), version.alias("version"), F.xxhash64("source").alias("host"), "text"
    )
    return rows.mapInArrow(read, ", ".join(f"{c} long" for c in [*KEPT, *FACTS]) + ", keys array<long>, words array<long>")


def frequent_lines(documents: DataFrame, least_docs: int) -> DataFrame:
    """``line`` keys that enough different texts of a host have."""
    seen = documents.select(F.explode("keys").alias("line"), "version").distinct().groupBy("line").count()
    return materialized(seen.where(F.col("count") >= least_docs).select("line", F.lit(True).alias("frequent")))


def _judge(docs: DataFrame, least_docs: int, least_left: float) -> DataFrame:
    documents = stored(read_lines(docs), "document-lines")
    lines = documents.select("row", F.explode(F.arrays_zip(F.col("keys").alias("line"), "words")).alias("at"))
    marked = join_side(lines.select("row", "at.line", "at.words"), frequent_lines(documents, least_docs), "line", F.col("row"))
    removed = marked.where("frequent").groupBy("row").agg(F.sum("words").alias("gone"), F.collect_list("line").alias("removed"))
    judged = documents.join(removed, "row", "left").withColumn("gone", F.coalesce("gone", F.lit(0)))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    left = F.col("n_words") - F.col("gone")
    return judged.select(
        "row", "doc_id", *FACTS, F.col("gone").alias("n_removed_words"), failed.alias("base_failed"),
        (~failed & (left >= LEAST_WORDS) & (left >= least_left * F.col("n_words"))).alias("kept"), "removed",
    )


def judge_documents(docs: DataFrame, least_docs: int = LEAST_DOCS, least_left: float = LEAST_LEFT) -> DataFrame:
    """One row per row of ``docs(doc_id, text, source)``: its facts, ``n_removed_words``, ``base_failed`` and ``kept``.

    ``source`` is the host; documents without one share a host. A null text is an empty one. Rows that
    repeat are judged alike.
    """
    numbered = docs.select("doc_id", "text", "source", F.monotonically_increasing_id().alias("row"))
    return _judge(numbered, least_docs, least_left).drop("row", "removed")


def clean_documents(docs: DataFrame, least_docs: int = LEAST_DOCS, least_left: float = LEAST_LEFT) -> DataFrame:
    """The rows of ``docs`` that are kept, all columns included, without their frequent lines."""
    numbered = stored(docs.select(F.struct(*docs.columns).alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered")
    verdicts = _judge(numbered.select("doc.doc_id", "doc.text", "doc.source", "row"), least_docs, least_left)

    @F.pandas_udf("string")
    def without(text: pd.Series, host: pd.Series, removed: pd.Series) -> pd.Series:
        return pd.Series([Lines(t).without(h, r) for t, h, r in zip(text, host, removed)], dtype=object)

    rows = numbered.join(verdicts.where("kept").select("row", "removed"), "row")
    text = without("doc.text", F.xxhash64("doc.source"), "removed")
    cut = rows.where("removed is not null").select(F.col("doc").withField("text", text).alias("doc"))
    return rows.where("removed is null").select("doc").unionByName(cut).select("doc.*")


def judged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every document, with what it is based on."""
    return judge_documents(read_table(spark, folder, "documents", "doc_id text source"))
