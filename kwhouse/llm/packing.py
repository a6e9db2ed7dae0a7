"""Harmonic packing of tokenized documents into training sequences without padding.

A document is cut into whole sequences and a rest. Rests between 1/3 and 1/2 of the capacity, say, are a class:
two of them go into a sequence, and so for each class a fixed number, so that every task packs its rows by
itself. The gap that they leave is filled with short rests, and then with the beginning of the next document. What is
left open when a task ends is strung together; its last tokens make sequences whose lengths are powers of
two and so need no padding either.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import read_table

#: Split pattern of the byte-level BPE vocabularies whose ids follow the order of their merges.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CAPACITY = 1024
END = 0
PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
FLUSH_ROWS = 5_000
CLASSES = 16  # shorter rests fill gaps
BLANKS = 100_000  # white space in a row that tiktoken can't split

_encoders: dict[str, object] = {}


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable ones are themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def load_encoder(path: str):
    """A function from text to token ids, equal to ``tokenizers.Tokenizer`` without added special tokens.

    For byte-level BPE files whose merges come in id order, tiktoken gives the same ids several times
    faster; other files, and texts that hold a special token's name or very long runs of white space, go
    through tokenizers.
    """
    if path in _encoders:
        return _encoders[path]
    import tiktoken
    from tokenizers import Tokenizer

    slow = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, special = spec["model"], [t["content"] for t in spec.get("added_tokens", [])]
    encode = lambda text: np.array(slow.encode(text, add_special_tokens=False).ids, dtype="<u4")
    pre = spec.get("pre_tokenizer") or {}
    merges = [m if isinstance(m, list) else m.split(" ") for m in model.get("merges", [])]
    ids = [model["vocab"].get("".join(m), -1) for m in merges]
    plain = pre.get("type") == "ByteLevel" and not pre.get("add_prefix_space") and pre.get("use_regex", True)
    if model.get("type") == "BPE" and plain and not spec.get("normalizer") and ids == sorted(set(ids)):
        byte_of = _byte_of()
        ranks = {bytes(byte_of[c] for c in t): i for t, i in model["vocab"].items() if t not in special}
        blank = re.compile(rf"\s{{{BLANKS}}}")
        fast = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        careful = encode
        encode = lambda text: (
            careful(text) if any(s in text for s in special) or blank.search(text) else np.array(fast.encode_ordinary(text), dtype="<u4")
        )
    _encoders[path] = encode
    return encode


class Piece(NamedTuple):
    doc: int | None
    start: int
    ids: np.ndarray
    total: int

    def split(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


class _Packer:
    """Places documents: ``open[n]`` holds the rests that share a sequence with n - 1 others of their class."""

    def __init__(self, capacity: int, first_id: int) -> None:
        self.capacity, self.next_id, self.done = capacity, first_id, []
        self.open: dict[int, list[Piece]] = {n: [] for n in range(1, CLASSES)}
        self.short: list[Piece] = []
        self.short_size = 0
        self.waiting: list[Piece] = []  # a sequence whose gap the next document fills
        self.gap = 0

    def close(self, pieces: list[Piece]) -> None:
        offset = 0
        for p in pieces:
            self.done.append((p.doc, p.start, len(p.ids), p.ids.tobytes(), p.total, self.next_id, offset))
            offset += len(p.ids)
        self.next_id += 1

    def fill(self, pieces: list[Piece]) -> None:
        """Closes a sequence if short rests fill it, else leaves it waiting for the next document."""
        self.gap = self.capacity - sum(len(p.ids) for p in pieces)
        while self.short and len(self.short[-1].ids) <= self.gap:
            pieces.append(self.short.pop())
            self.gap -= len(pieces[-1].ids)
            self.short_size -= len(pieces[-1].ids)
        self.waiting = pieces
        if not self.gap:
            self.close(pieces)
            self.waiting = []

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        rest = Piece(doc, 0, ids, len(ids))
        if self.waiting:
            piece, rest = rest.split(self.gap)
            self.waiting.append(piece)
            self.gap -= len(piece.ids)
            if not self.gap:
                self.close(self.waiting)
                self.waiting = []
        while len(rest.ids) >= self.capacity:
            piece, rest = rest.split(self.capacity)
            self.close([piece])
        if not len(rest.ids):
            return
        number = self.capacity // len(rest.ids)
        if number < CLASSES:
            self.open[number].append(rest)
            if len(self.open[number]) == number:
                pieces, self.open[number] = self.open[number], []
                self.fill(pieces)
        else:
            self.short.append(rest)
            self.short_size += len(rest.ids)
            if self.short_size >= self.capacity:
                self.fill([])

    def finish(self) -> None:
        left = [*self.waiting, *(p for pieces in self.open.values() for p in pieces), *self.short]
        size = sum(len(p.ids) for p in left)
        left.reverse()
        while size:
            length = room = min(self.capacity, 1 << size.bit_length() - 1)
            pieces = []
            while room:
                piece, rest = left.pop().split(room)
                pieces.append(piece)
                room -= len(piece.ids)
                if len(rest.ids):
                    left.append(rest)
            self.close(pieces)
            size -= length


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end: int = END, key: str = "doc_id"
) -> DataFrame:
    """One row per piece of a document's tokens (with ``end`` after them): key, place in the document,
    ``ids`` (little-endian 32-bit), and place in a sequence.

    ``tokenizer`` is a file that every worker can open (default: ``byte_bpe_50k.json`` in the folder
    ``TOKENIZER_DIR``). ``capacity`` is a power of two. A null or empty text is the end token alone.
    Every row counts as a document of its own, whether or not its key repeats or is null. Sequence ids
    are unique but not dense. A task that runs again packs its rows again as a whole, so a lost executor
    can't leave half-filled sequences behind.
    """
    if capacity < 1 or capacity & capacity - 1:
        raise ValueError("capacity must be a power of two")
    schema = pa.schema(
        [("doc", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())]
        + [("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    )

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*rows), schema)], schema=schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        for rows in batches:
            for doc, text in zip(rows[0].to_pylist(), rows[1]):
                packer.add(doc, np.append(encode(text.as_py() or ""), np.uint32(end)))
                if len(packer.done) >= FLUSH_ROWS:
                    yield batch(packer.done)
                    packer.done = []
        packer.finish()
        if packer.done:
            yield batch(packer.done)

    pieces = docs.select(F.col(key).cast("long").alias("doc"), "text").mapInArrow(pack, f"doc long, {PIECES}")
    return pieces.withColumnRenamed("doc", key)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents", "doc_id text"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select("doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset")
