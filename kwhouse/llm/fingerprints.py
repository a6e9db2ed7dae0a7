"""SimHash fingerprints of documents, and a search for fingerprints that differ in a few bits.

Each run of five words is hashed; each occurrence votes on every bit of the fingerprint, for 1 or 0 as
its own hash has it. Texts that share most of their runs agree in most bits, and the share of differing
bits estimates the angle between the texts' term vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import read_table, shuffle_partitions
from kwhouse.llm.hashing import GOLDEN, mixed, shingle_hashes

WORDS = 5
BITS = 256
RADIUS = 7


def simhash(text: str, bits: int = BITS, width: int = WORDS) -> bytes:
    """The fingerprint of a whole text; all bits are 0 if it has no word. ``bits`` is a multiple of 64."""
    terms = shingle_hashes(text.encode(), width)
    votes = np.zeros(bits, np.int64)
    seeds = np.arange(1, bits // 64 + 1, dtype=np.uint64) * np.uint64(GOLDEN)
    for part in range(0, len(terms), 255):  # 255 votes fit a byte
        hashes = mixed(terms[part : part + 255, None] ^ seeds)
        votes += np.unpackbits(hashes.view(np.uint8), axis=1).sum(axis=0, dtype=np.uint8)
    return np.packbits(2 * votes > len(terms)).tobytes()


def likeness(a: bytes, b: bytes) -> float:
    """Cosine of the angle that the differing bits suggest, at least 0; 1 for equal fingerprints."""
    apart = (int.from_bytes(a, "big") ^ int.from_bytes(b, "big")).bit_count()
    return max(0.0, float(np.cos(np.pi * apart / (8 * len(a))))) if apart else 1.0


def fingerprint(text: Column, bits: int = BITS, width: int = WORDS) -> Column:
    """The fingerprint of a text as hexadecimal digits; null counts as an empty text."""

    @F.pandas_udf("string")
    def hashed(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: simhash(t or "", bits, width).hex())

    return hashed(text)


def _table_keys(mark: Column, bits: int, radius: int, agree: int) -> Column:
    """One key for each choice of ``agree`` of ``radius + agree`` blocks: the number of the choice and those blocks."""
    cuts = np.linspace(0, bits // 4, radius + agree + 1).astype(int).tolist()
    blocks = [F.substring(mark, a + 1, b - a) for a, b in zip(cuts, cuts[1:])]
    tables = enumerate(combinations(blocks, agree))
    return F.array(*[F.xxhash64(F.lit(i), *chosen) for i, chosen in tables])


def near_fingerprints(queries: DataFrame, index: DataFrame, radius: int = RADIUS, agree: int = 1, bits: int = BITS) -> DataFrame:
    """``fingerprint, near, apart``: for each distinct query all distinct index fingerprints within ``radius`` bits.

    Both tables have a column ``fingerprint`` (see above); nulls take no part. The digits are cut into
    ``radius + agree`` blocks. Two fingerprints within the radius agree in at least ``agree`` whole
    blocks, so they meet in one of the tables keyed by that many blocks. More of them make more but
    sharper tables.

    The default radius of 7 in 256 bits stands for texts that share about 99% of their word runs (Jaccard
    similarity). At 80% some 39 bits differ: that takes blocks of a few bits, in which nearly all fingerprints
    meet, so this search is not the one for such texts; ``similar_groups`` in ``similar`` finds them.
    """
    keyed = [
        df.select("fingerprint").dropna().distinct().withColumn("key", F.explode(_table_keys(F.col("fingerprint"), bits, radius, agree)))
        for df in (queries, index)
    ]
    met = keyed[0].join(keyed[1].withColumnRenamed("fingerprint", "near"), "key").drop("key").distinct()
    part = lambda name, i: F.conv(F.substring(name, i + 1, 16), 16, -10).cast("long")
    apart = sum((F.bit_count(part("fingerprint", i).bitwiseXOR(part("near", i))) for i in range(0, bits // 4, 16)), F.lit(0))
    return met.withColumn("apart", apart).where(F.col("apart") <= radius)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` dealt out in ranges of ids, in order, each range closed by the first row of the next one.

    Adds ``closing``, true for rows that only follow the others. The first document follows the last.
    Rows with equal ids are ordered by text; a null id comes first, a null text is empty.
    """
    lowest = -(1 << 63)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("place", F.coalesce("doc_id", F.lit(lowest)).cast("long"))
    n = shuffle_partitions(docs.sparkSession)
    cuts = F.percentile_approx("place", [i / n for i in range(1, n)] or [0.5], 100 * n)
    first, cuts = docs.agg(F.min("place"), cuts).first()
    bounds = np.array(sorted({c for c in cuts or []} - {first}), np.int64)

    @F.pandas_udf("int")
    def range_of(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, places.to_numpy(), side="right"))

    starts = (F.col("place") != F.lit(first)) & (range_of("place") != range_of(F.greatest("place", F.lit(lowest + 1)) - 1))
    at = [F.struct(F.col("range"), F.lit(False).alias("closing"))]
    at += [F.when(F.col("starts"), F.struct((F.col("range") - 1).alias("range"), F.lit(True).alias("closing")))]
    at += [F.when(F.col("place") == F.lit(first), F.struct(F.lit(len(bounds)).alias("range"), F.lit(True).alias("closing")))]
    dealt = docs.withColumns({"range": range_of("place"), "starts": starts})
    dealt = dealt.withColumn("at", F.explode(F.array_compact(F.array(*at)))).select("doc_id", "text", "place", "at.*")
    ordered = dealt.repartitionById(len(bounds) + 1, F.col("range")).sortWithinPartitions("closing", "place", "text")
    return ordered.select("doc_id", "text", "closing")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of each text and of an edited one whose last half comes from the next document's start."""
    names = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            out = []
            for doc, text, closing in zip(*(c.to_pylist() for c in batch.columns)):
                if before is None and closing:
                    break
                mark = simhash(text)
                if before is not None:
                    last, own, own_mark = before
                    half = len(own) // 2
                    edited = own[: len(own) - half] + text[:half]
                    new_mark = simhash(edited)
                    digest = hashlib.sha256(edited.encode()).hexdigest()
                    near = likeness(own_mark, new_mark), likeness(own_mark, mark)
                    out.append((last, len(own), digest, own_mark.hex(), new_mark.hex(), *near))
                before = None if closing else (doc, text, mark)
                if closing:
                    break
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), types)], names=["doc_id", *(n.split()[0] for n in names.split(", "))]
                )

    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return with_next_text(docs.withColumn("doc_id", F.col("doc_id").cast("long"))).mapInArrow(compare, f"doc_id long, {names}")


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How near each document's fingerprint is to that of an edited version and of the next document."""
    return compare_with_edits(read_table(spark, folder, "documents", "doc_id text"))
