"""Exact top-k search by inner product, skipping blocks of candidates that can't reach the result.

Candidates lie in blocks of similar vectors with the smallest and largest value of each component. For a
query these give the most that any row of the block can score. Each query visits the blocks from the
highest bound down and stops when a bound falls below its k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhouse.llm.common import read_table

K = 5
BLOCK_ROWS = 256
CHUNK_ROWS = 65_536
QUERY_ROWS = 4_096  # broadcast at most
FOUND = "query_id long, vec_id long, score long"
EXACT = float(1 << 53)


def whole_vector(vector: Column, scale: int = 256) -> Column:
    """Each component x as floor(scale * x); null if the vector or a component is null or not finite."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == F.lit(float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return F.when(~F.exists(vector, bad), whole)


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width; missing components are 0."""
    lengths = vectors.value_lengths().to_numpy()
    out = np.zeros((len(lengths), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def _search(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple]:
    """``(query ids, vector ids, scores)`` of each query's best rows among ``rows``."""
    near = np.linspace(0, len(rows) - 1, max(1, len(rows) // BLOCK_ROWS)).astype(int)
    scaled = rows / np.maximum(1, np.linalg.norm(rows.astype(float), axis=1))[:, None]
    order = np.argsort((scaled @ scaled[near].T).argmax(axis=1), kind="stable")
    ids, rows = ids[order], rows[order]
    starts = np.arange(0, len(rows), BLOCK_ROWS)
    low, high = np.minimum.reduceat(rows, starts), np.maximum.reduceat(rows, starts)
    most = float(np.abs(rows).max(initial=0)) * float(np.abs(queries).max(initial=0)) * rows.shape[1]
    exact = most < EXACT  # then floating-point products are whole numbers without error
    if exact:
        rows, queries = rows.astype(float), queries.astype(float)
        bounds = np.maximum(queries, 0) @ high.T.astype(float) + np.minimum(queries, 0) @ low.T.astype(float)
    else:
        bounds = np.full((len(queries), len(starts)), np.inf)
    for own, query, bound in zip(query_ids, queries, bounds):
        best, best_ids = np.zeros(0, rows.dtype), np.zeros(0, np.int64)
        for block in np.argsort(-bound, kind="stable"):
            if len(best) == k and bound[block] < best[-1]:
                break
            at = slice(starts[block], starts[block] + BLOCK_ROWS)
            scores, others = rows[at] @ query, ids[at]
            keep = others != own
            if len(best) == k:
                keep &= scores >= best[-1]
            best, best_ids = np.concatenate([best, scores[keep]]), np.concatenate([best_ids, others[keep]])
            top = np.lexsort((best_ids, -best))[:k]
            best, best_ids = best[top], best_ids[top]
        yield np.full(len(best), own), best_ids, best.astype(np.int64)


def _best_of(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """Each query's best rows, as ``FOUND``; neither table is empty."""
    vectors = [t["vector"].combine_chunks() for t in (rows, queries)]
    width = max(int(np.max(v.value_lengths().to_numpy(), initial=0)) for v in vectors)
    matrices = [_matrix(v, width) for v in vectors]
    parts = _search(rows["vec_id"].to_numpy(), matrices[0], queries["vec_id"].to_numpy(), matrices[1], k)
    return pa.table([pa.array(np.concatenate(c)) for c in zip(*parts)], names=["query_id", "vec_id", "score"])


def _against_few(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Up to ``QUERY_ROWS`` queries go to where the candidates lie."""
    shared = candidates.sparkSession.sparkContext.broadcast(queries.toArrow())

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            waiting.append(batch)
            if sum(b.num_rows for b in waiting) >= CHUNK_ROWS:
                yield from _best_of(pa.Table.from_batches(waiting), shared.value, k).to_batches()
                waiting.clear()
        if sum(b.num_rows for b in waiting):
            yield from _best_of(pa.Table.from_batches(waiting), shared.value, k).to_batches()

    return candidates.mapInArrow(search, FOUND)


def _against_many(candidates: DataFrame, queries: DataFrame, n_queries: int, k: int) -> DataFrame:
    """Candidates and queries are dealt into lots of about ``CHUNK_ROWS``, and each pair of lots meets in one group.

    More than ``k`` copies of a row can't be in a result, so no lot outgrows the others.
    """
    copy = F.row_number().over(Window.partitionBy("vec_id", "vector").orderBy("vec_id"))
    candidates = candidates.withColumn("copy", copy).where(F.col("copy") <= k).drop("copy")
    lots = {"row_lot": candidates.count() // CHUNK_ROWS + 1, "query_lot": n_queries // CHUNK_ROWS + 1}

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        lot = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(lots[own])).alias(own)
        every = F.sequence(F.lit(0).cast("long"), F.lit(lots[other] - 1).cast("long"))
        return rows.select("*", lot, F.explode(every).alias(other))

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        if not rows.num_rows or not asked.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in ("query_id", "vec_id", "score")})
        return _best_of(rows, asked, k)

    rows = dealt(candidates, "row_lot", "query_lot").groupBy(*lots)
    return rows.cogroup(dealt(queries, "query_lot", "row_lot").groupBy(*lots)).applyInArrow(meet, FOUND)


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of each query, ties to the smaller id.

    Both tables hold ``vec_id`` and ``vector`` (whole numbers; shorter vectors are filled up with 0).
    Rows where either is null take no part. A candidate with the query's own id is skipped. If a query
    id repeats, its smallest vector asks; repeated candidates each count. Products must fit 64 bits.
    Up to ``QUERY_ROWS`` queries are broadcast; more are met in lots. Either way there is one plan for all.
    """
    candidates = candidates.select("vec_id", "vector").dropna()
    queries = queries.select("vec_id", "vector").dropna().groupBy("vec_id").agg(F.min("vector").alias("vector"))
    n = queries.count()
    if not n:
        found = queries.sparkSession.createDataFrame([], FOUND)
    else:
        found = _against_few(candidates, queries, k) if n <= QUERY_ROWS else _against_many(candidates, queries, n, k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches, among all other vectors, of each vector whose id is divisible by 50."""
    vectors = read_table(spark, folder, "embeddings", "vec_id embedding")
    vectors = vectors.select(F.col("vec_id").cast("long"), whole_vector(F.col("embedding")).alias("vector"))
    return top_k(vectors.where(F.col("vec_id") % 50 == 0), vectors)
