from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kwhouse.llm import topk


def brute(rows: list, asks, k: int) -> list:
    whole = {}
    for i, v in rows:
        if i is not None and v is not None and all(x is not None and math.isfinite(x) for x in v):
            whole.setdefault(i, []).append([math.floor(256 * x) for x in v])
    out = []
    for q in sorted(i for i in whole if asks(i)):
        vector = min(whole[q])
        scores = [(-sum(a * b for a, b in zip(vector, v)), i) for i, vs in whole.items() if i != q for v in vs]
        out += [(q, n + 1, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k])]
    return out


@pytest.mark.parametrize("scale,few", [(1.0, 4096), (1.0, 20), (2.0**19, 20)])
def test_equals_brute_force(spark, monkeypatch, scale, few):
    monkeypatch.setattr(topk, "QUERY_ROWS", few)
    monkeypatch.setattr(topk, "CHUNK_ROWS", 30)
    rng = random.Random(2)
    rows = [(i, [round(rng.gauss(i % 3 - 1, 1), 1) * scale for _ in range(8)]) for i in range(700)]
    rows += [(700, rows[0][1]), (701, rows[0][1]), (750, None), (750, []), (800, [1.0, None]), (850, [math.nan]), (900, [math.inf])]
    rows += [(950, [1.0]), (950, [0.5]), (None, [1.0] * 8)] + [(951, [3.0] * 8)] * 12
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    df = df.select("vec_id", topk.whole_vector(F.col("embedding")).alias("vector"), F.lit(1).alias("rank"))
    out = sorted(map(tuple, topk.top_k(df.where("vec_id % 10 = 0"), df).collect()))
    exact = [(i, v and [x if x is None else float(np.float32(x)) for x in v]) for i, v in rows]
    assert out == brute(exact, lambda i: i % 10 == 0, 5)


def test_blocks_are_skipped_without_loss():
    rng = np.random.default_rng(0)
    centres = rng.integers(-200, 200, (20, 16))
    rows = centres[rng.integers(0, 20, 6000)] + rng.integers(-3, 4, (6000, 16))
    ids = np.arange(6000)
    for (own, found, scores), q in zip(topk._search(ids, rows, ids[:50], rows[:50], 5), range(50)):
        want = sorted((-s, i) for i, s in enumerate((rows @ rows[q]).tolist()) if i != q)[:5]
        assert list(zip((-scores).tolist(), found.tolist())) == want


def test_few_rows_and_none(spark):
    df = spark.createDataFrame([(0, [1]), (1, [2])], "vec_id long, vector array<long>")
    assert [tuple(r) for r in topk.top_k(df, df).orderBy("query_id").collect()] == [(0, 1, 1, 2), (1, 1, 0, 2)]
    assert topk.top_k(df.limit(0), df).collect() == [] == topk.top_k(df, df.limit(0)).collect()
