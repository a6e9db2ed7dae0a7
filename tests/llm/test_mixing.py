from __future__ import annotations

import re

from pyspark.sql import functions as F

from kwhouse.llm import mixing


def shared(sizes: dict, cycle=(5, 2, 1), cap=3) -> dict:
    """Targets by the written rule: share by weight, hold back what is above the cap, share that again."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: cycle[i % len(cycle)] for i, s in enumerate(order)}
    target, excess, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while excess > 1e-9 and free:
        whole = sum(weight[s] for s in free)
        for s in free:
            target[s] += excess * weight[s] / whole
        excess = sum(max(0.0, target[s] - cap * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= cap * sizes[s]:
                target[s] = float(cap * sizes[s])
                free.discard(s)
    return target


def test_targets_and_draws(spark):
    # invented documents: one source holds most of them, one is tiny, one is null, one has no words
    rows = [(i, "word " * (1 + i % 90), "big" if i % 3 else "Mid") for i in range(900)]
    rows += [(1000 + i, "a b c\td", "tiny") for i in range(5)] + [(2000 + i, "x y z", None) for i in range(40)]
    rows += [(3000, None, "none"), (3001, " \n\t", "none"), (3000, None, "none")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sized = docs.withColumn("size", mixing.count_words(F.col("text"))).withColumn("target", F.lit("clash"))
    out = mixing.mix_sources(sized).collect()
    assert len(out) == len(rows)
    words = {}
    for _, text, source in rows:
        words[source] = words.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    want = shared(words)
    taken = dict.fromkeys(words, 0)
    for r in out:
        assert r["source_size"] == words[r["source"]]
        assert abs(r["target"] - want[r["source"]]) < 1e-6 * max(1, want[r["source"]])
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * r["size"]
    for source, target in want.items():
        assert abs(taken[source] - target) <= max(5, 0.02 * target)
    again = mixing.mix_sources(sized.repartition(7)).collect()
    assert sorted((r["doc_id"], r["copies"]) for r in out) == sorted((r["doc_id"], r["copies"]) for r in again)


def test_repeat_rows_and_empty(spark):
    mixed = spark.createDataFrame([(1, 0), (2, 1), (3, 3)], "doc_id long, copies long")
    assert sorted(r["doc_id"] for r in mixing.repeat_rows(mixed).collect()) == [2, 3, 3, 3]
    none = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mixing.mix_sources(none).collect() == []


def test_a_large_side_is_joined_by_salt(spark, monkeypatch):
    from kwhouse.llm import common

    monkeypatch.setattr(common, "BROADCAST_ROWS", 1)
    df = spark.createDataFrame([(i, "a" if i % 4 else None) for i in range(50)], "doc_id long, source string")
    side = common.materialized(spark.createDataFrame([("a", 1), (None, 2), ("b", 3)], "source string, n int"))
    out = common.join_side(df, side, "source", F.col("doc_id")).collect()
    assert sorted((r["doc_id"], r["n"]) for r in out) == [(i, 1 if i % 4 else 2) for i in range(50)]
