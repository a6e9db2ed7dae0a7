from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kwhouse.llm import similar
from kwhouse.operators.graph import components


def brute(rows: list, width: int, percent: int) -> list:
    sets = []
    for _, text in rows:
        words = ("".join(c.lower() if c.isascii() else c for c in text or "")).replace("\x0b", " ").replace("\x0c", " ")
        words = [w for w in words.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ") if w]
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    label = list(range(len(rows)))

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                label[max(find(i), find(j))] = min(find(i), find(j))
    ids = {}
    for i, (doc, _) in enumerate(rows):
        ids[find(i)] = min(ids.get(find(i), doc), doc)
    return sorted((doc, len(sets[i]), ids[find(i)]) for i, (doc, _) in enumerate(rows))


def invented(seed: int) -> list:
    """Made-up texts: chains of edited copies, exact copies, a passage that many share, short and empty texts."""
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    passage = [word() for _ in range(60)]
    texts: list = [None, "", " \n", "One", "one", "two words", "Two  Words"]
    for _ in range(25):
        words = [word() for _ in range(rng.choice([8, 20, 60, 300, 900]))]
        for _ in range(rng.choice([1, 2, 6])):
            texts.append(" ".join(words))
            for _ in range(max(1, len(words) // rng.choice([40, 80, 150]))):
                words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words + passage))
        texts.append(texts[-1].upper())
    return [(i, t) for i, t in zip(rng.sample(range(10_000), len(texts)), texts)]


@pytest.mark.parametrize("width,percent,block", [(3, 90, 2_000_000), (5, 80, 600)])
def test_groups_equal_brute_force(spark, monkeypatch, width, percent, block):
    monkeypatch.setattr(similar, "BLOCK", block)
    rows = invented(width)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("node", F.lit("clash")).repartition(4)
    out = similar.similar_groups(docs, width, percent)
    assert sorted(map(tuple, out.collect())) == brute(rows, width, percent)


def test_similar_sets_have_keys_in_common():
    rng = np.random.default_rng(4)
    for percent in (80, 90):
        for size in [*range(1, 60), 100, 333, 1000, 5000, 30_000]:
            union = np.unique(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            for _ in range(20 if size < 2000 else 3):
                apart = rng.permutation(size)[: size * (100 - percent) // 100]
                cut = rng.integers(0, len(apart) + 1)
                a, b = np.delete(union, apart[:cut]), np.delete(union, apart[cut:])
                if len(apart):
                    assert np.intersect1d(similar.part_keys(a, percent), similar.part_keys(b, percent)).size


@pytest.mark.parametrize("percent,sizes", [(80, range(4, 90)), (90, range(9, 90)), (50, range(1, 60))])
def test_small_similar_sets_never_miss_each_other(percent, sizes):
    rng = np.random.default_rng(percent)
    for size in sizes:
        for _ in range(1500 if size < 12 else 30):
            a = np.sort(rng.integers(0, 1 << 63, size, dtype=np.uint64))
            more = rng.integers(0, 1 << 63, size * (100 - percent) // percent, dtype=np.uint64)
            b = np.sort(np.concatenate([a, more]))
            assert not len(more) or np.intersect1d(similar.part_keys(a, percent), similar.part_keys(b, percent)).size


def test_components_of_long_paths(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 200), (300, 200), (7, 7)]
    found = components(spark.createDataFrame(edges, "node long, other long")).collect()
    assert sorted(map(tuple, found)) == [(i, 0) for i in range(61)] + [(100, 100), (200, 100), (300, 100)]


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = [(5, text, "a"), (3, text + " end", "b"), (3, text + " end", "b"), (9, "other", None), (None, "x", "c"), (1, None, "d")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = similar.one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "3", "9", "None"]
    assert similar.one_of_each_group(docs.limit(0)).collect() == []


def test_repeated_and_missing_ids_are_told_apart_by_text(spark, monkeypatch):
    text = lambda n: " ".join(f"{n}w{i}" for i in range(100))
    rows = [(5, text("a")), (7, text("a") + " end"), (7, text("b")), (5, text("c")), (5, text("c") + " end"), (None, text("b") + " end")]
    rows += [(None, text(i) + end) for i in range(50) for end in ("", " end")]
    compared, links = [], similar._links
    monkeypatch.setattr(similar, "_links", lambda texts, *how: compared.append(texts.count()) or links(texts, *how))
    kept = similar.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert sorted((r.doc_id, r.text[0]) for r in kept if r.doc_id) == [(5, "a"), (5, "c"), (7, "b")]
    assert len(kept) == 3 + 50
    assert compared == [len(rows)]  # each text once, though most ids are the same
