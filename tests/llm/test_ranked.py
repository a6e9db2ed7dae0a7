"""Reversed ranked search against a plain scan over small documents that are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from math import floor, log

import pytest

from kwhouse.llm.ranked import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> Counter:
    return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or ""))


def search(docs: list[tuple], items: list[tuple], best: int) -> list[tuple]:
    counts = [(doc_id, terms(text)) for doc_id, text in docs]
    counts = [(doc_id, c) for doc_id, c in counts if c]
    total, df = sum(c.total() for _, c in counts), Counter(t for _, c in counts for t in c)
    out = []
    for item_id, text in items:
        scored = []
        for doc_id, c in counts:
            m = 75 + 25 * c.total() * len(counts) // total
            score = sum(
                n * floor(1000 * log((2 * len(counts) + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m))
                for t, n in terms(text).items() if c[t]
            )
            if score > 0 and doc_id is not None and item_id is not None:
                scored.append((-score, doc_id))
        out += [(item_id, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scored)[:best])]
    return out


@pytest.mark.parametrize("lot", [5, 1000])
def test_equals_a_plain_scan(spark, lot):
    names = "oak elm ash fir yew bay box fig".split()
    docs = [(i * 7 % 90, " ".join(names[(i * k) % 8] for k in range(1, i % 11 + 2)) + f", Été{i % 4}") for i in range(90)]
    docs += [(200, None), (201, ""), (202, "-- \n ?"), (None, "oak elm"), (203, "oak " * 3000), (204, "OAK_elm"), (3, "yew fig")]
    items = [(1, "oak Oak elm"), (2, "FIG;yew été3 unknown"), (3, None), (4, "!"), (5, "bay"), (None, "oak"), (5, "bay"), (6, " ".join(names))]
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = best_documents(frame, spark.createDataFrame(items, "item_id long, text string"), best=6, lot=lot)
    assert sorted(map(tuple, got.collect())) == sorted(search(docs, items, 6))


def test_nothing_to_find(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), [(1, "oak")]
    items = spark.createDataFrame(one, "item_id long, text string")
    assert best_documents(none, items).collect() == []
    assert best_documents(spark.createDataFrame(one, "doc_id long, text string"), items.limit(0)).collect() == []
    assert [tuple(r)[:3] for r in best_documents(spark.createDataFrame(one, "doc_id long, text string"), items).collect()] == [(1, 1, 1)]
