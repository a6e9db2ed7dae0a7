from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from kwhouse.llm import lines

# invented texts: a notice in many documents in different case, blank lines, odd white space, one long text
TEXTS = ["", None, "\n\n", "Only here\n  ALL rights reserved \nÉté", "all rights reserved", "all rights reserved\x1c"]
TEXTS += [f"Line {i}\r\nAll Rights Reserved\n{'x ' * i}\nline {i % 7}" for i in range(40)]
TEXTS += ["\n".join(f"long {i}" for i in range(20_000)) + "\nline 3"]


def lowered(line: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def brute(texts: list, counted: list, min_docs: int) -> list:
    seen = Counter(k for t in counted for k in {lowered(x) for x in (t or "").split("\n")})
    out = []
    for t in texts:
        all_lines = (t or "").split("\n")
        kept = [x for x in all_lines if not lowered(x) or seen[lowered(x)] < min_docs]
        out.append((t if t is None else "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return out


def as_docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)


def result(df) -> list:
    return [(r["text"], r["n_lines"], r["n_dropped"]) for r in df.orderBy("doc_id").collect()]


@pytest.mark.parametrize("shard_keys", [50_000, 1])
def test_frequent_lines_go(spark, monkeypatch, shard_keys):
    monkeypatch.setattr(lines, "SHARD_KEYS", shard_keys)
    monkeypatch.setattr(lines, "PART_SHARDS", 3)
    docs = as_docs(spark, TEXTS).withColumn("n_lines", F.lit("clash"))
    assert result(lines.without_frequent_lines(docs, 6)) == brute(TEXTS, TEXTS, 6)


def test_documents_come_and_go(spark):
    first, later = TEXTS[:20], TEXTS[20:]
    before = lines.count_lines(as_docs(spark, first)).cache()
    delta = lines.count_lines(as_docs(spark, later))
    filters = lines.build_filters(before, 5).cache()
    after = lines.add_counts(before, delta).cache()
    high = lambda df: df.where("n_docs >= 5").select("high", "low")
    grown = lines.update_filters(filters, high(after).exceptAll(high(before)), high(before).limit(0)).cache()
    assert result(lines.drop_lines(as_docs(spark, TEXTS), after, grown, 5)) == brute(TEXTS, TEXTS, 5)
    again = lines.add_counts(after, delta, -1)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, before.collect()))
    shrunk = lines.update_filters(grown, high(before).limit(0), high(after).exceptAll(high(before)))
    assert result(lines.drop_lines(as_docs(spark, first), again, shrunk, 5)) == brute(first, first, 5)


def test_filter_holds_what_it_was_given():
    keys = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 56_000)
    held = lines.CuckooFilter()
    held.insert(keys)
    zeros = np.zeros(len(keys), int)
    assert lines._known(held.table[None], zeros, keys).all()
    held.delete(keys[:50_000])
    assert lines._known(held.table[None], zeros, keys)[50_000:].all()
    assert lines._known(held.table[None], zeros, keys)[:50_000].sum() < 5


def test_rare_lines_that_look_frequent_stay(spark):
    texts = ["a\nb", "a\nc", "a\nb\nd"]
    counts = lines.count_lines(as_docs(spark, texts)).cache()
    rare = counts.where("n_docs = 2").select("high", "low")
    filters = lines.update_filters(lines.build_filters(counts, 3), rare, rare.limit(0))
    assert result(lines.drop_lines(as_docs(spark, texts), counts, filters, 3)) == brute(texts, texts, 3)


def test_empty_table(spark):
    assert lines.without_frequent_lines(as_docs(spark, TEXTS).limit(0)).collect() == []
