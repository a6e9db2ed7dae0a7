from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kwhouse.llm import lengths


def test_sums_answer_every_limit(spark, monkeypatch):
    monkeypatch.setattr(lengths, "BAND", 16)
    # invented texts: null, empty, repeated ones, one very long
    texts = [None, "", "a", "a", "word " * 5000] + [f"some text {i} " * (i % 23) for i in range(200)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").withColumn("length", F.lit("clash")).repartition(3)
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    sizes = [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts]
    table = lengths.length_histogram(docs).cache()
    want = []
    for size, n in sorted(Counter(sizes).items()):
        longer = [s for s in sizes if s >= size]
        cut = sum(min(s, size) for s in sizes)
        want.append((size, n, len(longer), sum(longer), cut, sum(s <= size for s in sizes) / len(sizes)))
    assert [tuple(r) for r in table.orderBy("length").collect()] == want
    for limit in (0, 1, 7, 64, 1000, 10**6):
        assert lengths.tokens_within(table, limit) == sum(min(s, limit) for s in sizes)
    for share in (0.0, 0.5, 0.9, 1.0):
        assert lengths.length_quantile(table, share) == next(s for s in sorted(sizes) if sum(x <= s for x in sizes) >= share * len(sizes))


def test_no_documents(spark):
    table = lengths.length_histogram(spark.createDataFrame([], "text string"))
    assert table.collect() == [] and lengths.tokens_within(table, 10) == 0 and lengths.length_quantile(table, 0.5) is None
