"""Spelling variants against a comparison of all pairs of small made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter
from zlib import crc32

import pytest

from kwhouse.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(words: dict[str, int]) -> list[tuple]:
    close = {w: [v for v in words if near(w, v)] for w in words}
    best = {w: min(close[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= 2 * words[w] else None for w, v in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return sorted((w, form[w] or "", root(w), words[w], len(close[w]), words.get(form[w], 0)) for w in words)


def result(df) -> list[tuple]:
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in df.collect())


@pytest.mark.parametrize("shard", [15, 100_000])
def test_equals_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(spelling, "SHARD", shard)  # small ones split the words that share a half
    draw = random.Random(5)
    words = {}
    for letters in ("ab", "abcdeéß", "aaab"):
        words |= {"".join(draw.choices(letters, k=draw.randint(2, 8))): 2 ** draw.randint(0, 9) for _ in range(90)}
    words |= {"x" * 3000: 9, "x" * 3001: 3, "x" * 1500 + "y" + "x" * 1500: 4}
    frame = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    assert result(spelling.spelling_variants(frame)) == variants(words)


def test_words_are_counted_with_the_letters_taken_out(spark):
    texts = {7: "Straße straße; naïve÷naïve Naïve " * 40, 8: "colour Color colour color colours", 9: None, 10: "", 11: "abcd x1y2z"}
    docs = [(i + 100 * k, t) for k in range(60) for i, t in texts.items()]
    counts = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = crc32(f"{doc_id}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    want = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    words = spelling.count_words(spelling.with_typos(spelling.letter_runs(frame)))
    assert dict(map(tuple, words.collect())) == want and len(want) > len({"straße", "naïve÷naïve", "naïve", "colour", "color", "colours"})


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "word string, n long")).collect() == []
