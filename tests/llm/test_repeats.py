from __future__ import annotations

import random

import numpy as np
import pytest

from kwhouse.llm import repeats
from kwhouse.llm.hashing import GOLDEN, mixed


def brute(rows: list, length: int) -> list:
    texts = sorted(((-1 if d is None else d), (t or "").encode()) for d, t in rows)
    first: dict = {}
    for doc, data in texts:
        for i in range(len(data) - length + 1):
            first.setdefault(data[i : i + length], doc)
    out = []
    for doc, data in texts:
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc:
                gone[i : i + length] = [True] * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((doc, len(data), sum(gone), runs, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out)


@pytest.mark.parametrize("length,chunk", [(50, 2_000_000), (20, 700)])
def test_equals_brute_force(spark, monkeypatch, length, chunk):
    # invented texts: passages that many share in part, copies, repetitive and short texts, equal and null ids
    monkeypatch.setattr(repeats, "CHUNK", chunk)
    rng = random.Random(length)
    words = ["the", "and", "é", "of", "thing", "ou", "\n"] + [f"w{i}" for i in range(40)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passages = [prose(40) for _ in range(4)]
    texts = [None, "", "short", "a" * 300, "a" * 120 + "b", "ab" * 200, "x" + "ab" * 80]
    for _ in range(60):
        passage = rng.choice(passages)
        cut = rng.randrange(len(passage))
        texts.append(prose(rng.randrange(40)) + passage[cut : cut + rng.randrange(20, 200)] + prose(rng.randrange(60)))
    texts += [texts[20], texts[20] + "!", texts[30][5:]]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts)) + [(7000, passages[0]), (7000, passages[0] + "x"), (None, passages[1])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    out = repeats.remove_repeats(docs, length).collect()
    got = sorted((-1 if r[0] is None else r[0], *r[1:4], bytes(r[4])) for r in out)
    assert got == brute(rows, length)


def test_parts_of_a_long_text_share_no_string(monkeypatch):
    monkeypatch.setattr(repeats, "CHUNK", 7)
    for n in range(40):
        text = bytes(range(n))
        parts = list(repeats.parts_of(text, 5))
        strings = [(begin + i, part[i : i + 5]) for begin, part in parts for i in range(len(part) - 4)]
        assert strings == [(i, text[i : i + 5]) for i in range(n - 4)]


def test_empty_table(spark):
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_different_phrases_of_a_frequent_trigger_are_no_repeats():
    rng = np.random.default_rng(1)
    eights = rng.integers(0, 1 << 63, (2, 1_000_000), dtype=np.uint64)
    trigger = eights[:, np.argmin(mixed(eights[0] * np.uint64(GOLDEN) + mixed(eights[1])))].tobytes()
    texts = [trigger + rest.tobytes() for rest in rng.integers(97, 123, (300_000, 40), dtype=np.uint8)]  # made up
    phrases = repeats.parse(texts, np.arange(len(texts)), np.zeros(len(texts), np.int64))
    assert np.unique(phrases["key"], return_counts=True)[1].max() > 290_000
    assert not repeats._earliest(phrases)[1].any()


def test_phrases_take_little_room_on_their_way():
    letters = np.random.default_rng(2).integers(97, 123, (1000, 2000), dtype=np.uint8)  # made up
    phrases = repeats.parse([row.tobytes() for row in letters], np.arange(1000), np.zeros(1000, np.int64))
    room = [repeats._packed(phrases, np.full(len(phrases), known), 8).nbytes / len(phrases) for known in (False, True)]
    assert room[0] < 21 and room[1] < 6
