from __future__ import annotations

import hashlib
import random

import numpy as np

from kwhouse.llm import fingerprints as fp
from kwhouse.llm import hashing


def test_word_and_shingle_hashes():
    text = "a  bb\tccc\x0bbb é a\n"
    words = hashing.word_hashes(text.encode())
    assert len(words) == 6 and words[0] == words[5] and words[1] == words[3] and len(set(words.tolist())) == 4
    assert len(hashing.word_hashes(b" \n")) == 0 and len(hashing.shingle_hashes(b"a b", 5)) == 1
    assert np.array_equal(hashing.shingle_hashes(b"x y z a b c", 3)[3:], hashing.shingle_hashes(b"a b c", 3))
    assert len({hashing.word_hashes(str(i).encode())[0] for i in range(5000)}) == 5000


def test_likeness_follows_shared_words():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(5000)]
    text = " ".join(rng.choices(words, k=600))
    half = text[: len(text) // 2] + " ".join(rng.choices(words, k=300))
    marks = [fp.simhash(t) for t in (text, text, half, " ".join(rng.choices(words, k=600)))]
    assert fp.likeness(marks[0], marks[1]) == 1
    assert 0.25 < fp.likeness(marks[0], marks[2]) < 0.75
    assert fp.likeness(marks[0], marks[3]) < 0.3


def test_edits_against_plain_neighbours(spark):
    # invented texts in shuffled order, with equal ids, nulls, an empty and a long one
    texts = [None, "", "é" * 5, "one two three four", "x " * 70_000] + [f"text {i} " * (i % 30) for i in range(200)]
    rows = [(i * 3 - 100, t, "clash") for i, t in enumerate(texts)] + [(500, "b", "x"), (500, "a", "x"), (None, "null", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, closing string").repartition(5)
    out = fp.compare_with_edits(docs).collect()
    order = sorted(((d, t or "") for d, t, _ in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1]))
    want = []
    for (doc, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        want.append((str(doc), len(text), hashlib.sha256(edited.encode()).hexdigest(), fp.simhash(text).hex(), fp.simhash(edited).hex()))
    assert sorted((str(r[0]), *r[1:5]) for r in out) == sorted(want)


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a b c d e f")], "doc_id long, text string")
    row = fp.compare_with_edits(one).collect()
    assert len(row) == 1 and row[0]["near_next"] == 1
    assert fp.compare_with_edits(one.limit(0)).collect() == []


def test_near_fingerprints_equal_brute_force(spark):
    rng = random.Random(3)
    base = [rng.getrandbits(256) for _ in range(30)]
    flipped = [b ^ sum(1 << i for i in rng.sample(range(256), n)) for n, b in enumerate(base)]
    marks = [f"{x:064x}" for x in base + flipped]
    df = spark.createDataFrame([(m,) for m in marks + marks[:3] + [None]], "fingerprint string")
    apart = lambda a, b: (int(a, 16) ^ int(b, 16)).bit_count()
    for radius, agree in ((7, 1), (5, 2)):
        found = {(r[0], r[1], r[2]) for r in fp.near_fingerprints(df, df, radius, agree).collect()}
        assert found == {(a, b, apart(a, b)) for a in set(marks) for b in set(marks) if apart(a, b) <= radius}
