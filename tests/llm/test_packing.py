from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kwhouse.llm import packing


@pytest.mark.parametrize("capacity", [64, 1024])
def test_pieces_rebuild_documents_without_padding(spark, capacity):
    # invented texts, with odd white space, a special token's name and a very long document
    texts = ["", None, "a", "Tab\tand  \n\n spaces  ", "<|endoftext|> in a text", "naïve \U0001f600 42's", "word " * 9000]
    texts += [f"number {i} " * (i % 50) for i in range(300)]
    rows = [(i // 2 * 2 or None, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)
    out = packing.pack_documents(docs, capacity=capacity).collect()

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = sorted((k or -1, *tokenizer.encode(t or "", add_special_tokens=False).ids, 0) for k, t, _ in rows)
    sequences, tokens = defaultdict(list), defaultdict(int)
    for r in out:
        ids = np.frombuffer(r["ids"], "<u4")
        assert len(ids) == r["length"] and r["start"] + r["length"] <= r["doc_tokens"]
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        tokens[r["doc_id"]] += r["length"]
    for pieces in sequences.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= capacity and end & end - 1 == 0
    assert sum(tokens.values()) == sum(len(w) - 1 for w in want)
    single = [r for r in out if r["doc_id"] == 6]  # rows 6 and 7 of the list: the long text and an empty one
    long = sorted((r for r in single if r["doc_tokens"] > 1), key=lambda r: r["start"])
    assert b"".join(r["ids"] for r in long) == np.array([w[1:] for w in want if w[0] == 6][-1], "<u4").tobytes()


def test_documents_are_cut_little(spark):
    # made-up lengths: many short texts, empty ones, and some longer than a sequence
    texts = ["", "a b"] * 400 + [f"w{i} " * (i * 37 % 900) for i in range(600)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    pieces = packing.pack_documents(docs).select("doc_id", "length", "doc_tokens", "sequence_id").collect()
    parts, ends = defaultdict(int), defaultdict(set)
    for r in pieces:
        parts[r["doc_id"]] += 1
        ends[r["sequence_id"]].add(r["doc_tokens"])
    whole = {r["doc_id"]: r["doc_tokens"] // 1024 for r in pieces}
    assert sum(n > whole[d] + 2 for d, n in parts.items()) <= 2 * 10  # where a task ends: ten short sequences at most
    assert {1} not in ends.values()  # no sequence of end tokens alone


def test_encoder_equals_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, encode = Tokenizer.from_file(path), packing.load_encoder(path)
    blanks = [" " * 2_000_000 + "x", "a" + "\n" * 1_000_000]
    for text in [*blanks, "", " ", "  two", "\r\n\t x", "l'été don't", "你好 123abc", "<|endoftext|>", "a" * 3000, "\u0000​́"]:
        assert encode(text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_empty_table_and_bad_capacity(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(none).collect() == []
    with pytest.raises(ValueError):
        packing.pack_documents(none, capacity=1000)
