"""Quality rules against a plain count over small documents that are made up for the tests."""

from __future__ import annotations

import re
from collections import defaultdict

import pytest

from kwhouse.llm.quality import clean_documents, judge_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = [f"{w} river {w} stone bridge number {i} of town {w}{i}" for i, w in enumerate("abcdefghijkl")]


def facts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = defaultdict(list)
    for i in range(len(words) - 4):
        windows[tuple(words[i : i + 5])].append(i)
    repeated = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated)


def judge(docs: list[tuple], least_docs: int) -> list[tuple]:
    def key(source, line):
        return source, tuple(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(line))

    seen = defaultdict(set)
    for _, text, source in docs:
        for line in (text or "").split("\n"):
            seen[key(source, line)].add(text or "")
    out = []
    for doc_id, text, source in docs:
        known = facts(text)
        gone = sum(
            len(WORD.findall(line)) for line in (text or "").split("\n") if len(seen[key(source, line)]) >= least_docs
        )
        failed = known[0] < 10 or 100 * known[4] > 20 * known[0]
        left = known[0] - gone
        out.append((doc_id, *known, gone, failed, not failed and left >= 10 and 2 * left >= known[0]))
    return out


@pytest.fixture(scope="module")
def docs():
    footer = "All rights \t RESERVED by the town of stone"
    rows = [(i, f"{line}\n{footer.title() if i % 2 else footer}\n{line * (i % 3 == 0)}", "a") for i, line in enumerate(PROSE)]
    rows += [(20 + i, f"{footer}\n{footer} \n short {i}", "a") for i in range(3)]  # mostly footer
    rows += [(30 + i, PROSE[0] + "\n" + footer, "b") for i in range(6)]  # copies: one text
    odd = [None, "", " \n\t\n", "één | deux ### <b> $ % & *", "x " * 5000, "\x00 a\x1c b c d e f g h i j k l m\r\nn o p", "ab cd ef gh ij " * 2]
    rows += [(40 + i, text, None) for i, text in enumerate(odd)] + [(None, PROSE[3], "c"), (40, None, None), (5, PROSE[5], "c")]
    return rows


SCHEMA = "doc_id long, text string, source string"


def test_equals_a_plain_count(spark, docs):
    got = judge_documents(spark.createDataFrame(docs, SCHEMA).repartition(3), least_docs=4).collect()
    want = judge(docs, 4)
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert {r[-1] for r in want} == {True, False} and any(r[6] and r[-1] for r in want)


def test_kept_documents_lose_their_frequent_lines_only(spark, docs):
    frame = spark.createDataFrame([(*r, "row") for r in docs], SCHEMA + ", removed string")
    cleaned = {(r.doc_id, r.source): r.text for r in clean_documents(frame, least_docs=4).collect()}
    assert cleaned[1, "a"] == PROSE[1] + "\n"
    assert cleaned[30, "b"] == PROSE[0] + "\n" + "All rights \t RESERVED by the town of stone"
    assert (20, "a") not in cleaned and cleaned[None, "c"] == PROSE[3]


def test_no_documents(spark):
    assert judge_documents(spark.createDataFrame([], SCHEMA)).collect() == []
