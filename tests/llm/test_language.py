from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from kwhouse.llm import language


def ngrams(text: str) -> Counter:
    words = " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())
    padded = f" {words} " if words else ""
    found = Counter(padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1))
    del found[" "]
    return found


def number(gram: str) -> int:
    value = 0
    for c in gram:
        value = value << 21 | ord(c)
    return value


def test_ngrams_equal_a_plain_count():
    for text in ["", "  ", "42!", "a", "Été: l'été, 42 ÉTÉ!", "ab " * 500, "你好 мир"]:
        want = {number(g): n for g, n in ngrams(text).items()}
        assert dict(zip(*(x.tolist() for x in language._count(language.letter_ngrams(text))))) == want


def test_profiles_and_distance_equal_brute_force(spark):
    # invented prose of two made-up languages
    rows = [("the thing that they thought " * (i % 5 + 1), "aa") for i in range(30)]
    rows += [("der die das und nicht ich " * (i % 4 + 1), "bb") for i in range(20)] + [(None, "aa"), ("the", None), ("", "bb")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    top = 30
    profiles = language.learn_profiles(docs, top)
    rank = lambda c: [g for g, _ in sorted(((number(g), n) for g, n in c.items()), key=lambda x: (-x[1], x[0]))][:top]
    for lang in ("aa", "bb"):
        total = Counter()
        for text, own in rows:
            if own == lang and text:
                total += ngrams(text)
        assert profiles[lang] == rank(total)

    texts = ["that thought", "ich und du", None, "", "12 34", "zzz", "the das " * 3000]
    found = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = found.select("i", language.identify(F.col("text"), profiles, top).alias("f")).orderBy("i").collect()
    for text, row in zip(texts, found):
        own = rank(ngrams(text or ""))
        if not own:
            assert tuple(row["f"]) == ("und", 0.0)
            continue
        away = {n: sum(abs(i - p.index(g)) if g in p else top for i, g in enumerate(own)) for n, p in profiles.items()}
        best = min(sorted(away), key=away.get)
        assert row["f"]["lang_pred"] == best and abs(row["f"]["score"] - 1 + away[best] / top / len(own)) < 1e-9


def test_held_out_accuracy(spark, sf001):
    out = language.predicted_languages(spark, sf001)
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    held = out.where("held_out").join(truth, "doc_id").where("lang is not null").collect()
    assert len(held) > 100 and sum(r["lang"] == r["lang_pred"] for r in held) >= 0.98 * len(held)


def test_nothing_learned(spark):
    none = spark.createDataFrame([], "text string, lang string")
    assert language.learn_profiles(none) == {}
    one = spark.createDataFrame([("word",)], "text string").select(language.identify(F.col("text"), {}).alias("f"))
    assert tuple(one.first()["f"]) == ("und", 0.0)
