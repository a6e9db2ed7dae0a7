"""Language identification by rank-order profiles.

A language's profile is the list of its most frequent letter n-grams, in order. A document has a profile
of the same kind; its language is the one whose profile has the smallest out-of-place distance: the sum,
over the document's n-grams, of how far each one's rank is from its rank in the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhouse.llm.common import read_table

TOP = 400  # n-grams in a profile
UNKNOWN = "und"
BREAK = 32
BUFFER = 2_000_000  # n-grams counted at a time
SALTS = 16


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def letter_ngrams(text: str) -> np.ndarray:
    """One number for each run of 1 to 3 letters of the lower-cased text; a word's ends count as a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    codes = np.where(_letters()[codes], codes, BREAK).astype(np.int64)
    codes = np.concatenate([[BREAK], codes, [BREAK]])
    codes = codes[np.concatenate([[True], (codes[1:] != BREAK) | (codes[:-1] != BREAK)])]
    if len(codes) < 3:
        return codes[:0]
    pairs = codes[:-1] << 21 | codes[1:]
    return np.concatenate([codes[codes != BREAK], pairs, pairs[:-1] << 21 | codes[2:]])


def _count(grams: np.ndarray, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    order = None if weights is None else np.argsort(grams, kind="stable")
    grams = np.sort(grams) if order is None else grams[order]
    starts = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]])) if len(grams) else np.zeros(0, int)
    if order is None:
        return grams[starts], np.diff(np.append(starts, len(grams)))
    return grams[starts], np.add.reduceat(weights[order], starts) if len(starts) else weights


def learn_profiles(docs: DataFrame, top: int = TOP) -> dict[str, list[int]]:
    """The ``top`` most frequent n-grams of each language, from every row with ``text`` and ``lang``.

    Rows where either is null teach nothing. Ties go to the smaller n-gram. The result holds ``top``
    numbers per language, whatever the size of ``docs``.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[str, list[np.ndarray]] = {}
        sums: dict[str, list[tuple]] = {}
        size = 0

        def settle() -> None:
            for lang, parts in waiting.items():
                sums.setdefault(lang, []).append(_count(np.concatenate(parts)))
            waiting.clear()

        for batch in batches:
            for text, lang in zip(batch.column(0), batch.column(1).to_pylist()):
                grams = letter_ngrams(text.as_py())
                waiting.setdefault(lang, []).append(grams)
                size += len(grams)
                if size > BUFFER:
                    settle()
                    size = 0
                    for key, parts in sums.items():
                        if len(parts) > 8:
                            sums[key] = [_count(*(np.concatenate(x) for x in zip(*parts)))]
        settle()
        for lang, parts in sums.items():
            grams, n = _count(*(np.concatenate(x) for x in zip(*parts)))
            yield pa.RecordBatch.from_pandas(pd.DataFrame({"lang": [lang] * len(grams), "gram": grams, "n": n}))

    labelled = docs.select("text", "lang").where(F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = labelled.mapInArrow(counted, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    best = [F.desc("n"), F.asc("gram")]
    salted = Window.partitionBy("lang", F.pmod(F.xxhash64("gram"), F.lit(SALTS))).orderBy(*best)
    short = counts.withColumn("place", F.row_number().over(salted)).where(F.col("place") <= top)
    ranked = short.withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    profiles: dict[str, list[int]] = {}
    for row in ranked.where(F.col("place") <= top).orderBy("lang", "place").collect():
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def identify(text: Column, profiles: dict[str, list[int]], top: int = TOP) -> Column:
    """``lang_pred`` and ``score`` of a text, read as a whole.

    The score is 1 for a document whose n-grams rank as in the language, 0 if the language has none of
    them. Equal distances go to the first language by name. Null and texts without a letter are ``und``
    with score 0, as is everything if no language was learned.
    """
    names = sorted(profiles)
    known = np.unique(np.array([g for n in names for g in profiles[n]], np.int64))
    ranks = np.full((len(names), len(known) + 1), -1, np.int32)  # the last column: n-grams of no profile
    for i, name in enumerate(names):
        ranks[i, np.searchsorted(known, profiles[name])] = np.arange(len(profiles[name]))

    def one(text: str | None) -> tuple[str, float]:
        grams, n = _count(letter_ngrams(text or ""))
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        grams = grams[np.argsort(-n, kind="stable")[:top]]
        at = np.searchsorted(known, grams)
        at[(at == len(known)) | (known[np.minimum(at, len(known) - 1)] != grams)] = len(known)
        rank = ranks[:, at]
        away = np.where(rank < 0, top, np.abs(rank - np.arange(len(grams)))).sum(axis=1)
        best = int(away.argmin())
        return names[best], 1.0 - float(away[best]) / (top * len(grams))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([one(t) for t in texts], columns=["lang_pred", "score"])

    return predict(text)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fixed quarter of them, by a checksum of the id, isn't learned from."""
    docs = read_table(spark, folder, "documents", "doc_id text lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = docs.withColumn("held_out", held_out)
    profiles = learn_profiles(docs.where(~F.col("held_out")))
    return docs.select("doc_id", "held_out", identify(F.col("text"), profiles).alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score"
    )
