"""Token counts of a corpus from one exact histogram of document lengths.

Every text is encoded once. Documents are added up by length, and sums over all lengths from a given one
upwards answer what a context limit costs: how many documents are longer, and how many tokens remain when
each document is cut at the limit. No later question needs the texts again.
"""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kwhouse.llm.common import materialized, read_table
from kwhouse.llm.packing import load_encoder

BAND = 1024  # lengths summed by one task


def count_tokens(text: Column, tokenizer: str | None = None) -> Column:
    """Number of tokens of a whole text, without special tokens; 0 for null.

    ``tokenizer`` is a file that every worker can open (default: ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``).
    """

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        encode = load_encoder(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        return texts.map(lambda t: len(encode(t or ""))).astype("int64")

    return counted(text)


def length_histogram(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``length, n_docs`` and, for each length that occurs, the sums that answer for it as a context limit.

    ``docs_from`` and ``tokens_from``: documents of this length or longer, and their tokens.
    ``tokens_cut``: tokens of the corpus if every document is cut at this length.
    ``share``: part of the documents that fit whole, which is the quantile of the length.
    Every row of ``docs`` counts, repeated ones too.
    """
    counts = docs.select(count_tokens(F.col("text"), tokenizer).alias("length")).groupBy("length")
    counts = materialized(counts.agg(F.count(F.lit(1)).alias("n_docs")))
    counts = counts.withColumn("band", F.floor(F.col("length") / BAND))
    tokens = F.col("length") * F.col("n_docs")
    # sums of whole bands first, so that no task orders all lengths
    bands = counts.groupBy("band").agg(F.sum("n_docs").alias("band_docs"), F.sum(tokens).alias("band_tokens"))
    above = Window.orderBy(F.desc("band")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    bands = bands.select(
        "band",
        *[F.coalesce(F.sum(f"band_{x}").over(above), F.lit(0)).alias(f"{x}_above") for x in ("docs", "tokens")],
        *[F.sum(f"band_{x}").over(everything).alias(f"all_{x}") for x in ("docs", "tokens")],
    )
    within = Window.partitionBy("band").orderBy(F.desc("length"))
    sums = counts.join(bands, "band").withColumns(
        {
            "docs_from": F.sum("n_docs").over(within) + F.col("docs_above"),
            "tokens_from": F.sum(tokens).over(within) + F.col("tokens_above"),
        }
    )
    cut = F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("docs_from")
    share = (F.col("all_docs") - F.col("docs_from") + F.col("n_docs")) / F.col("all_docs")
    return sums.select("length", "n_docs", "docs_from", "tokens_from", cut.alias("tokens_cut"), share.alias("share"))


def tokens_within(histogram: DataFrame, limit: int) -> int:
    """Tokens that remain if every document is cut at ``limit``, which need not occur as a length."""
    longer = F.col("length") >= limit
    after = F.min_by(F.struct("docs_from", "tokens_from"), F.when(longer, F.col("length")))
    row = histogram.agg(F.max("tokens_from").alias("total"), after.alias("after")).first()
    if not row["after"]:
        return row["total"] or 0
    return row["total"] - row["after"]["tokens_from"] + limit * row["after"]["docs_from"]


def length_quantile(histogram: DataFrame, share: float) -> int | None:
    """The smallest length that ``share`` of the documents don't exceed; None without documents."""
    return histogram.where(F.col("share") >= share).agg(F.min("length")).first()[0]


def document_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """The length histogram of all documents, with the sums for every context limit."""
    return length_histogram(read_table(spark, folder, "documents", "text"))
