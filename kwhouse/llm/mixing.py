"""Mix the sources of a corpus to target weights by repeating or dropping whole documents.

The sizes are added up per source. A source's repetition rate is its target over its size; each of its
documents is taken floor(rate) times, plus once more with a probability equal to the fraction. That
draw is a hash of the document and a seed, so a rerun takes the same documents. A few very long
documents can carry a source far from its target, so each source uses the seed, of ``SEEDS`` tried,
whose draws come nearest. Everything is a DataFrame expression; only one row per source is joined back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.llm.common import join_side, materialized, read_table
from kwhouse.operators.merge import rank_keys

WORD = r"[^\x20\x09-\x0D]+"
SEEDS = 32
CYCLE = (5, 2, 1)
MAX_REPEATS = 3


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: Sequence[float] = CYCLE) -> DataFrame:
    """``source, weight``: the weights of ``cycle`` in turn, over the sources by code point, null last."""
    ranks = rank_keys(sources, ["source"], 0, "rank")
    last = ranks.count() + 1
    turn = F.coalesce("rank", F.lit(last)) - 1
    weight = F.get(F.lit([float(w) for w in cycle]), F.pmod(turn, F.lit(len(cycle))).cast("int"))
    return sources.join(ranks, "source", "left").select("source", weight.alias("weight"))


def capped_targets(totals: DataFrame, max_repeats: float) -> DataFrame:
    """Adds ``target`` to ``source, source_size, weight``.

    The sum of all sizes is shared by weight. No target exceeds ``max_repeats`` times its source's
    size; what is above is shared again by weight among the others, until none is above. In each step
    one row of sums reaches the driver.
    """
    cap = F.col("source_size") * F.lit(float(max_repeats))
    total = totals.agg(F.sum("source_size")).first()[0] or 0
    level, held = 0.0, -1
    while True:
        full = cap <= F.col("weight") * F.lit(level)
        row = totals.agg(
            F.count_if(full).alias("held"),
            F.sum(F.when(full, cap).otherwise(0.0)).alias("size"),
            F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if row["held"] == held or not row["weight"]:
            break
        held, level = row["held"], (total - row["size"]) / row["weight"]
    share = F.col("weight") * F.lit(level) if row["weight"] else cap
    return totals.withColumn("target", F.least(cap, share))


def _draw(seed: Column, key: str) -> Column:
    """A number from 0 to below 1 that depends on the seed, the document's key and its size only."""
    return F.shiftrightunsigned(F.xxhash64(seed, F.col(key), F.col("size")), 11) / F.lit(float(1 << 53))


def mix_sources(
    docs: DataFrame,
    key: str = "doc_id",
    cycle: Sequence[float] = CYCLE,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Adds ``source_size``, ``target`` and ``copies`` (times to take the row) to rows with ``size`` and ``source``.

    Existing columns of these names are replaced. Null is a source like any other. Rows with equal key
    and size share their draw. A source of size 0 has target 0 and its documents no copies.
    """
    docs = docs.drop("source_size", "target", "copies")
    sizes = materialized(docs.select(key, "source", "size"))
    totals = materialized(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    weights = cyclic_weights(totals.select("source"), cycle).withColumnRenamed("source", "_source")
    weighted = totals.join(weights, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    rate = F.least(F.lit(float(max_repeats)), F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    plan = capped_targets(materialized(weighted), max_repeats).withColumn("rate", rate)
    plan = materialized(plan.drop("weight"))

    fraction = F.col("rate") - F.floor("rate")
    drawn = [F.sum(F.when(_draw(F.lit(s), key) < fraction, F.col("size")).otherwise(0)) for s in range(SEEDS)]
    wanted = F.first("target") - F.floor(F.first("rate")) * F.first("source_size")
    misses = F.array(*[F.struct(F.abs(d - wanted).alias("miss"), F.lit(s).alias("seed")) for s, d in enumerate(drawn)])
    seeds = join_side(sizes, plan, "source", F.col(key)).groupBy("source").agg(F.array_min(misses)["seed"].alias("seed"))
    seeds = seeds.withColumnRenamed("source", "_source")
    plan = materialized(plan.join(seeds, F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))

    extra = (_draw(F.col("seed"), key) < fraction).cast("long")
    mixed = join_side(docs, plan, "source", F.col(key)).withColumn("copies", F.floor("rate") + extra)
    return mixed.drop("rate", "seed")


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` says; rows with 0 copies go."""
    taken = mixed.where(F.col("copies") > 0)
    return taken.withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = read_table(spark, folder, "documents", "doc_id source text")
    sized = materialized(docs.select("doc_id", "source", count_words(F.col("text")).alias("size")))
    mixed = mix_sources(sized)
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select("doc_id", "source", "size", "source_size", "target", taken)
