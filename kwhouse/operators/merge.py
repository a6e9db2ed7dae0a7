"""Keyed upserts, surrogate ids and conformance to a target schema.

Plain Parquet has no ``MERGE``, so an upsert is a full outer join of target and batch on the
upsert key with presence flags (``coalesce`` would ignore updates to null).

Surrogate ids are ranks: new keys are range-partitioned, sorted within partitions and tagged
with their partition and position; per-partition counts (one number per partition) give the
offsets. No global single-partition window is involved, and the tagged keys are checkpointed
so a recomputed task cannot change an id.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kwhouse.runtime import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id puts the partition index above bit 33


def rank_keys(keys_df: DataFrame, keys: Sequence[str], base: int = 0, out: str = "id") -> DataFrame:
    """Dense ids ``base + 1 .. base + n`` for the distinct rows of ``keys_df[keys]`` in key order."""
    spark = keys_df.sparkSession
    checkpoint_root(spark)
    parts = max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    distinct = keys_df.select(*keys).where(_all_not_null(keys)).distinct()
    tagged = (
        distinct.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_mid"), _LOCAL_BITS)
    local = F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    counts = dict(
        (r["_part"], r["n"]) for r in tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("n")).collect()
    )
    if not counts:
        return tagged.select(*keys, F.lit(None).cast("bigint").alias(out)).limit(0)
    # offset of partition p = base + rows in partitions before p; one array literal, one entry
    # per partition, indexed by the partition number
    offsets: list[int] = []
    running = base
    for p in range(max(counts) + 1):
        offsets.append(running)
        running += counts.get(p, 0)
    offset_of = F.get(F.lit(offsets).cast("array<bigint>"), part.cast("int"))
    return tagged.select(*keys, (offset_of + local + F.lit(1)).cast("bigint").alias(out))


def _all_not_null(keys: Iterable[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def assign_ids(
    batch: DataFrame,
    keys: Sequence[str],
    existing: DataFrame | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Ids for every distinct key of ``batch``: existing keys keep theirs, new keys continue after the maximum.

    Returns ``keys`` plus ``id_col``. New keys are numbered in key order.
    """
    batch_keys = batch.select(*keys).where(_all_not_null(keys)).distinct()
    if existing is None:
        return rank_keys(batch_keys, keys, 0, id_col)
    known = existing.select(*keys, id_col)
    base = existing.agg(F.max(id_col)).first()[0] or 0
    fresh = rank_keys(batch_keys.join(known.select(*keys), list(keys), "left_anti"), keys, int(base), id_col)
    kept = known.join(batch_keys, list(keys), "left_semi")
    return kept.unionByName(fresh)


def key_violations(df: DataFrame, keys: Sequence[str], tenant_keys: Sequence[str] = ()) -> DataFrame:
    """Rows whose upsert key has a null part or repeats, with ``problem`` and ``copies``.

    Null keys are counted together per ``tenant_keys`` (the non-null part of the key).
    """
    nullable = [k for k in keys if k not in tenant_keys]
    has_null = F.lit(False)
    for k in nullable:
        has_null = has_null | F.col(k).isNull()
    group_cols = [F.col(t).alias(f"_c_{t}") for t in tenant_keys] + [has_null.alias("_c_null")]
    group_cols += [F.when(~has_null, F.col(k)).alias(f"_c_{k}") for k in nullable]
    counts = (
        df.groupBy(*group_cols)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("_c_null") | (F.col("copies") > 1))
    )
    cond = [F.col(t) == F.col(f"_c_{t}") for t in tenant_keys] + [has_null == F.col("_c_null")]
    cond += [F.when(~has_null, F.col(k)).eqNullSafe(F.col(f"_c_{k}")) for k in nullable]
    joined = df.join(counts, cond, "inner")
    return joined.select(
        *df.columns,
        F.when(F.col("_c_null"), F.lit("null key")).otherwise(F.lit("repeated key")).alias("problem"),
        "copies",
    )


def split_loadable(df: DataFrame, keys: Sequence[str], tenant_keys: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows safe to upsert and the rows to set aside (see ``key_violations``)."""
    unique = (
        df.where(_all_not_null(keys))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") == 1)
        .select(*keys)
    )
    return df.join(unique, list(keys), "left_semi"), key_violations(df, keys, tenant_keys)


def check_unique_keys(batch: DataFrame, keys: Sequence[str]) -> None:
    """Raise when a batch has a null or repeated upsert key (one distributed aggregate)."""
    bad = (
        batch.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(~_all_not_null(keys) | (F.col("_n") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        raise ValueError(f"batch has a null or repeated upsert key on {list(keys)}: {bad[0].asDict()}")


def new_ids(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    id_order: Sequence[str] = (),
    base: int | None = None,
    id_col: str = "id",
) -> DataFrame:
    """Ids for the keys of ``batch`` that ``target`` lacks, as ``keys`` and ``id_col``.

    They are numbered by ``id_order``, then by key, after ``base`` (given when ``target`` is only part
    of a table), else after the greatest id of the target.
    """
    order = list(id_order) + [k for k in keys if k not in id_order]
    fresh = batch.select(*order)
    if target is not None:
        fresh = fresh.join(target.select(*keys), list(keys), "left_anti")
        if base is None:
            base = target.agg(F.max(id_col)).first()[0]
    return rank_keys(fresh, order, int(base or 0), id_col).select(*keys, id_col)


def upsert(
    target: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    exclude_update: Iterable[str] = (),
    id_col: str | None = "id",
    guard: str | None = None,
    validate: bool = True,
    id_order: Sequence[str] = (),
    ids: DataFrame | None = None,
) -> DataFrame:
    """Merge ``batch`` into ``target`` on ``keys``.

    Matched keys take every batch column except ``id_col`` and ``exclude_update`` (nulls
    included); new keys are inserted with ids after the target maximum; target-only keys keep
    their row; nothing is deleted. With ``guard``, a matched row is replaced only when the
    batch's ``guard`` value is not older (null ranks below any value). ``validate`` rejects a
    batch with a null or repeated key. Columns the batch lacks keep their target value on
    matched rows and are null on inserted ones. New ids are those of ``new_ids``; with ``ids``, the
    caller has computed them already and has materialized the batch.
    """
    keys = list(keys)
    if ids is None and (validate or id_col):
        # the batch feeds the key check, the id ranking and the merge: compute it once
        checkpoint_root(batch.sparkSession)
        batch = batch.checkpoint(eager=True)
    if validate:
        check_unique_keys(batch, keys)
    if id_col:
        ids = new_ids(target, batch, keys, id_order, id_col=id_col) if ids is None else ids
        named = [id_col] + [c for c in batch.columns if c != id_col]
        batch = batch.drop(id_col).join(ids, keys, "left").select(*named)
    if target is None:
        return batch

    kept = {*keys, *exclude_update, *([id_col] if id_col else [])}
    columns = list(target.columns) + [c for c in batch.columns if c not in target.columns]
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in target.columns], F.lit(True).alias("_in_t"))
    b = batch.select(*[F.col(c).alias(f"_b_{c}") for c in batch.columns], F.lit(True).alias("_in_b"))
    joined = t.join(b, [F.col(f"_t_{k}") == F.col(f"_b_{k}") for k in keys], "full_outer")
    in_t, in_b = F.col("_in_t").isNotNull(), F.col("_in_b").isNotNull()
    take_batch = in_b
    if guard is not None:
        older = F.col(f"_b_{guard}").isNull() & F.col(f"_t_{guard}").isNotNull()
        older = older | (F.col(f"_b_{guard}") < F.col(f"_t_{guard}"))
        take_batch = in_b & ~(in_t & F.coalesce(older, F.lit(False)))

    def value(c: str) -> Column:
        if c not in batch.columns:
            return F.col(f"_t_{c}").alias(c)
        if c not in target.columns:
            return F.when(take_batch, F.col(f"_b_{c}")).alias(c)
        if c in kept:
            return F.when(in_t, F.col(f"_t_{c}")).otherwise(F.col(f"_b_{c}")).alias(c)
        return F.when(take_batch, F.col(f"_b_{c}")).otherwise(F.col(f"_t_{c}")).alias(c)

    return joined.select(*[value(c) for c in columns])


def conform(df: DataFrame, target_schema: T.StructType) -> DataFrame:
    """Keep the columns the target declares, in target order and types; none in common raises.

    Floating NaN becomes null on the way, since warehouse columns treat it as missing.
    """
    present = set(df.columns)
    fields = [f for f in target_schema.fields if f.name in present]
    if not fields:
        raise ValueError("no column of the frame exists in the target table")
    exprs = []
    for f in fields:
        c = F.col(f.name).cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.when(~F.isnan(c), c)
        exprs.append(c.alias(f.name))
    return df.select(*exprs)
