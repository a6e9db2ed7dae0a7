"""Relational operators over feed and warehouse DataFrames.

All operators take column names so they work on any table. Deduplication uses ranked
windows filtered to the first row, which Spark plans with a partial ``WindowGroupLimit``
before the shuffle: a key repeated millions of times contributes one row per map task.
Group counts use an aggregate joined back on the key instead of a window, so a hot key is
pre-aggregated map-side and its join can be split by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kwhouse.schemas import ARRIVAL

OrderSpec = Sequence[Column | str]


# ---------------------------------------------------------------- projections and filters


def normalize(
    df: DataFrame, drop: Iterable[str] = (), rename: Mapping[str, str] | None = None
) -> DataFrame:
    """Drop then rename columns; names absent from the frame are ignored."""
    present = set(df.columns)
    out = df.drop(*[c for c in drop if c in present])
    mapping = {k: v for k, v in (rename or {}).items() if k in out.columns}
    return out.withColumnsRenamed(mapping) if mapping else out


def tag_source_system(
    df: DataFrame,
    systems: DataFrame,
    name_col: str = "source_system",
    out: str = "source_system_id",
) -> DataFrame:
    """Stamp each row with its tenant's warehouse id; an unknown tenant name fails the job.

    The tenant registry is a fixed table (one row per tenant, the same at every data size), so
    it is broadcast: a shuffle on the tenant name would send a large tenant to one task. The
    check is an expression, so it runs inside the same stage with no extra pass over the data.
    """
    lookup = systems.select(F.col("source_name").alias("_tenant_name"), F.col("id").alias("_tenant_id"))
    joined = df.join(F.broadcast(lookup), F.col(name_col) == F.col("_tenant_name"), "left")
    checked = F.when(
        F.col("_tenant_id").isNull(),
        F.raise_error(F.concat(F.lit("unknown source system: "), F.coalesce(F.col(name_col), F.lit("NULL")))),
    ).otherwise(F.col("_tenant_id"))
    return joined.withColumn(out, checked.cast("bigint")).drop("_tenant_name", "_tenant_id")


def only_downtime(df: DataFrame, column: str = "type", value: str = "downtime") -> DataFrame:
    """Rows whose ``column`` equals ``value`` exactly (case-sensitive, untrimmed)."""
    return df.where(F.col(column) == F.lit(value))


def require(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    cond = None
    for c in columns:
        p = F.col(c).isNotNull()
        cond = p if cond is None else cond & p
    return df if cond is None else df.where(cond)


def multi_day(df: DataFrame, start_wall: str, end_wall: str) -> DataFrame:
    """Finished intervals whose wall-clock start and end fall on different calendar dates."""
    return df.where(
        F.col(end_wall).isNotNull() & (F.to_date(F.col(start_wall)) != F.to_date(F.col(end_wall)))
    )


def valid_ids(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ids without null or zero, per ``by`` columns."""
    return df.where(F.col(column).isNotNull() & (F.col(column) != 0)).select(*by, column).distinct()


# ---------------------------------------------------------------- ordering and dedup


def arrival_order(descending: bool = True) -> list[Column]:
    """Arrival order ``(fetched_at, page_no, page_pos)`` as sort columns."""
    return [F.col(c).desc() if descending else F.col(c).asc() for c in ARRIVAL]


def first_per_key(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """The first row of each key group under ``order`` (nulls in keys group together)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def last_arrival(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last-landed row of each key."""
    return first_per_key(df, keys, arrival_order(descending=True))


def first_arrival(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The first-landed row of each key."""
    return first_per_key(df, keys, arrival_order(descending=False))


def latest_per_key(df: DataFrame, keys: Sequence[str], version: Column | str) -> DataFrame:
    """The row with the greatest ``version`` per key; null versions rank last, ties go to the last arrival."""
    v = F.col(version) if isinstance(version, str) else version
    return first_per_key(df, keys, [v.desc_nulls_last(), *arrival_order(descending=True)])


def top_per_group(df: DataFrame, keys: Sequence[str], order: OrderSpec) -> DataFrame:
    """Top row per group under ``order`` (give descending columns for a maximum)."""
    return first_per_key(df, keys, order)


def dedupe_intervals(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first arrival of each interval key; null parts compare equal to null."""
    return first_arrival(df, keys)


def distinct_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``SELECT DISTINCT`` over ``columns``."""
    return df.select(*columns).distinct()


# ---------------------------------------------------------------- group counts


def group_size(df: DataFrame, keys: Sequence[str], out: str) -> DataFrame:
    """Each row gets the row count of its key group; a null key gives null."""
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(out))
    return df.join(counts, list(keys), "left")


def duplicate_rows(df: DataFrame, keys: Sequence[str], out: str = "copies") -> DataFrame:
    """Rows whose key is shared with another row, with the group size in ``out``.

    Keys compare null-safely, so null parts of a key count as equal.
    """
    counts = (
        df.groupBy(*[F.col(k).alias(f"_dup_{k}") for k in keys])
        .agg(F.count(F.lit(1)).alias(out))
        .where(F.col(out) > 1)
    )
    cond = [F.col(k).eqNullSafe(F.col(f"_dup_{k}")) for k in keys]
    return df.join(counts, cond, "inner").drop(*[f"_dup_{k}" for k in keys])


def max_value(
    df: DataFrame, column: Column | str, where: Mapping | None = None, by: Sequence[str] = ()
) -> DataFrame:
    """Maximum of ``column`` under equality filters, per ``by`` groups; null when nothing matches."""
    from kwhouse.sources.feeds import filter_by

    c = F.col(column) if isinstance(column, str) else column
    return filter_by(df, where).groupBy(*by).agg(F.max(c).alias("max_value"))


def apply_functions(df: DataFrame, functions: Mapping[str, str]) -> DataFrame:
    """One aggregate row: each named SQL function applied to its column, aliased ``{fn}_{column}``."""
    return df.select(*[F.call_function(fn, F.col(c)).alias(f"{fn}_{c}") for c, fn in functions.items()])


# ---------------------------------------------------------------- key lookups


def resolve_key(
    df: DataFrame,
    dim: DataFrame,
    on: Mapping[str, str],
    value: str = "id",
    out: str = "id",
    how: str = "left",
) -> DataFrame:
    """Replace vendor ids with surrogate ids from ``dim``.

    ``on`` maps frame columns to dimension columns. The dimension is reduced to the greatest
    ``value`` per key first, so the lookup never multiplies rows; null keys never match.
    ``how="inner"`` drops rows without a match.
    """
    dim_keys = list(on.values())
    aliases = {d: f"_dim_{i}" for i, d in enumerate(dim_keys)}
    reduced = dim.groupBy(*[F.col(d).alias(aliases[d]) for d in dim_keys]).agg(
        F.max(F.col(value)).alias("_dim_value")
    )
    cond = [F.col(src) == F.col(aliases[d]) for src, d in on.items()]
    joined = df.join(reduced, cond, how)
    if out in df.columns:
        joined = joined.drop(out)
    return joined.withColumnRenamed("_dim_value", out).drop(*aliases.values())


def resolve_required(df: DataFrame, dim: DataFrame, on: Mapping[str, str], value: str = "id", out: str = "id") -> DataFrame:
    """``resolve_key`` that drops rows whose key does not resolve."""
    return resolve_key(df, dim, on, value, out, how="inner")


def map_status(
    df: DataFrame,
    codes: DataFrame,
    dictionary: str,
    column: str,
    tenant: str = "source_system_id",
    out: str | None = None,
) -> DataFrame:
    """Replace status text with its dictionary id within the tenant, ignoring case only.

    No trimming is applied; among case duplicates the greatest id wins; unknown text gives null.
    """
    target = out or column
    lookup = (
        codes.where(F.col("dictionary") == F.lit(dictionary))
        .groupBy(F.lower(F.col("source_status")).alias("_status_key"), F.col("source_entity").alias("_status_tenant"))
        .agg(F.max("id").alias("_status_id"))
    )
    # the dictionaries are a fixed table, at most one row per status text and tenant
    joined = df.join(
        F.broadcast(lookup),
        (F.lower(F.col(column)) == F.col("_status_key")) & (F.col(tenant) == F.col("_status_tenant")),
        "left",
    )
    if target in df.columns:
        joined = joined.drop(target)
    return joined.withColumnRenamed("_status_id", target).drop("_status_key", "_status_tenant")


def restrict_to_keys(dim: DataFrame, df: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Dimension rows referenced by ``df`` (``on`` maps dimension columns to frame columns).

    A semi join: each dimension row appears once however often it is referenced, and the
    batch keys never travel through the driver.
    """
    cond = [dim[d] == df[s] for d, s in on.items()]
    return dim.join(df, cond, "left_semi")


# ---------------------------------------------------------------- reshaping


def union_batches(frames: Sequence[DataFrame]) -> DataFrame:
    """Union-all by column name; columns a batch lacks become null."""
    if not frames:
        raise ValueError("union_batches needs at least one frame")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def explode_links(df: DataFrame, array: str, out: str, pos: str = "pos") -> DataFrame:
    """One row per array element with its 0-based position; an empty or null list gives one null row."""
    return df.select("*", F.posexplode_outer(F.col(array)).alias(pos, out))


def flatten_struct(df: DataFrame, column: str, drop: Iterable[str] = ()) -> DataFrame:
    """Promote the fields of struct ``column`` to top-level columns, less ``drop``; the struct goes."""
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    skip = set(drop)
    fields = [f.name for f in dtype.fields if f.name not in skip]
    return df.select(
        *[c for c in df.columns if c != column],
        *[F.col(column).getField(f).alias(f) for f in fields],
    )
