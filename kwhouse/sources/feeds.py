"""Reading landed feeds and warehouse lookups.

Feeds are read with their declared schema, so column pruning and filter pushdown reach the
Parquet scan and a drifting file schema fails loudly instead of silently changing types.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.functions import parse_instant
from kwhouse.schemas import SCHEMAS


class Feeds:
    """The landed tables of one folder, ``{base}/{name}.parquet``, read with declared schemas."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.read(name)
        raise AttributeError(name)


def read_since(feed: DataFrame, column: str, since: Any, out: str | None = None) -> DataFrame:
    """Records whose ``column`` timestamp text is strictly later than ``since``.

    ``since`` is a literal or a ``Column`` (for a per-tenant bound joined onto the feed).
    Rows with a null or unparseable stamp are excluded.
    """
    bound = since if isinstance(since, Column) else F.lit(since).cast("timestamp")
    stamp = parse_instant(column)
    df = feed.where(stamp > bound)
    return df.withColumn(out, stamp) if out else df


def _predicate(column: str, value: Any) -> Column:
    c = F.col(column)
    if value is None:
        return c.isNull()
    if isinstance(value, (list, tuple, set, frozenset)):
        values = list(value)
        return c.isin(values) if values else F.lit(False)
    return c == F.lit(value)


def filter_by(df: DataFrame, where: Mapping[str, Any] | None) -> DataFrame:
    """AND of predicates: a scalar means ``=``, a collection ``IN`` (empty matches nothing), None ``IS NULL``."""
    if not where:
        return df
    cond = None
    for column, value in where.items():
        p = _predicate(column, value)
        cond = p if cond is None else cond & p
    return df.where(cond)


def select_table(
    df: DataFrame,
    columns: Iterable[str],
    functions: Mapping[str, str] | None = None,
    where: Mapping[str, Any] | None = None,
    distinct: bool = False,
) -> DataFrame:
    """Projected, filtered, optionally distinct read of a table.

    ``functions`` maps a column to a SQL function name applied to it (aliased
    ``{function}_{column}``). Unknown columns and an empty selection raise ``ValueError``.
    """
    cols = list(columns)
    funcs = dict(functions or {})
    if not cols and not funcs:
        raise ValueError("select_table needs at least one column")
    unknown = [c for c in cols + list(funcs) + list(where or {}) if c not in df.columns]
    if unknown:
        raise ValueError(f"unknown columns: {unknown}")
    out = filter_by(df, where)
    exprs = [F.col(c) for c in cols] + [
        F.call_function(fn, F.col(c)).alias(f"{fn}_{c}") for c, fn in funcs.items()
    ]
    out = out.select(*exprs)
    return out.distinct() if distinct else out
