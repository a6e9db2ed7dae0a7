"""Helpers shared by the corpus jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.runtime import materialized, scratch_path, tidied

__all__ = ["join_side", "materialized", "read_table", "shuffle_partitions", "stored"]

BROADCAST_ROWS = 100_000  # rows of a few numbers each: some MB at most
SALTS = 64


def read_table(spark: SparkSession, folder: str, name: str, columns: str) -> DataFrame:
    """The named columns (blank-separated) of one Parquet table."""
    return spark.read.parquet(f"{folder}/{name}.parquet").select(*columns.split())


def shuffle_partitions(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def join_side(df: DataFrame, side: DataFrame, key: str, spread: Column) -> DataFrame:
    """Left join of ``df`` with a materialized ``side`` of one short row per key; null matches null.

    A side of up to ``BROADCAST_ROWS`` rows is broadcast. A larger one is repeated once per salt, and
    ``spread`` deals the rows of a frequent key out over the salts.
    """
    side = side.withColumnRenamed(key, "_side_key")
    same = df[key].eqNullSafe(side["_side_key"])
    if side.count() <= BROADCAST_ROWS:
        return df.join(F.broadcast(side), same, "left").drop("_side_key")
    side = side.withColumn("_side_salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    df = df.withColumn("_salt", F.pmod(F.xxhash64(spread), F.lit(SALTS)).cast("int"))
    joined = df.join(side, same & (df["_salt"] == side["_side_salt"]), "left")
    return joined.drop("_side_key", "_side_salt", "_salt")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a Parquet table of its own in the shared checkpoint folder, and read back."""
    path = scratch_path(df.sparkSession, name)
    with tidied(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
