"""The warehouse: Parquet tables below one root, partitioned by key band and written by Spark alone.

An upsert rewrites the bands it touches with Spark's dynamic partition overwrite: new files are
written aside and take the place of the old ones when the job ends, so a table holds each row once
and nothing that was replaced stays behind. How far each feed is loaded stands in a table of its
own, which a load writes last; a load that fails before that is simply run again.

One load at a time may write a table. A driver lost in the very moment in which Spark swaps the
files of several bands can leave some of them in the table's ``.spark-staging`` folder.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kwhouse.schemas import UPSERT_KEYS

BAND = "band"
NO_BAND = "none"  # an empty file that holds the schema, so that a table without rows can be read
PROGRESS, LAST_IDS = "load_progress", "last_ids"
MISSING = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


class Warehouse:
    """Tables of one warehouse root, each a Parquet folder partitioned by ``band``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str, bands: Sequence[str] | None = None) -> DataFrame | None:
        """The table, or only its rows in ``bands``; None when it has never been written."""
        try:
            rows = self.spark.read.parquet(self.path(table))
        except AnalysisException as error:
            if error.getCondition() in MISSING:
                return None
            raise
        return (rows if bands is None else rows.where(F.col(BAND).isin(*bands))).drop(BAND)

    def write_bands(self, table: str, rows: DataFrame, band: Column) -> None:
        """Put ``rows`` in the place of all stored rows of the bands they belong to.

        ``rows`` may be derived from the table itself. They are gathered by band before writing:
        a small band is one file, a large one several of even size.
        """
        if self.read(table) is None:
            rows.limit(0).write.mode("overwrite").parquet(f"{self.path(table)}/{BAND}={NO_BAND}")
        gathered = rows.withColumn(BAND, band).hint("rebalance", BAND)
        writer = gathered.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BAND).parquet(self.path(table))

    def empty_band(self, table: str, label: str) -> None:
        """Leave one band of a stored table without rows."""
        nothing = self.spark.createDataFrame([], self.read(table).schema)
        nothing.write.mode("overwrite").parquet(f"{self.path(table)}/{BAND}={label}")

    def write_whole(self, table: str, rows: DataFrame) -> None:
        """Replace a table by ``rows``, which must not be derived from it."""
        rows.write.mode("overwrite").parquet(self.path(table))

    # -- what the next load has to know, without a scan of the tables

    def progress(self, table: str) -> DataFrame | None:
        """``(source_system_id, newest)``: up to when the table has been loaded, per tenant."""
        return self._noted(PROGRESS, table)

    def advance(self, table: str, loaded: DataFrame, stamp: str) -> None:
        """Note the greatest ``stamp`` that is loaded of each tenant; a load does so last."""
        newest = loaded.select("source_system_id", F.col(stamp).alias("newest"))
        before = self.progress(table)
        both = newest if before is None else newest.unionByName(before)
        self.write_bands(PROGRESS, both.groupBy("source_system_id").agg(F.max("newest").alias("newest")), F.lit(table))

    def last_id(self, table: str) -> int:
        """The greatest id that has been given out for the table."""
        noted = self._noted(LAST_IDS, table)
        return (noted.agg(F.max("id")).first()[0] if noted is not None else None) or 0

    def reserve_ids(self, table: str, last: int) -> None:
        """Note ids up to ``last`` as given out, before rows with them are written."""
        self.write_bands(LAST_IDS, self.spark.range(last, last + 1, numPartitions=1), F.lit(table))

    def _noted(self, notes: str, table: str) -> DataFrame | None:
        return self.read(notes, [table])


def write_table(
    df: DataFrame,
    table: str,
    destination: str,
    mode: str = "parquet",
    keys: tuple[str, ...] | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
) -> None:
    """Persist one warehouse table under its upsert key.

    ``mode="parquet"``: a new plain Parquet folder at ``destination``, sorted by key within files.
    ``mode="catalog"``: a catalog table named ``destination``, bucketed and sorted by the key so
    later joins and merges on the key need no shuffle of this side.
    ``mode="jdbc"``: rows go to staging table ``{table}_staging`` at JDBC url ``destination``;
    one ``INSERT ... ON CONFLICT`` statement on the key then merges them inside the database.
    """
    key = tuple(keys or UPSERT_KEYS[table])
    if mode == "parquet":
        # rows clustered by key: file statistics then let key lookups skip files
        df.sortWithinPartitions(*key).write.mode("errorifexists").parquet(destination)
    elif mode == "catalog":
        buckets = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        df.write.mode("overwrite").bucketBy(buckets, *key).sortBy(*key).saveAsTable(destination)
    elif mode == "jdbc":
        props = dict(jdbc_properties or {})
        staging = f"{table}_staging"
        df.write.mode("overwrite").jdbc(destination, staging, properties=props)
        cols = ", ".join(df.columns)
        updates = ", ".join(f"{c} = EXCLUDED.{c}" for c in df.columns if c not in key and c != "id")
        sql = (
            f"INSERT INTO {table} ({cols}) SELECT {cols} FROM {staging} "
            f"ON CONFLICT ({', '.join(key)}) DO UPDATE SET {updates}"
        )
        jvm = df.sparkSession._jvm
        jprops = jvm.java.util.Properties()
        for k, v in props.items():
            jprops.setProperty(k, v)
        conn = jvm.java.sql.DriverManager.getConnection(destination, jprops)
        try:
            conn.createStatement().executeUpdate(sql)
        finally:
            conn.close()
    else:
        raise ValueError(f"unknown write mode {mode!r}")
