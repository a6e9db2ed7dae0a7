from __future__ import annotations

import time

from pyspark.sql import functions as F

from kwhouse.runtime import materialized


def shuffle_files(spark) -> set[str]:
    files = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().getAllFiles().mkString("\n")
    return {name for name in files.split("\n") if "shuffle_" in name}


def test_materialized_leaves_no_shuffle_files(spark):
    before = shuffle_files(spark)
    counts = spark.range(1000).groupBy((F.col("id") % 10).alias("k")).count()
    assert len(materialized(counts).collect()) == 10
    waited = time.monotonic() + 20  # Spark removes them in the background
    while (left := shuffle_files(spark) - before) and time.monotonic() < waited:
        time.sleep(0.2)
    assert not left
