"""Helpers the corpus operators share: session set-up, tables written to cut lineage, checked broadcasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import prepare, run_folder

# Texts can be long, so Python workers get fewer rows at a time than Spark's default of 10,000.
ARROW_ROWS = "1000"

# A side of a join is broadcast only when its written table has at most this many rows.
# The callers' rows are narrow (a few dozen bytes), so this stays within some 100 MB.
BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20


def ready(spark: SparkSession) -> SparkSession:
    """Prepare the session and bound the rows that one Arrow batch carries."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", ARROW_ROWS)
    return spark


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's checkpoint folder and read it back.

    Later stages then start from files on shared storage: a lost executor costs
    the tasks it ran, not the steps before.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, max_rows: int = BROADCAST_ROWS, size: Column | None = None) -> DataFrame:
    """``table`` with a broadcast hint if it was counted to be small, unchanged otherwise.

    ``table`` should be a written table, whose count is read from file footers. If its
    rows have parts of any length, ``size`` gives their bytes, BROADCAST_BYTES at most in all.
    """
    if size is None:
        return F.broadcast(table) if table.count() <= max_rows else table
    rows, total = table.agg(F.count("*"), F.sum(size)).first()
    return F.broadcast(table) if rows <= max_rows and (total or 0) <= BROADCAST_BYTES else table
