"""Generated rows (id, num, rowtime) for load tests, built in parallel by ``spark.range``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def range_rows(
    spark: SparkSession,
    end: int,
    keys: int,
    start: int = 1,
    step: int = 1,
    partitions: int | None = None,
) -> DataFrame:
    """Rows id = start..end (by ``step``) with num = (id - 1) mod keys and rowtime = id seconds after the epoch.

    Generation is split over ``partitions`` tasks (default: the session's default
    parallelism), so no single machine builds the rows.
    """
    ids = spark.range(start, end + 1, step, numPartitions=partitions)
    return ids.select(
        F.col("id"),
        F.pmod(F.col("id") - 1, F.lit(keys)).cast("int").alias("num"),
        F.timestamp_seconds(F.col("id")).alias("rowtime"),
    )


def range_stream(spark: SparkSession, rows_per_batch: int, keys: int, partitions: int | None = None) -> DataFrame:
    """The same (id, num, rowtime) rows as an unbounded stream, ``rows_per_batch`` per micro-batch.

    Built on Spark's ``rate-micro-batch`` source: ids continue from 1 across
    micro-batches, so every batch is reproducible from its offsets.
    """
    reader = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", str(rows_per_batch))
    if partitions:
        reader = reader.option("numPartitions", str(partitions))
    ids = reader.load().select((F.col("value") + 1).alias("id"))
    return ids.select(
        F.col("id"),
        F.pmod(F.col("id") - 1, F.lit(keys)).cast("int").alias("num"),
        F.timestamp_seconds(F.col("id")).alias("rowtime"),
    )
