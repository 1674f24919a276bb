"""Sinks that number rows across a whole stream, whatever micro-batches and restarts it comes in.

Each micro-batch leaves a small mark with the number it ended at, and the next one goes
on from there. Batches and marks are stored by batch id, so a repeated batch replaces
itself.

* ``PositionedLog`` -- a change log in which later batches have higher positions.
* ``SampledPrint``  -- prints and keeps one row in every N.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.operators.ordering import number_by_sequence
from rillet.session import is_folder
from rillet.streaming.sinks import append_batch, print_rows


class _Marks:
    """The last number of every micro-batch."""

    def __init__(self, folder: str):
        self.folder = folder

    def before(self, spark: SparkSession, batch_id: int) -> int:
        """The last number of the batch before, 0 for the first."""
        if batch_id == 0:
            return 0
        row = spark.read.schema("last BIGINT").parquet(f"{self.folder}/batch={batch_id - 1}").first()
        return row["last"]

    def put(self, spark: SparkSession, batch_id: int, **values: int) -> None:
        columns = [F.lit(v).cast("bigint").alias(k) for k, v in values.items()]
        append_batch(spark.range(0, 1, 1, 1).select(*columns), batch_id, self.folder)


class PositionedLog:
    """A stored log whose rows get a ``pos`` that is unique and rises from batch to batch.

    Rows keep their place in the batch's files (partition and index). Together with
    the mark of the batch that gives the position when the log is read, so nothing
    is sorted or written twice; positions may leave gaps.
    """

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")
        self._marks = _Marks(f"{self.folder}/marks")

    def append(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        index = F.monotonically_increasing_id().bitwiseAND(F.lit(2**33 - 1))
        append_batch(batch.select("*", F.spark_partition_id().alias("_part"), index.alias("_index")), batch_id, f"{self.folder}/rows")
        stored = spark.read.schema("_part INT, _index BIGINT").parquet(f"{self.folder}/rows/batch={batch_id}")
        parts, longest = stored.agg(F.max("_part") + 1, F.max("_index") + 1).first()
        start = self._marks.before(spark, batch_id)
        self._marks.put(spark, batch_id, start=start, parts=parts or 1, last=start + (parts or 0) * (longest or 0))

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The log with ``pos`` as its first column; ``schema`` is that of the batches."""
        if not is_folder(spark, f"{self.folder}/rows"):
            return spark.createDataFrame([], T.StructType([T.StructField("pos", T.LongType()), *schema.fields]))
        place = [T.StructField("_part", T.IntegerType()), T.StructField("_index", T.LongType()), T.StructField("batch", T.LongType())]
        rows = spark.read.schema(T.StructType([*schema.fields, *place])).parquet(f"{self.folder}/rows")
        marks = spark.read.schema("start BIGINT, parts BIGINT, last BIGINT, batch BIGINT").parquet(self._marks.folder)
        pos = F.col("start") + F.col("_index") * F.col("parts") + F.col("_part") + 1
        return rows.join(marks, "batch").select(pos.alias("pos"), *schema.names)


class SampledPrint:
    """Prints one row in ``every`` as the stream runs, and keeps the printed rows with their number as ``pos``.

    Rows are numbered from 1 by ``sequence``, a column of whole numbers without
    repeats that rises along the stream.
    """

    def __init__(self, folder: str, sequence: str, every: int = 100):
        self.folder, self.sequence, self.every = folder.rstrip("/"), sequence, every
        self._marks = _Marks(f"{self.folder}/marks")

    def write(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            start = self._marks.before(spark, batch_id)
            numbered = number_by_sequence(batch, self.sequence, "pos").withColumn("pos", F.col("pos") + F.lit(start))
            append_batch(numbered.where(F.col("pos") % self.every == 0), batch_id, f"{self.folder}/rows")
            self._marks.put(spark, batch_id, last=start + batch.count())
        finally:
            batch.unpersist()
        print_rows(spark.read.schema(numbered.schema).parquet(f"{self.folder}/rows/batch={batch_id}"), f"[batch {batch_id}] ")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """The printed rows, ``pos`` first; ``schema`` is that of the stream."""
        full = T.StructType([*schema.fields, T.StructField("pos", T.LongType())])
        found = is_folder(spark, f"{self.folder}/rows")
        rows = spark.read.schema(full).parquet(f"{self.folder}/rows") if found else spark.createDataFrame([], full)
        return rows.select("pos", *schema.names)

