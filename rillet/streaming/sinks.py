"""Idempotent sinks for ``foreachBatch``: keyed upsert tables, document appends, change logs.

``foreachBatch`` delivers a micro-batch at least once: after a failure the same
batch id may be written again. Every sink here makes that replay harmless.

* ``KeyedTable``   -- one row per key, later versions replace earlier ones (upsert):
  batches are appended, and reading takes the latest row of each key or combines them.
* ``append_batch`` -- rows without a natural key: each batch goes to a folder named
  by its batch id, overwritten on replay, so no copies appear.
* ``jdbc_upsert``  -- merge a batch into a database table through a staging table.
* ``print_sample_batch`` -- print about one row in N of each batch from the executors.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.session import is_folder


def document_id(keys: Sequence[str | Column], delimiter: str = "_", null_literal: str = "null") -> Column:
    """Document id from key columns: texts joined by ``delimiter``, NULL written as ``null_literal``."""
    parts = [F.coalesce((F.col(k) if isinstance(k, str) else k).cast("string"), F.lit(null_literal)) for k in keys]
    return F.concat_ws(delimiter, *parts)


def append_batch(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Write one micro-batch to ``folder/batch=<id>``, replacing an earlier attempt."""
    batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")


def print_sample_batch(batch: DataFrame, batch_id: int, every: int, keys: Sequence[str]) -> None:
    """A print sink: about one row in ``every`` of each micro-batch, chosen by a hash of ``keys``.

    The sample is printed by the executors that hold the rows (their standard
    output), so nothing is gathered on the driver.
    """
    print_rows(batch.where(F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(every)) == 0), f"[batch {batch_id}] ")


def print_rows(rows: DataFrame, prefix: str = "") -> None:
    """Print every row, as comma-separated text, on the executor that holds it."""

    def emit(part):
        for row in part:
            print(prefix + ",".join("" if v is None else str(v) for v in row))

    rows.foreachPartition(emit)


class KeyedTable:
    """One row per key, over all micro-batches.

    Every batch is appended as Parquet to a folder named by its batch id, which a
    replay overwrites. Reading takes each key's row from its last batch, or combines its
    rows by ``merge``, an aggregate for each other column.

    Every ``merge_every`` batches the whole table is written to ``<folder>-merged``, so
    reading takes one such table and the few batches after it, however many there
    were. Batches up to the newest merged table are not read again; nothing is removed.
    """

    def __init__(
        self,
        folder: str,
        keys: Sequence[str],
        fail_on_error: bool = True,
        merge: Mapping[str, Column] | None = None,
        merge_every: int = 100,
    ):
        self.folder = folder.rstrip("/")
        self.keys = list(keys)
        self.fail_on_error = fail_on_error
        self.merge = merge
        self.merge_every = merge_every

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Store the batch, which holds at most one row per key."""
        try:
            append_batch(batch, batch_id, self.folder)
            if (batch_id + 1) % self.merge_every == 0:
                merged = self._rows(batch.sparkSession, batch.schema, upto=batch_id)
                merged.write.mode("overwrite").parquet(f"{self.folder}-merged/upto={batch_id}")
        except Exception:
            if self.fail_on_error:
                raise

    def merged_upto(self, spark: SparkSession, before: int | None = None) -> int | None:
        """The last batch in the newest whole merged table, or in the newest one ``before`` a batch."""
        pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.folder}-merged/upto=*/_SUCCESS")
        files = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        found = [int(f.getPath().getParent().getName().partition("=")[2]) for f in files.globStatus(pattern) or []]
        return max((n for n in found if before is None or n < before), default=None)

    def _rows(self, spark: SparkSession, schema, upto: int | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
        stored = reader.parquet(self.folder)
        columns = [c for c in stored.columns if c != "batch"]
        if upto is not None:
            stored = stored.where(F.col("batch") <= upto)
        merged = self.merged_upto(spark, before=upto)
        if merged is not None:
            whole = spark.read.schema(stored.select(*columns).schema).parquet(f"{self.folder}-merged/upto={merged}")
            stored = stored.where(F.col("batch") > merged).unionByName(whole.withColumn("batch", F.lit(merged)))
        if self.merge is not None:
            return stored.groupBy(*self.keys).agg(*(value.alias(c) for c, value in self.merge.items())).select(*columns)
        latest = stored.groupBy(*self.keys).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
        return latest.select(*(F.col("row").getField(c).alias(c) for c in columns))

    def read(self, spark: SparkSession, schema=None) -> DataFrame:
        """The current table."""
        if not is_folder(spark, self.folder):
            if schema is None:
                raise ValueError("empty table and no schema")
            return spark.createDataFrame([], schema)
        return self._rows(spark, schema)


def jdbc_upsert(
    batch: DataFrame,
    url: str,
    table: str,
    keys: Sequence[str],
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Merge a micro-batch into a database table keyed by ``keys``.

    The batch is written in parallel to a staging table, then one MERGE statement
    moves it into the target inside the database. Credentials come from
    ``properties``. The MERGE runs through the JVM's JDBC driver manager.
    """
    props = dict(properties or {})
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    batch.write.mode("overwrite").option("batchsize", str(batch_size)).jdbc(url, staging, properties=props)
    cols = batch.columns
    on = " AND ".join(f"(t.{k} = s.{k} OR (t.{k} IS NULL AND s.{k} IS NULL))" for k in keys)
    updates = ", ".join(f"{c} = s.{c}" for c in cols if c not in keys)
    merge = (
        f"MERGE INTO {table} t USING {staging} s ON {on} "
        + (f"WHEN MATCHED THEN UPDATE SET {updates} " if updates else "")
        + f"WHEN NOT MATCHED THEN INSERT ({', '.join(cols)}) VALUES ({', '.join('s.' + c for c in cols)})"
    )
    jvm = batch.sparkSession.sparkContext._jvm
    jprops = jvm.java.util.Properties()
    for k, v in props.items():
        jprops.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, jprops)
    try:
        stmt = conn.createStatement()
        stmt.executeUpdate(merge)
        stmt.executeUpdate(f"DROP TABLE {staging}")
        stmt.close()
    finally:
        conn.close()
