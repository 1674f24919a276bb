"""Running Structured Streaming queries: table streams, checkpoints and file sinks.

Every query writes through a checkpoint in the session's checkpoint directory, so a
restarted query resumes where it stopped without losing or repeating rows. The
``availableNow`` trigger processes everything present, in as many micro-batches as
the source limits allow, then stops: the way to run a stream as a job.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rillet.session import is_folder, run_folder
from rillet.streaming.sinks import append_batch, print_sample_batch


def prepare_streaming(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Options for stateful queries: state shuffle width is fixed at a query's first start."""
    if shuffle_partitions is not None:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled", "true")


def read_table_stream(
    spark: SparkSession,
    tables_dir: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` of ``tables_dir`` as a stream.

    The table is the file or folder ``<tables_dir>/<name>.parquet``, or a folder
    ``<tables_dir>/<name>/``; a folder's Parquet files may arrive over time and are
    read oldest first.
    The schema is taken from the table itself, so the stream never infers.
    """
    base = tables_dir.rstrip("/")
    target = next((p for p in (f"{base}/{name}", f"{base}/{name}.parquet") if is_folder(spark, p)), None)
    if target is not None:
        reader = spark.readStream.schema(spark.read.parquet(target).schema)
    else:
        schema = spark.read.parquet(f"{base}/{name}.parquet").schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", f"{name}.parquet")
        target = base
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(target)


def read_folder_stream(
    spark: SparkSession, folder: str, schema, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of Parquet files as a stream, oldest files first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def start(
    stream: DataFrame,
    checkpoint: str,
    *,
    every: str | None = None,
    sink_path: str | None = None,
    output_mode: str = "append",
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    sink_format: str = "parquet",
    options: dict[str, str] | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``stream``: over everything available now, or with a micro-batch ``every`` so often."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    if query_name:
        writer = writer.queryName(query_name)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()


def run_available(stream: DataFrame, checkpoint: str, **sink) -> None:
    """Run ``stream`` over everything available now and wait for it to finish; ``sink`` as for ``start``."""
    query = start(stream, checkpoint, **sink)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_to_table(
    stream: DataFrame, label: str, output_mode: str = "append", print_every: int | None = None
) -> DataFrame:
    """Run an append stream into a fresh Parquet sink and return the sink as a table.

    With ``print_every`` about one row in so many is also printed as it passes.
    """
    spark = stream.sparkSession
    folder = run_folder(spark, label)
    if print_every:

        def store_and_print(batch: DataFrame, batch_id: int) -> None:
            append_batch(batch, batch_id, f"{folder}/data")
            print_sample_batch(spark.read.schema(batch.schema).parquet(f"{folder}/data/batch={batch_id}"), batch_id, print_every, batch.columns)

        run_available(stream, f"{folder}/checkpoint", output_mode=output_mode, foreach_batch=store_and_print)
        return spark.read.schema(stream.schema).parquet(f"{folder}/data").select(*stream.columns)
    run_available(stream, f"{folder}/checkpoint", sink_path=f"{folder}/data", output_mode=output_mode)
    return spark.read.schema(stream.schema).parquet(f"{folder}/data")
