"""Message-topic input and output.

A topic is read either from a Kafka cluster or from a dump: Parquet files that hold
the topic's record columns (key, value, topic, partition, offset, timestamp,
timestampType). Transport and decoding are kept apart, so the same decoder runs
over both and over batch and streaming reads alike.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.session import is_folder

# Columns of a topic record, as a Kafka source delivers them.
TOPIC_RECORD_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, `partition` INT, `offset` BIGINT, "
    "`timestamp` TIMESTAMP, timestampType INT"
)

# ISO-8601 date-time: date, 'T', time with optional fraction, then Z or an offset.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})\z"


_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def read_topic_dump(
    spark: SparkSession,
    folder: str,
    file_glob: str = "*.parquet",
    stream: bool = False,
    max_files_per_trigger: int | None = None,
    spread: int | None = None,
) -> DataFrame:
    """Read a topic dump (Parquet files with the record columns) as a table or stream.

    ``file_glob`` picks files in ``folder``; if it names a folder there, that folder
    is the dump. As a stream, files are picked up in modification order; every file is
    read once and the progress is kept in the query's checkpoint. In batch, records are
    read as the files split, or dealt to ``spread`` partitions if that is given, which
    helps with a dump of few large row groups.
    """
    if "*" not in file_glob and is_folder(spark, f"{folder.rstrip('/')}/{file_glob}"):
        folder, file_glob = f"{folder.rstrip('/')}/{file_glob}", "*.parquet"
    if not stream:
        df = spark.read.option("pathGlobFilter", file_glob).option("recursiveFileLookup", "true").parquet(folder)
        return df.repartition(spread) if spread else df
    reader = (
        spark.readStream.schema(TOPIC_RECORD_SCHEMA)
        .option("pathGlobFilter", file_glob)
        .option("recursiveFileLookup", "true")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_kafka(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    stream: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read a Kafka topic from its earliest offset (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    reader = (
        reader.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
    )
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def decode_json_messages(
    records: DataFrame,
    fields: Sequence[str],
    time_field: str,
    time_column: str = "rowtime",
) -> DataFrame:
    """Decode JSON message values into string fields plus an event-time column.

    Every record keeps ``partition``, ``offset``, ``arrival`` (the record time) and
    the raw ``value`` text, and gets a ``reason`` that is NULL for a valid message.
    A message is valid when it is one JSON object, with nothing after it, that holds
    every field as a string, a number or null, and the time field is an ISO-8601
    date-time text. Numbers come back as their text; strings are kept exactly.

    Other fields are ignored, whatever they hold. Each value is parsed and checked
    once: every step below hands its columns on through a generator, behind which
    Spark neither repeats them for each later use nor for filters on the result.
    """
    text = F.col("value").cast("string")
    shape = "ARRAY<STRUCT<" + ", ".join(f"`{f}`: VARIANT" for f in fields) + ">>"
    # In brackets, text behind the object makes the whole value invalid or a longer list.
    all_parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), shape, _STRICT)
    parsed = records.select(
        "partition", "offset", F.col("timestamp").alias("arrival"), text.alias("value"), _once(all_parsed.alias("_all"))
    )
    whole = (F.size("_all") == 1) & F.rtrim(F.col("value"), F.lit(" \t\r\n")).endswith("}")
    kept = ["partition", "offset", "arrival", "value"]
    messages = parsed.select(*kept, _once(F.when(whole, F.get("_all", F.lit(0))).alias("_msg")))

    texts = {f: f"_text{i}" for i, f in enumerate(fields)}
    read = messages.select(
        *kept, "_msg", _once(*(F.variant_get(F.col("_msg").getField(f), "$", "string").alias(t) for f, t in texts.items()))
    )
    has_all, nested = F.lit(True), F.lit(False)
    for f, t in texts.items():
        # A field that is JSON null is a variant; only a missing one is NULL.
        has_all = has_all & F.col("_msg").getField(f).isNotNull()
        # Only few texts look like a truth value, an object or a list; of these the kind is asked.
        kind = F.schema_of_variant(F.col("_msg").getField(f))
        looks_nested = F.substring(t, 1, 1).isin("{", "[") | F.col(t).isin("true", "false")
        nested = nested | F.when(looks_nested, kind.rlike("^(BOOLEAN|OBJECT|ARRAY)")).otherwise(F.lit(False))
    ts_text = F.col(texts[time_field])
    # No number reads like a date-time, so what matches is a text.
    instant = F.when(ts_text.rlike(ISO_INSTANT_PATTERN), ts_text.try_cast("timestamp"))
    timed = read.select(*kept, "_msg", *texts.values(), _once(instant.alias(time_column)))
    reason = (
        F.when(F.col("value").isNull(), F.lit("tombstone"))
        .when(F.col("_msg").isNull(), F.lit("not a JSON object"))
        .when(~has_all, F.lit("missing field"))
        .when(nested, F.lit("field is neither text, number nor null"))
        .when(ts_text.isNull(), F.lit("time is null"))
        .when(F.col(time_column).isNull(), F.lit("time is not an ISO-8601 date-time text"))
    )
    named = [F.col(t).alias(f) for f, t in texts.items() if f != time_field]
    return timed.select(
        "partition", "offset", *named, time_column, "arrival", "value", _once(reason.alias("reason"))
    )


def _once(*columns: Column) -> Column:
    """The columns, worked out once per row whatever later steps do with them."""
    return F.inline(F.array(F.struct(*columns)))


def encode_json(columns: Sequence[str | Column]) -> Column:
    """One JSON object text per row, NULL fields written as JSON null."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def write_topic_records(
    records: DataFrame,
    folder: str,
    topic: str,
    partitions: int,
    key: str = "key",
    value: str = "value",
) -> None:
    """Write (key, value) text records to a dump folder in the topic's record layout.

    Records are hashed to topic partitions by key (NULL keys spread round-robin by
    their value hash). Offsets grow within a partition, with gaps.
    """
    part = F.when(
        F.col(key).isNotNull(), F.pmod(F.xxhash64(F.col(key)), F.lit(partitions))
    ).otherwise(F.pmod(F.xxhash64(F.col(value)), F.lit(partitions))).cast("int")
    # Offsets are unique and increasing within each topic partition, with gaps,
    # as Kafka offsets may be; numbering needs no shuffle.
    (
        records.select(
            F.col(key).cast("binary").alias("key"),
            F.col(value).cast("binary").alias("value"),
            F.lit(topic).alias("topic"),
            part.alias("partition"),
            F.monotonically_increasing_id().alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        .write.mode("overwrite")
        .parquet(folder)
    )


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Publish (key, value) records to a Kafka topic (needs the Kafka connector)."""
    (
        records.selectExpr("CAST(key AS STRING) AS key", "CAST(value AS STRING) AS value")
        .write.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .save()
    )
