"""Streaming jobs over ``order_feed`` and the join pair, run as Structured Streaming queries.

Each job reads its tables as streams, runs to completion over the data present
(``availableNow``) through a checkpoint in a fresh run folder, and returns what its
sink holds. Callers that keep a checkpoint across runs use the builders (the
``*_stream`` functions and ``distinct_pair_updates``, which return the unstarted
streaming DataFrame) with ``rillet.streaming.runner.run_available``; a restart on
that checkpoint resumes without losing or repeating rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.aggregates import MeanValue
from rillet.operators import relational as rel
from rillet.session import is_folder, prepare, run_folder, unique_name
from rillet.streaming.joins import outer_join_changelog, semi_join_stream, without_detours
from rillet.streaming.positions import PositionedLog, SampledPrint
from rillet.streaming.runner import prepare_streaming, read_table_stream, run_available, stream_to_table
from rillet.streaming.sinks import KeyedTable, append_batch, document_id
from rillet.streaming.stateful import (
    Frame,
    Reduce,
    UseAggregator,
    first_occurrence_updates,
    only_new_keys,
    over_event_time,
    sliding_count_windows,
    tumbling_count_windows,
    window_aggregate,
)

WATERMARK = "60 seconds"
MINUTE_US = 60_000_000
PAIR_LOG = ["is_add", "a", "b", "e"]


def _start(spark: SparkSession) -> None:
    prepare(spark)
    prepare_streaming(spark)


def order_stream(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, tables_dir, "order_feed", max_files_per_trigger)


def pair_streams(
    spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None
) -> tuple[DataFrame, DataFrame]:
    return (
        read_table_stream(spark, tables_dir, "left_rows", max_files_per_trigger),
        read_table_stream(spark, tables_dir, "right_rows", max_files_per_trigger),
    )


# ---------------------------------------------------------------------------
# Builders (streaming DataFrame in, streaming DataFrame out)


def distinct_pair_updates(orders: DataFrame) -> DataFrame:
    """Update-mode aggregate of (a, b) pairs; ``only_new_keys`` keeps each pair's first emission."""
    return first_occurrence_updates(orders, ["a", "b"], "seq")


def hourly_max_stream(orders: DataFrame) -> DataFrame:
    return (
        orders.withWatermark("rowtime", WATERMARK)
        .groupBy("a", F.window("rowtime", "1 hour").alias("w"))
        .agg(F.max("b").alias("max_b"))
        .select("a", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_b")
    )


def sliding_max_stream(orders: DataFrame) -> DataFrame:
    return (
        orders.withWatermark("rowtime", WATERMARK)
        .groupBy("a", F.window("rowtime", "1 hour", "10 minutes").alias("w"))
        .agg(F.max("b").alias("max_b"))
        .select("a", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "max_b")
    )


def session_max_stream(orders: DataFrame) -> DataFrame:
    return (
        orders.withWatermark("rowtime", WATERMARK)
        .groupBy("a", F.session_window("rowtime", "10 minutes").alias("s"))
        .agg(F.max("b").alias("max_b"))
        .select("a", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"), "max_b")
    )


def half_hour_distinct_max_stream(orders: DataFrame) -> DataFrame:
    """Max of distinct amounts per account and 30-minute window (DISTINCT cannot change a max)."""
    return (
        orders.withWatermark("rowtime", WATERMARK)
        .groupBy("a", F.window("rowtime", "30 minutes").alias("w"))
        .agg(F.max("b").alias("d"))
        .select("a", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "d")
    )


_MAX_B = {"max_b": (Reduce("b", "max"), T.IntegerType())}
_MAX_B_MIN_C = {"max_b": (Reduce("b", "max"), T.IntegerType()), "min_c": (Reduce("c", "min"), T.IntegerType())}


def pairwise_max_stream(orders: DataFrame, size: int = 2) -> DataFrame:
    return tumbling_count_windows(orders, ["a"], "seq", size, _MAX_B).select("a", "w", "last_seq", "max_b")


def last_two_max_stream(orders: DataFrame, size: int = 2, slide: int = 1) -> DataFrame:
    return sliding_count_windows(orders, ["a"], "seq", size, slide, _MAX_B)


def over_stream(orders: DataFrame, frame: Frame) -> DataFrame:
    return over_event_time(
        orders.withWatermark("rowtime", WATERMARK), ["a"], "rowtime", "seq", frame, _MAX_B_MIN_C, carry=["seq"]
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, tables_dir)


def stream_distinct(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Each distinct (a, b) once, when first seen, with the smallest seq of that arrival."""
    _start(spark)
    folder = run_folder(spark, "stream-distinct")
    updates = distinct_pair_updates(order_stream(spark, tables_dir, files_per_batch))
    run_available(
        updates,
        f"{folder}/checkpoint",
        output_mode="update",
        foreach_batch=lambda batch, batch_id: append_batch(only_new_keys(batch), batch_id, f"{folder}/pairs"),
    )
    return spark.read.parquet(f"{folder}/pairs").select("a", "b", "first_seq")


def stream_union_all(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    left, right = pair_streams(spark, tables_dir, files_per_batch)
    return stream_to_table(rel.union_all(left, right), "stream-union-all")


def stream_inner_join(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    left, right = pair_streams(spark, tables_dir, files_per_batch)
    joined = left.join(right, left["a"] == right["d"], "inner").select(left["a"], left["b"], right["e"])
    return stream_to_table(joined, "stream-inner-join")


def run_outer_join(
    spark: SparkSession, left: DataFrame, right: DataFrame, how: str, folder: str, checkpoint: str
) -> DataFrame:
    """Run an outer join of the pair streams over everything available and return its log, positions included."""
    log = outer_join_changelog(left, right, "a", "d", ["a", "b"], ["e"], how)
    sink = PositionedLog(folder)
    run_available(log, checkpoint, foreach_batch=lambda batch, batch_id: sink.append(without_detours(batch), batch_id))
    return sink.read(spark, log.schema)


def _outer(spark: SparkSession, tables_dir: str, how: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    folder = run_folder(spark, f"stream-{how}-outer-join")
    left, right = pair_streams(spark, tables_dir, files_per_batch)
    return run_outer_join(spark, left, right, how, f"{folder}/log", f"{folder}/checkpoint")


def stream_outer_join_order(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The full outer join's change log with positions, to be replayed message by message.

    Its ``left`` and ``both`` messages alone make up the left outer join, its
    ``right`` and ``both`` messages the right one.
    """
    return _outer(spark, tables_dir, "full", files_per_batch)


def stream_left_outer_join(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _outer(spark, tables_dir, "left", files_per_batch).select(*PAIR_LOG)


def stream_right_outer_join(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _outer(spark, tables_dir, "right", files_per_batch).select(*PAIR_LOG)


def stream_full_outer_join(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    return _outer(spark, tables_dir, "full", files_per_batch).select(*PAIR_LOG)


def stream_in_subquery(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    left, right = pair_streams(spark, tables_dir, files_per_batch)
    return stream_to_table(semi_join_stream(left, right, "a", "d").select("b", "c"), "stream-in-subquery")


def stream_tumble_time_window(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    return stream_to_table(hourly_max_stream(order_stream(spark, tables_dir, files_per_batch)), "stream-tumble")


def stream_slide_time_window(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    return stream_to_table(sliding_max_stream(order_stream(spark, tables_dir, files_per_batch)), "stream-slide")


def stream_session_window(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    return stream_to_table(session_max_stream(order_stream(spark, tables_dir, files_per_batch)), "stream-session")


def stream_tumble_count_window(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    return stream_to_table(pairwise_max_stream(order_stream(spark, tables_dir, files_per_batch)), "stream-count-tumble")


def stream_slide_count_window(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    return stream_to_table(last_two_max_stream(order_stream(spark, tables_dir, files_per_batch)), "stream-count-slide")


def stream_over_range(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    return stream_to_table(over_stream(order_stream(spark, tables_dir, files_per_batch), Frame("range", 30 * MINUTE_US)), "stream-over-range")


def stream_over_unbounded(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    _start(spark)
    return stream_to_table(over_stream(order_stream(spark, tables_dir, files_per_batch), Frame("unbounded")), "stream-over-unbounded")


def stream_over_rows(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, rows: int = 2
) -> DataFrame:
    _start(spark)
    return stream_to_table(over_stream(order_stream(spark, tables_dir, files_per_batch), Frame("rows", rows - 1)), "stream-over-rows")


def order_window_distinct_max(spark: SparkSession, tables_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Closed 30-minute windows appended as documents whose ids derive from (a, window start)."""
    _start(spark)
    folder = run_folder(spark, "window-distinct-max")
    docs = half_hour_distinct_max_stream(order_stream(spark, tables_dir, files_per_batch)).withColumn(
        "id", document_id(["a", F.date_format("window_start", "yyyy-MM-dd'T'HH:mm:ss")])
    )
    run_available(
        docs,
        f"{folder}/checkpoint",
        foreach_batch=lambda batch, batch_id: append_batch(batch, batch_id, f"{folder}/documents"),
    )
    stored = spark.read.schema(docs.schema).parquet(f"{folder}/documents")
    return stored.select("a", "window_start", "window_end", "d")


def stream_sampled_print(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, every: int = 100
) -> DataFrame:
    """Print one order in ``every`` while the stream runs, numbered by seq over the whole stream."""
    _start(spark)
    folder = run_folder(spark, "stream-sampled-print")
    orders = order_stream(spark, tables_dir, files_per_batch)
    sink = SampledPrint(folder, "seq", every)
    run_available(orders, f"{folder}/checkpoint", foreach_batch=sink.write)
    return sink.read(spark, orders.schema)


def order_sum_upsert(
    spark: SparkSession, tables_dir: str, files_per_batch: int | None = None, ignore_sink_errors: bool = False
) -> DataFrame:
    """Running sum of b per account, cast to text in SQL, upserted as one document per account."""
    _start(spark)
    folder = run_folder(spark, "order-sum-upsert")
    sums = order_stream(spark, tables_dir, files_per_batch).groupBy("a").agg(F.sum("b").cast("bigint").alias("d"))
    view = unique_name("order_sums")
    sums.createOrReplaceTempView(view)
    docs = spark.sql(f"SELECT coalesce(a, 'null') AS id, a, CAST(d AS STRING) AS b FROM {view}")
    table = KeyedTable(f"{folder}/documents", ["id"], fail_on_error=not ignore_sink_errors)
    run_available(docs, f"{folder}/checkpoint", output_mode="update", foreach_batch=table.upsert)
    return table.read(spark, docs.schema)


def _declare_order_stream(spark: SparkSession, tables_dir: str, delay: str) -> DataFrame:
    """Declare the order source in DDL and read it as a stream with a SQL watermark."""
    source = unique_name("order_stream_source")
    table = f"{tables_dir.rstrip('/')}/order_feed.parquet"
    place = f"LOCATION '{table}'" if is_folder(spark, table) else (
        f"OPTIONS (pathGlobFilter 'order_feed.parquet') LOCATION '{tables_dir}'"
    )
    spark.sql(f"CREATE TABLE {source} (seq BIGINT, a STRING, b INT, c INT, rowtime TIMESTAMP) USING parquet {place}")
    return spark.sql(f"SELECT * FROM STREAM({source}) WATERMARK rowtime DELAY OF INTERVAL {delay}")


def stream_udaf_tumble_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-aggregate mean of b per account and hour on a SQL-declared stream (60-minute watermark)."""
    _start(spark)
    orders = _declare_order_stream(spark, tables_dir, "60 MINUTES")
    means = window_aggregate(orders, ["a"], "rowtime", "1 hour", "value", MeanValue(), ["b"])
    return stream_to_table(means, "stream-udaf-tumble")


def stream_udaf_over_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, user-aggregate mean of b over its account's trailing 20 minutes, into a declared sink."""
    _start(spark)
    orders = _declare_order_stream(spark, tables_dir, "60 MINUTES")
    means = over_event_time(
        orders,
        ["a"],
        "rowtime",
        "seq",
        Frame("range", 20 * MINUTE_US),
        {"value": (UseAggregator(MeanValue(), ("b",)), T.FloatType())},
        carry=["seq"],
    )
    folder = run_folder(spark, "stream-udaf-over")
    sink = unique_name("order_mean_sink")
    spark.sql(
        f"CREATE TABLE {sink} (seq BIGINT, a STRING, rowtime TIMESTAMP, value FLOAT) "
        f"USING parquet LOCATION '{folder}/data'"
    )
    query = (
        means.writeStream.option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .toTable(sink)
    )
    query.awaitTermination()
    return spark.table(sink)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the single-increment results, for tests.

_CUT_60S = "(SELECT max(rowtime) - INTERVAL 60 SECOND FROM order_feed)"
_CUT_60M = "(SELECT max(rowtime) - INTERVAL 60 MINUTE FROM order_feed)"

FIRST_SEEN_PAIRS_SQL = "SELECT a, b, min(seq) AS first_seq FROM order_feed GROUP BY a, b"
CLOSED_HOURLY_MAX_SQL = f"""
SELECT a, to_timestamp(floor(epoch(rowtime) / 3600) * 3600) AS window_start,
       to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) AS window_end, max(b) AS max_b
FROM order_feed WHERE to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) <= {_CUT_60S}
GROUP BY 1, 2, 3
"""
CLOSED_SLIDING_MAX_SQL = f"""
WITH w AS (
  SELECT a, b, to_timestamp(floor(epoch(rowtime) / 600) * 600 - k * 600) AS window_start
  FROM order_feed, range(0, 6) t(k)
)
SELECT a, window_start, window_start + INTERVAL 1 HOUR AS window_end, max(b) AS max_b
FROM w WHERE window_start + INTERVAL 1 HOUR <= {_CUT_60S} GROUP BY 1, 2, 3
"""
CLOSED_SESSION_MAX_SQL = f"""
WITH g AS (
  SELECT a, b, rowtime, seq,
         CASE WHEN rowtime - lag(rowtime) OVER (PARTITION BY a ORDER BY rowtime, seq) <= INTERVAL 10 MINUTE
              THEN 0 ELSE 1 END AS starts
  FROM order_feed
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY a ORDER BY rowtime, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT a, min(rowtime) AS session_start, max(rowtime) + INTERVAL 10 MINUTE AS session_end, max(b) AS max_b
FROM s GROUP BY a, sid HAVING max(rowtime) + INTERVAL 10 MINUTE <= {_CUT_60S}
"""
CLOSED_HALF_HOUR_MAX_SQL = f"""
SELECT a, to_timestamp(floor(epoch(rowtime) / 1800) * 1800) AS window_start,
       to_timestamp(floor(epoch(rowtime) / 1800) * 1800 + 1800) AS window_end, max(DISTINCT b) AS d
FROM order_feed WHERE to_timestamp(floor(epoch(rowtime) / 1800) * 1800 + 1800) <= {_CUT_60S}
GROUP BY 1, 2, 3
"""
PAIRWISE_ARRIVAL_MAX_SQL = """
WITH n AS (SELECT a, b, seq, (row_number() OVER (PARTITION BY a ORDER BY seq) - 1) // 2 + 1 AS w FROM order_feed)
SELECT a, w::BIGINT AS w, max(seq) AS last_seq, max(b) AS max_b FROM n GROUP BY a, w HAVING count(*) = 2
"""
LAST_TWO_ARRIVALS_MAX_SQL = """
SELECT seq, a, max(b) OVER (PARTITION BY a ORDER BY seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS max_b
FROM order_feed
"""
_OVER_TEMPLATE = """
SELECT * FROM (
  SELECT seq, a, rowtime,
         max(b) OVER (PARTITION BY a ORDER BY {order} {frame}) AS max_b,
         min(c) OVER (PARTITION BY a ORDER BY {order} {frame}) AS min_c
  FROM order_feed
) WHERE rowtime <= {cut}
"""
TRAILING_30_MINUTES_SQL = _OVER_TEMPLATE.format(
    order="rowtime", frame="RANGE BETWEEN INTERVAL 30 MINUTE PRECEDING AND CURRENT ROW", cut=_CUT_60S
)
RUNNING_EXTREMES_SQL = _OVER_TEMPLATE.format(
    order="rowtime", frame="RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW", cut=_CUT_60S
)
LAST_TWO_ROWS_SQL = _OVER_TEMPLATE.format(
    order="rowtime, seq", frame="ROWS BETWEEN 1 PRECEDING AND CURRENT ROW", cut=_CUT_60S
)
EVERY_100TH_ORDER_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY seq) AS pos, seq, a, b, c, rowtime FROM order_feed) WHERE pos % 100 = 0
"""
UPSERTED_SUMS_SQL = "SELECT coalesce(a, 'null') AS id, a, CAST(sum(b) AS VARCHAR) AS b FROM order_feed GROUP BY a"
CLOSED_HOURLY_MEAN_SQL = f"""
SELECT a, to_timestamp(floor(epoch(rowtime) / 3600) * 3600) AS w_start,
       to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) AS w_end, avg(b)::FLOAT AS value
FROM order_feed WHERE to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) <= {_CUT_60M}
GROUP BY 1, 2, 3
"""
TRAILING_20_MINUTE_MEAN_SQL = f"""
SELECT * FROM (
  SELECT seq, a, rowtime,
         (avg(b) OVER (PARTITION BY a ORDER BY rowtime
                       RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND CURRENT ROW))::FLOAT AS value
  FROM order_feed
) WHERE rowtime <= {_CUT_60M}
"""
