"""Load-test jobs over generated (id, num, rowtime) rows: means per key, per hour and over frames.

They measure the same aggregate three ways a user would write it: a mergeable user
aggregate (two-phase, Arrow batches), Spark's native aggregate, and the same on a
stream with keyed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rillet.functions.aggregates import MeanValue, aggregate_by
from rillet.streaming.stateful import Frame, UseAggregator, over_event_time, window_aggregate


def mean_per_key(rows: DataFrame) -> DataFrame:
    """Mean of id per num with the mergeable user aggregate (32-bit float)."""
    return aggregate_by(rows, ["num"], {"value": (MeanValue(), ["id"])})


def native_mean_per_key(rows: DataFrame) -> DataFrame:
    """The same mean with Spark's built-in aggregate."""
    return rows.groupBy("num").agg(F.avg("id").cast("float").alias("value"))


def hourly_mean_per_key(rows: DataFrame) -> DataFrame:
    """Mean of id per num and one-hour tumbling window, by the vectorised user aggregate."""
    windowed = rows.select(
        "id", "num", F.window("rowtime", "1 hour").start.alias("w_start"), F.window("rowtime", "1 hour").end.alias("w_end")
    )
    return aggregate_by(windowed, ["num", "w_start", "w_end"], {"value": (MeanValue(), ["id"])})


def over_means(rows: DataFrame) -> DataFrame:
    """Nine OVER-window means of id per num ordered by rowtime (ROWS and RANGE frames).

    Frames reaching the partition end are computed as "whole minus a running
    prefix", so each is one pass over the sorted partition.
    """
    rows_w = Window.partitionBy("num").orderBy("rowtime", "id")
    whole = Window.partitionBy("num")
    i = F.col("id")
    s_whole, n_whole = F.sum(i).over(whole), F.count(i).over(whole)
    before_prev = rows_w.rowsBetween(Window.unboundedPreceding, -2)
    just_before = "INTERVAL '0 00:20:00.000001' DAY TO SECOND"
    s_before = F.expr(f"sum(id) OVER (PARTITION BY num ORDER BY rowtime RANGE BETWEEN UNBOUNDED PRECEDING AND {just_before} PRECEDING)")
    n_before = F.expr(f"count(id) OVER (PARTITION BY num ORDER BY rowtime RANGE BETWEEN UNBOUNDED PRECEDING AND {just_before} PRECEDING)")
    return rows.select(
        "id",
        "num",
        "rowtime",
        F.expr("avg(id) OVER (PARTITION BY num ORDER BY rowtime)").alias("default_frame"),
        F.avg(i).over(whole).alias("rows_whole"),
        F.avg(i).over(rows_w.rowsBetween(Window.unboundedPreceding, 0)).alias("rows_running"),
        ((s_whole - F.coalesce(F.sum(i).over(before_prev), F.lit(0)))
         / (n_whole - F.coalesce(F.count(i).over(before_prev), F.lit(0)))).alias("rows_remaining"),
        F.avg(i).over(rows_w.rowsBetween(-1, 0)).alias("rows_sliding"),
        F.avg(i).over(whole).alias("range_whole"),
        F.expr("avg(id) OVER (PARTITION BY num ORDER BY rowtime RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)").alias("range_running"),
        ((s_whole - F.coalesce(s_before, F.lit(0))) / (n_whole - F.coalesce(n_before, F.lit(0)))).alias("range_remaining"),
        F.expr("avg(id) OVER (PARTITION BY num ORDER BY rowtime RANGE BETWEEN INTERVAL 20 MINUTES PRECEDING AND CURRENT ROW)").alias("range_trailing"),
    )


def udaf_over_means(rows: DataFrame) -> DataFrame:
    """The OVER-frame means of ``over_means`` computed by a vectorised (pandas) user aggregate.

    Spark calls the aggregate once per frame, so moving frames cost one Python call
    per row: this is the slow path the native form avoids, kept to compare them.
    """
    from rillet.functions.aggregates import mean_udaf

    rows_w = Window.partitionBy("num").orderBy("rowtime", "id")
    rng = Window.partitionBy("num").orderBy(F.unix_micros("rowtime"))
    minutes20 = 20 * 60_000_000
    m = mean_udaf(F.col("id"))
    return rows.select(
        "id",
        "num",
        "rowtime",
        m.over(Window.partitionBy("num")).alias("rows_whole"),
        m.over(rows_w.rowsBetween(Window.unboundedPreceding, 0)).alias("rows_running"),
        m.over(rows_w.rowsBetween(-1, Window.unboundedFollowing)).alias("rows_remaining"),
        m.over(rows_w.rowsBetween(-1, 0)).alias("rows_sliding"),
        m.over(rng.rangeBetween(Window.unboundedPreceding, 0)).alias("range_running"),
        m.over(rng.rangeBetween(-minutes20, Window.unboundedFollowing)).alias("range_remaining"),
        m.over(rng.rangeBetween(-minutes20, 0)).alias("range_trailing"),
    )


def stream_hourly_mean(stream: DataFrame, delay: str = "60 seconds") -> DataFrame:
    """Mean of id per num and hour on a stream, by the user aggregate in keyed state."""
    return window_aggregate(stream.withWatermark("rowtime", delay), ["num"], "rowtime", "1 hour", "value", MeanValue(), ["id"])


def stream_trailing_mean(stream: DataFrame) -> DataFrame:
    """Per row, mean of id over its num's trailing 20 minutes, by the user aggregate (stream must carry a watermark)."""
    return over_event_time(
        stream,
        ["num"],
        "rowtime",
        "id",
        Frame("range", 20 * 60_000_000),
        {"value": (UseAggregator(MeanValue(), ("id",)), T.FloatType())},
        carry=["id"],
    )
