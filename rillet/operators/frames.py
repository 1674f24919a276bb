"""OVER-frame averages per key in time order, bounded by time buckets.

A window function partitioned by key sorts all rows of a key in one task. Here
each key's timeline is cut into buckets of ``bucket`` (at least the trailing
range), and every frame is rebuilt from per-bucket pieces:

* a small per-(key, bucket) table gives the sums and counts of all earlier buckets,
  the key's totals, and the last row before the bucket;
* inside a bucket, native window functions give running sums; RANGE frames that
  look back ``lookback`` also see a halo -- the previous bucket's rows within
  ``lookback`` of the bucket start -- whose totals are taken out of running sums.

Frames ending at the last row are "totals minus a running prefix", so no frame is
quadratic. The rows of a hot key are spread over its buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.operators.sessions import micros


def _avg(total: Column, count: Column) -> Column:
    return F.when(count > 0, total / count)


def frame_means(
    df: DataFrame,
    key: str,
    time_col: str,
    tiebreak: str,
    value: str,
    lookback: str = "20 minutes",
    bucket: str = "1 hour",
) -> DataFrame:
    """Per row: tiebreak, key, time and the average of ``value`` over eight frames.

    rows_whole / range_whole: every row of the key; rows_running: first row to
    current (time, tiebreak order); rows_remaining: previous row to last;
    rows_sliding: previous and current row; range_running: rows with time up to
    the current time (ties included); range_remaining: time from current minus
    ``lookback`` to the end; range_trailing: time within ``lookback`` before the
    current, both ends included.
    """
    bucket_us, look_us = micros(bucket), micros(lookback)
    t_us = F.unix_micros(F.col(time_col))
    v = F.col(value)
    base = df.select(tiebreak, key, time_col, value).withColumn("_b", F.floor(t_us / bucket_us)).withColumn(
        "_s", F.coalesce(v.cast("double"), F.lit(0.0))
    ).withColumn("_c", F.when(v.isNotNull(), 1).otherwise(0))

    # Per-(key, bucket) table: totals, earlier-bucket prefixes, last row before the bucket.
    last_in_bucket = F.max_by(F.struct(F.col("_s"), F.col("_c")), F.struct(F.col(time_col), F.col(tiebreak)))
    buckets = base.groupBy(key, "_b").agg(F.sum("_s").alias("_bs"), F.sum("_c").alias("_bc"), last_in_bucket.alias("_last"))
    per_key = Window.partitionBy(key)
    before = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    buckets = buckets.select(
        F.col(key).alias("_k"),
        F.col("_b").alias("_kb"),
        F.sum("_bs").over(per_key).alias("_ws"),
        F.sum("_bc").over(per_key).alias("_wc"),
        F.coalesce(F.sum("_bs").over(before), F.lit(0.0)).alias("_ps"),
        F.coalesce(F.sum("_bc").over(before), F.lit(0)).alias("_pc"),
        F.lag("_last").over(Window.partitionBy(key).orderBy("_b")).alias("_prev"),
    )

    # Rows of each bucket plus the halo: previous-bucket rows within ``lookback`` of its start.
    own = base.withColumn("_halo", F.lit(False))
    halo = (
        base.where(t_us >= (F.col("_b") + 1) * bucket_us - look_us)
        .withColumn("_b", F.col("_b") + 1)
        .withColumn("_halo", F.lit(True))
    )
    rows = own.unionByName(halo)
    group = Window.partitionBy(key, "_b")
    by_row = group.orderBy(time_col, tiebreak)
    by_time = group.orderBy(time_col)
    halo_s = F.sum(F.when(F.col("_halo"), F.col("_s")).otherwise(0.0)).over(group)
    halo_c = F.sum(F.when(F.col("_halo"), F.col("_c")).otherwise(0)).over(group)
    run_rows = by_row.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    run_time = by_time.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    trailing = F.expr(
        f"sum(_s) OVER (PARTITION BY `{key}`, _b ORDER BY `{time_col}` RANGE BETWEEN INTERVAL {lookback} PRECEDING AND CURRENT ROW)"
    )
    trailing_c = F.expr(
        f"sum(_c) OVER (PARTITION BY `{key}`, _b ORDER BY `{time_col}` RANGE BETWEEN INTERVAL {lookback} PRECEDING AND CURRENT ROW)"
    )
    has_prev = F.lag(F.col(tiebreak)).over(by_row).isNotNull()
    framed = rows.select(
        "*",
        (F.sum("_s").over(run_rows) - halo_s).alias("_rs"),
        (F.sum("_c").over(run_rows) - halo_c).alias("_rc"),
        (F.sum("_s").over(run_time) - halo_s).alias("_ts"),
        (F.sum("_c").over(run_time) - halo_c).alias("_tc"),
        trailing.alias("_trs"),
        trailing_c.alias("_trc"),
        has_prev.alias("_hp"),
        F.lag("_s").over(by_row).alias("_lps"),
        F.lag("_c").over(by_row).alias("_lpc"),
    ).where(~F.col("_halo"))

    on = [framed[key].eqNullSafe(buckets["_k"]), framed["_b"] == buckets["_kb"]]
    j = framed.join(buckets, on, "inner")
    prev_s = F.when(F.col("_hp"), F.col("_lps")).otherwise(F.coalesce(F.col("_prev._s"), F.lit(0.0)))
    prev_c = F.when(F.col("_hp"), F.col("_lpc")).otherwise(F.coalesce(F.col("_prev._c"), F.lit(0)))
    run_s, run_c = F.col("_ps") + F.col("_rs"), F.col("_pc") + F.col("_rc")
    time_s, time_c = F.col("_ps") + F.col("_ts"), F.col("_pc") + F.col("_tc")
    whole = _avg(F.col("_ws"), F.col("_wc"))
    return j.select(
        F.col(tiebreak),
        F.col(key),
        F.col(time_col),
        whole.alias("rows_whole"),
        _avg(run_s, run_c).alias("rows_running"),
        _avg(F.col("_ws") - (run_s - F.col("_s") - prev_s), F.col("_wc") - (run_c - F.col("_c") - prev_c)).alias(
            "rows_remaining"
        ),
        _avg(F.col("_s") + prev_s, F.col("_c") + prev_c).alias("rows_sliding"),
        whole.alias("range_whole"),
        _avg(time_s, time_c).alias("range_running"),
        _avg(F.col("_ws") - time_s + F.col("_trs"), F.col("_wc") - time_c + F.col("_trc")).alias("range_remaining"),
        _avg(F.col("_trs"), F.col("_trc")).alias("range_trailing"),
    )
