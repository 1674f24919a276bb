"""Jobs over the order table ``order_feed`` (seq, a, b, c, rowtime).

``a`` is an account code compared exactly (case and spaces matter, NULL is one
group), ``b`` an amount, ``c`` a quantity and ``rowtime`` the event time. ``seq`` is
the unique arrival sequence and breaks every tie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.aggregates import CountRows, MaxAdd, MeanValue, aggregate_by
from rillet.operators import columns as colops
from rillet.operators.frames import frame_means
from rillet.operators.ordering import with_positions
from rillet.operators.sessions import sessions
from rillet.operators.windows import full_count_windows_by_position, window_rowtime
from rillet.session import prepare, read_table, run_folder, unique_name
from rillet.sources.csv_text import csv_lines

ORDER_COLUMNS = ["seq", "a", "b", "c", "rowtime"]


def read_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_feed")


# ---------------------------------------------------------------------------
# Projections and filters


def add_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with d = a || '_sunny' appended."""
    prepare(spark)
    return colops.add_columns(read_orders(spark, tables_dir), {"d": F.concat("a", F.lit("_sunny"))})


def add_or_replace_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every order with a replaced in place by a || '_sunny'."""
    prepare(spark)
    return colops.add_or_replace_columns(read_orders(spark, tables_dir), {"a": F.concat("a", F.lit("_sunny"))})


def reshape(df: DataFrame) -> DataFrame:
    """Select a, b, c, rowtime; rename to x, y, z, t; drop z; rename x, y to x2, y2."""
    df = df.select("a", "b", "c", "rowtime")
    df = colops.rename_by_position(df, ["x", "y", "z", "t"])
    df = colops.drop_columns(df, ["z"])
    return colops.rename_columns(df, {"x": "x2", "y": "y2"})


def reshape_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return reshape(read_orders(spark, tables_dir))


def even_amounts(df: DataFrame) -> DataFrame:
    return df.where(F.col("b") % 2 == 0)


def filter_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders whose amount is even."""
    prepare(spark)
    return even_amounts(read_orders(spark, tables_dir))


def account_rows(df: DataFrame, account: str = "a") -> DataFrame:
    return df.where(F.col("a") == F.lit(account))


def where_rows(spark: SparkSession, tables_dir: str, account: str = "a") -> DataFrame:
    """Orders of one account, matched exactly."""
    prepare(spark)
    return account_rows(read_orders(spark, tables_dir), account)


# ---------------------------------------------------------------------------
# Sorting and sampling


def sorted_by_amount(df: DataFrame) -> DataFrame:
    positioned = with_positions(df, [F.col("b").asc_nulls_first(), F.col("seq").asc()])
    return positioned.select("pos", *ORDER_COLUMNS)


def order_by(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All orders by amount (NULL first), ties by seq, with their 1-based position."""
    prepare(spark)
    return sorted_by_amount(read_orders(spark, tables_dir))


def write_in_order(positioned: DataFrame, folder: str, pos: str = "pos") -> None:
    """Write rows range-partitioned and sorted by position: part files in name order hold the order."""
    positioned.repartitionByRange(pos).sortWithinPartitions(pos).write.mode("overwrite").parquet(folder)


def every_nth(df: DataFrame, every: int, order: str = "seq") -> DataFrame:
    """Rows numbered from 1 in ``order`` whose number is a multiple of ``every``."""
    positioned = with_positions(df, [F.col(order).asc()])
    return positioned.where(F.col("pos") % every == 0).select("pos", *df.columns)


def sampled_print(spark: SparkSession, tables_dir: str, every: int = 100_000) -> DataFrame:
    """Print one order in every ``every`` in arrival order, for progress checks, and return those rows."""
    prepare(spark)
    sampled = every_nth(read_orders(spark, tables_dir), every)
    print_rows(sampled)
    return sampled


def print_rows(df: DataFrame) -> None:
    """Print rows to the standard output of the executors holding them, as a print sink does."""

    def emit(rows):
        for row in rows:
            print(",".join("" if v is None else str(v) for v in row))

    df.foreachPartition(emit)


# ---------------------------------------------------------------------------
# Aggregates


def group_by_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per account."""
    prepare(spark)
    return read_orders(spark, tables_dir).groupBy("a").agg(F.sum("b").cast("bigint").alias("d"))


def builtin_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, average, maxima and minima per account, including a text maximum."""
    prepare(spark)
    return (
        read_orders(spark, tables_dir)
        .groupBy("a")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.avg("b").alias("avg_b"),
            F.max("b").alias("max_b"),
            F.min("c").alias("min_c"),
            F.max(F.col("b").cast("string")).alias("max_b_text"),
            F.min("rowtime").alias("first_time"),
        )
    )


def distinct_agg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sum and count of the distinct amounts per account."""
    prepare(spark)
    return (
        read_orders(spark, tables_dir)
        .groupBy("a")
        .agg(
            F.sum_distinct("b").cast("bigint").alias("sum_distinct_b"),
            F.count_distinct("b").alias("count_distinct_b"),
        )
    )


def accumulator_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and mean amount per account with mergeable user aggregates."""
    prepare(spark)
    return aggregate_by(
        read_orders(spark, tables_dir),
        ["a"],
        {"cnt": (CountRows(), ["b"]), "mean_b": (MeanValue(), ["b"])},
    )


def max_add(spark: SparkSession, tables_dir: str) -> DataFrame:
    """max(b) + max(c) per account as one two-argument user aggregate."""
    prepare(spark)
    return aggregate_by(read_orders(spark, tables_dir), ["a"], {"m": (MaxAdd(), ["b", "c"])})


# ---------------------------------------------------------------------------
# Group windows


def tumble_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount per account and 30-minute window."""
    prepare(spark)
    return (
        read_orders(spark, tables_dir)
        .groupBy("a", F.window("rowtime", "30 minutes").alias("w"))
        .agg(F.sum("b").cast("bigint").alias("d"))
        .select("a", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "d")
    )


def window_properties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly total per account with the window's start, end and row time (end - 1 ms)."""
    prepare(spark)
    return (
        read_orders(spark, tables_dir)
        .groupBy("a", F.window("rowtime", "1 hour").alias("w"))
        .agg(F.sum("b").cast("bigint").alias("d"))
        .select(
            "a",
            F.col("w.start").alias("w_start"),
            F.col("w.end").alias("w_end"),
            window_rowtime("w").alias("w_rowtime"),
            "d",
        )
    )


def slide_time_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total amount over all accounts in 60-minute windows every 10 minutes."""
    prepare(spark)
    return (
        read_orders(spark, tables_dir)
        .groupBy(F.window("rowtime", "60 minutes", "10 minutes").alias("w"))
        .agg(F.sum("b").cast("bigint").alias("d"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "d")
    )


def session_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account sessions split by more than 10 minutes of inactivity, with their total.

    Rows are merged into gap-long spans per account before these are put in order, so a
    hot account is spread over many tasks.
    """
    prepare(spark)
    out = sessions(read_orders(spark, tables_dir), ["a"], "rowtime", "10 minutes", sums={"d": "b"})
    return out.select("a", "session_start", "session_end", F.col("d").cast("bigint").alias("d"))


def tumble_count_window(spark: SparkSession, tables_dir: str, size: int = 2) -> DataFrame:
    """Total amount of every ``size`` consecutive orders of an account in event-time order."""
    prepare(spark)
    return full_count_windows_by_position(
        read_orders(spark, tables_dir),
        ["a"],
        [F.col("rowtime").asc(), F.col("seq").asc()],
        size,
        [F.sum("b").cast("bigint").alias("d")],
    ).select("a", "w", "d")


# ---------------------------------------------------------------------------
# OVER frames

_TWENTY_MINUTES = "INTERVAL 20 MINUTES"


def over_frame_means(df: DataFrame) -> DataFrame:
    """Per-row averages of b over eight ROWS and RANGE frames of its account in time order.

    Frames that end at the last row are rewritten as "whole partition minus a running
    prefix", so every frame is computed in one pass over the sorted partition and
    nothing is quadratic in the partition size.
    """
    rows = Window.partitionBy("a").orderBy("rowtime", "seq")
    rng = Window.partitionBy("a").orderBy("rowtime")
    whole = Window.partitionBy("a")
    b = F.col("b")
    nb = F.when(b.isNotNull(), 1).otherwise(0)

    def mean(total, count):
        return F.when(count > 0, total / count)

    s_whole, n_whole = F.sum(b).over(whole), F.sum(nb).over(whole)
    s_before_prev = F.sum(b).over(rows.rowsBetween(Window.unboundedPreceding, -2))
    n_before_prev = F.sum(nb).over(rows.rowsBetween(Window.unboundedPreceding, -2))
    # Rows strictly earlier than rowtime - 20 minutes: a RANGE frame ending one
    # microsecond (the timestamp resolution) further back.
    just_before = "INTERVAL '0 00:20:00.000001' DAY TO SECOND"
    s_before = F.expr(
        f"sum(b) OVER (PARTITION BY a ORDER BY rowtime RANGE BETWEEN UNBOUNDED PRECEDING AND {just_before} PRECEDING)"
    )
    n_before = F.expr(
        f"count(b) OVER (PARTITION BY a ORDER BY rowtime RANGE BETWEEN UNBOUNDED PRECEDING AND {just_before} PRECEDING)"
    )
    s_rem = s_whole - F.coalesce(s_before, F.lit(0))
    n_rem = n_whole - F.coalesce(n_before, F.lit(0))
    return df.select(
        "seq",
        "a",
        "rowtime",
        F.avg(b).over(whole).alias("rows_whole"),
        F.avg(b).over(rows.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("rows_running"),
        mean(s_whole - F.coalesce(s_before_prev, F.lit(0)), n_whole - F.coalesce(n_before_prev, F.lit(0))).alias(
            "rows_remaining"
        ),
        F.avg(b).over(rows.rowsBetween(-1, Window.currentRow)).alias("rows_sliding"),
        F.avg(b).over(whole).alias("range_whole"),
        F.avg(b).over(rng.rangeBetween(Window.unboundedPreceding, Window.currentRow)).alias("range_running"),
        mean(s_rem, n_rem).alias("range_remaining"),
        F.expr(
            f"avg(b) OVER (PARTITION BY a ORDER BY rowtime RANGE BETWEEN {_TWENTY_MINUTES} PRECEDING AND CURRENT ROW)"
        ).alias("range_trailing"),
    )


def order_over_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per order, the average amount of its account over eight ROWS and RANGE frames.

    Computed per (account, hour) with ``rillet.operators.frames.frame_means``, so a
    hot account is spread over its hours; ``over_frame_means`` is the same result
    with window functions partitioned by account.
    """
    prepare(spark)
    return frame_means(read_orders(spark, tables_dir), "a", "rowtime", "seq", "b")


# ---------------------------------------------------------------------------
# Declared sinks and SQL


def insert_by_position(df: DataFrame, sink_table: str) -> None:
    """Insert ``df`` into a declared table, matching columns by position.

    The column count and every column type must equal the table's; a mismatch is
    rejected before any row is written.
    """
    spark = df.sparkSession
    target = spark.table(sink_table).schema
    if len(target.fields) != len(df.schema.fields):
        raise ValueError(f"{len(df.schema.fields)} columns for a sink of {len(target.fields)}")
    for src, dst in zip(df.schema.fields, target.fields):
        if src.dataType != dst.dataType:
            raise TypeError(f"column {src.name} is {src.dataType.simpleString()}, sink {dst.name} is {dst.dataType.simpleString()}")
    df.write.insertInto(sink_table)


def insert_positional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert (a, b) of every order into a sink declared (a STRING, c INT), by position."""
    prepare(spark)
    folder = run_folder(spark, "insert-positional")
    sink = unique_name("order_amount_sink")
    spark.sql(f"CREATE TABLE {sink} (a STRING, c INT) USING parquet LOCATION '{folder}'")
    insert_by_position(read_orders(spark, tables_dir).select("a", "b"), sink)
    return spark.table(sink)


def sql_declared_insert(spark: SparkSession, tables_dir: str, totals: str = "order_totals") -> DataFrame:
    """Declare the order source and the table ``totals`` in DDL; each run overwrites what ``totals`` holds."""
    prepare(spark)
    folder = run_folder(spark, "order-totals")
    source = f"{tables_dir.rstrip('/')}/order_feed.parquet"
    source_table = unique_name("order_source")
    spark.sql(
        f"CREATE TABLE {source_table} (seq BIGINT, a STRING, b INT, c INT, rowtime TIMESTAMP) "
        f"USING parquet LOCATION '{source}'"
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {totals} (a STRING, orders BIGINT, total BIGINT) USING parquet LOCATION '{folder}'"
    )
    spark.sql(
        f"INSERT OVERWRITE {totals} SELECT a, count(*) AS orders, CAST(sum(b) AS BIGINT) AS total "
        f"FROM {source_table} GROUP BY a"
    )
    spark.sql(f"DROP TABLE {source_table}")  # the declaration made above; its files stay
    return spark.table(totals)


# ---------------------------------------------------------------------------
# CSV text


def order_csv_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The order table as headerless CSV lines in the order-file text layout."""
    prepare(spark)
    return csv_lines(read_orders(spark, tables_dir), ORDER_COLUMNS)


def export_orders_csv(spark: SparkSession, tables_dir: str, folder: str) -> None:
    """Write the order table as headerless CSV files into ``folder``, replacing earlier output."""
    from rillet.sources.csv_text import write_csv_lines

    write_csv_lines(order_csv_export(spark, tables_dir), folder)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for tests.

ORDERS_WITH_SUFFIX_SQL = "SELECT seq, a, b, c, rowtime, a || '_sunny' AS d FROM order_feed"
ORDERS_SUFFIX_REPLACED_SQL = "SELECT seq, a || '_sunny' AS a, b, c, rowtime FROM order_feed"
RESHAPED_ORDERS_SQL = "SELECT a AS x2, b AS y2, rowtime AS t FROM order_feed"
EVEN_AMOUNT_ORDERS_SQL = "SELECT * FROM order_feed WHERE b % 2 = 0"
ACCOUNT_A_ORDERS_SQL = "SELECT * FROM order_feed WHERE a = 'a'"
ORDERS_BY_AMOUNT_SQL = (
    "SELECT row_number() OVER (ORDER BY b ASC NULLS FIRST, seq) AS pos, seq, a, b, c, rowtime FROM order_feed"
)
EVERY_100000TH_ORDER_SQL = """
SELECT * FROM (SELECT row_number() OVER (ORDER BY seq) AS pos, seq, a, b, c, rowtime FROM order_feed)
WHERE pos % 100000 = 0
"""
TOTAL_PER_ACCOUNT_SQL = "SELECT a, sum(b)::BIGINT AS d FROM order_feed GROUP BY a"
BUILTIN_AGGREGATES_SQL = """
SELECT a, count(*)::BIGINT AS cnt, avg(b)::DOUBLE AS avg_b, max(b) AS max_b, min(c) AS min_c,
       max(CAST(b AS VARCHAR)) AS max_b_text, min(rowtime) AS first_time
FROM order_feed GROUP BY a
"""
DISTINCT_AMOUNTS_SQL = """
SELECT a, sum(DISTINCT b)::BIGINT AS sum_distinct_b, count(DISTINCT b)::BIGINT AS count_distinct_b
FROM order_feed GROUP BY a
"""
COUNT_AND_MEAN_SQL = "SELECT a, count(*)::BIGINT AS cnt, avg(b)::FLOAT AS mean_b FROM order_feed GROUP BY a"
MAX_PLUS_MAX_SQL = "SELECT a, (max(b) + max(c))::INT AS m FROM order_feed GROUP BY a"
THIRTY_MINUTE_TOTALS_SQL = """
SELECT a, to_timestamp(floor(epoch(rowtime) / 1800) * 1800) AS window_start,
       to_timestamp(floor(epoch(rowtime) / 1800) * 1800 + 1800) AS window_end, sum(b)::BIGINT AS d
FROM order_feed GROUP BY 1, 2, 3
"""
HOURLY_TOTALS_WITH_ROWTIME_SQL = """
SELECT a, to_timestamp(floor(epoch(rowtime) / 3600) * 3600) AS w_start,
       to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) AS w_end,
       to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) - INTERVAL 1 MILLISECOND AS w_rowtime,
       sum(b)::BIGINT AS d
FROM order_feed GROUP BY 1, 2, 3, 4
"""
SLIDING_HOUR_TOTALS_SQL = """
SELECT to_timestamp(floor(epoch(rowtime) / 600) * 600 - k * 600) AS window_start,
       to_timestamp(floor(epoch(rowtime) / 600) * 600 - k * 600 + 3600) AS window_end,
       sum(b)::BIGINT AS d
FROM order_feed, range(0, 6) t(k) GROUP BY 1, 2
"""
ACCOUNT_SESSIONS_SQL = """
WITH g AS (
  SELECT a, b, rowtime, seq,
         CASE WHEN rowtime - lag(rowtime) OVER (PARTITION BY a ORDER BY rowtime, seq) <= INTERVAL 10 MINUTE
              THEN 0 ELSE 1 END AS starts
  FROM order_feed
), s AS (
  SELECT *, sum(starts) OVER (PARTITION BY a ORDER BY rowtime, seq ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT a, min(rowtime) AS session_start, max(rowtime) + INTERVAL 10 MINUTE AS session_end, sum(b)::BIGINT AS d
FROM s GROUP BY a, sid
"""
PAIRWISE_TOTALS_SQL = """
WITH n AS (
  SELECT a, b, (row_number() OVER (PARTITION BY a ORDER BY rowtime, seq) - 1) // 2 + 1 AS w FROM order_feed
)
SELECT a, w::BIGINT AS w, sum(b)::BIGINT AS d FROM n GROUP BY a, w HAVING count(*) = 2
"""
FRAME_MEANS_SQL = """
SELECT seq, a, rowtime,
  avg(b) OVER (PARTITION BY a) AS rows_whole,
  avg(b) OVER (PARTITION BY a ORDER BY rowtime, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_running,
  avg(b) OVER (PARTITION BY a ORDER BY rowtime, seq ROWS BETWEEN 1 PRECEDING AND UNBOUNDED FOLLOWING) AS rows_remaining,
  avg(b) OVER (PARTITION BY a ORDER BY rowtime, seq ROWS BETWEEN 1 PRECEDING AND CURRENT ROW) AS rows_sliding,
  avg(b) OVER (PARTITION BY a) AS range_whole,
  avg(b) OVER (PARTITION BY a ORDER BY rowtime RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS range_running,
  avg(b) OVER (PARTITION BY a ORDER BY rowtime
               RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND UNBOUNDED FOLLOWING) AS range_remaining,
  avg(b) OVER (PARTITION BY a ORDER BY rowtime
               RANGE BETWEEN INTERVAL 20 MINUTE PRECEDING AND CURRENT ROW) AS range_trailing
FROM order_feed
"""
POSITIONAL_INSERT_SQL = "SELECT a, b AS c FROM order_feed"
ORDER_COUNTS_AND_TOTALS_SQL = "SELECT a, count(*)::BIGINT AS orders, sum(b)::BIGINT AS total FROM order_feed GROUP BY a"
