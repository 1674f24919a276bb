import pytest
from pyspark.sql import functions as F

from conftest import SMALL, assert_matches_sql, assert_same_rows
from rillet.operators import columns as colops
from rillet.plans import orders as O
from rillet.sources.csv_text import csv_lines, read_csv, write_csv_lines, ORDER_FILE_SCHEMA

CASES = [
    (O.add_columns, O.ORDERS_WITH_SUFFIX_SQL),
    (O.add_or_replace_columns, O.ORDERS_SUFFIX_REPLACED_SQL),
    (O.reshape_columns, O.RESHAPED_ORDERS_SQL),
    (O.filter_rows, O.EVEN_AMOUNT_ORDERS_SQL),
    (O.where_rows, O.ACCOUNT_A_ORDERS_SQL),
    (O.order_by, O.ORDERS_BY_AMOUNT_SQL),
    (O.sampled_print, O.EVERY_100000TH_ORDER_SQL),
    (O.group_by_sum, O.TOTAL_PER_ACCOUNT_SQL),
    (O.builtin_aggregates, O.BUILTIN_AGGREGATES_SQL),
    (O.distinct_agg, O.DISTINCT_AMOUNTS_SQL),
    (O.accumulator_mean, O.COUNT_AND_MEAN_SQL),
    (O.max_add, O.MAX_PLUS_MAX_SQL),
    (O.tumble_time_window, O.THIRTY_MINUTE_TOTALS_SQL),
    (O.window_properties, O.HOURLY_TOTALS_WITH_ROWTIME_SQL),
    (O.slide_time_window, O.SLIDING_HOUR_TOTALS_SQL),
    (O.session_window, O.ACCOUNT_SESSIONS_SQL),
    (O.tumble_count_window, O.PAIRWISE_TOTALS_SQL),
    (O.order_over_frames, O.FRAME_MEANS_SQL),
    (O.insert_positional, O.POSITIONAL_INSERT_SQL),
    (O.sql_declared_insert, O.ORDER_COUNTS_AND_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", SMALL)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def test_sampling_every_nth(spark):
    folder = SMALL[0]
    got = O.every_nth(O.read_orders(spark, folder), 50)
    want = "SELECT * FROM (SELECT row_number() OVER (ORDER BY seq) AS pos, * FROM order_feed) WHERE pos % 50 = 0"
    assert_matches_sql(got, folder, want)


def test_order_by_positions_are_dense(spark):
    rows = O.order_by(spark, SMALL[1]).select("pos").toPandas()["pos"].sort_values().tolist()
    assert rows == list(range(1, len(rows) + 1))


def test_add_columns_rejects_existing_name(spark):
    df = O.read_orders(spark, SMALL[0])
    with pytest.raises(ValueError):
        colops.add_columns(df, {"a": F.lit(1)})


def test_rename_by_position_checks_arity(spark):
    with pytest.raises(ValueError):
        colops.rename_by_position(O.read_orders(spark, SMALL[0]), ["x", "y"])


def test_positional_insert_rejects_mismatch(spark, tmp_path):
    spark.sql("DROP TABLE IF EXISTS narrow_sink")
    spark.sql(f"CREATE TABLE narrow_sink (a STRING, c INT) USING parquet LOCATION '{tmp_path}/sink'")
    orders = O.read_orders(spark, SMALL[0])
    with pytest.raises(ValueError):
        O.insert_by_position(orders.select("a", "b", "c"), "narrow_sink")
    with pytest.raises(TypeError):
        O.insert_by_position(orders.select("a", "seq"), "narrow_sink")
    assert spark.table("narrow_sink").count() == 0


def test_csv_text_layout(spark):
    # Rows made up for the test: quoting, empty and NULL text, fractions of a second.
    rows = spark.createDataFrame(
        [
            (1, "u3m5 ", 12, 3, "2026-03-02 00:14:13"),
            (2, "", None, 4, "2026-03-02 00:14:13.5"),
            (3, None, -7, None, "2026-03-02 00:14:13.123"),
            (4, 'a,"b"', 0, 1, "2026-03-02 00:14:13.000001"),
        ],
        "seq BIGINT, a STRING, b INT, c INT, t STRING",
    ).select("seq", "a", "b", "c", F.col("t").cast("timestamp").alias("rowtime"))
    lines = sorted(r[0] for r in csv_lines(rows).collect())
    assert lines == [
        "1,u3m5 ,12,3,2026-03-02 00:14:13.0",
        "2,,,4,2026-03-02 00:14:13.5",
        "3,,-7,,2026-03-02 00:14:13.123",
        '4,"a,""b""",0,1,2026-03-02 00:14:13.000001',
    ]


def test_csv_round_trip(spark, tmp_path):
    folder = SMALL[1]
    orders = O.read_orders(spark, folder)
    write_csv_lines(csv_lines(orders), str(tmp_path / "csv"))
    back = read_csv(spark, str(tmp_path / "csv"), ORDER_FILE_SCHEMA)
    want = orders.withColumn("a", F.when(F.col("a") != "", F.col("a")))
    assert_same_rows(back.toPandas(), want.toPandas())


@pytest.mark.parametrize("folder", SMALL)
def test_bucketed_frames_equal_key_partitioned_windows(spark, folder):
    from rillet.operators.frames import frame_means

    orders = O.read_orders(spark, folder)
    bucketed = frame_means(orders, "a", "rowtime", "seq", "b", bucket="30 minutes")
    assert_same_rows(bucketed.toPandas(), O.over_frame_means(orders).toPandas())


def test_sorted_output_reads_back_in_order(spark, tmp_path):
    import glob

    import pyarrow.parquet as pq

    O.write_in_order(O.order_by(spark, SMALL[0]), str(tmp_path / "sorted"))
    positions = []
    for path in sorted(glob.glob(str(tmp_path / "sorted" / "part-*.parquet"))):
        positions += pq.read_table(path, columns=["pos"]).column("pos").to_pylist()
    assert positions == list(range(1, len(positions) + 1))


def test_export_replaces_earlier_output(spark, tmp_path):
    folder = str(tmp_path / "csv")
    O.export_orders_csv(spark, SMALL[0], folder)
    O.export_orders_csv(spark, SMALL[0], folder)
    assert spark.read.text(folder).count() == O.read_orders(spark, SMALL[0]).count()
