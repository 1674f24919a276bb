"""Property tests: the skew-bounded operators equal their plain Spark equivalents on random input.

Inputs are made up for the tests: few keys (one of them NULL), many timestamp ties,
NULL values, gaps around the session gap and the bucket edges.
"""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import assert_same_rows
from rillet.operators.frames import frame_means
from rillet.operators.ordering import with_positions
from rillet.plans.orders import over_frame_means

BASE = dt.datetime(2026, 3, 2, 0, 0, 0)
KEYS = st.sampled_from(["a", "A", "b", None])
# minutes from BASE: clustered so gaps of exactly 10 minutes and bucket edges occur
MINUTES = st.sampled_from([0, 0, 5, 10, 10, 20, 29, 30, 31, 40, 55, 60, 61, 70, 90, 120, 125, 180])
SECONDS = st.sampled_from([0, 0, 30])
VALUES = st.one_of(st.none(), st.integers(-50, 50))

ROWS = st.lists(st.tuples(KEYS, MINUTES, SECONDS, VALUES), min_size=1, max_size=40)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i + 1, k, BASE + dt.timedelta(minutes=m, seconds=s), v) for i, (k, m, s, v) in enumerate(rows)]
    return spark.createDataFrame(data, "seq BIGINT, a STRING, rowtime TIMESTAMP, b INT").repartition(3)


@SETTINGS
@given(rows=ROWS)
def test_positions_are_dense_per_key(spark, rows):
    df = _frame(spark, rows)
    got = with_positions(df, [F.col("rowtime"), F.col("seq")], keys=["a"])
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("a").orderBy("rowtime", "seq")).cast("bigint"))
    assert_same_rows(got.select("seq", "pos").toPandas(), want.select("seq", "pos").toPandas())


@SETTINGS
@given(rows=ROWS, bucket=st.sampled_from(["20 minutes", "30 minutes", "1 hour"]))
def test_bucketed_frames_equal_window_functions(spark, rows, bucket):
    df = _frame(spark, rows)
    ours = frame_means(df, "a", "rowtime", "seq", "b", lookback="20 minutes", bucket=bucket)
    assert_same_rows(ours.toPandas(), over_frame_means(df).toPandas())
