import functools
import sys

import pandas as pd
import pytest

from pyspark.sql import functions as F

from conftest import SMALL, assert_same_rows
from rillet.functions.aggregates import mean_udaf
from rillet.functions.udf import python_udf
from rillet.plans.benchmarks import over_means, udaf_over_means
from rillet.sources.range_rows import range_rows
from rillet.streaming.runner import run_available


from pyspark import cloudpickle

# Workers cannot import this test module, so its functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Concat:
    def eval(self, a, b):
        return None if a is None or b is None else a + b


def concat(a, b):
    return None if a is None or b is None else a + b


class Callable:
    def __call__(self, a, b):
        return concat(a, b)


@pytest.mark.parametrize(
    "form",
    [Concat(), concat, lambda a, b: concat(a, b), Callable(), functools.partial(concat)],
    ids=["eval-class", "function", "lambda", "callable", "partial"],
)
def test_python_udf_forms(spark, form):
    df = spark.createDataFrame([("a", "b"), (None, "x"), ("", "")], "i STRING, j STRING")
    udf = python_udf(form, "string", name="concat_udf")
    assert [r[0] for r in df.select(udf("i", "j")).collect()] == ["ab", None, ""]
    df.createOrReplaceTempView("udf_input")
    assert [r[0] for r in spark.sql("SELECT concat_udf(i, j) FROM udf_input").collect()] == ["ab", None, ""]


def test_vectorised_aggregate_over_frames_equals_native(spark):
    rows = range_rows(spark, 400, 7)
    native = over_means(rows).select("id", "rows_whole", "rows_running", "rows_remaining", "rows_sliding",
                                     "range_running", "range_remaining", "range_trailing")
    vectorised = udaf_over_means(rows).drop("num", "rowtime")
    got = vectorised.toPandas().set_index("id").sort_index()
    want = native.toPandas().set_index("id").sort_index()
    for c in got.columns:
        assert ((got[c] - want[c]).abs() <= 1e-3 * want[c].abs().clip(lower=1)).all(), c


def test_group_vectorised_aggregate(spark):
    df = spark.read.parquet(f"{SMALL[1]}/order_feed.parquet")
    got = df.groupBy("a").agg(mean_udaf("b").alias("m"))
    want = df.groupBy("a").agg(F.avg("b").cast("float").alias("m"))
    assert_same_rows(got.toPandas(), want.toPandas())


def test_range_stream_continues_ids_across_runs(spark, tmp_path):
    from rillet.sources.range_rows import range_stream

    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for _ in range(2):
        run_available(range_stream(spark, 50, 7), ck, sink_path=out)
    got = spark.read.parquet(out)
    assert sorted(r["id"] for r in got.collect()) == list(range(1, 101))
    assert got.where((F.col("id") - 1) % 7 != F.col("num")).count() == 0
