import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from conftest import SMALL, assert_matches_sql, assert_same_rows
from rillet.functions.aggregates import (
    CountRows,
    MaxAdd,
    MeanValue,
    WeightedAvg,
    aggregate_by,
    register_aggregates,
    weighted_avg,
)
from rillet.plans import scores as S


@pytest.mark.parametrize("folder", SMALL)
def test_weighted_avg_matches_sql(spark, folder):
    assert_matches_sql(S.weighted_avg(spark, folder), folder, S.WEIGHTED_POINTS_SQL)


@pytest.mark.parametrize("folder", SMALL)
def test_weighted_avg_three_forms_agree(spark, folder):
    scores = spark.read.parquet(f"{folder}/scores.parquet")
    register_aggregates(spark)
    scores.createOrReplaceTempView("scores_view")
    native = scores.groupBy("user").agg(weighted_avg(F.col("points"), F.col("level")).alias("wavg"))
    via_sql = spark.sql("SELECT user, weighted_avg(points, level) AS wavg FROM scores_view GROUP BY user")
    two_phase = aggregate_by(scores, ["user"], {"wavg": (WeightedAvg(), ["points", "level"])})
    want = native.toPandas()
    assert_same_rows(via_sql.toPandas(), want)
    assert_same_rows(two_phase.toPandas(), want)


@settings(max_examples=15, deadline=None)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["a", "A", "a ", None]),
            st.one_of(st.none(), st.integers(-1000, 1000)),
            st.one_of(st.none(), st.integers(-5, 5)),
        ),
        min_size=1,
        max_size=60,
    ),
    parts=st.integers(1, 5),
)
def test_two_phase_does_not_depend_on_the_split(spark, rows, parts):
    df = spark.createDataFrame(rows, "k STRING, v INT, w INT").repartition(parts)
    got = aggregate_by(
        df,
        ["k"],
        {
            "n": (CountRows(), ["v"]),
            "mean": (MeanValue(), ["v"]),
            "m": (MaxAdd(), ["v", "w"]),
            "wavg": (WeightedAvg(), ["v", "w"]),
        },
    ).toPandas()
    pdf = pd.DataFrame(rows, columns=["k", "v", "w"])
    for key, grp in pdf.groupby("k", dropna=False):
        key = None if isinstance(key, float) else key
        row = got[got["k"].isna()] if key is None else got[got["k"] == key]
        assert len(row) == 1
        row = row.iloc[0]
        assert row["n"] == len(grp)
        v = grp["v"].dropna()
        assert (pd.isna(row["mean"]) and v.empty) or abs(row["mean"] - v.mean()) <= 1e-3 * max(1, abs(v.mean()))
        w = grp["w"].dropna()
        want_m = None if v.empty or w.empty else int(v.max() + w.max())
        assert (pd.isna(row["m"]) and want_m is None) or row["m"] == want_m
        both = grp.dropna(subset=["v", "w"])
        den = int(both["w"].sum())
        if den == 0:
            assert pd.isna(row["wavg"])
        else:
            num = int((both["v"] * both["w"]).sum())
            q = abs(num) // abs(den)
            assert row["wavg"] == (q if (num >= 0) == (den > 0) else -q)


def test_aggregate_without_keys(spark):
    df = spark.range(1, 101).select(F.col("id").cast("int").alias("v"))
    got = aggregate_by(df, [], {"mean": (MeanValue(), ["v"]), "n": (CountRows(), ["v"])}).collect()
    assert len(got) == 1 and got[0]["n"] == 100 and abs(got[0]["mean"] - 50.5) < 1e-6
