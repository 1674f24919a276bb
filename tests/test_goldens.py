"""Small worked examples with known answers: six orders, a five-by-four join pair,
set-operation inputs, three phrases, four scores and three behaviour messages."""

import datetime as dt
import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rillet.functions.aggregates import weighted_avg
from rillet.operators import relational as rel
from rillet.operators.ordering import with_positions
from rillet.plans import behavior as B
from rillet.plans import pairs as P
from rillet.plans import streams as S
from rillet.plans.pairs import ordered_pages

ORDERS = [  # (seq, a, b, c, rowtime)
    (1, "a", 1, 1, "2013-01-01 00:14:13"),
    (2, "b", 2, 2, "2013-01-01 00:24:13"),
    (3, "a", 3, 3, "2013-01-01 00:34:13"),
    (4, "a", 4, 4, "2013-01-01 01:14:13"),
    (5, "b", 4, 5, "2013-01-01 01:24:13"),
    (6, "a", 5, 2, "2013-01-01 01:34:13"),
]


@pytest.fixture(scope="module")
def order_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("six-orders")
    table = pa.table(
        {
            "seq": pa.array([r[0] for r in ORDERS], pa.int64()),
            "a": [r[1] for r in ORDERS],
            "b": pa.array([r[2] for r in ORDERS], pa.int32()),
            "c": pa.array([r[3] for r in ORDERS], pa.int32()),
            "rowtime": pa.array([dt.datetime.fromisoformat(r[4]) for r in ORDERS], pa.timestamp("us", tz="UTC")),
        }
    )
    pq.write_table(table, folder / "order_feed.parquet")
    return str(folder)


def by_key(rows, key, value):
    out = {}
    for r in rows:
        out.setdefault(r[key], []).append(r[value])
    return out


def test_order_stream_goldens(spark, order_dir):
    # The largest event time is 01:34:13, so the 60-second watermark ends at 01:33:13.
    tumble = S.stream_tumble_time_window(spark, order_dir).orderBy("window_start").collect()
    assert by_key(tumble, "a", "max_b") == {"a": [3], "b": [2]}
    half = S.order_window_distinct_max(spark, order_dir).orderBy("window_start").collect()
    assert by_key(half, "a", "d") == {"a": [1, 3, 4], "b": [2, 4]}
    slide = S.stream_slide_time_window(spark, order_dir).orderBy("window_start").collect()
    assert by_key(slide, "a", "max_b") == {"a": [1, 1, 3, 3, 3, 3, 4, 4], "b": [2, 2, 2, 2, 2, 2, 4]}
    session = S.stream_session_window(spark, order_dir).orderBy("session_start").collect()
    assert by_key(session, "a", "max_b") == {"a": [1, 3, 4], "b": [2]}
    twos = S.stream_tumble_count_window(spark, order_dir).orderBy("w").collect()
    assert by_key(twos, "a", "max_b") == {"a": [3, 5], "b": [4]}
    last_two = S.stream_slide_count_window(spark, order_dir).orderBy("seq").collect()
    assert by_key(last_two, "a", "max_b") == {"a": [1, 3, 4, 5], "b": [2, 4]}
    over = S.stream_over_range(spark, order_dir).orderBy("rowtime").collect()
    assert [(r["a"], r["max_b"], r["min_c"]) for r in over] == [("a", 1, 1), ("b", 2, 2), ("a", 3, 1), ("a", 4, 4), ("b", 4, 5)]
    running = S.stream_over_unbounded(spark, order_dir).orderBy("a", "rowtime").collect()
    assert [(r["a"], r["max_b"], r["min_c"]) for r in running] == [("a", 1, 1), ("a", 3, 1), ("a", 4, 1), ("b", 2, 2), ("b", 4, 2)]
    firsts = S.stream_distinct(spark, order_dir).collect()
    assert sorted((r["a"], r["b"]) for r in firsts) == sorted((r[1], r[2]) for r in ORDERS)
    docs = {r["id"]: r["b"] for r in S.order_sum_upsert(spark, order_dir).collect()}
    assert docs == {"a": "13", "b": "6"}


LEFT = [(1, "1a", "1laa"), (2, "2a", "2aa"), (3, None, "3aa"), (2, "4b", "4bb"), (5, "5a", "5aa")]
RIGHT = [(1, "1b", "1bb"), (2, None, "2bb"), (1, "3b", "3bb"), (4, "4b", "4bb")]


@pytest.fixture(scope="module")
def pair_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("join-pair")
    for name, rows, cols in [("left_rows", LEFT, "abc"), ("right_rows", RIGHT, "def")]:
        table = pa.table(
            {cols[0]: pa.array([r[0] for r in rows], pa.int64()), cols[1]: [r[1] for r in rows], cols[2]: [r[2] for r in rows]}
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


INNER = [(1, "1a", "1b"), (1, "1a", "3b"), (2, "2a", None), (2, "4b", None)]
LEFT_PAD = [(3, None, None), (5, "5a", None)]
RIGHT_PAD = [(None, None, "4b")]


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_join_goldens(spark, pair_dir):
    assert rows_of(P.inner_join(spark, pair_dir)) == sorted(INNER, key=str)
    assert rows_of(P.left_outer_join(spark, pair_dir)) == sorted(INNER + LEFT_PAD, key=str)
    assert rows_of(P.right_outer_join(spark, pair_dir)) == sorted(INNER + RIGHT_PAD, key=str)
    assert rows_of(P.full_outer_join(spark, pair_dir)) == sorted(INNER + LEFT_PAD + RIGHT_PAD, key=str)


@pytest.mark.parametrize("how,want", [("left", INNER + LEFT_PAD), ("right", INNER + RIGHT_PAD), ("full", INNER + LEFT_PAD + RIGHT_PAD)])
def test_stream_join_logs_fold_to_goldens(spark, pair_dir, how, want):
    log = getattr(S, f"stream_{how}_outer_join")(spark, pair_dir)
    net = log.groupBy("a", "b", "e").agg(F.sum(F.when(F.col("is_add"), 1).otherwise(-1)).alias("n"))
    folded = []
    for r in net.collect():
        assert r["n"] >= 0
        folded += [(r["a"], r["b"], r["e"])] * r["n"]
    assert sorted(folded, key=str) == sorted(want, key=str)


UNION_LEFT = [(1, "1a", "1laa"), (2, "2a", "2aa"), (3, None, "3aa"), (1, "1a", "1laa"), (1, "1b", "1bb")]
UNION_RIGHT = [(1, "1b", "1bb"), (2, None, "2bb"), (1, "3b", "3bb"), (4, "4b", "4bb")]
INTERSECT_LEFT = [(1, "ra", "raa"), (2, "lb", "lbb"), (3, "", "lcc"), (1, "ra", "raa")]
MINUS_LEFT = [(1, "ra", "raa"), (2, "lb", "lbb"), (3, "", "lcc"), (2, "lb", "lbb"), (1, "ra", "raa")]
IN_LEFT = [(1, "ra", "raa"), (2, "lb", "lbb"), (3, "", "lcc"), (2, "lb", "lbb"), (4, "ra", "raa")]
RIGHT_SET = [(1, "ra", "raa"), (2, "", "rbb"), (3, "rc", "rcc"), (1, "ra", "raa")]


def test_set_goldens(spark):
    def df(rows, names="a b c"):
        return spark.createDataFrame(rows, "a BIGINT, b STRING, c STRING").toDF(*names.split())

    assert len(rel.union_distinct(df(UNION_LEFT), df(UNION_RIGHT, "d e f")).collect()) == 7
    assert len(rel.union_all(df(UNION_LEFT), df(UNION_RIGHT, "d e f")).collect()) == 9
    assert rows_of(rel.intersect_distinct(df(INTERSECT_LEFT), df(RIGHT_SET))) == [(1, "ra", "raa")]
    assert rows_of(rel.intersect_all(df(INTERSECT_LEFT), df(RIGHT_SET))) == [(1, "ra", "raa")] * 2
    assert rows_of(rel.minus_distinct(df(MINUS_LEFT), df(RIGHT_SET))) == sorted([(2, "lb", "lbb"), (3, "", "lcc")], key=str)
    assert rows_of(rel.minus_all(df(MINUS_LEFT), df(RIGHT_SET))) == sorted([(2, "lb", "lbb")] * 2 + [(3, "", "lcc")], key=str)
    got = rel.semi_join(df(IN_LEFT), df(RIGHT_SET, "d e f"), "a", "d")
    assert rows_of(got) == sorted([(1, "ra", "raa"), (2, "lb", "lbb"), (2, "lb", "lbb"), (3, "", "lcc")], key=str)
    positioned = with_positions(df(IN_LEFT), [F.col("a"), F.col("b"), F.col("c")])
    pages = ordered_pages(positioned).collect()
    assert [r["a"] for r in sorted((r for r in pages if r["sink"] == "fetch"), key=lambda r: r["pos"])] == [1, 2, 2, 3, 4]
    assert [r["a"] for r in sorted((r for r in pages if r["sink"] == "offset"), key=lambda r: r["pos"])] == [2, 2, 3, 4]
    assert [r["a"] for r in sorted((r for r in pages if r["sink"] == "page"), key=lambda r: r["pos"])] == [2, 2]


def test_behaviour_goldens(spark, tmp_path):
    # Sample messages for a worked example, not real user activity.
    messages = [
        ("543462", "1715", "1464116", "pv", "2017-11-26T01:00:00Z"),
        ("662867", "2244074", "1575622", "pv", "2017-11-26T01:00:00Z"),
        ("561558", "3611281", "965809", "pv", "2017-11-26T01:00:00Z"),
        ("543462", "1715", "1464116", "pv", "2017-11-26T03:00:00Z"),  # a later message closes the 01:00 hour
    ]
    values = [json.dumps(dict(zip(["user_id", "item_id", "category_id", "behavior", "ts"], m))).encode() for m in messages]
    table = pa.table(
        {
            "key": pa.array([m[0].encode() for m in messages], pa.binary()),
            "value": pa.array(values, pa.binary()),
            "topic": ["user_behavior"] * 4,
            "partition": pa.array([0] * 4, pa.int32()),
            "offset": pa.array(range(4), pa.int64()),
            "timestamp": pa.array([dt.datetime(2017, 11, 26, 3)] * 4, pa.timestamp("us", tz="UTC")),
            "timestampType": pa.array([0] * 4, pa.int32()),
        }
    )
    pq.write_table(table, tmp_path / "user_behavior.parquet")
    hours = B.pv_uv(spark, str(tmp_path)).collect()
    assert [(r["pv"], r["uv"]) for r in hours] == [(3, 3)]
    buckets = B.category_sales_volume(spark, str(tmp_path)).collect()
    assert sorted((r["category_id"], r["sales_volume"]) for r in buckets) == [(2, 1), (6, 1), (9, 1)]
