"""Streams over several micro-batches, restarts from checkpoints, and sink replays."""

import os
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from conftest import SMALL, assert_matches_sql, assert_same_rows, duck, tables
from rillet.plans import pairs as P
from rillet.plans import streams as S
from rillet.sources import stored_rows
from rillet.sources.csv_text import ORDER_FILE_SCHEMA, copy_csv_stream, csv_lines, read_csv
from rillet.streaming.runner import read_table_stream, run_available, start, stream_to_table
from rillet.streaming.sinks import KeyedTable, append_batch
from staging import stage

SOURCE = SMALL[1]  # the odd-rows tables: NULLs, repeated rows and repeated keys


@pytest.fixture(scope="module")
def by_time(tmp_path_factory):
    """order_feed in four files by event time: no row is behind the watermark when it arrives."""
    folder = str(tmp_path_factory.mktemp("by-time"))
    stage(f"{SOURCE}/order_feed.parquet", f"{folder}/order_feed", 4, ["rowtime", "seq"])
    return folder


@pytest.fixture(scope="module")
def by_seq(tmp_path_factory):
    """order_feed in four files by arrival (seq)."""
    folder = str(tmp_path_factory.mktemp("by-seq"))
    stage(f"{SOURCE}/order_feed.parquet", f"{folder}/order_feed", 4, ["seq"])
    return folder


TIME_CASES = [
    (S.stream_tumble_time_window, S.CLOSED_HOURLY_MAX_SQL),
    (S.stream_slide_time_window, S.CLOSED_SLIDING_MAX_SQL),
    (S.stream_session_window, S.CLOSED_SESSION_MAX_SQL),
    (S.order_window_distinct_max, S.CLOSED_HALF_HOUR_MAX_SQL),
    (S.stream_over_range, S.TRAILING_30_MINUTES_SQL),
    (S.stream_over_unbounded, S.RUNNING_EXTREMES_SQL),
    (S.stream_over_rows, S.LAST_TWO_ROWS_SQL),
]


@pytest.mark.parametrize("job,sql", TIME_CASES, ids=[c[0].__name__ for c in TIME_CASES])
def test_event_time_streams_over_increments(spark, by_time, job, sql):
    assert_matches_sql(job(spark, by_time, files_per_batch=1), SOURCE, sql)


ARRIVAL_CASES = [
    (S.stream_tumble_count_window, S.PAIRWISE_ARRIVAL_MAX_SQL),
    (S.stream_slide_count_window, S.LAST_TWO_ARRIVALS_MAX_SQL),
    (S.stream_distinct, S.FIRST_SEEN_PAIRS_SQL),
    (S.order_sum_upsert, S.UPSERTED_SUMS_SQL),
]


@pytest.mark.parametrize("job,sql", ARRIVAL_CASES, ids=[c[0].__name__ for c in ARRIVAL_CASES])
def test_arrival_order_streams_over_increments(spark, by_seq, job, sql):
    assert_matches_sql(job(spark, by_seq, files_per_batch=1), SOURCE, sql)


@pytest.mark.parametrize(
    "job,sql",
    [(S.stream_udaf_tumble_mean, S.CLOSED_HOURLY_MEAN_SQL), (S.stream_udaf_over_mean, S.TRAILING_20_MINUTE_MEAN_SQL)],
    ids=["tumble", "over"],
)
def test_sql_declared_streams(spark, job, sql):
    assert_matches_sql(job(spark, SOURCE), SOURCE, sql)


@pytest.fixture(scope="module")
def pair_chunks(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pairs"))
    stage(f"{SOURCE}/left_rows.parquet", f"{folder}/left_rows", 3, ["a", "b", "c"])
    stage(f"{SOURCE}/right_rows.parquet", f"{folder}/right_rows", 3, ["d", "e", "f"])
    return folder


def test_append_only_pair_streams(spark, pair_chunks):
    assert_matches_sql(S.stream_inner_join(spark, pair_chunks, files_per_batch=1), SOURCE, P.MATCHED_PAIRS_SQL)
    assert_matches_sql(S.stream_union_all(spark, pair_chunks, files_per_batch=1), SOURCE, P.UNION_ALL_SQL)
    assert_matches_sql(
        S.stream_in_subquery(spark, pair_chunks, files_per_batch=1),
        SOURCE,
        "SELECT b, c FROM left_rows WHERE a IN (SELECT d FROM right_rows)",
    )


OUTER = {"left": P.LEFT_PADDED_PAIRS_SQL, "right": P.RIGHT_PADDED_PAIRS_SQL, "full": P.BOTH_PADDED_PAIRS_SQL}


def replay(messages):
    """Apply a change log one message at a time; no row's count may fall below zero."""
    counts, last = Counter(), None
    for m in sorted(messages, key=lambda m: m.pos):
        assert m.pos != last and (m.is_add or m.side != "both")
        last, row = m.pos, (m.a, m.b, m.e)
        counts[row] += 1 if m.is_add else -1
        assert counts[row] >= 0, m
    return pd.DataFrame(list(counts.elements()), columns=["a", "b", "e"])


@pytest.mark.parametrize("how", ["left", "right", "full"])
def test_outer_join_log_over_increments_and_a_restart(spark, tmp_path, how):
    src, out, ck = (str(tmp_path / n) for n in ("tables", "log", "ck"))
    for step in (0, 1):
        stage(f"{SOURCE}/left_rows.parquet", f"{src}/left_rows", 4, ["b", "a"], 2 * step, 2 * step + 2)
        stage(f"{SOURCE}/right_rows.parquet", f"{src}/right_rows", 4, ["e", "d"], 2 * step, 2 * step + 2)
        log = S.run_outer_join(spark, *S.pair_streams(spark, src, 1), how, out, ck)
    messages = log.collect()
    assert not all(m.is_add for m in messages)
    assert_same_rows(replay(messages), duck(SOURCE).execute(OUTER[how]).df())
    if how == "full":
        for side in ("left", "right"):
            own = [m for m in messages if m.side in (side, "both")]
            assert_same_rows(replay(own), duck(SOURCE).execute(OUTER[side]).df())


def test_outer_join_log_in_one_increment(spark):
    assert_same_rows(replay(S.stream_outer_join_order(spark, SOURCE).collect()), duck(SOURCE).execute(OUTER["full"]).df())


@pytest.mark.parametrize("chunks,files", [(1, None), (5, 1), (7, 3)])
def test_sampled_print_is_the_same_for_any_increments(spark, tmp_path, chunks, files):
    stage(f"{SOURCE}/order_feed.parquet", str(tmp_path / "order_feed"), chunks, ["seq"])
    got = S.stream_sampled_print(spark, str(tmp_path), files_per_batch=files)
    assert_matches_sql(got, SOURCE, S.EVERY_100TH_ORDER_SQL)


def test_restart_neither_loses_nor_repeats(spark, tmp_path):
    src = str(tmp_path / "tables")
    stage(f"{SOURCE}/left_rows.parquet", f"{src}/left_rows", 4, ["a"], 0, 2)
    stage(f"{SOURCE}/right_rows.parquet", f"{src}/right_rows", 4, ["d"], 0, 2)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")

    def run():
        left = read_table_stream(spark, src, "left_rows", 1)
        right = read_table_stream(spark, src, "right_rows", 1)
        run_available(left.union(right.toDF(*left.columns)), ck, sink_path=out)

    run()
    stage(f"{SOURCE}/left_rows.parquet", f"{src}/left_rows", 4, ["a"], 2, 4)
    stage(f"{SOURCE}/right_rows.parquet", f"{src}/right_rows", 4, ["d"], 2, 4)
    run()
    run()  # nothing new: nothing written
    assert_same_rows(spark.read.parquet(out).toPandas(), duck(SOURCE).execute(P.UNION_ALL_SQL).df())


def test_csv_stream_copy_survives_restart(spark, tmp_path):
    orders = spark.read.parquet(f"{SOURCE}/order_feed.parquet")
    src = str(tmp_path / "csv")
    for k in range(3):
        csv_lines(orders.where(F.pmod(F.col("seq"), F.lit(3)) == k)).write.mode("append").text(src)
        if k == 0:
            copy_csv_stream(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    copy_csv_stream(spark, src, str(tmp_path / "out"), str(tmp_path / "ck"))
    back = read_csv(spark, str(tmp_path / "out"), ORDER_FILE_SCHEMA, sep="|")
    want = orders.withColumn("a", F.when(F.col("a") != "", F.col("a")))
    assert_same_rows(back.toPandas(), want.toPandas())


def test_keyed_table_replay_changes_nothing(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["id"])
    first = spark.createDataFrame([("x", 1), ("y", 2), (None, 3)], "id STRING, v INT")
    table.upsert(first, 0)
    table.upsert(spark.createDataFrame([("x", 10)], "id STRING, v INT"), 1)
    table.upsert(spark.createDataFrame([("x", 10)], "id STRING, v INT"), 1)  # replay of batch 1
    table.upsert(first, 0)  # and of the one before
    got = {(r["id"], r["v"]) for r in table.read(spark).collect()}
    assert got == {("x", 10), ("y", 2), (None, 3)}


def test_stored_rows_source_batch_and_stream(spark, tmp_path):
    phrases = spark.read.parquet(f"{SOURCE}/phrases.parquet").select("a")
    stored_rows.store_rows(phrases, str(tmp_path / "rows"))
    stored_rows.register(spark)
    batch = spark.read.format("stored_rows").schema("a STRING").load(str(tmp_path / "rows"))
    stream = spark.readStream.format("stored_rows").schema("a STRING").load(str(tmp_path / "rows"))
    want = phrases.toPandas()
    assert_same_rows(batch.toPandas(), want)
    assert_same_rows(stream_to_table(stream, "stored-rows-test").toPandas(), want)


def test_over_rows_with_three_rows(spark, by_time):
    sql = S._OVER_TEMPLATE.format(
        order="rowtime, seq", frame="ROWS BETWEEN 2 PRECEDING AND CURRENT ROW", cut=S._CUT_60S
    )
    assert_matches_sql(S.stream_over_rows(spark, by_time, files_per_batch=1, rows=3), SOURCE, sql)
