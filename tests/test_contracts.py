"""Strict decoding, exact texts and numbers at their limits, on small made-up rows."""

from __future__ import annotations

from datetime import datetime

import pytest
from conftest import assert_same_rows
from pyspark.sql import functions as F

from rillet.functions.aggregates import weighted_avg
from rillet.operators import columns as C
from rillet.plans import orders as O
from rillet.plans.behavior import decode_behavior
from rillet.plans.changes import aggregates_over_current
from rillet.sources import stored_rows
from rillet.sources.csv_text import ORDER_FILE_SCHEMA, copy_csv_stream, csv_lines, read_csv
from rillet.sources.topic import TOPIC_RECORD_SCHEMA
from rillet.streaming.runner import read_folder_stream, run_available, stream_to_table

TAIL = '"item_id":"2","category_id":"3","behavior":"pv","ts":"2026-03-02T01:00:00Z"}'


def records(spark, values, partition=0, arrival=datetime(2026, 3, 2, 1), first=0):
    rows = [(None, v.encode(), "t", partition, first + i, arrival, 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA)


@pytest.mark.parametrize(
    "value, valid",
    [
        ('{"user_id":"1",' + TAIL, True),
        ('{"user_id":12345678901234567890123,' + TAIL, True),
        ('{"user_id":null,' + TAIL, True),
        ('{"user_id":"1",' + TAIL + " more", False),
        ('{"user_id":"1",' + TAIL + ',{"user_id":"2"}', False),
        ("{'user_id':\"1\"," + TAIL, False),
        ('{"user_id":true,' + TAIL, False),
        ('{"user_id":{"a":1},' + TAIL, False),
        ('{"user_id":NaN,' + TAIL, False),
        ('{"user_id":"1",' + TAIL.replace("00Z", "00Z\\n"), False),
    ],
)
def test_only_proper_messages_are_valid(spark, value, valid):
    row = decode_behavior(records(spark, [value])).first()
    assert (row.reason is None) == valid
    if "12345" in value:
        assert row.user_id == "12345678901234567890123"


def test_weighted_average_truncates(spark):
    rows = spark.createDataFrame([("a", 29999999, 1), ("a", 0, 9999999), ("b", -7, 1), ("b", 0, 1)], "u STRING, v BIGINT, w BIGINT")
    got = {r.u: r.x for r in rows.groupBy("u").agg(weighted_avg(F.col("v"), F.col("w")).alias("x")).collect()}
    assert got == {"a": 2, "b": -3}
    current = spark.createDataFrame([("a", 29999999, 1, 1), ("a", 0, 9999999, 1), ("b", -7, 1, 1), ("b", 0, 1, 1)], "a STRING, b BIGINT, c BIGINT, copies BIGINT")
    assert {r.a: r.wavg for r in aggregates_over_current(current).collect()} == {"a": 2, "b": -3}


def test_csv_copy_keeps_microseconds(spark, tmp_path):
    rows = spark.createDataFrame([(1, "a", 2, 3, datetime(2026, 3, 2, 1, 2, 3, 123456))], ORDER_FILE_SCHEMA)
    csv_lines(rows).write.text(str(tmp_path / "in"))
    copy_csv_stream(spark, str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck"))
    assert read_csv(spark, str(tmp_path / "out"), ORDER_FILE_SCHEMA, sep="|").collect() == rows.collect()


def test_stored_rows_stream_reads_later_files_once(spark, tmp_path):
    folder = str(tmp_path / "rows")
    stored_rows.register(spark)
    for start in (0, 20):
        spark.range(start, start + 20, 1, 4).select(F.col("id").cast("string").alias("a")).write.mode("append").parquet(folder)
        stream = spark.readStream.format("stored_rows").schema("a STRING").load(folder)
        run_available(stream, str(tmp_path / "ck"), sink_path=str(tmp_path / "out"))
    assert sorted(int(r.a) for r in spark.read.parquet(str(tmp_path / "out")).collect()) == list(range(40))


def test_declared_result_table_is_overwritten(spark, tmp_path):
    orders = spark.createDataFrame([(1, "a", 2, 3, datetime(2026, 3, 2))], ORDER_FILE_SCHEMA)
    orders.write.parquet(str(tmp_path / "order_feed.parquet"))
    before = len(spark.catalog.listTables())
    for _ in range(2):
        assert [tuple(r) for r in O.sql_declared_insert(spark, str(tmp_path), "totals_for_test").collect()] == [("a", 1, 2)]
    assert len(spark.catalog.listTables()) == before + 1


EDITS = {
    "add": lambda df: C.add_columns(df, {"d": F.concat("a", F.lit("_x"))}),
    "replace": lambda df: C.add_or_replace_columns(df, {"a": F.concat("a", F.lit("_x"))}),
    "reshape": lambda df: C.drop_columns(df.select("a", "b", "c"), ["c"]),
    "filter": lambda df: df.where(F.col("b") % 2 == 0),
    "where": lambda df: df.where(F.col("a") == "a"),
}


@pytest.mark.parametrize("edit", sorted(EDITS))
def test_column_edits_and_filters_on_a_stream(spark, tmp_path, edit):
    rows = spark.createDataFrame([("a", 1, 2), ("b", 2, 3), (None, 4, None), ("a", 6, 1)], "a STRING, b INT, c INT")
    rows.write.parquet(str(tmp_path / "rows"))
    stream = read_folder_stream(spark, str(tmp_path / "rows"), rows.schema)
    assert_same_rows(stream_to_table(EDITS[edit](stream), "edit").toPandas(), EDITS[edit](rows).toPandas())
