import json

import pytest
from pyspark.sql import functions as F

from conftest import SMALL, assert_matches_sql, assert_same_rows
from rillet.plans import behavior as B
from rillet.sources.topic import TOPIC_RECORD_SCHEMA

CASES = [
    (B.behavior_decode, B.DECODED_BEHAVIOR_SQL),
    (B.pv_uv, B.HOURLY_PAGE_VIEWS_SQL),
    (B.category_sales_volume, B.HOURLY_CATEGORY_VOLUME_SQL),
    (B.hourly_behavior_counts, B.HOURLY_BEHAVIOR_COUNTS_SQL),
    (B.user_sessions, B.USER_SESSIONS_SQL),
    (B.topic_audit, B.TOPIC_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", SMALL)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, folder, job, sql):
    assert_matches_sql(job(spark, folder), folder, sql)


def _records(spark, values):
    rows = []
    for i, v in enumerate(values):
        raw = None if v is None else v.encode("utf-8")
        rows.append((b"k", raw, "user_behavior", 0, i, None, 0))
    return spark.createDataFrame(rows, TOPIC_RECORD_SCHEMA).withColumn(
        "timestamp", F.lit("2026-03-02 00:00:00").cast("timestamp")
    )


def test_decoder_edge_messages(spark):
    # Messages made up for the test: every way a message can depart from the form.
    ok = '{"user_id": "1", "item_id": "2", "category_id": "3", "behavior": "pv", "ts": "2026-03-02T01:00:00Z"}'
    values = [
        ok,
        '{"user_id": 543462, "item_id": 7, "category_id": 9, "behavior": " PV", "ts": "2026-03-02T09:00:00.250+08:00"}',
        '{"user_id": null, "item_id": "2", "category_id": " 3 ", "behavior": "buy", "ts": "2026-03-02T01:00:00Z", "app": "x"}',
        '{"user_id": "1", "item_id": "2", "category_id": "3", "behavior": "pv"}',
        '{"user_id": "1", "item_id": "2", "category_id": "3", "behavior": "pv", "ts": "2026/03/02 01:00:00"}',
        '{"user_id": "1", "item_id": "2", "category_id": "3", "behavior": "pv", "ts": 1772413200000}',
        '{"user_id": "1", "item_id": "2", "category_id": "3", "behavior": "pv", "ts": ""}',
        '{"user_id": "1", "item_id": "2", "category_id": "3", "beh',
        None,
        ok[:-1] + ', "x": {"a": 1, "a": 2}} ',
        ok + "]",
        ok + ", {}",
        "[" + ok + "]",
    ]
    decoded = B.decode_behavior(_records(spark, values)).orderBy("offset").collect()
    reasons = [r["reason"] for r in decoded]
    assert reasons[:3] == [None, None, None]
    assert reasons[3] == "missing field"
    assert reasons[4] == reasons[5] == reasons[6] == "time is not an ISO-8601 date-time text"
    assert reasons[7] == "not a JSON object"
    assert reasons[8] == "tombstone"
    assert reasons[9] is None and decoded[9]["item_id"] == "2"
    assert reasons[10:] == ["not a JSON object"] * 3
    assert decoded[1]["user_id"] == "543462" and decoded[1]["behavior"] == " PV"
    assert str(decoded[1]["rowtime"]) == "2026-03-02 01:00:00.250000"
    assert decoded[2]["user_id"] is None and decoded[2]["category_id"] == " 3 "


def test_copies_are_one_message_but_retries_stay(spark):
    ok = '{"user_id": "1", "item_id": "2", "category_id": "3", "behavior": "pv", "ts": "2026-03-02T01:00:00Z"}'
    records = _records(spark, [ok, ok])  # two offsets: a producer retry
    copies = records.union(records)  # the dump holds every record twice
    assert B.valid_behavior(copies).count() == 2


def test_publish_round_trip(spark):
    folder = SMALL[1]
    messages = B.behavior_decode(spark, folder)
    published = B.behavior_records(messages)
    assert published.count() == messages.count()
    back = published.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit("user_behavior").alias("topic"),
        F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    redecoded = B.valid_behavior(back, ["user_id", "item_id", "category_id", "behavior", "rowtime"])
    cols = ["user_id", "item_id", "category_id", "behavior", "rowtime"]
    assert_same_rows(redecoded.select(*cols).toPandas(), messages.select(*cols).toPandas())
    for row in published.limit(20).collect():
        doc = json.loads(row["value"])
        assert sorted(doc) == ["behavior", "category_id", "item_id", "ts", "user_id"]
        assert doc["ts"].endswith("Z")


def test_page_views_equal_behaviour_sums(spark):
    folder = SMALL[0]
    pv = B.pv_uv(spark, folder).select("startTime", "pv")
    per = B.hourly_behavior_counts(spark, folder).groupBy("startTime").agg(F.sum("events").alias("pv"))
    assert_same_rows(per.select("startTime", "pv").toPandas(), pv.toPandas())


def test_published_topic_folder_decodes_back(spark, tmp_path):
    from rillet.sources.topic import read_topic_dump

    folder = SMALL[0]
    B.publish_behavior(spark, folder, str(tmp_path / "topic"), partitions=4)
    records = read_topic_dump(spark, str(tmp_path / "topic"))
    assert set(records.columns) >= {"key", "value", "topic", "partition", "offset", "timestamp", "timestampType"}
    assert records.select("partition", "offset").distinct().count() == records.count()
    cols = ["user_id", "item_id", "category_id", "behavior", "rowtime"]
    back = B.valid_behavior(records, cols).select(*cols)
    assert_same_rows(back.toPandas(), B.behavior_decode(spark, folder).select(*cols).toPandas())
    keyed = records.where(F.col("key").isNotNull()).select(F.col("key").cast("string").alias("k"), "value")
    assert keyed.where(F.get_json_object(F.col("value").cast("string"), "$.user_id") != F.col("k")).count() == 0


def test_audit_of_a_topic_with_gaps(spark):
    # A topic made up for the test: offsets 2, 5 and 6 are missing, one record is stored twice.
    records = _records(spark, [None] * 9).where("offset NOT IN (2, 5, 6)")
    records = records.unionByName(records.where("offset = 3"))
    row = B.audit_topic(records).first()
    assert (row.records, row.messages, row.first_offset, row.last_offset, row.missing, row.tombstones) == (7, 6, 0, 8, 3, 6)
    assert sorted(map(tuple, B.missing_offsets(records).collect())) == [(0, 2, 2), (0, 5, 6)]


def test_fields_are_read_once_however_the_result_is_filtered(spark, capsys):
    # Every further reading of a field in the plan is work repeated for every message.
    B.decode_behavior(B.read_behavior_topic(spark, SMALL[0])).where("reason IS NULL AND user_id IS NOT NULL").explain()
    assert capsys.readouterr().out.count("variant_get(") == len(B.BEHAVIOR_FIELDS)


@pytest.mark.parametrize("job", [B.pv_uv, B.category_sales_volume, B.hourly_behavior_counts], ids=lambda j: j.__name__)
def test_hourly_reports_store_counts_not_messages(spark, monkeypatch, job):
    frame = type(spark.range(1))
    checkpoint, stored = frame.checkpoint, []

    def watched(self, *args, **kwargs):
        stored.append(self.columns)
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(frame, "checkpoint", watched)
    job(spark, SMALL[0])
    assert stored and not any("offset" in columns for columns in stored)


def test_audit_merges_copies_without_sorting(spark, capsys):
    B.topic_audit(spark, SMALL[0]).explain()
    assert "Sort" not in capsys.readouterr().out
