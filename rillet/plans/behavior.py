"""Jobs over the user-behaviour message topic.

Each message is a JSON object ``{"user_id", "item_id", "category_id", "behavior",
"ts"}``. Messages are decoded once (``valid_behavior``) and every report reads the
decoded rows: hourly page views and unique visitors, hourly volume per category
bucket, hourly counts per behaviour, per-user sessions, and re-publishing.

Copies of one record (same partition and offset) are one message; producer
retries stored at other offsets are separate messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.strings import shard_bucket
from rillet.operators.sessions import sessions
from rillet.operators.windows import closed_before
from rillet.session import prepare
from rillet.sources.topic import decode_json_messages, encode_json, read_topic_dump

BEHAVIOR_FIELDS = ("user_id", "item_id", "category_id", "behavior", "ts")
MESSAGE_COLUMNS = ["partition", "offset", "user_id", "item_id", "category_id", "behavior", "rowtime", "arrival"]
WATERMARK_DELAY = "60 SECONDS"


def read_behavior_topic(spark: SparkSession, tables_dir: str, stream: bool = False) -> DataFrame:
    return read_topic_dump(spark, tables_dir, "user_behavior.parquet", stream=stream)


def decode_behavior(records: DataFrame) -> DataFrame:
    """Every record with its decoded fields and a ``reason`` (NULL when valid)."""
    return decode_json_messages(records, BEHAVIOR_FIELDS, "ts", "rowtime")


def valid_behavior(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid messages as typed rows, one per (partition, offset).

    Copies of a record are identical, so they decode to identical rows and a hash
    ``distinct`` over (partition, offset) plus the wanted columns removes them; the
    shuffle carries only those narrow decoded columns and is keyed on the
    high-cardinality (partition, offset), so it spreads evenly even when one topic
    partition is hot.
    """
    wanted = ["partition", "offset"] + [c for c in (columns or MESSAGE_COLUMNS) if c not in ("partition", "offset")]
    decoded = decode_behavior(records).where(F.col("reason").isNull()).select(*wanted)
    return decoded.distinct()


def quarantined_behavior(records: DataFrame) -> DataFrame:
    """Invalid messages with partition, offset, raw value and the reason."""
    return (
        decode_behavior(records)
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "value", "reason")
        .distinct()
    )


def audit_topic(records: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Per partition of a topic dump: how many records and messages, gaps, and what is wrong with them.

    Returns ``partition, records`` (copies included), ``messages`` (distinct
    offsets), ``first_offset, last_offset, missing`` (offsets between these that the
    dump lacks), ``tombstones, valid, invalid`` and ``late`` (valid messages that
    arrived more than ``delay`` after their event time). Copies are first merged by
    (partition, offset), which spreads a hot partition over all tasks, and the gaps
    follow from counts, so nothing is sorted. What is kept of a message are truth
    values: Spark would sort the messages to merge texts.
    """
    late = F.col("arrival") > F.col("rowtime") + F.expr(f"INTERVAL {delay}")
    reason = F.col("reason")
    kinds = {"valid": reason.isNull(), "tombstone": F.coalesce(reason == "tombstone", F.lit(False)), "late": late}
    messages = (
        decode_behavior(records)
        .groupBy("partition", "offset")
        .agg(F.count(F.lit(1)).alias("copies"), *(F.any_value(v).alias(c) for c, v in kinds.items()))
    )
    valid, tombstone = F.col("valid"), F.col("tombstone")
    counted = messages.groupBy("partition").agg(
        F.sum("copies").alias("records"),
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        F.count_if(tombstone).alias("tombstones"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid & ~tombstone).alias("invalid"),
        F.count_if(valid & F.col("late")).alias("late"),
    )
    missing = F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")
    return counted.select(
        "partition", "records", "messages", "first_offset", "last_offset",
        missing.alias("missing"), "tombstones", "valid", "invalid", "late",
    )


def missing_offsets(records: DataFrame) -> DataFrame:
    """The gaps themselves: ``partition, first_missing, last_missing``, one row per run of absent offsets.

    A run begins behind an offset without a successor and ends before one without a
    predecessor. These edges are as few as the gaps; only they are put in order.
    """
    held = records.select("partition", "offset").distinct()
    neighbours = held.select("partition", (F.col("offset") + 1).alias("offset"))
    edges = neighbours.join(held, ["partition", "offset"], "left_anti").select("partition", "offset", F.lit(True).alias("opens"))
    starts = held.join(neighbours, ["partition", "offset"], "left_anti").select("partition", "offset", F.lit(False).alias("opens"))
    following = Window.partitionBy("partition").orderBy("offset", F.desc("opens"))
    paired = edges.unionByName(starts).withColumn("next", F.lead("offset").over(following))
    return paired.where("opens AND next IS NOT NULL").select(
        "partition", F.col("offset").alias("first_missing"), (F.col("next") - 1).alias("last_missing")
    )


def decoded_table(records: DataFrame, columns: list[str]) -> DataFrame:
    """Valid messages with the wanted columns, decoded once and checkpointed.

    Reports read this narrow table twice (their aggregation and the closing cutoff),
    so the JSON is parsed once; the checkpoint lives in the session's checkpoint
    directory and cuts the lineage back to the raw topic.
    """
    return valid_behavior(records, columns).checkpoint(eager=True)


def hourly_counts(messages: DataFrame, *keys: str) -> DataFrame:
    """Messages per UTC hour ``w`` and ``keys``, as ``n``, with the ``latest`` event time among them.

    Both a report and its closing cutoff follow from these counts. They are checkpointed,
    so the messages are read once and never stored.
    """
    return (
        messages.groupBy(F.window("rowtime", "1 hour").alias("w"), *keys)
        .agg(F.count(F.lit(1)).alias("n"), F.max("rowtime").alias("latest"))
        .checkpoint()
    )


def hourly_page_views(messages: DataFrame) -> DataFrame:
    """Closed UTC hours with page views (all messages) and exact unique visitors."""
    counts = hourly_counts(messages, "user_id")
    cutoff = closed_before(counts, "latest", WATERMARK_DELAY)
    return (
        counts.groupBy("w")
        .agg(F.sum("n").alias("pv"), F.count("user_id").alias("uv"))
        .where(F.col("w.end") <= cutoff)
        .select(F.col("w.start").alias("startTime"), F.col("w.end").alias("endTime"), "pv", "uv")
    )


def hourly_category_volume(messages: DataFrame) -> DataFrame:
    """Closed UTC hours with the message count per category bucket (category_id mod 10).

    Messages whose category_id is not an integer are valid (they count toward the
    closing cutoff) but fall in no bucket.
    """
    bucketed = messages.select("rowtime", shard_bucket(F.col("category_id"), 10).alias("category_id"))
    counts = hourly_counts(bucketed, "category_id")
    cutoff = closed_before(counts, "latest", WATERMARK_DELAY)
    return (
        counts.where(F.col("category_id").isNotNull() & (F.col("w.end") <= cutoff))
        .select(F.col("w.start").alias("startTime"), F.col("w.end").alias("endTime"), "category_id", F.col("n").alias("sales_volume"))
    )


def hourly_behavior_counts_of(messages: DataFrame) -> DataFrame:
    """Closed UTC hours with messages and distinct users per behaviour value as stored."""
    counts = hourly_counts(messages, "behavior", "user_id")
    cutoff = closed_before(counts, "latest", WATERMARK_DELAY)
    return (
        counts.groupBy("w", "behavior")
        .agg(F.sum("n").alias("events"), F.count("user_id").alias("users"))
        .where(F.col("w.end") <= cutoff)
        .select(F.col("w.start").alias("startTime"), F.col("w.end").alias("endTime"), "behavior", "events", "users")
    )


def user_sessions_of(messages: DataFrame, gap: str = "10 minutes") -> DataFrame:
    """Closed per-user sessions split by more than ``gap`` of inactivity.

    Sessions are built from spans of time per user (``rillet.operators.sessions``),
    which hold many messages each, and distinct items are counted through
    (user, session, item) rows, so the crawler user is spread over many tasks. The
    cutoff is taken over all valid messages, with or without a user.
    """
    cutoff = closed_before(messages, "rowtime", WATERMARK_DELAY)
    per_user = sessions(
        messages.where(F.col("user_id").isNotNull()),
        ["user_id"],
        "rowtime",
        gap,
        distinct_counts={"items": "item_id"},
    )
    return per_user.where(F.col("session_end") <= cutoff).select(
        "user_id", "session_start", "session_end", "events", "items"
    )


def behavior_records(messages: DataFrame) -> DataFrame:
    """Topic records (key, value) for decoded messages: key = user_id, value = JSON."""
    ts_text = F.date_format(F.col("rowtime"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'")
    return messages.select(
        F.col("user_id").alias("key"),
        encode_json(
            [
                F.col("user_id"),
                F.col("item_id"),
                F.col("category_id"),
                F.col("behavior"),
                ts_text.alias("ts"),
            ]
        ).alias("value"),
    )


# ---------------------------------------------------------------------------
# Jobs of (spark, tables_dir)


def behavior_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return valid_behavior(read_behavior_topic(spark, tables_dir))


def pv_uv(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return hourly_page_views(valid_behavior(read_behavior_topic(spark, tables_dir), ["user_id", "rowtime"]))


def category_sales_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return hourly_category_volume(valid_behavior(read_behavior_topic(spark, tables_dir), ["category_id", "rowtime"]))


def hourly_behavior_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return hourly_behavior_counts_of(
        valid_behavior(read_behavior_topic(spark, tables_dir), ["behavior", "user_id", "rowtime"])
    )


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return user_sessions_of(decoded_table(read_behavior_topic(spark, tables_dir), ["user_id", "item_id", "rowtime"]))


def behavior_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid messages of the topic with partition, offset, raw value and the reason."""
    prepare(spark)
    return quarantined_behavior(read_behavior_topic(spark, tables_dir))


def topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, copies, tombstones, invalid and late messages of the topic dump, per partition."""
    prepare(spark)
    return audit_topic(read_behavior_topic(spark, tables_dir))


def uncategorised_behavior(messages: DataFrame) -> DataFrame:
    """Valid messages left out of the category report: category_id is not an integer."""
    return messages.where(shard_bucket(F.col("category_id"), 10).isNull()).select(
        "partition", "offset", "category_id", F.lit("category_id is not an integer").alias("reason")
    )


def behavior_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return behavior_records(valid_behavior(read_behavior_topic(spark, tables_dir)))


def publish_behavior(spark: SparkSession, tables_dir: str, folder: str, partitions: int = 10) -> None:
    """Publish the decoded messages to a topic folder, keyed by user id, in the record layout."""
    from rillet.sources.topic import write_topic_records

    write_topic_records(behavior_publish(spark, tables_dir), folder, "user_behavior", partitions)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw topic table, for tests.

DECODED_BEHAVIOR_SQL = r"""
SELECT partition, "offset",
       json_extract_string(v, '$.user_id') AS user_id,
       json_extract_string(v, '$.item_id') AS item_id,
       json_extract_string(v, '$.category_id') AS category_id,
       json_extract_string(v, '$.behavior') AS behavior,
       CAST(json_extract_string(v, '$.ts') AS TIMESTAMPTZ) AS rowtime,
       arrival
FROM (
  SELECT partition, "offset", any_value("timestamp") AS arrival, any_value(decode(value)) AS v
  FROM user_behavior WHERE value IS NOT NULL GROUP BY partition, "offset"
) m
WHERE json_valid(v) AND json_type(v) = 'OBJECT'
  AND list_has_all(json_keys(v), ['user_id', 'item_id', 'category_id', 'behavior', 'ts'])
  AND json_type(v, '$.ts') = 'VARCHAR'
  AND regexp_matches(json_extract_string(v, '$.ts'),
        '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$')
"""

HOURLY_PAGE_VIEWS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
cut AS (SELECT max(rowtime) - INTERVAL 60 SECOND AS c FROM d)
SELECT to_timestamp(floor(epoch(rowtime) / 3600) * 3600) AS startTime,
       to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) AS endTime,
       count(*)::BIGINT AS pv, count(DISTINCT user_id)::BIGINT AS uv
FROM d WHERE to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) <= (SELECT c FROM cut)
GROUP BY 1, 2
"""

HOURLY_CATEGORY_VOLUME_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
cut AS (SELECT max(rowtime) - INTERVAL 60 SECOND AS c FROM d),
b AS (SELECT rowtime, TRY_CAST(trim(category_id) AS BIGINT) AS cat FROM d)
SELECT to_timestamp(floor(epoch(rowtime) / 3600) * 3600) AS startTime,
       to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) AS endTime,
       ((cat % 10) + 10) % 10 AS category_id,
       count(*)::BIGINT AS sales_volume
FROM b WHERE cat IS NOT NULL
  AND to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) <= (SELECT c FROM cut)
GROUP BY 1, 2, 3
"""

HOURLY_BEHAVIOR_COUNTS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
cut AS (SELECT max(rowtime) - INTERVAL 60 SECOND AS c FROM d)
SELECT to_timestamp(floor(epoch(rowtime) / 3600) * 3600) AS startTime,
       to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) AS endTime,
       behavior, count(*)::BIGINT AS events, count(DISTINCT user_id)::BIGINT AS users
FROM d WHERE to_timestamp(floor(epoch(rowtime) / 3600) * 3600 + 3600) <= (SELECT c FROM cut)
GROUP BY 1, 2, 3
"""

USER_SESSIONS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
cut AS (SELECT max(rowtime) - INTERVAL 60 SECOND AS c FROM d),
g AS (
  SELECT user_id, item_id, rowtime,
         CASE WHEN rowtime - lag(rowtime) OVER (PARTITION BY user_id ORDER BY rowtime)
                   <= INTERVAL 10 MINUTE THEN 0 ELSE 1 END AS starts
  FROM d WHERE user_id IS NOT NULL
),
s AS (
  SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY rowtime, starts DESC
                              ROWS UNBOUNDED PRECEDING) AS sid FROM g
)
SELECT user_id, min(rowtime) AS session_start, max(rowtime) + INTERVAL 10 MINUTE AS session_end,
       count(*)::BIGINT AS events, count(DISTINCT item_id)::BIGINT AS items
FROM s GROUP BY user_id, sid
HAVING max(rowtime) + INTERVAL 10 MINUTE <= (SELECT c FROM cut)
"""

TOPIC_AUDIT_SQL = f"""
WITH r AS (
  SELECT partition, "offset", count(*) AS copies, bool_or(value IS NULL) AS tombstone FROM user_behavior GROUP BY ALL
)
SELECT partition, sum(copies)::BIGINT AS records, count(*) AS messages,
       min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing,
       count(*) FILTER (tombstone) AS tombstones, count(rowtime) AS valid,
       count(*) FILTER (NOT tombstone AND rowtime IS NULL) AS invalid,
       count(*) FILTER (arrival > rowtime + INTERVAL 60 SECOND) AS late
FROM r LEFT JOIN ({DECODED_BEHAVIOR_SQL}) USING (partition, "offset") GROUP BY partition
"""
