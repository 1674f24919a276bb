"""How busy the shop is: unusual hours, and hourly views restated as late messages arrive."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.plans.behavior import DECODED_BEHAVIOR_SQL, WATERMARK_DELAY, read_behavior_topic, valid_behavior
from rillet.plans.daily_reports import arrival_days
from rillet.session import prepare, run_folder

HOUR = "INTERVAL 1 HOUR"
VERSION_COLUMNS = "startTime TIMESTAMP, endTime TIMESTAMP, pv BIGINT, uv BIGINT, version_date DATE"


def unusual_hours(messages: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Every closed hour with its messages, the ``usual`` number at that time of day, and an alert.

    ``usual`` is the median of the other closed hours that start at the same time of
    day. Less than half of it is 'low', more than twice 'high'. Hours without
    messages count as 0, so an outage shows. Only one row per hour leaves the topic;
    the rest works on these.
    """
    counts = messages.groupBy(F.window("rowtime", "1 hour").start.alias("startTime")).agg(
        F.count(F.lit(1)).alias("pv"), F.max("rowtime").alias("latest")
    ).checkpoint()
    span = counts.agg(
        F.min("startTime").alias("first"),
        (F.date_trunc("hour", F.max("latest") - F.expr(f"INTERVAL {delay}")) - F.expr(HOUR)).alias("last"),
    )
    hours = span.where("first <= last").select(F.explode(F.sequence("first", "last", F.expr(HOUR))).alias("startTime"))
    filled = hours.join(counts, "startTime", "left").select("startTime", F.coalesce("pv", F.lit(0)).cast("bigint").alias("pv"))

    # One list per hour of the day, as long as the topic has days. Without the row itself, the
    # places behind it move up by one.
    by_hour = filled.groupBy(F.hour("startTime")).agg(F.array_sort(F.collect_list(F.struct("pv", "startTime"))).alias("days"))
    ranked = by_hour.select("days", F.posexplode("days").alias("at", "day"))
    others = F.size("days") - 1

    def other(k):
        return F.get("days", k + F.when(k >= F.col("at"), 1).otherwise(0))["pv"]

    middle = (F.floor((others - 1) / 2).cast("int"), F.floor(others / 2).cast("int"))
    usual = F.when(others > 0, (other(middle[0]) + other(middle[1])) / 2)
    alert = F.when(F.col("pv") < F.col("usual") / 2, "low").when(F.col("pv") > F.col("usual") * 2, "high")
    return ranked.select("day.startTime", "day.pv", usual.alias("usual")).withColumn("alert", alert)


class RevisedViews:
    """Hourly page views and visitors in ``folder``, with a new version of an hour for every day that adds to it.

    Each day of arrival leaves its messages counted per hour and user. A version
    sums these counts over all days so far, for the hours that the day touched. A
    repeated run replaces the day's own rows by equal ones and leaves earlier versions alone.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def add_day(self, records: DataFrame, day: datetime.date) -> None:
        """Add the versions of ``day`` (UTC); all days before must have been added."""
        self._count(records.where((F.col("timestamp") >= F.lit(day)) & (F.col("timestamp") < F.lit(day + datetime.timedelta(1)))))
        self._add_versions(day)

    def add_days(self, records: DataFrame, days: Sequence[datetime.date]) -> None:
        """Add the versions of ``days``, which are all days on which ``records`` arrived, one after another.

        The messages of all days are decoded and counted in one pass, so that a long topic is read once.
        """
        self._count(records)
        for day in sorted(days):
            self._add_versions(day)

    def _count(self, records: DataFrame) -> None:
        """Store the messages per day of arrival, hour and user, in place of what those days had."""
        counts = (
            valid_behavior(records, ["user_id", "rowtime", "arrival"])
            .groupBy(F.date_trunc("hour", "rowtime").alias("startTime"), "user_id", F.to_date("arrival").alias("day"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        # Only the days that these records hold are replaced.
        by_day = counts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
        by_day.parquet(f"{self.folder}/counts")

    def _add_versions(self, day: datetime.date) -> None:
        known = self.spark.read.schema("startTime TIMESTAMP, user_id STRING, n BIGINT, day DATE").parquet(f"{self.folder}/counts")
        touched = known.where(F.col("day") == F.lit(day)).select("startTime").distinct()
        versions = (
            known.where(F.col("day") <= F.lit(day))
            .join(touched, "startTime", "left_semi")
            .groupBy("startTime", "user_id")
            .agg(F.sum("n").alias("n"))
            .groupBy("startTime")
            .agg(F.sum("n").alias("pv"), F.count("user_id").alias("uv"))
            .select("startTime", (F.col("startTime") + F.expr(HOUR)).alias("endTime"), "pv", "uv")
        )
        versions.write.mode("overwrite").parquet(f"{self.folder}/versions/version_date={day}")

    def read(self) -> DataFrame:
        """All versions of all hours; at least one day must have been added."""
        stored = self.spark.read.schema(VERSION_COLUMNS).parquet(f"{self.folder}/versions")
        return stored.select("startTime", "endTime", "version_date", "pv", "uv")


def traffic_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours with far fewer or far more messages than is usual at that time of day."""
    prepare(spark)
    return unusual_hours(valid_behavior(read_behavior_topic(spark, tables_dir), ["rowtime"]))


def report_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly page views and visitors as they were known at the end of every day of arrival."""
    prepare(spark)
    records = read_behavior_topic(spark, tables_dir)
    views = RevisedViews(spark, run_folder(spark, "revised-views"))
    days = arrival_days(records)
    views.add_days(records, days)
    if not days:
        return spark.createDataFrame([], VERSION_COLUMNS).select("startTime", "endTime", "version_date", "pv", "uv")
    return views.read()


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw topic table, for tests.

TRAFFIC_ALERTS_SQL = f"""
WITH d AS ({DECODED_BEHAVIOR_SQL}),
c AS (SELECT date_trunc('hour', rowtime) AS startTime, count(*) AS pv FROM d GROUP BY ALL),
g AS (SELECT unnest(generate_series((SELECT min(startTime) FROM c), (SELECT max(startTime) FROM c), INTERVAL 1 HOUR)) AS startTime),
h AS (
  SELECT startTime, coalesce(pv, 0)::BIGINT AS pv FROM g LEFT JOIN c USING (startTime)
  WHERE startTime + INTERVAL 1 HOUR <= (SELECT max(rowtime) - INTERVAL 60 SECOND FROM d)
),
u AS (
  SELECT h.startTime, h.pv, median(o.pv)::DOUBLE AS usual
  FROM h LEFT JOIN h o ON hour(o.startTime) = hour(h.startTime) AND o.startTime <> h.startTime GROUP BY ALL
)
SELECT *, CASE WHEN pv < usual / 2 THEN 'low' WHEN pv > usual * 2 THEN 'high' END AS alert FROM u
"""

REVISED_VIEWS_SQL = f"""
WITH d AS (SELECT date_trunc('hour', rowtime) AS startTime, CAST(arrival AS DATE) AS day, user_id FROM ({DECODED_BEHAVIOR_SQL})),
v AS (SELECT DISTINCT startTime, day AS version_date FROM d)
SELECT startTime, startTime + INTERVAL 1 HOUR AS endTime, version_date, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM v JOIN d USING (startTime) WHERE day <= version_date GROUP BY ALL
"""
