"""Weighted average of points by level per user over ``scores`` (user, points, level)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.aggregates import register_aggregates, weighted_avg as weighted_avg_of
from rillet.session import prepare, read_table


def weighted_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    """wavg = sum(points * level) div sum(level) per user; NULL when the levels sum to 0.

    The job uses the native two-sum aggregate (partial aggregation, no Python); the
    same aggregate is registered as ``weighted_avg`` for SQL callers.
    """
    prepare(spark)
    register_aggregates(spark)
    scores = read_table(spark, tables_dir, "scores")
    return scores.groupBy("user").agg(weighted_avg_of(F.col("points"), F.col("level")).alias("wavg"))


# Reference SQL (DuckDB) for tests.
WEIGHTED_POINTS_SQL = """
SELECT "user",
  CASE WHEN sum(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN level END) = 0 THEN NULL
       ELSE (sum(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN points * level END)::HUGEINT
             // sum(CASE WHEN points IS NOT NULL AND level IS NOT NULL THEN level END)::HUGEINT)::BIGINT
  END AS wavg
FROM scores GROUP BY "user"
"""
