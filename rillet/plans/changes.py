"""Jobs over the order change log ``order_changes`` (seq, is_add, a, b, c)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.aggregates import truncated_div
from rillet.operators.changelog import anomalies, fold, history
from rillet.session import prepare, read_table

ROW = ["a", "b", "c"]


def read_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "order_changes")


def changelog_fold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current table the log describes: (a, b, c, copies) for rows with copies > 0."""
    prepare(spark)
    return fold(read_changes(spark, tables_dir), ROW)


def changelog_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the log withdrawn more often than added."""
    prepare(spark)
    return anomalies(read_changes(spark, tables_dir), ROW)


def changelog_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log as periods: which rows the table held from which position to which, with their copies."""
    prepare(spark)
    return history(read_changes(spark, tables_dir), ROW)


def aggregates_over_current(current: DataFrame) -> DataFrame:
    """Count, mean of b and weighted average of b by c per account, each row weighted by its copies."""
    k = F.col("copies")
    has_b = F.col("b").isNotNull()
    has_bc = has_b & F.col("c").isNotNull()
    num = F.sum(F.when(has_bc, F.col("b").cast("bigint") * F.col("c").cast("bigint") * k))
    den = F.sum(F.when(has_bc, F.col("c").cast("bigint") * k))
    return current.groupBy("a").agg(
        F.sum(k).alias("cnt"),
        (F.sum(F.when(has_b, F.col("b").cast("bigint") * k)) / F.sum(F.when(has_b, k))).alias("mean_b"),
        F.when(den != 0, truncated_div(num, den)).alias("wavg"),
    )


def changelog_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return aggregates_over_current(fold(read_changes(spark, tables_dir), ROW))


# Reference SQL (DuckDB) for tests.
OVER_WITHDRAWN_ROWS_SQL = """
SELECT a, b, c, sum(CASE WHEN is_add THEN 1 ELSE -1 END)::BIGINT AS copies
FROM order_changes GROUP BY a, b, c HAVING sum(CASE WHEN is_add THEN 1 ELSE -1 END) < 0
"""
CURRENT_ROWS_SQL = """
SELECT a, b, c, sum(CASE WHEN is_add THEN 1 ELSE -1 END)::BIGINT AS copies
FROM order_changes GROUP BY a, b, c HAVING sum(CASE WHEN is_add THEN 1 ELSE -1 END) > 0
"""
ROW_PERIODS_SQL = """
SELECT * FROM (
  SELECT a, b, c,
         (sum(CASE WHEN is_add THEN 1 ELSE -1 END) OVER (PARTITION BY a, b, c ORDER BY seq))::BIGINT AS copies,
         seq AS valid_from, lead(seq) OVER (PARTITION BY a, b, c ORDER BY seq) AS valid_to
  FROM order_changes
) WHERE copies > 0
"""
CURRENT_AGGREGATES_SQL = f"""
WITH cur AS ({CURRENT_ROWS_SQL})
SELECT a, sum(copies)::BIGINT AS cnt,
  (sum(CASE WHEN b IS NOT NULL THEN b * copies END) / sum(CASE WHEN b IS NOT NULL THEN copies END))::DOUBLE AS mean_b,
  CASE WHEN sum(CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN c * copies END) = 0 THEN NULL
       ELSE (sum(CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN b * c * copies END)::HUGEINT
             // sum(CASE WHEN b IS NOT NULL AND c IS NOT NULL THEN c * copies END)::HUGEINT)::BIGINT END AS wavg
FROM cur GROUP BY a
"""
