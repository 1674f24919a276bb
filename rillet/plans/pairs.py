"""Jobs over the join pair ``left_rows`` (a, b, c) and ``right_rows`` (d, e, f).

``a`` and ``d`` are join keys from one value space; ``b``/``e`` are short labels and
``c``/``f`` notes. NULL keys never join; for set operations rows compare on all
three fields with NULL equal to NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators import relational as rel
from rillet.operators.ordering import with_positions
from rillet.session import prepare, read_table


def read_pair(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "left_rows"), read_table(spark, tables_dir, "right_rows")


def _joined(spark: SparkSession, tables_dir: str, how: str) -> DataFrame:
    prepare(spark)
    left, right = read_pair(spark, tables_dir)
    return rel.padded_join(left, right, "a", "d", how, ["a", "b"], ["e"])


def inner_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(spark, tables_dir, "inner")


def left_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(spark, tables_dir, "left")


def right_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(spark, tables_dir, "right")


def full_outer_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _joined(spark, tables_dir, "full")


def in_subquery(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    left, right = read_pair(spark, tables_dir)
    return rel.semi_join(left, right, "a", "d")


def _set_op(spark: SparkSession, tables_dir: str, op) -> DataFrame:
    prepare(spark)
    left, right = read_pair(spark, tables_dir)
    return op(left, right)


def union_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _set_op(spark, tables_dir, rel.union_distinct)


def union_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _set_op(spark, tables_dir, rel.union_all)


def intersect_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _set_op(spark, tables_dir, rel.intersect_distinct)


def intersect_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _set_op(spark, tables_dir, rel.intersect_all)


def minus_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _set_op(spark, tables_dir, rel.minus_distinct)


def minus_all(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _set_op(spark, tables_dir, rel.minus_all)


# ---------------------------------------------------------------------------
# One sorted table, three sinks

SINK_PAGES = {"fetch": (0, 5), "offset": (1, None), "page": (1, 2)}


def ordered_pages(positioned: DataFrame, pages: dict[str, tuple[int, int | None]] = SINK_PAGES) -> DataFrame:
    """Every named page (offset, fetch) of a positioned table, tagged with its sink name."""
    parts = []
    for sink, (offset, fetch) in pages.items():
        cond = F.col("pos") > offset
        if fetch is not None:
            cond = cond & (F.col("pos") <= offset + fetch)
        parts.append(positioned.where(cond).select(F.lit(sink).alias("sink"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sorted_left_rows(left: DataFrame) -> DataFrame:
    """left_rows numbered in (a, b, c) order, NULLs first; computed once and checkpointed."""
    order = [F.col(c).asc_nulls_first() for c in ("a", "b", "c")]
    return with_positions(left, order).select("pos", "a", "b", "c")


def ordered_multi_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    left, _ = read_pair(spark, tables_dir)
    return ordered_pages(sorted_left_rows(left)).select("sink", "pos", "a", "b", "c")


def write_pages(positioned: DataFrame, folder: str, pages: dict[str, tuple[int, int | None]] = SINK_PAGES) -> None:
    """Write each page of the (already materialised) ordered table to its own folder."""
    for sink in pages:
        ordered_pages(positioned, {sink: pages[sink]}).drop("sink").write.mode("overwrite").parquet(f"{folder}/{sink}")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for tests.

MATCHED_PAIRS_SQL = "SELECT l.a, l.b, r.e FROM left_rows l JOIN right_rows r ON l.a = r.d"
LEFT_PADDED_PAIRS_SQL = "SELECT l.a, l.b, r.e FROM left_rows l LEFT JOIN right_rows r ON l.a = r.d"
RIGHT_PADDED_PAIRS_SQL = "SELECT l.a, l.b, r.e FROM left_rows l RIGHT JOIN right_rows r ON l.a = r.d"
BOTH_PADDED_PAIRS_SQL = "SELECT l.a, l.b, r.e FROM left_rows l FULL JOIN right_rows r ON l.a = r.d"
LEFT_ROWS_WITH_RIGHT_KEY_SQL = "SELECT * FROM left_rows WHERE a IN (SELECT d FROM right_rows)"
UNION_DISTINCT_SQL = "SELECT * FROM left_rows UNION SELECT * FROM right_rows"
UNION_ALL_SQL = "SELECT * FROM left_rows UNION ALL SELECT * FROM right_rows"
INTERSECT_DISTINCT_SQL = "SELECT * FROM left_rows INTERSECT SELECT * FROM right_rows"
INTERSECT_ALL_SQL = "SELECT * FROM left_rows INTERSECT ALL SELECT * FROM right_rows"
EXCEPT_DISTINCT_SQL = "SELECT * FROM left_rows EXCEPT SELECT * FROM right_rows"
EXCEPT_ALL_SQL = "SELECT * FROM left_rows EXCEPT ALL SELECT * FROM right_rows"
SORTED_PAGES_SQL = """
WITH s AS (
  SELECT row_number() OVER (ORDER BY a ASC NULLS FIRST, b ASC NULLS FIRST, c ASC NULLS FIRST) AS pos, a, b, c
  FROM left_rows
)
SELECT 'fetch' AS sink, pos, a, b, c FROM s WHERE pos <= 5
UNION ALL SELECT 'offset', pos, a, b, c FROM s WHERE pos > 1
UNION ALL SELECT 'page', pos, a, b, c FROM s WHERE pos IN (2, 3)
"""
