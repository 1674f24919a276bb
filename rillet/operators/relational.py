"""Joins and set operations on two tables matched by position.

Join strategy is left to Catalyst and adaptive execution: a side whose measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` (planning estimate) or
``spark.sql.adaptive.autoBroadcastJoinThreshold`` (runtime size) is broadcast, any
other join is a shuffled sort-merge join whose skewed partitions adaptive execution
splits. No side is broadcast on trust.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def equi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, how: str = "inner") -> DataFrame:
    """Join on one equality key; NULL keys never match."""
    return left.join(right, left[left_key] == right[right_key], how)


def padded_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str,
    left_cols: list[str],
    right_cols: list[str],
) -> DataFrame:
    """Inner, left, right or full outer equi-join projected to ``left_cols + right_cols``.

    Right and full outer joins are written as the inner (or left outer) join plus
    the right rows whose key never occurs on the left, found by an anti join
    against the distinct left keys. Adaptive execution can split a skewed left key
    in inner and left outer joins but not in right or full outer joins, and the
    distinct keys are partially aggregated before their shuffle, so a hot left key
    never lands in one task.
    """
    out = [left[c] for c in left_cols] + [right[c] for c in right_cols]
    if how in ("inner", "left"):
        return equi_join(left, right, left_key, right_key, how).select(*out)
    if how not in ("right", "full"):
        raise ValueError(how)
    matched = equi_join(left, right, left_key, right_key, "inner" if how == "right" else "left").select(*out)
    left_keys = left.select(F.col(left_key).alias("_key")).where(F.col("_key").isNotNull()).distinct()
    unmatched = right.join(left_keys, right[right_key] == left_keys["_key"], "left_anti")
    padding = [F.lit(None).cast(left.schema[c].dataType).alias(c) for c in left_cols]
    return matched.unionByName(unmatched.select(*padding, *[F.col(c) for c in right_cols]))


def semi_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows whose key occurs on the right (IN subquery); right repeats do not multiply."""
    return left.join(right, left[left_key] == right[right_key], "left_semi")


def align(left: DataFrame, right: DataFrame) -> DataFrame:
    """Right rows under the left column names, matched by position."""
    if len(left.columns) != len(right.columns):
        raise ValueError(f"{len(left.columns)} columns against {len(right.columns)}")
    return right.toDF(*left.columns)


def union_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.union(align(left, right)).distinct()


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.union(align(left, right))


def intersect_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.intersect(align(left, right))


def intersect_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """min(m, n) copies of each row (counts per row, then replicated; no pairing of copies)."""
    return left.intersectAll(align(left, right))


def minus_distinct(left: DataFrame, right: DataFrame) -> DataFrame:
    return left.subtract(align(left, right))


def minus_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """max(m - n, 0) copies of each left row."""
    return left.exceptAll(align(left, right))
