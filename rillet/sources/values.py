"""Tables from literal rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def values_table(spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]) -> DataFrame:
    """A table of literal rows with the given column names and inferred types.

    Python ints become BIGINT and strs STRING; a NULL takes its column's type from
    the other rows. The rows travel with the plan, so this is for literal data the
    caller already holds, not for bulk loads.
    """
    return spark.createDataFrame(list(rows), list(names))
