"""Change logs: rows added (is_add true) or withdrawn (false) one copy at a time.

The current table is the fold of the log: per distinct row, adds minus withdrawals.
Folding is a plain grouped sum of +1/-1, so it is order-independent, partially
aggregated on the map side, and the same for a log read in batch or as a stream.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def net_counts(log: DataFrame, columns: Sequence[str], flag: str = "is_add") -> DataFrame:
    """Net copies per distinct row (NULL equal to NULL)."""
    sign = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(-1)).cast("bigint")
    return log.groupBy(*columns).agg(F.sum(sign).alias("copies"))


def fold(log: DataFrame, columns: Sequence[str], flag: str = "is_add") -> DataFrame:
    """The current table: rows with a positive net count, with that count as ``copies``."""
    return net_counts(log, columns, flag).where(F.col("copies") > 0)


def anomalies(log: DataFrame, columns: Sequence[str], flag: str = "is_add") -> DataFrame:
    """Rows withdrawn more often than added (negative net count)."""
    return net_counts(log, columns, flag).where(F.col("copies") < 0)


def expand_copies(current: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per copy, as a retract sink would hold the table (no pairing, a generator per row)."""
    return current.withColumn("_n", F.explode(F.array_repeat(F.lit(1), F.col(copies).cast("int")))).drop("_n", copies)


def history(
    log: DataFrame, columns: Sequence[str], position: str = "seq", flag: str = "is_add", stretch: int = 1_000_000
) -> DataFrame:
    """When each row was in the table, and how often: ``columns, copies, valid_from, valid_to``.

    One output row per log entry that leaves its row with a positive net count; it
    holds from that entry's ``position`` (whole numbers, no two alike) up to the
    row's next entry, NULL if there is none. The table at position p is the rows
    with ``valid_from <= p`` and ``valid_to`` NULL or ``> p``.

    A row's entries are counted within stretches of ``stretch`` log positions, and
    each stretch gets what the earlier ones add up to. So a row that makes up much
    of the log is spread over as many tasks as it has stretches.
    """
    sign = F.when(F.col(flag), F.lit(1)).otherwise(F.lit(-1)).cast("bigint")
    # As one struct, so that NULL equals NULL and all steps share a partitioning.
    entries = log.select(
        F.struct(*columns).alias("row"),
        F.floor(F.col(position) / F.lit(stretch)).alias("stretch"),
        F.col(position).alias("at"),
        sign.alias("sign"),
    )
    within = Window.partitionBy("row", "stretch").orderBy("at")
    counted = entries.withColumn("net", F.sum("sign").over(within)).withColumn("next", F.lead("at").over(within))
    whole = Window.partitionBy("row").orderBy("stretch")
    carried = (
        entries.groupBy("row", "stretch")
        .agg(F.sum("sign").alias("total"), F.min("at").alias("first"))
        .withColumn("before", F.sum("total").over(whole) - F.col("total"))
        .withColumn("after", F.lead("first").over(whole))
        .where("before != 0 OR after IS NOT NULL")
        .select("row", "stretch", "before", "after")
    )
    copies = F.col("net") + F.coalesce("before", F.lit(0))
    return (
        counted.join(carried, ["row", "stretch"], "left")
        .where(copies > 0)
        .select(
            *(F.col("row").getField(c).alias(c) for c in columns),
            copies.alias("copies"),
            F.col("at").alias("valid_from"),
            F.coalesce("next", "after").alias("valid_to"),
        )
    )


def as_of(history_rows: DataFrame, position: int) -> DataFrame:
    """The table as it stood right after log position ``position``."""
    now = (F.col("valid_from") <= position) & (F.col("valid_to").isNull() | (F.col("valid_to") > position))
    return history_rows.where(now).drop("valid_from", "valid_to")
