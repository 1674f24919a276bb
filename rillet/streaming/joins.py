"""Stream-stream joins without a time bound.

All use Spark's own stream-stream join, which appends each row to its state once and
never rewrites it. Inner joins and IN-subqueries are append-only. Outer joins can't be:
a row with no match yet is added padded and withdrawn when its first match arrives, so
their result is a change log (``is_add`` true adds a row, false withdraws one copy).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Where the rows of an outer join's change log come from: matched pairs, or one side alone.
BOTH, LEFT, RIGHT = "both", "left", "right"


def _seen_keys(rows: DataFrame, key: str) -> DataFrame:
    """Each key once, when it first appears."""
    return rows.select(F.col(key).alias("_seen")).where(F.col("_seen").isNotNull()).dropDuplicates(["_seen"])


def semi_join_stream(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Left rows once their key has appeared on the right (IN subquery on streams).

    The right side is reduced to distinct keys first, so later right rows with a
    seen key add nothing; the join then keeps waiting left rows and seen keys.
    """
    keys = _seen_keys(right, right_key)
    return left.join(keys, left[left_key] == keys["_seen"], "inner").drop("_seen")


def outer_join_changelog(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_cols: Sequence[str],
    right_cols: Sequence[str],
    how: str,
) -> DataFrame:
    """Change log (is_add, side, *left_cols, *right_cols) of a left, right or full outer join.

    ``side`` is BOTH for matched pairs, which are only ever added. Every row of an
    outer side is added padded when it arrives and withdrawn when it joins the keys
    that the other side has shown, which happens once. Both may fall in one
    micro-batch: store batches through ``without_detours``. NULL keys never match.
    """
    if how not in ("left", "right", "full"):
        raise ValueError(how)
    names = ["is_add", "side", *left_cols, *right_cols]

    def entries(rows: DataFrame, is_add: bool, side: str) -> DataFrame:
        def values(cols: Sequence[str], own: str, schema) -> list:
            return [F.col(f"_{own}_{c}") if side in (BOTH, own) else F.lit(None).cast(schema[c].dataType) for c in cols]

        columns = [F.lit(is_add), F.lit(side), *values(left_cols, LEFT, left.schema), *values(right_cols, RIGHT, right.schema)]
        return rows.select(*(c.alias(n) for c, n in zip(columns, names)))

    ours = left.select(F.col(left_key).alias("_left_key"), *(F.col(c).alias(f"_left_{c}") for c in left_cols))
    theirs = right.select(F.col(right_key).alias("_right_key"), *(F.col(c).alias(f"_right_{c}") for c in right_cols))
    log = entries(ours.join(theirs, F.col("_left_key") == F.col("_right_key")), True, BOTH)
    if how in ("left", "full"):
        log = log.unionByName(entries(ours, True, LEFT))
        log = log.unionByName(entries(semi_join_stream(ours, right, "_left_key", right_key), False, LEFT))
    if how in ("right", "full"):
        log = log.unionByName(entries(theirs, True, RIGHT))
        log = log.unionByName(entries(semi_join_stream(theirs, left, "_right_key", left_key), False, RIGHT))
    return log


def without_detours(batch: DataFrame) -> DataFrame:
    """One micro-batch of ``outer_join_changelog`` without rows that are added and withdrawn in it.

    What is left of equal padded rows are either adds or withdrawals of rows of
    earlier batches. So in any order within the batch no row's count falls below
    zero. The batch is evaluated once.
    """
    columns = [c for c in batch.columns if c != "is_add"]
    sign = F.when(F.col("is_add"), 1).otherwise(-1)
    own_group = F.when(F.col("side") == BOTH, F.monotonically_increasing_id())
    net = batch.groupBy(*columns, own_group.alias("_pair")).agg(F.sum(sign).alias("_net")).where("_net != 0")
    copies = F.explode(F.sequence(F.lit(1), F.abs("_net").cast("int")))
    return net.select((F.col("_net") > 0).alias("is_add"), *columns, copies.alias("_copy")).drop("_copy")
