"""One view of the accounts that several tables know by differently spelled codes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.aggregates import weighted_avg
from rillet.operators.changelog import fold
from rillet.session import prepare, read_table


def account_code(raw: Column) -> Column:
    """``raw`` with A to Z in lower case and without spaces at its ends; NULL if nothing is left."""
    return F.nullif(F.translate(F.trim(raw), string.ascii_uppercase, string.ascii_lowercase), F.lit(""))


def accounts(orders: DataFrame, changes: DataFrame, scores: DataFrame) -> DataFrame:
    """Per account its orders, open rows of the change log and weighted score.

    Each table is summed up by account first, so the joins see one row per account.
    Equal orders (account, b, c and rowtime) are one order.
    """

    def coded(table: DataFrame, code: str, *columns: str) -> DataFrame:
        return table.select(account_code(F.col(code)).alias("account"), *columns).where(F.col("account").isNotNull())

    ordered = coded(orders, "a", "b", "c", "rowtime").distinct().groupBy("account").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("b").cast("bigint").alias("amount"), F.max("rowtime").alias("last_order")
    )
    log = coded(changes, "a", "b", "c", "is_add")
    still_open = fold(log, ["account", "b", "c"]).groupBy("account").agg(F.sum("copies").cast("bigint").alias("open_rows"))
    known = coded(changes, "a").distinct().join(still_open, "account", "left")
    scored = coded(scores, "user", "points", "level").groupBy("account").agg(weighted_avg(F.col("points"), F.col("level")).alias("wavg"))
    found = ordered.join(known, "account", "full").join(scored, "account", "full")
    counts = (F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("orders", "amount"))
    return found.select("account", *counts, "last_order", F.coalesce("open_rows", F.lit(0)).cast("bigint").alias("open_rows"), "wavg")


def account_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per account found in the orders, the change log or the scores."""
    prepare(spark)
    return accounts(*(read_table(spark, tables_dir, name) for name in ("order_feed", "order_changes", "scores")))


# Reference SQL (DuckDB) for tests.
ACCOUNT_OVERVIEW_SQL = """
WITH o AS (SELECT DISTINCT lower(trim(a, ' ')) AS account, b, c, rowtime FROM order_feed),
oa AS (SELECT account, count(*) AS orders, sum(b) AS amount, max(rowtime) AS last_order FROM o GROUP BY account),
l AS (SELECT lower(trim(a, ' ')) AS account, b, c, greatest(sum(CASE WHEN is_add THEN 1 ELSE -1 END), 0) AS n FROM order_changes GROUP BY ALL),
la AS (SELECT account, sum(n) AS open_rows FROM l GROUP BY account),
s AS (SELECT lower(trim("user", ' ')) AS account, points, CASE WHEN points IS NOT NULL THEN level END AS level FROM scores),
sa AS (SELECT account, (sum(points * level)::HUGEINT // nullif(sum(level), 0)::HUGEINT)::BIGINT AS wavg FROM s GROUP BY account)
SELECT account, coalesce(orders, 0)::BIGINT AS orders, coalesce(amount, 0)::BIGINT AS amount, last_order,
       coalesce(open_rows, 0)::BIGINT AS open_rows, wavg
FROM oa FULL JOIN la USING (account) FULL JOIN sa USING (account) WHERE account <> ''
"""
