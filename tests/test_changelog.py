import random

import pytest
from pyspark.sql import functions as F

from conftest import SMALL, assert_matches_sql
from rillet.operators.changelog import anomalies, as_of, expand_copies, fold, history
from rillet.plans import changes as C


@pytest.mark.parametrize("folder", SMALL)
def test_fold_and_aggregates_match_sql(spark, folder):
    assert_matches_sql(C.changelog_fold(spark, folder), folder, C.CURRENT_ROWS_SQL)
    assert_matches_sql(C.changelog_aggregates(spark, folder), folder, C.CURRENT_AGGREGATES_SQL)


def test_fold_is_order_free_and_reports_anomalies(spark):
    # A change log made up for the test: a double withdrawal and a withdrawal of a row never added.
    log = spark.createDataFrame(
        [
            (1, True, "a", 1, 1),
            (2, True, "a", 1, 1),
            (3, False, "a", 1, 1),
            (4, True, None, None, 2),
            (5, False, "b", 2, 2),
            (6, False, "c", 3, 3),
            (7, False, "c", 3, 3),
            (8, True, "c", 3, 3),
        ],
        "seq BIGINT, is_add BOOLEAN, a STRING, b INT, c INT",
    )
    cols = ["a", "b", "c"]
    got = {tuple(r[:3]): r["copies"] for r in fold(log, cols).collect()}
    assert got == {("a", 1, 1): 1, (None, None, 2): 1}
    bad = {tuple(r[:3]): r["copies"] for r in anomalies(log, cols).collect()}
    assert bad == {("b", 2, 2): -1, ("c", 3, 3): -1}
    reversed_log = log.orderBy(F.col("seq").desc()).repartition(3)
    assert {tuple(r[:3]): r["copies"] for r in fold(reversed_log, cols).collect()} == got
    assert expand_copies(fold(log, cols)).count() == 2


@pytest.mark.parametrize("folder", SMALL)
def test_history_matches_sql(spark, folder):
    assert_matches_sql(C.changelog_history(spark, folder), folder, C.ROW_PERIODS_SQL)


@pytest.mark.parametrize("stretch", [1, 3, 7, 1_000_000])
def test_history_is_the_table_at_any_position(spark, stretch):
    # A made-up log in which some rows are withdrawn before they are added.
    rng = random.Random(stretch)
    entries = [(p * 2, rng.random() < 0.6, rng.choice(["a", "b", None]), rng.choice([1, None])) for p in range(60)]
    log = spark.createDataFrame(entries, "seq long, is_add boolean, a string, b int")
    periods = history(log, ["a", "b"], stretch=stretch).cache()
    for position in (-1, 0, 7, 40, 118, 500):
        want = {tuple(r) for r in fold(log.where(F.col("seq") <= position), ["a", "b"]).collect()}
        assert {tuple(r) for r in as_of(periods, position).collect()} == want
    assert history(log.limit(0), ["a", "b"]).count() == 0
