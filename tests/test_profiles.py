"""Profiles kept by a stream, and keyed tables that merge their batches."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from rillet.streaming.sinks import KeyedTable


def test_merged_batches_are_not_read_again(spark, tmp_path):
    table = KeyedTable(str(tmp_path / "t"), ["k"], merge_every=3)

    def batch(n):
        return spark.range(n, n + 2).select(F.col("id").alias("k"), F.lit(n).alias("v"))

    for n in range(8):
        table.upsert(batch(n), n)
    table.upsert(batch(5), 5)  # written again after a failure
    rows = table.read(spark)
    assert {r.k: r.v for r in rows.collect()} == {**{n: n for n in range(8)}, 8: 7}
    # One merged table and two batches after it.
    assert {os.path.basename(os.path.dirname(f)) for f in rows.inputFiles()} >= {"upto=5", "batch=6", "batch=7"}
    assert table.merged_upto(spark) == 5 and table.merged_upto(spark, before=5) == 2
