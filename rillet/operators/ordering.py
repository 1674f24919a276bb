"""Total orders, dense positions and paging (offset / fetch).

``with_positions`` numbers rows 1, 2, 3... under a total order, optionally restarting
per key, without ever gathering a key or the whole table into one task:

1. a range-partitioned sort spreads rows (and the rows of a hot key) over many
   partitions, each holding a contiguous slice of the order;
2. ``monotonically_increasing_id`` tags each row with (partition, index in
   partition), and the tagged rows are checkpointed so the tags are stable even if
   tasks are re-run on other executors;
3. with keys, one pass over each partition (``mapInPandas``) numbers the rows of each
   key run inside the partition;
4. only the first key of a partition can have rows in earlier partitions, so the
   rows carried in from earlier partitions form a table of at most one row per
   partition; it is broadcast (its size is bounded by the partition count) and
   added to the in-partition numbers.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _run_index(keys: Sequence[str]):
    """mapInPandas body: add ``_run``, the 0-based index of each row within its key run.

    Rows arrive sorted by key; runs continue across the partition's Arrow batches.
    """

    def key_of(pdf: pd.DataFrame, i: int) -> tuple:
        return tuple(None if pd.isna(v) else v for v in pdf[list(keys)].iloc[i])

    def number(batches):
        prev_key, prev_run = None, -1
        for pdf in batches:
            if pdf.empty:
                continue
            n = len(pdf)
            same = np.ones(n, dtype=bool)
            for k in keys:
                col, shifted = pdf[k], pdf[k].shift(1)
                same &= ((col == shifted) | (col.isna() & shifted.isna())).to_numpy()
            first = key_of(pdf, 0) if keys else ()
            same[0] = prev_key is not None and first == prev_key
            idx = np.arange(n)
            start = np.maximum.accumulate(np.where(~same, idx, -1))
            run = np.where(start >= 0, idx - start, prev_run + 1 + idx)
            prev_run, prev_key = int(run[-1]), (key_of(pdf, n - 1) if keys else ())
            yield pdf.assign(_run=run)

    return number


def with_positions(
    df: DataFrame,
    order: Sequence[str | Column],
    keys: Sequence[str] = (),
    name: str = "pos",
) -> DataFrame:
    """Add a 1-based dense position under ``order`` (a total order), per ``keys``.

    NULL keys form one group. The numbered rows are checkpointed to the session's
    checkpoint directory, cutting the lineage at the sorted, tagged rows.
    """
    keys = list(keys)
    key_cols = [F.col(k) for k in keys]
    tagged = (
        df.orderBy(*key_cols, *[_as_col(c) for c in order])
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_part", F.shiftright(F.col("_mid"), 33))
    )
    tagged = tagged.checkpoint(eager=True)

    # In-partition run numbers, in one pass over each partition (no shuffle). Without
    # keys a partition is one run, which the tags number already.
    if not keys:
        runs = tagged.withColumn("_run", F.col("_mid").bitwiseAND(F.lit(2**33 - 1)))
    else:
        runs = tagged.mapInPandas(_run_index(keys), T.StructType(tagged.schema.fields + [T.StructField("_run", T.LongType())]))

    # Rows carried into each partition's first key from earlier partitions.
    key_struct = F.struct(*key_cols) if keys else F.lit(0)
    per_slice = tagged.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    firsts = tagged.groupBy("_part").agg(F.min_by(key_struct, F.col("_mid")).alias("_fk"))
    first_keys = firsts.select(F.col("_fk").alias("_k")).distinct()
    slice_key = F.struct(*[F.col(k) for k in keys]) if keys else F.lit(0)
    spanning = per_slice.withColumn("_k", slice_key).join(F.broadcast(first_keys), "_k", "left_semi")
    before = Window.partitionBy("_k").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = spanning.select("_part", "_k", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_carry"))
    offsets = carried.join(firsts, (carried["_part"] == firsts["_part"]) & (carried["_k"] == firsts["_fk"])).select(
        carried["_part"].alias("_op"), carried["_k"].alias("_ok"), "_carry"
    )

    numbered = runs.withColumn("_k", slice_key)
    # At most one offset row per partition: a bounded broadcast.
    joined = numbered.join(
        F.broadcast(offsets),
        (numbered["_part"] == offsets["_op"]) & numbered["_k"].eqNullSafe(offsets["_ok"]),
        "left",
    )
    pos = F.coalesce(F.col("_carry"), F.lit(0)) + F.col("_run") + 1
    return joined.withColumn(name, pos.cast("bigint")).drop("_mid", "_part", "_run", "_k", "_op", "_ok", "_carry")


def number_by_sequence(df: DataFrame, sequence: str, name: str = "pos", stretch: int = 100_000) -> DataFrame:
    """Add a 1-based dense position by ``sequence``, a column of whole numbers without NULLs or repeats.

    Each stretch of ``stretch`` numbers is counted and sorted by itself, and the
    counts of the stretches before are added: no global sort, and no task gets more
    than ``stretch`` rows.
    """
    tagged = df.withColumn("_stretch", F.floor(F.col(sequence) / F.lit(stretch)))
    counts = tagged.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_n"))
    before = counts.select("_stretch", (F.sum("_n").over(Window.orderBy("_stretch")) - F.col("_n")).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_stretch").orderBy(sequence))
    numbered = tagged.withColumn(name, within).join(before, "_stretch")
    return numbered.withColumn(name, F.col(name) + F.col("_before")).drop("_stretch", "_before")


def page(df_with_pos: DataFrame, offset: int = 0, fetch: int | None = None, pos: str = "pos") -> DataFrame:
    """Rows after the first ``offset`` positions, at most ``fetch`` of them."""
    cond = F.col(pos) > offset
    if fetch is not None:
        cond = cond & (F.col(pos) <= offset + fetch)
    return df_with_pos.where(cond)
