"""User-defined aggregates with mergeable state, and the aggregates built from natives.

A user aggregate here is a class with four vectorised steps, the same four steps as a
classic accumulator (create / accumulate / merge / get_value) but working on pandas
columns so Python is called once per Arrow batch, never per row:

* ``accumulate(columns)`` -- the state of a group from a batch of its input rows;
* ``merge(states)``       -- one state from several states of the same group;
* ``retract(columns)``    -- optional: the state of rows to take back out;
* ``finish(state)``       -- the result value.

``aggregate_by`` runs one in two phases. ``mapInPandas`` builds partial states per
(key, Arrow batch) on the rows where they already are; only those partials are
shuffled by key, and ``applyInPandas`` merges them. A hot key therefore costs one
partial row per batch, never a whole group in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Aggregator:
    """Base class of the vectorised user aggregates."""

    #: DDL of the state columns, e.g. ``"n BIGINT, total DOUBLE"``.
    state_schema: str = ""
    #: DDL type of the result, e.g. ``"FLOAT"``.
    result_type: str = ""

    def accumulate(self, columns: Sequence[pd.Series]) -> tuple:
        raise NotImplementedError

    def merge(self, states: pd.DataFrame) -> tuple:
        raise NotImplementedError

    def retract(self, columns: Sequence[pd.Series]) -> tuple:
        raise NotImplementedError(f"{type(self).__name__} cannot take rows back")

    def finish(self, state: tuple):
        raise NotImplementedError

    # Grouped forms, called once per Arrow batch. The defaults loop over the groups;
    # aggregates with a pandas expression for their state override them.

    def state_names(self) -> list[str]:
        # Plain parse of "name TYPE, name TYPE": runs in Python workers, which have no JVM.
        return [part.strip().split()[0] for part in self.state_schema.split(",")]

    def accumulate_groups(self, grouped, columns: Sequence[str]) -> pd.DataFrame:
        """State per group of a pandas ``groupby`` (indexed by the group keys)."""
        return _per_group(grouped, lambda part: self.accumulate([part[c] for c in columns]), self.state_names())

    def merge_groups(self, grouped) -> pd.DataFrame:
        """One state per group from a ``groupby`` over state rows."""
        return _per_group(grouped, self.merge, self.state_names())

    def finish_all(self, states: pd.DataFrame) -> list:
        return [self.finish(tuple(r)) for r in states[self.state_names()].itertuples(index=False)]


def _per_group(grouped, fn, names: list[str]) -> pd.DataFrame:
    keys, values = [], []
    for key, part in grouped:
        keys.append(key)
        values.append(fn(part))
    if keys and isinstance(keys[0], tuple):
        index = pd.MultiIndex.from_tuples(keys) if len(keys[0]) > 1 else pd.Index([k[0] for k in keys])
    else:
        index = pd.Index(keys)
    return pd.DataFrame(values, index=index, columns=names)


class CountRows(Aggregator):
    """Number of rows, NULL inputs included."""

    state_schema = "n BIGINT"
    result_type = "BIGINT"

    def accumulate(self, columns):
        return (int(len(columns[0])),)

    def retract(self, columns):
        return (-int(len(columns[0])),)

    def merge(self, states):
        return (int(states["n"].sum()),)

    def finish(self, state):
        return state[0]

    def accumulate_groups(self, grouped, columns):
        return grouped[columns[0]].size().to_frame("n")

    def merge_groups(self, grouped):
        return grouped["n"].sum().to_frame("n")

    def finish_all(self, states):
        return [int(v) for v in states["n"]]


class MeanValue(Aggregator):
    """Mean of the non-null values as a 32-bit float; NULL when there are none."""

    state_schema = "n BIGINT, total DOUBLE"
    result_type = "FLOAT"

    def accumulate(self, columns):
        s = columns[0].dropna()
        return (int(len(s)), float(s.astype("float64").sum()))

    def retract(self, columns):
        n, total = self.accumulate(columns)
        return (-n, -total)

    def merge(self, states):
        return (int(states["n"].sum()), float(states["total"].sum()))

    def finish(self, state):
        n, total = state
        return None if not n else float(np.float32(total / n))

    def accumulate_groups(self, grouped, columns):
        col = grouped[columns[0]]
        return pd.DataFrame({"n": col.count(), "total": col.sum(min_count=0).astype("float64")})

    def merge_groups(self, grouped):
        return pd.DataFrame({"n": grouped["n"].sum(), "total": grouped["total"].sum()})

    def over_ranges(self, columns, lo, hi) -> list:
        """Means over many [lo, hi) row ranges at once, by prefix sums."""
        vals = pd.to_numeric(columns[0], errors="coerce").to_numpy(dtype="float64")
        present = ~np.isnan(vals)
        cnt = np.concatenate([[0], np.cumsum(present)])
        tot = np.concatenate([[0.0], np.cumsum(np.where(present, vals, 0.0))])
        n = cnt[hi] - cnt[lo]
        total = tot[hi] - tot[lo]
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = (total / n).astype("float32")
        return [None if k == 0 else float(m) for k, m in zip(n, mean)]

    def finish_all(self, states):
        n = states["n"].to_numpy()
        total = states["total"].to_numpy(dtype="float64")
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = (total / n).astype("float32")
        return [None if k == 0 else float(m) for k, m in zip(n, mean)]


class MaxAdd(Aggregator):
    """Sum of the maxima of several columns; NULL when any maximum is NULL."""

    state_schema = "m0 BIGINT, m1 BIGINT"
    result_type = "INT"

    def accumulate(self, columns):
        return tuple(None if c.dropna().empty else int(c.dropna().max()) for c in columns)

    def merge(self, states):
        return tuple(None if states[c].dropna().empty else int(states[c].dropna().max()) for c in ("m0", "m1"))

    def finish(self, state):
        return None if any(v is None or (isinstance(v, float) and np.isnan(v)) for v in state) else int(sum(state))

    def accumulate_groups(self, grouped, columns):
        return pd.DataFrame({"m0": grouped[columns[0]].max(), "m1": grouped[columns[1]].max()})

    def merge_groups(self, grouped):
        return pd.DataFrame({"m0": grouped["m0"].max(), "m1": grouped["m1"].max()})

    def finish_all(self, states):
        total = states["m0"] + states["m1"]
        return [None if pd.isna(v) else int(v) for v in total]


class WeightedAvg(Aggregator):
    """sum(value * weight) div sum(weight) in 64 bits; rows with a NULL are skipped; NULL when the weights sum to 0."""

    state_schema = "num BIGINT, den BIGINT"
    result_type = "BIGINT"

    def accumulate(self, columns):
        v, w = columns
        ok = v.notna() & w.notna()
        v = v[ok].astype("int64")
        w = w[ok].astype("int64")
        return (int((v * w).sum()), int(w.sum()))

    def retract(self, columns):
        num, den = self.accumulate(columns)
        return (-num, -den)

    def merge(self, states):
        return (int(states["num"].sum()), int(states["den"].sum()))

    def accumulate_groups(self, grouped, columns):
        v, w = columns
        frame = grouped.obj
        ok = frame[v].notna() & frame[w].notna()
        vv = frame[v].where(ok, 0).astype("int64")
        ww = frame[w].where(ok, 0).astype("int64")
        parts = frame.assign(num=vv * ww, den=ww).groupby(grouped.keys, dropna=False, sort=False)
        return parts[["num", "den"]].sum()

    def merge_groups(self, grouped):
        return grouped[["num", "den"]].sum()

    def finish(self, state):
        num, den = state
        if den == 0:
            return None
        q = abs(num) // abs(den)
        return q if (num >= 0) == (den > 0) else -q


def _state_fields(agg: Aggregator, prefix: str) -> list[T.StructField]:
    schema = T.StructType.fromDDL(agg.state_schema)
    return [T.StructField(f"{prefix}{f.name}", f.dataType, True) for f in schema.fields]


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _restore_keys(frame: pd.DataFrame, key_fields: Sequence[T.StructField]) -> pd.DataFrame:
    """Group keys as Arrow can take them back: NULL keys come out of pandas as NaN."""
    for f in key_fields:
        col = frame[f.name]
        if isinstance(f.dataType, _INTEGRAL):
            frame[f.name] = col.astype("Int64")
        else:
            frame[f.name] = col.astype(object).where(col.notna(), None)
    return frame


def aggregate_by(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: dict[str, tuple[Aggregator, Sequence[str]]],
) -> DataFrame:
    """Group ``df`` by ``keys`` and compute each named user aggregate over its input columns.

    ``aggregates`` maps an output name to ``(aggregator, input column names)``. NULL
    keys form one group. The output has the keys, then one column per aggregate.

    Phase 1 (``mapInPandas``) turns every Arrow batch into one state row per key in
    the batch, where the rows already are. Phase 2 hash-partitions only those
    states by key and, once per partition, merges each key's states and finishes
    them. Python runs once per batch and once per partition, never once per key.
    """
    keys = list(keys)
    names = list(aggregates)
    inputs = sorted({c for _, cols in aggregates.values() for c in cols} - set(keys))
    key_fields = [df.schema[k] for k in keys]
    state_cols: dict[str, list[str]] = {}
    partial_fields = list(key_fields)
    for i, name in enumerate(names):
        fields = _state_fields(aggregates[name][0], f"s{i}_")
        state_cols[name] = [f.name for f in fields]
        partial_fields += fields
    partial_schema = T.StructType(partial_fields)
    out_fields = list(key_fields) + [
        T.StructField(name, T._parse_datatype_string(aggregates[name][0].result_type), True) for name in names
    ]
    out_schema = T.StructType(out_fields)
    grouping = keys or ["_all"]

    def partials(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            if not keys:
                pdf = pdf.assign(_all=0)
            grouped = pdf.groupby(grouping, dropna=False, sort=False)
            parts = []
            for i, name in enumerate(names):
                agg, cols = aggregates[name]
                st = agg.accumulate_groups(grouped, list(cols))
                st.columns = state_cols[name]
                parts.append(st)
            out = pd.concat(parts, axis=1)
            out.index.names = grouping
            out = out.reset_index()
            yield _restore_keys(out[[f.name for f in partial_fields]].copy(), key_fields)

    def finals(batches):
        frames = [b for b in batches if len(b)]
        if not frames:
            return
        states = pd.concat(frames, ignore_index=True)
        if not keys:
            states = states.assign(_all=0)
        grouped = states.groupby(grouping, dropna=False, sort=False)
        result = None
        for name in names:
            agg = aggregates[name][0]
            sub = states[grouping + state_cols[name]].copy()
            sub.columns = grouping + agg.state_names()
            merged = agg.merge_groups(sub.groupby(grouping, dropna=False, sort=False))
            merged.index.names = grouping
            col = pd.Series(agg.finish_all(merged), index=merged.index, name=name, dtype=object)
            result = col.to_frame() if result is None else result.join(col)
        result = result.reset_index()
        del grouped
        yield _restore_keys(result[[f.name for f in out_fields]].copy(), key_fields)

    staged = df.select(*keys, *inputs)
    partial = staged.mapInPandas(partials, partial_schema)
    shuffled = partial.repartition(*keys) if keys else partial.repartition(1)
    return shuffled.mapInPandas(finals, out_schema)


# ---------------------------------------------------------------------------
# Native forms (JVM aggregates, partial aggregation and code generation).


def truncated_div(num: Column, den: Column) -> Column:
    """64-bit integral division truncating toward zero, exact for any BIGINT operands."""
    return F.call_function("div", num.cast("bigint"), den.cast("bigint"))


def weighted_avg(value: Column, weight: Column) -> Column:
    """sum(value * weight) div sum(weight) in 64 bits, skipping rows where either is NULL.

    NULL when the weights sum to 0. Both sums are ordinary partial aggregates.
    """
    both = value.isNotNull() & weight.isNotNull()
    num = F.sum(F.when(both, value.cast("bigint") * weight.cast("bigint")))
    den = F.sum(F.when(both, weight.cast("bigint")))
    return F.when(den != 0, truncated_div(num, den))


@F.pandas_udf(T.FloatType())
def mean_udaf(values: pd.Series) -> float | None:
    """Mean of the non-null values as a 32-bit float, as a vectorised aggregate (groups and OVER frames)."""
    return MeanValue().finish(MeanValue().accumulate([values]))


def register_aggregates(spark: SparkSession) -> None:
    """Register vectorised aggregates under SQL names (whole-group pandas form)."""

    @F.pandas_udf("bigint")
    def weighted_avg_udaf(points: pd.Series, level: pd.Series) -> int | None:
        return WeightedAvg().finish(WeightedAvg().accumulate([points, level]))

    @F.pandas_udf("int")
    def max_add_udaf(b: pd.Series, c: pd.Series) -> int | None:
        return MaxAdd().finish(MaxAdd().accumulate([b, c]))

    spark.udf.register("weighted_avg", weighted_avg_udaf)
    spark.udf.register("mean_value", mean_udaf)
    spark.udf.register("max_add", max_add_udaf)
