"""Work on groups of rows in order, such as the turns of a conversation, one row at a time.

A group passes through one task as a stream, sorted by Spark (which spills to disk), so
a group of any length takes no more memory than a batch of rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A batch that goes back to Spark holds so many rows, or fewer if their texts are long.
BATCH_ROWS = 1000
BATCH_CHARS = 4_000_000


def in_order(df: DataFrame, key: str, *order: str | Column) -> DataFrame:
    """``df`` with the rows of each key in one partition, side by side, sorted by ``order``."""
    return df.repartition(key).sortWithinPartitions(key, *order)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held, chars = [], 0

    def batch() -> pa.RecordBatch:
        columns = zip(*held) if held else ((),) * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, (str, bytes)))
        if len(held) >= BATCH_ROWS or chars >= BATCH_CHARS:
            yield batch()
            held, chars = [], 0
    yield batch()


def map_groups(df: DataFrame, work: Callable[[object, Iterator[tuple]], Iterable[tuple]], schema: str) -> DataFrame:
    """Rows that ``work(key, rows)`` gives for each group of rows with the same first column.

    ``df`` must come from ``in_order`` or from this function; the order is kept, so
    several calls can follow each other without a shuffle. ``rows`` are tuples,
    first column included, and must be read before the next group begins.
    """
    out = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches)
        yield from _batches(chain.from_iterable(work(k, group) for k, group in groupby(rows, itemgetter(0))), out)

    return df.mapInArrow(run, schema)


def digests(df: DataFrame, key: str, texts: Sequence[str]) -> DataFrame:
    """Per key the SHA-256 of each text column, its texts joined in order without anything between.

    ``df`` is sorted as ``map_groups`` needs it. The result has the names of the
    columns; null texts count as empty.
    """

    def digest(value: object, rows: Iterator[tuple]) -> Iterator[tuple]:
        found = [hashlib.sha256() for _ in texts]
        for row in rows:
            for sha, text in zip(found, row[1:]):
                sha.update((text or "").encode())
        yield (value, *(sha.hexdigest() for sha in found))

    kind = df.schema[key].dataType.simpleString()
    return map_groups(df.select(key, *texts), digest, ", ".join([f"{key} {kind}", *(f"{t} string" for t in texts)]))
