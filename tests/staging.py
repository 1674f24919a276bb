"""Stage a table as a folder of files that arrive one after another, for stream tests."""

from __future__ import annotations

import os
import time

import pyarrow.compute as pc
import pyarrow.parquet as pq


def stage(table_path: str, folder: str, chunks: int, order: list[str], start: int = 0, stop: int | None = None) -> None:
    """Write chunks [start, stop) of the table, sorted by ``order``, as separate files with rising times."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(c, "ascending") for c in order], null_placement="at_start"))
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    size = -(-n // chunks)
    base = time.time() - 10_000
    for i in range(start, stop if stop is not None else chunks):
        part = table.slice(i * size, size)
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        pq.write_table(part, path)
        os.utime(path, (base + i, base + i))
