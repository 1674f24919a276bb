"""A user-defined data source registered by name: ``stored_rows``.

It serves rows kept as Parquet files in a folder, read with the caller's schema,
as a table or as a stream. Each file is one input partition, read on the executors
with Arrow; the stream reader's offset names the files seen, so each file is read once
whatever its name, and a restarted query resumes from its checkpoint.

    rillet.sources.stored_rows.register(spark)
    spark.read.format("stored_rows").schema("a STRING").load(folder)
    spark.readStream.format("stored_rows").schema("a STRING").load(folder)
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)



def _files(folder: str) -> list[str]:
    """Parquet files in the folder, by name, on any file system that Arrow can open."""
    from pyarrow import fs

    system, root = _open(folder)
    found = system.get_file_info(fs.FileSelector(root, allow_not_found=True))
    return sorted(f.path for f in found if f.is_file and f.path.endswith(".parquet"))


def _open(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder if "://" in folder else f"file://{folder.removeprefix('file:')}")


class _FilePartition(InputPartition):
    def __init__(self, folder: str, path: str):
        super().__init__(path)
        self.folder = folder
        self.path = path


def _read_file(part: _FilePartition, schema):
    import pyarrow.parquet as pq

    names = [f.name for f in schema.fields]
    table = pq.read_table(part.path, columns=names, filesystem=_open(part.folder)[0])
    for batch in table.to_batches():
        yield batch


class _BatchReader(DataSourceReader):
    def __init__(self, folder: str, schema):
        self.folder = folder
        self.schema = schema

    def partitions(self):
        return [_FilePartition(self.folder, p) for p in _files(self.folder)]

    def read(self, partition):
        yield from _read_file(partition, self.schema)


class _StreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, schema):
        self.folder = folder
        self.schema = schema

    def initialOffset(self):
        return {"files": []}

    def latestOffset(self):
        return {"files": _files(self.folder)}

    def partitions(self, start, end):
        seen = set(start["files"])
        return [_FilePartition(self.folder, p) for p in end["files"] if p not in seen]

    def read(self, partition):
        yield from _read_file(partition, self.schema)

    def commit(self, end):
        pass


class StoredRowsDataSource(DataSource):
    """Rows stored as Parquet files in the folder given as the load path."""

    @classmethod
    def name(cls):
        return "stored_rows"

    def schema(self):
        raise ValueError("stored_rows needs the caller's schema: .schema('...')")

    def reader(self, schema):
        return _BatchReader(self.options["path"], schema)

    def streamReader(self, schema):
        return _StreamReader(self.options["path"], schema)


def register(spark: SparkSession) -> None:
    """Make the source known by name. It travels by value, so Spark's workers need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(StoredRowsDataSource)


def store_rows(df: DataFrame, folder: str) -> None:
    """Store rows for the source: one Parquet file per partition of ``df``."""
    df.write.mode("overwrite").parquet(folder)
