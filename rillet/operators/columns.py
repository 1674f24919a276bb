"""Column edits: add, add-or-replace, rename by position, drop and rename.

Each works on batch and streaming DataFrames alike; Catalyst collapses a chain of
them into one projection.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame


def add_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Append computed columns; a name that already exists is an error."""
    taken = {c.lower() for c in df.columns}
    clash = [n for n in columns if n.lower() in taken]
    if clash:
        raise ValueError(f"columns already exist: {clash}")
    return df.withColumns(dict(columns))


def add_or_replace_columns(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Replace same-named columns in place; append columns with new names at the end."""
    return df.withColumns(dict(columns))


def rename_by_position(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give every column a new name, by position."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename chosen columns, keeping their positions."""
    missing = [c for c in mapping if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.withColumnsRenamed(dict(mapping))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.drop(*names)
