"""User-defined scalar functions from plain Python.

``python_udf`` accepts a function in any of the usual forms -- an object with an
``eval`` method, a plain or decorated function, a lambda, a callable object or a
``functools.partial`` -- and returns a Spark UDF that runs on Arrow batches
(``useArrow``), usable on tables and streams and, once registered, from SQL.
Built-in column functions stay faster; use these for logic Spark has no
expression for.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _as_function(f) -> Callable:
    evaluate = getattr(f, "eval", None)
    if callable(evaluate):
        return evaluate
    if callable(f):
        return f
    raise TypeError(f"not a function: {f!r}")


def python_udf(f, return_type: str, name: str | None = None, spark: SparkSession | None = None):
    """A Spark UDF for ``f`` returning ``return_type`` (DDL type); registered for SQL under ``name``."""
    fn = _as_function(f)
    udf = F.udf(fn, return_type, useArrow=True)
    if name is not None:
        session = spark or SparkSession.getActiveSession()
        session.udf.register(name, udf)
    return udf
