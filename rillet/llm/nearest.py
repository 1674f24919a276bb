"""Nearest vectors by inner product, found through randomly rotated one-bit codes."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.llm.work import ready, saved
from rillet.session import read_table

# Rows of one side that meet in one task: a block of the table against a block of queries.
BLOCK_ROWS = 8192

# Width of the error bound in standard deviations of the estimate. At 4 a true
# neighbour is passed over about once in 10,000 times.
DEVIATIONS = 4.0

_CODES = "vec_id long, size int, vector array<double>, code binary, norm double, fit double"


@lru_cache(maxsize=8)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every executor."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def one_bit_codes(vectors: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits of the rotated unit vectors, the norms, and how well each code fits its vector.

    The fit is the inner product of the rotated unit vector with its own code
    (every component plus or minus 1/sqrt(size)), the scalar that corrects estimates.
    """
    norms = np.linalg.norm(vectors, axis=1)
    rotated = (vectors / norms[:, None]) @ rotation(vectors.shape[1], seed)
    fit = np.abs(rotated).sum(axis=1) / math.sqrt(vectors.shape[1])
    return np.packbits(rotated > 0, axis=1), norms, fit


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector that is finite, without nulls and not all zero."""
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0)
    )


def _encode(seed: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch.embedding.map(len)):
                code, norm, fit = one_bit_codes(np.stack(rows.embedding.to_list()), seed)
                yield pd.DataFrame(
                    {"vec_id": rows.vec_id.to_numpy(), "size": size, "vector": rows.embedding.to_numpy(),
                     "code": [c.tobytes() for c in code], "norm": norm, "fit": fit}
                )

    return run


def _search(k: int, seed: int):
    """Best k rows of one block for each query of one block."""

    def run(table: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[np.ndarray, ...]] = []
        if len(table) and len(queries):
            size = int(table["size"].iloc[0])
            ids, vectors = table.vec_id.to_numpy(), np.stack(table.vector.to_list())
            packed = np.frombuffer(b"".join(table.code), np.uint8).reshape(len(table), -1)
            signs = np.unpackbits(packed, axis=1, count=size).astype(np.float32) * 2 - 1
            norm, fit = table.norm.to_numpy(), np.minimum(table.fit.to_numpy(), 1.0)
            scale = norm / (fit * math.sqrt(size))
            slack = DEVIATIONS * norm * np.sqrt((1 - fit**2) / (fit**2 * max(size - 1, 1)))
            wanted = np.stack(queries.vector.to_list())
            turned = (wanted @ rotation(size, seed)).astype(np.float32)
            lengths = np.linalg.norm(wanted, axis=1)
            for at in range(0, len(queries), 256):
                estimates = (turned[at : at + 256] @ signs.T) * scale
                for i, estimate in enumerate(estimates, at):
                    own, spread = ids != queries.vec_id.iloc[i], slack * lengths[i]
                    low = np.where(own, estimate - spread, -np.inf)
                    bar = np.partition(low, -k)[-k] if len(low) > k else -np.inf
                    near = np.flatnonzero(own & (estimate + spread >= bar))
                    # Multiplied and summed row by row, so equal vectors get equal scores.
                    score = (vectors[near] * wanted[i]).sum(axis=1)
                    best = near[order := np.lexsort((ids[near], -score))[:k]]
                    found.append((np.full(len(best), queries.vec_id.iloc[i]), ids[best], score[order]))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), columns)))

    return run


def nearest(table: DataFrame, queries: DataFrame, k: int = 20, seed: int = 7) -> DataFrame:
    """The ``k`` vectors of ``table`` with the largest inner product for every query.

    Both sides have columns ``vec_id, embedding``; a query never finds the row
    with its own id. Returns ``query_id, rank, vec_id, score``, nearest first,
    equal scores in order of vec_id; fewer than k rows where the table has fewer.
    The score is the exact inner product in double precision.

    Each vector is rotated at random and kept as one sign bit per dimension. The
    bits and two scalars estimate every inner product within an error bound, and
    only vectors whose upper bound reaches the k-th best lower bound are compared
    in full. Table and queries are hashed into blocks of bounded size, and each
    pair of blocks is one group of work.

    Null ids, and vectors that are null, empty, all zero or hold null or
    non-finite components, take no part. Only vectors of equal length are
    compared. Repeated vectors each count; other columns are ignored.
    """
    codes = saved(_usable(table).mapInPandas(_encode(seed), _CODES), "codes")
    asked = saved(_usable(queries).select("vec_id", F.size("embedding").alias("size"), F.col("embedding").alias("vector")), "queries")
    blocks, sets = (max(1, math.ceil(x.count() / BLOCK_ROWS)) for x in (codes, asked))

    def dealt(rows: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        """Each row in one of its side's blocks, once for every block of the other side."""
        return rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        )

    keys = ["size", "block", "asked"]
    pairs = dealt(codes, "block", blocks, "asked", sets).groupBy(*keys).cogroup(
        dealt(asked, "asked", sets, "block", blocks).groupBy(*keys)
    )
    best = pairs.applyInPandas(_search(k, seed), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        best.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other rows of ``embeddings`` for every row whose vec_id is divisible by 20."""
    table = read_table(ready(spark), tables_dir, "embeddings")
    return nearest(table, table.where(F.col("vec_id") % 20 == 0))
