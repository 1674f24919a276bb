"""Importance resampling: draws the documents that read most like a target set.

Each document gets a weight from hashed word counts: how much more frequent its words
are in the target than in all documents. A random term per document turns taking the
highest scores into a draw without replacement by these weights. The lowest drawn score
is found by counting, not by sorting the corpus; only the drawn rows are put in order.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.work import ready, saved
from rillet.operators.ordering import with_positions
from rillet.session import read_table

BUCKETS = 10_000
FEATURE_WORDS = 1
MIN_WORDS = 20
PERCENT = 10
SEED = 2024

# Terms whose bucket a Python worker remembers.
KNOWN_TERMS = 500_000

# One counting job tries so many thresholds, which halves the range four times.
POINTS = 15

# ASCII letters in lower case and digits stay, other ASCII characters part words.
_FOLD = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


class _Buckets(dict):
    """The bucket of each term, worked out when it is first asked for."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, term: bytes) -> int:
        found = zlib.crc32(term) % self.buckets
        if len(self) < KNOWN_TERMS:
            self[term] = found
        return found


def _features(text: bytes | None, known: _Buckets, most_words: int) -> tuple[int, np.ndarray]:
    """The number of words, and the buckets of all runs of 1 to ``most_words`` words."""
    words = text.translate(_FOLD).split() if text else []
    terms = list(words)
    for n in range(2, most_words + 1):
        terms += (b" ".join(words[i : i + n]) for i in range(len(words) - n + 1))
    return len(words), np.fromiter(map(known.__getitem__, terms), np.int64, len(terms))


def count_buckets(texts: DataFrame, buckets: int = BUCKETS, most_words: int = FEATURE_WORDS) -> np.ndarray:
    """How many features of all texts fall in each bucket.

    Every task adds up its own texts first, so at most ``buckets`` rows a task are
    shuffled and ``buckets`` rows reach the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total = _Buckets(buckets), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0):
                total += np.bincount(_features(text.as_py(), known, most_words)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    parts = texts.select(F.col("text").cast("binary")).mapInArrow(count, "bucket long, n long")
    counts = np.zeros(buckets, np.int64)
    for row in parts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket 1000 times the log ratio of its share in the target to that in the source, rounded down.

    One is added to every count, so that buckets that one side lacks have a ratio too.
    """
    all_source, all_target = int(source.sum()) + len(source), int(target.sum()) + len(target)
    ratios = ((int(t) + 1) * all_source / ((int(s) + 1) * all_target) for s, t in zip(source, target))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray, most_words: int = FEATURE_WORDS) -> DataFrame:
    """``doc_id, n_words, n_features, weight``: the mean gain of each document's features, rounded down."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _Buckets(len(gains))
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, found = _features(text.as_py(), known, most_words)
                rows.append((n_words, len(found), int(gains[found].sum()) // max(1, len(found))))
            columns = np.array(rows, np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, columns)], ["doc_id", "n_words", "n_features", "weight"]
            )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(
        score, "doc_id long, n_words long, n_features long, weight long"
    )


def random_term(seed: int) -> Column:
    """A Gumbel-distributed term, times 1000 and rounded down, drawn from the digest of seed and doc_id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")).cast("binary"), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / F.lit(float(2**32))
    return F.floor(F.lit(-1000.0) * F.log(-F.log(share))).cast("long")


def smallest_reaching(rows: DataFrame, key: Column, quota: int) -> int:
    """The smallest number that at least ``quota`` of the rows' whole-number keys don't exceed.

    Narrows the range of keys by exact counts; ``rows`` should be a written table
    with at least ``quota`` keys.
    """
    low, high = rows.agg(F.min(key), F.max(key)).first()
    while low < high:
        points = sorted({low + (high - low) * i // (POINTS + 1) for i in range(1, POINTS + 1)})
        counts = rows.agg(*(F.count_if(key <= F.lit(p)) for p in points)).first()
        enough = [p for p, n in zip(points, counts) if n >= quota]
        short = [p for p, n in zip(points, counts) if n < quota]
        low, high = (short[-1] + 1 if short else low), (enough[0] if enough else high)
    return low


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    min_words: int = MIN_WORDS,
    buckets: int = BUCKETS,
    most_words: int = FEATURE_WORDS,
    seed: int = SEED,
) -> DataFrame:
    """Draw ``percent`` of the documents with ``min_words`` words or more, weighted towards ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every document; ``rank``
    counts the drawn ones from the highest score and is null for all others. Equal
    scores go by doc_id. Null and empty texts have no features and weight 0. A
    document without a doc_id has no score and is neither drawn nor counted; rows
    that share a doc_id are documents of their own. An empty target weighs rare
    words higher. Columns other than doc_id and text are ignored.
    """
    gains = bucket_gains(count_buckets(docs, buckets, most_words), count_buckets(target, buckets, most_words))
    weighed = weigh(docs, gains, most_words).withColumn("score", F.col("weight") + random_term(seed))
    scored = saved(weighed, "scores")
    able = scored.where((F.col("n_words") >= min_words) & F.col("doc_id").isNotNull())
    quota = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not quota:
        return scored.select(*columns, F.lit(None).cast("long").alias("rank"))

    lowest = -smallest_reaching(able, -F.col("score"), quota)
    tied = able.where(F.col("score") == lowest)
    last = smallest_reaching(tied, F.col("doc_id"), quota - able.where(F.col("score") > lowest).count())
    drawn = F.coalesce(
        (F.col("n_words") >= min_words)
        & ((F.col("score") > lowest) | ((F.col("score") == lowest) & (F.col("doc_id") <= last))),
        F.lit(False),
    )
    ranked = with_positions(scored.where(drawn).select(*columns), [F.desc("score"), "doc_id", "n_features"], name="rank")
    # Rows that share the last doc_id can be more than the quota has room for.
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
    return ranked.unionByName(scored.where(~drawn).select(*columns, F.lit(None).cast("long").alias("rank")))


def documents_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of ``documents``, weighted towards the words of ``benchmark``."""
    docs = read_table(ready(spark), tables_dir, "documents")
    return resample(docs, read_table(spark, tables_dir, "benchmark"))
