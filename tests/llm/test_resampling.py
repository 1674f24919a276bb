"""Importance resampling against a plain Python version, on texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rillet.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
NAMES = "red blue Green yellow black white größe 日本 x1 y2 z3".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def features(text, most_words):
    words = WORD.findall(lower(text))
    return words, [" ".join(words[i : i + n]) for n in range(1, most_words + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, min_words, buckets, most_words, seed):
    def bucket(term):
        return zlib.crc32(term.encode()) % buckets

    s = Counter(bucket(f) for _, t in docs for f in features(t, most_words)[1])
    t = Counter(bucket(f) for text in target for f in features(text, most_words)[1])
    gain = {
        b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
        for b in range(buckets)
    }
    rows = []
    for doc_id, text in docs:
        words, found = features(text, most_words)
        weight = sum(gain[bucket(f)] for f in found) // len(found) if found else 0
        h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([doc_id, len(found), weight, score, None, len(words) >= min_words])
    able = sorted((r for r in rows if r[5]), key=lambda r: (-r[3], r[0], r[1]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=str)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    docs = [(i, " ".join(rng.choices(NAMES, k=rng.randint(0, 60)))) for i in range(-20, 180)]
    docs += [(500, None), (501, ""), (502, " \n.,"), (503, "Red " * 5000), (504, "RED-blue\tGREEN"), (7, docs[3][1])]
    return docs, ["red red blue", None, "日本 x1, größe!", ""]


@pytest.mark.parametrize("percent, most_words", [(10, 1), (50, 2), (100, 1), (0, 1)])
def test_resample(spark, texts, percent, most_words):
    docs, target = texts
    table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], "doc_id long, text string, rank int, n string")
    items = spark.createDataFrame([(t,) for t in target], "text string")
    got = resampling.resample(table.repartition(5), items, percent, 5, 50, most_words, 7)
    assert got.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(docs, target, percent, 5, 50, most_words, 7)


def test_tied_scores_and_missing_ids(spark):
    # Rows that share a doc_id and a text have equal scores; three of the five fit in the draw.
    rows = [(1, "red blue")] * 5 + [(None, "red blue")] * 3
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = resampling.resample(table, table, percent=60, min_words=1).collect()
    assert sorted(r["rank"] for r in got if r["rank"]) == [1, 2, 3] and len(got) == 8
    assert all(r["score"] is None and r["rank"] is None for r in got if r.doc_id is None)


def test_empty_tables(spark, texts):
    table = spark.createDataFrame(texts[0], "doc_id long, text string")
    none = table.limit(0)
    assert resampling.resample(none, table).count() == 0
    able = sum(len(features(text, 1)[0]) >= 5 for _, text in texts[0])
    assert resampling.resample(table, none, min_words=5).where("rank is not null").count() == able // 10


def test_smallest_reaching(spark):
    keys = [-9_000_000_000_000_000_000, -5, -5, 0, 3, 3, 3, 9_000_000_000_000_000_000]
    rows = spark.createDataFrame([(k,) for k in keys], "k long")
    for quota, want in enumerate(keys, 1):
        assert resampling.smallest_reaching(rows, F.col("k"), quota) == want
