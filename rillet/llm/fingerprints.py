"""SimHash fingerprints of texts, and groups of texts whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.components import connected_components
from rillet.llm.work import ready, saved
from rillet.session import read_table

SHINGLE_WORDS = 3
MAX_BITS = 3

# A bucket of more fingerprints than this is compared tile by tile.
TILE_ROWS = 4096

_HASHES = 500_000  # shingles whose bits are counted at a time


def simhash(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, as an unsigned integer.

    A bit is set if more than half of the hashes of the text's shingles have it.
    """
    tokens = text.lower().split()  # on bytes: A-Z and ASCII white space only
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = list(accumulate(map(len, tokens), lambda a, n: a + 1 + n))
    starts = [0, *(e + 1 for e in ends[:-1])]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], 42) for a, b in zip(starts, ends[words - 1 :] or ends[-1:])]
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _HASHES):
        part = np.array(hashes[at : at + _HASHES], ">u8")
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(counts * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits in a signed long) for every row; null texts have 0."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = [simhash(t, words) if t else 0 for t in batch.column(1).to_pylist()]
            signed = np.array(bits, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], ["doc_id", "fingerprint"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")).mapInArrow(
        run, "doc_id long, fingerprint long"
    )


_ALL = np.uint64(0xFFFFFFFFFFFFFFFF)


def open_blocks(planes: np.ndarray, own: np.ndarray, beyond: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Blocks of 64 columns that hold near pairs, the pairs in them that are not, and how many planes were read.

    ``planes`` has a row per bit and a word per block, ``own`` all ones or zeros per
    bit and asking row. Pairs whose bit is set in ``beyond`` take no part. A
    carry-save counter per pair, itself spread over planes, starts such that it
    overflows at radius + 1. Blocks in which every pair has overflowed are abandoned
    every eight planes, once they are half of those left.
    """
    width = radius.bit_length()
    spare = (1 << width) - 1 - radius
    counter = [np.full(beyond.shape, _ALL if spare >> b & 1 else np.uint64(0)) for b in range(width)]
    blocks = np.arange(planes.shape[1])
    for i in range(64):
        carry = planes[i][None, :] ^ own[i][:, None]
        for b in range(width):
            counter[b], carry = counter[b] ^ carry, counter[b] & carry
        beyond = beyond | carry
        if i % 8 == 7:
            left = (beyond != _ALL).any(axis=0)
            if 2 * left.sum() <= len(left):
                blocks, planes, beyond, counter = blocks[left], planes[:, left], beyond[:, left], [c[:, left] for c in counter]
            if not len(blocks):
                break
    return blocks, beyond, i + 1


def near_rows(bits: np.ndarray, radius: int, first: int, rows: int) -> np.ndarray:
    """Which of ``bits`` are within ``radius`` bits of rows ``first`` to ``first + rows``, as a Boolean matrix.

    The fingerprints are held as 64 bit planes, so one operation compares 64 of
    them. A row is near itself without being compared, so that blocks without any
    other near row can be abandoned.
    """
    size = -(-len(bits) // 64) * 64
    padded = np.zeros(size, np.uint64)
    padded[: len(bits)] = bits
    by_row = np.unpackbits(padded.view(np.uint8).reshape(size, 8), axis=1)
    planes = np.ascontiguousarray(np.packbits(by_row.T, axis=1)).view(np.uint64)
    asked = bits[first : first + rows]
    own = np.unpackbits(asked.view(np.uint8).reshape(-1, 8), axis=1).T.astype(np.uint64) * _ALL
    itself = np.arange(len(asked)), first + np.arange(len(asked))
    left_out = np.zeros((len(asked), size), bool)
    left_out[:, len(bits) :] = True
    left_out[itself] = True
    blocks, beyond, _ = open_blocks(planes, own, np.packbits(left_out, axis=1).view(np.uint64), radius)
    near = np.zeros((len(asked), planes.shape[1]), np.uint64)
    near[:, blocks] = ~beyond
    found = np.unpackbits(near.view(np.uint8), axis=1)[:, : len(bits)].astype(bool)
    found[itself] = True
    return found


def _forest(ids: np.ndarray, bits: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[int, int]]:
    """Links that connect all near rows of a sorted stretch, at most one per row."""
    label = np.arange(len(bits))
    ends = np.searchsorted(groups, groups, "right")
    begins = np.searchsorted(groups, groups, "left")
    for at in range(0, len(bits), 64):
        low, high = begins[at], ends[min(at + 63, len(bits) - 1)]
        near = near_rows(bits[low:high], radius, at - low, min(64, len(bits) - at))
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            roots = np.unique(label[low + np.flatnonzero(near[row])])
            if len(roots) > 1:
                label[np.isin(label, roots)] = roots[0]
    for i in np.flatnonzero(label != np.arange(len(bits))):
        yield int(ids[i]), int(ids[label[i]])


def _links(radius: int):
    """Links within the groups of a partition sorted by group; a group may span Arrow batches."""

    def flush(ids, bits, groups):
        counts = np.searchsorted(groups, groups, "right") - np.searchsorted(groups, groups, "left")
        many = counts > 1
        links = list(_forest(ids[many], bits[many], groups[many], radius)) if many.any() else []
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        rows = 0
        for batch in batches:
            group, ids, bits = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            held.append([ids, bits.view(np.uint64), group])
            rows += len(ids)
            if rows < 2 * TILE_ROWS:
                continue
            ids, bits, group = (np.concatenate(x) for x in zip(*held))
            cut = np.searchsorted(group, group[-1], "left")  # the last group may go on
            if cut:
                yield flush(ids[:cut], bits[:cut], group[:cut])
            held, rows = [[ids[cut:], bits[cut:], group[cut:]]], len(ids) - cut
        if rows:
            yield flush(*(np.concatenate(x) for x in zip(*held)))

    return run


def near_links(prints: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between ids whose fingerprints differ in at most ``radius`` bits.

    ``prints`` holds ``id, fingerprint`` with every fingerprint once. The links
    connect everything that is near, directly or over others; not every near pair
    has a link of its own. Fingerprints are cut into radius + 2 parts; two near
    ones agree in at least two parts, so every pair of parts is a bucket key. A
    bucket of many fingerprints is dealt into tiles, and each pair of tiles is
    compared by itself.
    """
    parts = radius + 2
    edges = [64 * i // parts for i in range(parts + 1)]
    masks = [((1 << edges[i + 1]) - (1 << edges[i])) for i in range(parts)]
    both = [x | y for x, y in combinations(masks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in both]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)))
    keyed = saved(prints.select("id", "fingerprint", F.explode(keys).alias("bucket")), "buckets")
    crowded = keyed.groupBy("bucket").agg(F.count("*").alias("n"))
    shared = crowded.where(F.col("n") > 1)
    tiles = F.ceil(F.col("n") / TILE_ROWS).cast("int")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda j: F.struct(F.least(j, tile), F.greatest(j, tile)))
    dealt = (
        keyed.join(shared, "bucket")
        .withColumn("tiles", tiles)
        .select("id", "fingerprint", "bucket", F.explode(pairs).alias("pair"))
        .select(F.xxhash64("bucket", "pair").alias("work"), "id", "fingerprint")
    )
    return dealt.repartition("work").sortWithinPartitions("work").mapInArrow(_links(radius), "a long, b long")


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, radius: int = MAX_BITS) -> DataFrame:
    """Fingerprint and group of every document: ``doc_id, fingerprint, component_id``.

    Texts are compared in lower case (A-Z) by shingles of ``words`` words; a text
    of fewer words is one shingle. Documents whose fingerprints differ in at most
    ``radius`` bits are linked, and ``component_id`` is the smallest doc_id
    reachable over links. ``fingerprint`` is 16 hexadecimal digits.

    Null texts and texts without words have fingerprint zero and are linked like
    any other. Equal fingerprints are joined before the search, so groups of exact
    copies cost one comparison. Other columns are ignored.
    """
    prints = saved(fingerprints(docs, words), "fingerprints")
    distinct = saved(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("id")), "distinct")
    groups = connected_components(near_links(distinct, radius))
    named = distinct.join(groups, F.col("id") == F.col("node"), "left").select(
        "fingerprint", F.coalesce("component", "id").alias("component_id")
    )
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every row of ``documents``."""
    return near_copies(read_table(ready(spark), tables_dir, "documents"))
