"""Repeated passages: cuts text that an earlier document has as well, down to single bytes.

Two equal passages of 50 bytes have equal hashes of all their 20-byte pieces, so also an
equal smallest hash. Runs of passages with one smallest hash are the unit of work: runs
whose hash occurs in one document only can't repeat anything and stay where they are;
the others meet by hash, and their suffixes are ordered there. Each shard of runs gets a
Burrows-Wheeler transform of its own, and the shards are merged by refining how their
suffixes interleave, one character per round.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.work import ready, saved, sized
from rillet.session import read_table

PASSAGE_BYTES = 50
PIECE_BYTES = 20

CHUNK_BYTES = 1_000_000  # text hashed at a time
SHARD_BYTES = 125_000  # runs that share one transform
MERGED_BYTES = 1_000_000  # runs merged at a time; a hash group is never split here
CROWD = 20_000  # runs of one hash that one task takes

# Size of the bit table that tells which hashes several documents have: 32 MB for any
# corpus. A hash may be taken for a shared one, which costs time but changes nothing;
# with a fifth as many shared hashes as bits that happens to one hash in six.
FILTER_BITS = 1 << 28

END = 0xFF  # stands behind every run; UTF-8 text never has this byte

_POWER = 0x9E3779B97F4A7C15


# --- Runs of passages with one smallest hash ---------------------------------------


def smallest_hashes(text: np.ndarray, passage: int, piece: int) -> np.ndarray:
    """For every start of a passage the smallest hash of the pieces in it."""
    hashes = {1: (text.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)}
    hashes[1] ^= hashes[1] >> np.uint64(29)
    size = 1
    while size * 2 <= piece:  # a hash of 2n bytes from two of n bytes
        half = hashes[size]
        hashes[size * 2] = half[:-size] * np.uint64(pow(_POWER, size, 1 << 64)) + half[size:]
        size *= 2
    total, covered = hashes[size], size
    while covered < piece:
        size = max(s for s in hashes if s <= piece - covered)
        more = hashes[size][covered:]
        total = total[: len(more)] * np.uint64(pow(_POWER, size, 1 << 64)) + more[: len(total)]
        covered += size
    total = (total ^ total >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    total ^= total >> np.uint64(32)
    least, width, wanted = total, 1, passage - piece + 1
    while width * 2 <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = wanted - width
    return np.minimum(least[: len(least) - rest], least[rest:])


def runs(texts: list[bytes], passage: int = PASSAGE_BYTES, piece: int = PIECE_BYTES) -> tuple[np.ndarray, ...]:
    """Text number, start, end and hash of all runs. A run covers its passages whole; runs overlap."""
    joined = np.frombuffer(b"".join(texts), np.uint8)
    none = np.zeros(0, np.int64)
    if len(joined) < passage:
        return none, none, none, none
    least = smallest_hashes(joined, passage, piece)
    begins = np.cumsum([0, *map(len, texts)])
    owner = np.repeat(np.arange(len(texts)), np.diff(begins))[: len(least)]
    at = np.arange(len(least))
    inside = at + passage <= begins[owner + 1]
    new = np.ones(len(least), bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | (at[1:] % 4096 == 0)
    first = np.flatnonzero(new & inside)
    edges = np.flatnonzero(new | ~inside)
    after = np.append(edges, len(least))[np.searchsorted(edges, first, "right")]
    own = owner[first]
    return own, first - begins[own], after - 1 + passage - begins[own], least[first].view(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes]]]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            text = text.as_py() or b""
            ids.append(doc_id)
            texts.append(text)
            size += len(text)
            if size > CHUNK_BYTES:
                yield np.array(ids, np.int64), texts
                ids, texts, size = [], [], 0
        if ids:
            yield np.array(ids, np.int64), texts


def _run_hashes(passage: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches):
            own, _, _, least = runs(texts, passage)
            yield pa.RecordBatch.from_arrays([pa.array(least), pa.array(ids[own])], ["hash", "doc_id"])

    return run


def shared_bits(hashes: DataFrame) -> np.ndarray:
    """A bit for every ``hash``, at its value modulo FILTER_BITS, in 64-bit words."""
    place = F.pmod("hash", F.lit(FILTER_BITS))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    table = hashes.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    words = np.zeros(FILTER_BITS // 64, np.int64)
    words[table["word"].to_numpy()] = table["bits"].to_numpy()
    return words


def _run_texts(passage: int, shared):
    """Runs whose hash is in the broadcast bit table ``shared``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in _chunks(batches):
            own, start, end, least = runs(texts, passage)
            place = least & (FILTER_BITS - 1)
            met = (shared.value[place >> 6] >> (place & 63) & 1).astype(bool)
            own, start, end, least = own[met], start[met], end[met], least[met]
            parts = [texts[i][a:b] for i, a, b in zip(own.tolist(), start.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays(
                [pa.array(least), pa.array(ids[own]), pa.array(start), pa.array(parts, pa.binary())], ["hash", "doc_id", "start", "run"]
            )

    return run


# --- Merging transforms --------------------------------------------------------------


def transform(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Burrows-Wheeler transform of a shard, in the order of its suffixes.

    Returns the byte before each suffix, the rank of the suffix that starts there,
    the suffix's first byte, and its position in the joined texts, each of which
    is closed by END.
    """
    joined = np.frombuffer(b"".join(t + b"\xff" for t in texts), np.uint8)
    n = len(joined)
    padded = np.concatenate([joined, np.full(64, END, np.uint8)]).astype(np.uint64)
    words = np.zeros(n + 56, np.uint64)
    for i in range(8):
        words = words << np.uint64(8) | padded[i : i + n + 56]
    order = np.argsort(words[:n])
    key = words[order]
    new = np.append(True, key[1:] != key[:-1])
    for depth in range(8, 56, 8):  # only suffixes that are still tied are looked at further
        tied = np.flatnonzero(~(new & np.append(new[1:], True)))
        if not len(tied):
            break
        group, rows = np.cumsum(new)[tied], order[tied]
        key = words[rows + depth]
        again = np.lexsort((key, group))
        order[tied] = rows[again]
        key, group = key[again], group[again]
        new[tied] |= np.append(True, (key[1:] != key[:-1]) | (group[1:] != group[:-1]))
    rank = np.empty(n, np.int64)
    rank[order] = np.arange(n)
    return joined[order - 1], rank[order - 1], joined[order], order


def repeated_passages(shards: list[list[bytes]], sets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of all passages of ``length`` bytes that occur more than once in a set, and a number for each passage.

    ``sets`` names the set of every text; texts of one set stand together. Starts
    count through the joined texts of all shards, each text closed by END.
    Suffixes of all shards are interleaved by first byte and set; every round puts
    the byte before each suffix in front, which orders the suffixes one place to
    the left by one more byte. Suffixes that share their beginning with no other
    one drop out, since nothing that starts before them can repeat either.
    """
    parts = [transform(texts) for texts in shards]
    offsets = np.cumsum([0, *(len(p[0]) for p in parts)])
    before, first = (np.concatenate([p[i] for p in parts]) for i in (0, 2))
    back, place = (np.concatenate([p[i] + o for p, o in zip(parts, offsets)]) for i in (1, 3))
    active = np.empty_like(place)
    active[place] = np.arange(len(place))  # in the order of the texts, so also of the sets
    # Passages grow to the left from their last byte, so no text has one that ends further up.
    sizes = np.array([len(t) + 1 for texts in shards for t in texts])
    active = active[np.arange(len(place)) - np.repeat(np.cumsum(sizes) - sizes, sizes) >= length - 1]
    active = active[np.argsort(first[active], kind="stable")]
    active = active[: np.searchsorted(first[active], END)]
    byte = first[active]
    group = np.repeat(sets, sizes)[place[active]]
    new = np.append(True, (byte[1:] != byte[:-1]) | (group[1:] != group[:-1]))[: len(active)]
    for depth in range(1, length + 1):
        shared = ~(new & np.append(new[1:], True))
        active, group = active[shared], np.cumsum(new)[shared]
        if depth == length or not len(active):
            break
        byte = before[active]
        order = np.argsort(byte, kind="stable")
        order = order[: np.searchsorted(byte[order], END)]
        active, byte, group = back[active[order]], byte[order], group[order]
        new = np.append(True, (byte[1:] != byte[:-1]) | (group[1:] != group[:-1]))[: len(active)]
    return place[active], group


def _spans(length: int):
    """Repeated spans in the runs of a partition sorted by group; a group may go on in the next batch."""

    def settle(rows: list[tuple[int, int, int, bool, bytes]]) -> pa.RecordBatch:
        earliest: dict[tuple[int, bytes], int] = {}
        for group, doc, _, _, text in rows:
            if doc < earliest.get((group, text), 1 << 63):
                earliest[group, text] = doc
        different = [text for _, text in earliest]
        sets = np.array([group for group, _ in earliest])
        sizes = np.array([len(t) + 1 for t in different])
        begins = np.cumsum(sizes) - sizes
        cuts = np.flatnonzero(np.diff(begins // SHARD_BYTES, prepend=-1))
        at, passages = repeated_passages([different[a:b] for a, b in zip(cuts, [*cuts[1:], len(different)])], sets, length)
        owner = np.searchsorted(begins, at, "right") - 1
        first = np.fromiter(earliest.values(), np.int64, len(earliest))
        low = np.full(passages.max(initial=0) + 1, np.iinfo(np.int64).max)
        np.minimum.at(low, passages, first[owner])
        late = np.sort(at[first[owner] > low[passages]])
        # Passages that overlap or touch make one span.
        run = np.searchsorted(begins, late, "right") - 1
        new = np.append(True, (np.diff(late) > length) | (np.diff(run) > 0))[: len(late)]
        left, right = late[new], late[np.append(new[1:], True)[: len(late)]] + length
        own: dict[int, list[tuple[int, int]]] = {}
        for i, a, b in zip(run[new].tolist(), (left - begins[run[new]]).tolist(), (right - begins[run[new]]).tolist()):
            own.setdefault(i, []).append((a, b))
        number = {run: i for i, run in enumerate(earliest)}
        found = []
        for group, doc, start, member, text in rows:
            if not member:
                continue
            if doc > earliest[group, text]:
                found.append((doc, start, start + len(text)))
            else:
                found += [(doc, start + a, start + b) for a, b in own.get(number[group, text], ())]
        return pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.int64()) for i in range(3)], ["doc_id", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size, last = 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size > MERGED_BYTES and row[0] != last:
                    yield settle(held)
                    held, size = [], 0
                held.append(row)
                size, last = size + len(row[4]), row[0]
        if held:
            yield settle(held)

    return run


# --- Documents -----------------------------------------------------------------------


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Spans ``doc_id, start, end`` (bytes) that are covered by passages of earlier documents.

    Spans may overlap. A hash that very many runs share is dealt to several tasks;
    each of them also gets one copy of every different run with that hash.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary")
    )
    hashes = texts.mapInArrow(_run_hashes(length), "hash long, doc_id long")
    seen = hashes.groupBy("hash").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n"))
    shared = saved(seen.where(F.col("low") < F.col("high")).select("hash", "n"), "shared")
    parts = F.ceil(F.col("n") / CROWD).cast("int")
    crowded = sized(saved(shared.where(F.col("n") > CROWD).select("hash", parts.alias("parts")), "crowded"))
    bits = docs.sparkSession.sparkContext.broadcast(shared_bits(shared))
    found = texts.mapInArrow(_run_texts(length, bits), "hash long, doc_id long, start long, run binary")
    part = F.pmod("doc_id", F.coalesce("parts", F.lit(1)))
    members = found.join(crowded, "hash", "left").select(
        F.xxhash64("hash", part).alias("group"), "doc_id", "start", F.lit(True).alias("member"), "run"
    )
    copies = (
        found.join(crowded, "hash").groupBy("hash", "parts", "run").agg(F.min("doc_id").alias("doc_id"))
        .select("hash", "doc_id", "run", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
        .select(F.xxhash64("hash", F.col("part").cast("long")).alias("group"), "doc_id", F.lit(0).cast("long").alias("start"), F.lit(False).alias("member"), "run")
    )
    rows = members if crowded.isEmpty() else members.unionByName(copies)
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(_spans(length), "doc_id long, start long, end long")


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            merged: list[list[int]] = []
            for span in sorted((s["start"], s["end"]) for s in spans):
                if merged and span[0] <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], span[1])
                else:
                    merged.append([*span])
            edges = [0, *(e for span in merged for e in span), len(text)]
            rows.append((doc_id, len(text), sum(b - a for a, b in merged), len(merged), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))))
        types = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def cut_repeated_passages(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Documents without passages that an earlier one has: ``doc_id, n_bytes, n_removed, n_spans, kept``.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller doc_id. Texts are judged as they came in, as UTF-8
    bytes, and passages don't reach over their ends. ``kept`` joins the remaining
    bytes and may cut a character in two; ``n_spans`` counts the removed runs.

    Null texts count as empty. Repetitions within a document stay. Each row needs
    a doc_id of its own; rows without one are kept whole. Other columns are ignored.
    """
    spans = saved(repeated_spans(docs, length), "spans")
    touched = sized(saved(spans.select(F.col("doc_id").alias("owner")).distinct(), "touched"))
    rows = docs.select(
        F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )
    mine = F.col("doc_id") == F.col("owner")
    grouped = spans.groupBy(F.col("doc_id").alias("owner")).agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    changed = (
        rows.join(touched, mine, "left_semi").join(grouped, mine).select("doc_id", "text", "spans")
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    )
    zero = F.lit(0).cast("long")
    same = rows.join(touched, mine, "left_anti").select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), zero.alias("n_removed"), zero.alias("n_spans"), F.col("text").alias("kept")
    )
    return changed.unionByName(same)


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every row of ``documents``, with a digest of the remaining bytes."""
    found = cut_repeated_passages(read_table(ready(spark), tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
