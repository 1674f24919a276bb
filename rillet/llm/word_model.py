"""Log-probability of texts under a word model: hashed maximum entropy with a class-factored softmax.

A word is drawn in two steps, first its class and then the word in the class. Both
are softmaxes over sums of weights of features of the three words before: each word
alone, also across a gap, and the last two together. The 768 most frequent words have
places of their own. All others share 256 endings, and within an ending a word's
probability follows from its count in the training texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.languages import held_out
from rillet.llm.work import ready, saved
from rillet.session import read_table

CLASSES = MEMBERS = 32
WORDS, ENDINGS = 768, 256
SYMBOLS = WORDS + ENDINGS  # CLASSES * MEMBERS of them
CLASS_BUCKETS, MEMBER_BUCKETS = 1 << 13, 1 << 14

# Words with at least this share of all training tokens are counted in each task, and so are
# the most frequent ones; there can't be more of them than this number and WORDS. The counts of
# rarer words come from a join.
COMMON_WORDS = 1 << 19

# The weights are fitted on all texts, in parts of about PART_TOKENS words each but at
# least PARTS of them. Every part reads its texts once; then the parts' changes are averaged.
PART_TOKENS, PARTS = 1 << 19, 8
BATCH, RATE = 1024, 0.8

CHUNK = 20_000  # tokens scored at a time
STEPS = 1 << 20  # changes of weights are added up in steps of one STEPS-th, so their order makes no difference

_MOVES = [f"move_{i}" for i in range(MEMBERS)]

END = b""  # closes every text; no word is empty


def tokens(text: bytes | None) -> list[bytes]:
    """Words in lower case (A-Z), split at ASCII white space, and the end."""
    return [*(text or b"").lower().split(), END]


def ending(word: bytes) -> int:
    return crc32(word[-2:]) % ENDINGS


def _text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").cast("binary"))


def count_words(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, as a written table. Each task adds up its words before they are shuffled."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[bytes] = Counter()

        def flush() -> pa.RecordBatch:
            found = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.binary()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return found

        for batch in batches:
            for text in batch.column(1):
                total.update(tokens(text.as_py()))
                if len(total) > 500_000:
                    yield flush()
        yield flush()

    partial = _text_bytes(docs).mapInArrow(run, "word binary, n long")
    return saved(partial.groupBy("word").agg(F.sum("n").alias("n")), "word-counts")


def _hashed(*parts: np.ndarray | int) -> np.ndarray:
    mixed = np.array([0x9E3779B97F4A7C15], np.uint64)
    for part in parts:
        mixed = (mixed ^ np.asarray(part).astype(np.uint64)) * np.uint64(0xD6E8FEB86659FD93)
        mixed ^= mixed >> np.uint64(32)
    return mixed


def _softmax_logs(scores: np.ndarray) -> np.ndarray:
    scores -= scores.max(axis=1, keepdims=True)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


@dataclass
class WordModel:
    """Weights, and the counts that every task needs."""

    total: int = 0
    distinct: int = 0
    common: dict[bytes, int] = field(default_factory=dict)  # counts of common words
    symbols: dict[bytes, int] = field(default_factory=dict)  # places of the most frequent words
    # For each ending: log10 of the mass that its words' smoothed counts are divided by.
    ending_mass: np.ndarray = field(default_factory=lambda: np.zeros(ENDINGS))
    weights: list[np.ndarray] = field(default_factory=list)

    def start(self, sizes: np.ndarray) -> None:
        """Weights under which every symbol has its share of ``sizes`` whatever came before."""
        shares = (sizes + 0.5).reshape(CLASSES, MEMBERS)
        self.weights = [
            np.zeros((CLASS_BUCKETS, CLASSES), np.float32),
            np.zeros((MEMBER_BUCKETS, MEMBERS), np.float32),
            np.log(shares.sum(axis=1)).astype(np.float32)[None, :],
            np.log(shares).astype(np.float32),
        ]

    def read(self, words: list[bytes]) -> np.ndarray:
        """The symbol of every word."""
        known = self.symbols
        return np.fromiter((s if (s := known.get(w)) is not None else WORDS + ending(w) for w in words), np.int64, len(words))

    @staticmethod
    def contexts(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of the features for classes and for members; ``starts`` are the texts' first positions."""
        n = len(symbols)
        age = np.arange(n) - np.repeat(starts, np.diff(np.append(starts, n)))
        before = []
        for gap in (1, 2, 3):
            word = np.full(n, SYMBOLS)
            word[gap:] = symbols[:-gap] if n > gap else symbols[:0]
            word[age < gap] = SYMBOLS
            before.append(word)
        kinds = [*((gap, word) for gap, word in enumerate(before)), (3, before[0] * (SYMBOLS + 1) + before[1])]
        of_class = np.stack([_hashed(k, w) % np.uint64(CLASS_BUCKETS) for k, w in kinds], 1).astype(np.int64)
        groups = symbols // MEMBERS
        of_member = np.stack([_hashed(k, w, groups) % np.uint64(MEMBER_BUCKETS) for k, w in kinds[:3]], 1).astype(np.int64)
        return of_class, of_member

    def _logs(self, symbols: np.ndarray, of_class: np.ndarray, of_member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        class_weights, member_weights, class_shares, member_shares = self.weights
        classes = class_weights.take(of_class[:, 0], axis=0) + class_shares
        for k in range(1, of_class.shape[1]):
            classes += class_weights.take(of_class[:, k], axis=0)
        members = member_shares[symbols // MEMBERS]
        for k in range(of_member.shape[1]):
            members += member_weights.take(of_member[:, k], axis=0)
        return _softmax_logs(classes), _softmax_logs(members)

    def log_probabilities(self, symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Natural logarithm of each symbol's probability after the symbols before it."""
        of_class, of_member = self.contexts(symbols, starts)
        out = np.empty(len(symbols))
        for at in range(0, len(symbols), 4096):
            part = slice(at, at + 4096)
            classes, members = self._logs(symbols[part], of_class[part], of_member[part])
            rows = np.arange(len(classes))
            out[part] = classes[rows, symbols[part] // MEMBERS] + members[rows, symbols[part] % MEMBERS]
        return out

    def learn(self, symbols: np.ndarray, starts: np.ndarray, seen: list[np.ndarray]) -> None:
        """Gradient steps over all texts; ``seen`` sums each bucket's squared gradients and slows its steps."""
        for at in range(0, len(symbols), 40 * BATCH):
            left, right = max(at - 3, 0), at + 40 * BATCH  # features reach three words back
            near = starts[np.searchsorted(starts, left, "right") - 1 : np.searchsorted(starts, right)]
            buckets = self.contexts(symbols[left:right].astype(np.int64), np.maximum(near - left, 0))
            self._descend(symbols[at:right].astype(np.int64), *(b[at - left :] for b in buckets), seen)

    def _descend(self, symbols: np.ndarray, of_class: np.ndarray, of_member: np.ndarray, seen: list[np.ndarray]) -> None:
        for at in range(0, len(symbols), BATCH):
            part = slice(at, at + BATCH)
            logs = self._logs(symbols[part], of_class[part], of_member[part])
            places = symbols[part] // MEMBERS, symbols[part] % MEMBERS
            for which, (log, place, buckets) in enumerate(zip(logs, places, (of_class[part], of_member[part]))):
                error = np.exp(log)
                error[np.arange(len(log)), place] -= 1
                order = np.argsort(buckets.ravel(), kind="stable")
                rows = buckets.ravel()[order]
                first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
                slope = np.add.reduceat(error.take(order // buckets.shape[1], axis=0), first, axis=0)
                rows = rows[first]
                squares = seen[which].take(rows, axis=0) + slope**2
                seen[which][rows] = squares
                self.weights[which][rows] -= RATE * slope / np.sqrt(squares + 1)


def training_parts(docs: DataFrame, model: WordModel, part_tokens: int = PART_TOKENS) -> DataFrame:
    """All texts as symbols, dealt to parts by doc_id: a written table ``symbols, sizes`` with a row for each part."""
    known = docs.sparkSession.sparkContext.broadcast(WordModel(symbols=model.symbols))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [known.value.read(tokens(t.as_py())).astype(np.uint16).tobytes() for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["doc_id", "symbols"])

    def pack(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["doc_id"].to_pylist(), table["symbols"].to_pylist()), key=lambda r: (r[0] is None, r[0] or 0, r[1]))
        sizes = np.array([len(symbols) // 2 for _, symbols in rows], np.int64)
        return pa.table({"symbols": pa.array([b"".join(r[1] for r in rows)], pa.binary()), "sizes": pa.array([sizes.tobytes()], pa.binary())})

    parts = max(PARTS, math.ceil(model.total / part_tokens))
    texts = _text_bytes(docs).mapInArrow(read, "doc_id long, symbols binary")
    dealt = texts.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("part"))
    return saved(dealt.applyInArrow(lambda _, table: pack(table), "symbols binary, sizes binary"), "training-parts")


def _improve(model):
    """Changes of the weights by reading each part: ``bucket`` and a column for each of its weights."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for symbols, sizes in zip(*batch.columns):
                own = WordModel(weights=[w.copy() for w in model.value.weights])
                sizes = np.frombuffer(sizes.as_py(), np.int64)
                own.learn(np.frombuffer(symbols.as_py(), np.uint16), np.cumsum(sizes) - sizes, [np.zeros_like(w) for w in own.weights[:2]])
                moves = np.concatenate([w - v for w, v in zip(own.weights[:2], model.value.weights)])
                moves = np.rint(moves * STEPS).astype(np.int32)
                touched = np.flatnonzero(moves.any(axis=1))
                columns = [touched.astype(np.int32), *moves[touched].T]
                yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c)) for c in columns], ["bucket", *_MOVES])

    return run


def train(docs: DataFrame, counts: DataFrame, part_tokens: int = PART_TOKENS) -> WordModel:
    """Fit the model to all of ``docs``, whose words are counted in ``counts``."""
    total, distinct = counts.agg(F.sum("n"), F.count("*")).first()
    model = WordModel(total or 0, distinct)
    top = counts.orderBy(F.desc("n"), "word").limit(WORDS).collect()
    model.symbols = {bytes(r.word): i for i, r in enumerate(top)}
    common = counts.where(F.col("n") * COMMON_WORDS >= model.total).toArrow()
    model.common = dict(zip(common["word"].to_pylist(), common["n"].to_pylist())) | {bytes(r.word): r.n for r in top}
    sizes = np.zeros(SYMBOLS)
    sizes[: len(top)] = [r.n for r in top]
    kinds = np.zeros(ENDINGS)
    by_ending = F.crc32(F.expr("substring(word, -2, 2)")) % ENDINGS
    for r in counts.groupBy(by_ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        sizes[WORDS + r.ending], kinds[r.ending] = r.n, r.kinds
    for r in top:  # these have places of their own
        sizes[WORDS + ending(bytes(r.word))] -= r.n
        kinds[ending(bytes(r.word))] -= 1
    model.ending_mass = np.log10(sizes[WORDS:] + 0.5 * (kinds + 1))
    model.start(sizes)

    parts = training_parts(docs, model, part_tokens)
    shared = docs.sparkSession.sparkContext.broadcast(WordModel(weights=model.weights))
    moved = parts.mapInArrow(_improve(shared), ", ".join(["bucket int", *(f"{m} int" for m in _MOVES)]))
    mean = moved.groupBy("bucket").agg(*((F.sum(m) / F.count("*") / STEPS).alias(m) for m in _MOVES)).toArrow()
    moves = np.zeros((CLASS_BUCKETS + MEMBER_BUCKETS, MEMBERS), np.float32)
    moves[mean["bucket"].to_numpy()] = np.stack([mean[m].to_numpy() for m in _MOVES], 1)
    model.weights[0] += moves[:CLASS_BUCKETS]
    model.weights[1] += moves[CLASS_BUCKETS:]
    return model


_SCORED = (
    "doc_id long, n_tokens long, n_known long, base double, score double, words array<binary>, times array<int>"
)


def _score(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: WordModel = model.value
        # One look-up per word; the last place, -1, is that of all words not listed.
        listed = [*(own.common | own.symbols)]
        places = {w: i for i, w in enumerate(listed)}
        symbols = np.append(own.read(listed), 0)
        common = np.array([*(w in own.common for w in listed), False])
        logs = np.array([*(math.log10(own.common[w] + 0.5) if w in own.common else 0.0 for w in listed), 0.0])

        def settle(texts: list[list[bytes]]) -> Iterator[tuple]:
            flat = [w for text in texts for w in text]
            starts = np.cumsum([0, *map(len, texts)])[:-1]
            at = np.fromiter(map(places.get, flat, repeat(-1)), np.int64, len(flat))
            read, unlisted = symbols[at], np.flatnonzero(at < 0)
            read[unlisted] = own.read([flat[i] for i in unlisted.tolist()])
            scores = own.log_probabilities(read, starts) / math.log(10)
            # A word without a place of its own: its smoothed count over the mass of its ending.
            counted = logs[at]
            shared = read >= WORDS
            scores[shared] += counted[shared] - own.ending_mass[read[shared] - WORDS]
            uncommon = np.flatnonzero(~common[at])
            cuts = np.searchsorted(uncommon, [*starts, len(flat)])
            sums = np.add.reduceat(counted, starts), np.add.reduceat(scores, starts)
            for text, a, b, base, score in zip(texts, cuts, cuts[1:], *sums):
                rare = Counter(flat[i] for i in uncommon[a:b].tolist())
                yield len(text), len(text) - rare.total(), base, score, list(rare), list(rare.values())

        for batch in batches:
            rows, texts, size = [], [], 0
            for text in batch.column(1):
                texts.append(tokens(text.as_py()))
                size += len(texts[-1])
                if size > CHUNK:
                    rows += settle(texts)
                    texts, size = [], 0
            if texts:
                rows += settle(texts)
            if rows:
                types = [pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.list_(pa.binary()), pa.list_(pa.int32())]
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), *columns], ["doc_id", "n_tokens", "n_known", "base", "score", "words", "times"]
                )

    return run


def score_texts(docs: DataFrame, model: WordModel, counts: DataFrame) -> DataFrame:
    """Log10 probability of every text: ``doc_id, n_tokens, n_known, train_tokens, base_score, score``.

    ``base_score`` is that of single words by their smoothed counts, ``score``
    that of the model; ``n_known`` counts the tokens that occur in the training
    texts. A null or empty text consists of its end only. Texts of any length are
    scored whole; every row needs a doc_id of its own; other columns are ignored.

    Common words are counted in the tasks that score; the counts of rare words are
    joined from ``counts``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    scored = saved(_text_bytes(docs).mapInArrow(_score(shared), _SCORED), "scored")
    rare = scored.select("doc_id", F.explode(F.arrays_zip("words", "times")).alias("r"))
    rare = rare.select("doc_id", F.col("r.words").alias("word"), F.col("r.times").alias("times"))
    counted = F.coalesce("n", F.lit(0))
    sums = (
        rare.join(counts.where(F.col("n") * COMMON_WORDS < model.total), "word", "left")
        .groupBy(F.col("doc_id").alias("owner"))
        .agg(
            F.sum(F.col("times") * F.log10(counted + 0.5)).alias("rare_log"),
            F.sum(F.when(counted > 0, F.col("times")).otherwise(0)).alias("rare_known"),
        )
    )
    spread = math.log10(model.total + 0.5 * (model.distinct + 1))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    return scored.join(sums, F.col("doc_id") == F.col("owner"), "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.total).cast("long").alias("train_tokens"),
        (F.col("base") + rare_log - F.col("n_tokens") * spread).alias("base_score"),
        (F.col("score") + rare_log).alias("score"),
    )


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-probabilities of every row of ``documents``; a fifth of the rows is held out from training."""
    docs = read_table(ready(spark), tables_dir, "documents")
    out = held_out(F.col("doc_id"), 5, 1)
    learned = docs.where(~out)
    counts = count_words(learned)
    return score_texts(docs, train(learned, counts), counts).withColumn("held_out", out).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )
