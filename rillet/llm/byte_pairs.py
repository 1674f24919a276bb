"""Byte-level BPE: texts to token ids and back, with a public rank file."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from functools import lru_cache
from struct import pack, unpack

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.work import ready
from rillet.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# Characters handled at a time in a Python worker; one longer text is a chunk of its own.
CHUNK_CHARS = 250_000

# Pieces a worker remembers before it starts its cache anew, and the longest it keeps.
CACHED_PIECES, CACHED_BYTES = 250_000, 64

# --- Finding the pieces of a text ------------------------------------------------
#
# Pieces are contractions ('s 't 're 've 'm 'll 'd), runs of letters, of numbers or of
# other characters, each with the one space before it, and runs of white space. Reading
# a text is a small automaton: every character is a function from state to state. The
# composition of such functions is associative and they form a small closed set, so the
# state before every character comes from a scan over a composition table.

LETTER, NUMBER, OTHER, SPACE, JOINED, LAST, QUOTE2, QUOTE3 = range(8)
"""Kinds of characters. JOINED is a blank just before a non-blank, LAST another white space
there; QUOTE2 and QUOTE3 are apostrophes that could open a contraction of 2 or 3 characters."""

_FRESH, _LETTERS, _NUMBERS, _OTHERS, _SPACES, _PREFIX, _ONE_MORE, _TWO_MORE = range(8)

# Unicode's White_Space property.
WHITE_SPACE = (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)


def _next_state(state: int, kind: int) -> int:
    if kind == LETTER:
        return {_TWO_MORE: _ONE_MORE, _ONE_MORE: _FRESH}.get(state, _LETTERS)
    if kind in (QUOTE2, QUOTE3):
        if state in (_OTHERS, _PREFIX):
            return _OTHERS
        return _ONE_MORE if kind == QUOTE2 else _TWO_MORE
    return {NUMBER: _NUMBERS, OTHER: _OTHERS, SPACE: _SPACES, JOINED: _PREFIX, LAST: _FRESH}[kind]


def _opens(state: int, kind: int) -> bool:
    """Whether a character of this kind starts a piece when read in this state."""
    goes_on = {
        LETTER: (_LETTERS, _PREFIX, _ONE_MORE, _TWO_MORE),
        NUMBER: (_NUMBERS, _PREFIX),
        SPACE: (_SPACES,),
        JOINED: (),
        LAST: (),
    }
    return state not in goes_on.get(kind, (_OTHERS, _PREFIX))


@lru_cache(maxsize=1)
def automaton() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Function number of each symbol, composition table, functions, next states and piece starts.

    Symbols 8 to 15 are the kinds of characters at the start of a text: they act as
    if the state before were fresh.
    """
    steps = [tuple(_next_state(s, k) for s in range(8)) for k in range(8)]
    steps += [(step[_FRESH],) * 8 for step in steps]
    known = {f: i for i, f in enumerate(dict.fromkeys(steps))}
    todo = list(known)
    while todo:
        f = todo.pop()
        for g in steps:
            h = tuple(g[f[s]] for s in range(8))
            if h not in known:
                known[h] = len(known)
                todo.append(h)
    functions = np.array(list(known), np.int64)
    compose = np.array([[known[tuple(g[f])] for g in functions] for f in functions], np.int64)
    starts = np.array([[_opens(s, k) for k in range(8)] + [True] * 8 for s in range(8)])
    return np.array([known[s] for s in steps]), compose, functions, np.array(steps, np.int64).T.copy(), starts


def states_before(symbols: np.ndarray) -> np.ndarray:
    """The automaton's state before every symbol, by a blocked scan of transition functions."""
    number, compose, functions, step, _ = automaton()
    width = max(1, int(len(symbols) ** 0.5) // 4)
    columns = -(-len(symbols) // width)
    padded = np.zeros(width * columns, np.int64)
    padded[: len(symbols)] = symbols
    grid = padded.reshape(columns, width).T.copy()  # one block of the text per column
    whole = number[grid[0]]
    for row in grid[1:]:
        whole = compose.ravel().take(whole * len(functions) + number[row])
    state = np.zeros(columns, np.int64)
    for i, f in enumerate(whole[:-1].tolist()):
        state[i + 1] = functions[f, state[i]]
    out = np.empty_like(grid)
    for i, row in enumerate(grid):
        out[i] = state
        state = step.ravel().take(state * 16 + row)
    return out.T.ravel()[: len(symbols)]


@lru_cache(maxsize=1)
def character_kinds() -> np.ndarray:
    """LETTER, NUMBER, SPACE or OTHER for every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000)
    single_bytes = {bytes([b]): b for b in range(256)}
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER)):
        # The tokenizer library's own character database, so that both agree on new characters.
        matches = tiktoken.Encoding("bytes", pat_str=pattern, mergeable_ranks=single_bytes, special_tokens={})
        found = bytes(matches.encode_ordinary(every)).decode()
        kinds[np.frombuffer(found.encode("utf-32-le"), np.uint32)] = kind
    kinds[list(WHITE_SPACE)] = SPACE
    return kinds


def piece_starts(points: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Whether each code point starts a piece; ``text_starts`` are the first positions of the texts."""
    kinds = character_kinds()[points].astype(np.int64)
    first = np.zeros(len(points) + 1, bool)
    first[text_starts] = True
    first[-1] = True
    # Nothing is seen beyond the end of a text.
    after = np.append(points[1:], 0)
    after[first[1:]] = 0
    second = np.append(after[1:], 0)
    second[first[1:]] = 0
    blank = kinds == SPACE
    ends_run = blank & ~np.append(blank[1:], True) & ~first[1:]
    kinds[ends_run] = np.where(points[ends_run] == 0x20, JOINED, LAST)
    quote = np.flatnonzero(points == ord("'"))
    one, two = after[quote], second[quote]
    kinds[quote[np.isin(one, [ord(c) for c in "stmd"])]] = QUOTE2
    long = np.zeros(len(quote), bool)
    for a, b in ("re", "ve", "ll"):
        long |= (one == ord(a)) & (two == ord(b))
    kinds[quote[long]] = QUOTE3
    symbols = kinds + 8 * first[:-1]
    return automaton()[4].ravel().take(states_before(symbols) * 16 + symbols)


# --- Merging ---------------------------------------------------------------------


class Vocabulary(dict):
    """Ranks of a BPE vocabulary; as a dictionary, a cache from piece to packed token ids."""

    def __init__(self, file: bytes):
        super().__init__()
        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in file.splitlines() if line)}
        tokens = [b""] * (max(self.ranks.values(), default=-1) + 1)
        for token, rank in self.ranks.items():
            tokens[rank] = token
        self.tokens = tokens
        self.apart: dict[bytes, bool] = {}  # whether two neighbouring tokens stay apart
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.begins = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def __missing__(self, piece: bytes) -> bytes:
        rank = self.ranks.get(piece)
        packed = pack("<I", rank) if rank is not None else self._halves(piece) or pack(f"<{len(ids := self.merge(piece))}I", *ids)
        if len(piece) <= CACHED_BYTES:
            if len(self) >= CACHED_PIECES:
                self.clear()
                self.apart.clear()
            self[piece] = packed
        return packed

    def _halves(self, piece: bytes) -> bytes | None:
        """The ids of two cached halves, if a cut near the middle falls between two tokens.

        Tokens are the right ones for a piece exactly if every two neighbours are
        the right ones for their joined bytes, so only the pair at the cut needs a look.
        """
        if not 6 < len(piece) <= CACHED_BYTES:
            return None
        middle = len(piece) // 2
        for cut in (middle, middle + 1, middle - 1, middle + 2, middle - 2):
            left, right = self[piece[:cut]], self[piece[cut:]]
            seam = left[-4:] + right[:4]
            apart = self.apart.get(seam)
            if apart is None:
                pair = [*unpack("<II", seam)]
                apart = self.apart[seam] = self.merge(b"".join(self.tokens[i] for i in pair)) == pair
            if apart:
                return left + right
        return None

    def merge(self, piece: bytes) -> list[int]:
        """Join the neighbours of lowest rank, the leftmost first, until no join is in the vocabulary."""
        if len(piece) > 100:
            return self._merge_long(piece)
        ranks, none = self.ranks, 1 << 40
        parts = [piece[i : i + 1] for i in range(len(piece))]
        joins = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while joins and (best := min(joins)) < none:
            i = joins.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joins[i]
            if i < len(joins):
                joins[i] = ranks.get(parts[i] + parts[i + 1], none)
            if i:
                joins[i - 1] = ranks.get(parts[i - 1] + parts[i], none)
        return [ranks[p] for p in parts]

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same joins from a heap, in time n log n for pieces of any length."""
        ranks, n = self.ranks, len(piece)
        end, left = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(r, i, i + 2) for i in range(n - 1) if (r := ranks.get(piece[i : i + 2])) is not None]
        heapq.heapify(heap)
        while heap:
            _, i, stop = heapq.heappop(heap)
            middle = end[i]
            if not middle or middle >= n or end[middle] != stop:
                continue  # one of the two has been joined meanwhile
            end[i], end[middle] = stop, 0
            if stop < n:
                left[stop] = i
                if (r := ranks.get(piece[i : end[stop]])) is not None:
                    heapq.heappush(heap, (r, i, end[stop]))
            if i and (r := ranks.get(piece[left[i] : stop])) is not None:
                heapq.heappush(heap, (r, left[i], stop))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return ids

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Packed token ids and packed end offsets (in bytes of the text) for every text."""
        points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        if not len(points):
            yield from ((b"", b"") for _ in texts)
            return
        raw = "".join(texts).encode("utf-8", "surrogatepass")
        chars = np.cumsum([0, *map(len, texts)])
        starts = np.flatnonzero(piece_starts(points, chars[:-1][np.diff(chars) > 0]))
        if len(raw) == len(points):
            offsets, text_offsets = starts, chars
        else:
            wide = np.zeros(len(points) + 1, np.int64)
            np.cumsum(1 + (points > 0x7F) + (points > 0x7FF) + (points > 0xFFFF).astype(np.int64), out=wide[1:])
            offsets, text_offsets = wide[starts], wide[chars]
        cuts = [*offsets.tolist(), len(raw)]
        packed = [self[raw[a:b]] for a, b in zip(cuts, cuts[1:])]
        first = np.searchsorted(starts, chars).tolist()
        for i, j, size in zip(first, first[1:], np.diff(text_offsets)):
            ids = b"".join(packed[i:j]) if size else b""
            ends = np.cumsum(self.sizes[np.frombuffer(ids, "<u4")])
            yield ids, ends.astype("<u4").tobytes()

    def decode(self, ids: bytes, ends: bytes) -> bytes:
        """The bytes of packed ids, each token copied to the place its end offset names."""
        tokens, stops = np.frombuffer(ids, "<u4"), np.frombuffer(ends, "<u4").astype(np.int64)
        sizes = self.sizes[tokens]
        shift = np.repeat(self.begins[tokens] - (stops - sizes), sizes)
        return self.bytes[shift + np.arange(len(shift))].tobytes()


@lru_cache(maxsize=2)
def _vocabulary(file: bytes) -> Vocabulary:
    return Vocabulary(file)


# --- Spark -----------------------------------------------------------------------


def _read_ranks(folder: str | None, name: str) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _chunks(texts: list[str]) -> Iterator[list[str]]:
    chunk, size = [], 0
    for text in texts:
        if chunk and size + len(text) > CHUNK_CHARS:
            yield chunk
            chunk, size = [], 0
        chunk.append(text)
        size += len(text)
    if chunk:
        yield chunk


def encode_texts(
    docs: DataFrame, folder: str | None = None, rank_file: str = RANK_FILE, decoded: bool = False
) -> DataFrame:
    """Token ids of every text: ``doc_id, ids, ends``, and with ``decoded`` the bytes they decode to.

    ``ids`` holds the ids as packed little-endian unsigned 32-bit integers,
    ``ends`` in the same form where each token ends in the text's UTF-8 bytes.
    Special tokens are ordinary text. A null or empty text has empty ids and
    ends; texts of any length are encoded whole; repeated rows stay; columns other
    than doc_id and text are ignored. ``folder`` holds the rank file and defaults
    to the environment variable TOKENIZER_DIR on the machine that plans the job.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(_read_ranks(folder, rank_file))
    names = ["doc_id", "ids", "ends", "decoded"][: 3 + decoded]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            at = 0
            for texts in _chunks([t or "" for t in batch.column(1).to_pylist()]):
                pairs = list(vocabulary.encode(texts))
                columns = [*zip(*pairs)] + [[vocabulary.decode(*pair) for pair in pairs]] * decoded
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(texts)), *(pa.array(c, pa.binary()) for c in columns)], names
                )
                at += len(texts)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, " + ", ".join(f"{name} binary" for name in names[1:])
    )


def decode_ids(encoded: DataFrame, folder: str | None = None, rank_file: str = RANK_FILE) -> DataFrame:
    """The text bytes of :func:`encode_texts`' rows: ``doc_id, ids, decoded``."""
    ranks = encoded.sparkSession.sparkContext.broadcast(_read_ranks(folder, rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = _vocabulary(ranks.value)
        for batch in batches:
            pairs = zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())
            decoded = pa.array([vocabulary.decode(ids, ends) for ids, ends in pairs], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), decoded], ["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids", "ends").mapInArrow(run, "doc_id long, ids binary, decoded binary")


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded bytes for every document."""
    return token_digests(read_table(ready(spark), tables_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    """Encode and decode every text: ``doc_id, n_tokens, ids_sha256, decoded_sha256``."""
    return encode_texts(docs, decoded=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
