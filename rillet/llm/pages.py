"""Main text of web pages: a recurrent network labels every block of a page as content or not."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from os.path import commonprefix
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.work import ready
from rillet.session import read_table

# The network learns from about this many pages, chosen by a hash of page_id.
TRAINING_PAGES = 400

PATH_SIZE, WORD_SIZE, SHAPE, HIDDEN = 256, 32, 5, 16
WIDTH = PATH_SIZE + WORD_SIZE + SHAPE
STEPS, BATCH, LEARNING_RATE = 700, 24, 0.01
PART = 40  # blocks of a page that are learned from at a time

INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Their text is never shown.
SILENT = frozenset("script style noscript template svg iframe object textarea".split())

# A comment; a declaration or another tag without a name; a tag's name.
_TAG = re.compile(r"<(?:(!--)|([!?]|/(?![a-zA-Z]))|(/?)([a-zA-Z][^\s/>]*))")
_ATTRIBUTE = re.compile(r"""[\s/]*([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*))?)?""")

# Of very deep paths only the outermost and innermost elements count.
OUTER, INNER = 8, 24


class Block(NamedTuple):
    """A block of text, the marks on its path and the share of the text that is linked."""

    path: tuple[str, ...]
    text: str
    linked: float = 0.0


def _after(source: str, end: str, at: int) -> int:
    """The place behind the next ``end``, or the end of the page."""
    found = source.find(end, at)
    return len(source) if found < 0 else found + len(end)


def blocks(source: str) -> list[Block]:
    """The page's blocks of text in page order.

    Marks are the names, classes, ids and roles of the elements around a block.
    Markup inside a line of text doesn't end a block; a line break counts as white
    space. Unclosed elements end with the one around them. Every character is read
    once or twice, however broken the markup is.
    """
    found: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = []
    still_open: Counter[str] = Counter()
    text: list[str] = []
    at = linked = 0
    in_link = False

    def add(piece: str) -> None:
        nonlocal linked
        text.append(piece)
        linked += len(piece) * in_link

    def close() -> None:
        nonlocal linked
        if text:
            whole = "".join(text)
            if line := " ".join(html.unescape(whole).split()):
                around = stack if len(stack) <= OUTER + INNER else stack[:OUTER] + stack[-INNER:]
                found.append(Block(tuple(m for _, marks in around for m in marks), line, linked / len(whole)))
            text.clear()
            linked = 0

    while tag := _TAG.search(source, at):
        add(source[at : tag.start()])
        at = tag.end()
        if tag[1] or tag[2]:
            at = _after(source, "-->" if tag[1] else ">", at)
            continue
        name, names = tag[4].lower(), []
        while attribute := _ATTRIBUTE.match(source, at):
            at = attribute.end()
            if (key := attribute[1].lower()) in ("class", "id", "role"):
                value = attribute[2] or attribute[3] or attribute[4] or ""
                names += [f"{key}={word}" for word in value.lower().split()]
        at = _after(source, ">", at)
        if name in INLINE:
            if name == "a":
                in_link = not tag[3]
            elif name in ("br", "img"):
                add(" ")
            continue
        close()
        if tag[3]:
            while still_open[name]:  # whatever is open inside ends too
                last = stack.pop()[0]
                still_open[last] -= 1
                if last == name:
                    break
        elif name in SILENT:
            end = re.compile(rf"</{re.escape(name)}(?=[\s/>])", re.I).search(source, at)
            at = _after(source, ">", end.end()) if end else len(source)
        elif name not in VOID:
            if name in ("p", "li", "dt", "dd", "tr", "td", "th", "option") and stack and stack[-1][0] == name:
                stack.pop()
                still_open[name] -= 1
            stack.append((name, (name, *names)))
            still_open[name] += 1
    add(source[at:])
    close()
    return _unwrapped(found)


def _unwrapped(page: list[Block]) -> list[Block]:
    """The page without marks of clutter that stand around all of it, such as one form: they tell nothing."""
    body = [b.path for b in page if "head" not in b.path]
    around = commonprefix(body) if len(body) > 1 else ()
    if not any(m in CLUTTER for m in around):
        return page
    rest = tuple(m for m in around if m not in CLUTTER)
    return [b if "head" in b.path else b._replace(path=rest + b.path[len(around) :]) for b in page]


# --- Labels to learn from ----------------------------------------------------------

CONTENT = ("article", "main", "role=main", "class=content", "id=content", "class=article", "class=post", "class=entry-content")
CLUTTER = (
    "nav", "header", "footer", "aside", "form", "head", "menu", "button", "dialog", "role=navigation", "role=banner",
    "class=ad", "class=ads", "class=advert", "class=banner", "class=sidebar", "class=menu", "class=nav", "class=header",
    "class=footer", "class=comments", "id=comments", "class=comment", "class=cookie", "class=cookie-notice", "class=notice",
    "class=newsletter", "class=related", "class=share", "class=breadcrumb", "class=popup", "class=promo",
)


def telling_marks(path: tuple[str, ...]) -> bool | None:
    """Whether a block is content, going by well-known names on its path; None if none is there."""
    if any(m in CLUTTER for m in path):
        return False
    return True if any(m in CONTENT for m in path) else None


def _retold(page: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool | None]]:
    """The same page as another site might mark it up, and which of its blocks are content.

    Well-known names are swapped for others of their kind, and some of the clutter
    moves to other places, within the article too.
    """
    content = str(rng.choice(CONTENT))
    swap: dict[str, str] = {}
    out: list[tuple[Block, bool | None]] = []
    moved = []
    for block in page:
        label = telling_marks(block.path)
        marks = tuple(
            swap.setdefault(m, str(rng.choice(CLUTTER))) if m in CLUTTER and m != "head" else content if m in CONTENT else m
            for m in block.path
        )
        if label is False and rng.random() < 0.4:
            names = (str(rng.choice(CLUTTER)), str(rng.choice(["p", "div", "li", "h2", "section"])))
            moved.append((block._replace(path=("html", "body", *([content] if rng.random() < 0.5 else []), *names)), label))
        else:
            out.append((block._replace(path=marks), label))
    for block in moved:
        out.insert(int(rng.integers(0, len(out) + 1)), block)
    return [block for block, _ in out], [label for _, label in out]


def _renamed(page: list[Block], rng: np.random.Generator) -> tuple[list[Block], list[bool | None]]:
    """The same page on a site whose names tell nothing, and which of its blocks are content.

    Telling names become invented ones or plain ``div``s, on some sites those of
    paragraphs too. What is left to learn from are the texts, their links and their neighbours.
    """
    swap: dict[str, tuple[str, ...]] = {"p": ("div",)} if rng.random() < 0.4 else {}

    def plain(mark: str) -> tuple[str, ...]:
        if mark not in swap:
            named = mark not in CONTENT and mark not in CLUTTER and "=" not in mark or mark == "head"
            swap[mark] = (mark,) if named else ("div", f"class=c{rng.integers(10**6)}") if rng.random() < 0.5 else ("div",)
        return swap[mark]

    renamed = [b._replace(path=tuple(m for mark in b.path for m in plain(mark))) for b in page]
    return renamed, [telling_marks(b.path) for b in page]


# --- The network -------------------------------------------------------------------


def features(page: list[Block], language: int = 0) -> np.ndarray:
    """One row per block: hashed path marks, hashed words, and the text's shape: links, sentences and length.

    With another ``language`` the same words have other places, as if they were foreign.
    """
    rows = np.zeros((len(page), WIDTH), np.float32)
    for row, (path, text, linked) in zip(rows, page):
        row[[crc32(m.encode()) % PATH_SIZE for m in path]] = 1
        words = text.encode("utf-8", "surrogatepass").split()
        counts = np.bincount([crc32(w, language) % WORD_SIZE for w in words], minlength=WORD_SIZE)
        row[PATH_SIZE : PATH_SIZE + WORD_SIZE] = counts / max(len(words), 1)
        stops = sum(map(text.count, ".!?;,\u3002\u3001"))
        row[-SHAPE:] = np.log1p(len(words)) / 5, np.log1p(stops) / 3, text[-1] in ".!?\u3002\"'", linked, 1
    return rows


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * (np.tanh(0.5 * x) + 1)


class BlockLabeller:
    """A bidirectional LSTM over a page's blocks with one logit for each."""

    def __init__(self, seed: int = 1):
        rng, size = np.random.default_rng(seed), WIDTH
        self.weights = [
            *(rng.normal(0, 0.1, (size, 4 * HIDDEN)) for _ in range(2)),
            *(rng.normal(0, 0.1, (HIDDEN, 4 * HIDDEN)) for _ in range(2)),
            rng.normal(0, 0.1, 2 * HIDDEN),
        ]
        self.weights = [w.astype(np.float32) for w in self.weights]

    def _read(self, pages: np.ndarray, mask: np.ndarray, way: int) -> tuple[np.ndarray, list]:
        """Hidden states along one direction; padded steps leave the state as it is."""
        inputs, hidden_weights = pages @ self.weights[way], self.weights[2 + way]
        hidden = cell = np.zeros((pages.shape[1], HIDDEN), np.float32)
        states, trace = np.zeros((*pages.shape[:2], HIDDEN), np.float32), []
        for t in range(len(pages))[:: 1 - 2 * way]:
            gates = inputs[t] + hidden @ hidden_weights
            i, f, o = (_sigmoid(gates[:, k * HIDDEN : (k + 1) * HIDDEN] + (k == 1)) for k in range(3))
            g = np.tanh(gates[:, 3 * HIDDEN :])
            real = mask[t][:, None]
            before = hidden, cell
            cell = np.where(real, f * cell + i * g, cell)
            hidden = np.where(real, o * np.tanh(cell), hidden)
            trace.append((t, i, f, o, g, cell, *before, real))
            states[t] = hidden
        return states, trace

    def logits(self, pages: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """``pages`` is block number, page, feature; ``mask`` tells blocks from padding."""
        return np.concatenate([self._read(pages, mask, way)[0] for way in (0, 1)], axis=2) @ self.weights[4]

    def gradients(self, pages: np.ndarray, mask: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        runs = [self._read(pages, mask, way) for way in (0, 1)]
        states = np.concatenate([r[0] for r in runs], axis=2)
        error = ((_sigmoid(states @ self.weights[4]) - labels) * mask / mask.sum()).astype(np.float32)
        out: list[np.ndarray] = [np.zeros_like(w) for w in self.weights]
        out[4] = np.einsum("tp,tph->h", error, states)
        for way, (_, trace) in enumerate(runs):
            share = error[:, :, None] * self.weights[4][way * HIDDEN : (way + 1) * HIDDEN]
            d_hidden = d_cell = np.zeros((pages.shape[1], HIDDEN), np.float32)
            slopes = np.zeros((*pages.shape[:2], 4 * HIDDEN), np.float32)
            for t, i, f, o, g, cell, hidden_before, cell_before, real in reversed(trace):
                d_hidden = d_hidden + share[t]
                squashed = np.tanh(cell)
                through = d_cell + d_hidden * o * (1 - squashed**2)
                gates = np.concatenate(
                    [through * g * i * (1 - i), through * cell_before * f * (1 - f), d_hidden * squashed * o * (1 - o), through * i * (1 - g**2)],
                    axis=1,
                )
                slopes[t] = gates * real
                out[2 + way] += hidden_before.T @ slopes[t]
                d_hidden = np.where(real, slopes[t] @ self.weights[2 + way].T, d_hidden)
                d_cell = np.where(real, through * f, d_cell)
            out[way] = pages.reshape(-1, pages.shape[2]).T @ slopes.reshape(-1, 4 * HIDDEN)
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    longest = max(map(len, pages))
    stacked, mask = np.zeros((longest, len(pages), pages[0].shape[1]), np.float32), np.zeros((longest, len(pages)), bool)
    for i, page in enumerate(pages):
        stacked[: len(page), i], mask[: len(page), i] = page, True
    return stacked, mask


def train(pages: DataFrame, training_pages: int = TRAINING_PAGES, seed: int = 1) -> BlockLabeller:
    """Fit a labeller on pages whose markup names their parts.

    About ``training_pages`` pages are read whole, on the executors; each is learned
    from as it is and as other sites might mark it up, with other names or with none
    that tell anything, so that no single name decides. Blocks without a telling name are left out of the loss.
    """
    size = max(pages.count(), 1)
    place = F.pmod(F.xxhash64("page_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = pages.where(place < min(1.0, training_pages / size)).select("page_id", F.coalesce("html", F.lit("")).alias("html"))

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for key, source in zip(batch.page_id, batch.html):
                page, rng = blocks(source), np.random.default_rng([seed, int(key) % (1 << 32)])
                versions = [(page, [telling_marks(b.path) for b in page]), *(way(page, rng) for way in (_retold, _retold, _renamed, _renamed))]
                for number, (version, known) in enumerate(versions):
                    language = int(rng.integers(1 << 32)) if number > 2 else 0
                    for at in range(0, len(version), PART):  # long pages are learned from in parts
                        part = version[at : at + PART]
                        label = [{True: 1, False: 0, None: -1}[k] for k in known[at : at + PART]]
                        rows.append((int(key), features(part, language).tobytes(), bytes(x + 1 for x in label)))
            yield pd.DataFrame(rows, columns=["page_id", "features", "labels"])

    found = sample.mapInPandas(prepare, "page_id long, features binary, labels binary").toPandas()
    found = found.sort_values(["page_id", "features"])
    inputs = [np.frombuffer(x, np.float32).reshape(-1, WIDTH) for x in found.features]
    labels = [np.frombuffer(x, np.uint8).astype(np.int64) - 1 for x in found.labels]
    model, rng = BlockLabeller(seed), np.random.default_rng(seed)
    if not inputs:
        return model
    mean, square = ([np.zeros_like(w) for w in model.weights] for _ in range(2))
    for step in range(1, STEPS + 1):
        chosen = rng.integers(0, len(inputs), BATCH)
        stacked, mask = _padded([inputs[i] for i in chosen])
        wanted = np.zeros(mask.shape)
        known = mask.copy()
        for column, i in enumerate(chosen):
            wanted[: len(labels[i]), column] = labels[i] == 1
            known[: len(labels[i]), column] = labels[i] >= 0
        if not known.any():
            continue
        gradients = model.gradients(stacked, mask, np.where(known, wanted, _sigmoid(model.logits(stacked, mask))))
        for weight, gradient, m, s in zip(model.weights, gradients, mean, square):
            m += 0.1 * (gradient - m)
            s += 0.01 * (gradient**2 - s)
            weight -= LEARNING_RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-8)
    return model


def extract_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """The article of every page: ``page_id, url, text``.

    Blocks that the network labels as content are joined in page order by line
    feeds, with character references decoded and white space in a block turned
    into single spaces. Null or empty html, and a page without content, give an
    empty text. Repeated rows stay, pages of any length are read whole, and other
    columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [blocks(source or "") for source in batch.html]
            texts = [""] * len(batch)
            order = sorted((i for i, page in enumerate(found) if page), key=lambda i: len(found[i]))
            for at in range(0, len(order), 64):  # pages of like length together
                chosen = order[at : at + 64]
                stacked, mask = _padded([features(found[i]) for i in chosen])
                content = model.logits(stacked, mask) > 0
                for column, i in enumerate(chosen):
                    texts[i] = "\n".join(block.text for block, keep in zip(found[i], content[:, column]) if keep)
            yield pd.DataFrame({"page_id": batch.page_id, "url": batch.url, "text": texts})

    return pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.col("html").cast("string")).mapInPandas(
        run, "page_id long, url string, text string"
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every row of ``pages`` and its length in characters."""
    pages = read_table(ready(spark), tables_dir, "pages")
    return extract_text(pages, train(pages)).withColumn("n_chars", F.length("text").cast("long"))
