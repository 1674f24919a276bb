"""Language of a text as a mixture: shares of languages fitted by expectation-maximisation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.work import ready
from rillet.session import read_table

# The model learns from about this many texts of each language, chosen by a hash of doc_id.
TEXTS_PER_LANGUAGE = 1500

BUCKETS = 1 << 16  # hashed character trigrams
SEGMENT = 32  # characters that count as one draw from one language
ROUNDS = 12  # of expectation-maximisation
CHUNK_CHARS = 500_000

UNDETERMINED = "und"


def trigram_buckets(text: str) -> np.ndarray:
    """The bucket of the trigram that ends at each character, in lower case.

    Whatever is no letter counts as one blank.
    """
    lowered = text.lower()
    points = np.frombuffer(lowered.encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = _letters()[points]
    points = np.where(letters, points, 32).astype(np.uint32)
    before = np.concatenate([[np.uint32(32)], points[:-1]])
    earlier = np.concatenate([[np.uint32(32)], before[:-1]])
    mixed = points * np.uint32(0x9E3779B1) ^ before * np.uint32(0x85EBCA77) ^ earlier * np.uint32(0xC2B2AE3D)
    return ((mixed ^ mixed >> np.uint32(15)) * np.uint32(0x2C1B3C6D) >> np.uint32(16)).astype(np.int64)


_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Which code points are letters."""
    if not _LETTERS:
        _LETTERS.append(np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000))
    return _LETTERS[0]


class MixtureModel:
    """Trigram likelihoods per language, and the mixture that explains a text best."""

    def __init__(self, languages: list[str], counts: np.ndarray):
        self.languages = languages
        smoothed = counts + 0.1
        self.logs = np.log(smoothed / smoothed.sum(axis=0)).astype(np.float32)  # bucket, language

    def segments(self, text: str) -> np.ndarray:
        """Log-likelihood of each stretch of SEGMENT characters under each language."""
        logs = self.logs[trigram_buckets(text)]
        return np.add.reduceat(logs, np.arange(0, len(logs), SEGMENT), axis=0, dtype=np.float64)

    def shares(self, segments: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Language shares of every text; ``starts`` are the texts' first rows in ``segments``.

        Starts from all languages and leaves out the one with the smallest share
        as long as the likelihood, less half the log of the text's length for each
        language, doesn't fall.
        """
        texts, count = len(starts), len(self.languages)
        owner = np.repeat(np.arange(texts), np.diff(np.append(starts, len(segments))))
        top = segments.max(axis=1)
        likely = np.exp(segments - top[:, None])
        price = 0.5 * np.log(np.bincount(owner, minlength=texts) + 1.0)

        def fit(allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            shares = allowed / allowed.sum(axis=1, keepdims=True)
            for _ in range(ROUNDS):
                joint = likely * shares[owner]
                total = joint.sum(axis=1, keepdims=True)
                # A stretch that none of the allowed languages explains says nothing about them.
                joint = np.where(total > 0, joint / np.maximum(total, 1e-300), shares[owner])
                shares = np.add.reduceat(joint, starts, axis=0)
                shares /= shares.sum(axis=1, keepdims=True)
            total = np.maximum((likely * shares[owner]).sum(axis=1), 1e-300)
            return shares, np.add.reduceat(np.log(total) + top, starts) - price * allowed.sum(axis=1)

        allowed = np.ones((texts, count))
        shares, score = fit(allowed)
        for _ in range(count - 1):
            fewer = allowed.copy()
            fewer[np.arange(texts), np.where(allowed > 0, shares, np.inf).argmin(axis=1)] = 0
            fewer[fewer.sum(axis=1) == 0] = allowed[fewer.sum(axis=1) == 0]
            new_shares, new_score = fit(fewer)
            better = (new_score >= score) & (fewer.sum(axis=1) < allowed.sum(axis=1))
            if not better.any():
                break
            allowed[better], shares[better], score[better] = fewer[better], new_shares[better], new_score[better]
        return shares


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> MixtureModel:
    """Learn from ``doc_id, text, lang``; rows without a text or language are passed over.

    Of each language about ``texts_per_language`` whole texts are used. Counts are
    summed on the executors; the driver gets one table of buckets per language.
    """
    known = labelled.select("doc_id", "text", F.col("lang").cast("string")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull()
    )
    sizes = {r.lang: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    counts = np.zeros((BUCKETS, len(languages)))
    if not languages:
        return MixtureModel([], counts)
    rates = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, texts_per_language / n))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    sample = known.where(place < F.element_at(rates, F.col("lang"))).select("text", "lang")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.text, batch.lang):
                if text:
                    totals.setdefault(lang, np.zeros(BUCKETS, np.int64))
                    totals[lang] += np.bincount(trigram_buckets(text), minlength=BUCKETS)
        for lang, total in totals.items():
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": seen, "n": total[seen]})

    summed = sample.mapInPandas(count, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n"))
    table = summed.toPandas()
    counts[table.bucket.to_numpy(), np.searchsorted(languages, table.lang.to_numpy().astype(str))] = table.n.to_numpy()
    return MixtureModel(languages, counts)


def identify(docs: DataFrame, model: MixtureModel) -> DataFrame:
    """The languages of every text: ``doc_id, lang_pred, score, languages``.

    ``languages`` holds each language of the best mixture with its share of the
    text, ``lang_pred`` the one with the largest share and ``score`` that share.
    Texts that are null or have no letter, and all texts if the model has learned
    no language, are ``und`` with score 0 and no languages. Only the text counts;
    repeated rows stay and other columns are ignored.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = model.languages
        for batch in batches:
            best, score, mixtures = [UNDETERMINED] * len(batch), np.zeros(len(batch)), [[] for _ in range(len(batch))]
            rows, parts, size = [], [], 0

            def settle() -> None:
                nonlocal rows, parts, size
                if rows:
                    starts = np.cumsum([0, *map(len, parts)])[:-1]
                    for row, share in zip(rows, model.shares(np.concatenate(parts), starts)):
                        best[row], score[row] = names[int(share.argmax())], min(1.0, float(share.max()))
                        order = np.argsort(-share, kind="stable")
                        mixtures[row] = [{"lang": names[i], "share": float(share[i])} for i in order if share[i] > 0]
                rows, parts, size = [], [], 0

            for row, text in enumerate(batch.text):
                if names and text and any(map(str.isalpha, text)):
                    rows.append(row)
                    parts.append(model.segments(text))
                    size += len(text)
                    if size > CHUNK_CHARS:
                        settle()
            settle()
            yield pd.DataFrame({"doc_id": batch.doc_id, "lang_pred": best, "score": score, "languages": mixtures})

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInPandas(
        run, "doc_id long, lang_pred string, score double, languages array<struct<lang:string,share:double>>"
    )


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """Whether a row is kept from training: the CRC-32 of its id, as text, decides."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every row of ``documents``; a quarter of the rows is held out from training."""
    docs = read_table(ready(spark), tables_dir, "documents")
    out = held_out(F.col("doc_id"), 4, 2)
    found = identify(docs, train(docs.where(~out)))
    return found.select("doc_id", out.alias("held_out"), "lang_pred", "score", "languages")
