"""Benchmark decontamination: finds passages of test items in documents through a positional index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm.urls import lower_ascii
from rillet.llm.work import ready, saved, sized
from rillet.session import read_table

WINDOW_WORDS = 10

# Of each window so many of its rarest words are looked up in the index.
RAREST = 3

# How far a word may stand from its place in a window for a proximity match.
SLACK = 2

# Postings are looked up by stretches of 2^6 words.
STRETCH_BITS = 6

# Windows are wide rows, so fewer of them than of others may be broadcast.
WINDOWS_TO_BROADCAST = 200_000


def word_list(text: Column) -> Column:
    """Words of ASCII letters and digits, in lower case, and all characters beyond ASCII."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def item_windows(items: DataFrame, words: int = WINDOW_WORDS) -> DataFrame:
    """Every different run of ``words`` words in the items: ``window, phrase, items``, as a written table.

    A shorter item is one run; an item without words has none. ``window`` numbers
    the runs; ``items`` lists the ids, as text, of the items with that run.
    """
    split = items.select(F.col("item_id").cast("string"), word_list(F.col("text")).alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("all") - (words - 1), F.lit(1)))
    runs = split.select("item_id", F.explode(F.transform(starts, lambda i: F.slice("all", i, words))).alias("phrase"))
    found = runs.groupBy("phrase").agg(F.collect_set("item_id").alias("items"))
    return saved(found.select(F.monotonically_increasing_id().alias("window"), "phrase", "items"), "windows")


def rarest_words(windows: DataFrame, counts: DataFrame, rarest: int = RAREST) -> DataFrame:
    """``window, anchors``: each window's rarest words, with their places. Windows with a word that no document has go."""
    placed = windows.select("window", F.posexplode("phrase").alias("at", "term"))
    return (
        placed.join(counts, "term", "left")
        .groupBy("window")
        .agg(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "term"))).alias("ranked"))
        .where(F.col("ranked")[0]["n"] > 0)
        .select("window", F.slice("ranked", 1, rarest).alias("anchors"))
    )


def build_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings ``term, doc_id, at`` (word numbers from 0) of the given terms, as a written table."""
    words = docs.select("doc_id", F.posexplode(word_list(F.col("text"))).alias("at", "term"))
    return saved(words.join(sized(terms), "term").select("term", "doc_id", "at"), "postings")


def proximity_matches(index: DataFrame, anchored: DataFrame, slack: int = SLACK) -> DataFrame:
    """Places ``doc_id, start, window`` where the rarest words of a window stand near their places.

    Starts from the postings of each window's rarest word, shifted to where the
    window would begin, and intersects them with the shifted postings of the next
    rarest ones; each may be off by up to ``slack`` words. Postings meet by document,
    word and stretch of text, so only places at the edge of a stretch are looked up twice.
    """
    anchored = sized(anchored, WINDOWS_TO_BROADCAST)
    first = F.col("anchors")[0]
    found = index.join(anchored.withColumn("term", first["term"]), "term").select(
        "doc_id", (F.col("at") - first["at"]).alias("start"), "window"
    )
    stretches = index.withColumn("stretch", F.shiftright("at", STRETCH_BITS))
    for k in range(1, RAREST):
        anchor = F.get("anchors", F.lit(k))
        wanted = found.join(anchored, "window").select(
            *found.columns, anchor["term"].alias("term"), (F.col("start") + anchor["at"]).alias("place")
        )
        edges = F.array(*(F.shiftright(F.col("place") + d, STRETCH_BITS) for d in (-slack, slack)))
        spread = wanted.where(F.col("term").isNotNull()).withColumn("stretch", F.explode(F.array_distinct(edges)))
        near = F.abs(F.col("at") - F.col("place")) <= slack
        joined = spread.alias("s").join(
            stretches.alias("i"),
            (F.col("s.doc_id") == F.col("i.doc_id"))
            & (F.col("s.term") == F.col("i.term"))
            & (F.col("s.stretch") == F.col("i.stretch"))
            & near,
            "left_semi",
        )
        found = wanted.where(F.col("term").isNull()).select(*found.columns).unionByName(
            joined.select(*found.columns).distinct()
        )
    return found


def find_benchmark_text(
    docs: DataFrame, items: DataFrame, words: int = WINDOW_WORDS, slack: int = SLACK
) -> DataFrame:
    """How much of each document comes from benchmark items.

    Returns ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated, n_near``
    for every document. A window is a run of ``words`` words of an item, or a
    shorter item as a whole. Words inside any occurrence of a window are hit;
    ``n_items`` counts the items with such windows and ``items_sha256`` digests
    their ids, sorted as text and joined by commas. ``n_near`` counts the places
    where only the rarest words of a window stand together, at most ``slack``
    words off.

    The index holds the positions of the words that are rarest in the windows,
    counted over all documents. Documents with matches there are compared word by
    word. Null texts have no words; items without an id hit words but aren't
    counted; an item that comes twice counts once. Documents need a doc_id each;
    rows without one have no matches. Other columns are ignored.
    """
    windows = item_windows(items, words)
    terms = saved(windows.select(F.explode("phrase").alias("term")).distinct(), "terms")
    said = docs.select(F.explode(word_list(F.col("text"))).alias("term"))
    counts = saved(said.join(sized(terms), "term").groupBy("term").agg(F.count("*").alias("n")), "term-counts")
    anchored = saved(rarest_words(windows, counts), "anchors")
    anchors = saved(anchored.select(F.explode("anchors.term").alias("term")).distinct(), "anchor-terms")
    index = build_index(docs.where(F.col("doc_id").isNotNull()), anchors)
    near = saved(proximity_matches(index, anchored, slack), "matches")

    suspects = saved(near.select("doc_id").distinct(), "suspects")
    known = near.join(sized(windows, WINDOWS_TO_BROADCAST), "window")
    places = known.groupBy("doc_id").agg(F.collect_list(F.struct("start", "phrase", "items")).alias("places"))
    compared = (
        docs.join(sized(suspects), "doc_id", "left_semi")
        .select("doc_id", word_list(F.col("text")).alias("said"))
        .join(places, "doc_id")
        .select(
            "doc_id",
            F.size("places").alias("tried"),
            F.filter(
                "places",
                lambda p: (p["start"] >= 0)
                & (F.slice("said", F.greatest(p["start"], F.lit(0)) + 1, F.size(p["phrase"])) == p["phrase"]),
            ).alias("exact"),
        )
    )
    covered = F.flatten(
        F.transform("exact", lambda p: F.sequence(p["start"], p["start"] + F.size(p["phrase"]) - 1))
    )
    hits = compared.select(
        F.col("doc_id").alias("owner"),
        F.size(F.array_distinct(covered)).cast("long").alias("hit"),
        F.array_sort(F.array_distinct(F.flatten("exact.items"))).alias("found"),
        (F.col("tried") - F.size("exact")).cast("long").alias("near"),
    )
    sizes = docs.select("doc_id", F.size(word_list(F.col("text"))).cast("long").alias("n_words"))
    n_hit, found = F.coalesce("hit", F.lit(0)), F.coalesce("found", F.array().cast("array<string>"))
    return sizes.join(hits, F.col("doc_id") == F.col("owner"), "left").select(
        "doc_id",
        "n_words",
        n_hit.cast("long").alias("n_hit"),
        F.size(found).cast("long").alias("n_items"),
        F.sha2(F.array_join(found, ",").cast("binary"), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        F.coalesce("near", F.lit(0)).cast("long").alias("n_near"),
    )


def document_benchmark_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every row of ``documents``."""
    docs = read_table(ready(spark), tables_dir, "documents")
    return find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
