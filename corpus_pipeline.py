"""Prepare a text corpus: from raw documents to token ids in five stages.

Each stage takes ``(spark, docs, tables_dir)`` and works on all that the stage before
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import benchmarks, byte_pairs, fingerprints, languages, lines
from rillet.llm.work import ready, saved, sized
from rillet.session import read_table, unique_name

# Shorter lines are taken for headings, list marks and sign-offs.
HEADING_CHARS = 20


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in the one column of ``rejected``."""
    name = unique_name("rejected")
    ids = saved(rejected.toDF(name), "rejected")
    return docs.join(sized(ids), F.col("doc_id") == F.col(name), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out texts of which no language can be told: null texts and texts without a letter."""
    found = languages.identify(docs, languages.train(docs))
    return _without(docs, found.where(F.col("lang_pred") == languages.UNDETERMINED).select("doc_id"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave every line in the first document that has it.

    Lines shorter than HEADING_CHARS recur by nature and stay. Documents
    that lose lines go if every line left is blank or stands in earlier documents too.
    """
    found = lines.drop_repeated_lines(docs, min_chars=HEADING_CHARS)
    left = found.where((F.col("n_removed") == 0) | F.col("has_new"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return left.select(*(changed.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies only the document with the smallest doc_id stays."""
    found = fingerprints.near_copies(docs)
    return _without(docs, found.where(F.col("doc_id") != F.col("component_id")).select("doc_id"))


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with passages of benchmark items."""
    found = benchmarks.find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    return _without(docs, found.where("contaminated").select("doc_id"))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text, as packed 32-bit integers, with a digest of the text they decode to."""
    return byte_pairs.encode_texts(docs, decoded=True).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        "ids",
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", remove_repeated_lines),
    ("SimHash near-dedup", keep_one_of_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result of each is written before the next begins."""
    docs = read_table(ready(spark), tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
