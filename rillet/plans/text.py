"""Jobs over ``phrases`` (id, a, b): string hashes and word splitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.strings import register_string_functions, word_rows
from rillet.session import prepare, read_table


def read_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "phrases")


def string_hash_code(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and h = the 32-bit string hash of a times 12, through the SQL-registered function."""
    prepare(spark)
    register_string_functions(spark)
    return read_phrases(spark, tables_dir).select("id", F.call_function("string_hash_code", F.col("a")).alias("h"))


def hash_code_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """id and m = (hash(a) + hash(b)) / 2 in 64 bits, through the SQL-registered function."""
    prepare(spark)
    register_string_functions(spark)
    return read_phrases(spark, tables_dir).select(
        "id", F.call_function("hash_code_mean", F.col("a"), F.col("b")).alias("m")
    )


def lateral_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (id, word, length) row per space-separated token of a."""
    prepare(spark)
    return read_phrases(spark, tables_dir).select("id", word_rows(F.col("a")))


def left_lateral_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As lateral_split, plus (id, NULL, NULL) for phrases yielding no token."""
    prepare(spark)
    return read_phrases(spark, tables_dir).select("id", word_rows(F.col("a"), outer=True))


# Reference SQL (DuckDB) for tests.
_TOKENS = """CASE WHEN a = '' THEN [''] WHEN rtrim(a, ' ') = '' THEN []
     ELSE string_split(rtrim(a, ' '), ' ') END"""
PHRASE_WORDS_SQL = f"""
SELECT id, word, length(word)::INT AS length
FROM (SELECT id, unnest({_TOKENS}) AS word FROM phrases WHERE a IS NOT NULL)
"""
PHRASE_WORDS_PADDED_SQL = f"""
SELECT id, word, length(word)::INT AS length
FROM (SELECT id, unnest({_TOKENS}) AS word FROM phrases WHERE a IS NOT NULL)
UNION ALL
SELECT id, NULL, NULL FROM phrases WHERE a IS NULL OR (a <> '' AND rtrim(a, ' ') = '')
"""
