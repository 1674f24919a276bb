import pytest

from conftest import SMALL, assert_matches_sql
from rillet.plans import text as X


def utf16_hash(s):
    """Brute force: fold every UTF-16 code unit with h = 31 h + u mod 2^32, signed."""
    if s is None:
        return None
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def wrap32(x):
    x &= 0xFFFFFFFF
    return x - (1 << 32) if x >= (1 << 31) else x


def py_split(s):
    if s is None:
        return None
    if s == "":
        return [""]
    s = s.rstrip(" ")
    return [] if s == "" else s.split(" ")


# Strings made up for the test: accents, CJK, emoji outside the BMP, tabs, spaces.
ODD_TEXT = ["", " ", "a", "b", "c", "x  y", " x", "x ", "   ", "é ü", "漢字 かな", "🙂 smile", "tab\tsep", None]


@pytest.mark.parametrize("folder", SMALL)
def test_registered_functions_match_brute_force(spark, folder):
    hashes = X.string_hash_code(spark, folder).toPandas().set_index("id")["h"]
    means = X.hash_code_mean(spark, folder).toPandas().set_index("id")["m"]
    phrases = X.read_phrases(spark, folder).toPandas().set_index("id")
    for i, row in phrases.iterrows():
        want_h = None if row["a"] is None else wrap32(utf16_hash(row["a"]) * 12)
        assert (hashes[i] if hashes[i] == hashes[i] else None) == want_h
        if row["a"] is None or row["b"] is None:
            assert means[i] != means[i] or means[i] is None
        else:
            assert means[i] == int((utf16_hash(row["a"]) + utf16_hash(row["b"])) / 2)


@pytest.mark.parametrize("folder", SMALL)
def test_lateral_splits_match_sql(spark, folder):
    assert_matches_sql(X.lateral_split(spark, folder), folder, X.PHRASE_WORDS_SQL)
    assert_matches_sql(X.left_lateral_split(spark, folder), folder, X.PHRASE_WORDS_PADDED_SQL)
