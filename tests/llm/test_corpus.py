"""Corpus operators against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from conftest import tables
from rillet.llm import benchmarks, byte_pairs, fingerprints, languages, nearest, pages, passages, urls, word_model
from rillet.llm.components import connected_components
from rillet.llm.work import ready

WORDS = {
    "en": "the of and to in is that with reading water morning under station letter people answer".split(),
    "de": "der die und zu ist das mit lesen wasser morgen unter bahnhof brief leute antwort für größe".split(),
}


def sentence(rng, lang, n):
    return " ".join(rng.choices(WORDS[lang], k=n)).capitalize() + "."


def make_texts():
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, rng.choice(["en", "en", "de"]), rng.randint(5, 25)) for _ in range(rng.randint(1, 5))) for _ in range(40)]
    texts += [None, "", " \n ", "Un.", "12 34 !!", "x" * 3000, "日本語 🙂 don't we'll  it's\t\n\n end  ", texts[0], texts[0] + " More", texts[1].replace("the", "thee", 1)]
    texts += [texts[2][:120] + "?", "word " * 4000, texts[3] + "\n" + texts[4]]
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    """doc_id, text and lang, with extra columns whose names the operators use themselves."""
    ready(spark)
    rows = [(i, t, "de" if t and " der " in t else "en", 1, "x", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, owner int, row string, component_id int").repartition(3)


@pytest.fixture(scope="module")
def no_docs(docs):
    return docs.limit(0)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


@pytest.mark.parametrize("crowd", [20_000, 2])
def test_repeated_passages(docs, no_docs, monkeypatch, crowd):
    monkeypatch.setattr(passages, "CROWD", crowd)
    got, first = by_id(passages.cut_repeated_passages(docs)), {}
    for i, text in enumerate(t.encode() if t else b"" for t in TEXTS):
        gone = bytearray(len(text))
        for at in range(len(text) - 49):
            if first.setdefault(text[at : at + 50], i) < i:
                gone[at : at + 50] = b"\1" * 50
        kept = bytes(c for c, g in zip(text, gone) if not g)
        assert (got[i].n_bytes, got[i].n_removed, bytes(got[i].kept)) == (len(text), sum(gone), kept)
        assert got[i].n_spans == sum(1 for run in bytes(gone).split(b"\0") if run)
    assert passages.cut_repeated_passages(no_docs).count() == 0


def test_byte_pairs(docs, no_docs):
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    ranks = byte_pairs.Vocabulary(byte_pairs._read_ranks(None, byte_pairs.RANK_FILE)).ranks
    public = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
    encoded = byte_pairs.encode_texts(docs)
    got, back = by_id(encoded), by_id(byte_pairs.decode_ids(encoded))
    for i, text in enumerate(TEXTS):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == public.encode_ordinary(text or "")
        assert bytes(back[i].decoded) == (text or "").encode()
    assert byte_pairs.encode_texts(no_docs).count() == 0


def test_piece_boundaries_on_random_text():
    pattern = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
    vocabulary = byte_pairs.Vocabulary(byte_pairs._read_ranks(None, byte_pairs.RANK_FILE))
    public = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=vocabulary.ranks, special_tokens={})
    rng = random.Random(1)
    marks = ["a", "S", "'", "'s", "'re", "'l", "re", " ", "  ", "\n", "\t", " ", "1", "२", "!", "é", "漢", "😀", "́", "\x1c"]
    for _ in range(300):
        texts = ["".join(rng.choices(marks, k=rng.randint(0, 12))) for _ in range(6)]
        for text, (ids, _) in zip(texts, vocabulary.encode(texts)):
            assert np.frombuffer(ids, "<u4").tolist() == public.encode_ordinary(text)


def test_near_copies(docs, no_docs):
    def fingerprint(text):
        words = text.lower().encode().split() if text else []
        hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for _ in TEXTS:
        for i, a in enumerate(prints):
            group[i] = min(group[j] for j, b in enumerate(prints) if (a ^ b).bit_count() <= 3)
    got = by_id(fingerprints.near_copies(docs))
    assert [(got[i].fingerprint, got[i].component_id) for i in range(len(TEXTS))] == [(f"{p:016x}", g) for p, g in zip(prints, group)]
    assert fingerprints.near_copies(no_docs).count() == 0


def test_bit_planes_agree_with_counted_bits():
    rng = np.random.default_rng(3)
    bits = rng.integers(0, 1 << 63, 150).astype(np.uint64)
    bits[50:100] = bits[:50] ^ np.left_shift(np.uint64(1), rng.integers(0, 60, 50).astype(np.uint64)) * np.uint64(5)
    for radius in (1, 2, 3, 5):
        near = fingerprints.near_rows(bits, radius, 40, 64)
        assert (near == (np.bitwise_count(bits[40:104, None] ^ bits[None, :]) <= radius)).all()


def test_blocks_without_near_rows_are_abandoned(monkeypatch):
    found, compare = [], fingerprints.open_blocks
    monkeypatch.setattr(fingerprints, "open_blocks", lambda *a: found.append(compare(*a)) or found[-1])
    bits = np.random.default_rng(5).integers(0, 1 << 63, 640).astype(np.uint64)
    assert fingerprints.near_rows(bits, 3, 0, 64).sum() == 64
    bits[200] = bits[3] ^ np.uint64(1)
    assert fingerprints.near_rows(bits, 3, 0, 64).sum() == 65
    (none, _, planes), (one, _, _) = found
    assert list(none) == [] and planes < 64 and list(one) == [3]


def test_components(spark):
    rng = random.Random(2)
    edges = [(rng.randrange(120), rng.randrange(120)) for _ in range(70)] + [(i, i + 1) for i in range(200, 230)] + [(5, 5), (None, 3)]
    low = {n: n for e in edges if None not in e and e[0] != e[1] for n in e}
    for _ in range(40):
        for a, b in edges:
            if a in low and b in low:
                low[a] = low[b] = min(low[a], low[b])
    got = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r.node: r.component for r in got if r.node != r.component} == {n: c for n, c in low.items() if n != c}


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def near(a, b):
    a, b = sorted((a.split(" "), b.split(" ")), key=len)
    numbers = [re.findall("[0-9]+", " ".join(x)) for x in (a, b)]
    allowed = min(len(a) // 20, 3)
    return len(b) - len(a) <= allowed and numbers[0] == numbers[1] and distance(a, b) <= allowed


def test_benchmark_text(spark, docs, no_docs):
    items = [(1, TEXTS[5]), (2, "Der Die"), (3, None), (4, " ".join((TEXTS[6] + " " + TEXTS[7]).split()[:30])), (2, "Der Die"), (None, TEXTS[9])]
    find = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    windows = defaultdict(set)
    for item, text in items:
        words = find(text)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i : i + 10])] |= {str(item)} if item else set()
    table = spark.createDataFrame(items, "item_id long, text string")
    got = by_id(benchmarks.find_benchmark_text(docs, table))
    for i, text in enumerate(TEXTS):
        words, hit, found = find(text), set(), set()
        for at in range(len(words)):
            for size in {len(w) for w in windows}:
                if at + size <= len(words) and tuple(words[at : at + size]) in windows:
                    hit |= set(range(at, at + size))
                    found |= windows[tuple(words[at : at + size])]
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[i])[1:6] == (len(words), len(hit), len(found), digest, bool(hit))
    assert benchmarks.find_benchmark_text(no_docs, table).count() == 0
    assert not any(r.contaminated for r in benchmarks.find_benchmark_text(docs, table.limit(0)).collect())


def test_page_texts(spark):
    ready(spark)
    rng = random.Random(8)
    rows = []
    for i in range(60):
        body = [sentence(rng, "en", rng.randint(1, 12)) for _ in range(rng.randint(1, 6))]
        source = f"<title>t</title><nav><li>Home<li>News</nav><div class='ad'>Buy {i}</div><article>" + "".join(f"<p>{b} &amp;  <b>so</b>" for b in body)
        rows.append((i, f"http://x/{i}", source + "</article><!-- <p>no --><script>'<p>no'</script><footer>&copy; us</footer>", "\n".join(b + " & so" for b in body)))
    rows += [(100, None, None, ""), (101, "u", "", ""), (102, "u", "<nav>only</nav>", "")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    model = pages.train(table)
    got = {r.page_id: r.text for r in pages.extract_text(table, model).collect()}
    assert got == {r[0]: r[3] for r in rows}
    assert pages.extract_text(table.limit(0), pages.train(table.limit(0))).count() == 0


def test_broken_markup_is_read_as_browsers_do():
    found = {
        "<p title=it's>One.</p><p>It's two</p>": ["One.", "It's two"],
        '<a href="x"">Link</a> and text<p>more': ["Link and text", "more"],
        "a<!-- <p>b --><?x <b?>c</ d>e<style>p {}</style >f<p <i>g": ["ace", "f", "g"],
        "one<script>two": ["one"],
    }
    for source, texts in found.items():
        assert [b.text for b in pages.blocks(source)] == texts
    for piece in ("<a ", "<div>x", "<div></x>", '<a b="', "<!--", "&amp"):
        started = time.process_time()
        pages.blocks(piece * (500_000 // len(piece)))
        assert time.process_time() - started < 10


def test_pages_of_other_sites(spark):
    """Sites whose names tell nothing; the articles are made up for this test."""
    story = [
        "The river rose slowly in the night, and by the morning the lower fields were under water.",
        "Nobody in the village had seen a flood like this one before, the mayor said on Tuesday.",
        "Help arrived from the towns nearby, with boats, blankets and hot soup for everyone.",
    ]
    menu = "<ul><li><a href='/'>Home</a></li><li><a href='/n'>News</a></li><li><a href='/c'>Contact</a></li></ul>"
    text, end = "".join(f"<p>{line}</p>" for line in story), "<a href='/i'>Imprint</a>"
    layouts = [
        f"<body><div class='topbar'>{menu}</div><div class='story-body'>{text}</div><div class='bottom'>{end}</div>",
        f"<body><div>{menu}</div><div>{text}</div><div>{end}</div>",
        f"<body><form><div>{menu}</div><div class='text'>{text}</div><div>{end}</div></form>",
        f"<body><header>{menu}</header><div>{text}</div><aside>{end}</aside>",
        f"<body><div>{menu}</div>{text.replace('p>', 'div>')}<div>{end}</div>",
    ]
    ready(spark)
    model = pages.train(spark.read.parquet(tables("sf0.01") + "/pages.parquet"))
    table = spark.createDataFrame(list(enumerate(layouts)), "page_id long, html string").withColumn("url", F.lit("x"))
    assert {r.text for r in pages.extract_text(table, model).collect()} == {"\n".join(story)}


def test_nearest(spark, monkeypatch):
    ready(spark)
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 100)  # several blocks of either side
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(400, 24)).astype(np.float32)
    vectors[200:230] = vectors[0]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 24, 1), (902, [math.nan] * 24, 1), (903, [None] + [1.0] * 23, 1), (None, [1.0] * 24, 1), (904, [], 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score int")
    found = defaultdict(list)
    for r in nearest.nearest(table, table.where("vec_id % 3 = 0"), 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    exact = vectors.astype(np.float64)
    hits = 0
    for q in range(0, 400, 3):
        scores = (exact * exact[q]).sum(axis=1)
        best = [i for i in np.lexsort((np.arange(400), -scores)) if i != q][:10]
        hits += len(set(best) & set(found[q]))
        assert len(found[q]) == 10
    assert hits >= 0.99 * 10 * 134 and len(found) == 134
    assert nearest.nearest(table.limit(0), table.limit(0)).count() == 0


def test_languages(docs, no_docs):
    known = [(i, sentence(random.Random(100 + i), lang, 15), lang) for i, lang in enumerate([*WORDS] * 20)]
    model = languages.train(docs.sparkSession.createDataFrame(known + [(99, None, "en"), (98, "so", None)], "doc_id long, text string, lang string"))
    got = by_id(languages.identify(docs, model))
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (40, 41, 42, 44))
    pure = {f"{lang}{i}": sentence(random.Random(i), lang, 12) for lang in WORDS for i in range(20)}
    table = docs.sparkSession.createDataFrame([(i, t) for i, t in enumerate(pure.values())], "doc_id long, text string")
    found = by_id(languages.identify(table, model))
    assert sum(found[i].lang_pred == name[:2] for i, name in enumerate(pure)) >= 38
    assert {r.lang_pred for r in languages.identify(docs, languages.train(no_docs)).collect()} == {"und"}


def test_word_model(docs, no_docs):
    learned = docs.where("doc_id % 5 != 1")
    counts = word_model.count_words(learned)
    got = by_id(word_model.score_texts(docs, word_model.train(learned, counts), counts))
    split = [(t or "").encode().lower().split() + [b""] for t in TEXTS]
    seen = Counter(w for i, words in enumerate(split) if i % 5 != 1 for w in words)
    for i, words in enumerate(split):
        base = sum(math.log10((seen[w] + 0.5) / (seen.total() + 0.5 * (len(seen) + 1))) for w in words)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(seen[w] > 0 for w in words), seen.total())
        assert math.isclose(got[i].base_score, base, rel_tol=1e-9)
        assert got[i].score < 0
    none = word_model.count_words(no_docs)
    assert word_model.score_texts(no_docs, word_model.train(no_docs, none), none).count() == 0


@pytest.mark.parametrize("common", [1 << 19, 4])
def test_word_probabilities_add_up_to_one(spark, monkeypatch, common):
    """With few common words, frequent ones are counted in the tasks all the same and only once."""
    monkeypatch.setattr(word_model, "COMMON_WORDS", common)
    ready(spark)
    rng = np.random.default_rng(3)
    texts = ["", *(" ".join(f"w{k}" for k in rng.zipf(1.2, 300) % 2000) for _ in range(40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    counts = word_model.count_words(docs)
    model = word_model.train(docs, counts)
    n = {bytes(r.word): r.n for r in counts.collect()}
    before = [b"w1", b"w2"]

    def log_probability(words):
        return float(model.log_probabilities(model.read(words), np.array([0])).sum())

    every = np.array([model.log_probabilities(np.array([*model.read(before), s]), np.array([0]))[2] for s in range(word_model.SYMBOLS)])
    assert math.isclose(np.exp(every).sum(), 1, rel_tol=1e-4)

    shares = defaultdict(float)  # of words in their ending; a new word has half a count in each
    for word in n:
        if word not in model.symbols:
            shares[word_model.ending(word)] += (n[word] + 0.5) / 10 ** model.ending_mass[word_model.ending(word)]
    for ending, share in shares.items():
        assert math.isclose(share + 0.5 / 10 ** model.ending_mass[ending], 1, rel_tol=1e-9)

    got = by_id(word_model.score_texts(docs, model, counts))
    assert len(n) > word_model.WORDS
    for i, text in enumerate(texts):
        words = word_model.tokens(text.encode())
        rare = [math.log10(n[w] + 0.5) - model.ending_mass[word_model.ending(w)] for w in words if w not in model.symbols]
        assert math.isclose(got[i].score, log_probability(words) / math.log(10) + sum(rare), rel_tol=1e-4)


def test_word_model_learns_from_every_text(spark):
    ready(spark)
    many = spark.range(9000).select(F.col("id").alias("doc_id"), F.concat(F.lit("so it is "), F.col("id") % 7).alias("text"))
    counts = word_model.count_words(many)
    model = word_model.train(many, counts, part_tokens=3000)
    parts = word_model.training_parts(many, model, part_tokens=3000).collect()
    assert len(parts) == 15 and sum(len(p.symbols) // 2 for p in parts) == model.total == 45_000
    assert sum(len(p.sizes) // 8 for p in parts) == 9000
    own = word_model.WordModel(symbols=model.symbols, weights=model.weights)
    assert own.log_probabilities(own.read([b"so", b"it", b"is"]), np.array([0])).sum() > -0.5


def test_long_texts_are_learned_in_pieces():
    rng = np.random.default_rng(1)
    symbols, starts = rng.integers(0, 900, 50_000), np.array([0, 5, 20_479, 20_481, 30_000])
    whole, pieces = word_model.WordModel(), word_model.WordModel()
    for model in (whole, pieces):
        model.start(np.ones(word_model.SYMBOLS))
    seen = [[np.zeros_like(w) for w in whole.weights[:2]] for _ in range(2)]
    whole._descend(symbols, *whole.contexts(symbols, starts), seen[0])
    pieces.learn(symbols.astype(np.uint16), starts, seen[1])
    assert all((a == b).all() for a, b in zip(whole.weights, pieces.weights))


def test_url_rules_and_aliases(spark):
    link = '<link rel="canonical" href="{}">'
    rows = [
        (1, "http://a.example.net/x", None, "block"), (2, "http://A.example.NET/en/x?q#f", "", "allow"), (3, "https://example.com/de/", "", "block"),
        (4, "http://b.org/fr/1", link.format("http://spam.net/"), "allow"), (5, "http://b.org/en/1", link.format("http://spam.net/"), "block"),
        (6, "http://c.org/2", link.format("http://b.org/en/1?utm_source=x"), "block"), (7, "http://c.org/3", link.format("http://c.org/4"), "allow"),
        (8, None, link.format("http://spam.net/"), "allow"), (9, "no url", "", "allow"), (10, "http://notexample.com/de/", "", "allow"),
        (11, "http://d.org/", "", "block"),
    ]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, verdict string")
    moved = spark.createDataFrame([("http://d.org/", "http://c.org/2")], "from_url string, to_url string")
    got = {r.page_id: r for r in urls.filter_urls(table, moved).collect()}
    assert {i: r.verdict for i, r in got.items()} == {r[0]: r[3] for r in rows}
    assert (got[2].host, got[2].path, got[2].rule) == ("a.example.net", "/en/x", "example.net/en/")
    assert urls.filter_urls(table.limit(0)).count() == 0


def test_links_without_a_host(spark):
    page = "http://a.org/en/b/c?q=1#f"
    targets = {
        "/de/x": "http://a.org/de/x", "//b.com/x": "http://b.com/x", "x?y": "http://a.org/en/b/x?y", "../x/./": "http://a.org/en/x/",
        "../../../..": "http://a.org/", "?z": "http://a.org/en/b/c?z", "#top": page, "https://c.net/..": "https://c.net/..", "mailto:x": "mailto:x", "": "",
    }
    df = spark.createDataFrame([(t, page) for t in targets] + [("x", "http://a.org")], "target string, page string")
    assert [r[0] for r in df.select(urls.full_url(F.col("target"), F.col("page"))).collect()] == [*targets.values(), "http://a.org/x"]
    rows = [
        (1, "http://www.example.com/en/1", '<link rel="canonical" href="/de/1">'),
        (2, "http://www.example.com/en/2", '<meta http-equiv="refresh" content="0; url=../de/2">'),
        (3, "http://c.org/3", '<link rel=canonical href=//spam.net/3>'), (4, "http://c.org/4", '<link rel=canonical href="/5">'),
    ]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.verdict for r in got} == {1: "block", 2: "block", 3: "block", 4: "allow"}


def test_short_lines_of_its_own_keep_a_document(spark):
    ready(spark)
    footer = "All rights reserved by the publisher of this page"
    texts = {1: f"First poem\n{footer}", 2: f"今日は雨です\n{footer}", 3: f"First poem\n \n{footer}", 4: f"\u3000\n{footer}", 5: "First poem"}
    docs = spark.createDataFrame([*texts.items()], "doc_id long, text string").withColumn("n_chars", F.length("text").cast("long"))
    kept = {r.doc_id: r.text for r in corpus_pipeline.remove_repeated_lines(spark, docs, "").collect()}
    assert kept == {1: texts[1], 2: "今日は雨です", 5: "First poem"}


def test_stages_keep_columns_and_clean_documents(spark, docs, tmp_path):
    spark.createDataFrame([(1, TEXTS[5])], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids & {5, 40, 41, 42, 44, 47} == set() and len(ids) > 25
    assert corpus_pipeline.STAGES[-1][1](spark, kept, str(tmp_path)).count() == len(ids)
