"""Corpus operations against brute force, round trips and made-up pages, with odd rows among them."""

import hashlib
import itertools
import os
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerspark.llm import (
    html_text,
    language_id,
    mixing,
    pieces,
    repeated_bytes,
    sentence_spans,
    simhash,
    top_k,
    url_rules,
    vector_duplicates,
)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id string"


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: copies, near copies, shared passages, and null, empty and long texts."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 9)))
    say = lambda n: " ".join(word() for _ in range(n)).capitalize() + "."
    base = [" ".join(say(rng.randint(4, 14)) for _ in range(12)) for _ in range(20)]
    passage = " ".join(say(11) for _ in range(6))
    out = [*base, base[3], base[3], base[4].replace("a", "A", 1), base[5] + " " + passage, passage + "\n" + base[6], None, "", " \t", "x", "y" * 3000]
    return [*out, " ".join(say(9) for _ in range(2000))]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, ["en", None, "de"][i % 3], ["s0", None, "s1", ""][i % 4], None if t is None else len(t), "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def components(near, ids):
    label = np.array(ids)
    while True:
        lower = np.where(near, label, max(ids) + 1).min(axis=1)
        if (lower == label).all():
            return dict(zip(ids, label.tolist()))
        label = lower


def test_masks_leave_out_any_four_positions():
    masks = simhash.covering_masks(4)
    for some in itertools.islice(itertools.combinations(range(0, 64, 3), 4), 3000):
        assert any(not sum(1 << p for p in some) & m for m in masks)


def test_large_cells_connect_as_all_pairs_would(monkeypatch):
    rng = np.random.default_rng(1)
    flips = [sum(1 << int(b) for b in rng.choice(40, rng.integers(0, 4), replace=False)) for _ in range(500)]
    codes = np.unique(np.array(flips, np.uint64))
    near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 2
    monkeypatch.setattr(simhash, "BLOCK", 32)
    a, b = simhash.near_forest(codes, 2)
    found = dict(zip(a.tolist(), b.tolist()))
    want = components(near, list(range(len(codes))))
    order = np.sort(codes).tolist()
    assert [order.index(found[c]) for c in order] == [want[i] for i in range(len(order))]


def test_near_copies_match_all_pairs(docs, texts):
    found = {r.doc_id: r for r in simhash.near_duplicate_groups(docs).collect()}
    prints = np.array([int(found[i].fingerprint, 16) for i in range(len(texts))], np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    assert {i: r.component_id for i, r in found.items()} == components(near, list(range(len(texts))))
    assert found[20].component_id == found[21].component_id == 3 and found[25].fingerprint == "0" * 16
    kept = simhash.one_per_group(docs)
    assert kept.columns == docs.columns and kept.count() == len({r.component_id for r in found.values()})
    assert simhash.near_duplicate_groups(docs.limit(0)).count() == 0


def test_repeated_bytes_match_brute_force(docs, texts):
    found = {r.doc_id: r for r in repeated_bytes.remove_repeated_bytes(docs).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = bytearray(len(data))
        strings = [data[k : k + 50] for k in range(len(data) - 49)]
        for k, s in enumerate(strings):
            if s in seen:
                gone[k : k + 50] = b"\1" * 50
        seen.update(strings)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len([x for x in bytes(gone).split(b"\0") if x])
        row = found[i]
        assert (row.n_bytes, row.n_removed, row.n_spans) == (len(data), sum(gone), runs)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(kept).digest()


def test_passages_go_and_other_texts_stay(docs, texts):
    found = {r.doc_id: r for r in sentence_spans.remove_repeated_passages(docs).collect()}
    assert all(found[i].text == texts[i] for i in [*range(20), 25, 26, 27, 28, 29, 30])
    assert found[20].text == found[21].text == ""
    assert found[24].text.strip() == "" and found[23].text.strip() == texts[23][len(texts[5]) :].strip()
    assert found[25].asDict().keys() == set(docs.columns)


@pytest.mark.parametrize("space", [" ", ""])
def test_passages_inside_sentences_go(spark, space):
    rng = random.Random(7)
    letters = "abcdefgh" if space else "\u65e5\u6708\u5c71\u5ddd\u7530\u4eba\u5927\u5c0f"
    say = lambda n: space.join("".join(rng.choice(letters) for _ in range(5 if space else 1)) for _ in range(n))
    shared = [say(n) for n in [51] * 20 + [90] * 20]
    rows = [(i, say(40) + space + s + space + say(30)) for i, s in enumerate(shared)]
    rows += [(100 + i, say(3 + i) + space + s + space + say(25)) for i, s in enumerate(shared)]
    found = {r.doc_id: r.text for r in sentence_spans.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    before = dict(rows)
    assert all(found[i] == before[i] for i in range(40))
    assert all(len(before[i]) - len(found[i]) >= len(say(20)) and found[i][:3] == before[i][:3] for i in range(100, 140))


def test_a_repeat_that_overlaps_itself_stays_once():
    none = np.empty(0, np.int64)
    assert sentence_spans.without_repeats("on " * 50, none, 3, 20) == "on " * 20


def test_mix_keeps_its_targets(docs, texts):
    plan = mixing.plan_mix(docs).select("row.doc_id", "row.source", "size", "source_size", "target", "copies")
    rows = plan.collect()
    assert {r.doc_id: r.size for r in rows} == {i: len((t or "").encode().split()) for i, t in enumerate(texts)}
    assert sorted(map(tuple, plan.collect()), key=str) == sorted(map(tuple, rows), key=str)
    sources = {r.source: (r.source_size, r.target) for r in rows}
    assert all(t <= 2 * n + 1e-6 for n, t in sources.values())
    assert sum(t for _, t in sources.values()) == pytest.approx(1.5 * sum(n for n, _ in sources.values()))
    assert max(r.copies for r in rows) <= 2 and not any(r.copies for r in rows if not r.size)
    mixed = mixing.mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in rows)
    assert mixing.plan_mix(docs.limit(0)).count() == 0


def test_mix_lands_near_targets(spark):
    many = spark.range(20000).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") * 7919 % 200).cast("int")).alias("text"), (F.col("id") % 7 % 3).cast("string").alias("source")
    )
    plan = mixing.plan_mix(many).groupBy("row.source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.first("target").alias("target"))
    assert all(abs(r.taken / r.target - 1) < 0.01 for r in plan.collect())


def test_url_rules(spark):
    rules = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"), ("net", "/es/", "block")]
    cases = {
        "http://a.example.com/en/1?x": "example.com/en/", "https://WWW.Example.com/en/": "www.example.com/en/", "http://example.com": None,
        "http://badexample.com/en/": "com/", "x://a.net/es/#t": "net/es/", "x://a.net?/es/": None, "example.com/en/": None, "": None, None: None,
    }
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(cases)], "page_id int, url string, rule string")
    judged = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    verdicts = {h + p: v for h, p, v in rules} | {None: "allow"}
    assert {r.url: r.rule for r in judged} == cases and all(r.verdict == verdicts[r.rule] for r in judged)


def test_filter_cascade_is_exact(spark):
    keys = spark.range(20000).select(F.col("id").cast("string").alias("key"))
    cascade = url_rules.FilterCascade(keys.where("cast(key as int) % 97 = 0"), keys)
    assert keys.where(cascade.contains(F.col("key")) != (F.col("key").cast("int") % 97 == 0)).count() == 0


def vectors(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(150, 8))
    rows = np.vstack([base, base[:40] + rng.normal(scale=0.1, size=(40, 8)), base[:5]])
    data = [(i, v.tolist(), i % 2) for i, v in enumerate(rows)]
    data += [(200, None, 0), (201, [0.0] * 8, 0), (202, [float("nan")] + [1.0] * 7, 0), (203, rows[0].tolist(), None), (204, [None] + [1.0] * 7, 1), (205, [], 1)]
    return spark.createDataFrame(data, "vec_id long, embedding array<double>, label int"), rows


def test_vector_groups_match_all_pairs(spark, monkeypatch):
    table, rows = vectors(spark)
    monkeypatch.setattr(vector_duplicates, "BLOCK", 30)
    found = {r.vec_id: r for r in vector_duplicates.near_duplicate_vectors(table).collect()}
    unit = rows / np.linalg.norm(rows, axis=1)[:, None]
    side = np.arange(len(rows)) % 2
    near = (unit @ unit.T >= 0.93) & (side[:, None] == side[None, :]) | np.eye(len(rows), dtype=bool)
    want = components(near, list(range(len(rows))))
    assert all((found[i].n_links, found[i].component_id) == (near[i].sum() - 1, want[i]) for i in range(len(rows)))
    assert all(found[i].kept and found[i].n_links == 0 for i in range(200, 206))


def test_top_k_matches_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    rows = rng.integers(-3, 4, size=(120, 6))
    data = [(i, v.tolist()) for i, v in enumerate(rows)] + [(500, None), (501, [None, 1])]
    table = spark.createDataFrame(data, "id long, vector array<long>")
    monkeypatch.setattr(top_k, "ROW_BLOCK", 40)
    found = top_k.top_k(table, table.where("id % 10 = 0"), 7).collect()
    for q in range(0, 120, 10):
        line = rows @ rows[q]
        want = sorted((i for i in range(120) if i != q), key=lambda i: (-line[i], i))[:7]
        assert [(r.id, r.score) for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == q] == [(i, line[i]) for i in want]


def test_token_ids_equal_the_library(docs, texts):
    import sentencepiece

    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    held = sentencepiece.SentencePieceProcessor(model_file=model)
    found = {r.doc_id: r for r in pieces.encode_documents(docs, model).collect()}
    assert all(found[i].ids == held.encode(t or "") and found[i].lossless for i, t in enumerate(texts))
    coder = pieces.PieceCoder(*pieces.read_vocabulary(model))
    odd = ["a  b ", "\n\t", "日本𠀀x", "return  \t x;", " " * 40 + "x", "abcthe" * 300]
    assert [e.tolist() for e in coder.encode_all(odd)] == [held.encode(t) for t in odd]
    assert [coder.decode(e) for e in coder.encode_all(odd)] == odd


def test_page_text():
    model = html_text.train(html_text.labelled_pages())
    page = (
        '<html><head><title>T</title><script>"</p>"</script></head><body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two  <b>three'
        '<p>Four.</p><div class="ad">Buy this.</div></article><div class="comments"><p>I liked this article very much.</p></div><footer>End &copy;</footer>'
    )
    assert html_text.main_text(page, model) == "A & B\nOne two three\nFour."
    assert [html_text.main_text(x, model) for x in (None, "", "<", "<!-- a", "<p")] == [""] * 5


def test_pages_may_leave_out_the_end_of_their_head():
    model = html_text.train(html_text.labelled_pages())
    for begin in ("<body>", "", "</head>"):
        page = f"<html><head><meta charset=utf-8><title>Title</title><style>p {{}}</style>{begin}<article><p>One two.<p>Three.</article>"
        assert html_text.main_text(page, model) == "One two.\nThree."
        seen = language_id.UNSEEN_TEXT.sub(b" ", page.encode())
        assert seen.split() == [b"One", b"two.", b"Three."]


def test_rare_languages_are_learnt_from_all_their_texts(spark):
    rows = [(i, "common words", "aa") for i in range(3000)] + [(5000 + i, "rare", "bb") for i in range(20)]
    model = language_id.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), sample=100)
    assert model.languages == ["aa", "bb", "und"]
    sizes = [len(language_id.trigrams([t])[0]) for t in (b"common words", b"rare")]
    common, rare = model.counts.sum(axis=1) / sizes
    assert rare == 20 and 50 < common < 150


def test_one_row_of_each_group_stays(spark):
    words = [" ".join(f"{w}{k}" for k in range(30)) for w in "abcd"]
    rows = [(1, words[0]), (1, words[0]), (2, words[0]), (1, words[1]), (None, words[2]), (None, words[2]), (None, words[3]), (7, words[3])]
    kept = simhash.one_per_group(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(1, words[0]), (1, words[1]), (None, words[2]), (7, words[3])], key=str)


def test_language_stage_judges_rows_without_or_with_shared_ids(spark, data_root):
    import corpus_pipeline

    table = spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
    clean = corpus_pipeline.keep_known_languages(spark, table, "").select("text", "lang", "source").collect()
    for changed in (F.lit(None), F.lit(3)):
        same = table.withColumn("doc_id", changed.cast(table.schema["doc_id"].dataType))
        found = corpus_pipeline.keep_known_languages(spark, same, "")
        assert found.columns == table.columns
        assert sorted(found.select("text", "lang", "source").collect(), key=str) == sorted(clean, key=str)


def test_languages_of_held_out_documents(spark, data_root):
    table = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    none = F.lit(None).cast("string")
    rows = table.select(F.col("doc_id").alias("id"), "text", none.alias("declared"), none.alias("suffix"), none.alias("host"), none.alias("domain"))
    rows = rows.unionByName(spark.createDataFrame([(-1, None), (-2, ""), (-3, "123 !?")], "id long, text string"), allowMissingColumns=True)
    found = language_id.identify(rows, language_id.train(table.where("doc_id % 2 = 0")))
    tested = found.join(table.where("doc_id % 2 = 1"), F.col("id") == F.col("doc_id"))
    assert tested.where("language = lang").count() >= 0.98 * tested.count()
    assert {(r.language, r.accepted) for r in found.where("id < 0").collect()} == {("und", False)}


@pytest.mark.parametrize("filled, largest", [(1.0, 60), (0.05, 60), (0.5, 1 << 28)])
def test_scores_are_exact(filled, largest):
    rng = np.random.default_rng(3)
    queries, rows = (np.where(rng.random((n, 9)) < filled, rng.integers(-largest, largest, (n, 9)), 0) for n in (7, 300))
    assert (top_k.scores(queries, rows) == queries @ rows.T).all()


def test_text_after_hidden_elements_stays():
    model = html_text.train(html_text.labelled_pages())
    read = lambda inside: html_text.main_text(f"<html><body><article><h1>Title</h1>{inside}<p>After it.</p></article></body></html>", model)
    assert read('<svg class="icon"/>') == read("<svg><path/><title>x</title></svg>") == "Title\nAfter it."
    assert read("<canvas>") == read("<p><canvas></p><canvas>old</canvas>") == read("<video/>") == "Title\nAfter it."
    assert read("<object><object>a</object>b</object>") == read("<title>") == "Title\nAfter it."
    assert read("<p>One <select><option>a<option>b</select> two <noscript><p>c</p></noscript>three.</p>") == "Title\nOne two three.\nAfter it."
    assert read("<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn><annotation>x=2</annotation></math> holds.</p>") == "Title\nSo x=2 holds.\nAfter it."


def test_broken_markup_takes_time_in_proportion():
    model = html_text.train(html_text.labelled_pages())
    for inside in ("</b></i>" * 10000, "<b>" * 9000 + "</i>" * 9000, "<svg>" * 20000, "<b>" * 9000 + "<div>" * 50 + "</q>" * 9000):
        start = time.process_time()
        assert "Text." in html_text.main_text(f"<article><p>Text.{inside}<p>Text.</article>", model)
        assert time.process_time() - start < 3


def test_long_texts_are_counted_in_parts(monkeypatch):
    texts = [b"", b"ab", b"one two three " * 50, b"x", "déjà vu ".encode() * 30]
    model = language_id.TextModel(["a", "b"], np.random.default_rng(1).integers(0, 9, (2, language_id.BUCKETS)))
    whole = model.score(texts)
    monkeypatch.setattr(language_id, "STEP", 60)
    cuts = [len(t) // 60 for t in texts]
    assert (np.abs(model.score(texts) - whole).max(axis=1) <= [20 * c for c in cuts]).all()
    assert b"".join(p[: 60] for o, parts in language_id.in_steps(texts) for i, p in zip(o, parts) if i == 2)[:700] == texts[2]


def test_fingerprints_from_sparks_own_hashes(spark, docs, texts):
    import re

    shingles = []
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles += [(i, " ".join(words[n : n + 4])) for n in range(max(len(words) - 3, min(len(words), 1)))]
    counts = spark.createDataFrame(shingles, "doc_id long, shingle string").withColumn("h", F.xxhash64("shingle")).groupBy("doc_id")
    bits = [F.sum(F.shiftrightunsigned("h", b).bitwiseAND(F.lit(1))) * 2 > F.count("*") for b in range(63, -1, -1)]
    text = F.concat(*[F.when(bit, "1").otherwise("0") for bit in bits])
    want = {r.doc_id: f"{int(r.bits, 2):016x}" for r in counts.agg(text.alias("bits")).collect()}
    found = {r.doc_id: r.fingerprint for r in simhash.near_duplicate_groups(docs).collect()}
    assert found == {i: want.get(i, "0" * 16) for i in range(len(texts))}
