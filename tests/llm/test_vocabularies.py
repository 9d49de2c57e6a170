"""Byte-pair encoding and token alignment against the libraries, and ranked search against exhaustive scores."""

import math
import os
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerspark.llm import alignment, byte_pairs, ranked_search

FOLDER = os.environ["TOKENIZER_DIR"]
BYTES, PIECES, WORDS = (os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts with odd white space, signs, scripts and names of special tokens, some of them long."""
    rng = random.Random(11)
    parts = ["the", "exhilar", "ating", "ing", "Stra", "ße", "ñ", "日本", "x", "'s", "I'M", "12", ".", "-", "Σ", "é"]
    say = lambda n, space: space.join("".join(rng.choice(parts) for _ in range(rng.randint(1, 4))) for _ in range(n))
    out = [say(40, " ") for _ in range(25)]
    odd = ["a  b ", "\n\t", " x", "x ", "a▁b c", "<s> </s> <|endoftext|> <|startoftext|>x", "it's\n\nthe  \t end\x1c.", "é ́", "\0 a", "日本𠀀x"]
    return [*out, out[0], None, "", " ", *odd, say(4000, ""), "y" * 5000, say(9000, " ")]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "clash", [1]) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "the end", None, None)], "doc_id long, text string, ids string, links array<int>")


def test_word_ids_equal_the_library(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(WORDS)
    found = {r.doc_id: r for r in byte_pairs.encode_documents(docs, WORDS).collect()}
    assert len(found) == len(texts) + 1 and found[None].n_tokens == 2
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(found[i].ids, "<i4").tolist() == ids and found[i].n_tokens == len(ids)
        assert found[i].decoded == library.decode(ids, skip_special_tokens=False)
    assert byte_pairs.encode_documents(docs.limit(0), WORDS).count() == 0


def test_tokens_are_final_after_the_lookahead():
    with open(WORDS, encoding="utf-8") as file:
        coder = byte_pairs.BytePairCoder(file.read())
    rng = random.Random(2)
    data = "".join(rng.choice(["exhilar", "ating", "under", "stand", "s", "tion"]) for _ in range(900)).encode()
    whole = coder.merged([*coder.inner[[*data[:-1]]].tolist(), int(coder.last[data[-1]])])
    assert [*coder.stream(data)] == whole
    read = 0

    def counted():
        nonlocal read
        for read, byte in enumerate(data, 1):
            yield byte

    given = 0
    for token in coder.stream(counted()):
        given += coder.size[token]
        assert read - given <= coder.window + 1


def test_lookahead_of_a_chain_of_merges():
    # in "ab" a following "c" takes the "b", which leaves the "a" alone: both letters hang on the third
    assert byte_pairs.sufficient_lookahead([("b", "c"), ("a", "b")], len) == 2
    assert byte_pairs.sufficient_lookahead([("a", "b"), ("b", "c")], len) == 1
    assert byte_pairs.sufficient_lookahead([("c", "d"), ("b", "c"), ("a", "b")], len) == 3


def groups_of(aligner, library, text):
    """Tokens of a whole text cut where both vocabularies have an end, step by step."""
    if not text:
        return 0, 0, "", []
    data = (" " + text).encode()
    a, b = library.encode(" " + text, add_special_tokens=False).ids, aligner.b.encode(text)
    if any(b"".join(spelt[i] for i in ids) != data for spelt, ids in ((aligner.bytes_a, a), (aligner.bytes_b, b))):
        return 0, 0, "", []
    n_a, n_b, groups, links = len(a), len(b), [], []
    while a:
        left, right = [a.pop(0)], [b.pop(0)]
        size, other = len(aligner.bytes_a[left[0]]), len(aligner.bytes_b[right[0]])
        while size != other:
            if size < other:
                left.append(a.pop(0))
                size += len(aligner.bytes_a[left[-1]])
            else:
                right.append(b.pop(0))
                other += len(aligner.bytes_b[right[-1]])
        groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
        links.append((left[-1], right[-1]))
    return n_a, n_b, ";".join(groups), links


def test_alignment_matches_a_walk_along_both(docs, texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(BYTES)
    library.encode_special_tokens = True
    with open(BYTES, encoding="utf-8") as file:
        aligner = alignment.Aligner(file.read(), alignment.read_bytes(PIECES))
    want = {i: groups_of(aligner, library, t) for i, t in [*enumerate(texts), (None, "the end")]}
    assert want[texts.index("a▁b c")][0] == 0 < want[texts.index("日本𠀀x")][0]
    aligned = alignment.align_documents(docs, BYTES, PIECES).cache()
    assert {r.doc_id: (r.n_a, r.n_b, r.groups) for r in aligned.collect()} == {i: w[:3] for i, w in want.items()}
    counts = Counter(link for w in want.values() for link in w[3])
    most = Counter()
    for (_, b), n in counts.items():
        most[b] = max(most[b], n)
    sums = {i: (len(x), sum(counts[y] == most[y[1]] for y in x), sum(counts[y] for y in x)) for i, (*_, x) in want.items()}
    weighed = alignment.weigh_links(aligned, BYTES, PIECES)
    assert {r.doc_id: (r.n_links, r.n_best, r.count_sum) for r in weighed.collect()} == sums
    assert alignment.weigh_links(aligned.limit(0), BYTES, PIECES).count() == 0


def test_search_matches_exhaustive_scores(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "TREE", 900)
    monkeypatch.setattr(ranked_search, "SMALL", 3)
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["é", "日本", "A1"]
    say = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=n))
    texts = [say(rng.randint(1, 60)) for _ in range(300)]
    texts += [texts[5]] * 40 + [None, "", " .,", "nothing of it", say(5000)]
    rows = [(i, t, 7) for i, t in enumerate(texts)] + [(None, texts[5], 7), (5, texts[5], 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score int").repartition(3)
    asked = [say(12) for _ in range(12)] + [texts[5], None, "", "unheard", "E"]
    items = spark.createDataFrame([(i // 2, t, 0) for i, t in enumerate(asked)], "item_id int, text string, rank int")
    found = ranked_search.best_documents(docs, items, 10).collect()

    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda x: x[0].lower(), t or ""))
    held = [(i, Counter(split(t))) for i, t, _ in rows]
    total, length = sum(1 for _, c in held if c), sum(c.total() for _, c in held)
    df = Counter(w for _, c in held for w in c)
    want = []
    for number, text in enumerate(asked):
        scores = []
        for i, c in held:
            m = 100 - 50 + 50 * c.total() * total // length
            weight = lambda w: math.floor(1000 * math.log((2 * total + 2) / (2 * df[w] + 1)))
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in set(split(text)) if c[w])
            scores.append((-score, i is None, i or 0, i))
        want += [(number // 2, rank, i, -s) for rank, (s, _, _, i) in enumerate(sorted(scores)[:10], 1) if s]
    assert Counter((r.item_id, r["rank"], r.doc_id, r.score) for r in found) == Counter(want)
    assert ranked_search.best_documents(docs.limit(0), items, 10).count() == ranked_search.best_documents(docs, items.limit(0), 10).count() == 0
