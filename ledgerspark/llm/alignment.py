"""Which tokens of two vocabularies stand for the same bytes of a text.

A text is cut where tokens of both vocabularies end together.  Between two cuts lie the
tokens that overlap, directly or through others.  Every token points to the token that
overlaps it and reaches furthest to the right; following the pointers of pointers doubles
the way with each step, until all tokens of a group point to its last one.

Two tokens that end together are linked.  One of the two then ends with the other, so the
vocabularies alone tell all pairs that can ever be linked.  Their number bounds what is
counted over the corpus and what is sent to the tasks.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.byte_pairs import byte_letters
from ledgerspark.llm.workers import tidy

#: A space where neither vocabulary has a token that goes on: between a word and the next.
BETWEEN_WORDS = re.compile(r"(?<=[^ ▁]) (?=\S)")
#: How byte-level vocabularies cut a text before they merge.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of memory for words whose tokens are known; beyond it they are aligned anew.
REMEMBERED = 64 << 20
#: Longer texts without a space between words are aligned by themselves and not remembered.
LONG_WORD = 64


def read_bytes(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def last_overlapping(ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For every token the last one of its group, which is one of the first vocabulary.

    The arguments hold where the tokens end, ascending, and close with the same end.  Tokens of the
    second vocabulary are numbered after those of the first.
    """
    n = len(ends_a)
    to_b, to_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
    target = np.concatenate((np.where(ends_b[to_b] > ends_a, n + to_b, np.arange(n)), to_a))
    while True:
        further = target[target]
        if (further == target).all():
            return target
        target = further


class Aligner:
    """Two vocabularies, and the words whose tokens they have matched.

    ``tokenizer`` is the content of a ``tokenizer.json`` file with merges of bytes, ``model`` that of a
    SentencePiece model with byte fallback.
    """

    def __init__(self, tokenizer: str, model: bytes):
        import sentencepiece
        import tiktoken
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the session decides how many cores work
        self.a = Tokenizer.from_str(tokenizer)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        value = {letter: byte for byte, letter in enumerate(byte_letters())}
        vocabulary = json.loads(tokenizer)["model"]["vocab"]
        self.bytes_a = [b""] * self.a.get_vocab_size()
        for token, i in vocabulary.items():
            self.bytes_a[i] = bytes(map(value.__getitem__, token))
        # the same vocabulary in a library that is much faster, but fails on long white space
        ranks = {data: i for i, data in enumerate(self.bytes_a) if data}
        self.quick = tiktoken.Encoding("words", pat_str=WORDS, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        spelt = lambda piece: piece.replace("▁", " ").encode()
        pieces = [(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        self.bytes_b = [
            b"" if self.b.is_control(i) or self.b.is_unknown(i) else bytes([int(p[3:-1], 16)]) if self.b.is_byte(i) else spelt(p) for i, p in pieces
        ]
        self.size_a, self.size_b = (np.array([*map(len, x)]) for x in (self.bytes_a, self.bytes_b))
        self.pairs = self._possible_pairs()
        # every id with what may follow it, for all ids of the first vocabulary and then of the second
        self.written = [f"{i}{sign}" for ids, signs in ((self.bytes_a, ",|"), (self.bytes_b, ",;")) for sign in signs for i in range(len(ids))]
        self.written_size = np.array([*map(len, self.written)])
        self._forget()

    def _possible_pairs(self) -> np.ndarray:
        """All pairs of which one token ends with the other, as ``a * len(bytes_b) + b``, ascending."""
        found, by_bytes = set(), [defaultdict(list), defaultdict(list)]
        for held, spelt in zip(by_bytes, (self.bytes_a, self.bytes_b)):
            for i, data in enumerate(spelt):
                held[data].append(i)
        width = len(self.bytes_b)
        for a, data in enumerate(self.bytes_a):
            found.update(a * width + b for k in range(len(data)) for b in by_bytes[1].get(data[k:], ()))
        for b, data in enumerate(self.bytes_b):
            found.update(a * width + b for k in range(len(data)) for a in by_bytes[0].get(data[k:], ()))
        return np.array(sorted(found))

    def _forget(self) -> None:
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        self.links: list[bytes] = []
        self.counts = array("q")  # tokens of both vocabularies, and whether both give the text back
        self.room = REMEMBERED

    def _learn(self, words: list[str]) -> None:
        """Align words that each follow a space, all in one row."""
        if not words:
            return
        text = " ".join(words)
        short = len(words[0]) <= LONG_WORD
        a = np.array(self.quick.encode_ordinary(" " + text) if short else self.a.encode(" " + text, add_special_tokens=False).ids)
        b = np.array(self.b.encode(text))
        data = (" " + text).encode()
        same = all(b"".join(map(spelt.__getitem__, ids.tolist())) == data for spelt, ids in ((self.bytes_a, a), (self.bytes_b, b)))
        if not same and len(words) > 1:  # some word cannot be given back
            self._learn(words[: len(words) // 2])
            self._learn(words[len(words) // 2 :])
            return
        if not same:
            self.known[words[0]] = len(self.groups)
            self.groups.append("")
            self.links.append(b"")
            self.counts.extend((0, 0, 0))
            return
        ends_a, ends_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        closing, group = np.unique(last_overlapping(ends_a, ends_b), return_inverse=True)
        group_a, group_b = group[: len(a)], group[len(a) :]
        closes_a, closes_b = (np.diff(g, append=-1) != 0 for g in (group_a, group_b))
        links = np.searchsorted(self.pairs, a[closes_a] * len(self.bytes_b) + b[closes_b]).astype(np.int32).tobytes()
        # tokens of both in the order in which they are written: by group, the first vocabulary before the second
        written = np.empty(len(a) + len(b), np.int64)
        written[np.arange(len(a)) + np.searchsorted(group_b, group_a)] = a + closes_a * len(self.bytes_a)
        written[np.arange(len(b)) + np.searchsorted(group_a, group_b, side="right")] = b + closes_b * len(self.bytes_b) + 2 * len(self.bytes_a)
        spelt = "".join(map(self.written.__getitem__, written.tolist()))
        # each word ends where a group does
        word_ends = np.cumsum([1 + len(w.encode()) for w in words]) if not text.isascii() else np.cumsum([1 + len(w) for w in words])
        to_a, to_b, to_group = (np.searchsorted(x, word_ends, side="right") for x in (ends_a, ends_b, ends_a[closing]))
        to_letter = np.cumsum(self.written_size[written])[to_a + to_b - 1].tolist()
        first = len(self.groups)
        self.known.update(zip(words, range(first, first + len(words))))
        self.groups += map(spelt.__getitem__, map(slice, [0, *to_letter], to_letter))
        to_link = (4 * to_group).tolist()
        self.links += map(links.__getitem__, map(slice, [0, *to_link], to_link))
        counts = np.column_stack((np.diff(to_a, prepend=0), np.diff(to_b, prepend=0), np.ones(len(words), np.int64)))
        self.counts.frombytes(counts.astype(np.int64).tobytes())
        self.room -= 300 * len(words) + 2 * len(text) + len(spelt) + len(links)

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, str, bytes]]:
        """For each text its tokens in both vocabularies, its groups, and its links as 32-bit places in ``pairs``."""
        split = [BETWEEN_WORDS.split(t) if t else [] for t in texts]
        new = set().union(*split).difference(self.known)
        # white space at its ends would run into the next word
        alone = [w for w in new if len(w) > LONG_WORD or w[0].isspace() or w[-1] in " ▁"]
        self._learn(list(new.difference(alone)))
        stay = len(self.groups)
        for word in alone:
            self._learn([word])
        counts = np.frombuffer(self.counts, np.int64).reshape(-1, 3)
        for words in split:
            found = [*map(self.known.__getitem__, words)]
            n_a, n_b, same = counts[found].sum(axis=0).tolist() if found else (0, 0, 0)
            if same < len(words) or not words:
                yield 0, 0, "", b""
            else:
                yield n_a, n_b, "".join(map(self.groups.__getitem__, found))[:-1], b"".join(map(self.links.__getitem__, found))
        del counts  # an array in use cannot shrink
        for word in alone:
            del self.known[word]
        del self.groups[stay:], self.links[stay:], self.counts[3 * stay :]
        if self.room < 0:
            self._forget()


def align_documents(docs: DataFrame, tokenizer: str, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with two vocabularies and match their tokens.

    ``tokenizer`` is a ``tokenizer.json`` file with merges of bytes and ``model`` a SentencePiece model with
    byte fallback, both on the driver.  Both encode the text with a space before it; names of special tokens in it are
    plain text.  Returns one row per input row: the id, ``n_a`` and ``n_b`` tokens, ``groups`` as text
    (``a1,a2|b1;a3|b2,b3``: ids of both vocabularies, in order) and ``links``, one number for each pair of tokens that
    end together.  Null and empty texts, and texts that one vocabulary cannot give back, have no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast((file.read(), read_bytes(model)))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                n_a, n_b, groups, links = zip(*aligner.align([t or "" for t in part.column(1).to_pylist()]))
                ends = np.cumsum([0, *(len(x) // 4 for x in links)], dtype=np.int32)
                flat = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(links), np.int32)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()), flat],
                    names=["id", "n_a", "n_b", "groups", "links"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_a long, n_b long, groups string, links array<int>"
    )
    return found.withColumnRenamed("id", id_col)


def weigh_links(aligned: DataFrame, tokenizer: str, model: str) -> DataFrame:
    """How common the links of each document are in the whole corpus.

    ``aligned`` comes from ``align_documents`` and is read twice, so store it first.  ``links`` gives way to ``n_links``,
    ``n_best`` (links to the partner that a token of the second vocabulary has most often, ties included) and
    ``count_sum`` (how often the pairs of all links are linked anywhere).
    """
    with open(tokenizer, encoding="utf-8") as file:
        aligner = Aligner(file.read(), read_bytes(model))
    # at most one row for each possible pair
    counted = aligned.select(F.explode("links").alias("pair")).groupBy("pair").agg(F.count("*").alias("n")).toPandas()
    counts = np.zeros(len(aligner.pairs), np.int64)
    counts[counted["pair"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    partner = aligner.pairs % len(aligner.bytes_b)
    most = np.zeros(len(aligner.bytes_b), np.int64)
    np.maximum.at(most, partner, counts)
    shared = aligned.sparkSession.sparkContext.broadcast((counts, counts == most[partner]))
    others = [c for c in aligned.columns if c != "links"]

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, best = shared.value
        for batch in batches:
            links = batch.column(batch.schema.get_field_index("links"))
            ends = links.offsets.to_numpy()
            found = links.values.to_numpy()[ends[0] : ends[-1]]
            sums = (np.concatenate(([0], np.cumsum(x[found])))[ends - ends[0]] for x in (best, count))
            found = [np.diff(ends).astype(np.int64), *map(np.diff, sums)]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in others), *map(pa.array, found)], names=[*others, "n_links", "n_best", "count_sum"]
            )

    kinds = [f"`{c}` {aligned.schema[c].dataType.simpleString()}" for c in others]
    return aligned.mapInArrow(run, ", ".join([*kinds, "n_links long, n_best long, count_sum long"]))
