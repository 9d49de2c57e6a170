"""Removing passages that repeat, by spans of consecutive sentences.

From every sentence on, and up to every sentence, the shortest run of several
sentences with enough words is hashed.  A run that occurs more than once stays in the
document with the smallest id, at its first place there; its words go everywhere else.

Long sentences are cut into parts that count as sentences.  The words around a place
alone decide whether it is a cut, so a passage is cut alike wherever it stands, also
when it begins or ends inside a sentence.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.workers import tidy

#: A sentence ends after ".", "!" or "?" before white space, or at a line's end.
SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
#: Most words of a sentence or part.  Any 50 words that two texts share then hold a span of 20 words in both.
LONGEST = 8
#: Scripts without spaces between words (Thai to Khmer, kana, Han), where each character counts as a word.
UNSPACED = "฀-໿က-႟ក-៿぀-ヿ㐀-䶿一-鿿\U00020000-\U0003ffff"
CHARACTER = re.compile(f"[{UNSPACED}]")
WORD = re.compile(rf"[{UNSPACED}]\s*|[^\s{UNSPACED}]+\s*")
#: An odd factor for hashes of word sequences, and its inverse modulo 2^64.
STEP = 0x9E3779B97F4A7C15
BACK = pow(STEP, -1, 1 << 64)


def cut_places(hashes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Numbers of words before each cut, from 0 to all, given the words' hashes and the sentences' ends.

    Of any ``LONGEST`` neighbouring gaps between words without a sentence's end, the one
    with the lowest hash is a cut.
    """
    edge = LONGEST - 1
    gaps = np.zeros(len(hashes) + 1 + 2 * edge, np.uint64)
    inner = gaps[edge : len(gaps) - edge]
    inner[1:-1] = hashes[:-1] * np.uint64(STEP) + hashes[1:] | np.uint64(1)
    inner[ends] = 0
    lowest = sliding_window_view(gaps, LONGEST).min(axis=1)
    return np.flatnonzero(sliding_window_view(lowest, LONGEST).max(axis=1) == inner)


def spans(text: str, sentences_least: int, words_least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and hash of each span of a text, in text order."""
    text = text.lower()
    said = [s.split() for s in SENTENCE_END.split(text if text.isascii() else CHARACTER.sub(r" \g<0> ", text))]
    hashes = np.array([xxhash.xxh3_64_intdigest(word) for words in said for word in words], np.uint64)
    if len(hashes) < words_least:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    places = cut_places(hashes, np.cumsum([0, *map(len, said)]))
    n = np.arange(len(places))
    last = np.maximum(np.searchsorted(places, places + words_least), n + sentences_least)
    first = np.minimum(np.searchsorted(places, places - words_least, side="right") - 1, n - sentences_least)
    on, upto = last < len(places), first >= 0
    found = np.unique(np.concatenate((places[on] << 32 | places[last[on]], places[first[upto]] << 32 | places[upto])))
    start, end = found >> 32, found & 0xFFFFFFFF
    factors = np.cumprod(np.full(len(hashes), STEP, np.uint64))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * factors)))
    back = np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(len(hashes), BACK, np.uint64))))
    return start, end, ((sums[end] - sums[start]) * back[start]).view(np.int64)


def hashed_spans(docs: DataFrame, sentences_least: int, words_least: int) -> DataFrame:
    """``id`` and ``hash`` of every different span of each document."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.unique(spans(text.as_py() or "", sentences_least, words_least)[2]) for text in batch.column(1)]
            if found:
                ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([ids, pa.array(np.concatenate(found))], names=["id", "hash"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text").mapInArrow(run, f"id {kind}, hash long")


def without_repeats(text: str, held: np.ndarray, sentences_least: int, words_least: int) -> str:
    """``text`` without the spans whose hash is in ``held``, and without later places of its own spans."""
    start, end, hashes = spans(text, sentences_least, words_least)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    first = first[which]
    known = np.isin(hashes, held)
    # a later place that overlaps the first leaves it whole
    start = np.where(known, start, np.maximum(start, end[first]))
    gone = (known | (first != np.arange(len(first)))) & (start < end)
    if not gone.any():
        return text
    ends = np.array([0, *[word.end() for word in WORD.finditer(text)]])
    change = np.bincount(start[gone], minlength=len(ends)) - np.bincount(end[gone], minlength=len(ends))
    kept = np.concatenate(([False], np.cumsum(change)[:-1] == 0, [False]))
    edges = ends[np.flatnonzero(kept[1:] != kept[:-1])].tolist()
    return "".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def remove_repeated_passages(
    docs: DataFrame, sentences_least: int = 3, words_least: int = 20, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The documents with repeated passages removed from the text.

    Returns every input row with its columns; only the text changes, to what is left of
    it, which is empty for a full copy.  Case and white space do not matter for a repeat.
    A sentence of more than ``LONGEST`` words counts as several.  A text below either
    minimum has no spans and stays as it is, as does a null text or a row without an id.
    Rows that share an id count as one document: what they have in common stays.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("id is not null")
    every = hashed_spans(rows, sentences_least, words_least)
    repeated = every.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first != last")
    later = every.join(repeated.select("hash", "first"), "hash").where("id != first")
    held = later.groupBy("id").agg(F.collect_set("hash").alias("held"))

    @F.pandas_udf("string")
    @tidy
    def cut(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        none = np.empty(0, np.int64)
        for texts, held_ in batches:
            yield pd.Series(
                [t if t is None else without_repeats(t, none if h is None else h, sentences_least, words_least) for t, h in zip(texts, held_)], dtype=object
            )

    joined = docs.alias("d").join(held.alias("h"), F.col(f"d.{id_col}") == F.col("h.id"), "left")
    text = F.when(F.col(f"d.{id_col}").isNull(), F.col(f"d.{text_col}")).otherwise(cut(F.col(f"d.{text_col}"), F.col("h.held")))
    return joined.select(*[text.alias(c) if c == text_col else F.col(f"d.`{c}`") for c in docs.columns])
