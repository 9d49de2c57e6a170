"""Byte-pair encoding of texts as a stream, and reading token ids back as text.

Merges are applied in the order of the vocabulary's list, so what follows a token can
still change it.  How far ahead that reaches has a limit that depends on the merges
alone: ``sufficient_lookahead`` computes it.  Once that many bytes are known behind a
token it is final and given out, and only the rest stays in memory.  Most words are
shorter than that and take one step.

Ids are read back by a state machine too: bytes go in, text comes out, and the start
of a character that is not complete yet is all it keeps.
"""

from __future__ import annotations

import codecs
import heapq
import json
import unicodedata
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.workers import tidy

#: Unicode's white space; Python's own also has four control characters.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
#: Characters that are normalised at a time, and ids that are read back at a time.
STEP = 1 << 20
#: Bytes of memory for words whose ids are known; beyond it they are learnt anew.
REMEMBERED = 96 << 20
#: Texts without white space longer than this are encoded by themselves and not remembered.
LONG_WORD = 64
#: Stand for a place in the list of merges: of a pair that is not in it, and of a word's end.
NEVER, ENDS = 1 << 30, (1 << 30) + 1


def byte_letters() -> list[str]:
    """The letter that stands for each byte: printable ones for themselves, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def sufficient_lookahead(merges: list[tuple[str, str]], length) -> int:
    """How many bytes behind a token can still change it, at most.

    Compare two texts that agree up to some place.  Their tokens first differ there, and a
    merge moves the difference to the left by its left part: it happens in one text only, as
    the other has another token behind.  The next move takes a later merge, whose right part
    begins with what the last one left.  So the longest such chain, found in the order of the
    list, bounds the way that a difference can go.
    """
    reach: dict[str, int] = {}
    first: dict[str, str] = {}
    for a, b in merges:
        furthest, part = 0, b
        while part is not None:
            furthest = max(furthest, reach.get(part, 0))
            part = first.get(part)
        reach[a] = max(reach.get(a, 0), length(a) + furthest)
        first[a + b] = a
    return max(reach.values(), default=0)


class BytePairCoder:
    """The vocabulary of a ``tokenizer.json`` file with merges of bytes.

    Supported are the parts of such files that lower-cased word vocabularies use: NFC, white
    space made one space, lower case, a pattern that finds words, and an ending for the last
    part of a word.
    """

    def __init__(self, tokenizer: str):
        held = json.loads(tokenizer)
        model = held["model"]
        steps = (held["normalizer"] or {}).get("normalizers", [])
        found, bytewise = held["pre_tokenizer"]["pretokenizers"]
        if (
            [s["type"] for s in steps] != ["NFC", "Replace", "Lowercase"]
            or (steps[1]["pattern"], steps[1]["content"]) != ({"Regex": r"\s+"}, " ")
            or (found["type"], found["behavior"], found["invert"]) != ("Split", "Removed", True)
            or (bytewise["type"], bytewise["add_prefix_space"], bytewise["use_regex"]) != ("ByteLevel", False, False)
            or held["decoder"]
            or any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "ignore_merges"))
        ):
            raise ValueError("this kind of tokenizer file is not supported")
        self.word = regex.compile(found["pattern"]["Regex"])
        self.word_or_space = regex.compile(f"(?:{found['pattern']['Regex']})| ")
        ids, ending = model["vocab"], model["end_of_word_suffix"] or ""
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        made = [a + b for a, b in merges]
        order = {whole: i for i, whole in enumerate(made)}
        if len(order) < len(made) or any(order.get(part, -1) >= i for i, m in enumerate(merges) for part in m):
            raise ValueError("a merge uses a token that only a later one makes")
        letters = byte_letters()
        self.inner, self.last = (np.array([ids[x + e] for x in letters]) for e in ("", ending))
        self.rank = {(ids[a], ids[b]): (i, ids[a + b]) for i, (a, b) in enumerate(merges)}
        self.size_of_all = max(ids.values()) + 1
        keys = np.array([ids[a] * self.size_of_all + ids[b] for a, b in merges])
        self.pairs = np.sort(keys), np.argsort(keys)
        self.whole = np.array([ids[x] for x in made])
        size = lambda token: len(token.removesuffix(ending)) if ending else len(token)
        self.size = {i: size(token) for token, i in ids.items()}
        self.lookahead = sufficient_lookahead(merges, size)
        self.window = 2 * self.lookahead + max(self.size.values())
        added = held["added_tokens"]
        self.marks = {x["content"]: array("i", [x["id"]]).tobytes() for x in added}
        self.mark = regex.compile("(" + "|".join(map(regex.escape, sorted(self.marks, key=len, reverse=True))) + ")") if added else None
        self.spelt = {i: token.encode() for token, i in ids.items()} | {x["id"]: x["content"].encode() for x in added}
        self._known: dict[str, bytes] = {"": b""}
        self._room = REMEMBERED

    def merged(self, tokens: list[int]) -> list[int]:
        """``tokens`` after all merges, the earliest of the list first and the leftmost of equals."""
        rank, end = self.rank, len(tokens)
        after, before = list(range(1, end + 1)), list(range(-1, end))
        waiting = [(*rank[pair], i, *pair) for i, pair in enumerate(zip(tokens, tokens[1:])) if pair in rank]
        heapq.heapify(waiting)
        while waiting:
            _, whole, i, a, b = heapq.heappop(waiting)
            j = after[i]
            if tokens[i] != a or j == end or tokens[j] != b:
                continue
            tokens[i], tokens[j] = whole, -1
            after[i] = k = after[j]
            before[k] = i
            if k < end and (pair := (whole, tokens[k])) in rank:
                heapq.heappush(waiting, (*rank[pair], i, *pair))
            h = before[i]
            if h >= 0 and (pair := (tokens[h], whole)) in rank:
                heapq.heappush(waiting, (*rank[pair], h, *pair))
        return [t for t in tokens if t >= 0]

    def stream(self, data: Iterable[int]) -> Iterator[int]:
        """Tokens of one word, given byte by byte, each as soon as no later byte can change it."""
        data, held = iter(data), b""
        while True:
            held += bytes(islice(data, self.window + 1 - len(held)))
            if len(held) <= self.window:  # the word ends here
                if held:
                    yield from self.merged([*self.inner[[*held[:-1]]].tolist(), int(self.last[held[-1]])])
                return
            final = len(held) - 1 - self.lookahead
            at = 0
            for token in self.merged(self.inner[[*held[:-1]]].tolist()):
                if at + self.size[token] > final:
                    break
                at += self.size[token]
                yield token
            held = held[at:]

    def _ranked(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Place of each pair of tokens in the list of merges, or ``NEVER``."""
        keys, ranks = self.pairs
        key = a * self.size_of_all + b
        at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
        return np.where(keys[at] == key, ranks[at], NEVER)

    def _side_by_side(self, tokens: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """``merged`` for many words at once: in every round each word takes its next merge.

        Returns an array of the same length with each token where it starts, and -2 elsewhere.
        """
        out, origin = np.full(len(tokens), -2), np.arange(len(tokens))
        next_merge = np.full(len(tokens), NEVER)
        inside = np.ones(len(tokens), bool)
        inside[np.cumsum(lengths) - 1] = False
        next_merge[~inside] = ENDS
        at = np.flatnonzero(inside)
        next_merge[at] = self._ranked(tokens[at], tokens[at + 1])
        while len(tokens):
            # a rank and a place in one number, so that the least is the leftmost of equals
            choice = next_merge << 32 | origin
            best = np.minimum.reduceat(choice, np.cumsum(lengths) - lengths)
            left = best >> 32 < NEVER
            stays = np.repeat(left, lengths)
            out[origin[~stays]] = tokens[~stays]
            at = np.flatnonzero((choice == np.repeat(best, lengths)) & stays)
            tokens[at] = self.whole[next_merge[at]]
            next_merge[at] = np.where(next_merge[at + 1] == ENDS, ENDS, 0)
            stays[at + 1] = False
            at = (np.cumsum(stays) - 1)[at]
            tokens, origin, next_merge, lengths = tokens[stays], origin[stays], next_merge[stays], lengths[left] - 1
            first = np.cumsum(lengths) - lengths
            more = at[next_merge[at] != ENDS]
            more = np.concatenate((more, at[at > first] - 1))
            next_merge[more] = self._ranked(tokens[more], tokens[more + 1])
        return out

    def _learn(self, chunks: list[str]) -> None:
        """Find and remember the packed ids of texts without white space."""
        for chunk in chunks:
            if len(chunk) > LONG_WORD:
                words = (w.group().encode("utf-8", "replace") for w in self.word.finditer(chunk))
                self._known[chunk] = array("i", chain.from_iterable(map(self.stream, words))).tobytes()
        short = [c for c in chunks if len(c) <= LONG_WORD]
        if not short:
            return
        # a space between the texts counts as a word of its own, with the token -1
        words = "\n".join(self.word_or_space.findall(" ".join([*short, ""]))) + "\n"
        data = np.frombuffer(words.encode("utf-8", "replace"), np.uint8)
        ends = np.flatnonzero(data == ord("\n"))
        tokens = self.inner[data]
        tokens[ends - 1] = self.last[data[ends - 1]]
        tokens[data == ord(" ")] = -1
        found = self._side_by_side(np.delete(tokens, ends), np.diff(ends, prepend=-1) - 1)
        found = found[found > -2]
        ends = np.flatnonzero(found < 0)
        packed, starts = found.astype("<i4").tobytes(), [0, *(4 * ends + 4).tolist()]
        self._known.update((c, packed[lo : hi - 4]) for c, lo, hi in zip(short, starts, starts[1:]))
        self._room -= 180 * len(short) + len(packed)

    def _parts(self, text: str) -> Iterator[str | bytes]:
        """A text in normalised parts that end before a white space, and packed ids of added tokens."""
        for i, plain in enumerate(self.mark.split(text) if self.mark else [text]):
            if i % 2:
                yield self.marks[plain]
                continue
            start = 0
            while start < len(plain):
                end = start + STEP
                while end < len(plain) and plain[end] not in WHITE_SPACE:
                    end += 1
                part = unicodedata.normalize("NFC", plain[start:end])
                for space in WHITE_SPACE:
                    part = part.replace(space, " ")
                # a sigma stays the same at the end of a word
                yield part.replace("Σ", "σ").lower()
                start = end

    def encode_all(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers.  Added tokens in a text count as such."""
        out: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for i, part in ((i, part) for i, text in enumerate(texts) for part in self._parts(text)):
            waiting.append((out[i], part))
            size += len(part)
            if size >= STEP:
                self._finish(waiting)
                waiting, size = [], 0
        self._finish(waiting)
        return [b"".join(found) for found in out]

    def _finish(self, waiting: list[tuple[list[bytes], str | bytes]]) -> None:
        if self._room < 0:
            self._known, self._room = {"": b""}, REMEMBERED
        split = [(out, part.split(" ") if isinstance(part, str) else part) for out, part in waiting]
        new = set().union(*(words for _, words in split if isinstance(words, list))).difference(self._known)
        self._learn(list(new))
        for out, words in split:
            out.append(b"".join(map(self._known.__getitem__, words)) if isinstance(words, list) else words)
        for chunk in new:
            if len(chunk) > LONG_WORD:
                del self._known[chunk]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens as the vocabulary spells them, with spaces between."""
        reader, out = codecs.getincrementaldecoder("utf-8")("replace"), []
        for at in range(0, len(ids), STEP):
            spelt = b" ".join(map(self.spelt.__getitem__, ids[at : at + STEP].tolist()))
            out.append(reader.decode(b" " + spelt if at else spelt))
        return "".join([*out, reader.decode(b"", True)])


def encode_documents(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text with a byte-pair vocabulary and read its ids back.

    ``tokenizer`` is a ``tokenizer.json`` file on the driver; its content travels to the
    executors.  Returns one row per input row: the id, ``n_tokens``, ``ids`` as little-endian
    32-bit integers in one binary value, and ``decoded``.  No tokens that mark the start or end
    are added.  Null and empty texts have no ids and decode to an empty text.  Repeated rows
    and ids are encoded each by itself.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read()})

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = BytePairCoder(shared.value["tokenizer"])
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = coder.encode_all([t or "" for t in part.column(1).to_pylist()])
                decoded = [coder.decode(np.frombuffer(x, "<i4")) for x in ids]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())],
                    names=["id", "n_tokens", "ids", "decoded"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, n_tokens long, ids binary, decoded string"
    )
    return found.withColumnRenamed("id", id_col)
