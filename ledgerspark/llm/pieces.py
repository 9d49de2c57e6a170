"""Encoding texts into SentencePiece ids and back.

The text is segmented by a streaming Viterbi search.  Each position keeps a
backpointer to the piece that may end there: one that the vocabulary's merge order
would leave standing next to the piece before it.  Only a window as long as the
longest piece can still be extended, so once all backpointer paths from that window
meet at one boundary, everything before it is final and its ids are given out.  The
search needs memory for the window only, whatever the length of the text.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.workers import tidy

SPACE = "▁"
#: Bytes of memory for segmented words, and how many pairs of pieces are remembered; beyond it they are found anew.
REMEMBERED, REMEMBERED_PAIRS = 32 << 20, 300_000


#: Words up to this length are segmented side by side, longer ones by themselves.
SIDE_BY_SIDE = 64


class PieceCoder:
    """A SentencePiece vocabulary of merges with byte fallback.

    ``pieces`` gives text and score by id for the ordinary pieces, ``byte_ids`` the ids
    of the 256 byte pieces.
    """

    def __init__(self, size: int, pieces: dict[int, tuple[str, float]], byte_ids: list[int]):
        self.score = {text: score for text, score in pieces.values()}
        self.byte_ids = byte_ids
        self.table = [b""] * size
        self.tree: dict[str, list] = {}
        for i, (text, _) in pieces.items():
            self.table[i] = text.replace(SPACE, " ").encode()
            below = self.tree
            for letter in text:
                node = below.setdefault(letter, [None, {}])
                below = node[1]
            node[0] = i
        for value, i in enumerate(byte_ids):
            self.table[i] = bytes([value])
        self._letters = np.array(sorted(map(ord, self.tree)))
        self._links = self._flat()
        self.text = {i: text for i, (text, _) in pieces.items()}
        self.longest = max(map(len, self.score))
        self._steps: dict[int, list[tuple[float, str, str]] | None] = {}
        self._fit: dict[int, bool] = {}
        self._words: dict[str, bytes] = {}
        self._room = REMEMBERED

    def _flat(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The tree as sorted arrays: node and letter, the node that follows, and its piece or -1."""
        links, nodes = [], [self.tree]
        for number, below in enumerate(nodes):
            for letter, (piece, further) in below.items():
                links.append((number << 21 | ord(letter), len(nodes), -1 if piece is None else piece))
                nodes.append(further)
        return tuple(np.array(sorted(links), np.int64).T.copy())

    def _joins(self, piece: int) -> list[tuple[float, str, str]] | None:
        """How a piece grows from its characters: each join's score, and the first and last part after it.

        The best score is joined first, the leftmost of equals.  None if the joins never
        give the piece.
        """
        if piece not in self._steps:
            parts, steps, score = list(self.text[piece]), [], self.score
            while len(parts) > 1:
                found = [score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
                at = found.index(max(found))
                if found[at] == -np.inf:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                steps.append((found[at], parts[0], parts[-1]))
            self._steps[piece] = steps if len(parts) == 1 else None
        return self._steps[piece]

    def _fits(self, before: int, piece: int) -> bool:
        """Whether two pieces form without a join across their border; ``before`` is -1 where nothing can join."""
        right = self._joins(piece)
        if before < 0 or right is None:
            return right is not None
        left = self._joins(before)
        last, first, i, j = self.text[before][-1], self.text[piece][0], 0, 0
        while True:
            across = self.score.get(last + first, -np.inf)
            a = left[i][0] if i < len(left) else -np.inf
            b = right[j][0] if j < len(right) else -np.inf
            if across > a and across >= b and across > -np.inf:
                return False
            if a == b == -np.inf:
                return True
            if a >= b:
                last, i = left[i][2], i + 1
            else:
                first, j = right[j][1], j + 1

    def segment(self, text: str) -> Iterator[int | str]:
        """The ids of ``text``, each given out as soon as it is final.  An unknown character comes as itself."""
        ending: dict[int, tuple[int, int | str]] = {0: (0, "")}
        final, length, tree, fit = 0, len(text), self.tree, self._fit
        size, longest = len(self.table), self.longest
        for start in range(length):
            before = ending[start][1]
            if text[start] not in tree:
                ending[start + 1] = (start, text[start])
            else:
                before = -1 if before.__class__ is str else before
                end, below = start, tree
                for letter in text[start : start + longest]:
                    node = below.get(letter)
                    if node is None:
                        break
                    end += 1
                    piece, below = node
                    if piece is not None and end not in ending:
                        key = before * size + piece
                        fits = fit.get(key)
                        if fits is None:
                            fits = fit[key] = self._fits(before, piece)
                        if fits:
                            ending[end] = (start, piece)
            if start + 1 == length:
                live = {length}
            elif start - final >= 8 * self.longest:
                live = {i for i in ending if i > start}
            else:
                continue
            while len(live) > 1:
                last = max(live)
                live.remove(last)
                live.add(ending[last][0])
            meet = at = live.pop()
            path = []
            while at > final:
                at, piece = ending[at]
                path.append(piece)
            yield from reversed(path)
            if meet > final:
                final = meet
                ending = {i: found for i, found in ending.items() if i >= meet}

    def _spelt(self, letter: str) -> list[int]:
        return [self.byte_ids[b] for b in letter.encode("utf-8", "replace")]

    def _packed(self, word: str) -> bytes:
        found: list[int] = []
        for piece in self.segment(word):
            found += self._spelt(piece) if piece.__class__ is str else [piece]
        return array("i", found).tobytes()

    def _edges(self, letters: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and id of every piece found in the code points."""
        keys, nodes, pieces = self._links
        start, node = np.arange(len(letters)), np.zeros(len(letters), np.int64)
        found = []
        for depth in range(self.longest):
            inside = start + depth < len(letters)
            start, node = start[inside], node[inside]
            key = node << 21 | letters[start + depth]
            at = np.minimum(np.searchsorted(keys, key), len(keys) - 1)
            hit = keys[at] == key
            start, node, piece = start[hit], nodes[at[hit]], pieces[at[hit]]
            whole = piece >= 0
            found.append((start[whole], start[whole] + depth + 1, piece[whole]))
        return tuple(np.concatenate(x) for x in zip(*found))

    def _learn(self, words: list[str]) -> None:
        """Segment many new words side by side: the same search, all words one character further at a time."""
        short = [w for w in words if len(w) <= SIDE_BY_SIDE]
        self._words.update((w, self._packed(SPACE + w)) for w in words if len(w) > SIDE_BY_SIDE)
        if not short:
            return
        letters = np.frombuffer((SPACE + SPACE.join(short)).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
        lengths = np.fromiter(map(len, short), np.int64, len(short)) + 1
        ends = np.cumsum(lengths)
        within = np.arange(len(letters)) - np.repeat(ends - lengths, lengths)
        start, end, piece = self._edges(letters)
        known = np.isin(letters, self._letters)
        start, end, piece = (
            np.concatenate(x) for x in ((start, np.flatnonzero(~known)), (end, np.flatnonzero(~known) + 1), (piece, np.full((~known).sum(), -1)))
        )
        order = np.argsort(within[start], kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        steps = np.searchsorted(within[start], np.arange(lengths.max() + 1))
        ending, back = np.full(len(letters) + 1, -1), np.zeros(len(letters) + 1, np.int64)
        size, fit = len(self.table), self._fit
        for k in range(lengths.max()):
            a, b, p = (x[steps[k] : steps[k + 1]] for x in (start, end, piece))
            keys, which = np.unique((ending[a] if k else -1) * size + p, return_inverse=True)
            fits = []
            for key in keys.tolist():
                known_fit = fit.get(key)
                if known_fit is None:
                    before, new = divmod(key, size)
                    known_fit = fit[key] = self._fits(before, new)
                fits.append(known_fit)
            ok = np.array(fits, bool)[which] | (p < 0)
            ending[b[ok]], back[b[ok]] = p[ok], a[ok]
        chosen = np.full(len(letters), -2)
        at, first = ends.copy(), ends - lengths
        while len(at):
            chosen[back[at]] = ending[at]
            at = back[at]
            at, first = at[at > first], first[at > first]
        taken = np.flatnonzero(chosen > -2)
        ids, cuts = chosen[taken], np.searchsorted(taken, ends)
        alone = np.flatnonzero(ids < 0)
        spelt = [self._spelt(chr(c)) for c in letters[taken[alone]].tolist()]
        width = np.ones(len(ids), np.int64)
        width[alone] = [len(x) for x in spelt]
        wide = np.repeat(ids, width)
        wide[wide < 0] = [i for x in spelt for i in x]
        data, places = wide.astype(np.int32).tobytes(), (4 * np.concatenate(([0], np.cumsum(width)))[[0, *cuts]]).tolist()
        self._words.update((word, data[lo:hi]) for word, lo, hi in zip(short, places, places[1:]))
        self._room -= 190 * len(short) + len(letters) + len(data)

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; none for an empty one.

        No piece holds a space after another character, so all paths meet before each
        space that follows a word: words are looked up whole, and each is segmented once.
        """
        if self._room < 0:
            self._words, self._room = {}, REMEMBERED
        if len(self._fit) > REMEMBERED_PAIRS:
            self._fit.clear()
        split = [t.replace(SPACE, " ").split(" ") if t else [] for t in texts]
        new = set().union(*split).difference(self._words)
        new.discard("")
        self._learn(list(new))
        found = [self._joined(words) for words in split]
        for word in new:
            if len(word) > SIDE_BY_SIDE:
                del self._words[word]
        return found

    def _joined(self, split: list[str]) -> np.ndarray:
        if "" not in split:
            return np.frombuffer(b"".join(map(self._words.__getitem__, split)), np.int32)
        out, pending = [], ""
        for word in split:
            if not word:
                pending += SPACE
            elif pending:
                out.append(self._packed(pending + SPACE + word))
                pending = ""
            else:
                out.append(self._words[word])
        return np.frombuffer(b"".join([*out, self._packed(pending)]), np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text of the ids, without the space put before it.  Bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self.table.__getitem__, ids.tolist()))[1:].decode("utf-8", "replace")


def read_vocabulary(model: str) -> tuple[int, dict[int, tuple[str, float]], list[int]]:
    """What ``PieceCoder`` needs from the file of a SentencePiece merge model with byte fallback."""
    import sentencepiece

    held = sentencepiece.SentencePieceProcessor(model_file=model)
    every = range(held.get_piece_size())
    pieces = {
        i: (held.id_to_piece(i), held.get_score(i))
        for i in every
        if not (held.is_control(i) or held.is_unknown(i) or held.is_byte(i) or held.is_unused(i))
    }
    if any(SPACE in text.lstrip(SPACE) for text, _ in pieces.values()):
        raise ValueError("pieces with a space after another character are not supported")
    return len(every), pieces, [i for i in every if held.is_byte(i)]


def encode_documents(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text and decode it again.

    Returns one row per input row: the id, ``ids``, their number ``n_ids``, and
    ``lossless``, whether decoding gives the text back.  Null and empty texts have no ids and are
    lossless.  A text that holds U+2581, the vocabulary's sign for a space, comes back with
    spaces instead.  ``model`` is a file on the driver; its vocabulary travels to the executors.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(read_vocabulary(model))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = PieceCoder(*shared.value)  # goes with the task, and with it the words that it has learnt
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                texts = [t or "" for t in part.column(1).to_pylist()]
                ids = coder.encode_all(texts)
                lossless = [coder.decode(i) == t for i, t in zip(ids, texts)]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                flat = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), flat, pa.array(np.diff(ends)), pa.array(lossless)], names=["id", "ids", "n_ids", "lossless"]
                )

    kind = docs.schema[id_col].dataType.simpleString()
    found = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        run, f"id {kind}, ids array<int>, n_ids int, lossless boolean"
    )
    return found.withColumnRenamed("id", id_col)
