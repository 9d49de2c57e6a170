"""Ranked word search: the best documents for each of a set of texts.

Documents are reduced to the searched terms and kept in trees.  In a tree the terms of a
document stand in the order of their frequency, the rarest first, and documents that begin alike share
a path.  Every node knows, for each term below it, how often one document holds it at most, and the
least length factor below it.  Both give a score that no document below can exceed, so a
search goes down the most promising branch first and leaves out those that cannot reach the
results it has.  All scores are whole numbers, so results do not depend on how
documents are dealt to trees.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgerspark.llm.workers import tidy
from ledgerspark.session import reliable_checkpoint

#: Bytes to spaces where no term goes on, and capital letters to small ones.
TERM_BYTES = bytes(b if b > 0x7F or chr(b).isalnum() else 0x20 for b in range(256)).lower()
#: Bytes of a text that are cut into terms at a time.
STEP = 1 << 20
#: Terms of documents that one tree holds.
TREE = 1 << 21
#: Fewer documents than this get no node of their own.
SMALL = 16
#: Bytes of search texts that are handled in one pass over the documents.
BLOCK = 16 << 20


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, a bounded number at a time."""
    data = (text or "").encode().translate(TERM_BYTES)
    start = 0
    while start < len(data):
        end = data.find(b" ", start + STEP)
        end = len(data) if end < 0 else end
        yield data[start:end].split()
        start = end


def term_score(tf: np.ndarray, m: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document."""
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class DocumentTree:
    """Documents given by their ``terms`` and how often they hold them (``tf``).

    ``starts`` tells where each document begins, with the end as its last value; the terms of a document ascend.
    ``m`` is its length factor.
    """

    def __init__(self, starts: np.ndarray, terms: np.ndarray, tf: np.ndarray, m: np.ndarray):
        size, lengths = len(m), np.diff(starts)
        self.width = int(terms.max(initial=0)) + 1
        spelt, at = terms.astype(">u4").tobytes(), (4 * starts).tolist()
        keys = [spelt[lo:hi] for lo, hi in zip(at, at[1:])]
        order = np.array(sorted(range(size), key=keys.__getitem__), np.int64)
        begins, lengths = starts[:-1][order], lengths[order]
        ends = np.cumsum(lengths)
        flat = np.arange(lengths.sum()) + np.repeat(begins - ends + lengths, lengths)
        terms, tf, starts = terms[flat], tf[flat], np.concatenate(([0], ends))
        shared = self._shared(starts, terms)
        least = m[order]
        # nodes are numbered after the documents; each keeps what its children hold, by term
        nodes, tops, factors = [(0, size)], [], [0]
        parent, child = np.empty(size, np.int64), order
        for number, (lo, hi) in enumerate(nodes):
            parent[lo:hi] = number
            depth = shared[lo + 1 : hi]
            cuts = lo + 1 + np.flatnonzero(depth == depth.min()) if len(depth) else []
            for a, b in zip([lo, *cuts], [*cuts, hi]):
                if SMALL <= b - a < hi - lo:
                    held, where = np.unique(terms[starts[a] : starts[b]], return_inverse=True)
                    most = np.zeros(len(held), np.int64)
                    np.maximum.at(most, where, tf[starts[a] : starts[b]])
                    tops.append((np.full(len(held), number), np.full(len(held), size + len(nodes)), held, most))
                    factors.append(least[a:b].min())
                    nodes.append((a, b))
        self.size, self.m = size, np.concatenate((m, factors))
        entries = [(np.repeat(parent, lengths), np.repeat(child, lengths), terms, tf), *tops]
        parents, self.child, terms, self.tf = (np.concatenate(x) for x in zip(*entries))
        keys = parents * self.width + terms
        by_key = np.argsort(keys, kind="stable")
        self.keys, self.child, self.tf = keys[by_key], self.child[by_key], self.tf[by_key]

    @staticmethod
    def _shared(starts: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """How many first terms each document shares with the one before it."""
        shared = np.zeros(len(starts) - 1, np.int64)
        alike, depth = np.arange(1, len(starts) - 1), 0
        while len(alike):
            a, b = starts[alike - 1] + depth, starts[alike] + depth
            alike, a, b = (x[(a < starts[alike]) & (b < starts[alike + 1])] for x in (alike, a, b))
            alike = alike[terms[a] == terms[b]]
            shared[alike] += 1
            depth += 1
        return shared

    def search(self, wanted: np.ndarray, weights: np.ndarray, k: int, least: int, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best documents that score ``least`` or more, with their scores; of equals those first in ``place``."""
        inside = wanted < self.width
        wanted, weights = wanted[inside], weights[inside]
        best, scores, open_nodes = np.empty(0, np.int64), np.empty(0, np.int64), [(0, 0)]
        while open_nodes:
            bound, node = open_nodes.pop()
            if node and bound < least:
                continue
            keys = node * self.width + wanted
            lo, hi = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
            counts = hi - lo
            at = np.arange(counts.sum()) + np.repeat(hi - np.cumsum(counts), counts)
            found, which = np.unique(self.child[at], return_inverse=True)
            sums = np.zeros(len(found), np.int64)
            np.add.at(sums, which, np.repeat(weights, counts) * term_score(self.tf[at], self.m[self.child[at]]))
            good = sums >= max(least, 1)
            found, sums = found[good], sums[good]
            docs = found < self.size
            if docs.any():
                best, scores = np.concatenate((best, found[docs])), np.concatenate((scores, sums[docs]))
                if len(best) > k:
                    top = np.lexsort((place[best], -scores))[:k]
                    best, scores = best[top], scores[top]
                    least = max(least, int(scores[-1]))
            below = np.flatnonzero(~docs)
            open_nodes += [(int(sums[i]), int(found[i]) - self.size) for i in below[np.argsort(sums[below])]]
        return best, scores


def count_terms(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """Every document's number of terms ``n``, and which of the numbered ones it holds how often (``terms``, ``tf``)."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get, width = shared.value.get, len(shared.value) + 1
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lengths, held, counts = [], [], []
                for text in part.column(1).to_pylist():
                    n, seen = 0, np.zeros(0, np.int64)
                    for words in terms(text):
                        n += len(words)
                        hits = np.array([*map(get, words, [width - 1] * len(words))], np.int64)
                        seen = np.concatenate((seen, hits[hits < width - 1]))
                    lengths.append(n)
                    found, times = np.unique(seen, return_counts=True)
                    held.append(found)
                    counts.append(times)
                ends = pa.array(np.cumsum([0, *map(len, held)], dtype=np.int32))
                lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x).astype(np.int32))) for x in (held, counts)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(lengths, pa.int64()), *lists], names=["id", "n", "terms", "tf"])

    return docs.mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, n long, terms array<int>, tf array<int>")


def _search_block(docs: DataFrame, items: list[Row], item_type: DataType, first: int, k: int) -> DataFrame | None:
    """Candidates for a block of search texts: at least the ``k`` best of each."""
    wanted = [sorted({word for words in terms(item.text) for word in words}) for item in items]
    numbers = {word: i for i, word in enumerate(sorted(set().union(*wanted)))}
    held = reliable_checkpoint(count_terms(docs, numbers))
    total, length = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not total or not numbers:
        return None
    df = np.zeros(len(numbers), np.int64)
    for term, n in held.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        df[term] = n
    weight = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * n + 1))) for n in df.tolist()])
    by_df = np.argsort(df, kind="stable")
    rank = np.empty_like(by_df)
    rank[by_df] = np.arange(len(by_df))
    asked = [np.array([numbers[w] for w in words], np.int64) for words in wanted]
    ids = pa.array([item.id for item in items], to_arrow_type(item_type))
    shared = docs.sparkSession.sparkContext.broadcast(([(rank[x], weight[x]) for x in asked], ids, rank))

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, item_ids, rank = shared.value
        tops = [np.zeros(k, np.int64) for _ in asked]  # the best scores so far, ascending

        def searched(rows: pa.Table) -> pa.RecordBatch:
            rows = rows.combine_chunks()
            lists, tf = (rows.column(c).chunk(0) for c in ("terms", "tf"))
            starts = lists.offsets.to_numpy().astype(np.int64)
            lengths = np.diff(starts)
            held, tf = (x.values.to_numpy()[starts[0] : starts[-1]].astype(np.int64) for x in (lists, tf))
            held = rank[held]
            order = np.lexsort((held, np.repeat(np.arange(len(lengths)), lengths)))
            m = 50 + 50 * rows.column("n").to_numpy() * total // length
            tree = DocumentTree(starts - starts[0], held[order], tf[order], m)
            place = np.empty(len(m), np.int64)
            place[pc.sort_indices(rows.column("id")).to_numpy()] = np.arange(len(m))
            found = []
            for i, (wanted, weights) in enumerate(asked):
                best, scores = tree.search(wanted, weights, k, int(tops[i][0]), place)
                tops[i] = np.sort(np.concatenate((tops[i], scores)))[-k:]
                found.append((np.full(len(best), i), best, scores))
            item, doc, score = (np.concatenate(x) for x in zip(*found))
            return pa.RecordBatch.from_arrays(
                [pa.array(first + item), item_ids.take(pa.array(item)), rows.column("id").combine_chunks().take(pa.array(doc)), pa.array(score)],
                names=["item", "item_id", "id", "score"],
            )

        waiting, size = [], 0
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                waiting.append(batch.slice(at, 4096))
                size += pc.sum(pc.list_value_length(waiting[-1].column(2))).as_py() or 0
                if size >= TREE:
                    yield searched(pa.Table.from_batches(waiting))
                    waiting, size = [], 0
        if waiting:
            yield searched(pa.Table.from_batches(waiting))

    kind = docs.schema["id"].dataType.simpleString()
    return held.where("size(terms) > 0").mapInArrow(run, f"item long, item_id {item_type.simpleString()}, id {kind}, score long")


def _blocks(items: Iterable[Row]) -> Iterator[list[Row]]:
    block, size = [], 0
    for item in items:
        block.append(item)
        size += len(item.text or "")
        if size >= BLOCK:
            yield block
            block, size = [], 0
    if block:
        yield block


def best_documents(
    docs: DataFrame, items: DataFrame, k: int, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Rank all documents for each search text and return the ``k`` best with a score above 0.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z are lower-cased.  A term
    weighs more the fewer documents hold it, counts less with each repetition, and less in long documents.  Returns the
    search text's id, ``rank`` from 1, the document's id and ``score``; of equal scores the smaller document id comes first, and
    documents without an id last.  Null and empty texts are never found and find nothing.  Repeated rows count each by itself, among documents
    as among search texts, so their ranks tell them apart.

    Search texts are sent to the tasks in blocks of bounded size, and each block takes a pass over the documents.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    item_type = items.schema[item_col].dataType
    rows = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).toLocalIterator()
    found, first = [], 0
    for block in _blocks(rows):
        found.append(_search_block(texts, block, item_type, first, k))
        first += len(block)
    found = [x for x in found if x is not None]
    if not found:
        found = [spark.createDataFrame([], f"item long, item_id {item_type.simpleString()}, id {texts.schema['id'].dataType.simpleString()}, score long")]
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(F.col("item_id").alias(item_col), "rank", F.col("id").alias(id_col), "score")
