"""Removing every byte string that an earlier document already holds.

A byte goes if some string of ``LENGTH`` bytes around it also starts in a document with
a smaller id.  Equal strings are found as in suffix sorting by bucket-pointer refinement:
places are put in buckets by a short gram, and a bucket is refined by the bucket
identifiers of the places further on, each round reusing those of the last to double the
depth, until it reaches the full length.

Sorting every place of a large corpus is not needed.  Of the grams in any string of the
full length the one with the lowest hash is an anchor, so equal strings meet in the bucket
of the same anchor.  Three steps follow:

1. Anchors are compared with all the bytes that a string around them can cover.  If an earlier
   document has the same surroundings, all those strings repeat.
2. In buckets with different surroundings, the bytes themselves are refined as above.
3. The strings found to repeat are taken out of their documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LENGTH, GRAM = 50, 20
#: Bytes before an anchor that a string around it can cover, and all such bytes.
BEFORE, AROUND = LENGTH - GRAM, 2 * LENGTH - GRAM
#: Bytes of text whose anchors are grouped in one task.
PART_BYTES = 32 << 20
EVERY = (1 << (BEFORE + 1)) - 1
ANCHOR = np.dtype([("bucket", "<u8"), ("around", "<u8"), ("id", "<i8"), ("at", "<i4")])
#: Bytes of an anchor that travel: 5 of the bucket and 6 of the surroundings tell them apart within a part.
PLANES = [*range(0, 5), *range(8, 14), *range(16, 28)]
PLACE = [*range(16, 28)]
FOUND = "id long, at long, starts long, bucket long"


def pack(rows: np.ndarray, planes: list[int]) -> bytes:
    """Anchors as byte columns, which compress well because ids and places change slowly."""
    return rows.view(np.uint8).reshape(-1, ANCHOR.itemsize)[:, planes].T.tobytes()


def unpack(data: list[bytes], planes: list[int]) -> np.ndarray:
    """Anchors from packed ones; bytes that did not travel are zero."""
    parts = [np.frombuffer(d, np.uint8).reshape(len(planes), -1).T for d in data]
    rows = np.zeros((sum(map(len, parts)), ANCHOR.itemsize), np.uint8)
    if parts:
        rows[:, planes] = np.concatenate(parts)
    return rows.reshape(-1).view(ANCHOR)


def _joined(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    out = a * np.uint64(0x9E3779B97F4A7C15)
    out += b
    out ^= out >> np.uint64(29)
    out *= np.uint64(0xC2B2AE3D27D4EB4F)
    out ^= out >> np.uint64(32)
    return out


def _doubled(values: np.ndarray, length: int, join, size: int = 1) -> np.ndarray:
    """Combine each value with those after it until it stands for ``length`` places."""
    while size < length:
        step = min(size, length - size)
        values = join(values[: len(values) - step], values[step:])
        size += step
    return values


def anchors(texts: list[bytes], ids: np.ndarray) -> np.ndarray:
    """The anchors of some documents, with hashes of their gram and of their surroundings."""
    lengths = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < LENGTH:
        return np.empty(0, ANCHOR)
    bytes_ = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
    grams = _doubled(bytes_, GRAM, _joined)
    lowest = _doubled(grams, BEFORE + 1, np.minimum)
    edge = np.zeros(BEFORE, np.uint64)
    at = np.flatnonzero(_doubled(np.concatenate((edge, lowest, edge)), BEFORE + 1, np.maximum) == grams)
    doc = np.searchsorted(ends, at, side="right")
    inside = (at + GRAM <= ends[doc]) & (lengths[doc] >= LENGTH)
    at, doc = at[inside], doc[inside]
    first = ends[doc] - lengths[doc]
    out = np.empty(len(at), ANCHOR)
    out["bucket"], out["id"], out["at"] = grams[at], ids[doc], at - first
    whole = (at - BEFORE >= first) & (at + LENGTH <= ends[doc])
    if whole.any():
        out["around"][whole] = _doubled(grams, AROUND, _joined, GRAM)[at[whole] - BEFORE]
    for i in np.flatnonzero(~whole).tolist():
        text, k = texts[doc[i]], int(out["at"][i])
        out["around"][i] = xxhash.xxh3_64_intdigest(text[max(0, k - BEFORE) : k + LENGTH], min(k, BEFORE) + 1)
    return out


def repeats(found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which anchors have an earlier document with the same surroundings, and which have a bucket with others."""
    order = np.lexsort((found["id"], found["around"], found["bucket"]))
    rows = found[order]
    bucket = np.concatenate(([True], rows["bucket"][1:] != rows["bucket"][:-1]))
    around = bucket | np.concatenate(([True], rows["around"][1:] != rows["around"][:-1]))
    starts = np.flatnonzero(around)
    earliest = np.repeat(rows["id"][starts], np.diff(np.append(starts, len(rows))))
    starts = np.flatnonzero(bucket)
    several = np.repeat(np.add.reduceat(around.astype(np.int64), starts) > 1, np.diff(np.append(starts, len(rows))))
    later, mixed = np.empty(len(rows), bool), np.empty(len(rows), bool)
    later[order], mixed[order] = rows["id"] > earliest, several
    return later, mixed


def _grouped(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Packed anchors by part.  Repeats inside a batch need no group and are dealt out by document."""
    for batch in batches:
        ids = batch.column(0).to_numpy()
        texts = [t or b"" for t in batch.column(1).to_pylist()]
        found, at = [], 0
        while at < len(texts):
            size, upto = 0, at
            while upto < len(texts) and (upto == at or size + len(texts[upto]) < 1 << 18):
                size, upto = size + len(texts[upto]), upto + 1
            found.append(anchors(texts[at:upto], ids[at:upto]))
            at = upto
        rows = np.concatenate([np.empty(0, ANCHOR), *found])
        if not len(rows):
            continue
        known = repeats(rows)[0]
        for settled, some in ((True, rows[known]), (False, rows[~known])):
            part = ((some["id"] if settled else some["bucket"] >> np.uint64(8)).astype(np.uint64) % np.uint64(parts)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(parts + 1))
            packed = [some[order[a:b]] for a, b in zip(cuts[:-1], cuts[1:])]
            kept = [i for i, p in enumerate(packed) if len(p)]
            data = [pack(packed[i], PLACE if settled else PLANES) for i in kept]
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.int64()), pa.array([settled] * len(kept), pa.bool_()), pa.array(data, pa.binary())], names=["part", "settled", "data"])


def _compared(table: pa.Table) -> pa.Table:
    """Anchors whose strings all repeat, and with their bucket those that need a closer look."""
    settled = table.column("settled").to_pylist()
    data = table.column("data").to_pylist()
    known = unpack([d for d, s in zip(data, settled) if s], PLACE)
    rows = unpack([d for d, s in zip(data, settled) if not s], PLANES)
    later, mixed = repeats(rows) if len(rows) else (np.empty(0, bool),) * 2
    look = rows[mixed & ~later]
    ids = np.concatenate((known["id"], rows["id"][later], look["id"]))
    at = np.concatenate((known["at"], rows["at"][later], look["at"])).astype(np.int64)
    sure = np.arange(len(ids)) < len(ids) - len(look)
    bucket = np.concatenate((np.zeros(len(ids) - len(look), np.uint64), look["bucket"])).view(np.int64)
    return pa.table({"id": ids, "at": at, "starts": np.where(sure, EVERY, 0), "bucket": bucket})


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each open anchor with the bytes around it."""
    for batch in batches:
        ids, places, buckets, data = [], [], [], []
        for i, text, opened in zip(*(batch.column(c).to_pylist() for c in range(3))):
            for place in opened:
                k = place["at"]
                ids.append(i)
                places.append(k)
                buckets.append(place["bucket"])
                data.append(b"\0" * max(0, BEFORE - k) + text[max(0, k - BEFORE) : k + LENGTH])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array(buckets, pa.int64()), pa.array(data, pa.binary())], names=["id", "at", "bucket", "data"])


def _ranked(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """New bucket identifiers from a place's own and that of a place further on."""
    pairs = a.astype(np.uint64) << np.uint64(32) | b.astype(np.uint64)
    return np.unique(pairs, return_inverse=True)[1].reshape(a.shape)


def refine(data: list[bytes], before: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each row of surroundings and each start in it: whether the string there is also in an earlier document."""
    sizes = np.array([len(d) for d in data])
    rows = np.frombuffer(b"".join(d.ljust(AROUND, b"\0") for d in data), np.uint8).reshape(-1, AROUND).T
    ranks = _doubled(rows, LENGTH, _ranked)
    start = np.arange(BEFORE + 1)[:, None]
    valid = (start >= BEFORE - before) & (start + LENGTH <= sizes)
    earliest = np.full(int(ranks.max()) + 1, np.iinfo(np.int64).max)
    owners = np.broadcast_to(ids, ranks.shape)
    np.minimum.at(earliest, ranks[valid], owners[valid])
    return (valid & (earliest[ranks] < owners)).T


def _refined(table: pa.Table) -> pa.Table:
    bucket, ids, at = (table.column(c).to_numpy() for c in ("bucket", "id", "at"))
    data = table.column("data").to_pylist()
    order = np.argsort(bucket, kind="stable")
    ends = np.append(np.flatnonzero(np.diff(bucket[order])) + 1, len(order))
    starts, lo = np.zeros(len(order), np.int64), 0
    while lo < len(order):
        hi = max(ends[np.searchsorted(ends, lo, side="right")], ends[np.searchsorted(ends, min(lo + 16384, len(order)), side="right") - 1])
        rows = order[lo:hi]
        found = refine([data[i] for i in rows], np.minimum(at[rows], BEFORE), ids[rows])
        starts[rows] = found @ (1 << np.arange(BEFORE + 1))
        lo = hi
    some = starts != 0
    return pa.table({"id": ids[some], "at": at[some], "starts": starts[some], "bucket": np.zeros(some.sum(), np.int64)})


def covered(size: int, at: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which bytes of a document lie in a string found to repeat."""
    first = at[:, None] - BEFORE + np.arange(BEFORE + 1)
    taken = first[(starts[:, None] >> np.arange(BEFORE + 1) & 1).astype(bool) & (first >= 0) & (first + LENGTH <= size)]
    change = np.bincount(taken, minlength=size + 1)[: size + 1] - np.bincount(taken + LENGTH, minlength=size + 1)[: size + 1]
    return np.cumsum(change[:size]) > 0


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for text, found in zip(batch.column(1).to_pylist(), batch.column(2)):
            text = text or b""
            gone = np.zeros(len(text), bool)
            if found.is_valid:
                places = found.values
                gone = covered(len(text), places.field("at").to_numpy(), places.field("starts").to_numpy())
            spans = int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].sum())
            out.append((np.frombuffer(text, np.uint8)[~gone].tobytes(), len(text), int(gone.sum()), spans))
        kept, sizes, removed, spans_ = zip(*out) if out else ((),) * 4
        kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, (kept, sizes, removed, spans_), kinds)], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])


def remove_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Take out of every document the strings of ``LENGTH`` bytes that an earlier one holds.

    Returns one row per input row: the id (a unique integer), ``kept`` (the remaining bytes,
    which may cut a character in two), ``n_bytes``, ``n_removed`` and ``n_spans``, the number of
    removed runs.  A null text is empty.  Repeats inside a document or among rows with
    the same id stay, and a row without an id stays whole.  Strings never reach across documents.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, math.ceil(size / PART_BYTES))
    known = rows.where("id is not null")
    packed = known.where(f"length(text) >= {LENGTH}").mapInArrow(lambda b: _grouped(b, parts), "part long, settled boolean, data binary")
    found = packed.groupBy("part").applyInArrow(_compared, FOUND)
    opened = found.where("starts = 0").groupBy("id").agg(F.collect_list(F.struct("at", "bucket")).alias("opened"))
    around = known.join(opened, "id").select("id", "text", "opened").mapInArrow(_surroundings, "id long, at long, bucket long, data binary")
    closer = around.groupBy(F.pmod(F.xxhash64("bucket"), F.lit(4 * parts))).applyInArrow(_refined, FOUND)
    places = found.where("starts != 0").unionByName(closer).groupBy("id").agg(F.collect_list(F.struct("at", "starts")).alias("found"))
    # anchors and texts are read twice here, and Spark shuffles each of them once
    result = known.join(places, "id", "left").select("id", "text", "found")
    result = result.unionByName(rows.where("id is null").withColumn("found", F.lit(None)))
    return result.mapInArrow(_kept, "id long, kept binary, n_bytes long, n_removed long, n_spans long").withColumnRenamed("id", id_col)

