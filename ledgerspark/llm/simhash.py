"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has one bit per majority vote of the document's shingle hashes,
so texts that share most shingles differ in few bits.  Pairs within a bit
distance are found by covering locality-sensitive hashing: the bit positions
are mapped to vectors of ``radius + 1`` binary coordinates, and each non-zero
vector ``v`` gives a table that compares only positions whose vector has an odd
product with ``v``.  The at most ``radius`` positions in which two fingerprints
differ cannot span the whole space, so some ``v`` has an even product with each:
its table leaves all of them out and the two meet there.  No pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerspark.llm.graph import connected_components, lowest_reached
from ledgerspark.llm.workers import tidy
from ledgerspark.session import reliable_checkpoint

BITS = 64
#: Fingerprints compared with one another at once; larger tables are split by further masks.
BLOCK = 1024


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text; 0 for a text without words.

    Only A-Z are lower-cased and only ASCII white space separates words.  A
    text shorter than a shingle counts as one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = min(shingle_words, len(words)) - 1
    of = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - last].tolist(), (ends[last:] - 1).tolist())
    hashes = np.array([of(joined[a:b], 42) for a, b in spans], dtype=">u8")
    votes = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at : at + 65536]
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes)).view(">u8")[0])


def with_fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4) -> DataFrame:
    """The id and the signed 64-bit ``code`` of every row."""

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            signed = np.array(codes, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(signed)], names=["id", "code"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, f"id {kind}, code long")


def covering_masks(radius: int, positions: list[int] | None = None) -> list[int]:
    """Bit masks such that any ``radius`` of the positions are all left out of at least one.

    The default covers the 64 bits of a fingerprint.  Positions are dealt to the
    non-zero vectors in turn, unit vectors first, so each mask keeps some
    positions, and about half of many.
    """
    positions = list(range(BITS)) if positions is None else positions
    vectors = sorted(range(1, 2 ** (radius + 1)), key=lambda v: (v.bit_count(), v))
    vector = {p: vectors[i % len(vectors)] for i, p in enumerate(positions)}
    return [sum(1 << p for p in positions if (vector[p] & v).bit_count() % 2) for v in vectors]


def near_forest(codes: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """An edge from each distinct unsigned code that connects them exactly as all pairs within ``radius`` bits would."""
    if len(codes) <= BLOCK:
        near = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= radius
        label = np.arange(len(codes))
        while True:
            lower = np.where(near, label, len(codes)).min(axis=1)
            if (lower == label).all():
                break
            label = lower
        return codes, codes[label]
    codes = np.sort(codes)
    differ = int(np.bitwise_or.reduce(codes ^ codes[0]))
    a, b = [], []
    for mask in covering_masks(radius, [p for p in range(BITS) if differ >> p & 1]):
        part = codes & np.uint64(mask)
        order = np.argsort(part, kind="stable")
        for run in np.split(codes[order], np.flatnonzero(np.diff(part[order])) + 1):
            if len(run) > 1:
                x, y = near_forest(run, radius)
                a.append(np.searchsorted(codes, x))
                b.append(np.searchsorted(codes, y))
    label = lowest_reached(len(codes), np.concatenate(a), np.concatenate(b)) if a else np.arange(len(codes))
    return codes, codes[label]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def near_links(codes: DataFrame, radius: int) -> DataFrame:
    """Edges ``a``, ``b`` that connect the distinct signed ``code`` values within ``radius`` bits.

    A table's cell holds distinct codes only, eight bytes each, however many
    documents share them, and yields fewer edges than it has codes.
    """
    tables = F.array(*[
        F.struct(F.lit(i).alias("i"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("part"))
        for i, m in enumerate(covering_masks(radius))
    ])
    cells = (
        codes.select("code", F.explode(tables).alias("cell"))
        .groupBy("cell.i", "cell.part")
        .agg(F.collect_list("code").alias("codes"))
        .where(F.size("codes") > 1)
        .select("codes")
    )

    @tidy
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell = batch.column(0)
            values, at = cell.values.to_numpy().view(np.uint64), cell.offsets.to_numpy()
            edges = [near_forest(values[lo:hi], radius) for lo, hi in zip(at[:-1], at[1:])]
            if edges:
                a, b = (np.concatenate([e[k] for e in edges]) for k in (0, 1))
                apart = a != b
                yield pa.RecordBatch.from_arrays([pa.array(x[apart].view(np.int64)) for x in (a, b)], names=["a", "b"])

    return cells.mapInArrow(run, "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4
) -> DataFrame:
    """Group every document with those reachable through near-duplicate links.

    Returns one row per input row: the id, ``fingerprint`` (16 lowercase hex
    digits) and ``component_id``, the smallest id of the group.  Texts that are
    null or hold no word have fingerprint zero and link like any other, so they
    form one group.  Other columns are ignored; an empty table gives no rows.
    """
    prints = reliable_checkpoint(with_fingerprint(docs, id_col, text_col, shingle_words))
    codes = reliable_checkpoint(prints.groupBy("code").agg(F.min("id").alias("first")))
    reached = connected_components(near_links(codes, radius)).withColumnRenamed("node", "code")
    member = codes.join(reached, "code", "left").withColumn("component", F.coalesce("component", "code"))
    lowest = member.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = member.join(lowest, "component").select("code", "component_id")
    return prints.join(groups, "code").select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4, radius: int = 4) -> DataFrame:
    """One document of every near-duplicate group, with all its columns.

    It is the one with the smallest id; rows without an id come last.  Of rows that share
    the id, the digest of the text decides, and of those that share both any one stays.
    """
    key = F.struct(F.col(id_col).isNull().alias("absent"), F.col(id_col).alias("id"), F.md5(F.col(text_col).cast("binary")).alias("digest"))
    keyed = docs.select(key.alias("row_key"), *[F.col(f"`{c}`") for c in docs.columns])
    keep = near_duplicate_groups(keyed, "row_key", text_col, shingle_words, radius).select(F.col("component_id").alias("row_key")).distinct()
    return keyed.join(keep, "row_key", "left_semi").dropDuplicates(["row_key"]).drop("row_key")
