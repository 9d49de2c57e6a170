"""Exact top-k search by inner product over whole-number vectors.

Term-at-a-time accumulation: each query block meets each block of rows.  For every
dimension the rows with a weight there form a posting list, and each query with a
weight scatters the products into its dense array of scores.  A partition selection
keeps the best of each block, and the blocks' winners are merged per query.  Nothing
is approximated or skipped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import matrix, packed

QUERY_BLOCK, ROW_BLOCK = 256, 16384


def _largest(values: np.ndarray) -> int:
    return max(int(values.max(initial=0)), -int(values.min(initial=0)))


def scores(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of sparse whole-number ``queries`` with ``rows``: one line per query.

    Always exact: sums that fit are kept in 32 bits, which halves the memory to pass over.
    A posting list that holds a fair part of the rows is stored with its zeros, as adding
    to neighbours is much faster than scattering.
    """
    width = min(queries.shape[1], rows.shape[1])
    kind = np.int32 if _largest(queries) * _largest(rows) * width < 1 << 31 else np.int64
    postings = []
    for weights in rows.T[:width].astype(kind, order="C"):
        at = np.flatnonzero(weights)
        postings.append((slice(None), weights) if len(at) * 8 > len(rows) else (at, weights[at]))
    total = np.zeros((len(queries), len(rows)), kind)
    for line, query in zip(total, queries[:, :width].astype(kind)):
        for term in np.flatnonzero(query):
            at, weights = postings[term]
            line[at] += weights * query[term]
    return total


def best(line: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, best first, ties to smaller ids."""
    if len(line) > k:
        least = np.partition(line, len(line) - k)[len(line) - k]
        near = np.flatnonzero(line >= least)
    else:
        near = np.arange(len(line))
    return near[np.lexsort((ids[near], -line[near]))][:k]


def top_k(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """For each query its ``k`` rows with the highest inner product.

    Both tables have ``id`` (long, unique) and ``vector`` (array of long).  Rows whose
    vector is null or holds a null take no part, and a row is no match for the query of
    the same id.  Missing trailing dimensions count as zero.  Returns ``query_id``,
    ``rank`` from 1, ``id`` and ``score``, ties to the smaller id; a query without any
    other row has no result.
    """
    whole = F.col("vector").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    rows = packed(vectors.where(whole), ROW_BLOCK, [], ["id", "vector"])
    asked = packed(queries.where(whole), QUERY_BLOCK, [], ["id", "vector"]).select(
        F.col("id").alias("query_id"), F.col("vector").alias("query")
    )
    blocks = rows.agg(F.max("blocks").alias("blocks"))
    each = asked.crossJoin(F.broadcast(blocks)).where("blocks > 0")
    each = each.select("query_id", "query", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                query_ids, asked_, ids, vectors_ = (batch.column(c).slice(i, 1).flatten() for c in range(4))
                query_ids, ids = query_ids.to_numpy(), ids.to_numpy()
                found = scores(matrix(asked_, np.int64), matrix(vectors_, np.int64))
                tops = [best(line, ids, k + 1) for line in found]
                tops = [top[ids[top] != own][:k] for own, top in zip(query_ids, tops)]
                if tops:
                    score = np.concatenate([line[top] for line, top in zip(found, tops)]).astype(np.int64)
                    columns = [np.repeat(query_ids, [len(top) for top in tops]), ids[np.concatenate(tops)], score]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["query_id", "id", "score"])

    met = each.join(rows.select("block", "id", "vector"), "block").select("query_id", "query", "id", "vector")
    found = met.mapInArrow(run, "query_id long, id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "id", "score")
