"""Comparing vectors with vectors, block by block.

Rows are packed into blocks of bounded size by a hash of their id, and blocks meet
in a join on block numbers.  No task holds more than two blocks at a time, and a
group of any size is spread over as many tasks as it has blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(rows: DataFrame, size: int, group: list[str], columns: list[str], id_col: str = "id") -> DataFrame:
    """One row per block: ``group``, ``block`` from 0, the group's number of ``blocks``, and ``columns`` as arrays.

    Blocks hold about ``size`` rows.  ``group`` columns must not be null.
    """
    counts = rows.groupBy(*group).agg(F.ceil(F.count("*") / size).alias("blocks"))
    spread = rows.join(counts, group) if group else rows.crossJoin(F.broadcast(counts))
    items = F.collect_list(F.struct(*columns))
    return (
        spread.withColumn("block", F.pmod(F.xxhash64(id_col), "blocks"))
        .groupBy(*group, "blocks", "block")
        .agg(items.alias("items"))
        .select(*group, "block", "blocks", *[F.col(f"items.{c}").alias(c) for c in columns])
    )


def matrix(vectors: pa.Array, dtype) -> np.ndarray:
    """A list column as a matrix, shorter vectors filled up with zeros."""
    at = vectors.offsets.to_numpy()
    values = vectors.values.to_numpy(zero_copy_only=False)
    lengths = np.diff(at)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values[at[0] : at[-1]].astype(dtype).reshape(len(lengths), width)
    out = np.zeros((len(lengths), width), dtype)
    out[np.arange(width) < lengths[:, None]] = values[at[0] : at[-1]]
    return out
