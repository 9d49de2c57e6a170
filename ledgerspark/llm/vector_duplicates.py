"""Near-duplicate vectors by an exact metric range join.

On unit vectors a cosine threshold is a distance threshold, so the join can use the
triangle inequality.  Pivots divide each label's vectors into cells of the nearest
pivot.  Two vectors within the range lie at most twice the range deeper or farther from
each other's pivots, so a vector is also sent to each cell whose pivot is at most
that much farther than its own.  Cells are then joined independently.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.llm.blocks import matrix, packed
from ledgerspark.llm.graph import connected_components, lowest_reached
from ledgerspark.session import reliable_checkpoint

#: Vectors compared with one another at once.
BLOCK = 2048
#: Pivots over all labels; they are sent to every task, so their number is fixed.
MAX_PIVOTS = 512


def _unit(vectors: pa.Array) -> np.ndarray:
    rows = matrix(vectors, np.float64)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def choose_pivots(vectors: DataFrame) -> dict:
    """Up to ``MAX_PIVOTS`` vectors by label: for labels that fill several blocks, as many as they fill.

    If there are more blocks than that, pivots are shared out by the labels' sizes.
    """
    sizes = vectors.groupBy("label").agg(F.count("*").alias("n")).where(F.col("n") > BLOCK)
    total = sizes.agg(F.sum("n")).first()[0] or 0
    step = max(BLOCK, math.ceil(total / MAX_PIVOTS))
    order = Window.partitionBy("label").orderBy(F.xxhash64("id"), "id")
    ranked = vectors.join(sizes, "label").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= MAX_PIVOTS)
    picked = ranked.where(F.col("rank") <= F.floor(F.col("n") / step)).select("label", "vector").collect()
    by_label: dict = {}
    for row in picked:
        by_label.setdefault(row["label"], []).append(row["vector"])
    return {label: _unit(pa.array(found)) for label, found in by_label.items() if len(found) > 1}


def in_cells(vectors: DataFrame, pivots: dict, reach: float) -> DataFrame:
    """Each vector in its own cell (``home``) and in every other that may hold a partner."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            labels = batch.column(1).to_numpy(zero_copy_only=False)
            unit = _unit(batch.column(2))
            row, cell = [np.arange(len(unit))], [np.zeros(len(unit), np.int64)]
            for label in set(labels.tolist()) & set(pivots):
                at = np.flatnonzero(labels == label)
                width = min(unit.shape[1], pivots[label].shape[1])
                dots = unit[at, :width] @ pivots[label][:, :width].T
                apart = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * dots))
                nearest = apart.argmin(axis=1)
                cell[0][at] = nearest
                guests = apart <= apart.min(axis=1, keepdims=True) + 2 * reach + 1e-9
                guests[np.arange(len(at)), nearest] = False
                which, where = np.nonzero(guests)
                row.append(at[which])
                cell.append(where)
            take, home = np.concatenate(row), np.repeat([True, False], [len(unit), sum(map(len, row[1:]))])
            flat = pa.ListArray.from_arrays(np.arange(0, unit.size + 1, unit.shape[1], dtype=np.int32), unit.ravel())
            columns = [batch.column(c).take(pa.array(take)) for c in (0, 1, 3)]
            yield pa.RecordBatch.from_arrays(
                [*columns, flat.take(pa.array(take)), pa.array(np.concatenate(cell)), pa.array(home)],
                names=["id", "label", "copies", "unit", "cell", "home"],
            )

    kind = vectors.schema["label"].dataType.simpleString()
    source = vectors.select("id", "label", "vector", "copies")
    return source.mapInArrow(run, f"id long, label {kind}, copies long, unit array<double>, cell long, home boolean")


def _compare(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """For the home vectors of one block: linked rows in the other, and the lowest id that links reach."""
    for batch in batches:
        for i in range(batch.num_rows):
            ids, unit, others, other_unit, copies = (batch.column(c).slice(i, 1).flatten() for c in range(5))
            ids, others, copies = ids.to_numpy(), others.to_numpy(), copies.to_numpy()
            left, right = matrix(unit, np.float64), matrix(other_unit, np.float64)
            width = min(left.shape[1], right.shape[1])
            near = left[:, :width] @ right[:, :width].T >= least
            a, b = np.nonzero(near)
            every, place = np.unique(np.concatenate([ids, others]), return_inverse=True)
            label = lowest_reached(len(every), place[: len(ids)][a], place[len(ids) :][b])
            links = np.zeros(len(every), np.int64)
            links[place[: len(ids)]] = near @ copies
            told = (links > 0) | (label != np.arange(len(every)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(every[told]), pa.array(links[told]), pa.array(every[label[told]])], names=["id", "links", "reached"]
            )


def near_duplicate_vectors(
    vectors: DataFrame, least: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``least`` (above 0).

    Returns one row per input row: the id (long, unique), ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links, itself included)
    and ``kept`` (whether it is that id).  A vector that has no label, is null, empty or zero
    or holds a null or non-finite component links with nothing and is kept.  Equal vectors
    are compared once and counted as often as they occur.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & finite & F.exists("vector", lambda x: x != 0))
    distinct = reliable_checkpoint(
        usable.groupBy("label", "vector").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    )
    reach = math.sqrt(2 - 2 * least)
    cells = reliable_checkpoint(in_cells(distinct, choose_pivots(distinct), reach))
    group = ["label", "cell"]
    members = reliable_checkpoint(packed(cells, BLOCK, group, ["id", "unit", "copies", "home"]))
    homes = members.select(
        *group,
        F.transform(F.filter(F.arrays_zip("id", "unit", "home"), lambda x: x["home"]), lambda x: F.struct(x["id"].alias("id"), x["unit"].alias("unit"))).alias("own"),
        F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"),
    ).where(F.size("own") > 0)
    pairs = homes.join(members, [*group, "block"]).select(
        F.col("own.id").alias("own_id"), F.col("own.unit").alias("own_unit"), "id", "unit", "copies"
    )
    found = reliable_checkpoint(pairs.mapInArrow(lambda b: _compare(b, least), "id long, links long, reached long"))
    counted = found.groupBy("id").agg((F.sum("links") - 1).alias("n_links"))
    reached = connected_components(found.select("id", "reached"))
    first = distinct.join(counted, "id").join(reached, F.col("id") == F.col("node"), "left")
    first = first.select("label", "vector", "n_links", F.coalesce("component", "id").alias("component_id"))
    linked = usable.join(first, ["label", "vector"]).select("id", "n_links", "component_id")
    component = F.coalesce("component_id", "id")
    return rows.select("id").join(linked, "id", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (component == F.col("id")).alias("kept"),
    )
