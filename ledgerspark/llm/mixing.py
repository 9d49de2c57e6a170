"""Mixing sources to target weights by systematic sampling.

Every source gets a target number of words from its weight.  Its documents are
lined up, each adding its expected number of copies to a running sum that starts
at one random offset, and a document is taken once for every whole number that
the sum passes.  The line runs from short to long documents, so any stretch of it
holds its share of the words and the total lands near the target.

Everything is DataFrame functions.  The running sum is built from counts of small
cells of the line, so no source, however large, is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerspark.session import reliable_checkpoint

WORD = r"[^\x20\x09-\x0D]+"
#: Cells that share the documents of one source and length class.
PARTS = 64


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code-point order, null last, take the weights in turn and share
    ``share`` times all words.  None gets more than ``most`` times its own size; what
    it cannot use goes to the others by weight.  With sources ordered by the level at
    which they fill up, the common level is the highest of those that would hold if
    exactly the sources before one were full.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sources.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    filled = Window.orderBy(F.col("limit") / F.col("weight"), "source")
    before = F.coalesce(F.sum("limit").over(filled.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(filled.rowsBetween(0, Window.unboundedFollowing))
    every = Window.partitionBy()
    return (
        weighted.withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("level", (F.sum("source_size").over(every) * F.lit(float(share)) - before) / rest)
        .withColumn("target", F.least("limit", F.max("level").over(every) * F.col("weight")))
        .drop("weight", "limit", "level")
    )


def plan_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Decide how often each document is taken.

    Returns a row per input row: ``row`` (a struct of its columns), ``size`` and
    ``source_size`` in words, the source's ``target`` and the number of ``copies``.
    Null is a source of its own.  A document without words is never taken.  The same
    rows and seed always give the same copies; rows that agree in id and size are
    interchangeable.
    """
    sized = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(source_col).cast("string").alias("source"),
        F.col(id_col).alias("id"),
        word_count(F.col(text_col)).alias("size"),
    )
    lined = (
        sized.withColumn("length", F.when(F.col("size") > 0, F.floor(F.log("size") * 32)).otherwise(-1))
        .withColumn("part", F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(PARTS)))
        .withColumn("key", F.coalesce(F.concat(F.lit("="), "source"), F.lit("")))
    )
    cells = reliable_checkpoint(
        lined.groupBy("key", "source", "length", "part").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    )
    totals = cells.groupBy("key", "source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(totals, weights, share, most).drop("source")
    along = Window.partitionBy("key").orderBy("length", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = (
        cells.where("length >= 0")
        .withColumn("before", F.coalesce(F.sum("n").over(along), F.lit(0)))
        .select("key", "length", "part", "before")
    )
    starts = cells.select("key", "length", "part").join(targets, "key").join(placed, ["key", "length", "part"], "left")
    rank = F.col("before") + F.row_number().over(Window.partitionBy("key", "length", "part").orderBy("id", "size"))
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(1 << 20)) / F.lit(float(1 << 20))
    rate = F.col("target") / F.col("source_size")
    crossed = F.floor(offset + rate * F.col("rank")) - F.floor(offset + rate * (F.col("rank") - 1))
    return (
        lined.join(starts, ["key", "length", "part"])
        .withColumn("rank", rank)
        .select("row", "size", "source_size", "target", F.when(F.col("size") > 0, crossed).otherwise(0).alias("copies"))
    )


def mix_sources(docs: DataFrame, **options) -> DataFrame:
    """The mixed table: each document's row as many times as ``plan_mix`` takes it, with the input's columns."""
    taken = plan_mix(docs, **options).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")
