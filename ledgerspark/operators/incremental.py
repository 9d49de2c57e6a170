"""Incremental loads of the journal and invoice facts.

A daily load keeps source rows dated on or after the stored fact's latest
business date minus a lookback, keeps the latest delivery of each key, and
upserts them: stored rows whose key is in the batch are replaced whole, new
keys are inserted and nothing is deleted.  The stored fact is laid out in one
folder per business month; a load rewrites exactly the months it touches
(those of the batch rows and those holding replaced rows).

The store is plain parquet with a single writer.  Touched months are first
written in full to a staging folder, then copied over their months; months that are
new to the fact are moved into place instead.  A load that
stops part-way is finished by the next one before it looks at the stored dates, so no
row is lost; see :mod:`ledgerspark.sources.staged`.  Which months hold a batch's keys is
looked up in a narrow table, see :mod:`ledgerspark.operators.key_months`.
"""

from __future__ import annotations

import datetime as dt
from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerspark.operators import key_months
from ledgerspark.operators.key_months import NULL_MONTH
from ledgerspark.session import reliable_checkpoint
from ledgerspark.sources import staged
from ledgerspark.sources.sinks import MONTH_COLUMN, month_label, write_by_month


def latest_stored_date(target: DataFrame, date_col: str):
    """Latest ``date_col`` of a stored fact.

    For a month-laid-out store only the newest month folder is read; other
    tables are aggregated whole.
    """
    if MONTH_COLUMN not in target.columns:
        return target.agg(F.max(date_col).alias("m")).first()["m"]
    months = sorted(r[0] for r in target.select(MONTH_COLUMN).distinct().collect() if r[0] is not None)
    for m in reversed(months):
        latest = target.where(F.col(MONTH_COLUMN) == m).agg(F.max(date_col).alias("m")).first()["m"]
        if latest is not None:
            return latest
    return None


def lookback_cutoff(target: DataFrame | None, date_col: str, days: int):
    """Latest stored ``date_col`` minus ``days``; None when there is no target.

    An existing but empty target (or one with only NULL dates) yields NULL,
    which admits no rows: an empty store never starts loading by itself.
    """
    if target is None:
        return None
    latest = latest_stored_date(target, date_col)
    return "empty" if latest is None else latest - dt.timedelta(days=days)


def lookback_filter(source: DataFrame, target: DataFrame | None, date_col: str, days: int = 3) -> DataFrame:
    """Source rows dated on or after the target's latest date minus ``days``.

    Without a target every row is kept; with an empty target none is.
    """
    cutoff = lookback_cutoff(target, date_col, days)
    if cutoff is None:
        return source
    if cutoff == "empty":
        return source.where(F.lit(False))
    return source.where(F.col(date_col) >= F.lit(cutoff))


def deal_by_key(rows: DataFrame, key: str) -> DataFrame:
    """All rows of a key in one task, so that reducing them to one later needs no further shuffle.

    The number of tasks is fixed, so that adaptive execution does not join narrow partitions that grow wide afterwards.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), key)


def latest_per_key(df: DataFrame, key: str, order_col: str = "extracted_at") -> DataFrame:
    """One row per key: the row with the greatest ``order_col``.

    Expressed as ``max(struct(order_col, ...))`` so Spark aggregates partially
    before shuffling; a key holding a large share of rows costs no more than
    any other.  Ties between differing rows are broken by the remaining
    columns, so the pick is deterministic.
    """
    rest = [c for c in df.columns if c not in (key, order_col)]
    return (
        df.groupBy(key)
        .agg(F.max(F.struct(order_col, *rest)).alias("_r"))
        .select(key, *[F.col(f"_r.{c}").alias(c) for c in [order_col, *rest]])
        .select(*df.columns)
    )


def evolve_schema(target_columns: Sequence[str], batch: DataFrame, mode: str | None) -> DataFrame:
    """Align a batch with the stored columns.

    ``append_new_columns`` keeps columns new in the batch (old rows read them
    as NULL); no setting ignores them.
    """
    if mode == "append_new_columns":
        return batch
    if mode is None:
        return batch.select(*[c for c in target_columns if c in batch.columns])
    raise ValueError(f"unsupported schema change mode {mode!r}")


def merge_upsert(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key is in the batch and insert the rest.

    NULL keys never match.  The batch must hold one row per key.
    """
    keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    kept = target.join(keys, key, "left_anti")
    return kept.unionByName(batch, allowMissingColumns=True)


def read_store(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored fact with its month column, or None if nothing is stored yet.

    An interrupted load that was ready to be copied is finished first.
    """
    ready = staged.pending(spark, target)
    if ready is not None:
        _copy_months(spark, target, ready["months"])
        staged.finish(spark, target, made_here=False)
    if all(n.startswith(("_", ".")) for n in staged.names(spark, target)):
        return None
    return _with_months(spark, target)


def _with_months(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of a folder with their month as text, also where every row is undated."""
    rows = spark.read.option("mergeSchema", "true").parquet(folder)
    if dict(rows.dtypes).get(MONTH_COLUMN) == "void":
        return rows.withColumn(MONTH_COLUMN, F.lit(None).cast("string"))
    return rows


def month_folders(spark: SparkSession, folder: str) -> set[str]:
    """The months that a folder holds, by the names of their folders."""
    return {n.split("=", 1)[1] for n in staged.names(spark, folder) if n.startswith(f"{MONTH_COLUMN}=")}


def empty_months(spark: SparkSession, target: str, folders: set[str], schema: StructType) -> None:
    """Replace months by an empty file each."""
    for folder in sorted(folders):
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{target}/{MONTH_COLUMN}={folder}")


def _copy_months(spark: SparkSession, target: str, months: Sequence[str | None]) -> None:
    """Put the staged months in place of those of ``target``.

    Folders that ``target`` did not have are moved; a repeated call moves those still staged.
    A month left without rows gets an empty file, so that a key moved to another month
    does not leave its old row behind.
    """
    source = staged.staging_folder(target)
    new = set((staged.pending(spark, target) or {}).get("new", []))
    for folder in sorted(month_folders(spark, source) & new):
        staged.move(spark, f"{source}/{MONTH_COLUMN}={folder}", f"{target}/{MONTH_COLUMN}={folder}")
    present = month_folders(spark, source)
    left = {NULL_MONTH if m is None else m for m in months} - new
    if not present:
        if left:
            empty_months(spark, target, left, _with_months(spark, target).drop(MONTH_COLUMN).schema)
        return
    rows = _with_months(spark, source)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(MONTH_COLUMN).parquet(target)
    written = present & month_folders(spark, target)
    empty_months(spark, target, left - written, rows.drop(MONTH_COLUMN).schema)


def write_months(rows: DataFrame, target: str, months: Sequence[str | None], date_col: str, all_new: bool = False, dealt: bool = False) -> None:
    """Replace the given month folders of ``target`` with ``rows``, which may read from them.

    ``all_new`` tells that the table of keys and months does not know the rows yet, ``dealt`` that they are dealt out by month.
    """
    spark = rows.sparkSession
    source = staged.staging_folder(target)
    plain = rows.drop(MONTH_COLUMN)
    write_by_month(plain, source, date_col, dealt)
    if not any(n.startswith(f"{MONTH_COLUMN}=") for n in staged.names(spark, source)):
        empty = spark.createDataFrame([], plain.schema)
        empty.write.mode("overwrite").parquet(f"{source}/{MONTH_COLUMN}={NULL_MONTH}")
    if all_new:
        key_months.add(_with_months(spark, source), target)
    new = sorted(month_folders(spark, source) - month_folders(spark, target))
    staged.mark_ready(spark, target, {"months": list(months), "new": new})
    _copy_months(spark, target, months)
    staged.finish(spark, target, made_here=True)


def upsert_into_months(
    spark: SparkSession,
    target: str,
    batch: DataFrame,
    key: str,
    date_col: str,
    schema_mode: str | None = None,
    prefer: str | None = None,
) -> list[str | None]:
    """Upsert ``batch`` (one row per key) into the month-laid-out fact at ``target``; return the months rewritten.

    With ``prefer`` set to an ordering column (such as ``extracted_at``), a
    stored row is replaced only by a batch row that is not older, which makes
    the result independent of the order in which batches arrive.
    """
    stored = read_store(spark, target)
    batch = batch.withColumn(MONTH_COLUMN, month_label(date_col))
    if stored is None:
        write_months(batch, target, [None], date_col)
        return [None if m == NULL_MONTH else m for m in sorted(month_folders(spark, target))]
    batch = evolve_schema(stored.columns, batch, schema_mode)
    # the batch is read several times below: compute it once into the shared folder
    batch = reliable_checkpoint(batch)
    batch_keys = batch.select(key).where(F.col(key).isNotNull()).distinct()
    # months that may hold rows to replace, then those that do
    named = key_months.months_named(key_months.holding(stored, target, batch_keys, key))
    held = stored.where(_in_months(named)).select(key, MONTH_COLUMN).join(batch_keys, key, "left_semi")
    hit = [r[0] for r in held.select(MONTH_COLUMN).distinct().collect()]
    if prefer is not None:
        replaced = stored.where(_in_months(hit)).join(batch_keys, key, "left_semi")
        both = replaced.unionByName(batch, allowMissingColumns=True)
        batch = reliable_checkpoint(latest_per_key(both, key, prefer).select(*batch.columns))
    months = sorted({*hit, *(r[0] for r in batch.select(MONTH_COLUMN).distinct().collect())}, key=str)
    if not months:
        return []
    key_months.add(batch, target)
    untouched = stored.where(_in_months(months)).join(batch_keys, key, "left_anti")
    write_months(untouched.unionByName(batch, allowMissingColumns=True), target, months, date_col)
    return months


def repeated_keys(spark: SparkSession, target: str, key: str, months: Sequence[str | None]) -> DataFrame:
    """Keys of the given months that the fact at ``target`` holds more than once, there or in any month.

    Meant for the months a load rewrote: reads them and the few others that may hold one of their keys.
    """
    stored = read_store(spark, target)
    inside = _in_months(months)
    keys = stored.where(inside).select(key).where(F.col(key).isNotNull()).distinct()
    elsewhere = key_months.holding(stored, target, keys, key).where(~F.col("held_in").isin([m or NULL_MONTH for m in months]))
    nearby = stored.where(_in_months([*months, *key_months.months_named(elsewhere)]))
    counts = nearby.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("count"), F.bool_or(F.coalesce(inside, F.lit(False))).alias("_here"))
    return counts.where((F.col("count") > 1) & F.col("_here")).drop("_here")


def replace_fact(rows: DataFrame, target: str, date_col: str, dealt: bool = False) -> None:
    """Store ``rows`` as the whole fact at ``target``, by way of the staging folder if there is one already.

    A stop while writing leaves the old fact readable.  ``dealt`` tells that the rows are dealt out by month.
    """
    spark = rows.sparkSession
    if read_store(spark, target) is None:
        write_by_month(rows, target, date_col, dealt)
        return
    months = [None if m == NULL_MONTH else m for m in month_folders(spark, target)]
    write_months(rows, target, months, date_col, all_new=True, dealt=dealt)


def _in_months(months: Sequence[str | None]) -> Column:
    """A filter on the month column that skips all other folders."""
    inside = F.col(MONTH_COLUMN).isin([m for m in months if m is not None])
    return inside | F.col(MONTH_COLUMN).isNull() if None in months else inside


def refresh_fact(
    spark: SparkSession,
    target: str,
    rows: DataFrame,
    key: str,
    date_col: str,
    lookback_days: int = 3,
    schema_mode: str | None = None,
    order_col: str = "extracted_at",
    by_month: DataFrame | None = None,
) -> DataFrame:
    """One daily load of a fact into its month-laid-out store; returns the stored fact.

    The first load stores every row.  Later loads keep rows dated on or after
    the stored latest date minus ``lookback_days``, the latest delivery per
    key, and upsert them, rewriting only the touched months.  ``by_month`` may give the
    same rows dealt out by month, which spares the first load a shuffle of wide rows.
    """
    stored = read_store(spark, target)
    if stored is None and by_month is not None:
        write_months(by_month, target, [None], date_col, dealt=True)
    elif stored is None:
        upsert_into_months(spark, target, rows, key, date_col, schema_mode)
    else:
        batch = lookback_filter(rows, stored, date_col, lookback_days)
        batch = latest_per_key(batch, key, order_col)
        upsert_into_months(spark, target, batch, key, date_col, schema_mode)
    return read_store(spark, target).drop(MONTH_COLUMN)
