"""Month-by-month rebuild of a stored fact, resumable after a stop.

The fact is first written once, laid out by month, to a staging folder beside the
target.  Each month, oldest first, then the rows without a date as a last unit, is
then put into its own folder of the target and recorded in the staging folder: moved
there if the target has no such month, and copied over it otherwise.
A restart goes on from the staged rows without building the fact again: it skips
recorded units and rewrites a partly written one whole.  When all units are copied, and
months emptied that the fact no longer has,
the rebuild is over, and the next one starts anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.operators import key_months
from ledgerspark.operators.incremental import NULL_MONTH, empty_months, month_folders
from ledgerspark.sources import staged
from ledgerspark.sources.sinks import MONTH_COLUMN, write_by_month


def committed_units(spark: SparkSession, target: str) -> set[str]:
    """Units that the rebuild under way has copied."""
    return set(staged.names(spark, f"{staged.staging_folder(target)}/_committed"))


def backfill_by_month(fact: DataFrame, target: str, date_col: str, stop_after: int | None = None, dealt: bool = False) -> list[str]:
    """Put ``fact`` into ``target`` one month at a time; return the units put there now.

    ``stop_after`` ends the run after that many, as a stop would.  ``dealt`` tells that the rows are dealt out by month.
    """
    spark, work = fact.sparkSession, staged.staging_folder(target)
    ready = staged.pending(spark, target)
    resumed = ready is not None
    if not resumed:
        write_by_month(fact, work, date_col, dealt)
        key_months.add(spark.read.parquet(work), target)
        ready = {"units": sorted(month_folders(spark, work)), "new": sorted(month_folders(spark, work) - month_folders(spark, target))}
        staged.mark_ready(spark, target, ready)
    units = sorted(ready.get("units") or month_folders(spark, work), key=lambda unit: (unit == NULL_MONTH, unit))
    new = set(ready.get("new", []))
    done, committed = committed_units(spark, target), []
    for unit in units:
        if unit in done:
            continue
        if stop_after is not None and len(committed) >= stop_after:
            return committed
        source, place = f"{work}/{MONTH_COLUMN}={unit}", f"{target}/{MONTH_COLUMN}={unit}"
        if unit not in new:
            spark.read.schema(fact.schema).parquet(source).write.mode("overwrite").parquet(place)
        elif staged.exists(spark, source):  # else a stop came between the move and its record
            staged.move(spark, source, place)
        staged.put(spark, f"{work}/_committed/{unit}")
        committed.append(unit)
    # months that the fact no longer has
    empty_months(spark, target, month_folders(spark, target) - set(units), fact.schema)
    staged.finish(spark, target, made_here=not resumed)
    return committed
