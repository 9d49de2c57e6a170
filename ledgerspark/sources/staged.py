"""Replacing stored tables so that a stop at any moment loses nothing.

New content is first written in full to a folder beside the table
(``<table>.staged``) and marked ready; only then is it copied over the table.
Every write first finishes a copy that an earlier, interrupted run left ready,
so a later load never starts from a half-replaced table.  The folder goes when
its copy is done; one left by an earlier run is marked done, and the next write
replaces it.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

READY, DONE = "_ready.json", "_done"


def _fs(spark: SparkSession, path: str):
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place, place.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    place, fs = _fs(spark, path)
    return fs.exists(place)


def names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    place, fs = _fs(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(place)) if fs.exists(place) else []


def put(spark: SparkSession, path: str, text: str = "") -> None:
    place, fs = _fs(spark, path)
    out = fs.create(place, True)
    out.write(bytearray(text.encode()))
    out.close()


def get(spark: SparkSession, path: str) -> str:
    place, fs = _fs(spark, path)
    source = fs.open(place)
    text = bytes(source.readAllBytes()).decode()
    source.close()
    return text


def move(spark: SparkSession, source: str, target: str) -> None:
    """Move a folder to a place that does not exist yet."""
    place, fs = _fs(spark, target)
    fs.mkdirs(place.getParent())
    if not fs.rename(spark._jvm.org.apache.hadoop.fs.Path(source), place):
        raise OSError(f"could not move {source} to {target}")


def staging_folder(target: str) -> str:
    return target.rstrip("/") + ".staged"


def pending(spark: SparkSession, target: str) -> dict | None:
    """What a complete but not yet copied staging folder says about its copy."""
    staged = staging_folder(target)
    if not exists(spark, f"{staged}/{READY}") or exists(spark, f"{staged}/{DONE}"):
        return None
    return json.loads(get(spark, f"{staged}/{READY}"))


def mark_ready(spark: SparkSession, target: str, copy: dict) -> None:
    put(spark, f"{staging_folder(target)}/{READY}", json.dumps(copy))


def finish(spark: SparkSession, target: str, made_here: bool) -> None:
    """End a copy: the staging folder goes if this run made it, and is marked done otherwise."""
    staged = staging_folder(target)
    if made_here:
        place, fs = _fs(spark, staged)
        fs.delete(place, True)
    else:
        put(spark, f"{staged}/{DONE}")


def copy_whole(spark: SparkSession, target: str) -> None:
    spark.read.parquet(staging_folder(target)).write.mode("overwrite").parquet(target)


def read_whole(spark: SparkSession, target: str) -> DataFrame | None:
    """The table at ``target``, after finishing an interrupted replacement; None if there is none."""
    if pending(spark, target) is not None:
        copy_whole(spark, target)
        finish(spark, target, made_here=False)
    return spark.read.parquet(target) if exists(spark, f"{target}/_SUCCESS") else None


def replace_whole(df: DataFrame, target: str) -> DataFrame:
    """Replace the table at ``target``, which ``df`` may read from, and return it read back."""
    spark = df.sparkSession
    if read_whole(spark, target) is None:
        df.write.mode("overwrite").parquet(target)
    else:
        df.write.mode("overwrite").parquet(staging_folder(target))
        mark_ready(spark, target, {})
        copy_whole(spark, target)
        finish(spark, target, made_here=True)
    return spark.read.parquet(target)
