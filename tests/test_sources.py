"""Reading extracts and the seed with declared schemas; writing facts by month."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerspark.sources.raw import RAW_TABLES, load_seed, read_source
from ledgerspark.sources.sinks import read_by_month, write_by_month, write_table


def test_seed_csv_is_typed_and_strict(spark, scratch):
    folder = scratch.replace("file:", "")
    os.makedirs(folder, exist_ok=True)
    good = os.path.join(folder, "good.csv")
    with open(good, "w") as f:
        f.write("account_range_start,account_range_end,category,financial_statement\n1000,1449,Current Assets,Balance Sheet\n")
    rows = load_seed(spark, good).collect()
    assert rows[0].account_range_start == 1000 and rows[0].category == "Current Assets"
    # a made-up malformed bound
    bad = os.path.join(folder, "bad.csv")
    with open(bad, "w") as f:
        f.write("account_range_start,account_range_end,category,financial_statement\n10x0,1449,Current Assets,Balance Sheet\n")
    with pytest.raises(Exception):
        load_seed(spark, bad).collect()


def test_raw_tables_match_declared_schemas(spark, data_root):
    for name in RAW_TABLES:
        df = read_source(spark, os.path.join(data_root, "sf0.001"), name)
        assert df.limit(1).count() == 1


def test_month_layout_round_trip(spark, scratch):
    df = spark.createDataFrame(
        [(1, dt.date(2024, 1, 5)), (2, dt.date(2024, 1, 5)), (3, dt.date(2024, 3, 1)), (4, None)], "id int, d date"
    )
    write_by_month(df, f"{scratch}/t", "d")
    back = read_by_month(spark, f"{scratch}/t", ["id", "d"])
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    months = {r[0] for r in spark.read.parquet(f"{scratch}/t").select("month").distinct().collect()}
    assert months == {"2024-01", "2024-03", None}
    pruned = spark.read.parquet(f"{scratch}/t").where(F.col("month") == "2024-03")
    plan = pruned._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and pruned.count() == 1


def _files(folder):
    return {d: len([f for f in os.listdir(f"{folder}/{d}") if f.endswith(".parquet")]) for d in os.listdir(folder) if d.startswith("month=")}


def test_hot_month_is_split_and_small_ones_are_not(spark, scratch):
    # one month holds nearly every row, as a skewed extract would
    day = F.when(F.col("id") < 100, F.lit(dt.date(2024, 1, 2))).otherwise(F.lit(dt.date(2024, 5, 17)))
    df = spark.range(0, 300000, 1, 8).select(F.col("id"), F.sha2(F.col("id").cast("string"), 256).alias("x"), day.alias("d"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_by_month(df, f"{scratch}/hot", "d")
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    files = _files(f"{scratch}/hot".replace("file:", ""))
    assert files["month=2024-05"] >= 4 and files["month=2024-01"] == 1
    assert read_by_month(spark, f"{scratch}/hot", ["id"]).count() == 300000


def test_replacement_that_stops_is_finished_by_the_next_run(spark, scratch, monkeypatch):
    from ledgerspark.sources import staged

    target = f"{scratch}/table"
    write_table(spark.range(3), target)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(staged, "copy_whole", stop)
        with pytest.raises(RuntimeError):
            write_table(spark.range(5), target)
    assert spark.read.parquet(target).count() == 3
    assert staged.read_whole(spark, target).count() == 5
    # a table may be replaced by rows that read from it
    write_table(staged.read_whole(spark, target).where("id > 0"), target)
    assert sorted(r.id for r in staged.read_whole(spark, target).collect()) == [1, 2, 3, 4]
    assert not staged.exists(spark, staged.staging_folder(target))


def test_failed_query_leaves_the_table(spark, scratch):
    target = f"{scratch}/kept"
    write_table(spark.range(3), target)
    with pytest.raises(Exception):
        write_table(spark.range(3).select(F.raise_error(F.lit("made-up failure")).alias("id")), target)
    assert spark.read.parquet(target).count() == 3


def test_fact_survives_a_failed_replacement(spark, scratch, monkeypatch):
    import datetime as dt

    from ledgerspark.operators import incremental

    target = f"{scratch}/fact"
    rows = lambda *dates: spark.createDataFrame(list(enumerate(dates)), "id int, d date")
    count = lambda: spark.read.option("mergeSchema", "true").parquet(target).count()
    incremental.replace_fact(rows(dt.date(2024, 1, 5), dt.date(2024, 2, 5)), target, "d")
    with pytest.raises(Exception):
        broken = spark.range(3).select("id", F.when(F.col("id") > 1, F.raise_error(F.lit("made-up failure")).cast("date")).alias("d"))
        incremental.replace_fact(broken, target, "d")
    assert count() == 2
    incremental.replace_fact(rows(dt.date(2024, 2, 5), dt.date(2024, 2, 6), None), target, "d")
    assert count() == 3
