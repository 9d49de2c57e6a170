"""The production daily load on a month-laid-out store: multi-run cases."""

import datetime as dt

from pyspark.sql import functions as F

from ledgerspark.operators.incremental import lookback_filter, merge_upsert, refresh_fact, read_store
from ledgerspark.sources.sinks import MONTH_COLUMN

D = dt.date
T = dt.datetime
SCHEMA = "id string, p date, amount int, extracted_at timestamp_ntz"


def _rows(df, cols=("id", "p", "amount")):
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=str)


def test_new_columns_appended_or_ignored(spark, scratch):
    first = spark.createDataFrame([("a", D(2024, 1, 5), 1, T(2024, 1, 6))], SCHEMA)
    later = spark.createDataFrame([("b", D(2024, 1, 6), 2, T(2024, 1, 7))], SCHEMA).withColumn("note", F.lit("x"))
    refresh_fact(spark, f"{scratch}/j", first, "id", "p", 3)
    journal = refresh_fact(spark, f"{scratch}/j", later, "id", "p", 3, "append_new_columns")
    assert {(r.id, r.note) for r in journal.collect()} == {("a", None), ("b", "x")}
    refresh_fact(spark, f"{scratch}/i", first, "id", "p", 3)
    invoices = refresh_fact(spark, f"{scratch}/i", later, "id", "p", 3, None)
    assert "note" not in invoices.columns and _rows(invoices) == [("a", D(2024, 1, 5), 1), ("b", D(2024, 1, 6), 2)]


def test_existing_empty_store_stays_empty(spark, scratch):
    spark.createDataFrame([], SCHEMA).withColumn(MONTH_COLUMN, F.lit("x")).write.mode("overwrite").parquet(f"{scratch}/e")
    rows = spark.createDataFrame([("a", D(2024, 1, 5), 1, T(2024, 1, 6))], SCHEMA)
    assert refresh_fact(spark, f"{scratch}/e", rows, "id", "p", 3).count() == 0


def test_redated_line_moves_month(spark, scratch):
    first = spark.createDataFrame(
        [("a", D(2024, 1, 31), 1, T(2024, 2, 1)), ("b", D(2024, 2, 1), 2, T(2024, 2, 1))], SCHEMA
    )
    refresh_fact(spark, f"{scratch}/m", first, "id", "p", 3)
    moved = spark.createDataFrame([("a", D(2024, 2, 2), 5, T(2024, 2, 3))], SCHEMA)
    out = refresh_fact(spark, f"{scratch}/m", first.unionByName(moved), "id", "p", 3)
    assert _rows(out) == [("a", D(2024, 2, 2), 5), ("b", D(2024, 2, 1), 2)]
    # January lost its only row: its folder holds no rows rather than the stale one
    stored = read_store(spark, f"{scratch}/m")
    assert stored.where(F.col(MONTH_COLUMN) == "2024-01").count() == 0


def test_lookback_and_merge_rules(spark):
    target = spark.createDataFrame([("a", D(2024, 5, 29), 1, T(2024, 5, 30))], SCHEMA)
    source = spark.createDataFrame(
        [("x", D(2024, 5, 26), 1, T(2024, 6, 1)), ("y", D(2024, 5, 25), 1, T(2024, 6, 1)), ("z", None, 1, T(2024, 6, 1))], SCHEMA
    )
    assert [r.id for r in lookback_filter(source, target, "p", 3).collect()] == ["x"]
    assert lookback_filter(source, None, "p", 3).count() == 3
    batch = spark.createDataFrame([("a", D(2024, 6, 2), 9, T(2024, 6, 3)), (None, D(2024, 6, 2), 7, T(2024, 6, 3))], SCHEMA)
    merged = merge_upsert(target.unionByName(spark.createDataFrame([(None, D(2024, 1, 1), 3, T(2024, 1, 2))], SCHEMA)), batch, "id")
    assert _rows(merged) == sorted([("a", D(2024, 6, 2), 9), (None, D(2024, 1, 1), 3), (None, D(2024, 6, 2), 7)], key=str)


def test_load_that_stops_loses_nothing(spark, scratch, monkeypatch):
    import datetime as dt

    import pytest

    from ledgerspark.operators import incremental

    def rows(*items):
        return spark.createDataFrame(items, "id string, d date, extracted_at timestamp_ntz")

    day = lambda m, d: dt.date(2024, m, d)
    at = lambda d: dt.datetime(2024, 2, d)
    first, second = [("a", day(1, 30), at(1)), ("b", day(2, 1), at(1))], [("c", day(1, 31), at(3)), ("d", day(2, 9), at(3))]
    target = f"{scratch}/fact"
    load = lambda items: incremental.refresh_fact(spark, target, rows(*items), "id", "d", 3)
    load(first)
    copy = incremental._copy_months

    def half(spark_, target_, months):
        # only the newest month gets into place before the stop
        newest = spark.read.parquet(incremental.staged.staging_folder(target_)).where("month = '2024-02'")
        newest.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(target_)
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(incremental, "_copy_months", half)
        with pytest.raises(RuntimeError):
            load(second)
    assert incremental._copy_months is copy
    assert sorted(r.id for r in load(second).collect()) == ["a", "b", "c", "d"]


def test_empty_first_load(spark, scratch):
    import datetime as dt

    from ledgerspark.operators.incremental import refresh_fact

    empty = spark.createDataFrame([], "id string, d date, extracted_at timestamp_ntz")
    assert refresh_fact(spark, f"{scratch}/fact", empty, "id", "d").count() == 0
    later = spark.createDataFrame([("a", dt.date(2024, 1, 1), dt.datetime(2024, 1, 2))], empty.schema)
    assert refresh_fact(spark, f"{scratch}/fact", later, "id", "d").count() == 0  # an empty store admits nothing


def _stored_lines(spark, target):
    """A made-up fact of twelve months with 40 lines each."""
    rows = spark.range(480).selectExpr(
        "concat('k', id) as id", "add_months(date'2024-01-10', cast(id % 12 as int)) as p", "cast(id as int) as amount",
        "timestamp_ntz'2025-01-01 00:00:00' as extracted_at",
    )
    refresh_fact(spark, target, rows, "id", "p")
    return rows


def test_repeated_key_across_months_is_found_from_the_touched_one(spark, scratch):
    from ledgerspark.operators.incremental import repeated_keys, upsert_into_months

    target = f"{scratch}/fact"
    rows = _stored_lines(spark, target)
    again = rows.where("id = 'k0'").withColumn("p", F.lit(D(2024, 6, 1)))
    refresh_fact(spark, f"{scratch}/twice", rows.unionByName(again), "id", "p")  # a first load stores every row
    assert repeated_keys(spark, target, "id", ["2024-01", "2024-06"]).count() == 0
    assert [tuple(r) for r in repeated_keys(spark, f"{scratch}/twice", "id", ["2024-06"]).collect()] == [("k0", 2)]
    assert repeated_keys(spark, f"{scratch}/twice", "id", ["2024-02", None]).count() == 0
    months = upsert_into_months(spark, f"{scratch}/twice", again, "id", "p")
    assert months == ["2024-01", "2024-06"] and repeated_keys(spark, f"{scratch}/twice", "id", months).count() == 0
